"""Session settings suited to these jobs, from a laptop to a large cluster.

The operators never change session settings; a deployment applies these
when it builds its session.  Adaptive execution sizes shuffle partitions
from what the stages actually produce, splits skewed join partitions (one
address can hold a large share of all readings), and turns joins whose
measured side is small into broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(total_cores: int, input_terabytes: float = 0.0) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` task slots reading about ``input_terabytes``.

    The initial shuffle width is generous (adaptive execution coalesces
    it): about three partitions per core, and at least one per 128 MB of
    input so no reduce task holds more than it can sort in memory.
    """
    per_core = 3 * total_cores
    per_size = int(input_terabytes * 1024 * 1024 / 128) if input_terabytes else 0
    partitions = max(8, per_core, per_size)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    }


def apply(builder: SparkSession.Builder, total_cores: int, input_terabytes: float = 0.0) -> SparkSession.Builder:
    """Add :func:`recommended_conf` to a session builder."""
    for key, value in recommended_conf(total_cores, input_terabytes).items():
        builder = builder.config(key, value)
    return builder
