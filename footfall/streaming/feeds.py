"""Structured Streaming loaders for the count feeds.

The feeds land as Parquet files in a folder.  Each loader reads them as a
stream under a declared schema and appends to a curated table through
Spark's file sink, which records every committed batch in the table's
``_spark_metadata`` log.  With the checkpoint that records the source
offsets, a stopped and restarted query neither loses nor repeats rows, and
batch sizes or trigger times do not change the final table.  No watermark
is set, so rows that arrive late are never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall import schema
from footfall.sources.ingest import curated_hourly, hourly_partitions, split_daily


def read_feed(
    spark: SparkSession,
    folder: str,
    struct,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (optionally only those matching ``pattern``)."""
    reader = spark.readStream.schema(struct)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_append(frame: DataFrame, table: str, checkpoint: str, available_now: bool,
                 processing_time: str | None, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream to a table through the exactly-once file sink."""
    writer = frame.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(table)


def start_hourly_feed(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    site_groups: int = 1,
) -> StreamingQuery:
    """Keep the curated hourly table (see :func:`footfall.sources.ingest.ingest_hourly_counts`) current with the landing folder.

    ``available_now`` processes what has landed and stops (a restartable
    incremental batch); otherwise the query runs on ``processing_time``.
    """
    raw = read_feed(spark, folder, schema.HOURLY_RAW, pattern, max_files_per_trigger)
    return start_append(curated_hourly(raw, site_groups), table, checkpoint, available_now, processing_time, hourly_partitions(site_groups))


def start_daily_feed(
    spark: SparkSession,
    folder: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep the curated daily table and its quarantine current with the landing folder.

    Two queries read the same files, each with its own checkpoint and
    exactly-once file sink: usable rows go to ``table``, rows with unusable
    day text, with a reason, to ``quarantine``.
    """
    raw = read_feed(spark, folder, schema.DAILY_RAW, pattern, max_files_per_trigger)
    good, bad = split_daily(raw)
    q1 = start_append(good, table, f"{checkpoint}/curated", available_now, processing_time)
    q2 = start_append(bad, quarantine, f"{checkpoint}/quarantine", available_now, processing_time)
    return q1, q2


def read_sink(spark: SparkSession, table: str, struct=None) -> DataFrame:
    """The committed rows of a file-sink table."""
    reader = spark.read if struct is None else spark.read.schema(struct)
    return reader.parquet(table)
