"""Tables that a stream extends batch by batch, with snapshots in between.

Every batch is written to a folder of its own and counts once the table's
index lists it.  A batch replayed after a stop is found there and writes
nothing; what a stop left half written is never listed.  Every few batches
the rows so far are combined into a snapshot.  Readers open the newest
snapshot and the batches after it, however long the stream has run.
Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches between two snapshots.
SNAPSHOT_EVERY = 20


INDEX = "upto long, is_snapshot boolean, name string"


def _index(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(INDEX).parquet(f"{table}/index")
    except AnalysisException:
        return spark.createDataFrame([], INDEX)


def _add(rows: DataFrame, table: str, upto: int, is_snapshot: bool) -> None:
    name = f"{'snapshot' if is_snapshot else 'batch'}-{upto}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{table}/{name}")
    entry = rows.sparkSession.createDataFrame([(upto, is_snapshot, name)], INDEX)
    entry.coalesce(1).write.mode("append").parquet(f"{table}/index")


def current_folders(spark: SparkSession, table: str) -> list[str]:
    """The folders a reader opens: the newest snapshot, if there is one, and every batch after it."""
    index = _index(spark, table)
    newest = index.where("is_snapshot").orderBy(F.desc("upto"), "name").first()
    later = index.where(~F.col("is_snapshot") & (F.col("upto") > (newest.upto if newest else -1))).orderBy("upto")
    return [f"{table}/{entry.name}" for entry in [*([newest] if newest else []), *later.collect()]]


def read(spark: SparkSession, table: str) -> DataFrame:
    """What the stream has written, with its ``batch_id``; rows up to the newest snapshot are combined."""
    return spark.read.parquet(*current_folders(spark, table))


def batch_writer(
    table: str, combine: Callable[[DataFrame], DataFrame], prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch, every: int = SNAPSHOT_EVERY
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends ``prepare(batch)``.

    ``combine`` turns the rows of several batches into fewer that mean the
    same to readers; it keeps ``batch_id``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _index(spark, table).where((F.col("upto") == batch_id) & ~F.col("is_snapshot")).isEmpty():
            _add(prepare(batch).withColumn("batch_id", F.lit(batch_id).cast("long")), table, batch_id, False)
            if batch_id % every == every - 1:
                _add(combine(read(spark, table)), table, batch_id, True)
        else:
            # The stored copy stays; the batch still runs, so that its state is committed.
            batch.write.format("noop").mode("overwrite").save()

    return write
