"""The day summary of the hourly feed, kept current while the feed is loaded.

Each batch adds the summary of its own rows; summaries add up, so late and
repeated deliveries count in their own day and no state is kept in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall import schema
from footfall.operators.running import day_summary, merge_summaries
from footfall.sources.tables import hourly_counts
from footfall.streaming import log
from footfall.streaming.feeds import read_feed


def _combined(parts: DataFrame) -> DataFrame:
    return merge_summaries(parts).withColumn("batch_id", F.lit(-1).cast("long"))


def start_day_summary(
    spark: SparkSession, folder: str, table: str, checkpoint: str, pattern: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True, processing_time: str | None = None,
    snapshot_every: int = log.SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep the day summary in ``table`` current with the hourly landing folder."""
    raw = read_feed(spark, folder, schema.HOURLY_RAW, pattern, max_files_per_trigger)
    write = log.batch_writer(table, _combined, lambda batch: day_summary(hourly_counts(batch)), snapshot_every)
    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_day_summary(spark: SparkSession, table: str) -> DataFrame:
    """The feed's rows, volume and first and last time per signal, address, phase and UTC day."""
    return merge_summaries(log.read(spark, table))
