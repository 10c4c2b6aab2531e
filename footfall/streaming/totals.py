"""Running totals kept current while the hourly feed streams in.

The aggregates are stateful streaming queries in update mode with no
watermark, so late rows are always counted into their own day.  Each
micro-batch writes the groups it changed to a log with snapshots (see
:mod:`footfall.streaming.log`).  The current table is the latest row of
every group (:func:`current_totals`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall import schema
from footfall.sources.tables import hourly_counts
from footfall.streaming import log
from footfall.streaming.feeds import read_feed

SITE_DAY = ["signal_id", "address", "day"]


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last written row of every group."""
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"), F.max("batch_id").alias("batch_id"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], "batch_id")


def start_changelog(frame: DataFrame, keys: Sequence[str], table: str, checkpoint: str, available_now: bool,
                    processing_time: str | None, snapshot_every: int = log.SNAPSHOT_EVERY) -> StreamingQuery:
    """Write the groups (told apart by ``keys``) that each micro-batch changes to the changelog ``table``."""
    writer = (
        frame.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log.batch_writer(table, lambda rows: _latest(rows, keys), every=snapshot_every))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def site_daily_totals_stream(raw: DataFrame) -> DataFrame:
    """Streaming volume and row count per signal, address and UTC date."""
    counts = hourly_counts(raw)
    return counts.groupBy("signal_id", "address", F.to_date("ts").alias("day")).agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("rows")
    )


def address_totals_stream(raw: DataFrame) -> DataFrame:
    """Streaming volume and row count per address (the state behind the headline)."""
    counts = hourly_counts(raw)
    return counts.groupBy("address").agg(F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("rows"))


def start_site_daily_totals(
    spark: SparkSession, folder: str, table: str, checkpoint: str, pattern: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True, processing_time: str | None = None,
    snapshot_every: int = log.SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start the running per-signal daily totals over the hourly landing folder."""
    raw = read_feed(spark, folder, schema.HOURLY_RAW, pattern, max_files_per_trigger)
    return start_changelog(site_daily_totals_stream(raw), SITE_DAY, table, checkpoint, available_now, processing_time, snapshot_every)


def start_address_totals(
    spark: SparkSession, folder: str, table: str, checkpoint: str, pattern: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True, processing_time: str | None = None,
    snapshot_every: int = log.SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start the running per-address totals behind the network headline."""
    raw = read_feed(spark, folder, schema.HOURLY_RAW, pattern, max_files_per_trigger)
    return start_changelog(address_totals_stream(raw), ["address"], table, checkpoint, available_now, processing_time, snapshot_every)


def current_totals(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The latest version of every group in a changelog table written by these queries."""
    return _latest(log.read(spark, table), keys).drop("batch_id")


def site_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current per-signal daily totals: volume (0 when all null) and rows."""
    cur = current_totals(spark, table, SITE_DAY)
    return cur.select(
        "signal_id", "address", "day",
        F.coalesce("volume", F.lit(0.0)).alias("volume"), F.col("rows").cast("long").alias("rows"),
    )


def headline(spark: SparkSession, table: str) -> DataFrame:
    """Current network headline: total non-null volume, addresses with data and rows."""
    cur = current_totals(spark, table, ["address"])
    return cur.agg(
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total"),
        F.count("address").alias("sites"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
    )
