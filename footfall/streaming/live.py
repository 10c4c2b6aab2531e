"""Daily totals kept current while the live feed streams in, with its late and revised deliveries.

The state holds one entry per count (signal, hour and phase) with the
delivery that applies, so the totals depend neither on the order in which
rows arrive nor on batch sizes.  Rows that come too late never change a
total; they are appended to a table of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall import schema
from footfall.functions.numbers import nan_to_null, total
from footfall.functions.time import utc_wall_clock
from footfall.streaming import feeds, totals

COUNT = ["signal_id", "ts", "phase"]

#: Days after the end of a count's own UTC day until which deliveries apply.
GRACE_DAYS = 7


def too_late(grace_days: int = GRACE_DAYS) -> Column:
    """True for a delivery more than ``grace_days`` after the end of the UTC day it counts."""
    day_end = (F.unix_date(F.to_date(utc_wall_clock("ts"))).cast("long") + 1 + grace_days) * F.lit(86_400_000_000)
    return F.unix_micros("delivered_at") > day_end


def applied_deliveries(live: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per count, the delivery that applies (the latest; on a tie the greatest volume) and the too-late rows."""
    late = too_late(grace_days)
    delivery = F.struct("delivered_at", nan_to_null("volume").alias("volume"))
    return live.groupBy(*COUNT).agg(F.max(F.when(~late, delivery)).alias("applied"), F.count_if(late).alias("too_late"))


def start_live_totals(spark: SparkSession, folder: str, table: str, late_table: str, checkpoint: str,
                      grace_days: int = GRACE_DAYS, max_files_per_trigger: int | None = None,
                      available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Keep the applied deliveries in ``table`` and the too-late rows in ``late_table`` current."""
    live = feeds.read_feed(spark, folder, schema.LIVE_RAW, max_files_per_trigger=max_files_per_trigger)
    when = dict(available_now=available_now, processing_time=processing_time)
    return [
        totals.start_changelog(applied_deliveries(live, grace_days), COUNT, table, f"{checkpoint}/totals", **when),
        feeds.start_append(live.where(too_late(grace_days)), late_table, f"{checkpoint}/too_late", **when),
    ]


def live_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current volume, number of applied counts and too-late rows per signal and UTC day."""
    counts = totals.current_totals(spark, table, COUNT)
    return counts.groupBy("signal_id", F.to_date(utc_wall_clock("ts")).alias("day")).agg(
        total("applied.volume").alias("volume"), F.count("applied").alias("counts"), F.sum("too_late").alias("too_late")
    )
