"""How late the rows of the live feed arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def with_lag(live: DataFrame) -> DataFrame:
    """Add ``lag``: hours a row is behind the latest ``ts`` delivered strictly before it, at least 0.

    That latest ``ts`` is the greater of two: the one delivered in earlier
    hours, from a running maximum over one row per hour of delivery, and the
    one delivered earlier within the same hour, found hour by hour.
    """
    rows = live.select(
        "*", F.unix_micros("ts").alias("_ts"), F.unix_micros("delivered_at").alias("_at"),
    ).withColumn("_hour", F.floor(F.col("_at") / HOUR_MICROS))
    # One row per hour of the feed's life, so a single ordered pass stays small.
    earlier_hours = rows.groupBy("_hour").agg(F.max("_ts").alias("_latest")).select(
        "_hour",
        F.max("_latest").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    same_hour = Window.partitionBy("_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.col("_before"), F.max("_ts").over(same_hour))
    behind = F.greatest(F.coalesce(latest - F.col("_ts"), F.lit(0)), F.lit(0)) / HOUR_MICROS
    return rows.join(earlier_hours, "_hour").withColumn("lag", behind).drop("_hour", "_ts", "_at", "_before")


def feed_lateness(live: DataFrame) -> DataFrame:
    """Per signal: deliveries, median, 95th percentile and maximum delay, and how far rows fall behind the feed.

    A delay runs from the end of the counted hour to the delivery, in hours,
    and is negative when a clock runs ahead.  A stream that waits for the
    largest ``max_lag`` loses no row.
    """
    delay = (F.unix_micros("delivered_at") - F.unix_micros("ts") - F.lit(HOUR_MICROS)) / HOUR_MICROS
    return (
        with_lag(live).withColumn("delay", delay).groupBy("signal_id").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.percentile("delay", F.array(F.lit(0.5), F.lit(0.95))).alias("_q"),
            F.max("delay").alias("max_delay"), F.count_if(F.col("lag") > 0).alias("behind"), F.max("lag").alias("max_lag"),
        ).select("signal_id", "deliveries", F.col("_q")[0].alias("median_delay"), F.col("_q")[1].alias("p95_delay"),
                 "max_delay", "behind", "max_lag")
    )
