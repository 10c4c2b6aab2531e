"""Per-signal daily series from the historical feed: averages, filled gaps and forecasts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def observed_days(counts: DataFrame) -> DataFrame:
    """Volume per signal and day that has one; exact repeats of a row count once.

    The rows are placed by signal and time first, which serves both the
    removal of repeats and the sums, so the feed is shuffled once.
    """
    placed = counts.where(F.col("volume").isNotNull()).repartition("signal_id", "ts").distinct()
    return placed.groupBy("signal_id", "ts").agg(F.sum("volume").alias("volume")).select(
        "signal_id", F.to_date("ts").alias("day"), "volume"
    )


def annual_average(days: DataFrame) -> DataFrame:
    """Annual average daily volume per signal, each weekday and each month of it weighing the same.

    Daily volumes are averaged per month and weekday, then over the months of
    each weekday, then over the weekdays.  ``days``, ``months`` and
    ``weekdays`` tell how much of the year was counted.
    """
    by_month = days.groupBy(
        "signal_id", F.year("day").alias("year"), F.weekday("day").alias("weekday"), F.month("day").alias("month")
    ).agg(F.avg("volume").alias("volume"), F.count(F.lit(1)).alias("days"))
    by_weekday = by_month.groupBy("signal_id", "year", "weekday").agg(
        F.avg("volume").alias("volume"), F.sum("days").alias("days"),
        # One bit for each month present, so that months can be counted across weekdays.
        F.bit_or(F.expr("shiftleft(1, month)")).alias("months"),
    )
    return by_weekday.groupBy("signal_id", "year").agg(
        F.avg("volume").alias("annual_average"), F.sum("days").alias("days"),
        F.bit_count(F.bit_or("months")).cast("int").alias("months"), F.count(F.lit(1)).cast("int").alias("weekdays"),
    )


def fill_gaps(days: DataFrame, reach_days: int = 28) -> DataFrame:
    """Every calendar day from a signal's first to its last observed one.

    A missing day gets the mean of the observed volumes on the same weekday
    at most ``reach_days`` before or after, or null if there are none.
    Estimates never feed other estimates.
    """
    following = F.lead("day").over(Window.partitionBy("signal_id").orderBy("day"))
    last = F.coalesce(F.date_sub(following, 1), F.col("day"))
    calendar = days.select("signal_id", "volume", F.col("day").alias("_from"), last.alias("_to")).select(
        "signal_id", "volume", "_from", F.explode(F.sequence("_from", "_to")).alias("day")
    )
    observed = F.col("day") == F.col("_from")
    known = calendar.select("signal_id", "day", F.when(observed, F.col("volume")).alias("volume"),
                            (~observed).alias("estimated"))
    near = (
        Window.partitionBy("signal_id", F.weekday("day")).orderBy(F.unix_date("day")).rangeBetween(-reach_days, reach_days)
    )
    return known.select(
        "signal_id", "day",
        F.when(F.col("estimated"), F.avg("volume").over(near)).otherwise(F.col("volume")).alias("volume"), "estimated",
    )


def forecast(days: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Forecast daily volumes from ``start`` to ``end``, beside the actual ones, from the days before ``start``.

    A forecast is the signal's median volume, times how the network's days of
    that month and of that weekday usually compare with their signals'
    medians.  Medians keep spikes and outages from shifting it.  Signals
    without history or without actual days have no rows.
    """
    past = days.where(F.col("day") < F.lit(start))
    levels = past.groupBy("signal_id").agg(F.median("volume").alias("level"))
    ratios = past.join(levels, "signal_id").select(
        F.month("day").alias("month"), F.weekday("day").alias("weekday"), F.try_divide("volume", "level").alias("ratio")
    )

    def usual(part: str) -> DataFrame:
        # At most twelve rows; the sketch of each merges across the whole network.
        return F.broadcast(ratios.groupBy(part).agg(F.percentile_approx("ratio", 0.5).alias(f"usual_{part}")))

    expected = F.col("level")
    for part in ("month", "weekday"):
        expected = expected * F.coalesce(f"usual_{part}", F.lit(1.0))
    actual = days.where(F.col("day").between(F.lit(start), F.lit(end))).select(
        "*", F.month("day").alias("month"), F.weekday("day").alias("weekday")
    )
    return (
        actual.join(levels, "signal_id").join(usual("month"), "month", "left").join(usual("weekday"), "weekday", "left")
        .select("signal_id", "day", "volume", F.greatest(expected, F.lit(0.0)).alias("forecast"))
    )


def expand_short_counts(days: DataFrame) -> DataFrame:
    """Annual average daily volume of signals counted for part of a year, from those counted throughout.

    Signals with every month and weekday of a year show how a weekday of a
    month usually compares with the year's average.  A short count's volumes
    are divided by that factor and averaged; days without a factor don't count.
    """
    years = annual_average(days).withColumn("full", (F.col("months") == 12) & (F.col("weekdays") == 7) & (F.col("annual_average") > 0))
    part = ["year", "month", "weekday"]
    dated = days.withColumns({"year": F.year("day"), "month": F.month("day"), "weekday": F.weekday("day")})
    counted = dated.join(years.select("signal_id", "year", "full", "annual_average"), ["signal_id", "year"])
    ratios = counted.where("full").groupBy("signal_id", *part).agg((F.avg("volume") / F.first("annual_average")).alias("ratio"))
    # At most 84 rows a year.
    factors = ratios.groupBy(*part).agg(F.avg("ratio").alias("factor")).where("factor > 0")
    usable = F.when(F.col("factor").isNotNull(), F.col("volume") / F.col("factor"))
    return counted.where("not full").join(factors, part, "left").groupBy("signal_id", "year").agg(
        F.count(F.lit(1)).alias("days"), F.count("factor").alias("used_days"), F.avg(usable).alias("estimate")
    )


def unusual_days(counts: DataFrame, weeks: int = 4) -> DataFrame:
    """Each city's volume per day beside what its signals' same weekdays in the weeks around it lead one to expect.

    A signal's expected volume is the median of its volumes on that weekday
    up to ``weeks`` weeks before and after.  A day compares only signals that
    have both figures, so a counter's outage doesn't make its city look
    quiet.  Exact repeats of a row count once.
    """
    once = counts.where(F.col("volume").isNotNull() & F.col("city").isNotNull()).distinct()
    volumes = once.groupBy("city", "signal_id", F.to_date("ts").alias("day")).agg(F.sum("volume").alias("volume"))
    weekday = Window.partitionBy("city", "signal_id", F.weekday("day")).orderBy(F.unix_date("day"))
    around = F.concat(*[F.collect_list("volume").over(weekday.rangeBetween(*span)) for span in ((-7 * weeks, -1), (1, 7 * weeks))])
    near = volumes.withColumn("near", F.array_sort(around)).where(F.size("near") > 0)
    n = F.size("near")
    median = (F.get("near", F.floor((n - 1) / 2).cast("int")) + F.get("near", F.floor(n / 2).cast("int"))) / 2
    return near.withColumn("expected", median).groupBy("city", "day").agg(
        F.count(F.lit(1)).alias("signals"), F.sum("volume").alias("volume"), F.sum("expected").alias("expected")
    ).withColumn("ratio", F.try_divide("volume", "expected"))
