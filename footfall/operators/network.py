"""Network-wide analyses over whole feeds: per city, county, signal and period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import compact_number, exact_volume, round_volume, rounded_total, total
from footfall.operators.series import dense_daily_totals, time_series
from footfall.operators.stats import approx_quartiles


def city_daily_totals(counts: DataFrame) -> DataFrame:
    """Rounded volume and number of reporting signals per city and UTC date (null city left out)."""
    per_signal = (
        counts.where(F.col("city").isNotNull())
        .groupBy("city", F.to_date("ts").alias("day"), "signal_id")
        .agg(F.sum(exact_volume("volume")).alias("volume"))
    )
    return per_signal.groupBy("city", "day").agg(
        rounded_total().alias("volume"),
        F.count(F.lit(1)).alias("signals"),
    )


def network_series(counts: DataFrame, unit: str) -> DataFrame:
    """Rounded volume per signal, address and bucket over a whole feed."""
    return time_series(counts, unit)


def member_day_sums(counts: DataFrame, membership: DataFrame, group: str, keys: Sequence[str]) -> DataFrame:
    """Per group and ``keys``: the total ``volume`` and the number of ``days`` with rows.

    ``membership`` pairs each group with its addresses; a row counts for
    every group listing its address.  Per address and ``keys``, 64 days are
    one row with their volume and a bit for each day that has rows, so the
    membership join copies a few such rows instead of every hour or day.
    """
    number = F.unix_date(F.to_date("ts"))
    present = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(64)))
    per_address = counts.groupBy("address", *keys, F.floor(number / 64).alias("span")).agg(
        F.sum("volume").alias("volume"), F.bit_or(present).alias("days")
    )
    joined = per_address.join(membership.select(group, "address").distinct(), "address")
    return (
        joined.groupBy(group, *keys, "span").agg(F.sum("volume").alias("volume"), F.bit_count(F.bit_or("days")).alias("days"))
        .groupBy(group, *keys).agg(F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"), F.sum("days").alias("days"))
    )


def member_hour_profile(counts: DataFrame, membership: DataFrame, group: str) -> DataFrame:
    """Per group, the mean network volume per hour of day over date-hour pairs with rows (see :func:`member_day_sums`)."""
    sums = member_day_sums(counts.withColumn("hour", F.hour("ts").cast("int")), membership, group, ["hour"])
    return sums.select(group, "hour", round_volume(F.col("volume").cast("double") / F.col("days")).alias("avg_volume"))


def county_hour_profile(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Per county, the mean network volume per hour of day over date-hour pairs with rows."""
    membership = sites.where(F.col("county").isNotNull()).select("county", "address")
    return member_hour_profile(counts, membership, "county")


def city_month_profiles(counts: DataFrame) -> DataFrame:
    """Per city, mean daily volume per calendar month over its whole span, empty days as 0."""
    rows = counts.where(F.col("city").isNotNull())
    return (
        dense_daily_totals(rows, ["city"])
        .groupBy("city", F.month("day").alias("month"))
        .agg(round_volume(F.avg("volume")).alias("avg_volume"))
        .select("city", F.col("month").cast("int").alias("month"), "avg_volume")
    )


def site_year_over_year(counts: DataFrame) -> DataFrame:
    """Rounded yearly volume and days with data per signal, with the change on the previous year."""
    # Summing per day first makes the day count a plain count and keeps sums exact.
    per_day = counts.groupBy("signal_id", F.to_date("ts").alias("day")).agg(
        F.sum(exact_volume("volume")).alias("volume")
    )
    yearly = per_day.groupBy("signal_id", F.year("day").alias("year")).agg(
        rounded_total().alias("volume"),
        F.count(F.lit(1)).alias("days"),
    )
    before = F.lag(F.struct("year", "volume")).over(Window.partitionBy("signal_id").orderBy("year"))
    # An earlier year counts only if it is the year before.
    return (
        yearly.withColumn("_before", before)
        .withColumn("prev_volume", F.when(F.col("_before.year") == F.col("year") - 1, F.col("_before.volume")))
        .select(
            "signal_id", F.col("year").cast("int").alias("year"), "volume", "days", "prev_volume",
            F.try_divide(F.col("volume") - F.col("prev_volume"), F.nullif("prev_volume", F.lit(0.0))).alias("change"),
        )
    )


def top_sites_by_city(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` signals of each city with the largest rounded total (ties: smaller id first)."""
    totals = (
        counts.where(F.col("city").isNotNull())
        .groupBy("city", "signal_id")
        .agg(rounded_total().alias("volume"))
    )
    ranked = totals.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("city").orderBy(F.desc("volume"), "signal_id")).cast("int"),
    )
    return ranked.where(F.col("rank") <= k).select("city", "rank", "signal_id", "volume")


def phase_share_by_site(counts: DataFrame) -> DataFrame:
    """Each phase's volume and share of its signal's total (null phase is a group)."""
    per_phase = counts.groupBy("signal_id", "phase").agg(total().alias("volume"))
    signal_total = F.sum("volume").over(Window.partitionBy("signal_id"))
    return per_phase.select(
        "signal_id", "phase", "volume",
        F.try_divide(F.col("volume"), F.nullif(signal_total, F.lit(0.0))).alias("share"),
    )


def hourly_daily_reconciliation(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Per signal and day, the hourly feed's daily sum beside the daily feed's, with diff and ratio."""
    h = hourly.groupBy("signal_id", F.to_date("ts").alias("day")).agg(total().alias("hourly_volume"))
    d = daily.groupBy("signal_id", F.to_date("ts").alias("day")).agg(total().alias("daily_volume"))
    both = h.join(d, ["signal_id", "day"], "full_outer")
    return both.select(
        "signal_id", "day", "hourly_volume", "daily_volume",
        (F.col("daily_volume") - F.col("hourly_volume")).alias("diff"),
        F.try_divide(F.col("daily_volume"), F.nullif("hourly_volume", F.lit(0.0))).alias("ratio"),
    )


def approx_site_quartiles(counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per signal: number of dates, exact mean and approximate quartiles of daily sums."""
    daily = counts.groupBy("signal_id", F.to_date("ts").alias("day")).agg(total().alias("volume"))
    return approx_quartiles(daily, ["signal_id"], accuracy)


def approx_distinct_addresses(counts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per city (null is a group): approximate distinct addresses and the exact row count."""
    return counts.groupBy("city").agg(
        F.approx_count_distinct("address", rsd).alias("sites"),
        F.count(F.lit(1)).alias("rows"),
    )


def compact_totals(counts: DataFrame) -> DataFrame:
    """Rounded total per signal with its compact label (``1.2 K``)."""
    return (
        counts.groupBy("signal_id").agg(rounded_total().alias("total"))
        .select("signal_id", "total", compact_number("total").alias("label"))
    )


def profile_features(counts: DataFrame) -> DataFrame:
    """Per signal, its hour-of-day and weekday volume shape as 31 shares.

    Shares of the signal's mean hourly volume per hour (24) and of its mean
    daily volume per weekday (7), each set summing to 1, so busy and quiet
    intersections with the same rhythm get the same features.
    """
    hours = hour_of_day_profile_raw(counts, ["signal_id"])
    h_total = F.sum("avg_volume").over(Window.partitionBy("signal_id"))
    hours = hours.select("signal_id", F.concat(F.lit("h"), F.col("hour")).alias("name"),
                         F.try_divide("avg_volume", F.nullif(h_total, F.lit(0.0))).alias("share"))
    days = (
        counts.groupBy("signal_id", F.to_date("ts").alias("day")).agg(total().alias("volume"))
        .groupBy("signal_id", F.weekday("day").alias("dow")).agg(F.avg("volume").alias("avg_volume"))
    )
    d_total = F.sum("avg_volume").over(Window.partitionBy("signal_id"))
    days = days.select("signal_id", F.concat(F.lit("d"), F.col("dow")).alias("name"),
                       F.try_divide("avg_volume", F.nullif(d_total, F.lit(0.0))).alias("share"))
    names = [f"h{h}" for h in range(24)] + [f"d{d}" for d in range(7)]
    wide = hours.unionByName(days).groupBy("signal_id").pivot("name", names).agg(F.first("share"))
    return wide.select("signal_id", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names])


def hour_of_day_profile_raw(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unrounded mean volume per hour of day over the date-hour pairs with rows."""
    keys = list(keys)
    return (
        counts.groupBy(*keys, F.to_date("ts").alias("day"), F.hour("ts").alias("hour"))
        .agg(total().alias("volume"))
        .groupBy(*keys, "hour").agg(F.avg("volume").alias("avg_volume"))
    )

