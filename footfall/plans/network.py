"""Whole-feed jobs: calendar labels, network series, profiles and data quality.

Each job takes a Spark session and a folder of tables and reads whole
tables, so its work grows with the feeds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.numbers import round_volume, volume_label
from footfall.functions.phases import phase_label, phase_number
from footfall.functions.time import calendar_parts as calendar_parts_of
from footfall.functions.time import (
    date_label,
    day_end,
    day_start,
    epoch_millis,
    ntz_text,
    time_bucket,
    utc_wall_clock,
)
from footfall.operators import daily, lateness, nearest, network, quality
from footfall.sources.tables import hourly_counts, tables_of

def _distinct_hours(spark: SparkSession, folder: str) -> DataFrame:
    return tables_of(spark, folder).hourly().select("ts").distinct()


def time_bucket_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct hour of the hourly feed with its label under each time unit."""
    return _distinct_hours(spark, folder).select(
        "ts",
        *[time_bucket("ts", u).alias(f"{u.lower()}_label") for u in ("Hour", "Day", "Week", "Month", "Year")],
    )


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct hour of the hourly feed split into calendar parts and English names."""
    return _distinct_hours(spark, folder).select("ts", *calendar_parts_of("ts"))


def normalize_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved request's inclusive time bounds and its submission time as UTC wall clock."""
    return tables_of(spark, folder).requests.select(
        "request_id",
        day_start("start_date").alias("start_ts"),
        day_end("end_date").alias("end_ts"),
        utc_wall_clock("submitted_at").alias("submitted_utc"),
    )


def format_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved request's dates as text, display label and epoch milliseconds."""
    ms = epoch_millis("start_date")
    return tables_of(spark, folder).requests.select(
        "request_id",
        F.col("start_date").cast("string").alias("start_text"),
        date_label(F.col("start_date")).alias("start_label"),
        ms.alias("start_ms"),
        (ms + F.lit(86_400_000)).alias("next_day_ms"),
        ntz_text(utc_wall_clock("submitted_at")).alias("submitted_text"),
    )


def round_volume_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct hourly volume rounded half to even, with its thousands-separated label."""
    vols = tables_of(spark, folder).hourly().where(F.col("volume").isNotNull()).select("volume").distinct()
    return vols.select("volume", round_volume("volume").alias("rounded"), volume_label("volume").alias("label"))


def compact_number(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded total per signal over the hourly feed, with its compact label."""
    return network.compact_totals(tables_of(spark, folder).hourly())


def phase_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct phase choice of the saved requests as a number and back as a label."""
    phases = tables_of(spark, folder).requests.select("phase").distinct()
    return phases.select("phase", phase_number("phase").alias("phase_number")).select(
        "phase", "phase_number", phase_label("phase_number").alias("label")
    )


def city_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded volume and reporting signals per city and day."""
    return network.city_daily_totals(tables_of(spark, folder).hourly())


def network_weekly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rounded volume for every signal and address of the hourly feed."""
    return network.network_series(tables_of(spark, folder).hourly(), "Week")


def network_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rounded volume for every signal and address of the daily feed."""
    return network.network_series(tables_of(spark, folder).daily(), "Month")


def site_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly volume per signal from the daily feed with the change on the previous year."""
    return network.site_year_over_year(tables_of(spark, folder).daily())


def top_sites_by_city(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five busiest signals of each city over the hourly feed."""
    return network.top_sites_by_city(tables_of(spark, folder).hourly(), k)


def phase_share_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Each phase's share of every signal's volume."""
    return network.phase_share_by_site(tables_of(spark, folder).hourly())


def hourly_daily_reconciliation(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Per signal and day of ``year``: the hourly feed's sum beside the daily feed's."""
    t = tables_of(spark, folder)
    start, end = _dt.date(year, 1, 1), _dt.date(year, 12, 31)
    return network.hourly_daily_reconciliation(t.hourly(start, end), t.daily(start, end))


def county_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per county, mean network volume per hour of day over all hourly data."""
    t = tables_of(spark, folder)
    return network.county_hour_profile(t.hourly(), t.sites)


def city_month_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, mean daily volume per calendar month over the daily feed, empty days as 0."""
    return network.city_month_profiles(tables_of(spark, folder).daily())


def approx_site_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per signal: days, exact mean and approximate quartiles of daily sums of the hourly feed."""
    return network.approx_site_quartiles(tables_of(spark, folder).hourly())


def approx_distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Per city: approximate number of addresses with data and exact row count."""
    return network.approx_distinct_addresses(tables_of(spark, folder).hourly())


def site_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Data coverage of every signal in the hourly feed."""
    return quality.site_coverage(tables_of(spark, folder).hourly())


def site_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Signals whose address, city or position varies across their hourly rows."""
    return quality.site_attribute_conflicts(tables_of(spark, folder).hourly_raw)


def repeated_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows delivered more than once, as stored, with their number of copies."""
    return quality.repeated_count_rows(tables_of(spark, folder).hourly_raw)


def catalog_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses only in the feeds or only in the catalog."""
    t = tables_of(spark, folder)
    return quality.catalog_count_mismatch(t.sites, t.hourly_raw, t.daily_raw)


def hourly_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly estimates outside their signal's box-plot whiskers over the whole feed."""
    return quality.hourly_outliers(tables_of(spark, folder).hourly())


def site_profile_clusters(spark: SparkSession, folder: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Signals grouped by the shape of their hour-of-day and weekday profiles (k-means)."""
    from footfall.operators.clusters import cluster_profiles

    return cluster_profiles(network.profile_features(tables_of(spark, folder).hourly()), k, seed)



def address_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Feed addresses that differ from a catalog address only in case or spacing."""
    t = tables_of(spark, folder)
    return quality.address_variants(t.sites, t.hourly_raw, t.daily_raw)


def signal_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Signals whose reported position changed during the hourly feed."""
    return quality.signal_moves(tables_of(spark, folder).hourly())


def daily_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Daily feed rows with unusable day text, each with the reason, as the loader quarantines them."""
    from footfall.sources.ingest import split_daily

    return split_daily(tables_of(spark, folder).daily_raw)[1]


def site_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per signal: shares of null estimates, repeats, outliers and missing days, conflicts and a score."""
    t = tables_of(spark, folder)
    return quality.site_quality_scores(t.hourly(), t.hourly_raw)


def seasonal_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean network volume per calendar quarter and hour of day over the whole hourly feed."""
    from footfall.operators.profiles import seasonal_hour_profile as by_quarter

    return by_quarter(tables_of(spark, folder).hourly())


def annual_average_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Annual average daily volume per signal and year, balanced over weekdays and months."""
    return daily.annual_average(daily.observed_days(tables_of(spark, folder).daily()))


def gap_filled_daily_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Every signal's daily series with the days its counter was out estimated from the same weekday."""
    return daily.fill_gaps(daily.observed_days(tables_of(spark, folder).daily()))


def daily_volume_forecast(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Every signal's daily volumes of ``year`` beside a forecast from the years before."""
    days = daily.observed_days(tables_of(spark, folder).daily())
    return daily.forecast(days, _dt.date(year, 1, 1), _dt.date(year, 12, 31))


def nearest_counted_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The three nearest counted sites of every catalog site without counts."""
    t = tables_of(spark, folder)
    addresses = t.hourly_raw.select("address").distinct().unionByName(t.daily_raw.select("address").distinct())
    counted, silent = nearest.counted_and_silent(t.sites, addresses)
    return nearest.nearest_sites(silent, counted)


def live_feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per signal, how late its counts arrive and how far they fall behind the feed."""
    return lateness.feed_lateness(tables_of(spark, folder).live)


def expanded_short_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Annual average daily volumes estimated for signals counted for only part of a year."""
    return daily.expand_short_counts(daily.observed_days(tables_of(spark, folder).daily()))


def unusual_city_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's daily volume beside what its season and weekday lead one to expect."""
    return daily.unusual_days(tables_of(spark, folder).daily())


def counter_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of days without counts of a signal, across the hourly and the live feed."""
    t = tables_of(spark, folder)
    return quality.counter_outages(t.hourly(), hourly_counts(t.live))
