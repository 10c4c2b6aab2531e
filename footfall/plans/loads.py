"""Load and publish jobs: curated tables, streams over the feeds and GeoJSON.

Each job writes under ``out`` (default: a new folder under the session's
``spark.checkpoint.dir``) and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.catalog import completed_catalog
from footfall.sources import ingest, recent, sinks
from footfall.sources.storage import new_work_dir
from footfall.sources.tables import DAILY, HOURLY, HOURLY_DAYS, LIVE, SITES, hourly_counts, table_stream_path, tables_of
from footfall.streaming import feeds, live, summaries, totals


def _stream_source(spark: SparkSession, folder, name: str) -> str:
    return table_stream_path(tables_of(spark, folder).folder, name)


def ingest_site_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The catalog without exact repeated rows, written as a table."""
    out = out or new_work_dir(spark, "catalog")
    return ingest.ingest_site_catalog(spark, tables_of(spark, folder).path(SITES), f"{out}/signal_sites")


def ingest_hourly_counts(spark: SparkSession, folder: str, out: str | None = None, site_groups: int = 1) -> DataFrame:
    """The hourly feed as a curated table of UTC wall-clock hours partitioned by day and, on request, by groups of sites."""
    out = out or new_work_dir(spark, "hourly")
    return ingest.ingest_hourly_counts(spark, tables_of(spark, folder).path(HOURLY), f"{out}/ped_hourly", site_groups=site_groups)


def ingest_daily_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The daily feed with parsed days; unusable day text goes to a quarantine table."""
    out = out or new_work_dir(spark, "daily")
    return ingest.ingest_daily_counts(
        spark, tables_of(spark, folder).path(DAILY), f"{out}/ped_daily", f"{out}/ped_daily_quarantine"
    )


def hourly_feed_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the hourly feed into the curated table until caught up; return the table."""
    out = out or new_work_dir(spark, "hourly-stream")
    table = f"{out}/ped_hourly"
    q = feeds.start_hourly_feed(spark, _stream_source(spark, folder, HOURLY), table, f"{out}/_checkpoint")
    q.awaitTermination()
    return ingest.read_curated_hourly(spark, table)


def summarise_hourly_days(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows, volume and first and last time of every site and day of the hourly feed, kept current as files arrive."""
    out = out or new_work_dir(spark, "hourly-days")
    table = f"{out}/{HOURLY_DAYS}"
    summaries.start_day_summary(spark, _stream_source(spark, folder, HOURLY), table, f"{out}/_{HOURLY_DAYS}_checkpoint").awaitTermination()
    return summaries.read_day_summary(spark, table)


def daily_feed_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the daily feed into the curated table and quarantine until caught up; return the table."""
    out = out or new_work_dir(spark, "daily-stream")
    table = f"{out}/ped_daily"
    queries = feeds.start_daily_feed(
        spark, _stream_source(spark, folder, DAILY), table, f"{out}/ped_daily_quarantine", f"{out}/_checkpoint"
    )
    for q in queries:
        q.awaitTermination()
    return ingest.read_curated_daily(spark, table)


def stream_site_daily_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running per-signal daily totals over the streamed hourly feed, once caught up."""
    out = out or new_work_dir(spark, "daily-totals")
    table = f"{out}/site_daily_totals"
    q = totals.start_site_daily_totals(spark, _stream_source(spark, folder, HOURLY), table, f"{out}/_checkpoint")
    q.awaitTermination()
    return totals.site_daily_totals(spark, table)


def stream_headline_metrics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running network headline over the streamed hourly feed, once caught up."""
    out = out or new_work_dir(spark, "headline")
    table = f"{out}/address_totals"
    q = totals.start_address_totals(spark, _stream_source(spark, folder, HOURLY), table, f"{out}/_checkpoint")
    q.awaitTermination()
    return totals.headline(spark, table)


def live_daily_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily totals per signal over the streamed live feed, revisions applied, once caught up."""
    out = out or new_work_dir(spark, "live-totals")
    table = f"{out}/applied_counts"
    for q in live.start_live_totals(
        spark, _stream_source(spark, folder, LIVE), table, f"{out}/too_late_rows", f"{out}/_checkpoint"
    ):
        q.awaitTermination()
    return live.live_daily_totals(spark, table)


def sites_geojson(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Catalog rows as GeoJSON features; also writes one FeatureCollection file."""
    out = out or new_work_dir(spark, "geojson")
    features = sinks.site_features(tables_of(spark, folder).sites)
    sinks.write_feature_collection(features, f"{out}/sites.geojson")
    return features


def complete_site_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The catalog completed with the counted addresses it lacks, written as a table."""
    t = tables_of(spark, folder)
    feeds = [feed.select("address", "city", "lat", "lon") for feed in (t.hourly_raw, t.daily_raw)]
    target = f"{out or new_work_dir(spark, 'completed-catalog')}/completed_sites"
    completed_catalog(t.sites, feeds[0].unionByName(feeds[1])).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def refresh_recent_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The last year of hourly counts with all live deliveries merged in; the table at ``out`` is made or brought up to date."""
    t = tables_of(spark, folder)
    table = f"{out or new_work_dir(spark, 'recent')}/recent_counts"
    live = hourly_counts(t.live, "delivered_at")
    return recent.refresh_recent(spark, table, None if recent.exists(spark, table) else t.hourly(), live)
