"""Jobs over the saved report requests, the study areas and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.numbers import exact_volume, round_volume
from footfall.operators import geo, requests
from footfall.plans import requests as batch
from footfall.schema import HISTORICAL, RECENT
from footfall.sources.tables import CuratedTables, Tables, tables_of


def invalid_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Saved requests that cannot be run as asked, one row per reason."""
    return requests.invalid_requests(tables_of(spark, folder).requests)


def distinct_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Saved requests with resubmissions collapsed."""
    return requests.distinct_requests(tables_of(spark, folder).requests)


def resolve_report_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The addresses every saved request selects from its areas and picks."""
    t = tables_of(spark, folder)
    return requests.resolve_selection(t.requests, t.sites)


def unmatched_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Picked addresses that select nothing, with the reason."""
    t = tables_of(spark, folder)
    return requests.unmatched_picks(t.requests, t.sites)


def sites_at_point(spark: SparkSession, folder: str) -> DataFrame:
    """Per request with a map click, the area-catalog rows at exactly that point."""
    t = tables_of(spark, folder)
    return requests.sites_at_clicks(t.requests, t.sites).select("request_id", "address", "city", "county")


def map_default_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses each request's map click or drawn area pre-selects."""
    t = tables_of(spark, folder)
    return requests.map_default_picks(t.requests, t.sites, t.study_areas)


def _requested_feeds(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Both feeds, read only for the days that valid requests ask for."""
    bounds = batch.date_bounds(t.requests)
    everything = (None, None)
    return t.hourly(*bounds.get(RECENT, everything)), t.daily(*bounds.get(HISTORICAL, everything))


def request_site_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded total per valid request and signal."""
    t = tables_of(spark, folder)
    if isinstance(t, CuratedTables) and t.summarised:
        return batch.request_site_totals_from_days(t.requests, t.sites, t.hourly_days(), t.daily())
    return batch.request_site_totals(t.requests, t.sites, *_requested_feeds(t))


def request_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Time series per valid request at the request's own unit."""
    t = tables_of(spark, folder)
    return batch.request_time_series(t.requests, t.sites, *_requested_feeds(t))


def request_box_plot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures per valid request and signal at the request's own unit and phase."""
    t = tables_of(spark, folder)
    return batch.request_box_plot_stats(t.requests, t.sites, *_requested_feeds(t))


def request_activity_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Hexagon cells of every valid request's activity map, with volumes and colour classes."""
    t = tables_of(spark, folder)
    return batch.request_activity_maps(t.requests, t.sites, *_requested_feeds(t))


def request_map_animations(spark: SparkSession, folder: str) -> DataFrame:
    """Volume per hexagon cell in each frame that every valid request's activity map plays through."""
    t = tables_of(spark, folder)
    return batch.request_map_animations(t.requests, t.sites, *_requested_feeds(t))


def request_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Headline total and sites with data per valid request."""
    t = tables_of(spark, folder)
    return batch.request_headlines(t.requests, t.sites, t.hourly(), t.daily_raw)


def report_request_bundle(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every valid request's report sections and return the manifest."""
    from footfall.sources.storage import new_work_dir

    t = tables_of(spark, folder)
    out = out or new_work_dir(spark, "reports")
    return batch.write_report_bundle(t.requests, t.sites, *_requested_feeds(t), out)


def request_csv_downloads(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every valid request's CSV downloads and list them with header and number of data lines."""
    from footfall.plans.request_downloads import write_request_downloads
    from footfall.sources.storage import new_work_dir

    t = tables_of(spark, folder)
    out = out or new_work_dir(spark, "request-downloads")
    return write_request_downloads(t.requests, t.sites, *_requested_feeds(t), out)


def _area_hourly(spark: SparkSession, folder: str):
    t = tables_of(spark, folder)
    inside = geo.sites_in_polygon(t.study_areas, t.sites)
    return t.hourly(), inside


def study_area_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per study area: sites inside it and their rounded total hourly volume."""
    counts, inside = _area_hourly(spark, folder)
    per_address = counts.groupBy("address").agg(F.sum(exact_volume("volume")).alias("volume"))
    volumes = per_address.join(inside, "address").groupBy("area_id").agg(F.sum("volume").alias("volume"))
    sites = inside.groupBy("area_id").agg(F.count_distinct("address").alias("sites"))
    return sites.join(volumes, "area_id", "left").select(
        "area_id", "sites", round_volume(F.coalesce("volume", F.lit(0).cast("decimal(28,6)"))).cast("double").alias("volume")
    )


def study_area_hour_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per study area, the mean network volume per hour of day across its sites."""
    from footfall.operators.network import member_hour_profile

    counts, inside = _area_hourly(spark, folder)
    return member_hour_profile(counts, inside, "area_id")
