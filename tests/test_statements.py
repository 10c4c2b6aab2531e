"""Every job with a DuckDB statement gives the same rows as that statement."""

import os

import pytest

from footfall.plans import catalog, dashboard, loads, network
from footfall.plans.statements import ALL
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from footfall.functions.time import utc_wall_clock
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_root


def as_utc(df):
    """Instants as UTC wall clock, so the pandas view does not depend on the session zone."""
    return df.select(*[
        utc_wall_clock(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ])

JOBS = {
    "time_bucket": network.time_bucket_labels,
    "calendar_parts": network.calendar_parts,
    "normalize_time": network.normalize_time,
    "format_time": network.format_time,
    "round_volume": network.round_volume_labels,
    "compact_number": network.compact_number,
    "phase_label": network.phase_labels,
    "filter_map_rows": dashboard.filter_map_rows,
    "map_points": dashboard.map_points,
    "map_center": dashboard.map_center,
    "hex_bins": dashboard.hex_bins,
    "quantile_classes": dashboard.quantile_classes,
    "map_time_frames": dashboard.map_time_frames,
    "hour_of_day_profile": dashboard.hour_of_day_profile,
    "day_of_week_profile": dashboard.day_of_week_profile,
    "weekday_hour_profile": dashboard.weekday_hour_profile,
    "month_of_year_profile": dashboard.month_of_year_profile,
    "avg_daily_by_site": dashboard.avg_daily_by_site,
    "describe_by_site": dashboard.describe_by_site,
    "box_plot_stats": dashboard.box_plot_stats,
    "time_extent": dashboard.time_extent,
    "distinct_signals": dashboard.distinct_signals,
    "county_hour_profile": network.county_hour_profile,
    "sites_in_areas": dashboard.sites_in_areas,
    "search_sites": dashboard.search_sites,
    "area_options": dashboard.area_options,
    "phase_options": dashboard.phase_options,
    "counts_for_sites": dashboard.counts_for_sites,
    "filter_counts": dashboard.filter_counts,
    "sites_extent": dashboard.sites_extent,
    "time_series": dashboard.time_series,
    "time_series_historical": dashboard.time_series_historical,
    "site_table": dashboard.site_table,
    "display_table": dashboard.display_table,
    "totals_by_site": dashboard.totals_by_site,
    "share_by_site": dashboard.share_by_site,
    "trailing_range": dashboard.trailing_range,
    "dense_daily_totals": dashboard.dense_daily_totals,
    "headline_metrics": dashboard.headline_metrics,
    "city_daily_totals": network.city_daily_totals,
    "network_weekly_series": network.network_weekly_series,
    "network_monthly_series": network.network_monthly_series,
    "site_year_over_year": network.site_year_over_year,
    "top_sites_by_city": network.top_sites_by_city,
    "phase_share_by_site": network.phase_share_by_site,
    "hourly_daily_reconciliation": network.hourly_daily_reconciliation,
    "site_coverage": network.site_coverage,
    "catalog_count_mismatch": network.catalog_count_mismatch,
    "site_attribute_conflicts": network.site_attribute_conflicts,
    "repeated_count_rows": network.repeated_count_rows,
    "city_month_profiles": network.city_month_profiles,
    "hourly_outliers": network.hourly_outliers,
    "invalid_requests": catalog.invalid_requests,
    "distinct_requests": catalog.distinct_requests,
    "resolve_report_selection": catalog.resolve_report_selection,
    "unmatched_picks": catalog.unmatched_picks,
    "request_site_totals": catalog.request_site_totals,
    "request_time_series": catalog.request_time_series,
    "ingest_site_catalog": loads.ingest_site_catalog,
    "ingest_hourly_counts": loads.ingest_hourly_counts,
    "ingest_daily_counts": loads.ingest_daily_counts,
    "hourly_feed_stream": loads.hourly_feed_stream,
    "daily_feed_stream": loads.daily_feed_stream,
    "stream_site_daily_totals": loads.stream_site_daily_totals,
    "stream_headline_metrics": loads.stream_headline_metrics,
    "address_variants": network.address_variants,
    "signal_moves": network.signal_moves,
    "daily_quarantine": network.daily_quarantine,
    "site_quality_scores": network.site_quality_scores,
    "sites_in_polygon": dashboard.sites_in_polygon,
    "study_area_totals": catalog.study_area_totals,
    "study_area_hour_profiles": catalog.study_area_hour_profiles,
    "map_default_picks": catalog.map_default_picks,
    "sites_at_point": catalog.sites_at_point,
    "coerce_numeric": dashboard.coerce_numeric,
    "request_headlines": catalog.request_headlines,
    "request_box_plot_stats": catalog.request_box_plot_stats,
    "request_activity_maps": catalog.request_activity_maps,
    "annual_average_daily_volume": network.annual_average_daily_volume,
    "gap_filled_daily_volumes": network.gap_filled_daily_volumes,
    "nearest_counted_sites": network.nearest_counted_sites,
    "live_feed_lateness": network.live_feed_lateness,
    "live_daily_totals": loads.live_daily_totals,
    "seasonal_hour_profile": network.seasonal_hour_profile,
    "request_map_animations": catalog.request_map_animations,
    "counter_outages": network.counter_outages,
    "unusual_city_days": network.unusual_city_days,
    "expanded_short_counts": network.expanded_short_counts,
    "complete_site_catalog": loads.complete_site_catalog,
    "refresh_recent_counts": loads.refresh_recent_counts,
}

#: Result columns rounded half to even from a float sum, where a sum that
#: lands within float error of .5 may round either way.
ROUNDED = {"volume", "avg_volume", "mean", "std", "min", "p25", "p50", "p75", "max", "total", "rounded",
           "prev_volume", "q1", "median", "q3", "lower_whisker", "upper_whisker"}

#: Label columns derived from a rounded value (they follow a tie either way).
DERIVED = {"label", "change", "share"}


def test_every_statement_has_a_job():
    assert set(ALL) <= set(JOBS)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ALL))
def test_job_matches_statement(spark, name, tables):
    folder = os.path.join(data_root(), tables)
    job = JOBS[name]
    got = as_utc(job(spark, folder)).toPandas()
    want = duckdb_result(folder, ALL[name])
    rounded = set(ROUNDED) | DERIVED
    if name == "headline_metrics":
        got = got[["total", "sites"]]
    # Totals are summed exactly on both sides; means of sums may still land
    # within float error of a half and round either way.
    assert_same(got, want, rounded=rounded, max_tie_share=0.01)
