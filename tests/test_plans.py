"""Physical plans: filters reach the scan, selections broadcast, nothing runs in Python."""

import contextlib
import io
import re

import pytest

from footfall.plans import catalog, dashboard, network
from tests.test_statements import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")

WRITING = {"ingest_site_catalog", "ingest_hourly_counts", "ingest_daily_counts", "hourly_feed_stream",
           "daily_feed_stream", "stream_site_daily_totals", "stream_headline_metrics"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITING))
def test_no_python_in_plans(spark, folder_small, name):
    text = plan_text(JOBS[name](spark, folder_small))
    assert not any(node in text for node in PYTHON_NODES), name


def test_selection_pushes_dates_and_broadcasts_sites(spark, folder_small):
    text = plan_text(dashboard.hour_of_day_profile(spark, folder_small))
    assert "GreaterThanOrEqual(ts," in text and "LessThan(ts," in text
    assert "EqualTo(county,Bristlecone)" in text
    assert "BroadcastHashJoin LeftSemi" in text
    assert "ReadSchema: struct<address:string,ts:timestamp,volume:double>" in text


def test_daily_bounds_reach_the_scan(spark, folder_small):
    text = plan_text(dashboard.time_series_historical(spark, folder_small))
    assert "GreaterThanOrEqual(ts,2019-01-01)" in text and "LessThanOrEqual(ts,2021-12-31)" in text


def test_request_rows_join_broadcasts_targets(spark, folder_small):
    text = plan_text(catalog.request_site_totals(spark, folder_small))
    assert "BroadcastHashJoin Inner" in text


def test_polygon_join_is_an_equi_join(spark, folder_small):
    text = plan_text(dashboard.sites_in_polygon(spark, folder_small))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_network_jobs_aggregate_partially(spark, folder_small):
    text = plan_text(network.network_weekly_series(spark, folder_small))
    assert text.count("HashAggregate") >= 2


def test_curated_table_prunes_days(spark, folder_small, tmp_path):
    import datetime as dt
    import os

    from footfall.sources.ingest import ingest_hourly_counts, read_curated_hourly

    path = str(tmp_path / "hourly")
    ingest_hourly_counts(spark, os.path.join(folder_small, "ped_hourly.parquet"), path)
    bounded = read_curated_hourly(spark, path, dt.date(2022, 3, 1), dt.date(2022, 3, 31))
    text = plan_text(bounded)
    assert re.search(r"PartitionFilters: \[isnotnull\(day#\d+\), \(day#\d+ >= 2022-03-01\)", text)
    days = {r[0] for r in bounded.select("day").distinct().collect()}
    assert min(days) >= dt.date(2022, 3, 1) and max(days) <= dt.date(2022, 3, 31)
