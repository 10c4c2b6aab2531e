"""Batch answers to saved requests on a feed made up for the test."""

import datetime as dt
import re

import pytest

from footfall.operators import running, series
from footfall.plans import requests as batch
from footfall.schema import COUNTS, REPORT_REQUESTS, SITES

HOUR = dt.timedelta(hours=1)
NEW_YEAR = dt.datetime(2022, 1, 1)


@pytest.fixture(scope="module")
def feed(spark):
    # Two signals at P and one at Q; day 3 has no rows, one volume is missing, and some rows have no phase.
    rows = [
        (1, "P", NEW_YEAR, 2, 1.25), (1, "P", NEW_YEAR + 5 * HOUR, 2, 2.0), (1, "P", NEW_YEAR + 25 * HOUR, 2, 4.0),
        (1, "P", NEW_YEAR + 73 * HOUR, 2, 8.5), (1, "P", NEW_YEAR + 26 * HOUR, None, 16.0), (2, "P", NEW_YEAR + 27 * HOUR, 4, None),
        (3, "Q", NEW_YEAR + 24 * HOUR - HOUR / 60, -1, 32.0), (4, "elsewhere", NEW_YEAR, 2, 64.0),
    ]
    return spark.createDataFrame([(s, a, "C", 1.0, 1.0, t, p, v) for s, a, t, p, v in rows], COUNTS)


def ask(spark, *requests):
    rows = [(i, None, "recent", ["All"], addresses, None, None, None, NEW_YEAR.date() + dt.timedelta(start), NEW_YEAR.date() + dt.timedelta(end), phase, unit)
            for i, (addresses, start, end, phase, unit) in enumerate(requests)]
    return spark.createDataFrame(rows, REPORT_REQUESTS)


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame([("P", "C", "N", 1.0, 1.0), ("Q", "C", "N", 1.0, 1.0)], SITES)


def test_totals_are_differences_of_running_totals(spark, feed, sites):
    asked = ask(spark, (["All"], 0, 9, "All", "Day"), (["P"], 1, 1, "All", "Day"), (["P"], 1, 3, "Phase 2", "Day"), (["P"], 2, 2, "All", "Day"), (["Q"], -9, 0, "Phase -1", "Day"))
    got = {tuple(r) for r in batch.request_site_totals(asked, sites, feed, feed.where("false")).collect()}
    assert got == {(0, 1, 32.0), (0, 2, 0.0), (0, 3, 32.0), (1, 1, 20.0), (1, 2, 0.0), (2, 1, 12.0), (4, 3, 32.0)}


def test_summaries_of_parts_add_up(spark, feed):
    parts = running.day_summary(feed.where("volume < 5")).unionByName(running.day_summary(feed.where("volume >= 5 or volume is null")))
    assert sorted(map(repr, running.merge_summaries(parts).collect())) == sorted(map(repr, running.day_summary(feed).select(*running.merge_summaries(parts).columns).collect()))


@pytest.mark.parametrize("answer", [batch.request_site_totals, batch.request_time_series, batch.request_box_plot_stats, batch.request_activity_maps])
@pytest.mark.parametrize("phase", ["Phase 99999999999", "Phase 12"])
def test_a_phase_that_never_occurs_selects_nothing(spark, feed, sites, answer, phase):
    asked = ask(spark, (["P"], 0, 9, phase, "Day"), (["P"], 0, 9, phase, "Hour"), (["P"], 0, 9, "Phase 2", "Day"))
    assert {r.request_id for r in answer(asked, sites, feed, feed.where("false")).collect()} == {2}


def test_infinite_volumes_never_vanish(spark):
    from pyspark.sql import functions as F

    from footfall.functions.numbers import exact_volume, rounded_total

    rows = spark.createDataFrame([(1, float("inf")), (1, 5.0), (2, 2.5), (2, None), (3, None), (4, float("-inf")), (4, float("inf"))], "k int, volume double")
    got = {r.k: r.volume for r in rows.groupBy("k").agg(rounded_total().alias("volume")).collect()}
    assert (got[1], got[2], got[3]) == (float("inf"), 2.0, 0.0) and got[4] != got[4]
    with pytest.raises(Exception, match="infinite volume"):
        rows.agg(F.sum(exact_volume())).collect()


def groupings(frame):
    """The columns that each aggregate of a query groups by."""
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    return [set(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"Aggregate \[(.*?)\], \[", plan)]


def test_sites_of_a_batch_are_found_without_gathering_pairs(spark, sites):
    targets = batch.request_targets(ask(spark, (["All"], 0, 9, "All", "Day"), (["Q", "Q"], 0, 9, "All", "Day")), sites)
    assert sorted((r.request_id, r.address) for r in targets.collect()) == [(0, "P"), (0, "Q"), (1, "Q")]
    assert not any({"request_id", "address"} <= keys for keys in groupings(targets))


@pytest.fixture(scope="module")
def mapped(spark):
    # Made up: two phases share an hour, one time is off the hour, and one lies in the day's last microsecond.
    late = NEW_YEAR + 24 * HOUR - dt.timedelta(microseconds=1)
    rows = [(NEW_YEAR, 2, 1.0), (NEW_YEAR, 4, 2.0), (NEW_YEAR + HOUR, 2, 4.0), (NEW_YEAR + HOUR / 2, 2, 8.0), (NEW_YEAR + 7 * HOUR, -1, 16.0), (late, 2, 32.0), (late - HOUR, 2, None)]
    return spark.createDataFrame([(1, "P", "C", 39.5, -111.5, t, p, v) for t, p, v in rows], COUNTS)


def test_map_frames_count_points_without_grouping_by_time(spark, mapped, sites):
    asked = ask(spark, (["P"], 0, 0, "All", "Day"), (["P"], 0, 1, "Phase 2", "Day"), (["P"], 0, 0, "Phase -1", "Day"))
    frames = batch.request_map_animations(asked, sites, mapped, mapped.where("false"))
    first = {(r.request_id, r.points, r.volume) for r in frames.collect() if r.frame_start == NEW_YEAR}
    assert first == {(0, 4, 15.0), (1, 5, 45.0), (2, 1, 16.0)}
    assert not any("ts" in keys for keys in groupings(frames))


def test_activity_maps_count_points_without_grouping_by_time(spark, mapped, sites):
    asked = ask(spark, (["P"], 0, 0, "All", "Day"), (["P"], 0, 1, "All", "Day"))
    cells = batch.request_activity_maps(asked, sites, mapped, mapped.where("false"))
    assert {(r.request_id, r.points, r.volume) for r in cells.collect()} == {(0, 4, 15.0), (1, 5, 47.0)}
    assert not any("ts" in keys for keys in groupings(cells))


def rows_moved(plan):
    """Rows that each exchange of a query that has run passed on."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return rows_moved(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return rows_moved(plan.plan())
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if kind == "ShuffleExchangeExec" else []
    return own + [n for i in range(plan.children().size()) for n in rows_moved(plan.children().apply(i))]


def test_maps_move_few_rows_however_hours_are_spread_over_files(spark, sites, tmp_path):
    # Made up: each of four files holds every fourth hour of 20 days.
    for first in range(4):
        rows = [(1, "P", "C", 39.5, -111.5, NEW_YEAR + h * HOUR, 2, 1.0) for h in range(first, 480, 4)]
        spark.createDataFrame(rows, COUNTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    spread = spark.read.schema(COUNTS).parquet(str(tmp_path / "feed"))
    found = batch.request_activity_maps(ask(spark, (["P"], 0, 19, "All", "Day")), sites, spread, spread.where("false"))
    assert {r.request_id for r in found.collect()} == {0}
    assert 0 < max(rows_moved(found._jdf.queryExecution().executedPlan())) <= 20


@pytest.mark.parametrize("answer", [batch.request_site_totals, batch.request_activity_maps, batch.request_headlines])
def test_what_is_stored_of_a_batch_does_not_grow_with_requests_times_sites(spark, feed, monkeypatch, answer):
    many = spark.createDataFrame([(f"site {i}", "C", "N", 1.0, 1.0) for i in range(19)] + [("P", "C", "N", 1.0, 1.0)], SITES)
    keep, rows = batch.stored, []
    monkeypatch.setattr(batch, "stored", lambda df, label: rows.append(df.count()) or keep(df, label))
    asked = ask(spark, *[(["All"], 0, end, "All", "Day") for end in range(6)])
    assert {r.request_id for r in answer(asked, many, feed, feed.where("false")).collect()} == set(range(6))
    assert sum(rows) <= 6 + 20


@pytest.mark.parametrize("table", [series.time_series, series.site_table])
def test_only_buckets_cut_by_dates_are_summed_for_a_request(spark, feed, sites, table):
    summed = {}

    def watched(rows, unit, keys):
        summed[tuple(keys)] = rows.count()
        return table(rows, unit, keys=keys)

    # January 1 is a Saturday: its week is cut, the next one is whole.
    asked = ask(spark, (["P"], 0, 8, "All", "Week"), (["P"], 0, 8, "All", "Day"), (["P"], 0, 8, "All", "Hour"), (["P"], 0, 30, "Phase 2", "Month"), (["P"], 1, 30, "Phase 2", "Month"))
    places, members = batch.stored_places(asked, sites)
    rows = batch.at_own_unit(places, members, batch.both_feeds(feed, feed.where("false")), watched).where("signal_id = 1").collect()
    found = {i: sorted((r.ts.day, r.ts.hour, r.volume) for r in rows if r.request_id == i) for i in range(5)}
    assert found[0] == [(2, 0, 23.0), (9, 0, 8.0)] and found[1] == [(1, 0, 3.0), (2, 0, 20.0), (4, 0, 8.0)]
    assert found[2] == [(1, 0, 1.0), (1, 5, 2.0), (2, 1, 4.0), (2, 2, 16.0), (4, 1, 8.0)]
    assert found[3] == [(31, 0, 16.0)] and found[4] == [(31, 0, 12.0)]
    # Days per signal and phase: four in the cut week, two in the cut month.
    assert summed["request_id",] == 6
