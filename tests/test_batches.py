"""Jobs without a SQL statement, checked against brute-force or exact versions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from footfall.operators import network
from footfall.plans import catalog, dashboard
from footfall.plans import requests as batch
from footfall.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, folder_mid):
    return Tables(spark, folder_mid)


def rows_set(df, ndigits=6):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, ndigits) if isinstance(v, float) else (tuple(v) if isinstance(v, list) else v)
                         for v in r))
    return sorted(out, key=repr)


def test_csv_downloads_equal_named_queries(spark, folder_small, tmp_path):
    listing = {r["file"]: r for r in dashboard.csv_downloads(spark, folder_small, out=str(tmp_path / "d")).collect()}
    assert len(listing) == 9
    assert listing["raw_data.csv"]["header"] == "signal_id,ts,volume,city,lat,lon"
    assert listing["descriptive_stats.csv"]["header"] == \
        "signal_id,count,mean,std,min,p25,p50,p75,max,missing_count"
    named = {
        "totals_by_site.csv": dashboard.totals_by_site,
        "hour_of_day_profile.csv": dashboard.hour_of_day_profile,
        "day_of_week_profile.csv": dashboard.day_of_week_profile,
        "avg_daily_by_site.csv": dashboard.avg_daily_by_site,
        "descriptive_stats.csv": dashboard.describe_by_site,
        "box_plot_data.csv": dashboard.describe_by_site,
    }
    for name, job in named.items():
        want = job(spark, folder_small)
        assert listing[name]["rows"] == want.count()
        back = spark.read.option("header", True).schema(want.schema).csv(str(tmp_path / "d" / name))
        assert rows_set(back) == rows_set(want), name
    raw = dashboard.display_table(spark, folder_small, unit="Day")
    assert listing["raw_data.csv"]["rows"] == raw.count()


def test_share_by_site_sums_to_one(spark, folder_mid):
    df = dashboard.share_by_site(spark, folder_mid)
    assert df.agg(F.sum("share")).first()[0] == pytest.approx(1.0)


def test_pivot_matches_long_form(spark, folder_mid):
    wide = dashboard.pivot_time_series(spark, folder_mid)
    long = dashboard.all_phase_site_table(spark, folder_mid)
    want = {}
    for r in long.collect():
        key = (r["ts"], str(r["signal_id"]))
        want[key] = want.get(key, 0.0) + r["volume"]
    got = {}
    for r in wide.collect():
        for c in wide.columns[1:]:
            if r[c] is not None:
                got[(r["ts"], c)] = r[c]
    assert got == want
    assert wide.columns[1:] == sorted(wide.columns[1:], key=int)


def test_coerce_numeric_round_trips_volume(spark, folder_mid):
    df = dashboard.coerce_numeric(spark, folder_mid)
    site_rows = dashboard.all_phase_site_table(spark, folder_mid).select("address", "ts", "volume", "signal_id")
    joined = df.join(site_rows, ["address", "ts"])
    assert joined.count() == site_rows.count()
    assert joined.where(~F.col("volume_value").eqNullSafe(F.col("volume"))).count() == 0
    assert joined.where(F.col("signal_value") != F.col("signal_id").cast("double")).count() == 0


def test_approx_quartiles_within_rank_tolerance(spark, tables):
    got = {r["signal_id"]: r for r in network.approx_site_quartiles(tables.hourly()).collect()}
    daily = tables.hourly().groupBy("signal_id", F.to_date("ts").alias("d")).agg(
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("v"))
    values = {}
    for r in daily.collect():
        values.setdefault(r["signal_id"], []).append(r["v"])
    for sid, vals in values.items():
        vals.sort()
        n = len(vals)
        g = got[sid]
        assert g["n"] == n and g["mean"] == pytest.approx(sum(vals) / n)
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == g[name]]
            assert ranks and min(abs(rk - p * n) for rk in ranks) <= 0.01 * n + 1


def test_approx_distinct_addresses_within_five_percent(spark, tables):
    got = {r["city"]: (r["sites"], r["rows"]) for r in network.approx_distinct_addresses(tables.hourly()).collect()}
    exact = tables.hourly().groupBy("city").agg(F.count_distinct("address"), F.count(F.lit(1))).collect()
    for city, sites, rows in exact:
        if city is None:
            n_null = tables.hourly().where(F.col("city").isNull()).select("address").distinct().count()
            sites = n_null
        assert got[city][1] == rows
        assert abs(got[city][0] - sites) <= 0.05 * sites


def test_approx_cuts_within_rank_tolerance(spark, folder_mid):
    df = dashboard.approx_quantile_classes(spark, folder_mid).collect()
    vols = sorted(r["volume"] for r in df)
    n = len(vols)
    cuts = df[0]["cuts"]
    assert list(cuts) == sorted(cuts) and len(cuts) == 5
    for i, c in enumerate(cuts, start=1):
        ranks = [k + 1 for k, v in enumerate(vols) if v == c]
        assert ranks and min(abs(rk - i * n / 6) for rk in ranks) <= 0.01 * n + 1
    assert all(r["class"] == sum(1 for c in cuts if c <= r["volume"]) for r in df)


def test_clusters_separate_distinct_rhythms(spark):
    from footfall.operators.clusters import cluster_profiles
    from footfall.schema import COUNTS

    # Made-up counts: signals 1-4 busy in the morning, 5-8 in the evening.
    rows = []
    start = dt.datetime(2022, 5, 2)
    for sid in range(1, 9):
        peak = 8 if sid <= 4 else 18
        for day in range(14):
            for h in range(24):
                vol = 100.0 if h == peak else 5.0 + sid
                rows.append((sid, f"S{sid}", None, None, None, start + dt.timedelta(days=day, hours=h), 2, vol))
    counts = spark.createDataFrame(rows, COUNTS)
    got = {r["signal_id"]: r for r in cluster_profiles(network.profile_features(counts), k=2, seed=1).collect()}
    assert len({got[s]["cluster"] for s in range(1, 5)}) == 1
    assert len({got[s]["cluster"] for s in range(5, 9)}) == 1
    assert got[1]["cluster"] != got[5]["cluster"]
    assert got[1]["peak_hour"] == 8 and got[5]["peak_hour"] == 18


def test_study_area_totals_match_composition(spark, tables, folder_mid):
    from footfall.operators.geo import sites_in_polygon

    inside = sites_in_polygon(tables.study_areas, tables.sites).collect()
    per_area = {}
    for r in inside:
        per_area.setdefault(r["area_id"], set()).add(r["address"])
    vol = {r["address"]: r["v"] for r in tables.hourly().groupBy("address").agg(F.sum("volume").alias("v")).collect()}
    got = {r["area_id"]: (r["sites"], r["volume"]) for r in catalog.study_area_totals(spark, folder_mid).collect()}
    assert set(got) == set(per_area)
    for a, addrs in per_area.items():
        total = sum(vol.get(x) or 0.0 for x in addrs)
        assert got[a][0] == len(addrs)
        assert abs(got[a][1] - round(total)) <= 1


def test_request_headlines_match_brute_force(spark, tables):
    t = tables
    targets = batch.request_targets(t.requests, t.sites).select("request_id", "dataset", "address").collect()
    hv = {r[0]: (r[1], r[2]) for r in t.hourly().groupBy("address").agg(F.sum("volume"), F.count(F.lit(1))).collect()}
    daily = t.daily_raw.withColumn("volume", F.when(~F.isnan("volume"), F.col("volume")))
    dv = {r[0]: (r[1], r[2]) for r in daily.groupBy("address").agg(F.sum("volume"), F.count(F.lit(1))).collect()}
    want = {}
    for rid, ds, addr in targets:
        src = hv if ds == "recent" else dv
        if addr in src:
            tot, sites = want.get(rid, (0.0, 0))
            want[rid] = (tot + (src[addr][0] or 0.0), sites + 1)
    got = {r["request_id"]: (r["total"], r["sites"]) for r in batch.request_headlines(
        t.requests, t.sites, t.hourly(), t.daily_raw).collect()}
    assert set(got) == set(want)
    for rid in want:
        assert got[rid][0] == pytest.approx(want[rid][0]) and got[rid][1] == want[rid][1]


def test_trailing_range_is_within_seven_days(spark, folder_mid):
    df = dashboard.trailing_range(spark, folder_mid)
    lo, hi = df.agg(F.min("ts"), F.max("ts")).first()
    assert hi - lo <= dt.timedelta(days=7)


def test_headline_labels(spark, folder_mid):
    r = dashboard.headline_metrics(spark, folder_mid).first()
    assert r["start_label"] == "Mar 01, 2022" and r["end_label"] == "Aug 31, 2022"
    assert r["sites_label"] == str(r["sites"])


def test_folders_exist():
    assert os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_equal_requests_are_answered_once_and_reported_under_each_id(spark, tables):
    t = tables
    chosen = t.requests.limit(8)
    copies = chosen.withColumns({"request_id": F.col("request_id") + 1_000_000, "submitted_at": F.lit(None).cast(chosen.schema["submitted_at"].dataType)})
    both = chosen.unionByName(copies)
    asked = batch.with_copies(both)
    assert asked.where("answered_as >= 1000000").count() == 0 and asked.count() == 2 * batch.with_copies(chosen).count() > 0
    got = {tuple(r) for r in batch.request_site_totals(both, t.sites, t.hourly(), t.daily()).collect()}
    first = {r for r in got if r[0] < 1_000_000}
    assert first and got - first == {(r[0] + 1_000_000, *r[1:]) for r in first}


def test_areas_are_given_totals_instead_of_days(spark, folder_small):
    from footfall.plans import selections
    from tests.test_requests import groupings

    found = groupings(selections.drawn_area_reports(spark, folder_small))
    assert any("area_id" in keys for keys in found)
    # Grouping an area's rows by day or month would show as an expression.
    assert not any({"area_id", "_groupingexpression"} <= keys for keys in found)


def test_months_without_rows_count_in_an_area_as_0(spark):
    from footfall.plans.selections import _area_months

    rows = [("recent", "P", "2022-01-30", 30.0), ("recent", "Q", "2022-01-31", 32.0), ("recent", "P", "2022-03-02", 5.0), ("recent", "P", "2022-03-02", None)]
    days = spark.createDataFrame(rows, "dataset string, address string, ts string, volume double").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    inside = spark.createDataFrame([(1, "P"), (1, "Q"), (2, "Q")], "area_id long, address string")
    assert {tuple(r) for r in _area_months(days, inside).collect()} == {(1, "recent", 1, 31.0), (1, "recent", 2, 0.0), (1, "recent", 3, 2.0), (2, "recent", 1, 32.0)}
