"""Invariants over generated count rows (Hypothesis) and brute-force checks on real tables."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.operators import series
from footfall.plans import catalog
from footfall.schema import COUNTS
from footfall.sources.tables import Tables

START = dt.datetime(2023, 12, 20)

row = st.tuples(
    st.integers(1, 4),                                # signal
    st.integers(0, 24 * 30),                          # hour offset
    st.one_of(st.none(), st.integers(-1, 8)),         # phase
    st.one_of(st.none(), st.integers(0, 400).map(lambda q: q / 4)),  # volume, multiples of 0.25
)


def frame(spark, rows):
    data = [(s, f"A{s % 3}", None, None, None, START + dt.timedelta(hours=h), p, v) for s, h, p, v in rows]
    return spark.createDataFrame(data, COUNTS)


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=30))
def test_shares_sum_to_one(spark, rows):
    totals = series.totals_by_site(frame(spark, rows))
    shares = series.share_by_site(totals)
    s = shares.agg(F.sum("volume"), F.sum("share")).first()
    if s[0] and s[0] > 0:
        assert s[1] == pytest.approx(1.0)
    else:
        assert shares.where(F.col("share").isNotNull()).count() == 0


def test_study_area_hour_profiles_match_brute_force(spark, folder_mid):
    from footfall.operators.geo import sites_in_polygon

    t = Tables(spark, folder_mid)
    inside = {}
    for r in sites_in_polygon(t.study_areas, t.sites).collect():
        inside.setdefault(r["address"], set()).add(r["area_id"])
    sums = {}
    for r in t.hourly().select("address", "ts", "volume").collect():
        for area in inside.get(r["address"], ()):
            key = (area, r["ts"].date(), r["ts"].hour)
            sums[key] = sums.get(key, 0.0) + (r["volume"] or 0.0)
    means = {}
    for (area, _, hour), v in sums.items():
        means.setdefault((area, hour), []).append(v)
    got = {(r["area_id"], r["hour"]): r["avg_volume"] for r in catalog.study_area_hour_profiles(spark, folder_mid).collect()}
    assert set(got) == set(means)
    for k, vals in means.items():
        assert abs(got[k] - sum(vals) / len(vals)) <= 0.5 + 1e-6


def test_sites_at_point_match_brute_force(spark, folder_mid):
    t = Tables(spark, folder_mid)
    sites = t.sites.collect()
    want = []
    for q in t.requests.collect():
        if q["click_lat"] is None or q["click_lon"] is None:
            continue
        for s in sites:
            in_areas = "All" in q["areas"] or s["city"] in q["areas"] or s["county"] in q["areas"]
            if in_areas and s["lat"] == q["click_lat"] and s["lon"] == q["click_lon"]:
                want.append((q["request_id"], s["address"], s["city"], s["county"]))
    got = [tuple(r) for r in catalog.sites_at_point(spark, folder_mid).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
