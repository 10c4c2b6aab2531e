"""Site selection in all its forms, readers of the catalog layouts, and the Selection checks."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from footfall.operators import selection, series
from footfall.plans import dashboard, selections
from footfall.schema import SITES, Selection
from footfall.sources.tables import Tables, read_sites


@pytest.fixture(scope="module")
def sites(spark):
    # Made-up catalog: 'North' is both a city and a county, one row lacks a city.
    rows = [
        ("100 S & Main St", "North", "Pine", 40.0, -111.0),
        ("100 S & Main St", "North", "Pine", 40.0, -111.0),
        ("200 N & 5th Ave", "Southtown", "North", 40.2, -111.2),
        ("Calle Peña & 3rd", None, "North", 40.4, -111.4),
        ("Union Depot & 1st", "Eastport", "Cedar", 40.0, -111.0),
        (" 100 S & Main St", "Eastport", "Cedar", 40.6, -111.6),
    ]
    return spark.createDataFrame(rows, SITES)


def addrs(df):
    return sorted(r["address"] for r in df.collect())


def test_area_matches_city_or_county(sites):
    assert len(selection.sites_in_areas(sites, ["North"]).collect()) == 4
    assert selection.sites_in_areas(sites, []).count() == 0
    assert selection.sites_in_areas(sites, ["All"]).count() == 6


def test_area_options_list_both_roles(sites):
    opts = [r["option"] for r in selection.area_options(sites).orderBy("position").collect()]
    assert opts == ["All", "Cedar", "Eastport", "North", "North", "Pine", "Southtown"]


def test_search_prefix_and_contains(sites):
    assert addrs(selection.search_sites(sites, "union DEPOT")) == ["Union Depot & 1st"]
    assert addrs(selection.search_sites(sites, "100 s")) == ["100 S & Main St"]
    assert addrs(selection.search_sites(sites, "main st", mode="contains")) == [" 100 S & Main St", "100 S & Main St"]


def test_resolve_selection(sites):
    assert addrs(selection.resolve_selection(sites, ["North"], ["All"])) == \
        ["100 S & Main St", "200 N & 5th Ave", "Calle Peña & 3rd"]
    # A pick outside the areas, an unknown pick and a repeat are dropped.
    assert addrs(selection.resolve_selection(sites, ["Pine"], ["100 S & Main St", "100 S & Main St",
                                                               "Union Depot & 1st", "nope"])) == ["100 S & Main St"]
    # A click wins over a drawn ring; two sites share the clicked point.
    ring = [[-111.5, 40.3], [-111.3, 40.3], [-111.3, 40.5], [-111.5, 40.5], [-111.5, 40.3]]
    assert addrs(selection.resolve_selection(sites, ["All"], click=(40.0, -111.0), ring=ring)) == \
        ["100 S & Main St", "Union Depot & 1st"]
    assert addrs(selection.resolve_selection(sites, ["All"], ring=ring)) == ["Calle Peña & 3rd"]
    assert selection.resolve_selection(sites, ["All"]).count() == 0


def test_valid_addresses(spark, sites):
    picks = spark.createDataFrame([("100 S & Main St",), ("x",), ("100 S & Main St",)], "address string")
    assert addrs(selection.valid_addresses(picks, sites)) == ["100 S & Main St"]


def test_read_sites_json_layouts(spark, sites, tmp_path):
    records = [r.asDict() for r in sites.collect()]
    as_array = tmp_path / "records.json"
    as_array.write_text(json.dumps([{k.upper() if k != "county" else "County": v for k, v in r.items()}
                                    for r in records]))
    columns = tmp_path / "columns.json"
    names = {"address": "ADDRESS", "city": "CITY", "county": "County", "lat": "LAT", "lon": "LON"}
    columns.write_text(json.dumps({names[k]: {str(i): r[k] for i, r in enumerate(records)} for k in names}))
    want = sorted((tuple(r) for r in sites.collect()), key=repr)
    for path, fmt in ((as_array, "json"), (columns, "json-columns")):
        got = sorted((tuple(r) for r in read_sites(spark, str(path), fmt).select(*SITES.names).collect()), key=repr)
        assert got == want, fmt


def test_selection_checks():
    Selection(dataset="historical", unit="Month").validate()
    for bad in (Selection(dataset="historical", unit="Hour"), Selection(dataset="historical", phase="Phase 2"),
                Selection(start=dt.date(2022, 2, 1), end=dt.date(2022, 1, 1)), Selection(unit="Fortnight")):
        with pytest.raises(ValueError):
            bad.validate()


def test_rows_of_a_selection(spark, folder_mid):
    sel = Selection(dataset="recent", areas=("Bristlecone",), addresses=("All",),
                    start=dt.date(2022, 3, 1), end=dt.date(2022, 3, 31), phase="Phase 4", unit="Day")
    got = selections.selected_rows(spark, folder_mid, sel)
    assert got.where(F.col("phase") != 4).count() == 0
    assert got.agg(F.min("ts")).first()[0] >= dt.datetime(2022, 3, 1)
    assert got.agg(F.max("ts")).first()[0] < dt.datetime(2022, 4, 1)


def test_trailing_range_spans(spark):
    from footfall.schema import COUNTS

    rows = [(1, "A", None, None, None, dt.datetime(2022, 1, 1) + dt.timedelta(hours=h), 2, 1.0)
            for h in range(0, 24 * 200, 5)]
    s = series.time_series(spark.createDataFrame(rows, COUNTS), "Hour")
    latest = max(r[5] for r in rows).replace(minute=0)
    for kwargs, lo in (({"days": 1}, latest - dt.timedelta(days=1)), ({"days": 7}, latest - dt.timedelta(days=7)),
                       ({"days": None, "months": 1}, latest.replace(month=latest.month - 1))):
        got = series.trailing_range(s, **kwargs)
        assert got.agg(F.min("ts")).first()[0] >= lo
        assert got.count() == sum(1 for r in rows if r[5] >= lo)
    assert series.trailing_range(s, days=None).count() == s.count()


def test_single_selection_report(spark, folder_small, tmp_path):
    sel = Selection(dataset="recent", areas=("Bristlecone",), start=dt.date(2022, 3, 1), end=dt.date(2022, 8, 31),
                    unit="Week")
    manifest = {r["section"]: r["rows"] for r in dashboard.report(spark, folder_small, sel, str(tmp_path / "r")).collect()}
    assert manifest["hour_of_day_profile"] == dashboard.hour_of_day_profile(spark, folder_small).count()
    assert manifest["time_series"] == dashboard.time_series(spark, folder_small).count()
    assert len(manifest) == 7


@pytest.mark.parametrize("fmt, text", [
    ("json", '[{"ADDRESS": "A"},\n {"ADDRESS": "B"'), ("json", '[{"ADDRESS": "A"}'), ("json-lines", '{"ADDRESS": "A"}\n{"ADDR'), ("json-columns", '{"ADDRESS": {"0": "A"'),
])
def test_a_cut_off_json_catalog_is_an_error(spark, tmp_path, fmt, text):
    path = tmp_path / "cut.json"
    path.write_text(text)
    with pytest.raises(Exception, match="(?i)malformed|cannot be parsed|FAILED_READ_FILE|JSON"):
        read_sites(spark, str(path), fmt).collect()


def test_json_keys_in_any_case_and_numbers_as_text(spark, tmp_path):
    path = tmp_path / "sites.json"
    path.write_text('[{"address": "A é", "COUNTY": "K", "Lat": "40.5", "lon": -111},\n{"COUNTY": null}]')
    assert [tuple(r) for r in read_sites(spark, str(path), "json").collect()] == [("A é", None, "K", 40.5, -111.0), (None,) * 5]
    path.write_text("[]")
    assert read_sites(spark, str(path), "json").count() == 0


def test_results_of_an_own_selection_equal_the_fixed_jobs(spark, folder_small):
    own = Selection(areas=(dashboard.COUNTY,), start=dashboard.START, end=dashboard.END, unit="Day")
    rows = lambda df: sorted(map(repr, df.collect()))
    got = selections.results(spark, folder_small, own)
    for name in ("totals_by_site", "hour_of_day_profile", "describe_by_site", "map_time_frames"):
        assert rows(got[name]) == rows(getattr(dashboard, name)(spark, folder_small)) != [], name


def test_a_click_or_a_ring_takes_the_place_of_picks(spark, folder_small):
    tables = Tables(spark, folder_small)
    site = selection.counts_for_sites(tables.sites, tables.hourly().select("address")).where("lat is not null and lon is not null").first()
    d = 1e-4
    ring = [[site.lon - d, site.lat - d], [site.lon + d, site.lat - d], [site.lon + d, site.lat + d], [site.lon - d, site.lat + d], [site.lon - d, site.lat - d]]
    want = tables.hourly().join(tables.sites.where((F.col("lat") == site.lat) & (F.col("lon") == site.lon)).select("address"), "address", "left_semi").count()
    for sel in (Selection(click=(site.lat, site.lon)), Selection(ring=ring)):
        assert selections.selected_rows(spark, folder_small, sel).count() == want > 0


def test_numbers_of_a_json_catalog_are_read_in_one_go(spark, tmp_path):
    path = tmp_path / "sites.json"
    path.write_text('[{"ADDRESS": "A", "LAT": 40, "LON": "-111.25"}, {"ADDRESS": 7, "LAT": 40.5, "LON": -111.5}]')
    got = read_sites(spark, str(path), "json")
    assert sorted(tuple(r) for r in got.collect()) == [("7", None, None, 40.5, -111.5), ("A", None, None, 40.0, -111.25)]
    # LAT holds numbers only; LON has one as text, so it is converted afterwards.
    assert "LAT:double" in (plan := got._jdf.queryExecution().executedPlan().toString()) and "LON:string" in plan
