"""Rare inputs with a defined result: null picks, stray newlines, letters with unusual case, reports without rows."""

import datetime as dt

from pyspark.sql import functions as F

from footfall.functions.phases import phase_number
from footfall.operators import geo, selection
from footfall.plans import dashboard
from footfall.schema import HISTORICAL, Selection

SITES = "address string, city string, county string, lat double, lon double"


def test_newline_after_a_phase_is_no_phase(spark):
    rows = spark.createDataFrame([("Phase 4",), ("Phase 4\n",)], "label string").select(phase_number(F.col("label"))).collect()
    assert [r[0] for r in rows] == [4, None]


def test_search_folds_letters_one_by_one(spark):
    sites = spark.createDataFrame([("UNİON DEPOT", "c", "k", 40.0, -111.0)], SITES)
    assert selection.search_sites(sites, "union depot").count() == 1


def test_historical_map_ignores_phases(spark, folder_small):
    from footfall.sources.tables import Tables

    daily = Tables(spark, folder_small).daily()
    start, end = dt.date(2021, 1, 1), dt.date(2021, 12, 31)
    shown = geo.filter_map_rows(daily, None, start, end, dataset=HISTORICAL)
    assert shown.count() == daily.where(F.year("ts") == 2021).count() > 0


def test_historical_report_has_six_sections(spark, folder_small, tmp_path):
    chosen = Selection(dataset=HISTORICAL, start=dt.date(2021, 1, 1), end=dt.date(2021, 12, 31), unit="Month")
    manifest = dashboard.report(spark, folder_small, chosen, out=str(tmp_path / "report")).orderBy("position").collect()
    assert [r["position"] for r in manifest] == [1, 2, 3, 4, 5, 6] and all(r["rows"] > 0 for r in manifest)
