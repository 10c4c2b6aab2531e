"""Small hand-computed cases for the rules that are easy to get wrong.

Rows are built in the test; expected values were worked out by hand.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.operators import geo, selection, series
from footfall.schema import COUNTS


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def counts(spark):
    rows = [
        (1, "A", "Alpha", 40.0, -111.0, ts("2023-01-29 08:00"), 2, 1.5),
        (1, "A", "Alpha", 40.0, -111.0, ts("2023-01-29 08:00"), 4, 1.0),  # two phases summing to a tie
        (1, "A", "Alpha", 40.0, -111.0, ts("2023-01-29 23:00"), 2, 4.0),  # late on a Sunday
        (1, "A", "Alpha", 40.0, -111.0, ts("2023-01-30 08:00"), 2, 3.5),  # a new week
        (2, "B", "Beta", 40.1, -111.1, ts("2023-01-30 08:00"), None, 10.0),  # null phase
        (2, "B", "Beta", 40.1, -111.1, ts("2023-02-02 09:00"), 2, None),  # all-null group
        (1, "A", "Alpha", 40.0, -111.0, ts("2023-02-03 09:00"), -1, 6.0),  # negative phase
    ]
    return spark.createDataFrame(rows, COUNTS)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def series_of(df):
    return sorted((r["signal_id"], r["ts"].date().isoformat(), r["volume"]) for r in df.collect())


def test_day_series(counts):
    got = series_of(series.time_series(counts, "Day"))
    assert got == [(1, "2023-01-29", 6.0), (1, "2023-01-30", 4.0), (1, "2023-02-03", 6.0),
                   (2, "2023-01-30", 10.0), (2, "2023-02-02", 0.0)]


def test_week_month_year_series(counts):
    assert series_of(series.time_series(counts, "Week")) == [
        (1, "2023-01-29", 6.0), (1, "2023-02-05", 10.0), (2, "2023-02-05", 10.0)]
    assert series_of(series.time_series(counts, "Month")) == [
        (1, "2023-01-31", 10.0), (1, "2023-02-28", 6.0), (2, "2023-01-31", 10.0), (2, "2023-02-28", 0.0)]
    assert series_of(series.time_series(counts, "Year")) == [(1, "2023-12-31", 16.0), (2, "2023-12-31", 10.0)]


def test_dense_daily_totals_fill_gaps(counts):
    got = [(r["day"].isoformat(), r["volume"]) for r in series.dense_daily_totals(counts).orderBy("day").collect()]
    assert got == [("2023-01-29", 6.5), ("2023-01-30", 13.5), ("2023-01-31", 0.0), ("2023-02-01", 0.0),
                   ("2023-02-02", 0.0), ("2023-02-03", 6.0)]


def test_map_rows_drop_null_and_negative_phases(counts):
    rows = geo.filter_map_rows(counts, None, dt.date(2023, 1, 1), dt.date(2023, 2, 28))
    points = geo.map_points(rows)
    assert points.count() == 4
    assert points.agg(F.sum("volume")).first()[0] == 10.0


def test_phase_options_numeric_order(spark):
    rows = spark.createDataFrame(
        [(1, "A", None, None, None, ts("2023-01-01 00:00"), p, 1.0) for p in (10, 2, None, -1, 2)], COUNTS)
    got = [r["option"] for r in selection.phase_options(rows).orderBy("position").collect()]
    assert got == ["All", "Phase -1", "Phase 2", "Phase 10"]


def test_two_signals_one_address(spark):
    rows = spark.createDataFrame([
        (5, "C", "Gamma", 1.0, 2.0, ts("2023-03-01 10:00"), 2, 1.0),
        (6, "C", None, 1.5, None, ts("2023-03-01 09:00"), 2, 2.0),
    ], COUNTS)
    assert series.time_series(rows, "Day").count() == 2
    table = series.site_table(rows, "Day").collect()
    assert len(table) == 1
    row = table[0]
    # The first row by time is signal 6; its city and lon are null, so the next row's values are taken.
    assert (row["signal_id"], row["city"], row["lat"], row["lon"], row["volume"]) == (6, "Gamma", 1.5, 2.0, 3.0)


def test_end_date_keeps_last_hour_only(spark):
    rows = spark.createDataFrame([
        (1, "A", None, None, None, ts("2023-01-31 23:00"), 2, 1.0),
        (1, "A", None, None, None, ts("2023-02-01 00:00"), 2, 1.0),
    ], COUNTS)
    kept = selection.filter_dates(rows, dt.date(2023, 1, 1), dt.date(2023, 1, 31)).collect()
    assert [r["ts"].hour for r in kept] == [23]


def test_daily_unit_rejects_unknown():
    from footfall.functions.time import time_bucket

    with pytest.raises(ValueError):
        time_bucket("ts", "Fortnight")
