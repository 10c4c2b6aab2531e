"""Scalar column functions: time zones, labels, parsing."""

import datetime as dt

from pyspark.sql import functions as F

from footfall.functions import (
    coerce_numeric,
    compact_number,
    decimal_text,
    epoch_millis,
    ntz_text,
    parse_day_text,
    phase_label,
    phase_number,
    time_bucket,
    utc_wall_clock,
    volume_label,
)
from footfall.functions.time import ntz_literal


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_hour_bucket_ignores_session_zone(spark):
    # 02:30 on 2023-03-12 does not exist in America/Denver; the label must still be 02:00.
    got = one(spark, time_bucket(ntz_literal("2023-03-12 02:30:00"), "Hour"))
    assert got == dt.datetime(2023, 3, 12, 2, 0)


def test_period_end_labels(spark):
    assert one(spark, time_bucket(ntz_literal("2024-02-10 13:00:00"), "Month")) == dt.datetime(2024, 2, 29)
    assert one(spark, time_bucket(ntz_literal("2024-12-30 01:00:00"), "Week")) == dt.datetime(2025, 1, 5)
    assert one(spark, time_bucket(ntz_literal("2024-06-30 01:00:00"), "Year")) == dt.datetime(2024, 12, 31)
    # A Sunday belongs to the week it ends.
    assert one(spark, time_bucket(ntz_literal("2023-01-29 23:00:00"), "Week")) == dt.datetime(2023, 1, 29)


def test_utc_wall_clock_of_instant(spark):
    instant = F.lit(dt.datetime(2023, 11, 5, 8, 30, tzinfo=dt.timezone.utc))
    assert one(spark, utc_wall_clock(instant)) == dt.datetime(2023, 11, 5, 8, 30)


def test_epoch_millis_and_text(spark):
    assert one(spark, epoch_millis(F.lit(dt.date(2023, 3, 12)))) == 1678579200000
    assert one(spark, ntz_text(ntz_literal("2023-03-12 02:30:15.75"))) == "2023-03-12 02:30:15"


def test_compact_number(spark):
    values = [999.0, 1150.0, 1250.0, 999960.0, 2500000.0, -5000.0, 3.2e9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(compact_number("x")).collect()]
    assert got == ["999.0", "1.1 K", "1.2 K", "1000.0 K", "2.5 M", "-5000.0", "3.2 B"]
    counts = spark.createDataFrame([(7,), (1234,)], "n bigint")
    assert [r[0] for r in counts.select(compact_number("n", whole=True)).collect()] == ["7", "1.2 K"]


def test_volume_label(spark):
    df = spark.createDataFrame([(1234.4,), (2.5,), (-0.4,), (0.49,)], "x double")
    assert [r[0] for r in df.select(volume_label("x")).collect()] == ["1,234", "2", "0", "0"]


def test_coerce_numeric(spark):
    texts = ["1,5", "1,234,5", "x", "nan", "12.0", " 3", "-2", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(coerce_numeric("t")).collect()]
    assert got == [1.5, None, None, None, 12.0, None, -2.0, None]


def test_decimal_text_round_trips(spark):
    df = spark.createDataFrame([(12.0,), (12345678.0,), (None,), (0.25,)], "x double")
    got = [(r[0], r[1]) for r in df.select(decimal_text("x"), coerce_numeric(decimal_text("x"))).collect()]
    assert got == [("12.0", 12.0), ("12345678.0", 12345678.0), ("nan", None), ("0.25", 0.25)]


def test_phase_labels(spark):
    df = spark.createDataFrame([(t,) for t in ["Phase 2", "All", "Phase -1", "Phase 99999999999", "phase 2", "Phase 02"]],
                               "t string")
    got = [(r[0], r[1]) for r in df.select(phase_number("t"), phase_label(phase_number("t"))).collect()]
    assert got == [(2, "Phase 2"), (None, None), (-1, "Phase -1"), (None, None), (None, None), (2, "Phase 2")]


def test_day_text(spark):
    texts = ["2021-03-15", "2021/03/15", " 2021-03-15", "N/A", "", "2019-02-30", None, "2020-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_text("t")).collect()]
    assert got == [dt.date(2021, 3, 15), None, None, None, None, None, None, dt.date(2020, 2, 29)]
