"""Daily series, nearest sites and live deliveries, worked by hand on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall import schema
from footfall.operators import daily, lateness, nearest
from footfall.sources.tables import Tables, read_sites
from footfall.streaming import live
from tests.conftest import data_root

DAY = dt.date(2021, 3, 1)  # a Monday


def days_of(spark, rows):
    return spark.createDataFrame([(s, DAY + dt.timedelta(d), v) for s, d, v in rows], "signal_id bigint, day date, volume double")


def test_annual_average_weighs_months_and_weekdays_alike(spark):
    # Mondays: March 10 and 30 (mean 20), April 40 (mean of the months 30); one Tuesday of 50.
    days = days_of(spark, [(1, 0, 10.0), (1, 7, 30.0), (1, 35, 40.0), (1, 1, 50.0)])
    assert [tuple(r) for r in daily.annual_average(days).collect()] == [(1, 2021, 40.0, 4, 2, 2)]


def test_gaps_take_the_same_weekday_nearby(spark):
    days = days_of(spark, [(1, 0, 10.0), (1, 14, 30.0), (1, 70, 5.0)])
    filled = {(r.day - DAY).days: (r.volume, r.estimated) for r in daily.fill_gaps(days).collect()}
    assert sorted(filled) == list(range(71))
    assert filled[0] == (10.0, False) and filled[7] == (20.0, True) and filled[1] == (None, True)
    assert filled[35] == (30.0, True) and filled[49] == (5.0, True)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_mean_and_ignores_the_year_itself(spark, tables):
    days = daily.observed_days(Tables(spark, f"{data_root()}/{tables}").daily()).cache()
    start, end = dt.date(2022, 1, 1), dt.date(2022, 12, 31)
    got = daily.forecast(days, start, end)
    means = days.where(F.col("day") < F.lit(start)).groupBy("signal_id").agg(F.avg("volume").alias("mean"))
    ours, plain = got.join(means, "signal_id").agg(
        F.sum(F.abs(F.col("forecast") - F.col("volume"))), F.sum(F.abs(F.col("mean") - F.col("volume")))
    ).first()
    assert ours < plain
    doubled = days.withColumn("volume", F.when(F.col("day") >= F.lit(start), F.col("volume") * 2).otherwise(F.col("volume")))
    again = daily.forecast(doubled, start, end)
    assert got.drop("volume").exceptAll(again.drop("volume")).isEmpty()
    assert got.where("forecast is null or forecast < 0").isEmpty()


def test_nearest_sites_near_far_and_across_the_date_line(spark):
    silent = spark.createDataFrame([("a", 40.0, -111.0), ("b", 0.0, 179.999)], "address string, lat double, lon double")
    counted = spark.createDataFrame(
        [("n1", 40.0, -111.001), ("n2", 40.5, -111.0), ("n3", 40.0, -100.0), ("n4", 0.0, -179.999), ("n5", 0.0, 170.0)],
        "address string, lat double, lon double",
    )
    got = {(r.address, r["rank"]): (r.near_address, r.distance_m) for r in nearest.nearest_sites(silent, counted).collect()}
    assert [got["a", i][0] for i in (1, 2, 3)] == ["n1", "n2", "n3"]
    assert [got["b", i][0] for i in (1, 2)] == ["n4", "n5"] and got["b", 1][1] == pytest.approx(222.39, abs=0.01)
    assert len(got) == 6
    assert nearest.nearest_sites(silent, counted.limit(0)).isEmpty()


def delivery(hour, at_hours, volume, signal=1):
    start = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    return (signal, "x", None, None, None, start + dt.timedelta(hours=hour), 2, volume, start + dt.timedelta(hours=at_hours))


def test_revised_and_too_late_deliveries(spark, tmp_path):
    # Hour 0 is revised from 5 to 7 and, past eight days from midnight, to 99; hour 1 is revised to null.
    rows = [delivery(0, 3, 7.0), delivery(0, 1, 5.0), delivery(0, 193, 99.0), delivery(1, 2, 4.0), delivery(1, 4, None),
            delivery(2, 192, 1.0)]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def run():
        for q in live.start_live_totals(spark, landing, f"{out}/counts", f"{out}/late", f"{out}/ck", max_files_per_trigger=1):
            q.awaitTermination()
        return [tuple(r) for r in live.live_daily_totals(spark, f"{out}/counts").collect()]

    spark.createDataFrame(rows[:3], schema.LIVE_RAW).repartition(3).write.parquet(landing)
    assert run() == [(1, dt.date(2023, 1, 1), 7.0, 1, 1)]
    spark.createDataFrame(rows[3:] + rows[:1], schema.LIVE_RAW).write.mode("append").parquet(landing)
    assert run() == run() == [(1, dt.date(2023, 1, 1), 8.0, 3, 1)]
    assert [r.volume for r in spark.read.parquet(f"{out}/late").collect()] == [99.0]


def test_lag_counts_only_strictly_earlier_deliveries(spark):
    rows = [delivery(0, 1, 1.0), delivery(5, 6, 1.0), delivery(3, 6, 1.0, 2), delivery(1, 9, 1.0, 2)]
    got = {r.signal_id: r for r in lateness.feed_lateness(spark.createDataFrame(rows, schema.LIVE_RAW)).collect()}
    assert (got[1].behind, got[1].max_lag, got[1].max_delay) == (0, 0.0, 0.0)
    assert (got[2].behind, got[2].max_lag, got[2].median_delay, got[2].max_delay) == (1, 4.0, 4.5, 7.0)


def test_json_catalog_on_any_path_with_missing_keys(spark, tmp_path):
    path = tmp_path / "sites.json"
    path.write_text('[\n  {\n    "LAT": 40.5,\n    "ADDRESS": "Calle Peña "\n  },\n  {"ADDRESS": "b", "CITY": null}\n]')
    got = read_sites(spark, path.as_uri(), "json")
    assert got.schema == schema.SITES
    assert [tuple(r) for r in got.orderBy("address").collect()] == [("Calle Peña ", None, None, 40.5, None), ("b", None, None, None, None)]
