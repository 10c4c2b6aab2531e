"""Loaders, streams and sinks: laws on row counts, restarts and round trips."""

import csv
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from footfall.operators.running import day_summary
from footfall.schema import COUNTS
from footfall.sources import ingest, recent, sinks
from footfall.sources.tables import hourly_counts, read_daily_raw, read_hourly_raw, read_sites
from footfall.streaming import feeds, log, summaries, totals


def land(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, each in its own write, in id order."""
    df = df.withColumn("_slice", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        df.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def forget_last_commit(checkpoint):
    """Remove the newest commit record (and its checksum), as a stop before commit leaves it."""
    folder = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(folder) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        path = os.path.join(folder, name)
        if os.path.exists(path):
            os.remove(path)


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def hourly_raw(spark, folder_small):
    return read_hourly_raw(spark, os.path.join(folder_small, "ped_hourly.parquet"))


def test_hourly_stream_restart_neither_loses_nor_repeats(spark, tmp_path, hourly_raw):
    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    first, second = hourly_raw.randomSplit([0.5, 0.5], seed=1)
    land(first, landing, 2)
    feeds.start_hourly_feed(spark, landing, table, ck, max_files_per_trigger=1).awaitTermination()
    # A stop right after the sink wrote a batch but before it was committed.
    forget_last_commit(ck)
    land(second, landing, 2)
    feeds.start_hourly_feed(spark, landing, table, ck, max_files_per_trigger=1).awaitTermination()
    got = ingest.read_curated_hourly(spark, table).drop("day")
    assert got.count() == hourly_raw.count()
    assert multiset(got) == multiset(hourly_counts(hourly_raw))


def test_daily_stream_quarantines_and_keeps_all_rows(spark, tmp_path, folder_small):
    raw = read_daily_raw(spark, os.path.join(folder_small, "ped_daily.parquet"))
    landing = str(tmp_path / "in")
    land(raw, landing, 3)
    qs = feeds.start_daily_feed(spark, landing, str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck"),
                                max_files_per_trigger=1)
    for q in qs:
        q.awaitTermination()
    good = feeds.read_sink(spark, str(tmp_path / "t"))
    bad = feeds.read_sink(spark, str(tmp_path / "q"))
    assert good.count() + bad.count() == raw.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    batch_good, _ = ingest.split_daily(raw)
    assert multiset(good) == multiset(batch_good)


def test_running_totals_match_batch_after_replay(spark, tmp_path, hourly_raw):
    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "ck")
    land(hourly_raw, landing, 4)
    totals.start_site_daily_totals(spark, landing, table, ck, max_files_per_trigger=2).awaitTermination()
    # Forget the last commit: the restarted query replays that batch.
    forget_last_commit(ck)
    totals.start_site_daily_totals(spark, landing, table, ck, max_files_per_trigger=2).awaitTermination()
    got = totals.site_daily_totals(spark, table)
    counts = hourly_counts(hourly_raw)
    want = counts.groupBy("signal_id", "address", F.to_date("ts").alias("day")).agg(
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"), F.count(F.lit(1)).alias("rows"))
    g = {(r[0], r[1], r[2]): (round(r[3], 6), r[4]) for r in got.collect()}
    w = {(r[0], r[1], r[2]): (round(r[3], 6), r[4]) for r in want.collect()}
    assert g == w


def test_headline_stream(spark, tmp_path, hourly_raw):
    landing = str(tmp_path / "in")
    land(hourly_raw, landing, 3)
    totals.start_address_totals(spark, landing, str(tmp_path / "t"), str(tmp_path / "ck"),
                                max_files_per_trigger=1).awaitTermination()
    got = totals.headline(spark, str(tmp_path / "t")).first()
    counts = hourly_counts(hourly_raw)
    assert got["rows"] == hourly_raw.count()
    assert got["sites"] == counts.select("address").distinct().count()
    assert got["total"] == pytest.approx(counts.agg(F.sum("volume")).first()[0])


def test_catalog_ingest_laws(spark, tmp_path, folder_small):
    src = os.path.join(folder_small, "signal_sites.parquet")
    rows = multiset(ingest.ingest_site_catalog(spark, src, str(tmp_path / "c")))
    again = multiset(ingest.ingest_site_catalog(spark, src, str(tmp_path / "c")))
    assert len(rows) == len(set(rows))
    assert set(multiset(read_sites(spark, src))) == set(rows)
    assert again == rows


def test_hourly_ingest_is_rerunnable(spark, tmp_path, folder_small, hourly_raw):
    src = os.path.join(folder_small, "ped_hourly.parquet")
    ingest.ingest_hourly_counts(spark, src, str(tmp_path / "h"))
    out = ingest.ingest_hourly_counts(spark, src, str(tmp_path / "h"))
    assert out.count() == hourly_raw.count()
    assert out.where(F.to_date("ts") != F.col("day")).count() == 0


def joined_parts(folder):
    """The text that a written folder's part files make when joined in order."""
    return "".join(p.read_text() for p in sorted(folder.glob("part-*")))


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(2, "b,c", 1.5), (1, "a", None)], "signal_id bigint, name string, volume double")
    back = sinks.export_csv(df, str(tmp_path / "x.csv"), ["signal_id"])
    assert back.columns == ["signal_id", "name", "volume"]
    assert [tuple(r) for r in back.collect()] == [("1", "a", None), ("2", "b,c", "1.5")]


def test_geojson_features(spark, tmp_path):
    # Made-up catalog rows, with a repeat and a missing coordinate.
    sites = spark.createDataFrame(
        [("Calle Peña & 1st", "c", "k", 40.5, -111.25), ("Calle Peña & 1st", "c", "k", 40.5, -111.25),
         ("X", None, None, None, -110.0)],
        "address string, city string, county string, lat double, lon double")
    feats = sinks.site_features(sites)
    parsed = [json.loads(r["feature"]) for r in feats.collect()]
    assert len(parsed) == 3
    assert parsed[0] == {"type": "Feature", "geometry": {"type": "Point", "coordinates": [-111.25, 40.5]},
                         "properties": {"address": "Calle Peña & 1st"}}
    assert parsed[2]["geometry"]["coordinates"] == [-110.0, None]
    sinks.write_feature_collection(feats, str(tmp_path / "g"))
    coll = json.loads(joined_parts(tmp_path / "g"))
    assert coll == {"type": "FeatureCollection", "features": parsed}
    sinks.write_feature_collection(feats.limit(0), str(tmp_path / "none"))
    assert json.loads(joined_parts(tmp_path / "none"))["features"] == []


def test_split_downloads_join_to_one_text(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbers = spark.range(500).select("id", F.concat(F.lit("a, "), "id").alias("name"))
        assert sinks.write_csv(numbers, str(tmp_path / "n.csv"), ["id"]) == 500
        features = numbers.select(F.to_json(F.struct("id")).alias("feature"))
        sinks.write_feature_collection(features, str(tmp_path / "n.json"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "n.csv").glob("part-*"))) > 1 < len(list((tmp_path / "n.json").glob("part-*")))
    rows = list(csv.reader(joined_parts(tmp_path / "n.csv").splitlines()))
    assert rows == [["id", "name"], *([str(i), f"a, {i}"] for i in range(500))]
    assert sorted(f["id"] for f in json.loads(joined_parts(tmp_path / "n.json"))["features"]) == list(range(500))
    assert sinks.read_csv_download(spark, str(tmp_path / "n.csv"), ["id", "name"]).count() == 500


def test_snapshots_replace_the_batches_before_them(spark, tmp_path, hourly_raw):
    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "ck")
    parts = hourly_raw.randomSplit([1.0] * 5, seed=1)
    for part in parts[:3]:
        land(part, landing, 1)
    start = lambda: totals.start_site_daily_totals(spark, landing, table, ck, max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    start()
    assert [os.path.basename(f).rsplit("-", 1)[0] for f in log.current_folders(spark, table)] == ["snapshot-1", "batch-2"]
    forget_last_commit(ck)
    for part in parts[3:]:
        land(part, landing, 1)
    start()
    assert [os.path.basename(f).rsplit("-", 1)[0] for f in log.current_folders(spark, table)] == ["snapshot-3", "batch-4"]
    want = hourly_counts(hourly_raw).groupBy("signal_id", "address", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    assert multiset(totals.site_daily_totals(spark, table).drop("volume")) == multiset(want)


def test_day_summary_is_kept_current(spark, tmp_path, hourly_raw):
    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "days"), str(tmp_path / "ck")
    first, second = hourly_raw.randomSplit([0.5, 0.5], seed=2)
    start = lambda: summaries.start_day_summary(spark, landing, table, ck, max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    land(first, landing, 2)
    start()
    forget_last_commit(ck)
    land(second, landing, 2)
    start()
    want = day_summary(hourly_counts(hourly_raw))
    assert multiset(summaries.read_day_summary(spark, table).select(*want.columns)) == multiset(want.withColumn("volume", F.col("volume").cast("decimal(38,6)")))


def test_a_large_day_is_written_as_several_files(spark, tmp_path, hourly_raw):
    landing, table = str(tmp_path / "in"), tmp_path / "out"
    one_day = hourly_raw.withColumn("ts", F.lit("2022-05-01 12:00:00 UTC").cast("timestamp"))
    one_day.repartition(8).write.parquet(landing)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        assert ingest.ingest_hourly_counts(spark, landing, str(table)).count() == hourly_raw.count()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((table / "day=2022-05-01").glob("part-*"))) > 1


def test_selected_sites_prune_the_curated_table(spark, tmp_path, folder_small):
    from footfall.operators import selection
    from tests.test_plans import plan_text

    source = os.path.join(folder_small, "ped_hourly.parquet")
    ingest.ingest_hourly_counts(spark, source, str(tmp_path / "plain"))
    ingest.ingest_hourly_counts(spark, source, str(tmp_path / "grouped"), site_groups=8)
    sites = read_sites(spark, os.path.join(folder_small, "signal_sites.parquet"))
    one = sites.select("address").join(hourly_counts(read_hourly_raw(spark, source)), "address", "left_semi").first().address
    chosen = sites.where(F.col("address") == one)
    rows = ingest.curated_counts_at(spark, str(tmp_path / "grouped"), chosen)
    assert "dynamicpruningexpression(site_group_of_8" in plan_text(rows)
    want = selection.counts_for_sites(ingest.read_curated_hourly(spark, str(tmp_path / "plain")), chosen)
    assert multiset(rows) == multiset(want) != []


def test_jobs_run_on_curated_tables(spark, tmp_path, folder_small):
    from footfall.plans import catalog, dashboard, loads, network
    from footfall.sources.tables import CuratedTables

    out = str(tmp_path / "curated")
    loads.ingest_site_catalog(spark, folder_small, out)
    loads.ingest_hourly_counts(spark, folder_small, out)
    loads.ingest_daily_counts(spark, folder_small, out)
    loads.summarise_hourly_days(spark, folder_small, out)
    curated = CuratedTables(spark, folder_small, curated=out, summarised=True)
    for job in (dashboard.hour_of_day_profile, dashboard.time_series, dashboard.time_series_historical,
                dashboard.site_table, network.site_year_over_year, network.county_hour_profile, dashboard.time_extent,
                dashboard.distinct_signals, dashboard.phase_options, dashboard.trailing_range, catalog.request_site_totals):
        assert multiset(job(spark, curated)) == multiset(job(spark, folder_small)), job.__name__


def test_recent_table_is_the_same_in_one_run_or_several(spark, tmp_path, folder_small):
    from footfall.plans import loads
    from footfall.sources import recent
    from footfall.sources.tables import Tables

    t = Tables(spark, folder_small)
    live = hourly_counts(t.live, "delivered_at")
    want = multiset(loads.refresh_recent_counts(spark, folder_small, str(tmp_path / "once")))
    table = str(tmp_path / "parts")
    recent.refresh_recent(spark, table, t.hourly())
    parts = live.randomSplit([0.4, 0.3, 0.3], seed=5)
    for part in (parts[2], parts[0], parts[1], parts[0]):
        got = recent.refresh_recent(spark, table, deliveries=part)
    assert multiset(got) == want
    assert multiset(loads.refresh_recent_counts(spark, folder_small, str(tmp_path / "once"))) == want
    days = {r[-1] for r in want}
    assert (max(days) - min(days)).days == 364 and min(days) > t.hourly().agg(F.min("ts")).first()[0].date()


def test_latest_delivery_replaces_a_count(spark):
    from footfall.sources.recent import merge_deliveries

    noon = "timestamp_ntz'2023-01-01 12:00:00'"
    row = lambda signal, phase, volume, at: f"({signal}, 'P', 'C', 1D, 1D, {noon}, {phase}, {volume}, {at})"
    table = lambda *rows: spark.sql(f"select * from values {', '.join(rows)} as t(signal_id, address, city, lat, lon, ts, phase, volume, delivered_at)")
    at = lambda minute: f"timestamp'2023-01-01 13:{minute:02}:00'"
    none = "cast(null as timestamp)"
    stored = table(row(1, 2, 5.0, none), row(1, 2, 5.0, none), row(1, "null", 6.0, none), row(2, 2, 7.0, none), row(2, 2, 7.0, none), row(3, 2, 8.0, at(9)))
    news = table(row(1, 2, 1.0, at(1)), row(1, 2, "null", at(2)), row(1, "null", 2.0, at(1)), row(1, "null", 3.0, at(1)), row(3, 2, 9.0, at(8)))
    got = merge_deliveries(stored, news).select("signal_id", "phase", "volume")
    assert multiset(got) == multiset(spark.sql("select * from values (1, 2, null), (1, null, 3.0), (2, 2, 7.0), (2, 2, 7.0), (3, 2, 8.0)"))


def test_stored_rows_are_compressed_and_keep_their_types(spark):
    import os
    from urllib.parse import urlparse

    from pyspark.sql import functions as F

    from footfall.sources.storage import stored

    rows = spark.range(20_000).select(F.lit("4000 E & 1100 S").alias("address"), (F.col("id") % 9).cast("decimal(38,6)").alias("volume"))
    kept = stored(rows, "test")
    assert kept.dtypes == rows.dtypes and kept.count() == 20_000
    assert sum(os.path.getsize(urlparse(f).path) for f in kept.inputFiles()) < 5 * 20_000
    assert stored(rows.where("false"), "test").collect() == []


def test_only_days_with_deliveries_are_merged(spark, tmp_path, monkeypatch):
    # Counts made up for the test: two days, of which one gets a delivery.
    days = [dt.datetime(2022, 5, 1, 3), dt.datetime(2022, 5, 2, 3)]
    counts, news = (spark.createDataFrame([(1, "P", "C", 1.0, 1.0, day, 2, v) for day in on], COUNTS) for on, v in ((days, 1.0), (days[1:], 5.0)))
    delivery = news.withColumn("delivered_at", F.current_timestamp())
    merge, merged = recent.merge_deliveries, []
    monkeypatch.setattr(recent, "merge_deliveries", lambda rows, news: merged.extend(r.ts for r in rows.collect()) or merge(rows, news))
    table = recent.refresh_recent(spark, str(tmp_path / "recent"), counts, delivery)
    assert sorted((r.ts, r.volume) for r in table.collect()) == [(days[0], 1.0), (days[1], 5.0)]
    assert merged == [days[1]]
