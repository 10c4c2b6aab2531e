"""The recent table: the last year of hourly counts, with live deliveries and revisions merged in.

The table holds one folder per day.  A refresh writes the days that new
deliveries touch and then lists, in a new version, which folder holds each
day of the last year; aged-out days are no longer listed.  Readers open the
newest version, so they never see half a refresh, and a refresh that was
stopped is simply run again.  Files of earlier versions stay where they are.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schema

COUNT = ["signal_id", "ts", "phase"]
VERSION = "version long, day date, folder string"


def merge_deliveries(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Counts after deliveries, both with ``delivered_at``, which is null for rows of the hourly feed.

    Of a count's deliveries the latest applies, on a tie the greatest by
    volume, address, city and position.  It replaces all rows of that count;
    other rows stay as they are.  Since rows keep their ``delivered_at``, the
    result is the same in one run or several, and for repeated deliveries.
    """
    values = ["delivered_at", "volume", "address", "city", "lat", "lon"]
    every = rows.where("delivered_at is not null").unionByName(deliveries.select(*rows.columns))
    applied = every.groupBy(*COUNT).agg(F.max(F.struct(*values)).alias("best")).select(*COUNT, "best.*")
    keys = applied.select(*[F.col(c).alias(f"_{c}") for c in COUNT])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in COUNT]
    untouched = rows.where("delivered_at is null").join(keys, same, "left_anti")
    return untouched.unionByName(applied.select(*rows.columns))


def _current(spark: SparkSession, table: str) -> tuple[int, dict[_dt.date, str]]:
    """The newest version's number and the folder of each of its days: a year of them at most."""
    try:
        versions = spark.read.schema(VERSION).parquet(f"{table}/versions")
        newest = versions.where(F.col("version") == versions.select(F.max("version")).scalar()).collect()
    except AnalysisException:
        newest = []
    return (newest[0].version if newest else 0), {r.day: r.folder for r in newest}


def exists(spark: SparkSession, table: str) -> bool:
    """Whether the table has been made."""
    return bool(_current(spark, table)[0])


def _read_days(spark: SparkSession, table: str, folders: dict[_dt.date, str]) -> DataFrame:
    fields = "signal_id long, address string, city string, lat double, lon double, ts timestamp_ntz, phase int, volume double, delivered_at timestamp"
    paths = [f"{table}/{folder}/day={day}" for day, folder in folders.items()]
    return spark.read.schema(fields).parquet(*paths) if paths else spark.createDataFrame([], fields)


def read_recent(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the recent table, with their ``day``."""
    return _read_days(spark, table, _current(spark, table)[1]).select(*schema.COUNT_COLUMNS, F.to_date("ts").alias("day"))


def refresh_recent(spark: SparkSession, table: str, counts: DataFrame | None = None, deliveries: DataFrame | None = None, keep_days: int = 365) -> DataFrame:
    """Bring the recent table up to date and return it.

    ``counts`` are hourly rows that the table doesn't hold yet, such as the
    whole feed when it is made.  ``deliveries`` also have ``delivered_at``,
    and may have been applied before.  The table keeps the ``keep_days`` days
    that end with the latest one it has seen.
    """
    number, folders = _current(spark, table)
    days_of = lambda rows: set() if rows is None else {r[0] for r in rows.select(F.to_date("ts")).distinct().collect()} - {None}
    delivered = days_of(deliveries)
    touched = days_of(counts) | delivered
    latest = max([*touched, *folders], default=None)
    if latest is None:
        return read_recent(spark, table)
    oldest = latest - _dt.timedelta(days=keep_days - 1)
    touched = sorted(day for day in touched if day >= oldest)
    rows = _read_days(spark, table, {day: folders[day] for day in touched if day in folders})
    recent = F.col("ts") >= F.lit(oldest.isoformat()).cast("timestamp_ntz")
    if counts is not None:
        rows = rows.unionByName(counts.where(recent).select(*schema.COUNT_COLUMNS, F.lit(None).cast("timestamp").alias("delivered_at")))
    if deliveries is not None:
        # Counts of days without deliveries, new or held, have nothing to be merged with and needn't be moved for it.
        merged = F.to_date("ts").isin(sorted(delivered | set(folders)))
        rows = merge_deliveries(rows.where(merged), deliveries.where(recent)).unionByName(rows.where(~merged))
    folder = f"days-{number + 1}-{uuid.uuid4().hex[:12]}"
    rows.withColumn("day", F.to_date("ts")).hint("rebalance", "day").write.partitionBy("day").parquet(f"{table}/{folder}")
    folders = {day: name for day, name in folders.items() if day >= oldest} | dict.fromkeys(touched, folder)
    listed = spark.createDataFrame([(number + 1, day, name) for day, name in folders.items()], VERSION)
    listed.coalesce(1).write.mode("append").parquet(f"{table}/versions")
    return read_recent(spark, table)
