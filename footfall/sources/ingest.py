"""Loaders that turn delivered feeds into curated tables.

Each loader reads under a declared schema and appends to its table through
Spark's file sink as an incremental batch (``trigger(availableNow=True)``)
with its checkpoint kept inside the table folder (``_checkpoint``, hidden
from readers).  The checkpoint records which input files were loaded and
the sink's log records which batches were committed, so a run that stops
and is started again neither loses nor doubles rows, a second run over the
same input adds nothing, and nothing is ever deleted.  Readers see only
committed files.  For continuous loading see :mod:`footfall.streaming.feeds`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.numbers import nan_to_null
from footfall.functions.time import day_start, ntz_literal, parse_day_text
from footfall import schema
from footfall.sources import tables


#: Input that one batch of a load takes, so that a stop repeats no more than that.
BATCH_BYTES = 500 << 30

#: Name of the partition column that holds an address's group, before the number of groups.
SITE_GROUP = "site_group_of_"


def site_group(address: Column | str, groups: int) -> Column:
    """The group (from 0) that an address belongs to."""
    return F.pmod(F.xxhash64(address), F.lit(groups)).cast("int")


def hourly_partitions(site_groups: int) -> list[str]:
    """Partition columns of the curated hourly table; with one group of sites, only the day."""
    return ["day", *([f"{SITE_GROUP}{site_groups}"] if site_groups > 1 else [])]


def curated_hourly(raw: DataFrame, site_groups: int = 1) -> DataFrame:
    """Hourly rows as curated: UTC wall-clock ``ts``, NaN volume as null, plus the partition columns.

    Rows of a partition are placed together, in as many files as its size
    asks for, so no task has to hold a whole day of a large feed.
    """
    counts = tables.hourly_counts(raw).withColumn("day", F.to_date("ts"))
    partitions = hourly_partitions(site_groups)
    for name in partitions[1:]:
        counts = counts.withColumn(name, site_group("address", site_groups))
    return counts.hint("rebalance", *partitions)


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``, so a file or a folder can feed a stream source."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _source(spark: SparkSession, struct, fmt: str, source: str, batch_bytes: int) -> DataFrame:
    """A stream of the files at ``source``, taken in batches of about ``batch_bytes``."""
    return spark.readStream.schema(struct).format(fmt).option("maxBytesPerTrigger", batch_bytes).load(exact_glob(source))


def _load(frame: DataFrame, target: str, *partition_by: str) -> None:
    writer = (
        frame.writeStream.format("parquet")
        .option("checkpointLocation", f"{target}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start(target).awaitTermination()


def ingest_hourly_counts(
    spark: SparkSession, source: str, target: str, fmt: str = "parquet", site_groups: int = 1, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Load the hourly feed into a curated table partitioned by ``day`` and, for large feeds, by groups of sites.

    Nothing is trimmed, recased or deduplicated: repeated deliveries stay, as
    every downstream sum counts them.  ``day`` partitions let date-bounded
    queries prune whole folders; ``site_groups`` lets a selection of sites
    skip the others' files too (see :func:`curated_counts_at`).  Choose it so
    that a group's share of a day is some hundred megabytes, and keep it for
    the life of the table.
    """
    raw = _source(spark, schema.HOURLY_RAW, fmt, source, batch_bytes)
    _load(curated_hourly(raw, site_groups), target, *hourly_partitions(site_groups))
    return read_curated_hourly(spark, target)


def _bounded(df: DataFrame, start: _dt.date | None, end: _dt.date | None) -> DataFrame:
    if start is not None:
        df = df.where((F.col("day") >= F.lit(start)) & (F.col("ts") >= ntz_literal(start)))
    if end is not None:
        df = df.where((F.col("day") <= F.lit(end)) & (F.col("ts") < ntz_literal(end + _dt.timedelta(days=1))))
    return df


def read_curated_hourly(
    spark: SparkSession,
    path: str,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
) -> DataFrame:
    """The curated hourly table, optionally bounded to whole days ``start`` .. ``end``.

    Bounds on ``day`` prune partition folders before any file is opened; the
    same bounds on ``ts`` are pushed into the Parquet reader.
    """
    return _bounded(spark.read.parquet(path), start, end).select(*schema.COUNT_COLUMNS, "day")


def curated_counts_at(
    spark: SparkSession, path: str, sites: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None
) -> DataFrame:
    """Curated hourly rows at the sites' addresses, optionally bounded to whole days.

    In a table with groups of sites, Spark finds the selected sites' groups
    first and opens only their folders (dynamic partition pruning).
    """
    rows = _bounded(spark.read.parquet(path), start, end)
    wanted, keys = sites.select("address"), ["address"]
    for name in rows.columns:
        if name.startswith(SITE_GROUP):
            wanted = wanted.withColumn(name, site_group("address", int(name.removeprefix(SITE_GROUP))))
            keys.append(name)
    return rows.join(wanted, keys, "left_semi").select(*schema.COUNT_COLUMNS, "day")


def ingest_site_catalog(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Load the site catalog, drop exact repeated rows and keep it as a table.

    Values stay exactly as stored (no trimming, case change or Unicode
    normalisation) because selections match address text exactly.  The
    de-duplication is stateful, so rows repeated across loads are dropped
    too; the state holds one entry per distinct catalog row.
    """
    if fmt.startswith("json"):
        sites = tables.read_sites(spark, source, fmt).distinct()
        sites.write.mode("errorifexists").parquet(target)
        return spark.read.parquet(target)
    raw = _source(spark, schema.SITES, fmt, source, BATCH_BYTES)
    _load(raw.dropDuplicates(), target)
    return spark.read.parquet(target)


def day_text_problem(text: Column) -> Column:
    """Why a day text is unusable, or null when it is a valid ``YYYY-MM-DD`` date."""
    return (
        F.when(text.isNull(), F.lit("missing_day"))
        .when(text == "", F.lit("empty_day"))
        .when(~text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit("bad_day_format"))
        .when(parse_day_text(text).isNull(), F.lit("impossible_date"))
    )


def split_daily(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered daily rows into curated rows and quarantined rows.

    Curated rows carry ``ts`` as the date at 00:00 (``timestamp_ntz``) and
    NaN volumes as null.  Quarantined rows keep every original value and add
    ``reason``.  Together they are exactly the delivered rows.
    """
    tagged = raw.withColumn("reason", day_text_problem(F.col("ts")))
    good = tagged.where(F.col("reason").isNull()).select(
        "signal_id", "address", "city", "lat", "lon",
        day_start(parse_day_text("ts")).alias("ts"),
        nan_to_null("volume").alias("volume"),
    )
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def ingest_daily_counts(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Load the daily feed, quarantine unusable day text, keep the rest.

    The table is partitioned by year so that range queries over the five-year
    feed prune folders.  Curated rows and quarantined rows are two loads of
    the same files, each with its own checkpoint.
    """
    raw = _source(spark, schema.DAILY_RAW, fmt, source, BATCH_BYTES)
    good, bad = split_daily(raw)
    _load(good.withColumn("year", F.year("ts")), target, "year")
    _load(bad, quarantine)
    return read_curated_daily(spark, target)


def read_curated_daily(
    spark: SparkSession,
    path: str,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
) -> DataFrame:
    """The curated daily table, optionally bounded to ``start`` .. ``end`` (years pruned first)."""
    df = spark.read.parquet(path)
    if "year" in df.columns:
        if start is not None:
            df = df.where(F.col("year") >= start.year)
        if end is not None:
            df = df.where(F.col("year") <= end.year)
    if start is not None:
        df = df.where(F.col("ts") >= ntz_literal(start))
    if end is not None:
        df = df.where(F.col("ts") <= ntz_literal(end))
    return df.select("signal_id", "address", "city", "lat", "lon", "ts", "volume")
