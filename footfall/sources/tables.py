"""Readers for the site catalog, the two count feeds, study areas and saved requests.

Every reader declares its schema (no inference) and returns the columns under
the names the operators use.  Count readers return ``ts`` as UTC wall clock
(``timestamp_ntz``) and turn NaN volumes into nulls.  Optional date bounds are
applied to the stored column before conversion, so they reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall import schema
from footfall.functions.numbers import nan_to_null
from footfall.functions.time import day_start, parse_day_text, utc_instant_literal, utc_wall_clock

SITES = "signal_sites"
HOURLY = "ped_hourly"
HOURLY_DAYS = "hourly_days"
DAILY = "ped_daily"
LIVE = "ped_live"
STUDY_AREAS = "study_areas"
REPORT_REQUESTS = "report_requests"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def table_stream_path(folder: str, name: str) -> str:
    """A path the streaming file source accepts for table ``name``, file or folder alike.

    The stream source needs a folder or a glob.  The one-character class
    ``[t]`` turns ``<name>.parquet`` into a glob that matches exactly that
    name, so a single Parquet file and a folder of part files both work.
    """
    return os.path.join(folder, f"{name}.parque[t]")


def read_table(spark: SparkSession, path: str, struct, fmt: str = "parquet") -> DataFrame:
    """Read a table under a declared schema."""
    return spark.read.schema(struct).format(fmt).load(path)


def read_sites(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The site catalog: ``address, city, county, lat, lon``.

    ``fmt`` may be ``parquet``, ``json`` (an array of records or a single
    record, over any number of lines), ``json-lines`` (one record per line)
    or ``json-columns``, the column-oriented layout
    ``{"ADDRESS": {"0": "..."}, "CITY": {...}, ...}`` that data-frame
    libraries write by default.  JSON keys are those of
    :data:`footfall.schema.SITE_KEYS`, in any case as long as a file keeps to
    it; a missing key reads as null.  Text that is not JSON, such as a file
    that was cut off, raises an error.
    """
    if fmt == "json-columns":
        return _read_column_oriented_sites(spark, path)
    if fmt in ("json", "json-lines"):
        return _read_site_records(spark, path, fmt == "json")
    return read_table(spark, path, schema.SITES, fmt)


def _read_site_records(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    reader = spark.read.option("multiLine", multi_line).option("mode", "FAILFAST")
    # Which spelling of the keys the file uses, and which values are numbers throughout.
    found = {f.name.lower(): f for f in reader.json(path).schema}
    columns = {f: found.get(schema.SITE_KEYS[f.name].lower(), T.StructField(schema.SITE_KEYS[f.name], T.StringType())) for f in schema.SITES}
    keys = {f: column.name for f, column in columns.items()}
    # Spark goes back to the file for every number that it reads as text, so only other values are read
    # as text before they take their declared type.
    plain = {f: isinstance(f.dataType, T.DoubleType) and isinstance(column.dataType, T.NumericType) for f, column in columns.items()}
    records = reader.schema(T.StructType([T.StructField(key, f.dataType if plain[f] else T.StringType()) for f, key in keys.items()])).json(path)
    return records.select(*[F.col(key).cast(f.dataType).alias(f.name) for f, key in keys.items()])


def _read_column_oriented_sites(spark: SparkSession, path: str) -> DataFrame:
    names = schema.SITE_KEYS
    types = {"address": T.StringType(), "city": T.StringType(), "county": T.StringType(),
             "lat": T.DoubleType(), "lon": T.DoubleType()}
    struct = T.StructType([T.StructField(src, T.MapType(T.StringType(), types[ours]))
                           for ours, src in names.items()])
    raw = spark.read.schema(struct).option("multiLine", True).option("mode", "FAILFAST").json(path)
    rows = raw.select(F.explode(F.map_keys(F.col(names["address"]))).alias("row_key"), "*")
    return rows.select(
        *[F.element_at(F.col(src), F.col("row_key")).alias(ours) for ours, src in names.items()]
    )


def hourly_counts(raw: DataFrame, *more: str) -> DataFrame:
    """Hourly feed rows with ``ts`` as UTC wall clock and NaN volumes as null; ``more`` names further columns to keep."""
    return raw.select(
        "signal_id", "address", "city", "lat", "lon",
        utc_wall_clock("ts").alias("ts"),
        "phase",
        nan_to_null("volume").alias("volume"),
        *more,
    )


def read_hourly_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The hourly feed as stored, ``ts`` a UTC instant."""
    return read_table(spark, path, schema.HOURLY_RAW, fmt)


def read_hourly(
    spark: SparkSession,
    path: str,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Hourly counts, optionally bounded to whole UTC days ``start`` .. ``end``."""
    raw = read_hourly_raw(spark, path, fmt)
    if start is not None:
        raw = raw.where(F.col("ts") >= utc_instant_literal(start))
    if end is not None and end < _dt.date.max:
        raw = raw.where(F.col("ts") < utc_instant_literal(end + _dt.timedelta(days=1)))
    return hourly_counts(raw)


def read_daily_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The daily feed as stored, ``ts`` as day text."""
    return read_table(spark, path, schema.DAILY_RAW, fmt)


def daily_counts(raw: DataFrame) -> DataFrame:
    """Daily feed rows with valid ``YYYY-MM-DD`` text, as counts at 00:00.

    Rows whose day text is unusable are left out (see
    :func:`footfall.sources.ingest.ingest_daily_counts` for the quarantine).
    ``phase`` is null: the daily feed has no phases.
    """
    day = parse_day_text("ts")
    return raw.where(day.isNotNull()).select(
        "signal_id", "address", "city", "lat", "lon",
        day_start(day).alias("ts"),
        F.lit(None).cast("int").alias("phase"),
        nan_to_null("volume").alias("volume"),
    )


def read_daily(
    spark: SparkSession,
    path: str,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Daily counts with usable day text, optionally bounded to ``start`` .. ``end``.

    Valid ``YYYY-MM-DD`` text sorts like the dates it names, so the bounds are
    also applied to the stored text, where the Parquet reader can use them.
    """
    raw = read_daily_raw(spark, path, fmt)
    if start is not None:
        raw = raw.where(F.col("ts") >= start.isoformat())
    if end is not None:
        raw = raw.where(F.col("ts") <= end.isoformat())
    counts = daily_counts(raw)
    if start is not None:
        counts = counts.where(F.col("ts") >= day_start(F.lit(start)))
    if end is not None:
        counts = counts.where(F.col("ts") <= day_start(F.lit(end)))
    return counts


def scan_hourly(
    spark: SparkSession,
    path: str,
    sites: DataFrame | None = None,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Hourly counts of the selected sites' addresses within whole UTC days.

    Date bounds reach the scan; the address filter is a semi join against
    the sites (broadcast while small), so a long selection never
    becomes a literal list.
    """
    from footfall.operators.selection import counts_for_sites

    counts = read_hourly(spark, path, start, end, fmt)
    return counts if sites is None else counts_for_sites(counts, sites)


def scan_daily(
    spark: SparkSession,
    path: str,
    sites: DataFrame | None = None,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Daily counts (usable day text) of the selected sites' addresses within ``start`` .. ``end``."""
    from footfall.operators.selection import counts_for_sites

    counts = read_daily(spark, path, start, end, fmt)
    return counts if sites is None else counts_for_sites(counts, sites)


def read_study_areas(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schema.STUDY_AREAS, fmt)


def read_report_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schema.REPORT_REQUESTS, fmt)


@dataclass(frozen=True)
class Tables:
    """The five tables of one deployment, read from a folder of Parquet files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    @property
    def sites(self) -> DataFrame:
        return read_sites(self.spark, self.path(SITES))

    def hourly(self, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
        return read_hourly(self.spark, self.path(HOURLY), start, end)

    def hourly_at(self, sites: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
        """Hourly rows at the sites' addresses, optionally bounded to whole days."""
        from footfall.operators.selection import counts_for_sites

        return counts_for_sites(self.hourly(start, end), sites)

    def hourly_spans(self) -> DataFrame:
        """Address, signal, phase and ``first_ts`` and ``last_ts`` of hourly rows, each span within one day."""
        return self.hourly().select("address", "signal_id", "phase", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"))

    @property
    def hourly_raw(self) -> DataFrame:
        return read_hourly_raw(self.spark, self.path(HOURLY))

    def daily(self, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
        return read_daily(self.spark, self.path(DAILY), start, end)

    @property
    def daily_raw(self) -> DataFrame:
        return read_daily_raw(self.spark, self.path(DAILY))

    @property
    def live(self) -> DataFrame:
        return read_table(self.spark, self.path(LIVE), schema.LIVE_RAW)

    @property
    def study_areas(self) -> DataFrame:
        return read_study_areas(self.spark, self.path(STUDY_AREAS))

    @property
    def requests(self) -> DataFrame:
        return read_report_requests(self.spark, self.path(REPORT_REQUESTS))


@dataclass(frozen=True)
class CuratedTables(Tables):
    """Tables where the feeds and catalog are the loaders' curated output.

    ``curated`` holds ``signal_sites/``, ``ped_hourly/`` (partitioned by
    day) and ``ped_daily/`` (partitioned by year) as written by
    :mod:`footfall.sources.ingest` or :mod:`footfall.streaming.feeds`;
    study areas and saved requests are still read from ``folder``.  Date
    bounds and, in a table with groups of sites, the selected sites prune
    partition folders.  With ``summarised``, ``hourly_days/`` holds the day
    summary, as kept by :mod:`footfall.streaming.summaries`, and questions
    that it answers leave the feed alone.
    """

    curated: str = ""
    summarised: bool = False

    def curated_path(self, name: str) -> str:
        return f"{self.curated.rstrip('/')}/{name}"

    @property
    def sites(self) -> DataFrame:
        return self.spark.read.schema(schema.SITES).parquet(self.curated_path(SITES))

    def hourly(self, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
        from footfall.sources.ingest import read_curated_hourly

        return read_curated_hourly(self.spark, self.curated_path(HOURLY), start, end).drop("day")

    def hourly_at(self, sites: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
        from footfall.sources.ingest import curated_counts_at

        return curated_counts_at(self.spark, self.curated_path(HOURLY), sites, start, end).drop("day")

    def hourly_days(self) -> DataFrame:
        """The day summary (see :func:`footfall.operators.running.day_summary`)."""
        from footfall.streaming.summaries import read_day_summary

        return read_day_summary(self.spark, self.curated_path(HOURLY_DAYS))

    def hourly_spans(self) -> DataFrame:
        return self.hourly_days() if self.summarised else super().hourly_spans()

    def daily(self, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
        from footfall.sources.ingest import read_curated_daily

        return read_curated_daily(self.spark, self.curated_path(DAILY), start, end).withColumn(
            "phase", F.lit(None).cast("int")
        ).select(*schema.COUNT_COLUMNS)


def tables_of(spark: SparkSession, source: "str | Tables") -> Tables:
    """``source`` itself when it is a :class:`Tables`, else the Parquet tables in that folder."""
    return source if isinstance(source, Tables) else Tables(spark, source)
