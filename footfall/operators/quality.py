"""Data-quality checks over the catalog and the count feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.stats import outlier_rows


def repeated_count_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows delivered more than once, with the number of copies (nulls equal)."""
    cols = raw.columns
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def _distinct_with_null(c) -> F.Column:
    # A struct holding a null is itself non-null, so null counts as one value.
    return F.count_distinct(F.struct(c))


def site_attribute_conflicts(counts: DataFrame) -> DataFrame:
    """Signals with more than one address, city or (lat, lon) across their rows."""
    combos = counts.select("signal_id", "address", "city", "lat", "lon").distinct()
    per_signal = combos.groupBy("signal_id").agg(
        _distinct_with_null("address").alias("addresses"),
        _distinct_with_null("city").alias("cities"),
        F.count_distinct(F.struct("lat", "lon")).alias("positions"),
    )
    return per_signal.where((F.col("addresses") > 1) | (F.col("cities") > 1) | (F.col("positions") > 1))


def site_coverage(counts: DataFrame) -> DataFrame:
    """Per signal: first and last hour, hours and days with data, missing days, null estimates, rows.

    The hours of a day are bits of one number, kept apart by minute and
    second, so distinct times are counted exactly in one row a day.
    """
    per_day = counts.groupBy("signal_id", F.to_date("ts").alias("day"), F.minute("ts"), F.date_part(F.lit("SECOND"), "ts")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.bit_or(F.expr("shiftleft(1, hour(ts))")).alias("hours"),
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("volume").isNull()).alias("nulls"),
    ).groupBy("signal_id", "day").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum(F.bit_count("hours")).alias("hours"), F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
    )
    per_signal = per_day.groupBy("signal_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("hours").cast("long").alias("hours"),
        F.count(F.lit(1)).alias("days_with_data"),
        F.min("day").alias("_first_day"), F.max("day").alias("_last_day"),
        F.sum("nulls").cast("long").alias("null_volumes"),
        F.sum("rows").cast("long").alias("rows"),
    )
    span = F.datediff("_last_day", "_first_day") + 1
    return per_signal.select(
        "signal_id", "first_ts", "last_ts", "hours", "days_with_data",
        (span - F.col("days_with_data")).cast("long").alias("missing_days"),
        "null_volumes", "rows",
    )


def catalog_count_mismatch(sites: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Addresses on one side only: in the feeds but not the catalog, or the reverse.

    ``counts_only`` rows count the address's rows in all feeds;
    ``catalog_only`` rows count its catalog rows.  Addresses compare exactly.
    """
    fed = None
    for feed in feeds:
        part = feed.groupBy("address").agg(F.count(F.lit(1)).alias("feed_rows"))
        fed = part if fed is None else fed.unionByName(part)
    fed = fed.groupBy("address").agg(F.sum("feed_rows").alias("feed_rows"))
    listed = sites.groupBy("address").agg(F.count(F.lit(1)).alias("catalog_rows"))
    both = fed.join(listed, "address", "full_outer")
    return both.where(F.col("feed_rows").isNull() | F.col("catalog_rows").isNull()).select(
        "address",
        F.when(F.col("catalog_rows").isNull(), F.lit("counts_only")).otherwise(F.lit("catalog_only")).alias("side"),
        F.coalesce("feed_rows", "catalog_rows").cast("long").alias("rows"),
    )


def hourly_outliers(counts: DataFrame) -> DataFrame:
    """Hourly rows beyond 1.5 IQR of their signal's box quartiles, with the quartiles."""
    return outlier_rows(counts, ["signal_id"]).select("signal_id", "ts", "phase", "volume", "q1", "q3")


def address_key(address) -> F.Column:
    """An address folded for matching: lower case, inner runs of spaces as one, ends trimmed."""
    col = F.col(address) if isinstance(address, str) else address
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


def address_variants(sites: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Feed addresses that match no catalog address exactly but do after folding case and spaces.

    One row per feed address with its catalog spelling and the feed rows it
    holds, so the catalog or the feed can be corrected; exact selections miss
    these rows.
    """
    fed = None
    for feed in feeds:
        part = feed.groupBy("address").agg(F.count(F.lit(1)).alias("rows"))
        fed = part if fed is None else fed.unionByName(part)
    fed = fed.groupBy("address").agg(F.sum("rows").cast("long").alias("rows"))
    catalog = sites.select("address").distinct()
    unmatched = fed.join(catalog, "address", "left_anti")
    keyed_catalog = catalog.select(F.col("address").alias("catalog_address"), address_key("address").alias("_k"))
    return (
        unmatched.select("address", "rows", address_key("address").alias("_k"))
        .join(keyed_catalog, "_k")
        .select("address", "catalog_address", "rows")
    )


def signal_moves(counts: DataFrame) -> DataFrame:
    """Signals reported at more than one position, with the time span at each position.

    Rows without a position are left out.  One row per signal and position,
    ordered by ``first_ts`` within the signal through ``position_no``.
    """
    from pyspark.sql import Window

    spans = (
        counts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("signal_id", "lat", "lon")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("rows"))
    )
    per_signal = Window.partitionBy("signal_id")
    ordered = per_signal.orderBy("first_ts", "lat", "lon")
    return (
        spans.withColumn("positions", F.count(F.lit(1)).over(per_signal))
        .where(F.col("positions") > 1)
        .select("signal_id", F.row_number().over(ordered).cast("int").alias("position_no"),
                "lat", "lon", "first_ts", "last_ts", "rows")
    )


def site_quality_scores(counts: DataFrame, raw: DataFrame) -> DataFrame:
    """One data-quality row per signal, for ranking sites for maintenance.

    ``counts`` are the hourly rows as operators read them, ``raw`` the same
    rows as stored (exact copies are found there).  Shares are of the
    signal's rows: ``null_share`` (null estimates), ``repeat_share`` (extra
    copies of rows delivered more than once), ``outlier_share`` (estimates
    beyond the box-plot whiskers, of the non-null ones) and
    ``missing_day_share`` (days without rows within the signal's span).
    ``conflict`` flags more than one address, city or position.  ``score``
    multiplies the complements of the four shares: 1 is a clean record,
    lower is worse.
    """
    coverage = site_coverage(counts).select(
        "signal_id", "rows", "null_volumes", "missing_days",
        (F.col("days_with_data") + F.col("missing_days")).alias("_span_days"),
    )
    extra = repeated_count_rows(raw).groupBy("signal_id").agg(
        F.sum(F.col("copies") - 1).cast("long").alias("repeat_rows")
    )
    outliers = outlier_rows(counts, ["signal_id"]).groupBy("signal_id").agg(
        F.count(F.lit(1)).alias("outlier_rows")
    )
    non_null = counts.where(F.col("volume").isNotNull()).groupBy("signal_id").agg(
        F.count(F.lit(1)).alias("_values")
    )
    conflicts = site_attribute_conflicts(raw).select("signal_id", F.lit(True).alias("conflict"))
    joined = (
        coverage.join(extra, "signal_id", "left")
        .join(outliers, "signal_id", "left")
        .join(non_null, "signal_id", "left")
        .join(conflicts, "signal_id", "left")
    )
    null_share = F.col("null_volumes") / F.col("rows")
    repeat_share = F.coalesce("repeat_rows", F.lit(0)) / F.col("rows")
    outlier_share = F.coalesce(F.try_divide(F.col("outlier_rows"), F.col("_values")), F.lit(0.0))
    missing_share = F.col("missing_days") / F.col("_span_days")
    shares = joined.select(
        "signal_id", "rows",
        null_share.alias("null_share"), repeat_share.alias("repeat_share"),
        outlier_share.alias("outlier_share"), missing_share.alias("missing_day_share"),
        F.coalesce("conflict", F.lit(False)).alias("conflict"),
    )
    score = (
        (1 - F.col("null_share")) * (1 - F.col("repeat_share"))
        * (1 - F.col("outlier_share")) * (1 - F.col("missing_day_share"))
    )
    return shares.withColumn("score", score)


def counter_outages(*feeds: DataFrame) -> DataFrame:
    """Every longest run of days on which a signal that had begun to count gave no volume, over all feeds together.

    ``ongoing`` marks outages that last until the latest day of any feed.
    """
    seen = [f.groupBy("signal_id", F.to_date("ts").alias("day")).agg(F.count("volume").alias("volumes")) for f in feeds]
    days = reduce(DataFrame.unionByName, seen).where(F.col("day").isNotNull()).groupBy("signal_id", "day").agg(F.sum("volumes").alias("volumes"))
    latest = days.select(F.max("day")).scalar()
    following = F.lead("day").over(Window.partitionBy("signal_id").orderBy("day"))
    runs = days.where("volumes > 0").withColumn("next", following).select(
        "signal_id", F.date_add("day", 1).alias("first_day"), F.coalesce(F.date_sub("next", 1), latest).alias("last_day"), F.col("next").isNull().alias("ongoing")
    )
    return runs.where("first_day <= last_day").select(
        "signal_id", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).cast("long").alias("days"), "ongoing"
    )
