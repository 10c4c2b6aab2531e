"""Time series, the site table and totals.

Every operator takes an optional ``keys`` list: extra grouping columns that
let one plan answer many selections at once (for example ``["request_id"]``
when a batch of saved requests is joined to the counts).  With no keys they
answer one selection.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import compact_number, exact_volume, rounded_total, total
from footfall.functions.time import date_label, ntz_text, time_bucket


def with_bucket(counts: DataFrame, unit: str | Column) -> DataFrame:
    """Add ``bucket``: the ``ts`` label for a time unit (see :func:`time_bucket`)."""
    return counts.withColumn("bucket", time_bucket("ts", unit))


def time_series(counts: DataFrame, unit: str | Column, keys: Sequence[str] = ()) -> DataFrame:
    """Rounded volume per signal, address and time bucket.

    Sums skip nulls and an all-null group sums to 0; rounding is half to even
    and follows the sum.
    """
    keys = list(keys)
    return (
        with_bucket(counts, unit)
        .groupBy(*keys, "signal_id", "address", "bucket")
        .agg(rounded_total().alias("volume"))
        .select(*keys, "signal_id", "address", F.col("bucket").alias("ts"), "volume")
    )


def _first_non_null(c: str) -> Column:
    """The non-null value of ``c`` from the row first by ``(ts, signal_id, c)``."""
    return F.min(F.when(F.col(c).isNotNull(), F.struct("ts", "signal_id", c))).getField(c)


def site_table(
    counts: DataFrame,
    unit: str | Column,
    phase: int | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Rounded volume per address and bucket, with the site's signal, city and position.

    Signals that share an address merge into one row.  ``signal_id``,
    ``city``, ``lat`` and ``lon`` are each the non-null value of the row first
    by ``(ts, signal_id, value)``, a choice that does not depend on row order.
    ``phase`` is the selected phase, or absent when all phases are selected.
    """
    keys = list(keys)
    # Rows without site attributes (collapsed request rows) give a table without them.
    attributes = [c for c in ("city", "lat", "lon") if c in counts.columns]
    # Raw rows are hashed down to one per signal and bucket first; picking
    # attributes needs a sort, which then only sees that small result.
    by_signal = with_bucket(counts, unit).groupBy(*keys, "address", "bucket", "signal_id", *attributes).agg(
        F.min("ts").alias("ts"), F.sum(exact_volume("volume")).alias("volume")
    )
    grouped = (
        by_signal.groupBy(*keys, "address", "bucket")
        .agg(
            F.min(F.struct("ts", "signal_id")).getField("signal_id").alias("signal_id"),
            rounded_total().alias("volume"),
            *[_first_non_null(c).alias(c) for c in attributes],
        )
    )
    cols = [*keys, "address", F.col("bucket").alias("ts"), "signal_id"]
    if phase is not None:
        cols.append(F.lit(phase).cast("int").alias("phase"))
    return grouped.select(*cols, "volume", *attributes)


def display_table(site_rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The site table as shown and downloaded.

    Columns ``signal_id, ts, [phase,] volume, city, lat, lon``: the address
    is dropped and ``ts`` becomes ``YYYY-MM-DD HH:MM:SS`` text.
    """
    keys = list(keys)
    cols = [*keys, "signal_id", ntz_text("ts").alias("ts")]
    if "phase" in site_rows.columns:
        cols.append("phase")
    return site_rows.select(*cols, "volume", "city", "lat", "lon")


def totals_by_site(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Total volume per signal over all its addresses, rounded once at the end."""
    keys = list(keys)
    return counts.groupBy(*keys, "signal_id").agg(rounded_total().alias("volume"))


def share_by_site(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each signal's share of the sum of the (rounded) totals; null when that sum is 0."""
    keys = list(keys)
    if not keys:
        grand = totals.select(F.sum("volume")).scalar()
        return totals.select("signal_id", "volume", F.try_divide("volume", F.nullif(grand, F.lit(0.0))).alias("share"))
    sums = totals.groupBy(*keys).agg(F.sum("volume").alias("_sum"))
    return (
        totals.join(sums, keys)
        .select(*keys, "signal_id", "volume", F.try_divide("volume", F.nullif("_sum", F.lit(0.0))).alias("share"))
    )


def pivot_time_series(site_rows: DataFrame, signal_ids: Sequence[int] | None = None) -> DataFrame:
    """One row per bucket and one column per signal id (ascending), cells the summed volume.

    The column list must be known to build the schema: pass ``signal_ids``,
    or it is read from the data (one small distinct query).  Absent cells are
    null.
    """
    if signal_ids is None:
        signal_ids = [r[0] for r in site_rows.select("signal_id").distinct().orderBy("signal_id").collect()]
    signal_ids = sorted(int(s) for s in signal_ids)
    return (
        site_rows.groupBy("ts")
        .pivot("signal_id", signal_ids)
        .agg(F.sum("volume"))
        .orderBy("ts")
    )


def _cutoff(latest: Column, days: int | None, months: int | None) -> Column:
    if months is not None:
        return F.timestamp_add("MONTH", F.lit(-months), latest)
    return F.timestamp_add("HOUR", F.lit(-24 * days), latest)


def trailing_range(series: DataFrame, days: int | None = 7, months: int | None = None,
                   keys: Sequence[str] = ()) -> DataFrame:
    """Series rows within a trailing span of the latest bucket present (inclusive).

    The span is ``days`` (1 or 7 in the chart's range buttons) or, when
    given, ``months`` calendar months (1 or 6); with neither the series is
    kept whole.  The anchor is the latest ``ts`` of the whole series, one
    value for all signals (per key when ``keys`` are given), computed as a
    scalar subquery or a per-key summary, never on the driver.
    """
    keys = list(keys)
    if days is None and months is None:
        return series
    if not keys:
        latest = series.select(F.max("ts")).scalar()
        return series.where(F.col("ts") >= _cutoff(latest, days, months))
    anchors = series.groupBy(*keys).agg(F.max("ts").alias("_latest"))
    return (
        series.join(anchors, keys)
        .where(F.col("ts") >= _cutoff(F.col("_latest"), days, months))
        .drop("_latest")
    )


def trailing_rows(counts: DataFrame, spans: DataFrame, days: int | None = 7, months: int | None = None) -> DataFrame:
    """Count rows that an hourly series shows in its trailing span (see :func:`trailing_range`).

    ``spans`` tells when the same selection has rows (``last_ts``).  The
    latest hour comes from there, so only rows from the cut-off on are
    summed into a series afterwards.
    """
    if days is None and months is None:
        return counts
    latest = time_bucket(spans.select(F.max("last_ts")).scalar(), "Hour")
    return counts.where(F.col("ts") >= _cutoff(latest, days, months))


def daily_sums(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum per key and UTC date of the rows present (nulls skipped, all-null gives 0)."""
    keys = list(keys)
    return counts.groupBy(*keys, F.to_date("ts").alias("day")).agg(total().alias("volume"))


def dense_daily_totals(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One total per calendar day from the first to the last day with rows, 0 for empty days.

    Each day with rows also stands for the empty days up to the next one, so
    the counts are read once.
    """
    keys = list(keys)
    sums = daily_sums(counts, keys).where(F.col("day").isNotNull())
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    return (
        sums.withColumn("_to", F.coalesce(F.date_sub(following, 1), F.col("day"))).withColumnRenamed("day", "_from")
        .select("*", F.explode(F.sequence("_from", "_to")).alias("day"))
        .select(*keys, "day", F.when(F.col("day") == F.col("_from"), F.col("volume")).otherwise(F.lit(0.0)).alias("volume"))
    )


def headline_metrics(counts: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Total volume and number of addresses with data, raw and compact, with date labels.

    The headline covers every row it is given: callers pass rows filtered by
    site only, not by date or phase, as the dashboard shows them.
    """
    keys = list(keys)
    # Summing per address first keeps the distinct count cheap: one row per address.
    per_address = counts.groupBy(*keys, "address").agg(F.sum("volume").alias("volume"))
    agg = per_address.groupBy(*keys).agg(
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total"),
        F.count("address").alias("sites"),
    )
    out = agg.select(
        *keys, "total", "sites",
        compact_number("total").alias("total_label"),
        compact_number("sites", whole=True).alias("sites_label"),
    )
    if start is not None or end is not None:
        out = out.select(
            "*",
            date_label(F.lit(start)).alias("start_label"),
            date_label(F.lit(end)).alias("end_label"),
        )
    return out
