"""Day summaries of a count feed, and running totals that answer any range of days.

A range's total is the total to date at its end less the one before its
start.  Both are looked up in one short list per signal, address and phase,
so neither the feed nor its days have to be copied for every selection that
is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import exact_volume

#: What counts are told apart by within a feed.
SERIES = ("address", "signal_id", "phase")

#: Steps of the binary search: enough for lists of a million days.
_STRIDES = [1 << k for k in reversed(range(20))]


def day_summary(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per signal, address, phase and UTC day: ``rows``, exact ``volume`` (null if all are), first and last ``ts``.

    Summaries of parts of a feed add up to the summary of the whole (see
    :func:`merge_summaries`).
    """
    return counts.groupBy(*keys, *SERIES, F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(exact_volume("volume")).alias("volume"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def merge_summaries(parts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One summary from those of a feed's parts."""
    return parts.groupBy(*keys, *SERIES, "day").agg(
        F.sum("rows").alias("rows"), F.sum("volume").cast("decimal(38,6)").alias("volume"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )


def running_totals(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per signal, address and phase, ``to_date``: the rows and the volume up to each day with rows, in order.

    A list is as long as the feed has days, whatever its number of rows.
    """
    series = Window.partitionBy(*keys, *SERIES).orderBy("day")
    volume = F.sum(F.coalesce("volume", F.lit(0).cast("decimal(38,6)"))).over(series).cast("decimal(38,6)")
    entry = F.struct("day", F.sum("rows").over(series).alias("rows"), volume.alias("volume"))
    return summary.where(F.col("day").isNotNull()).select(*keys, *SERIES, entry.alias("entry")).groupBy(*keys, *SERIES).agg(
        F.array_sort(F.collect_list("entry")).alias("to_date")
    )


def _until(day: Column) -> Column:
    """The last entry of ``to_date`` up to ``day``; null before the first."""
    further = lambda at, stride: F.when(F.get("to_date", at + stride - 1)["day"] <= day, at + stride).otherwise(at)
    place = F.aggregate(F.array(*[F.lit(s) for s in _STRIDES]), F.lit(0), further)
    return F.get("to_date", place - 1)


def within(totals: DataFrame, start: Column, end: Column) -> DataFrame:
    """``rows`` and ``volume`` from ``start`` to ``end`` (both days included) for each running total that has rows there."""
    both = totals.withColumns({"_end": _until(end), "_before": _until(F.date_sub(start, 1))})
    nothing = F.lit(0).cast("decimal(38,6)")
    return both.withColumns({
        "rows": F.coalesce(F.col("_end.rows"), F.lit(0)) - F.coalesce(F.col("_before.rows"), F.lit(0)),
        "volume": (F.coalesce("_end.volume", nothing) - F.coalesce("_before.volume", nothing)).cast("decimal(38,6)"),
    }).where("rows > 0").drop("_end", "_before", "to_date")
