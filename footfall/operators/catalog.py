"""Completion of the site catalog from the count feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _most_frequent(rows: DataFrame, key: str, *values: str) -> DataFrame:
    """Per key, the most frequent combination of values that are all known; ties go to the smallest."""
    counted = rows.dropna(subset=[key, *values]).groupBy(key, *values).agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("n"), *values)).alias("best"))
    return best.select(key, *[F.col(f"best.{v}").alias(v) for v in values])


def completed_catalog(sites: DataFrame, counts: DataFrame) -> DataFrame:
    """The distinct catalog rows, and a row for each address that only the feeds know; ``source`` tells them apart.

    Such an address gets its most frequent position and city, and the county
    that most catalog rows of that city have.  What no row tells is null.
    Addresses compare exactly, as selections do.
    """
    known = sites.distinct()
    missing = counts.join(known.select("address"), "address", "left_anti")
    county = _most_frequent(known, "city", "county")
    found = (
        missing.select("address").distinct()
        .join(_most_frequent(missing, "address", "lat", "lon"), "address", "left")
        .join(_most_frequent(missing, "address", "city"), "address", "left").join(county, "city", "left")
    )
    columns: list[str | Column] = [*sites.columns]
    return known.select(*columns, F.lit("catalog").alias("source")).unionByName(found.select(*columns, F.lit("feed").alias("source")))
