"""The nearest counted sites of sites without counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.geo import EARTH_RADIUS_M
from footfall.sources.storage import reliable_checkpoint

SITE = ["address", "lat", "lon"]

#: Cells around the globe at each step of the search: about 3 km, 50 km and 800 km wide, then everything.
CELLS_AROUND = (12_288, 768, 48, 3)


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points in degrees (haversine)."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.greatest(1 - a, F.lit(0.0))))


def counted_and_silent(sites: DataFrame, addresses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct located sites, split by whether their address is among ``addresses``."""
    located = sites.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
    ).select(*SITE).distinct()
    found = addresses.select("address").distinct()
    return located.join(found, "address", "left_semi"), located.join(found, "address", "left_anti")


def nearest_sites(silent: DataFrame, counted: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest counted sites of each silent one, ranked by distance in whole millimetres.

    Sites meet in the cells around them.  A site whose ``k``-th neighbour is
    nearer than anything outside those cells can be is done; the others go on
    with wider cells.  The last cells cover the globe, so every list is exact.
    """
    counted, left = reliable_checkpoint(counted), reliable_checkpoint(silent)
    found = []
    for around in CELLS_AROUND:
        size = 360 / around
        x, y = F.floor((F.col("lon") + 180) / size), F.floor((F.col("lat") + 90) / size)
        steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        looking = (
            left.select(*SITE, x.alias("_x"), F.explode(F.transform(steps, lambda i: y + i)).alias("_cy"))
            .select(*SITE, "_cy", F.explode(F.transform(steps, lambda i: F.pmod(F.col("_x") + i, F.lit(around)))).alias("_cx"))
        )
        there = counted.select(
            *[F.col(c).alias(f"near_{c}") for c in SITE], F.pmod(x, F.lit(around)).alias("_cx"), y.alias("_cy")
        )
        metres = F.round(great_circle_m(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon")), 3)
        order = Window.partitionBy(*SITE).orderBy("distance_m", "near_address", "near_lat", "near_lon")
        ranked = (
            looking.join(there, ["_cx", "_cy"]).withColumn("distance_m", metres)
            .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select(*SITE, "rank", "near_address", "near_lat", "near_lon", "distance_m")
        )
        if around == CELLS_AROUND[-1]:
            found.append(ranked)
            break
        ranked = reliable_checkpoint(ranked)
        # What lies outside the cells is a cell away in latitude, or beyond a meridian a cell away.
        angle = math.radians(size)
        reach = F.lit(EARTH_RADIUS_M) * F.asin(F.lit(math.sin(angle)) * F.cos(F.radians("lat")))
        done = ranked.where((F.col("rank") == k) & (F.col("distance_m") < reach - 0.001)).select(*SITE)
        found.append(ranked.join(done, SITE, "left_semi"))
        left = reliable_checkpoint(left.join(done, SITE, "left_anti"))
        if left.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
