"""Map tables: polygons, map points, hexagon cells, colour classes and time frames.

Geometry is planar in degrees, as drawn on a web map.  Point-in-polygon runs
as array expressions inside the JVM; candidate pairs come from an equi-join
on grid cells, so no area is compared against every site.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import exact_volume, total
from footfall.functions.time import ntz_literal, ntz_seconds
from footfall.operators.selection import counts_for_sites, filter_dates
from footfall.operators.stats import quantile_points
from footfall.schema import HISTORICAL, RECENT
from footfall.sources.storage import reliable_checkpoint

#: How often the cells along an area's border are halved in width.
SPLIT = 2


def point_in_ring(lon: Column, lat: Column, ring: Column) -> Column:
    """True when ``(lon, lat)`` lies strictly inside a closed ring of ``[lon, lat]`` points.

    Even-odd rule with half-open crossings; a point on an edge or at a
    vertex is outside.  Cross products replace the division in the usual
    crossing test.  The ring's direction does not matter.  A null
    coordinate gives false.
    """
    n = F.size(ring)

    def edge(i: Column) -> Column:
        # Each edge runs from its lexicographically smaller end, so both ring
        # directions give bit-identical cross products, also for points that
        # lie on an edge up to rounding.
        a, b = ring[i], ring[i + 1]
        swap = (a[0] > b[0]) | ((a[0] == b[0]) & (a[1] > b[1]))
        return F.struct(
            F.when(swap, b[0]).otherwise(a[0]).alias("x1"), F.when(swap, b[1]).otherwise(a[1]).alias("y1"),
            F.when(swap, a[0]).otherwise(b[0]).alias("x2"), F.when(swap, a[1]).otherwise(b[1]).alias("y2"),
        )

    edges = F.transform(F.sequence(F.lit(0), n - 2), edge)

    def cross(e: Column) -> Column:
        return (e["x2"] - e["x1"]) * (lat - e["y1"]) - (lon - e["x1"]) * (e["y2"] - e["y1"])

    def on_edge(e: Column) -> Column:
        return (
            (cross(e) == 0)
            & (lon >= F.least(e["x1"], e["x2"])) & (lon <= F.greatest(e["x1"], e["x2"]))
            & (lat >= F.least(e["y1"], e["y2"])) & (lat <= F.greatest(e["y1"], e["y2"]))
        )

    def crosses(e: Column) -> Column:
        straddles = (e["y1"] > lat) != (e["y2"] > lat)
        return straddles & (cross(e) * (e["y2"] - e["y1"]) > 0)

    inside = (F.size(F.filter(edges, crosses)) % 2) == 1
    return F.coalesce(
        F.when(n >= 4, ~F.exists(edges, on_edge) & inside),
        F.lit(False),
    ) & lon.isNotNull() & lat.isNotNull()


def _touches(ring: Column, west: Column, south: Column, side: Column) -> Column:
    """False when no edge of the ring meets the square; near misses count as meeting it."""

    def meets(i: Column) -> Column:
        (ax, ay), (bx, by) = ((ring[k][0], ring[k][1]) for k in (i, i + 1))
        near = (
            (F.least(ax, bx) <= west + side) & (F.greatest(ax, bx) >= west)
            & (F.least(ay, by) <= south + side) & (F.greatest(ay, by) >= south)
        )
        # The square is clear of the edge's line when all four corners lie well on one side of it.
        corners = [(bx - ax) * (south + dy - ay) - (west + dx - ax) * (by - ay) for dx in (F.lit(0.0), side) for dy in (F.lit(0.0), side)]
        slack = F.lit(1e-9) * (F.abs(bx - ax) + F.abs(by - ay))
        return near & (F.least(*corners) <= slack) & (F.greatest(*corners) >= -slack)

    return F.exists(F.sequence(F.lit(0), F.size(ring) - 2), meets)


def _spread(rows: DataFrame) -> DataFrame:
    """The rows dealt out over all cores, for small tables whose rows each take long."""
    return rows.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism)


def _sized(areas: DataFrame) -> DataFrame:
    """Outer rings with their bounds and the ``scale`` of the largest cells that cover them; rings without an area are left out."""
    rings = areas.select("area_id", F.col("coordinates")[0].alias("ring")).where(F.size("ring") >= 4)
    bounds = {name: pick(F.transform("ring", lambda p: p[axis])) for name, pick, axis in
              (("west", F.array_min, 0), ("east", F.array_max, 0), ("south", F.array_min, 1), ("north", F.array_max, 1))}
    rings = rings.withColumns(bounds).where("east > west and north > south")
    return rings.withColumn("scale", F.ceil(F.log2(F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south")))).cast("int") - 1)


def area_cells(areas: DataFrame) -> DataFrame:
    """Square cells that cover each area's outer ring: large ones inside it and small ones along its border.

    A cell is ``2**scale`` degrees wide and numbered ``x``, ``y`` from 0
    degrees.  An area starts with at most nine cells of about half its size;
    those on the border are split into 16.  So the number of cells depends
    on the shape of an area, not on its size.  Every point of an ``inner``
    cell lies inside the ring.
    """
    ring, side = F.col("ring"), F.pow(F.lit(2.0), F.col("scale"))
    span = lambda low, high: F.sequence(F.floor(F.col(low) / side), F.floor(F.col(high) / side))
    cell = lambda scale, x, y: F.struct(scale.alias("scale"), x.alias("x"), y.alias("y"))
    clear = lambda c: ~_touches(ring, c["x"] * F.pow(F.lit(2.0), c["scale"]), c["y"] * F.pow(F.lit(2.0), c["scale"]), F.pow(F.lit(2.0), c["scale"]))
    marked = lambda cells: F.transform(cells, lambda c: F.struct(c["scale"].alias("scale"), c["x"].alias("x"), c["y"].alias("y"), clear(c).alias("clear")))
    large = F.flatten(F.transform(span("west", "east"), lambda x: F.transform(span("south", "north"), lambda y: cell(F.col("scale"), x, y))))
    cells = _sized(_spread(areas)).withColumn("large", marked(large))
    parts = F.sequence(F.lit(0), F.lit(2 ** (2 * SPLIT) - 1))
    split = lambda c: F.transform(parts, lambda i: cell(
        c["scale"] - SPLIT, c["x"] * 2**SPLIT + i % 2**SPLIT, c["y"] * 2**SPLIT + F.floor(i / 2**SPLIT)
    ))
    cells = cells.withColumn("small", marked(F.flatten(F.transform(F.filter("large", lambda c: ~c["clear"]), split))))
    cells = cells.select("area_id", "ring", F.inline(F.concat(F.filter("large", lambda c: c["clear"]), "small")))
    half, width = F.pow(F.lit(2.0), F.col("scale") - 1), F.pow(F.lit(2.0), F.col("scale"))
    inside = point_in_ring(F.col("x") * width + half, F.col("y") * width + half, ring)
    return cells.withColumn("inner", F.when(F.col("clear"), inside)).where("inner or not clear").select(
        "area_id", "scale", "x", "y", F.col("clear").alias("inner")
    )


def catalog_rows_in_polygons(areas: DataFrame, sites: DataFrame) -> DataFrame:
    """Catalog rows strictly inside each area's outer ring (holes ignored).

    An equi-join pairs each site with the areas that have a cell around it
    (see :func:`area_cells`).  In an inner cell that settles it; along the
    border the exact ring test decides.  The cells carry no rings; each
    candidate fetches its area's ring once.  Returns ``area_id`` plus the
    catalog columns, one row per area and inside catalog row (repeated
    catalog rows stay repeated).
    """
    cells = area_cells(areas)
    # A few dozen cell sizes at most, from metres to the whole globe.
    scales = sorted({r[0] - k for r in _sized(areas).select("scale").distinct().collect() for k in (0, SPLIT)})
    located = _spread(sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())).withColumn("scale", F.explode(F.array(*map(F.lit, scales)).cast("array<int>")))
    width = F.pow(F.lit(2.0), F.col("scale"))
    located = located.withColumns({"x": F.floor(F.col("lon") / width), "y": F.floor(F.col("lat") / width)})
    rings = areas.select("area_id", F.col("coordinates")[0].alias("ring"))
    near = located.join(cells, ["scale", "x", "y"]).join(rings, "area_id")
    inside = near.where(F.col("inner") | point_in_ring(F.col("lon"), F.col("lat"), F.col("ring")))
    return inside.select("area_id", *sites.columns)


def sites_in_polygon(areas: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct ``(area_id, address)`` pairs of catalog addresses strictly inside each area."""
    return catalog_rows_in_polygons(areas, sites).select("area_id", "address").distinct()


def filter_map_rows(
    counts: DataFrame,
    sites: DataFrame | None,
    start: _dt.date | None,
    end: _dt.date | None,
    phase: int | None = None,
    address: str | None = None,
    dataset: str = RECENT,
) -> DataFrame:
    """The rows the activity map shows.

    Selected sites, ``ts`` from ``start`` 00:00 and strictly before
    ``end`` 23:59:59.999999.  With all phases (``phase=None``) only
    non-negative phases stay; otherwise one phase, or one address when
    ``address`` is given.  The historical feed has no phases, so only sites,
    dates and the address count there.
    """
    out = counts if sites is None else counts_for_sites(counts, sites)
    out = filter_dates(out, start, None)
    if end is not None:
        last = F.timestamp_add("MICROSECOND", F.lit(86_400_000_000 - 1), ntz_literal(end))
        out = out.where(F.col("ts") < last)
    if address is not None:
        return out.where(F.col("address") == address)
    if dataset == HISTORICAL:
        return out
    if phase is None:
        return out.where(F.col("phase") >= 0)
    return out.where(F.col("phase") == phase)


def map_points(map_rows: DataFrame, with_phase: bool = False) -> DataFrame:
    """Unrounded volume per position, address, city, signal (and phase) and hour.

    Rows lacking a position, address or city are dropped, as grouping on a
    null key would.  A signal that moved appears once per position.
    """
    keys = ["lat", "lon", "address", "city"] + (["phase"] if with_phase else []) + ["signal_id", "ts"]
    return map_rows.dropna(subset=keys).groupBy(*keys).agg(total().alias("volume"))


def map_center(points: DataFrame) -> DataFrame:
    """Mean position over map points; sites with more hours weigh more."""
    return points.agg(F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon"))


#: Mean Earth radius in metres used to project degrees to metres.
EARTH_RADIUS_M = 6371008.8


def hex_cell(lat: Column, lon: Column, lat0: float, lon0: float, radius_m: float) -> tuple[Column, Column]:
    """Axial ``(q, r)`` of the pointy-top hexagon of circumradius ``radius_m`` holding a point.

    Degrees are projected to metres around ``(lat0, lon0)``; cube
    coordinates are rounded with ``floor(v + 0.5)`` and the component that
    moved most is recomputed so the three sum to 0.
    """
    x = F.lit(EARTH_RADIUS_M * math.cos(math.radians(lat0)) * math.pi / 180) * (lon - F.lit(lon0))
    y = F.lit(EARTH_RADIUS_M * math.pi / 180) * (lat - F.lit(lat0))
    q = (F.lit(math.sqrt(3)) * x - y) / F.lit(3 * radius_m)
    r = F.lit(2.0) * y / F.lit(3 * radius_m)
    s = -q - r
    rq, rr, rs = F.floor(q + 0.5), F.floor(r + 0.5), F.floor(s + 0.5)
    dq, dr, ds = F.abs(rq - q), F.abs(rr - r), F.abs(rs - s)
    q_moved_most = (dq > dr) & (dq > ds)
    r_moved_most = ~q_moved_most & (dr > ds)
    final_q = F.when(q_moved_most, -rr - rs).otherwise(rq)
    final_r = F.when(r_moved_most, -rq - rs).otherwise(rr)
    return final_q.cast("long"), final_r.cast("long")


def hex_bins(points: DataFrame, lat0: float = 39.5, lon0: float = -111.5, radius_m: float = 50.0) -> DataFrame:
    """Point count, total and mean volume per hexagonal cell ``(q, r)``."""
    q, r = hex_cell(F.col("lat"), F.col("lon"), lat0, lon0, radius_m)
    return (
        points.select(q.alias("q"), r.alias("r"), "volume")
        .groupBy("q", "r")
        .agg(
            F.count(F.lit(1)).alias("points"),
            # An exact sum: a cell keeps its colour class whatever order its points arrive in.
            F.sum(exact_volume("volume")).cast("double").alias("volume"),
            F.avg("volume").alias("mean_volume"),
        )
    )


SIX_CLASSES = tuple(i / 6 for i in range(1, 6))


def _classify(cuts: Column, n_cuts: int, measure: str) -> Column:
    # Counting cut points at or below the value, written out term by term:
    # the cut points come from a scalar subquery, which array lambdas cannot hold.
    v = F.col(measure)
    terms = [F.when(F.element_at(cuts, i + 1) <= v, F.lit(1)).otherwise(F.lit(0)) for i in range(n_cuts)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out.cast("int")


def quantile_classes(cells: DataFrame, measure: str = "volume", probs: Sequence[float] = SIX_CLASSES) -> DataFrame:
    """Equal-frequency classes 0..len(probs) of cells by ``measure``.

    Cut points are exact quantiles at ``(n - 1) * p``; a cell's class is the
    number of cut points at or below its value, so equal values share a
    class.  The cut points are one scalar subquery, never a join.
    """
    # The cut points and the classes are two passes over the same cells.
    cells = reliable_checkpoint(cells)
    cuts = quantile_points(cells, measure, probs).scalar()
    return cells.select("q", "r", measure, _classify(cuts, len(probs), measure).alias("class"))


def approx_quantile_classes(
    cells: DataFrame,
    measure: str = "volume",
    probs: Sequence[float] = SIX_CLASSES,
    accuracy: int = 10_000,
) -> DataFrame:
    """As :func:`quantile_classes` with ``percentile_approx`` cut points, returned in ``cuts``."""
    cuts = cells.select(F.percentile_approx(F.col(measure), list(probs), accuracy)).scalar()
    return cells.select(
        "q", "r", measure, _classify(cuts, len(probs), measure).alias("class"), cuts.alias("cuts")
    )


def map_time_frames(
    points: DataFrame,
    start: _dt.datetime | _dt.date,
    step_hours: float = 6,
    window_hours: float = 24,
) -> DataFrame:
    """Totals per signal in sliding frames ``[start + k * step, + window)``, k = 0, 1, ...

    Points are first summed per signal and slot, the longest time that
    divides both step and window.  A frame's total is the running total at
    its end less the one at its start, so any step and window cost the same.
    """
    step, window = round(step_hours * 3600), round(window_hours * 3600)
    if step <= 0 or window <= 0:
        raise ValueError("step and window must be at least a second")
    width = math.gcd(step, window)
    step, window = step // width, window // width
    origin = ntz_literal(start)
    slot = F.floor((ntz_seconds("ts") - ntz_seconds(origin)) / F.lit(width))
    slots = (
        points.where(F.col("ts") >= origin)
        .groupBy("signal_id", slot.alias("at"))
        .agg(F.sum(exact_volume("volume")).alias("volume"), F.count(F.lit(1)).alias("points"))
    )
    # The frames that may hold points: from the first that reaches a signal's first slot to the last before its end.
    first = F.greatest(F.floor((F.min("at") - window) / F.lit(step)) + 1, F.lit(0))
    frames = slots.groupBy("signal_id").agg(first.alias("first"), F.floor(F.max("at") / F.lit(step)).alias("last"))
    frames = frames.where("first <= last").select("signal_id", F.explode(F.sequence("first", "last")).alias("k"))
    rows = slots.unionByName(frames.withColumn("at", F.col("k") * step), allowMissingColumns=True)
    timeline = Window.partitionBy("signal_id").orderBy("at")
    before, until = (timeline.rangeBetween(Window.unboundedPreceding, end) for end in (-1, window - 1))
    within = lambda c: F.coalesce(F.sum(c).over(until), F.lit(0)) - F.coalesce(F.sum(c).over(before), F.lit(0))
    # Sums skip missing volumes; a frame without any has none itself.
    counted = F.count("volume").over(until) - F.count("volume").over(before)
    return (
        rows.select("signal_id", "k", F.when(counted > 0, within("volume").cast("double")).alias("volume"), within("points").alias("points"))
        .where("k is not null and points > 0")
        .select(F.timestamp_add("SECOND", F.col("k") * step * width, origin).alias("frame_start"), "signal_id", "volume", "points")
    )
