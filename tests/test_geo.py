"""Point in polygon, polygon joins, hexagon cells and colour classes."""

import math

import pytest
from pyspark.sql import functions as F

from footfall.operators import geo

CONCAVE = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [2.0, 2.0], [0.0, 4.0], [0.0, 0.0]]


def inside(spark, ring, points):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in points], "lon double, lat double")
    df = df.withColumn("ring", F.lit(ring).cast("array<array<double>>"))
    return [r[0] for r in df.select(geo.point_in_ring(F.col("lon"), F.col("lat"), F.col("ring"))).collect()]


def test_concave_ring_edges_and_vertices(spark):
    pts = [(1, 1), (1, 2), (2, 3), (5, 1), (2, 0), (2, 2), (0, 2), (4, 4)]
    assert inside(spark, CONCAVE, pts) == [True, True, False, False, False, False, False, False]


def test_ring_direction_does_not_matter(spark):
    pts = [(1, 1), (1, 2), (2, 3), (3, 1.5), (3.5, 3.9), (0.1, 3.9)]
    assert inside(spark, CONCAVE, pts) == inside(spark, list(reversed(CONCAVE)), pts)


def brute_force_inside(px, py, ring):
    # Plain even-odd test with explicit boundary exclusion, for comparison.
    n = len(ring) - 1
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[i + 1]
        cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
        if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
            return False
    odd = False
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[i + 1]
        if (y1 > py) != (y2 > py):
            xint = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
            if px < xint:
                odd = not odd
    return odd


def test_polygon_join_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    rings = []
    for area_id in range(8):
        cx, cy = rnd.uniform(-112, -111), rnd.uniform(39, 40)
        k = rnd.randint(3, 9)
        pts = []
        for j in range(k):
            a = 2 * math.pi * j / k
            rad = rnd.uniform(0.02, 0.3)
            pts.append([round(cx + rad * math.cos(a), 3), round(cy + rad * math.sin(a), 3)])
        pts.append(pts[0])
        rings.append((area_id, pts))
    sites = [(f"S{i}", "c", "k", round(rnd.uniform(38.8, 40.2), 3), round(rnd.uniform(-112.2, -110.8), 3))
             for i in range(400)]
    # A site exactly on a vertex of the first ring, and one with no position.
    sites.append(("ON_VERTEX", "c", "k", rings[0][1][1][1], rings[0][1][1][0]))
    sites.append(("NO_POS", "c", "k", None, None))
    areas = spark.createDataFrame(
        [(a, None, "polygon", [ring], None) for a, ring in rings],
        "area_id bigint, name string, kind string, coordinates array<array<array<double>>>, created_at timestamp",
    )
    catalog = spark.createDataFrame(sites, "address string, city string, county string, lat double, lon double")
    got = {(r[0], r[1]) for r in geo.sites_in_polygon(areas, catalog).collect()}
    want = {(a, s[0]) for a, ring in rings for s in sites
            if s[3] is not None and brute_force_inside(s[4], s[3], ring)}
    assert got == want
    assert (0, "ON_VERTEX") not in got


def test_cells_of_an_area_do_not_grow_with_its_size(spark):
    ring = [[x / 4, y / 4] for x, y in CONCAVE]
    rings = [(k, [[[x * 8**k - 90, y * 8**k - 45] for x, y in ring]]) for k in range(-4, 3)]
    areas = spark.createDataFrame(rings, "area_id long, coordinates array<array<array<double>>>")
    cells = geo.area_cells(areas).groupBy("area_id").agg(F.count("*").alias("n"), F.count_if("inner").alias("inner"), F.sum(F.when(F.col("inner"), F.pow(F.lit(4.0), "scale"))).alias("covered")).collect()
    assert len(cells) == 7
    for r in cells:
        area = 0.75 * 64.0**r.area_id  # of the unit ring times its scale squared
        assert r.n < 200 and r.inner > 10 and 0.3 * area < r.covered < area


def test_hex_cell_rounding_keeps_cube_sum(spark):
    df = spark.range(2000).select(
        (F.lit(39.5) + (F.col("id") % 50) * 0.00031).alias("lat"),
        (F.lit(-111.5) + (F.col("id") / 50).cast("int") * 0.00047).alias("lon"),
    )
    q, r = geo.hex_cell(F.col("lat"), F.col("lon"), 39.5, -111.5, 50.0)
    cells = df.select(q.alias("q"), r.alias("r"), "lat", "lon").collect()
    for row in cells[:300]:
        x = 6371008.8 * (row["lon"] + 111.5) * math.cos(math.radians(39.5)) * math.pi / 180
        y = 6371008.8 * (row["lat"] - 39.5) * math.pi / 180
        # The point is closer to its own cell centre than to any neighbour's.
        cx = 50.0 * math.sqrt(3) * (row["q"] + row["r"] / 2)
        cy = 50.0 * 1.5 * row["r"]
        d_own = math.hypot(x - cx, y - cy)
        for dq, dr in ((1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)):
            nx = 50.0 * math.sqrt(3) * ((row["q"] + dq) + (row["r"] + dr) / 2)
            ny = 50.0 * 1.5 * (row["r"] + dr)
            assert d_own <= math.hypot(x - nx, y - ny) + 1e-6


def test_quantile_classes_share_ties(spark):
    vals = [1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 6.0, 7.0, 8.0, 9.0]
    cells = spark.createDataFrame([(i, 0, v) for i, v in enumerate(vals)], "q bigint, r bigint, volume double")
    got = {r["q"]: r["class"] for r in geo.quantile_classes(cells).collect()}
    assert got[0] == got[1] == got[2]
    assert got[7] == got[8]
    # The three smallest values equal the first cut point, so they are class 1.
    assert got[0] == 1 and max(got.values()) == 5 and set(got.values()) <= set(range(6))
    approx = geo.approx_quantile_classes(cells).collect()
    assert all(list(r["cuts"]) == sorted(r["cuts"]) and len(r["cuts"]) == 5 for r in approx)


@pytest.mark.parametrize("step, window", [(6, 24), (5, 24), (24, 6), (1, 1), (7, 0.5), (1.5, 10)])
def test_time_frames_match_brute_force(spark, step, window):
    import datetime as dt

    start = dt.datetime(2022, 3, 1)
    pts = [(1, start + dt.timedelta(hours=h), float(h % 7)) for h in range(0, 60, 5)] + \
          [(2, start + dt.timedelta(hours=30), 2.0)]
    points = spark.createDataFrame(pts, "signal_id bigint, ts timestamp_ntz, volume double")
    got = {(r[0], r[1]): (r[2], r[3]) for r in geo.map_time_frames(points, start.date(), step, window).collect()}
    want = {}
    for k in range(0, 70):
        lo = start + dt.timedelta(hours=step * k)
        hi = lo + dt.timedelta(hours=window)
        for sid, t, v in pts:
            if lo <= t < hi:
                vol, n = want.get((lo, sid), (0.0, 0))
                want[(lo, sid)] = (vol + v, n + 1)
    assert got == want
