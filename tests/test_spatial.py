from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridcover.functions.geometry import without_straight_vertices
from gridcover.operators.spatial import contains_points
from gridcover.plans.catalog import Catalog

GEOM = "array<array<array<struct<lon:double,lat:double>>>>"


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"lon": float(x), "lat": float(y)} for x, y in pts]


def brute_inside(geom, x, y):
    """Even-odd rule with points on edges outside, by a northward ray.

    An edge spanning more than 180 degrees of longitude runs the short way:
    it is unwrapped by 360 degrees and tested against the point's copy.
    """
    inside = False
    for poly in geom:
        for r in poly:
            for a, b in zip(r, r[1:]):
                x1, y1, x2, y2 = a["lon"], a["lat"], b["lon"], b["lat"]
                copies = [x]
                if x2 - x1 > 180:
                    x2, copies = x2 - 360, [x, x - 360]
                elif x1 - x2 > 180:
                    x2, copies = x2 + 360, [x, x + 360]
                for c in copies:
                    if min(x1, x2) <= c <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2) and (x2 - x1) * (y - y1) == (y2 - y1) * (c - x1):
                        return False
                    if (x1 > c) != (x2 > c) and y < y1 + (c - x1) * (y2 - y1) / (x2 - x1):
                        inside = not inside
    return inside


def run(spark, shapes, points, tile=0.5):
    s = spark.createDataFrame(shapes, f"feature_id bigint, geom {GEOM}")
    p = spark.createDataFrame(points, "fid bigint, lon double, lat double")
    out = contains_points(p, s, tile_deg=tile).select("fid", "feature_id").collect()
    return sorted((r.fid, r.feature_id) for r in out)


def test_square_with_hole_and_edges(spark):
    square = [[ring((0, 0), (4, 0), (4, 4), (0, 4)), ring((2, 2), (3, 2), (3, 3), (2, 3))]]
    pts = [(1, 1.0, 1.0), (2, 5.0, 1.0), (3, 2.5, 2.5), (4, 0.0, 2.0), (5, 4.0, 2.0), (6, 2.0, 0.0), (7, 0.0, 0.0), (8, 2.0, 2.5)]
    for tile in (0.25, 1.0, 3.0, 10.0):
        assert run(spark, [(1, square)], pts, tile) == [(1, 1)]


def test_islands_and_between(spark):
    two = [[ring((0, 0), (1, 0), (1, 1), (0, 1))], [ring((3, 0), (4, 0), (4, 1), (3, 1))]]
    pts = [(1, 0.5, 0.5), (2, 3.5, 0.5), (3, 2.0, 0.5)]
    assert run(spark, [(7, two)], pts) == [(1, 7), (2, 7)]


def test_antimeridian_box(spark):
    box = [[ring((172, 10), (-174, 10), (-174, 20), (172, 20))]]
    pts = [(1, 179.0, 15.0), (2, -176.0, 15.0), (3, 0.0, 15.0), (4, 179.5, 25.0), (5, -179.999, 11.0)]
    assert run(spark, [(1, box)], pts) == [(1, 1), (2, 1), (5, 1)]


def test_matches_brute_force_on_loaded_shapes(spark, small_dir):
    cat = Catalog(spark, small_dir)
    # A ring whose edges, each taken the short way, run once around the globe has no inside.
    winding = cat.boundaries().where((F.col("layer") == "world") & (F.col("code") == "FJI")).select("feature_id")
    assert cat.cell_areas().join(winding, "feature_id").count() == 0
    shapes = cat.boundaries().where(F.col("layer").isin("us_counties", "eu_nuts", "au_lgas", "world")).join(winding, "feature_id", "left_anti")
    pts = cat.population()
    got = sorted((r.fid, r.feature_id) for r in contains_points(pts, shapes, tile_deg=0.5).select("fid", "feature_id").collect())
    assert got == sorted((r.fid, r.feature_id) for r in cat.cell_areas().join(shapes.select("feature_id"), "feature_id").collect())
    shape_rows = [(r.feature_id, [[[v.asDict() for v in ring] for ring in p] for p in r.geom]) for r in shapes.select("feature_id", "geom").collect()]
    want = []
    for p in pts.select("fid", "lon", "lat").collect():
        for f, g in shape_rows:
            if brute_inside(g, p.lon, p.lat):
                want.append((p.fid, f))
    assert got == sorted(want)
    assert len(got) > 0


def straightened(points):
    """Drop vertices between their neighbours, in exact arithmetic, until none is left."""
    ring, again = [(Decimal(repr(x)), Decimal(repr(y))) for x, y in points[:-1]], True
    while again:
        again = False
        for i, (x, y) in enumerate(ring):
            (ax, ay), (bx, by) = ring[i - 1], ring[(i + 1) % len(ring)]
            if (x - ax) * (by - ay) == (bx - ax) * (y - ay) and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                del ring[i]
                again = True
                break
    return [{"lon": float(x), "lat": float(y)} for x, y in [*ring, ring[0]]]


def test_countries_match_brute_force_with_one_across_the_meridian(spark, small_dir):
    cat = Catalog(spark, small_dir)
    world = [(r.code, [[straightened([(v.lon, v.lat) for v in ring]) for ring in p] for p in r.geom]) for r in cat.boundaries().where("layer = 'world'").collect()]
    want = sorted((p.fid, code) for p in cat.population().collect() for code, g in world if brute_inside(g, p.lon, p.lat))
    assert sorted((r.fid, r.country_code) for r in cat.world_facts().collect()) == want
    assert any(code == "FJI" for _, code in want)


@pytest.mark.parametrize("first", range(7))
def test_straight_sides_lose_their_vertices(spark, first):
    corners = [(172.0, 0.1), (60.0, 0.1), (-174.0, 0.1), (-174.0, 0.7), (-30.0, 0.7), (0.0, 0.7), (172.0, 0.7)]
    turned = corners[first:] + corners[:first]
    shapes = spark.createDataFrame([(1, [[ring(*turned)]])], f"feature_id bigint, geom {GEOM}")
    out = shapes.select(without_straight_vertices(F.col("geom")).alias("geom")).first().geom[0][0]
    assert out[0] == out[-1] and {tuple(v) for v in out} == {(172.0, 0.1), (-174.0, 0.1), (-174.0, 0.7), (172.0, 0.7)} and len(out) == 5
