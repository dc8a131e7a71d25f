"""Thinned report shapes keep the tolerance: every original vertex stays within 7.3 m."""

import math

from pyspark.sql import functions as F

from gridcover.operators.shapes import simplify_shapes
from gridcover.plans.catalog import Catalog

R = 6378137.0


def _dist_to_segment(p, a, b):
    """Metres from p to segment a-b in a local equirectangular plane around p."""
    k = math.cos(math.radians(p[1]))

    def xy(q):
        return (math.radians(q[0] - p[0]) * R * k, math.radians(q[1] - p[1]) * R)

    (ax, ay), (bx, by) = xy(a), xy(b)
    dx, dy = bx - ax, by - ay
    t = 0.0 if dx == dy == 0 else max(0.0, min(1.0, -(ax * dx + ay * dy) / (dx * dx + dy * dy)))
    return math.hypot(ax + t * dx, ay + t * dy)


def test_simplified_rings_keep_tolerance(spark, small_dir):
    cat = Catalog(spark, small_dir)
    shapes = cat.boundaries().where(F.col("layer") == "au_lgas").select("feature_id", "geom")
    simple = {r.feature_id: r.geom for r in simplify_shapes(shapes, 7.3).collect()}
    checked = 0
    for row in shapes.collect():
        out = simple[row.feature_id]
        assert len(out) == len(row.geom)
        for poly_in, poly_out in zip(row.geom, out):
            for ring_in, ring_out in zip(poly_in, poly_out):
                pin = [(v.lon, v.lat) for v in ring_in]
                pout = [(v.lon, v.lat) for v in ring_out]
                assert pout[0] == pin[0] and pout[-1] == pout[0] and len(pout) >= min(4, len(pin))
                assert set(pout) <= set(pin)
                for p in pin:
                    d = min(_dist_to_segment(p, a, b) for a, b in zip(pout, pout[1:]))
                    assert d <= 7.3 * 1.002
                checked += 1
    assert checked > 0
