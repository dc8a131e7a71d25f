"""Report shapes: thinning at a metre tolerance and attaching shapes to reports.

Thinning is Douglas-Peucker on each ring, with distances measured on a
sphere of radius 6,378,137 m.  Shapes are exploded to one row per ring, so
the Python step sees one ring at a time in Arrow batches (a vectorized
``pandas_udf``); rings are then regrouped in their original order.  The
thinned shapes are for display only: assignment to areas always uses the
full shapes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gridcover.functions.geometry import EARTH_RADIUS_M
from gridcover.functions.wkt import GEOM, RING

# Display tolerance of report shapes, metres.
DEFAULT_TOLERANCE_M = 7.3


def _unit(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    lo, la = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)], axis=1)


def _segment_distance(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distance (radians) of points p from the arc a-b."""
    n = np.cross(a, b)
    norm = np.linalg.norm(n)
    da = np.arccos(np.clip(p @ a, -1.0, 1.0))
    db = np.arccos(np.clip(p @ b, -1.0, 1.0))
    if norm < 1e-15:
        return np.minimum(da, db)
    n = n / norm
    cross = np.abs(np.arcsin(np.clip(p @ n, -1.0, 1.0)))
    # The foot of the perpendicular lies on the arc when it is between a and b.
    foot = p - np.outer(p @ n, n)
    within = (np.cross(a, foot) @ n >= 0) & (np.cross(foot, b) @ n >= 0)
    return np.where(within, cross, np.minimum(da, db))


def _douglas_peucker(pts: np.ndarray, lo: int, hi: int, tol: float, keep: np.ndarray) -> None:
    stack = [(lo, hi)]
    while stack:
        i, j = stack.pop()
        if j <= i + 1:
            continue
        d = _segment_distance(pts[i + 1 : j], pts[i], pts[j])
        k = int(np.argmax(d))
        if d[k] > tol:
            m = i + 1 + k
            keep[m] = True
            stack.append((i, m))
            stack.append((m, j))


def simplify_ring(lon: np.ndarray, lat: np.ndarray, tolerance_m: float) -> np.ndarray:
    """Indices of the vertices a closed ring keeps at the tolerance (first and last included)."""
    n = len(lon)
    if n <= 4:
        return np.arange(n)
    pts = _unit(lon, lat)
    tol = tolerance_m / EARTH_RADIUS_M
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[n - 1] = True
    far = 1 + int(np.argmax(np.arccos(np.clip(pts[1 : n - 1] @ pts[0], -1.0, 1.0))))
    keep[far] = True
    _douglas_peucker(pts, 0, far, tol, keep)
    _douglas_peucker(pts, far, n - 1, tol, keep)
    if keep.sum() < 4:
        # A closed ring needs three distinct vertices: add the farthest remaining one.
        rest = np.flatnonzero(~keep)
        chain_a = _segment_distance(pts[rest], pts[0], pts[far])
        chain_b = _segment_distance(pts[rest], pts[far], pts[n - 1])
        keep[rest[int(np.argmax(np.maximum(chain_a, chain_b)))]] = True
    return np.flatnonzero(keep)


def _simplifier(tolerance_m: float):
    @pandas_udf(RING)
    def simplify(rings: pd.Series) -> pd.Series:
        out = []
        for ring in rings:
            if ring is None:
                out.append(None)
                continue
            lon = np.array([v["lon"] for v in ring], dtype=float)
            lat = np.array([v["lat"] for v in ring], dtype=float)
            idx = simplify_ring(lon, lat, tolerance_m)
            out.append([{"lon": float(lon[i]), "lat": float(lat[i])} for i in idx])
        return pd.Series(out)

    return simplify


def simplify_shapes(shapes: DataFrame, tolerance_m: float = DEFAULT_TOLERANCE_M) -> DataFrame:
    """(feature_id, geom) with every ring thinned at the tolerance."""
    rings = shapes.select("feature_id", F.posexplode("geom").alias("part", "poly")).select(
        "feature_id", "part", F.posexplode("poly").alias("ring_no", "ring")
    )
    thin = rings.select("feature_id", "part", "ring_no", _simplifier(tolerance_m)(F.col("ring")).alias("ring"))
    polys = thin.groupBy("feature_id", "part").agg(F.array_sort(F.collect_list(F.struct("ring_no", "ring"))).alias("_r"))
    polys = polys.select("feature_id", "part", F.transform("_r", lambda x: x.ring).alias("poly"))
    shaped = polys.groupBy("feature_id").agg(F.array_sort(F.collect_list(F.struct("part", "poly"))).alias("_p"))
    return shaped.select("feature_id", F.transform("_p", lambda x: x.poly).cast(GEOM).alias("geom"))


def adm2_report_with_shapes(by_adm2: DataFrame, dims: DataFrame, boundaries: DataFrame, tolerance_m: float = DEFAULT_TOLERANCE_M) -> DataFrame:
    """Second-level report rows of the regions whose reports carry shapes, with their shape."""
    from gridcover.operators.regions import PROFILES

    with_geo = [n for n, p in PROFILES.items() if p.report_geometry]
    thinned = [n for n, p in PROFILES.items() if p.simplify_geometry]
    rows = by_adm2.where(F.col("region").isin(*with_geo))
    first = dims.where(F.col("region").isin(*with_geo)).groupBy("region", "adm2_code").agg(F.min("feature_id").alias("feature_id"))
    plain = boundaries.select("feature_id", "geom")
    feats = first.join(plain, "feature_id")
    simple_ids = first.where(F.col("region").isin(*thinned)).select("feature_id")
    simple = simplify_shapes(plain.join(simple_ids, "feature_id", "left_semi"), tolerance_m).withColumnRenamed("geom", "_thin")
    feats = feats.join(simple, "feature_id", "left").select(
        "region", "adm2_code", F.when(F.col("region").isin(*thinned), F.col("_thin")).otherwise(F.col("geom")).alias("geom")
    )
    return rows.join(feats, ["region", "adm2_code"], "left").select(*by_adm2.columns, "geom")
