"""Centroids of simple polygon outlines, straight from their WKT text and a batch of rows at a time.

Grid cells are polygons of one short closed ring, written in the plain form that
tools export.  Their centroids need no ring arrays; every other text gives null
and is left to the general parser.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from gridcover.functions.wkt import VERTEX

_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
_PLAIN = rf"^POLYGON \(\((?:{_NUMBER} {_NUMBER}, ){{3,31}}{_NUMBER} {_NUMBER}\)\)$"


def _short_way(d: np.ndarray) -> np.ndarray:
    """Differences of longitude, taken the short way round."""
    return np.where(d > 180.0, d - 360.0, np.where(d < -180.0, d + 360.0, d))


def ring_centroids(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """lon, lat and a flag for rings with equally many vertices, one in each row of ``x`` and ``y``.

    The flag is false for a ring that is open, repeats a vertex at once or has no area.
    """
    usable = (x[:, 0] == x[:, -1]) & (y[:, 0] == y[:, -1]) & ~((x[:, 1:] == x[:, :-1]) & (y[:, 1:] == y[:, :-1])).any(axis=1)
    px, py = _short_way(x - x[:, :1]), y - y[:, :1]
    area, mx, my = np.zeros((3, len(x)))
    for i in range(x.shape[1] - 1):  # vertex by vertex, in the order in which the general parser adds
        cross = px[:, i] * py[:, i + 1] - px[:, i + 1] * py[:, i]
        area, mx, my = area + cross, mx + (px[:, i] + px[:, i + 1]) * cross, my + (py[:, i] + py[:, i + 1]) * cross
    usable &= area != 0
    whole = 3.0 * np.where(usable, area, 1.0)
    lon, lat = mx / whole + x[:, 0], my / whole + y[:, 0]
    return np.where(lon >= 180.0, lon - 360.0, np.where(lon < -180.0, lon + 360.0, lon)), lat, usable


@F.arrow_udf(VERTEX)
def plain_centroid(wkt: pa.Array) -> pa.Array:
    """Centroid of each polygon written plainly with one closed ring of at most 32 vertices; null for other text."""
    rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(wkt, _PLAIN), False).to_numpy(zero_copy_only=False))
    body = pc.utf8_slice_codeunits(wkt.take(pa.array(rows)), len("POLYGON (("), -len("))"))
    numbers = pc.split_pattern(pc.replace_substring(body, ", ", " "), " ")
    values = numbers.flatten().cast(pa.float64()).to_numpy()
    sizes = numbers.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    lon, lat, found = np.zeros(len(wkt)), np.zeros(len(wkt)), np.zeros(len(wkt), bool)
    for size in np.unique(sizes):
        same = sizes == size
        ring = values[starts[same][:, None] + np.arange(size)]
        lon[rows[same]], lat[rows[same]], found[rows[same]] = ring_centroids(ring[:, 0::2], ring[:, 1::2])
    return pa.StructArray.from_arrays([pa.array(lon), pa.array(lat)], ["lon", "lat"], mask=pa.array(~found))
