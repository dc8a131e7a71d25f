"""Shapes of a whole batch as Arrow lists, from flat numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_VERTEX = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
#: The shape type of this package: polygons, their rings (outer first), vertices.
GEOM_ARROW = pa.list_(pa.list_(pa.list_(_VERTEX)))


def ragged(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """``starts[i] + step * (0 .. counts[i] - 1)`` for every i, end to end."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - step * before, counts) + step * np.arange(int(counts.sum()))


def geometry_array(points: np.ndarray, ring_sizes: np.ndarray, polygon_rings: np.ndarray, shape_polygons: np.ndarray, known: np.ndarray) -> pa.Array:
    """Shapes from points (x, y) in order, the points of each ring, the rings of each polygon and the polygons of each shape.

    Shapes that are not ``known`` are null.
    """
    ends = lambda sizes: np.append(0, np.cumsum(sizes)).astype(np.int32)
    vertices = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(points[:, i])) for i in (0, 1)], fields=list(_VERTEX))
    rings = pa.ListArray.from_arrays(pa.array(ends(ring_sizes)), vertices)
    polygons = pa.ListArray.from_arrays(pa.array(ends(polygon_rings)), rings)
    return pa.ListArray.from_arrays(pa.array(ends(shape_polygons), mask=np.append(~known, False)), polygons)
