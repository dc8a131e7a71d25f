"""GeoPackage files as a table of features, read by file and range of feature ids.

A first pass over the files only lists their feature layers and cuts each into
id ranges.  Every range is then a row of its own, which any task can read: it
asks the file for these ids and the wanted columns, and decodes their shapes.
"""

from __future__ import annotations

import sqlite3
import struct
from collections.abc import Iterator, Sequence
from contextlib import closing

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.sources.rings import GEOM_ARROW, geometry_array

#: Width of an id range.
RANGE_IDS = 1_000_000
#: Features decoded at once.
_BATCH = 10_000
#: Bytes of the envelope by its code in the header.
_ENVELOPES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}
_POLYGON, _MULTIPOLYGON = 3, 6

_RANGE = "array<struct<layer:string,key:string,shape:string,crs:string,first:bigint,last:bigint>>"
_FEATURES = "file_name string, layer string, fid long, crs string, attributes map<string,string>, geom array<array<array<struct<lon:double,lat:double>>>>"
_LAYERS = """
SELECT c.table_name, g.column_name, s.organization || ':' || s.organization_coordsys_id
FROM gpkg_contents c JOIN gpkg_geometry_columns g USING (table_name) LEFT JOIN gpkg_spatial_ref_sys s ON s.srs_id = g.srs_id
WHERE c.data_type = 'features' ORDER BY c.table_name
"""


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _opened(content: bytes) -> closing:
    file = sqlite3.connect(":memory:")
    file.deserialize(content)
    return closing(file)


def _columns(file: sqlite3.Connection, layer: str) -> tuple[str, list[str]]:
    """The id column of a layer and its other columns."""
    info = file.execute(f"PRAGMA table_info({_quoted(layer)})").fetchall()
    return next(c[1] for c in info if c[5]), [c[1] for c in info if not c[5]]


def _row_ranges(width: int):
    def ranges(content: bytes) -> list[dict]:
        out = []
        with _opened(content) as file:
            for layer, shape, crs in file.execute(_LAYERS).fetchall():
                key, _ = _columns(file, layer)
                low, high = file.execute(f"SELECT min({_quoted(key)}), max({_quoted(key)}) FROM {_quoted(layer)}").fetchone()
                starts = [] if low is None else range(low, high + 1, width)
                out += [{"layer": layer, "key": key, "shape": shape, "crs": crs, "first": a, "last": a + width - 1} for a in starts]
        return out

    @F.pandas_udf(_RANGE)
    def run(contents: pd.Series) -> pd.Series:
        return contents.map(ranges)

    return run


def _polygons(data: bytes | None) -> list[list[np.ndarray]] | None:
    """Polygons of a GeoPackage shape as lists of rings; null for a null or empty one."""
    if data is None or data[3] >> 4 & 1:
        return None
    at = 8 + _ENVELOPES[data[3] >> 1 & 7]

    def head(at: int) -> tuple[str, int, int]:
        order = "<" if data[at] else ">"
        return order, *struct.unpack_from(f"{order}2I", data, at + 1)

    order, kind, n = head(at)
    if kind not in (_POLYGON, _MULTIPOLYGON):
        raise ValueError(f"shapes of type {kind} are no polygons")
    if kind == _MULTIPOLYGON:
        at += 9
    out = []
    for _ in range(n if kind == _MULTIPOLYGON else 1):
        order, _, n_rings = head(at)
        at += 9
        rings = []
        for _ in range(n_rings):
            (size,) = struct.unpack_from(f"{order}I", data, at)
            rings.append(np.frombuffer(data, f"{order}f8", 2 * size, at + 4).reshape(-1, 2))
            at += 4 + 16 * size
        out.append(rings)
    return out


def shape_array(shapes: Sequence[bytes | None]) -> pa.Array:
    """GeoPackage shapes as an Arrow array of this package's shape type."""
    found = [_polygons(s) for s in shapes]
    polygons = [p for shape in found for p in shape or ()]
    rings = [r for p in polygons for r in p]
    points = np.concatenate(rings).astype(np.float64) if rings else np.zeros((0, 2))
    sizes = lambda parts: np.array([len(p or ()) for p in parts], np.int64)
    return geometry_array(points, np.array([len(r) for r in rings], np.int64), sizes(polygons), sizes(found), np.array([s is not None for s in found], bool)).cast(GEOM_ARROW)


def _features(columns: Sequence[str] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                with _opened(part["content"]) as file:
                    _, others = _columns(file, part["layer"])
                    wanted = [c for c in others if c != part["shape"] and (columns is None or c in columns)]
                    names = ", ".join(_quoted(c) for c in (part["key"], part["shape"], *wanted))
                    key = _quoted(part["key"])
                    rows = file.execute(f"SELECT {names} FROM {_quoted(part['layer'])} WHERE {key} BETWEEN ? AND ? ORDER BY {key}", (part["first"], part["last"]))
                    while found := rows.fetchmany(_BATCH):
                        attributes = [[(c, None if v is None else str(v)) for c, v in zip(wanted, row[2:], strict=True)] for row in found]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([part["file_name"]] * len(found), pa.string()), pa.array([part["layer"]] * len(found), pa.string()), pa.array([row[0] for row in found], pa.int64()),
                                pa.array([part["crs"]] * len(found), pa.string()), pa.array(attributes, pa.map_(pa.string(), pa.string())), shape_array([row[1] for row in found]),
                            ],
                            ["file_name", "layer", "fid", "crs", "attributes", "geom"],
                        )

    return run


def read_geopackages(files: DataFrame, columns: Sequence[str] | None = None, range_ids: int = RANGE_IDS) -> DataFrame:
    """Features of all feature layers of GeoPackage files, given as rows with ``file_name`` and ``content``.

    Returns (file_name, layer, fid, crs, attributes, geom): the coordinate
    system as ``EPSG:<code>``, the named attributes (all by default) as text
    and the polygons in the file's own coordinates; null where the file has
    null, and for an empty shape.  Shapes other than polygons fail the job.
    ``range_ids`` is the width of the id ranges that tasks read; it doesn't
    change the rows.
    """
    ranges = files.where(F.col("content").isNotNull()).select("file_name", "content", F.explode(_row_ranges(range_ids)("content")).alias("part")).select("file_name", "content", "part.*")
    return ranges.repartition("file_name", "layer", "first").mapInArrow(_features(columns), _FEATURES)
