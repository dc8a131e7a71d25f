"""Zipped shapefiles as a table of features.

A zip member can only be unpacked from its beginning.  So one task per archive
unpacks it as a stream and cuts it at record borders, which its index gives,
into slices of a few megabytes with their rows of the attribute table.  The
slices are dealt over all tasks, which decode the polygons of a slice at once.
No task holds an unpacked archive.
"""

from __future__ import annotations

import io
import re
import struct
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.sources.rings import GEOM_ARROW, geometry_array, ragged

#: Unpacked shapes that one slice holds, unless a single record is larger.
SLICE_BYTES = 4 << 20
#: Text of archives that name no encoding.
DEFAULT_ENCODING = "ISO-8859-1"
NULL_SHAPE = 0
#: Polygons, plain and with z or m values, which are not read.
POLYGONS = (5, 15, 25)

_SLICES = "file_name string, crs string, encoding string, first long, starts array<long>, shapes binary, header binary, attributes binary"
_FEATURES = "file_name string, record_no long, crs string, attributes map<string,string>, geom array<array<array<struct<lon:double,lat:double>>>>"
_FEATURES_ARROW = pa.schema([("file_name", pa.string()), ("record_no", pa.int64()), ("crs", pa.string()), ("attributes", pa.map_(pa.string(), pa.string())), ("geom", GEOM_ARROW)])


def _slices(slice_bytes: int):
    def cut(name: str, content: bytes) -> Iterator[dict]:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = {m.rsplit(".", 1)[-1].lower(): m for m in archive.namelist()}
            if lacking := {"shp", "shx", "dbf", "prj"} - set(members):
                raise ValueError(f"{name} has no member of type {', '.join(sorted(lacking))}")
            crs = re.search(r'"([^"]*)"', archive.read(members["prj"]).decode())
            encoding = archive.read(members["cpg"]).decode().strip() if "cpg" in members else DEFAULT_ENCODING
            index = np.frombuffer(archive.read(members["shx"])[100:], ">i4").astype(np.int64).reshape(-1, 2) * 2
            begins, ends = index[:, 0], index[:, 0] + index[:, 1] + 8
            with archive.open(members["shp"]) as shapes, archive.open(members["dbf"]) as table:
                start = table.read(32)
                header_size, row_size = struct.unpack("<HH", start[8:12])
                header = start + table.read(header_size - 32)
                at = shapes.read(100) and 100
                first = 0
                while first < len(index):
                    last = max(first + 1, int(np.searchsorted(ends, begins[first] + slice_bytes, side="right")))
                    shapes.read(int(begins[first]) - at)
                    at = int(ends[last - 1])
                    yield {
                        "file_name": name, "crs": crs and crs[1], "encoding": encoding, "first": first, "starts": (begins[first:last] - begins[first]).tolist(),
                        "shapes": shapes.read(at - int(begins[first])), "header": header, "attributes": table.read((last - first) * row_size),
                    }
                    first = last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                for part in cut(name.as_py(), content.as_py()):
                    yield pa.RecordBatch.from_pylist([part])

    return run


def _holes_inside(points: np.ndarray, begins: np.ndarray, sizes: np.ndarray, area: np.ndarray, hole: int, outers: np.ndarray) -> int:
    """The smallest outer ring that holds most of a hole's vertices; the hole itself if there is none."""
    x, y = points[begins[hole] : begins[hole] + sizes[hole]].T[:, :, None]
    for outer in outers[np.argsort(np.abs(area[outers]), kind="stable")]:
        a = points[begins[outer] : begins[outer] + sizes[outer]]
        x1, y1, x2, y2 = a[:-1, 0], a[:-1, 1], a[1:, 0], a[1:, 1]
        with np.errstate(divide="ignore", invalid="ignore"):
            crossed = ((x1 > x) != (x2 > x)) & (y < y1 + (x - x1) * (y2 - y1) / (x2 - x1))
        if (crossed.sum(axis=1) % 2).mean() > 0.5:
            return int(outer)
    return hole


def polygon_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Shapes of all records of a slice; ``starts`` are the places of their headers."""
    number = lambda at, kind, size: data[at[:, None] + np.arange(size)].reshape(-1).view(kind)
    body = starts + 8
    kinds = number(body, "<i4", 4)
    if odd := set(kinds.tolist()) - {NULL_SHAPE, *POLYGONS}:
        raise ValueError(f"shapes of type {min(odd)} are no polygons")
    known = kinds != NULL_SHAPE
    rows = body[known]
    parts, n_points = (number(rows + at, "<i4", 4).astype(np.int64) for at in (36, 40))
    record = np.repeat(np.arange(len(rows)), parts)
    first_point = number(ragged(rows + 44, parts, 4), "<i4", 4).astype(np.int64)
    whole = np.cumsum(n_points) - n_points
    begins = first_point + whole[record]
    sizes = np.diff(begins, append=int(n_points.sum()))
    points = number(ragged(rows + 44 + 4 * parts, n_points, 16), "<f8", 16).reshape(-1, 2)

    # Outer rings run clockwise and holes the other way.
    ring = np.repeat(np.arange(len(sizes)), sizes)
    near = points - points[np.minimum(begins, len(points) - 1)][ring]
    cross = np.zeros(len(points))
    cross[:-1] = near[:-1, 0] * near[1:, 1] - near[1:, 0] * near[:-1, 1]
    cross[begins + sizes - 1] = 0
    area = np.bincount(ring, cross, len(sizes))
    owner = np.arange(len(sizes))
    outer = area <= 0
    for hole in np.flatnonzero(~outer).tolist():
        own = np.flatnonzero(outer & (record == record[hole]))
        owner[hole] = own[0] if len(own) == 1 else _holes_inside(points, begins, sizes, area, hole, own)
    order = np.lexsort((np.arange(len(sizes)), owner != np.arange(len(sizes)), owner))
    polygons = np.unique(owner)
    shape_polygons = np.zeros(len(starts), np.int64)
    shape_polygons[known] = np.bincount(record[polygons], minlength=len(rows))
    return geometry_array(points[ragged(begins[order], sizes[order])], sizes[order], np.bincount(owner, minlength=len(sizes))[polygons], shape_polygons, known)


def attribute_rows(header: bytes, table: bytes, encoding: str) -> list[dict[str, str | None] | None]:
    """Trimmed text of all attributes, null where blank; None for a deleted row."""
    row_size = struct.unpack("<H", header[10:12])[0]
    fields, begin = [], 1
    for at in range(32, len(header) - 31, 32):
        fields.append((header[at : at + 11].split(b"\0")[0].decode("ascii"), begin, begin + header[at + 16]))
        begin += header[at + 16]
    out: list[dict[str, str | None] | None] = []
    for at in range(0, len(table) - row_size + 1, row_size):
        row = table[at : at + row_size]
        out.append(None if row[:1] == b"*" else {name: row[a:b].decode(encoding).strip(" \0") or None for name, a, b in fields})
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            shapes = polygon_array(np.frombuffer(part["shapes"], np.uint8), np.array(part["starts"], np.int64))
            attributes = attribute_rows(part["header"], part["attributes"], part["encoding"])
            n = len(shapes)
            columns = [[part["file_name"]] * n, range(part["first"] + 1, part["first"] + n + 1), [part["crs"]] * n, [a and list(a.items()) for a in attributes]]
            arrays = [pa.array(c, f.type) for c, f in zip(columns, _FEATURES_ARROW, strict=False)]
            found = pa.RecordBatch.from_arrays([*arrays, shapes.cast(GEOM_ARROW)], schema=_FEATURES_ARROW)
            yield found.filter(pa.array([a is not None for a in attributes]))


def read_shapefiles(archives: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Features of zipped shapefiles, given as rows with ``file_name`` and ``content``.

    Returns (file_name, record_no, crs, attributes, geom): the record's number
    from 1, the name of the declared coordinate system, the attributes by name
    as text, and the polygons in the archive's own coordinates.  A blank
    attribute is null, as is an empty shape.  Holes belong to the smallest
    outer ring around them.  Text is ISO-8859-1 unless the archive says
    otherwise.  An archive that lacks a part or holds other shapes than
    polygons fails the job.
    """
    slices = archives.where(F.col("content").isNotNull()).select("file_name", "content").mapInArrow(_slices(slice_bytes), _SLICES)
    return slices.repartition("file_name", "first").mapInArrow(_features, _FEATURES)
