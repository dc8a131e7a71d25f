"""Shapefile archives and GeoPackage files written by hand, with their expected rows.  All areas are made up."""

import contextlib
import io
import sqlite3
import struct
import zipfile

import pytest

from gridcover.operators.files import FileSource
from gridcover.plans import jobs
from gridcover.sources.geopackage import read_geopackages
from gridcover.sources.shapefile import read_shapefiles

MERCATOR = "WGS_1984_Web_Mercator_Auxiliary_Sphere"


def box(x, y, size, hole=False):
    """A closed square ring: clockwise for an outer ring, the other way for a hole."""
    ring = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return ring[::-1] if hole else ring


def archive(rows, fields, crs, encoding=None, folder=""):
    """A zipped shapefile of rows (rings or None, attributes, deleted)."""
    shp, shx, dbf = b"", b"", b""
    for i, (rings, values, deleted) in enumerate(rows):
        body = struct.pack("<i", 0)
        if rings is not None:
            points = [p for r in rings for p in r]
            firsts = [sum(map(len, rings[:k])) for k in range(len(rings))]
            body = struct.pack("<i4d2i", 5, 0, 0, 0, 0, len(rings), len(points)) + struct.pack(f"<{len(rings)}i", *firsts) + b"".join(struct.pack("<2d", *p) for p in points)
        shx += struct.pack(">2i", (100 + len(shp)) // 2, len(body) // 2)
        shp += struct.pack(">2i", i + 1, len(body) // 2) + body
        dbf += (b"*" if deleted else b" ") + b"".join(v.encode(encoding or "latin-1").ljust(width) for v, (_, width) in zip(values, fields, strict=True))
    header = b"\x03" + bytes(3) + struct.pack("<IHH", len(rows), 33 + 32 * len(fields), 1 + sum(w for _, w in fields)) + bytes(20)
    header += b"".join(name.encode().ljust(11, b"\0") + b"C" + bytes(4) + bytes([width]) + bytes(15) for name, width in fields) + b"\r"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        members = {"shp": bytes(100) + shp, "shx": bytes(100) + shx, "dbf": header + dbf + b"\x1a", "prj": f'PROJCS["{crs}",GEOGCS["other"]]'.encode()}
        for kind, data in (members | ({"cpg": encoding.encode()} if encoding else {})).items():
            z.writestr(f"{folder}areas.{kind}", data)
    return out.getvalue()


LAKE, ISLE = box(2, 2, 6, hole=True), box(4, 4, 2)
ROWS = [
    ([box(0, 0, 10), box(20, 0, 10), LAKE, ISLE, box(22, 2, 1, hole=True), box(4.5, 4.5, 1, hole=True)], ["01", "Île"], False),
    (None, ["02", "nothing"], False),
    ([box(5, 5, 1)], ["03", ""], False),
    ([box(5, 5, 1)], ["04", "gone"], True),
]
FIELDS = [("CODE", 4), ("NAME", 12)]


def rings(geom):
    return geom and [[[tuple(v) for v in r] for r in p] for p in geom]


@pytest.mark.parametrize("slice_bytes", [1, 1 << 20])
@pytest.mark.parametrize("encoding", [None, "UTF-8"])
def test_shapefile(spark, slice_bytes, encoding):
    files = spark.createDataFrame([("a.zip", archive(ROWS, FIELDS, "GDA2020", encoding, folder="in/")), ("none.zip", archive([], FIELDS, "GDA2020"))], "file_name string, content binary")
    got = {r.record_no: r for r in read_shapefiles(files, slice_bytes).collect()}
    assert sorted(got) == [1, 2, 3] and {r.crs for r in got.values()} == {"GDA2020"} and {r.file_name for r in got.values()} == {"a.zip"}
    assert [got[i].attributes for i in (1, 2, 3)] == [{"CODE": "01", "NAME": "Île"}, {"CODE": "02", "NAME": "nothing"}, {"CODE": "03", "NAME": None}]
    assert rings(got[1].geom) == [[box(0, 0, 10), LAKE], [box(20, 0, 10), box(22, 2, 1, hole=True)], [ISLE, box(4.5, 4.5, 1, hole=True)]]
    assert got[2].geom is None and rings(got[3].geom) == [[box(5, 5, 1)]]


def wkb(polygons, order):
    one = lambda p: bytes([order == "<"]) + struct.pack(f"{order}2I", 3, len(p)) + b"".join(struct.pack(f"{order}I{2 * len(r)}d", len(r), *(x for v in r for x in v)) for r in p)
    return one(polygons[0]) if len(polygons) == 1 else bytes([order == "<"]) + struct.pack(f"{order}2I", 6, len(polygons)) + b"".join(map(one, polygons))


def package(rows, srs=4326):
    """A GeoPackage of rows (fid, blob, code, size) with a table that is no layer."""
    file = sqlite3.connect(":memory:")
    file.executescript(f"""
        CREATE TABLE gpkg_spatial_ref_sys (srs_name, srs_id, organization, organization_coordsys_id, definition);
        CREATE TABLE gpkg_contents (table_name, data_type); CREATE TABLE gpkg_geometry_columns (table_name, column_name, geometry_type_name, srs_id);
        INSERT INTO gpkg_spatial_ref_sys VALUES ('x', {srs}, 'EPSG', {srs}, ''); INSERT INTO gpkg_contents VALUES ('a "b" c', 'features'), ('styles', 'attributes');
        INSERT INTO gpkg_geometry_columns VALUES ('a "b" c', 'geom', 'POLYGON', {srs}); CREATE TABLE styles (id INTEGER PRIMARY KEY);
        CREATE TABLE "a ""b"" c" (fid INTEGER PRIMARY KEY, geom BLOB, code TEXT, size REAL);
    """)
    file.executemany('INSERT INTO "a ""b"" c" VALUES (?, ?, ?, ?)', rows)
    file.commit()
    return file.serialize()


def blob(polygons, order="<", envelope=0, empty=0):
    return b"GP\0" + bytes([(order == "<") | envelope << 1 | empty << 4]) + struct.pack(f"{order}i", 4326) + bytes((0, 32, 48, 48, 64)[envelope]) + wkb(polygons, order)


TWO = [[box(0, 0, 10), LAKE], [ISLE]]
FEATURES = [(1, blob([[box(0, 0, 1)]]), "a", 1.5), (2, None, "b", None), (7, blob(TWO, ">", envelope=1), None, 2.0), (40, blob(TWO, "<", envelope=4), "é", 3.0), (41, blob([[]], empty=1), "e", 4.0)]


@pytest.mark.parametrize("range_ids", [1, 6, 1000])
def test_geopackage_in_any_ranges(spark, range_ids):
    files = spark.createDataFrame([("p.gpkg", package(FEATURES)), ("none.gpkg", package([]))], "file_name string, content binary")
    got = {r.fid: r for r in read_geopackages(files, ["code"], range_ids).collect()}
    assert sorted(got) == [1, 2, 7, 40, 41] and {(r.layer, r.crs) for r in got.values()} == {('a "b" c', "EPSG:4326")}
    assert [got[i].attributes for i in sorted(got)] == [{"code": c} for c in ("a", "b", None, "é", "e")]
    assert rings(got[1].geom) == [[box(0, 0, 1)]] and rings(got[7].geom) == rings(got[40].geom) == TWO and got[2].geom is got[41].geom is None
    assert read_geopackages(files).where("fid = 1").first().attributes == {"code": "a", "size": "1.5"}


def test_a_further_source_needs_no_code(spark, tmp_path):
    metres = [([[(x * 111319.49079327358, 0.0 if y == 0 else 111325.1428663851) for x, y in box(0, 0, 1)]], ["01", "One"], False), ([[(0, 0), (1, 1), (0, 0)]], ["02", "Line"], False), *ROWS[1:2]]
    archives = [(1, "new.zip", archive(metres, FIELDS, MERCATOR)), (2, "unused.zip", b"never opened"), (3, "odd.zip", archive(metres, FIELDS, "Lambert"))]
    spark.createDataFrame(archives, "archive_id long, file_name string, content binary").write.parquet(str(tmp_path / "shapefile_archives.parquet"))
    spark.createDataFrame([(1, "p.gpkg", package(FEATURES))], "file_id long, file_name string, content binary").write.parquet(str(tmp_path / "geopackage_files.parquet"))
    got = jobs.load_boundary_files(spark, str(tmp_path), [FileSource("new.zip", "CODE", "NAME"), FileSource("p.gpkg", "code", "code", {"size": "bigint"})])
    rows = {(r.source, r.feature_no): r for r in got.collect()}
    assert sorted(rows) == [("new", 1), ("p", 1), ("p", 7), ("p", 40)]
    assert (rows["new", 1].code, rows["new", 1].name) == ("01", "One")
    assert all(abs(a - b) < 1e-9 for v, w in zip(rings(rows["new", 1].geom)[0][0], box(0, 0, 1), strict=True) for a, b in zip(v, w, strict=True))
    catalog = jobs._cat(spark, str(tmp_path))
    rejects = spark.read.parquet(catalog.path("boundary_file_rejects"))
    assert sorted((r.source, r.feature_no, r.reason) for r in rejects.collect()) == [("new", 2, "no outer ring left after repair"), ("new", 3, "no shape"), ("p", 2, "no shape"), ("p", 41, "no shape")]
    assert {(r.feature_no, r.size) for r in spark.read.parquet(catalog.path("boundary_files/p")).select("feature_no", "size").collect()} == {(1, 2), (7, 2), (40, 3)}
    with pytest.raises(Exception, match="Lambert"):
        jobs.load_boundary_files(spark, str(tmp_path), [FileSource("odd.zip", "CODE", "NAME")])
    with pytest.raises(ValueError, match="missing.zip"):
        jobs.load_boundary_files(spark, str(tmp_path), [FileSource("missing.zip", "CODE", "NAME")])


def test_bundled_files(spark, small_dir):
    """Rows of the landed files, read off their bytes."""
    rows = {(r.source, r.feature_no): (r.code, r.name) for r in jobs.load_boundary_files(spark, small_dir).drop("geom").collect()}
    assert rows["can_province", 1] == ("10", "Yarvengar Nordrasal") and rows["can_province", 3] == ("12", "Vencal Beübri")
    assert rows["aus_state", 2] == ("2", "Garéra Vencalnor") and rows["aus_area", 1] == ("10000", "Dundunfen Holulpel")
    content = spark.read.parquet(f"{small_dir}/geopackage_files.parquet").where("file_name = 'world_boundaries.gpkg'").first().content
    with contextlib.closing(sqlite3.connect(":memory:")) as package:
        package.deserialize(bytes(content))
        world = {fid: (code, name) for fid, code, name in package.execute("SELECT fid, GID_0, NAME_0 FROM world")}
    got = {number: row for (source, number), row in rows.items() if source == "world_boundaries"}
    assert {1, 2} <= got.keys() and got == {number: world[number] for number in got}
