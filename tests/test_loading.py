"""Loading, repair and text formats on small built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from gridcover.functions import wkt as W
from gridcover.functions.outlines import plain_centroid
from gridcover.operators import loading as L
from gridcover.sources.pages import county_list
from gridcover.sources.tables import SCHEMAS


def _shapes(spark, rows):
    full = []
    for fid, layer, wkt, crs, extra in rows:
        base = dict(feature_id=fid, layer=layer, code=str(fid), parent_code=None, level_code=None, abbrev=None, name=None,
                    name_latin1=None, mount_type=None, urbn_type=None, coast_type=None, src_id="x", src_fid=1, crs=crs, wkt=wkt)
        base.update(extra)
        full.append(tuple(base[f.name] for f in SCHEMAS["area_shapes"].fields))
    return spark.createDataFrame(full, SCHEMAS["area_shapes"])


def test_boundary_repair_decode_recast_and_reject(spark):
    rows = [
        (1, "ca_provinces", "POLYGON ((0 0, 4 0, 4 0, 4 4, 0 4))", "EPSG:4326", {"name_latin1": bytes([0x51, 0x75, 0xE9, 0x62, 0x65, 0x63])}),
        (2, "eu_nuts", "multipolygon(((0 0,1 0,1 1,0 0)),((5 5,6 5,6 6,5 5)))", "EPSG:4326", {"mount_type": 2.5, "urbn_type": -0.5, "coast_type": 1.49, "name": " Blank "}),
        (3, "us_states", None, "EPSG:4326", {}),
        (4, "us_states", "POLYGON ((0 0, 1 1, 0 0))", "EPSG:4326", {}),
        (5, "au_lgas", "POLYGON ((0 0, 6378137 0, 6378137 6378137, 0 0))", "EPSG:3857", {}),
    ]
    raw = _shapes(spark, rows)
    out = {r.feature_id: r for r in L.load_boundaries(raw).collect()}
    assert sorted(out) == [1, 2, 5]
    assert out[1].name == "Québec"
    ring = out[1].geom[0][0]
    assert [(v.lon, v.lat) for v in ring] == [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
    assert (out[2].mount_type, out[2].urbn_type, out[2].coast_type, out[2].name) == (3, -1, 1, " Blank ")
    assert len(out[2].geom) == 2
    assert abs(out[5].geom[0][0][1].lon - 57.29577951308232) < 1e-9
    status = {r.feature_id: r.status for r in L.parse_area_wkt(raw).collect()}
    assert status == {1: "repaired", 2: "ok", 3: "rejected", 4: "rejected", 5: "ok"}
    assert sorted(r.feature_id for r in L.boundary_rejects(raw).collect()) == [3, 4]


def test_wkt_export_reads_back(spark):
    raw = _shapes(spark, [(1, "world", "POLYGON ((-120 0.5, 1e-7 2, 3.25 -4, -120 0.5), (0 0, 0.1 0, 0.1 0.1, 0 0))", "EPSG:4326", {})])
    loaded = L.load_boundaries(raw)
    text = L.export_area_wkt(loaded).collect()[0].wkt_out
    assert text.startswith("POLYGON ((-120.0 0.5, ")
    back = W.with_parsed(spark.createDataFrame([(text,)], "wkt string"), "wkt", "g").collect()[0].g
    assert back == loaded.collect()[0].geom


def test_population_rounding_and_rejects(spark):
    rows = [
        (1, "8828308281fffff", 2.5, "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"),
        (2, "8828308281fffff", 0.4, "POLYGON ((0 0, 2 0, 2 2, 0 2))"),
        (3, None, 5.0, "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"),
        (4, "8828308283fffff", float("nan"), "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"),
        (5, "8828308285fffff", 1.0, "POLYGON ((0 0, 1 1, 0 0))"),
        (6, "8828308287fffff", 1.0, None),
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["population_cells"])
    out = {r.fid: (r.population, r.lon, r.lat) for r in L.load_population(raw).collect()}
    assert out == {1: (3, 1.0, 1.0), 2: (0, 1.0, 1.0)}
    assert sorted(r.fid for r in L.population_rejects(raw).collect()) == [3, 4, 5, 6]


def test_plain_outlines_equal_general_parser(spark):
    """An extra blank sends the same outline to the general parser."""
    rng = random.Random(3)
    texts = ["POLYGON ((0 0, 1 1, 0 0))", "POLYGON ((0 0, 1 1, 0 0, 1 1, 0 0))", "POLYGON ((0 0, 0 0, 2 0, 2 2, 0 0))", "POLYGON ((0 0, 2 0, 2 2))", "POINT (1 1)", None]
    texts += ["POLYGON ((0 0, 9 0, 9 9, 0 9, 0 0), (1 1, 2 1, 2 2, 1 1))", "POLYGON ((179.5 1, -179.25 1, -179.25 2, 179.5 2, 179.5 1))"]
    for n in range(3, 40):
        x, y = rng.uniform(-180, 180), rng.uniform(-80, 80)
        ring = [f"{x + rng.uniform(-1, 1):.11f} {y + rng.uniform(-1, 1):.11f}" for _ in range(n)]
        texts.append(f"POLYGON (({', '.join([*ring, ring[0]])}))")
    rows = [(i, "8828308281fffff", 1.0, t) for i, t in enumerate(texts)] + [(1000 + i, "8828308281fffff", 1.0, t and t.replace("((", "(( ")) for i, t in enumerate(texts)]
    raw = spark.createDataFrame(rows, SCHEMAS["population_cells"])
    assert raw.where(plain_centroid("wkt").isNotNull()).count() == 30  # 3 to 31 corners, and the one across the 180th meridian
    for load in (L.load_population, L.cell_centroids):
        got = {r.fid: (r.lon, r.lat) for r in load(raw).collect()}
        assert {i: c for i, c in got.items() if i < 1000} == {i - 1000: c for i, c in got.items() if i >= 1000} and len(got) == 2 * 41


def test_fixed_width_county_list(spark):
    # Made-up page text for the test.
    block = "\r\n".join(
        [
            "",
            "County     T HASC  2010 pop. Seat",
            "---------- - ----- --------- ----",
            "Alpha Co   C US.AA 1,234     Town",
            "",
            "County     T HASC  2010 pop. Seat",
            "---------- - ----- --------- ----",
            "Beta Co    C US.BB 56        Ville",
        ]
    )
    html = f"<html><pre>{block}</pre><pre>ignored</pre></html>"
    pages = spark.createDataFrame([(1, "u", dt.datetime(2026, 1, 1), html), (2, "v", dt.datetime(2026, 1, 1), "<p>none</p>")], SCHEMAS["county_pages"])
    rows = county_list(pages).orderBy("line_no").collect()
    assert [(r.line_no, r.County, r.HASC, r.Pop_2010, r.Seat) for r in rows] == [(4, "Alpha Co", "US.AA", 1234, "Town"), (8, "Beta Co", "US.BB", 56, "Ville")]


def test_country_code_aliases(spark):
    raw = spark.createDataFrame(
        [("GB", "gb", "x", "U+1", "Britain "), ("GR", "gr", "y", "U+2", "Greece"), ("FR", "fr", "z", "U+3", "France")], SCHEMAS["country_codes"]
    )
    got = sorted((r.iso, r.iso_lower, r.name) for r in L.load_country_codes(raw).collect())
    assert got == [("EL", "el", "Greece"), ("FR", "fr", "France"), ("GB", "gb", "Britain "), ("GR", "gr", "Greece"), ("UK", "uk", "Britain ")]
