"""WKT text to ring arrays and back.

A shape is ``array<array<array<struct<lon:double,lat:double>>>>``: polygons,
their rings (outer first) and vertices.  Polygons of one ring are split at
commas and blanks.  For all other text, parsing rewrites the WKT body into
JSON with two regular expressions and reads it with ``from_json``, so it runs
in the JVM; coordinates pass as strings and are cast with ``try_cast`` so that
forms JSON rejects (``.5``, ``+1``, ``1e5``) still read.  Unreadable text gives
null, which callers route to a rejects table.

Parsing and repair are applied as a few successive projections
(:func:`with_parsed`, :func:`with_repaired`) rather than one nested
expression: each stage reads the previous stage's column, so an intermediate
shape is computed once per row however often later stages use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
RING = T.ArrayType(VERTEX)
POLYGON = T.ArrayType(RING)
GEOM = T.ArrayType(POLYGON)

_NUM = r"[-+0-9.eE]+"
_PAIR = rf"({_NUM})\s+({_NUM})"
_ONE_RING = r"^\s*(?i:POLYGON)\s*\(\(([-+0-9.eE, ]+)\)\)\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def kind(wkt: Column | str) -> Column:
    """The upper-cased geometry keyword (``POLYGON``, ``MULTIPOLYGON``, ...)."""
    return F.upper(F.regexp_extract(_c(wkt), r"^\s*([A-Za-z]+)", 1))


def _vertices(arr: Column) -> Column:
    return F.transform(
        arr,
        lambda v: F.when(
            F.size(v) == 2,
            F.struct(F.get(v, 0).try_cast("double").alias("lon"), F.get(v, 1).try_cast("double").alias("lat")),
        ),
    )


def _plain_vertex(text: Column) -> Column:
    """A vertex written as two numbers with one blank between them; null otherwise."""
    x, y = F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)
    one_blank = F.length(x) + F.length(y) + 1 == F.length(text)
    return F.when(one_blank, F.struct(x.try_cast("double").alias("lon"), y.try_cast("double").alias("lat")))


def _with_plain_ring(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: the shape of a polygon of one ring, by far the most common text; null for anything else."""
    ring = F.transform(F.split(F.nullif(F.regexp_extract(F.col(src), _ONE_RING, 1), F.lit("")), ","), F.trim)
    staged = df.withColumn(out, F.transform(ring, _plain_vertex))
    unread = F.exists(F.col(out), lambda v: v.isNull() | v.lon.isNull() | v.lat.isNull())
    return staged.withColumn(out, F.when(~unread, F.array(F.array(F.col(out)))).cast(GEOM))


def with_parsed(df: DataFrame, src: str, out: str, kind_out: str | None = None) -> DataFrame:
    """Add ``out``: POLYGON or MULTIPOLYGON text (any case, extra blanks) as a shape.

    The shape is exactly as written, unrepaired, always a list of polygons;
    null when the text is not one of the two types or does not read.
    ``kind_out`` optionally keeps the upper-cased keyword.
    """
    k = kind_out or f"_{out}_kind"
    plain = f"_{out}_plain"
    staged = _with_plain_ring(df.withColumn(k, kind(src)), src, plain)
    rest = F.when(F.col(plain).isNull(), F.col(src))
    body = F.regexp_extract(rest, r"^\s*[A-Za-z]+\s*(\(.*\))\s*$", 1)
    staged = staged.withColumn(f"_{out}_json", F.translate(F.regexp_replace(body, _PAIR, '["$1","$2"]'), "()", "[]"))
    js = F.col(f"_{out}_json")
    nested = F.when(F.col(k) == "POLYGON", F.array(F.from_json(js, "array<array<array<string>>>"))).when(
        F.col(k) == "MULTIPOLYGON", F.from_json(js, "array<array<array<array<string>>>>")
    )
    staged = staged.withColumn(f"_{out}_raw", F.transform(nested, lambda p: F.transform(p, _vertices)))
    g = F.col(f"_{out}_raw")
    bad = F.exists(g, lambda p: F.exists(p, lambda r: F.exists(r, lambda v: v.isNull() | v.lon.isNull() | v.lat.isNull())))
    empty = (F.size(g) == 0) | F.exists(g, lambda p: F.size(p) == 0) | F.exists(g, lambda p: F.exists(p, lambda r: F.size(r) == 0))
    staged = staged.withColumn(out, F.coalesce(F.col(plain), F.when((js != "") & g.isNotNull() & ~bad & ~empty, g).cast(GEOM)))
    drop = [plain, f"_{out}_json", f"_{out}_raw"] + ([] if kind_out else [k])
    return staged.drop(*drop)


def _dedup_ring(ring: Column) -> Column:
    """Drop consecutive repeated vertices."""
    return F.filter(ring, lambda v, i: (i == 0) | (v != F.get(ring, i - 1)))


def _close_ring(ring: Column) -> Column:
    n = F.size(ring)
    first = F.get(ring, 0)
    return F.when((n > 0) & (first != F.get(ring, n - 1)), F.concat(ring, F.array(first))).otherwise(ring)


def ring_ok(ring: Column) -> Column:
    """At least three distinct vertices."""
    return F.size(F.array_distinct(ring)) >= 3


def with_repaired(df: DataFrame, src: str, out: str, all_ok_out: str | None = None) -> DataFrame:
    """Add ``out``: every ring with repeats dropped and closed; degenerate rings removed.

    A ring with fewer than three distinct vertices is dropped, and a polygon
    whose outer ring is dropped is dropped whole.  The result can be an empty
    list, which means nothing usable is left.  ``all_ok_out`` optionally adds
    a flag that is true when no ring had to be dropped.
    """
    tmp = f"_{out}_fixed"
    staged = df.withColumn(tmp, F.transform(F.col(src), lambda p: F.transform(p, _dedup_ring)))
    staged = staged.withColumn(tmp, F.transform(F.col(tmp), lambda p: F.transform(p, _close_ring)))
    fixed = F.col(tmp)
    if all_ok_out:
        staged = staged.withColumn(all_ok_out, F.forall(fixed, lambda p: F.forall(p, ring_ok)))
    kept = F.filter(fixed, lambda p: ring_ok(F.get(p, 0)))
    return staged.withColumn(out, F.transform(kept, lambda p: F.filter(p, ring_ok))).drop(tmp)


def _number(x: Column) -> Column:
    """Shortest text that reads back as the same double, with a '.0' on integers."""
    s = x.cast("string")
    plain = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,20)").cast("string"), r"0+$", ""), r"\.$", ".0")
    return F.when(F.instr(s, "E") > 0, plain).otherwise(s)


def to_wkt(geom: Column | str) -> Column:
    """Write a shape as WKT: POLYGON for one polygon, else MULTIPOLYGON."""
    geom = _c(geom)

    def ring_text(r: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(F.transform(r, lambda v: F.concat(_number(v.lon), F.lit(" "), _number(v.lat))), ", "), F.lit(")"))

    def poly_text(p: Column) -> Column:
        return F.array_join(F.transform(p, ring_text), ", ")

    single = F.concat(F.lit("POLYGON ("), poly_text(F.get(geom, 0)), F.lit(")"))
    multi = F.concat(
        F.lit("MULTIPOLYGON ("),
        F.array_join(F.transform(geom, lambda p: F.concat(F.lit("("), poly_text(p), F.lit(")"))), ", "),
        F.lit(")"),
    )
    return F.when(F.size(geom) == 1, single).otherwise(multi)
