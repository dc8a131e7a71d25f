"""Planar geometry on ring arrays, as column expressions.

Coordinates are longitude/latitude degrees treated as a plane with straight
edges.  An edge whose endpoints differ by more than 180 degrees of longitude
runs the short way across the 180th meridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcover.functions.wkt import GEOM

# Sphere radius of spherical Web Mercator (EPSG:3857), metres.
EARTH_RADIUS_M = 6378137.0

# Coordinate systems the loaders understand.
LONLAT = "EPSG:4326"
WEB_MERCATOR = "EPSG:3857"


def wrap_lon(x: Column) -> Column:
    """Longitude in [-180, 180); values already inside are returned bit for bit."""
    return F.when(x >= 180.0, x - F.lit(360.0)).when(x < -180.0, x + F.lit(360.0)).otherwise(x)


def lon_delta(x: Column, ref: Column) -> Column:
    """``x - ref`` taken the short way round, in [-180, 180]."""
    d = x - ref
    return F.when(d > 180.0, d - F.lit(360.0)).when(d < -180.0, d + F.lit(360.0)).otherwise(d)


def _ring_moments(ring: Column, x0: Column, y0: Column) -> Column:
    """(twice signed area, 6*area*cx, 6*area*cy) of a closed ring, relative to (x0, y0)."""
    n = F.size(ring)
    a = F.slice(ring, 1, n - 1)
    b = F.slice(ring, 2, n - 1)

    def term(p: Column, q: Column) -> Column:
        px, py = lon_delta(p.lon, x0), p.lat - y0
        qx, qy = lon_delta(q.lon, x0), q.lat - y0
        cross = px * qy - qx * py
        return F.struct(cross.alias("a"), ((px + qx) * cross).alias("mx"), ((py + qy) * cross).alias("my"))

    terms = F.zip_with(a, b, term)
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.aggregate(
        terms,
        zero,
        lambda acc, t: F.struct((acc.a + t.a).alias("a"), (acc.mx + t.mx).alias("mx"), (acc.my + t.my).alias("my")),
    )


def with_centroid(df: DataFrame, rings_col: str, out: str, holes: bool = True) -> DataFrame:
    """Add ``out``: the area centroid of a polygon (outer ring minus holes) as struct(lon, lat).

    Sums are taken relative to the first vertex, which keeps small cells
    precise and handles a cell that straddles the 180th meridian.  lon is
    returned in [-180, 180).  Null when the area is zero.
    """
    rings = F.col(rings_col)
    first = F.get(F.get(rings, 0), 0)
    staged = df.withColumn(f"_{out}_x0", first.lon).withColumn(f"_{out}_y0", first.lat)
    x0, y0 = F.col(f"_{out}_x0"), F.col(f"_{out}_y0")
    used = rings if holes else F.slice(rings, 1, 1)
    staged = staged.withColumn(f"_{out}_m", F.transform(used, lambda r: _ring_moments(r, x0, y0)))
    moments = F.col(f"_{out}_m")
    outer_sign = F.signum(F.get(moments, 0).a)

    def signed(m: Column, i: Column) -> Column:
        s = F.when(i == 0, outer_sign).otherwise(-F.signum(m.a) * F.lit(1.0))
        return F.struct((m.a * s).alias("a"), (m.mx * s).alias("mx"), (m.my * s).alias("my"))

    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    staged = staged.withColumn(
        f"_{out}_t",
        F.aggregate(
            F.transform(moments, signed),
            zero,
            lambda acc, t: F.struct((acc.a + t.a).alias("a"), (acc.mx + t.mx).alias("mx"), (acc.my + t.my).alias("my")),
        ),
    )
    tot = F.col(f"_{out}_t")
    cx = tot.mx / (F.lit(3.0) * tot.a) + x0
    cy = tot.my / (F.lit(3.0) * tot.a) + y0
    staged = staged.withColumn(out, F.when(tot.a != 0, F.struct(wrap_lon(cx).alias("lon"), cy.alias("lat"))))
    return staged.drop(f"_{out}_x0", f"_{out}_y0", f"_{out}_m", f"_{out}_t")


def mercator_to_lonlat(geom: Column) -> Column:
    """Spherical Web Mercator metres to degrees, keeping the ring structure."""
    r = F.lit(EARTH_RADIUS_M)

    def vertex(v: Column) -> Column:
        lon = F.degrees(v.lon / r)
        lat = F.degrees(F.lit(2.0) * F.atan(F.exp(v.lat / r)) - F.lit(math.pi / 2))
        return F.struct(lon.alias("lon"), lat.alias("lat"))

    return F.transform(geom, lambda p: F.transform(p, lambda ring: F.transform(ring, vertex))).cast(GEOM)


def without_straight_vertices(geom: Column) -> Column:
    """Drop every ring vertex on the straight line between its two neighbours, until none is left.

    Coordinates are compared as the decimals they are written with.  A side
    that was drawn with vertices between its ends becomes one edge, which then
    runs the short way around the globe.
    """
    exact = lambda x: x.cast("decimal(17,13)")

    def between(a: Column, v: Column, b: Column) -> Column:
        straight = (exact(v.lon) - exact(a.lon)) * (exact(b.lat) - exact(a.lat)) == (exact(b.lon) - exact(a.lon)) * (exact(v.lat) - exact(a.lat))
        return straight & v.lon.between(F.least(a.lon, b.lon), F.greatest(a.lon, b.lon)) & v.lat.between(F.least(a.lat, b.lat), F.greatest(a.lat, b.lat))

    def add(kept: Column, v: Column) -> Column:
        # A vertex that was off the line to the next one stays off the longer line, so one look back is enough.
        n = F.size(kept)
        spare = (n > 1) & between(F.get(kept, n - 2), F.get(kept, n - 1), v)
        return F.concat(F.when(spare, F.slice(kept, 1, n - 1)).otherwise(kept), F.array(v))

    def clean(ring: Column) -> Column:
        open_ends = F.aggregate(ring, F.slice(ring, 1, 0), add)
        # The first vertex closes the ring; it may itself lie between the second and the last but one.
        def closed(r: Column) -> Column:
            n = F.size(r)
            return F.when((n > 4) & between(F.get(r, n - 2), F.get(r, F.lit(0)), F.get(r, F.lit(1))), F.concat(F.slice(r, 2, n - 2), F.slice(r, 2, 1))).otherwise(r)

        return F.get(F.transform(F.array(open_ends), closed), F.lit(0))

    return F.transform(geom, lambda polygon: F.transform(polygon, clean))


def vertex_count(geom: Column) -> Column:
    """All ring vertices of a shape, closing vertices included."""
    return F.aggregate(
        F.transform(geom, lambda p: F.aggregate(F.transform(p, F.size), F.lit(0), lambda a, b: a + b)),
        F.lit(0),
        lambda a, b: a + b,
    )


def ring_count(geom: Column) -> Column:
    return F.aggregate(F.transform(geom, F.size), F.lit(0), lambda a, b: a + b)


def bounds(geom: Column) -> Column:
    """struct(min_lon, min_lat, max_lon, max_lat) over every vertex."""
    verts = F.flatten(F.flatten(geom))
    lons = F.transform(verts, lambda v: v.lon)
    lats = F.transform(verts, lambda v: v.lat)
    return F.struct(
        F.array_min(lons).alias("min_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"),
        F.array_max(lats).alias("max_lat"),
    )
