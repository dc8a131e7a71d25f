"""Distributed point-in-area join by centroid containment.

A point belongs to an area when the area strictly contains it under the
even-odd rule over every ring of every polygon, in the longitude/latitude
plane with straight edges.  A point on an edge or a vertex is outside.  An
edge whose endpoints differ by more than 180 degrees of longitude runs the
short way across the 180th meridian; such edges are cut in two at the
meridian, so every edge lies in [-180, 180].

Containment is a count of crossings: a path from the point to a place known to
be inside or outside crosses an odd number of edges exactly when the point is
on the other side.  Such places are kept for every grid tile, so a point meets
only the edges in its own tile:

1. Shapes become edges, and edges are spread over the grid tiles they pass
   through (``edge_tiles``).
2. For every area and longitude strip, the tiles between the lowest and highest
   edge tile are candidates; tiles beyond are outside the area.  For each
   candidate, a ray cast north from its upper right corner tells whether that
   corner is inside (``tile_cover``).  A candidate that no edge touches is then
   decided as a whole.
3. Points join the tile cover on their tile (an equi-join).  Points in tiles
   without edges are matched at once.  The others go north to the tile's border
   and along it to the corner, and count the edges of the tile on that path.

Tile borders lie off the round numbers at which boundaries like to have their
vertices, so no vertex lies on a border.

Shuffles are on tile and on (area, strip).  The tile cover and the edges grow
with the boundary data, not with the points, and Spark decides at run time
(adaptive execution) whether they are small enough to broadcast.  Dense tiles
are split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcover.functions.geometry import lon_delta

# Default grid tile size in degrees.
DEFAULT_TILE_DEG = 0.25


#: Share of a tile by which the grid is moved off the round numbers.
_SHIFT = 0.3819660112501051
#: The place of a tile whose side is known, if its corner lies beyond the 180th meridian, where edges are cut.
_LAST_LON = 179.99999999


def _tile(x: Column, t: float) -> Column:
    return F.floor(x / F.lit(t) - F.lit(_SHIFT)).cast("long")


def _border(tile: Column, t: float) -> Column:
    """Lower border of a tile, in degrees."""
    return (tile + F.lit(_SHIFT)) * F.lit(t)


def _corner(t: float) -> tuple[Column, Column]:
    """The place of each tile (col, row) whose side is known: its upper right corner."""
    return F.least(_border(F.col("col") + 1, t), F.lit(_LAST_LON)), _border(F.col("row") + 1, t)


def _turns(ring: Column) -> Column:
    """Degrees of longitude by which a closed ring ends east of its start, each edge taken the short way."""
    n = F.size(ring)
    steps = F.zip_with(F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1), lambda a, b: lon_delta(b.lon, a.lon))
    return F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)


def shape_edges(shapes: DataFrame, id_col: str = "feature_id", geom_col: str = "geom") -> DataFrame:
    """One row per ring edge (x1, y1, x2, y2), cut at the 180th meridian.

    A ring that runs once around the globe has no inside and gives no edges.
    """
    rings = shapes.select(F.col(id_col).alias("area_id"), F.explode(geom_col).alias("poly")).select(
        "area_id", F.explode("poly").alias("ring")
    ).where(F.abs(_turns(F.col("ring"))) < 180.0)
    n = F.size("ring")
    pairs = rings.select(
        "area_id",
        F.explode(F.arrays_zip(F.slice("ring", 1, n - 1).alias("a"), F.slice("ring", 2, n - 1).alias("b"))).alias("e"),
    ).select(
        "area_id",
        F.col("e.a.lon").alias("x1"),
        F.col("e.a.lat").alias("y1"),
        F.col("e.b.lon").alias("x2"),
        F.col("e.b.lat").alias("y2"),
    )
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    crosses = F.abs(x2 - x1) > 180.0
    # Going east across the meridian when x1 > 0 (e.g. 172 -> -174 runs 172 -> 186).
    east = x1 > x2
    x2_unwrapped = F.when(east, x2 + 360.0).otherwise(x2 - 360.0)
    meridian = F.when(east, F.lit(180.0)).otherwise(F.lit(-180.0))
    ym = y1 + (meridian - x1) * F.try_divide(y2 - y1, x2_unwrapped - x1)

    def edge(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
        return F.struct(ax.alias("x1"), ay.alias("y1"), bx.alias("x2"), by.alias("y2"))

    split = F.when(
        crosses,
        F.array(edge(x1, y1, meridian, ym), edge(-meridian, ym, x2, y2)),
    ).otherwise(F.array(edge(x1, y1, x2, y2)))
    return pairs.select("area_id", F.explode(split).alias("e")).select("area_id", "e.*")


def edge_strips(edges: DataFrame, tile_deg: float = DEFAULT_TILE_DEG) -> DataFrame:
    """Each edge once per longitude strip its x range overlaps."""
    lo = _tile(F.least("x1", "x2"), tile_deg)
    hi = _tile(F.greatest("x1", "x2"), tile_deg)
    return edges.select("*", F.explode(F.sequence(lo, hi)).alias("col"))


def _y_at(x: Column) -> Column:
    """y of the edge's line at x; null for a vertical edge."""
    return F.col("y1") + (x - F.col("x1")) * F.try_divide(F.col("y2") - F.col("y1"), F.col("x2") - F.col("x1"))


def _x_at(y: Column) -> Column:
    """x of the edge's line at y; null for a horizontal edge."""
    return F.col("x1") + (y - F.col("y1")) * F.try_divide(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))


def edge_tiles(strips: DataFrame, tile_deg: float = DEFAULT_TILE_DEG) -> DataFrame:
    """Each edge once per tile (col, row) that it passes through."""
    xa = F.greatest(F.least("x1", "x2"), _border(F.col("col"), tile_deg))
    xb = F.least(F.greatest("x1", "x2"), _border(F.col("col") + 1, tile_deg))
    ya, yb = F.coalesce(_y_at(xa), F.col("y1")), F.coalesce(_y_at(xb), F.col("y2"))
    rows = F.sequence(_tile(F.least(ya, yb), tile_deg), _tile(F.greatest(ya, yb), tile_deg))
    return strips.select("*", F.explode(rows).alias("row"))


def tile_cover(strips: DataFrame, tiles: DataFrame, tile_deg: float = DEFAULT_TILE_DEG) -> DataFrame:
    """(area_id, col, row, edge, corner) for every tile that may hold inside points.

    ``edge`` tells whether edges pass through the tile, so that its points need
    the exact test, and ``corner`` whether its upper right corner is inside.
    """
    touched = tiles.select("area_id", "col", "row").distinct().withColumn("edge", F.lit(True))
    spans = touched.groupBy("area_id", "col").agg(F.min("row").alias("lo"), F.max("row").alias("hi"))
    candidates = spans.select("area_id", "col", F.explode(F.sequence("lo", "hi")).alias("row"))
    x, y = _corner(tile_deg)
    # Edges that end west of the corner cross no ray from it; the others of the strip are few for each corner.
    above = candidates.join(strips, ["area_id", "col"]).where(((F.col("x1") > x) != (F.col("x2") > x)) & (y < _y_at(x)))
    inside = above.groupBy("area_id", "col", "row").count().where("count % 2 = 1").select("area_id", "col", "row", F.lit(True).alias("corner"))
    cover = candidates.join(touched, ["area_id", "col", "row"], "left").join(inside, ["area_id", "col", "row"], "left").na.fill(False, ["edge", "corner"])
    return cover.where("edge or corner")


def _tested(points: DataFrame, tiles: DataFrame, x: Column, y: Column, keys: list[str], tile_deg: float) -> DataFrame:
    """The pairs of ``points`` (keys, area_id, col, row, corner) whose point lies inside, by the edges of their tile."""
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    corner_x, border = _corner(tile_deg)
    north = ((x1 > x) != (x2 > x)) & (y < _y_at(x)) & (_y_at(x) < border)
    along = ((y1 > border) != (y2 > border)) & ((_x_at(border) > x) != (_x_at(border) > corner_x))
    on_edge = (F.least(x1, x2) <= x) & (x <= F.greatest(x1, x2)) & (F.least(y1, y2) <= y) & (y <= F.greatest(y1, y2)) & ((x2 - x1) * (y - y1) == (y2 - y1) * (x - x1))
    crossings = F.when(north, 1).otherwise(0) + F.when(along, 1).otherwise(0)
    counted = points.join(tiles, ["area_id", "col", "row"]).groupBy(*keys, "area_id", "corner").agg(F.sum(crossings).alias("n"), F.max(on_edge).alias("on_edge"))
    return counted.where(((F.col("n") % 2 == 1) != F.col("corner")) & ~F.col("on_edge")).select(*keys, "area_id")


def contains_points(
    points: DataFrame,
    shapes: DataFrame,
    lon: str = "lon",
    lat: str = "lat",
    id_col: str = "feature_id",
    geom_col: str = "geom",
    tile_deg: float = DEFAULT_TILE_DEG,
) -> DataFrame:
    """Every (point row, area id) pair whose area strictly contains the point.

    Returns the columns of ``points`` plus ``id_col``.  Points with a null
    coordinate match nothing; a point inside no area gives no row.
    """
    edges = shape_edges(shapes, id_col, geom_col)
    strips = edge_strips(edges, tile_deg).select("area_id", "col", "x1", "y1", "x2", "y2")
    tiles = edge_tiles(strips, tile_deg)
    cover = tile_cover(strips, tiles, tile_deg)
    cols = points.columns
    located = points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).select(*cols, _tile(F.col(lon), tile_deg).alias("col"), _tile(F.col(lat), tile_deg).alias("row"))
    hits = located.join(cover, ["col", "row"])
    inside = hits.where(~F.col("edge")).select(*cols, "area_id")
    to_test = hits.where("edge").select(*cols, "area_id", "col", "row", "corner")
    tested = _tested(to_test, tiles, F.col(lon), F.col(lat), cols, tile_deg)
    return inside.unionByName(tested).withColumnRenamed("area_id", id_col)
