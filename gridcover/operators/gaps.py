"""Gaps in coverage: groups of nearby surveyed cells that no feed covers.

Cells are linked when their centroids lie within a given distance.  Cells that
share a small cube of space are always linked, so a cube's cells count as one
clump, and only links between clumps are kept; that leaves a few rows for each
clump, however dense the cells are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.operators.reach import EARTH_RADIUS_KM, cubes_of_points, points_within, with_neighbour_cubes
from gridcover.sinks.tables import work_table

_CUBE = ["_i", "_j", "_k"]


def merge_linked(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): the least node that it is connected to.

    In each round every group joins the least of its neighbouring groups, and
    chains of such steps are followed to their end by doubling.  What is left
    are links between groups, fewer each round, also for long chains.
    """
    links = links.select("a", "b").where("a <> b")
    links = work_table(links.union(links.select("b", "a")).distinct(), "links")
    groups = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    while not links.isEmpty():
        steps = work_table(links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("root"), F.least("a", "b").alias("to")), "link-steps")
        while True:
            onward = steps.select(F.col("root").alias("to"), F.col("to").alias("_next"))
            doubled = steps.join(onward, "to").select("root", F.col("_next").alias("to"), (F.col("_next") != F.col("to")).alias("_moved"))
            doubled = work_table(doubled, "link-steps")
            steps = doubled.drop("_moved")
            if doubled.where("_moved").isEmpty():
                break
        groups = work_table(groups.join(steps, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "link-groups")
        ends = [steps.select(F.col("root").alias(end), F.col("to").alias(f"_{end}")) for end in ("a", "b")]
        links = links.join(ends[0], "a").join(ends[1], "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
        links = work_table(links.where("a <> b").distinct(), "links")
    return groups


def gap_groups(cells: DataFrame, link_km: float) -> DataFrame:
    """(region, h3_index, gap_id): the group of each cell (region, h3_index, lon, lat), named by its least id."""
    link_km = min(link_km, math.pi * EARTH_RADIUS_KM)
    # The diagonal of a clump's cube is just shorter than the straight line between two linked cells.
    chord = 2 * EARTH_RADIUS_KM * math.sin(link_km / (2 * EARTH_RADIUS_KM))
    small = max(chord / math.sqrt(3) * (1 - 1e-9), 1e-9)
    placed = cubes_of_points(cells, small, "_p", keep=True)
    clumps = placed.groupBy("region", *_CUBE).agg(F.min("h3_index").alias("clump"))
    placed = work_table(placed.join(clumps, ["region", *_CUBE]).select("region", "h3_index", "clump", "lon", "lat"), "clumps")

    side = max(link_km, 1.0)
    near = cubes_of_points(placed.select("region", F.col("clump").alias("_from"), "lon", "lat"), side, "_a")
    far = with_neighbour_cubes(cubes_of_points(placed.select("region", F.col("clump").alias("_to"), "lon", "lat"), side, "_b"), side)
    pairs = near.join(far, ["region", *_CUBE]).where((F.col("_from") < F.col("_to")) & points_within("_a", "_b", link_km))
    links = pairs.select("region", "_from", "_to").distinct()
    roots = merge_linked(links.select(F.struct("region", F.col("_from").alias("cell")).alias("a"), F.struct("region", F.col("_to").alias("cell")).alias("b")))
    roots = roots.select(F.col("node.region").alias("region"), F.col("node.cell").alias("clump"), F.col("root.cell").alias("_root"))
    return placed.join(roots, ["region", "clump"], "left").select("region", "h3_index", F.coalesce("_root", "clump").alias("gap_id"))


def coverage_gaps(geopop: DataFrame, people: DataFrame, surveyed: DataFrame, covered: DataFrame, ever_covered: DataFrame, link_km: float) -> DataFrame:
    """One row per region and gap: its cells, its people, and those whose cell no feed ever covered.

    ``people`` has one row per cell with its population and centroid; the last
    three tables hold cell ids.
    """
    cells = geopop.where(F.col("h3_index").isNotNull()).select("region", "h3_index").distinct()
    cells = work_table(cells.join(surveyed, "h3_index", "left_semi").join(covered, "h3_index", "left_anti").join(people, "h3_index"), "gap-cells")
    once = ever_covered.select("h3_index").distinct().withColumn("_once", F.lit(True))
    grouped = gap_groups(cells.select("region", "h3_index", "lon", "lat"), link_km).join(cells, ["region", "h3_index"]).join(once, "h3_index", "left")
    return grouped.groupBy("region", "gap_id").agg(
        F.count("*").alias("cells"),
        F.sum("population").cast("long").alias("population"),
        F.coalesce(F.sum(F.when(F.col("_once").isNull(), F.col("population"))), F.lit(0)).cast("long").alias("never_covered"),
    )
