"""Current coverage from the two logs, and the cell status the reports share.

* The hotspot log holds snapshots: every run appends all the cells it found
  under one run time, so the current state is the newest snapshot hour
  (:func:`latest_snapshot`), not the newest row per cell.
* The uplink log holds observations: the current state of a cell is its
  newest observation (:func:`latest_observation`), so a newer false
  overrides an older true.

The per-cell "latest" is computed as a grouped maximum followed by a join on
(cell, time) rather than a window over each cell: the maximum combines
map-side, so a cell surveyed constantly (which may hold a large share of the
log) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def either_covered() -> Column:
    """A fused row counts as covered when either feed covers it."""
    return F.col("explorer_coverage") | F.col("mappers_coverage")


def observation_code(flag: str = "mappers_coverage") -> Column:
    """A row's time and flag in one number: later times count above earlier ones, then true above false above null."""
    return F.unix_micros("update_time") * 4 + F.when(F.col(flag), 2).when(~F.col(flag), 1).otherwise(0)


def newest(flag: str = "mappers_coverage") -> Column:
    """Aggregate: the newest time with its flag in one number, so that Spark hashes instead of sorting."""
    return F.max(observation_code(flag))


def newest_time(code: str) -> Column:
    """The time that :func:`newest` found."""
    return F.timestamp_micros(F.shiftright(code, 2))


def newest_flag(code: str) -> Column:
    """The flag that :func:`newest` found."""
    rank = F.col(code).bitwiseAND(F.lit(3))
    return F.when(rank > 0, rank == 2)


def latest_snapshot(explorer: DataFrame) -> DataFrame:
    """Rows in the UTC hour of the newest run; two runs in that hour both count."""
    start = explorer.agg(F.date_trunc("hour", F.max("update_time"))).scalar()
    return explorer.where(F.col("update_time") >= start).select("h3_index", "explorer_coverage", "update_time")


def latest_observation(mappers: DataFrame) -> DataFrame:
    """Each cell's rows at its greatest update_time; ties and repeats are kept."""
    known = mappers.where(F.col("h3_index").isNotNull())
    newest = known.groupBy("h3_index").agg(F.max("update_time").alias("update_time"))
    return known.join(newest, ["h3_index", "update_time"]).select("h3_index", "mappers_coverage", "update_time")


def current_observation(mappers: DataFrame) -> DataFrame:
    """One row per cell: its newest time, true if any row at that time is true.

    One aggregate, which combines map-side.
    """
    latest = mappers.where(F.col("h3_index").isNotNull()).groupBy("h3_index").agg(newest().alias("_m"))
    return latest.select("h3_index", newest_flag("_m").alias("mappers_coverage"), newest_time("_m").alias("update_time"))


def fuse_coverage(explorer: DataFrame, mappers: DataFrame) -> DataFrame:
    """One status per surveyed cell: hotspot flag, uplink flag and the older time."""
    snap = (
        latest_snapshot(explorer)
        .groupBy("h3_index")
        .agg(F.bool_or("explorer_coverage").alias("_e"), F.min("update_time").alias("_et"))
    )
    obs = current_observation(mappers)
    return obs.join(snap, "h3_index", "left").select(
        "h3_index",
        F.coalesce(F.col("_e"), F.lit(False)).alias("explorer_coverage"),
        "mappers_coverage",
        F.least("update_time", "_et").alias("update_time"),
    )


def most_recent(fused: DataFrame, geopop: DataFrame) -> DataFrame:
    """Fused status once per region the cell lies in."""
    cells = geopop.select("region", "h3_index").distinct()
    return fused.join(cells, "h3_index").select("h3_index", "region", "explorer_coverage", "mappers_coverage", "update_time")


def geopop_coverage(geopop: DataFrame, recent: DataFrame) -> DataFrame:
    """Fact rows of surveyed cells with both flags; unsurveyed cells drop out."""
    flags = recent.select("region", "h3_index", "explorer_coverage", "mappers_coverage")
    return geopop.join(flags, ["region", "h3_index"]).select(
        "region", "fid", "h3_index", "adm1_code", "adm2_code", "population", "explorer_coverage", "mappers_coverage"
    )


def covered_cells(explorer: DataFrame, mappers: DataFrame) -> DataFrame:
    """Every cell either feed currently covers, in a region or not."""
    hot = latest_snapshot(explorer).where(F.col("explorer_coverage") & F.col("h3_index").isNotNull()).select("h3_index")
    up = current_observation(mappers).where(F.col("mappers_coverage")).select("h3_index")
    return hot.unionByName(up).distinct()


def feed_summary(explorer: DataFrame, mappers: DataFrame) -> DataFrame:
    """Per feed: currently covered cells and the oldest time among its current rows."""
    snap = latest_snapshot(explorer)
    obs = latest_observation(mappers)

    def summary(df: DataFrame, flag: str, feed: str) -> DataFrame:
        return df.agg(
            F.lit(feed).alias("feed"),
            F.count_distinct(F.when(F.col(flag), F.col("h3_index"))).alias("covered_cells"),
            F.coalesce(F.min("update_time"), F.to_timestamp(F.lit(EPOCH))).alias("oldest_time"),
        )

    return summary(snap, "explorer_coverage", "explorer").unionByName(summary(obs, "mappers_coverage", "mappers"))


def explorer_only_cells(explorer: DataFrame, mappers: DataFrame, geopop: DataFrame) -> DataFrame:
    """Region cells that hotspots cover but no uplink survey has reached."""
    hot = latest_snapshot(explorer).where(F.col("explorer_coverage")).select("h3_index").distinct()
    surveyed = mappers.where(F.col("h3_index").isNotNull()).select("h3_index").distinct()
    cells = geopop.join(hot, "h3_index", "left_semi").join(surveyed, "h3_index", "left_anti")
    return cells.groupBy("region", "h3_index").agg(F.sum("population").alias("population"))


def feed_agreement(coverage: DataFrame) -> DataFrame:
    """Surveyed cells and people per region and flag combination."""
    return coverage.groupBy("region", "explorer_coverage", "mappers_coverage").agg(
        F.count_distinct("h3_index").alias("cells"), F.sum("population").alias("population")
    )


def as_of(log: DataFrame, when: str | Column) -> DataFrame:
    """A log as it stood at a moment: its rows at or before that time."""
    t = when if isinstance(when, Column) else F.to_timestamp(F.lit(when))
    return log.where(F.col("update_time") <= t)


# Reference SQL over the landed logs, in the plain relational shape of each question.

LATEST_OBSERVATION_SQL = """
SELECT m.h3_index, m.mappers_coverage, m.update_time
FROM mappers_updates m
JOIN (SELECT h3_index, max(update_time) AS t FROM mappers_updates WHERE h3_index IS NOT NULL GROUP BY h3_index) x
  ON m.h3_index = x.h3_index AND m.update_time = x.t
"""

LATEST_SNAPSHOT_SQL = """
SELECT h3_index, explorer_coverage, update_time
FROM explorer_updates
WHERE update_time >= (SELECT date_trunc('hour', max(update_time)) FROM explorer_updates)
"""

FUSE_COVERAGE_SQL = f"""
WITH obs AS (
  SELECT h3_index, bool_or(mappers_coverage) AS mappers_coverage, max(update_time) AS update_time
  FROM ({LATEST_OBSERVATION_SQL}) GROUP BY h3_index
), snap AS (
  SELECT h3_index, bool_or(explorer_coverage) AS e, min(update_time) AS et
  FROM ({LATEST_SNAPSHOT_SQL}) GROUP BY h3_index
)
SELECT obs.h3_index, coalesce(snap.e, false) AS explorer_coverage, obs.mappers_coverage,
       CASE WHEN snap.et IS NULL OR obs.update_time <= snap.et THEN obs.update_time ELSE snap.et END AS update_time
FROM obs LEFT JOIN snap ON obs.h3_index = snap.h3_index
"""

COVERED_CELLS_SQL = f"""
SELECT h3_index FROM ({LATEST_SNAPSHOT_SQL}) WHERE explorer_coverage AND h3_index IS NOT NULL
UNION
SELECT h3_index FROM ({LATEST_OBSERVATION_SQL}) WHERE mappers_coverage
"""

FEED_SUMMARY_SQL = f"""
SELECT 'explorer' AS feed, count(DISTINCT CASE WHEN explorer_coverage THEN h3_index END) AS covered_cells,
       coalesce(min(update_time), TIMESTAMP '1970-01-01 00:00:00') AS oldest_time
FROM ({LATEST_SNAPSHOT_SQL})
UNION ALL
SELECT 'mappers', count(DISTINCT CASE WHEN mappers_coverage THEN h3_index END),
       coalesce(min(update_time), TIMESTAMP '1970-01-01 00:00:00')
FROM ({LATEST_OBSERVATION_SQL})
"""
