"""Hotspot crawl pages into snapshots, and upkeep of the two coverage logs.

A crawl run (identified by its start time) lands as pages of up to a hundred
hotspots; a page may land twice.  A run's snapshot is the set of distinct
located cells, flagged true under the run time; offline hotspots count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.functions import cells as C
from gridcover.operators.coverage import newest, newest_flag, newest_time

ENTRY_FIELDS = ["address", "name", "owner", "location_hex", "online", "timestamp_added"]


def located(col: str = "location_hex"):
    return F.col(col).isNotNull() & (F.col(col) != "")


def scan_hotspot_pages(pages: DataFrame) -> DataFrame:
    """One row per listed hotspot of each distinct landed page."""
    once = pages.dropDuplicates(["page_id"])
    entries = once.select("page_id", "crawl_started", "page_no", F.posexplode("data").alias("entry_no", "e"))
    return entries.select(
        "page_id", "crawl_started", "page_no", F.col("entry_no").cast("int").alias("entry_no"), *[F.col(f"e.{c}").alias(c) for c in ENTRY_FIELDS]
    )


def build_snapshot(pages: DataFrame) -> DataFrame:
    """Each run's distinct located cells, flagged true under the run time."""
    entries = scan_hotspot_pages(pages).where(located())
    return entries.select(
        F.col("location_hex").alias("h3_index"), F.lit(True).alias("explorer_coverage"), F.col("crawl_started").alias("update_time")
    ).distinct()


def hotspot_counts(pages: DataFrame) -> DataFrame:
    """Per run: pages, listed hotspots, unlocated hotspots and distinct cells."""
    once = pages.dropDuplicates(["page_id"])
    per_page = once.groupBy("crawl_started").agg(F.count("*").alias("pages"))
    entries = scan_hotspot_pages(pages)
    per_entry = entries.groupBy("crawl_started").agg(
        F.count("*").alias("hotspots"),
        F.count_if(~located()).alias("unlocated"),
        F.count_distinct(F.when(located(), F.col("location_hex"))).alias("cells"),
    )
    out = per_page.join(per_entry, "crawl_started", "left")
    return out.select(
        "crawl_started",
        "pages",
        F.coalesce("hotspots", F.lit(0)).alias("hotspots"),
        F.coalesce("unlocated", F.lit(0)).alias("unlocated"),
        F.coalesce("cells", F.lit(0)).alias("cells"),
    )


def latest_run_entries(pages: DataFrame) -> DataFrame:
    """Located entries of the newest crawl run."""
    newest = pages.agg(F.max("crawl_started")).scalar()
    return scan_hotspot_pages(pages.where(F.col("crawl_started") == newest)).where(located())


def offline_hotspot_cells(pages: DataFrame) -> DataFrame:
    """Cells of the newest run whose hotspots are all offline."""
    entries = latest_run_entries(pages)
    per_cell = entries.groupBy("location_hex").agg(
        F.bool_or(F.coalesce(F.col("online") == "online", F.lit(False))).alias("_any_online"),
        F.count_distinct("address").alias("hotspots"),
    )
    return per_cell.where(~F.col("_any_online")).select(F.col("location_hex").alias("h3_index"), "hotspots")


def hotspots_by_area(pages: DataFrame, geopop: DataFrame) -> DataFrame:
    """Listed hotspots per region and second-level area in the newest run."""
    areas = geopop.select("region", "h3_index", "adm2_code").distinct()
    entries = latest_run_entries(pages).select(F.col("location_hex").alias("h3_index"), "address")
    return entries.join(areas, "h3_index").groupBy("region", "adm2_code").agg(
        F.count("*").alias("entries"), F.count_distinct("address").alias("hotspots"), F.count_distinct("h3_index").alias("cells")
    )


def new_snapshots(pages: DataFrame, explorer: DataFrame) -> DataFrame:
    """Snapshot rows of the runs newer than everything already in the hotspot log."""
    newest = explorer.agg(F.max("update_time")).scalar()
    fresh = pages.where(F.coalesce(F.col("crawl_started") > newest, F.lit(True)))
    return build_snapshot(fresh)


def snapshot_churn(explorer: DataFrame) -> DataFrame:
    """Cells gained or lost between the two newest snapshot hours."""
    hours = explorer.select(F.date_trunc("hour", "update_time").alias("hour"), "h3_index")
    ranked = hours.select("hour").distinct()
    last = ranked.agg(F.max("hour")).scalar()
    prev = ranked.where(F.col("hour") < last).agg(F.max("hour")).scalar()
    cur = hours.where(F.col("hour") == last).select("h3_index").distinct()
    old = hours.where(F.col("hour") == prev).select("h3_index").distinct()
    gained = cur.join(old, "h3_index", "left_anti").withColumn("change", F.lit("gained"))
    lost = old.join(cur, "h3_index", "left_anti").withColumn("change", F.lit("lost"))
    return gained.unionByName(lost)


def daily_survey_activity(mappers: DataFrame) -> DataFrame:
    """Per UTC day: observations, distinct cells, covered rows and covered share."""
    rows = mappers.where(F.col("h3_index").isNotNull())
    out = rows.groupBy(F.to_date("update_time").alias("day")).agg(
        F.count("*").alias("observations"),
        F.count_distinct("h3_index").alias("cells"),
        F.count_if(F.col("mappers_coverage")).alias("covered_rows"),
    )
    return out.withColumn("covered_share", F.col("covered_rows") / F.col("observations"))


def coverage_flips(mappers: DataFrame) -> DataFrame:
    """Cells whose status differs between their two latest survey times.

    The two latest times are found per cell and day first, so that a cell with
    a very long history is never gathered in one task.
    """
    rows = mappers.where(F.col("h3_index").isNotNull()).withColumn("_day", F.to_date("update_time"))
    per_time = rows.groupBy("h3_index", "_day", "update_time").agg(newest().alias("_code"))
    last = per_time.groupBy("h3_index", "_day").agg(F.max("_code").alias("_last"))
    before = per_time.join(last, ["h3_index", "_day"]).where(F.col("_code") < F.col("_last"))
    before = before.groupBy("h3_index", "_day").agg(F.max("_code").alias("_code"))
    codes = last.select("h3_index", F.col("_last").alias("_code")).unionByName(before.select("h3_index", "_code"))
    two = codes.groupBy("h3_index").agg(F.sort_array(F.collect_list("_code"), asc=False).alias("_c"))  # at most two a day
    both = two.select("h3_index", F.get("_c", F.lit(0)).alias("_l"), F.get("_c", F.lit(1)).alias("_p"))
    both = both.select("h3_index", newest_time("_l").alias("_lt"), newest_flag("_l").alias("_lf"), newest_time("_p").alias("_pt"), newest_flag("_p").alias("_pf"))
    return both.where(F.col("_lf") != F.col("_pf")).select(
        "h3_index",
        F.col("_pt").alias("previous_time"),
        F.col("_pf").alias("previous_flag"),
        F.col("_lt").alias("update_time"),
        F.col("_lf").alias("mappers_coverage"),
        F.when(F.col("_pf"), "lost").otherwise("gained").alias("change"),
    )


def log_quality_summary(mappers: DataFrame, population_raw: DataFrame) -> DataFrame:
    """Null ids, repeated rows, conflicting ties and unknown cells of the uplink log."""
    totals = mappers.agg(F.count("*").alias("row_count"), F.count_if(F.col("h3_index").isNull()).alias("null_ids"))
    distinct_rows = mappers.distinct().agg(F.count("*").alias("_distinct"))
    ties = (
        mappers.where(F.col("h3_index").isNotNull())
        .groupBy("h3_index", "update_time")
        .agg(F.count_distinct("mappers_coverage").alias("_flags"))
        .agg(F.count_if(F.col("_flags") > 1).alias("tied_keys"))
    )
    ids = mappers.where(F.col("h3_index").isNotNull()).select("h3_index").distinct()
    known = population_raw.where(F.col("h3_index").isNotNull()).select("h3_index").distinct()
    cells = ids.join(known.withColumn("_k", F.lit(True)), "h3_index", "left").agg(
        F.count("*").alias("cells"), F.count_if(F.col("_k").isNull()).alias("unknown_cells")
    )
    return (
        totals.crossJoin(distinct_rows)
        .crossJoin(ties)
        .crossJoin(cells)
        .select(
            "row_count",
            "null_ids",
            (F.col("row_count") - F.col("_distinct")).alias("repeated_rows"),
            "tied_keys",
            "cells",
            "unknown_cells",
        )
    )


def compact_observation_log(mappers: DataFrame) -> DataFrame:
    """Distinct observations with a cell id; ties with different flags both stay, and so do the ids of all probes behind a row."""
    known = mappers.where(F.col("h3_index").isNotNull())
    return known.groupBy("h3_index", "mappers_coverage", "update_time").agg(F.array_distinct(F.flatten(F.collect_list("probe_ids"))).alias("probe_ids"))


def partition_summary(explorer: DataFrame, mappers: DataFrame) -> DataFrame:
    """Rows and distinct cells per log and time bucket (hour or day)."""

    def per(df: DataFrame, name: str, bucket) -> DataFrame:
        return df.groupBy(bucket.alias("bucket")).agg(
            F.count("*").alias("row_count"), F.count_distinct("h3_index").alias("cell_count")
        ).select(F.lit(name).alias("log"), "bucket", "row_count", "cell_count")

    hourly = per(explorer, "explorer_updates", F.date_trunc("hour", "update_time"))
    daily = per(mappers, "mappers_updates", F.to_timestamp(F.to_date("update_time")))
    return hourly.unionByName(daily)


def validate_cell_ids(population_raw: DataFrame, mappers: DataFrame, explorer: DataFrame, pages: DataFrame) -> DataFrame:
    """Every distinct cell id of each source checked against the id layout."""
    hot = scan_hotspot_pages(pages).where(located()).select(F.col("location_hex").alias("h3_index"))

    def ids(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("h3_index").isNotNull()).select(F.lit(name).alias("source"), "h3_index").distinct()

    allids = (
        ids(population_raw, "population_cells")
        .unionByName(ids(mappers, "mappers_updates"))
        .unionByName(ids(explorer, "explorer_updates"))
        .unionByName(ids(hot, "hotspot_pages"))
    )
    v = C.to_long(F.col("h3_index"))
    return allids.select(
        "source", "h3_index", C.is_valid_cell(F.col("h3_index"), 8).alias("valid"), C.base_cell(v).cast("int").alias("base_cell")
    )


def locate_cells(mappers: DataFrame, population: DataFrame) -> DataFrame:
    """Centre of every cell id seen in the uplink log, from the loaded population."""
    ids = mappers.where(F.col("h3_index").isNotNull()).select("h3_index").distinct()
    centres = population.groupBy("h3_index").agg(F.min(F.struct("fid", "lon", "lat")).alias("_c"))
    return ids.join(centres, "h3_index", "left").select("h3_index", F.col("_c.lon").alias("lon"), F.col("_c.lat").alias("lat"))


# Reference SQL over the landed tables, in the plain relational shape of each question.

_DISTINCT_PAGES = "(SELECT DISTINCT ON (page_id) * FROM hotspot_pages)"

SCAN_HOTSPOT_PAGES_SQL = f"""
SELECT page_id, crawl_started, page_no, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS entry_no,
       unnest(data, recursive := true)
FROM {_DISTINCT_PAGES}
"""

BUILD_SNAPSHOT_SQL = f"""
SELECT DISTINCT location_hex AS h3_index, true AS explorer_coverage, crawl_started AS update_time
FROM ({SCAN_HOTSPOT_PAGES_SQL})
WHERE location_hex IS NOT NULL AND location_hex <> ''
"""

HOTSPOT_COUNTS_SQL = f"""
SELECT p.crawl_started, p.pages,
       coalesce(e.hotspots, 0) AS hotspots, coalesce(e.unlocated, 0) AS unlocated, coalesce(e.cells, 0) AS cells
FROM (SELECT crawl_started, count(*) AS pages FROM {_DISTINCT_PAGES} GROUP BY crawl_started) p
LEFT JOIN (
  SELECT crawl_started, count(*) AS hotspots,
         count(*) FILTER (WHERE location_hex IS NULL OR location_hex = '') AS unlocated,
         count(DISTINCT CASE WHEN location_hex <> '' THEN location_hex END) AS cells
  FROM ({SCAN_HOTSPOT_PAGES_SQL}) GROUP BY crawl_started
) e ON p.crawl_started = e.crawl_started
"""

SNAPSHOT_CHURN_SQL = """
WITH h AS (SELECT DISTINCT date_trunc('hour', update_time) AS hour, h3_index FROM explorer_updates),
     l AS (SELECT max(hour) AS hour FROM h),
     p AS (SELECT max(hour) AS hour FROM h WHERE hour < (SELECT hour FROM l)),
     cur AS (SELECT h3_index FROM h WHERE hour = (SELECT hour FROM l)),
     old AS (SELECT h3_index FROM h WHERE hour = (SELECT hour FROM p))
SELECT h3_index, 'gained' AS change FROM cur WHERE h3_index NOT IN (SELECT h3_index FROM old)
UNION ALL
SELECT h3_index, 'lost' FROM old WHERE h3_index NOT IN (SELECT h3_index FROM cur)
"""

DAILY_SURVEY_ACTIVITY_SQL = """
SELECT CAST(update_time AS DATE) AS day, count(*) AS observations, count(DISTINCT h3_index) AS cells,
       count(*) FILTER (WHERE mappers_coverage) AS covered_rows,
       (count(*) FILTER (WHERE mappers_coverage)) / count(*) AS covered_share
FROM mappers_updates WHERE h3_index IS NOT NULL GROUP BY 1
"""

COVERAGE_FLIPS_SQL = """
WITH t AS (
  SELECT h3_index, update_time, bool_or(mappers_coverage) AS flag
  FROM mappers_updates WHERE h3_index IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY h3_index ORDER BY update_time DESC) AS rn FROM t
)
SELECT a.h3_index, b.update_time AS previous_time, b.flag AS previous_flag, a.update_time, a.flag AS mappers_coverage,
       CASE WHEN b.flag THEN 'lost' ELSE 'gained' END AS change
FROM r a JOIN r b ON a.h3_index = b.h3_index AND a.rn = 1 AND b.rn = 2
WHERE a.flag <> b.flag
"""

LOG_QUALITY_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM mappers_updates) AS row_count,
       (SELECT count(*) FROM mappers_updates WHERE h3_index IS NULL) AS null_ids,
       (SELECT count(*) FROM mappers_updates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mappers_updates)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT h3_index, update_time FROM mappers_updates WHERE h3_index IS NOT NULL
                              GROUP BY 1, 2 HAVING count(DISTINCT mappers_coverage) > 1)) AS tied_keys,
       (SELECT count(DISTINCT h3_index) FROM mappers_updates) AS cells,
       (SELECT count(*) FROM (SELECT DISTINCT h3_index FROM mappers_updates WHERE h3_index IS NOT NULL) m
        WHERE NOT EXISTS (SELECT 1 FROM population_cells p WHERE p.h3_index = m.h3_index)) AS unknown_cells
"""

COMPACT_OBSERVATION_LOG_SQL = """
SELECT DISTINCT h3_index, mappers_coverage, update_time FROM mappers_updates WHERE h3_index IS NOT NULL
"""

PARTITION_LOGS_SQL = """
SELECT 'explorer_updates' AS log, date_trunc('hour', update_time) AS bucket, count(*) AS row_count,
       count(DISTINCT h3_index) AS cell_count
FROM explorer_updates GROUP BY 2
UNION ALL
SELECT 'mappers_updates', CAST(CAST(update_time AS DATE) AS TIMESTAMP), count(*), count(DISTINCT h3_index)
FROM mappers_updates GROUP BY 2
"""
