"""Coverage as it stood in the past, rebuilt from the history in both logs.

Both logs are append-only, so the state at a moment is the state computed
over the rows at or before it.  The daily trend evaluates every day at once:
it finds the days on which a cell's state changes, sums the changes per region
and day, and adds them up over the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridcover.operators import coverage as V
from gridcover.operators import reports as P



def coverage_as_of(explorer: DataFrame, mappers: DataFrame, geopop: DataFrame, population: DataFrame, when) -> DataFrame:
    """region_stats over the log rows at or before ``when``."""
    fused = V.fuse_coverage(V.as_of(explorer, when), V.as_of(mappers, when))
    return P.region_stats(V.most_recent(fused, geopop), population)


def coverage_change_between(explorer: DataFrame, mappers: DataFrame, geopop: DataFrame, population: DataFrame, t1, t2) -> DataFrame:
    """Covered population per region label at two moments and the change."""
    a = coverage_as_of(explorer, mappers, geopop, population, t1).select(
        "region", F.col("pop_total").alias("pop_total_1"), F.col("pop_cover").alias("pop_cover_1"), F.col("percent").alias("percent_1")
    )
    b = coverage_as_of(explorer, mappers, geopop, population, t2).select(
        "region", F.col("pop_total").alias("pop_total_2"), F.col("pop_cover").alias("pop_cover_2"), F.col("percent").alias("percent_2")
    )
    both = a.join(b, "region", "full")
    return both.select(
        "region",
        "pop_total_1",
        "pop_cover_1",
        "percent_1",
        "pop_total_2",
        "pop_cover_2",
        "percent_2",
        (F.coalesce("pop_cover_2", F.lit(0)) - F.coalesce("pop_cover_1", F.lit(0))).alias("delta_cover"),
    )


def _state_changes(explorer: DataFrame, mappers: DataFrame, last_day) -> DataFrame:
    """(h3_index, day, rows, covered): by how much a cell's survey and its coverage change on a day; +1, 0 or -1 each."""
    surveys = mappers.where(F.col("h3_index").isNotNull()).groupBy("h3_index", F.to_date("update_time").alias("day")).agg(V.newest().alias("_m"))

    # The last snapshot of a day holds until the next day that has one: one row a day.
    hour = F.date_trunc("hour", "update_time")
    shots = explorer.groupBy(F.to_date("update_time").alias("day")).agg(F.max(hour).alias("_hour"))
    shots = shots.withColumn("_next", F.lead("day").over(Window.orderBy("day")))
    held = explorer.where("explorer_coverage").select("h3_index", hour.alias("_hour")).distinct().join(F.broadcast(shots), "_hour")
    turns = held.select("h3_index", F.inline(F.array(F.struct(F.col("day"), F.lit(1).alias("_e")), F.struct(F.col("_next").alias("day"), F.lit(-1).alias("_e")))))

    events = surveys.withColumn("_e", F.lit(0)).unionByName(turns.withColumn("_m", F.lit(None).cast("long"))).where(F.col("day") <= last_day)
    events = events.groupBy("h3_index", "day").agg(F.max("_m").alias("_m"), F.sum("_e").alias("_e"))
    so_far = Window.partitionBy("h3_index").orderBy("day")
    state = events.withColumns({"_m": F.last("_m", ignorenulls=True).over(so_far), "_e": F.sum("_e").over(so_far)}).where(F.col("_m").isNotNull())
    state = state.select("h3_index", "day", (V.newest_flag("_m") | (F.col("_e") > 0)).cast("int").alias("_now"))
    before = F.lag("_now").over(so_far)
    changes = state.select("h3_index", "day", F.when(before.isNull(), 1).otherwise(0).alias("rows"), (F.col("_now") - F.coalesce(before, F.lit(0))).alias("covered"))
    return changes.where("rows <> 0 OR covered <> 0")


def coverage_trend_daily(explorer: DataFrame, mappers: DataFrame, geopop: DataFrame, population: DataFrame) -> DataFrame:
    """region_stats as of the end of every day of the uplink log's span."""
    last_day = mappers.agg(F.max(F.to_date("update_time"))).scalar()
    cells = geopop.select("region", "h3_index").distinct()
    people = population.groupBy("h3_index").agg(F.count("*").alias("_n"), F.sum("population").alias("_p"))
    rows = _state_changes(explorer, mappers, last_day).join(cells, "h3_index").join(people, "h3_index", "left")
    per_day = rows.groupBy("region", "day").agg(
        F.sum(F.col("rows") * F.coalesce("_n", F.lit(1))).alias("n"),
        F.sum(F.col("rows") * F.col("_p")).alias("total"),
        F.sum(F.col("covered") * F.col("_p")).alias("covered"),
    )
    # From here on there is one row a region and day.
    both = per_day.withColumn("region", F.explode(F.array("region", F.lit("total")))).groupBy("region", "day").agg(*(F.sum(c).alias(c) for c in ("n", "total", "covered")))
    so_far = Window.partitionBy("region").orderBy("day")
    sums = both.select(
        "region", "day", F.date_sub(F.lead("day").over(so_far), 1).alias("_until"), F.sum("n").over(so_far).alias("h3_indices"),
        F.sum("total").over(so_far).cast("long").alias("pop_total"), F.coalesce(F.sum("covered").over(so_far), F.lit(0)).cast("long").alias("pop_cover"),
    )
    days = F.explode(F.sequence("day", F.coalesce("_until", last_day)))
    return sums.select(days.alias("day"), "region", "h3_indices", "pop_total", "pop_cover", P.percent("pop_cover", "pop_total").alias("percent"))
