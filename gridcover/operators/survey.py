"""Survey planning and the folding of landed uplink replies.

Planning: which region cells the uplink survey has never reached (add), which
were last surveyed before the expiry (refresh), in which order and batches,
and which child cells to probe.  Folding: each landed reply is classified,
and the replies of one probe become one observation of the parent cell: it is
covered when any child has an uplink, uncovered when every child answered
without one, and undecided otherwise (the cell stays due).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridcover.functions import cells as C
from gridcover.operators.ordering import with_position


def _ts(value: str | dt.datetime | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def region_cells(geopop: DataFrame) -> DataFrame:
    """Distinct (region, h3_index) of the fact table."""
    return geopop.where(F.col("h3_index").isNotNull()).select("region", "h3_index").distinct()


def surveyed_cells(mappers: DataFrame) -> DataFrame:
    """Each surveyed cell with its latest survey time, whatever the flag."""
    return mappers.where(F.col("h3_index").isNotNull()).groupBy("h3_index").agg(F.max("update_time").alias("last_update"))


def unsurveyed_cells(geopop: DataFrame, mappers: DataFrame) -> DataFrame:
    """Region cells with no observation at all: the additions of the next survey."""
    known = mappers.where(F.col("h3_index").isNotNull()).select("h3_index").distinct()  # one cell may hold a tenth of the log
    return region_cells(geopop).join(known, "h3_index", "left_anti").select("region", "h3_index")


def last_surveyed(geopop: DataFrame, mappers: DataFrame) -> DataFrame:
    """Region cells with their latest survey time."""
    return region_cells(geopop).join(surveyed_cells(mappers), "h3_index").select("region", "h3_index", "last_update")


def _due(last_update: Column, as_of, expire_days: float | None) -> Column:
    if not expire_days:
        return F.lit(True)
    cutoff = _ts(as_of) - F.make_dt_interval(secs=F.lit(float(expire_days) * 86400.0))
    return last_update <= cutoff


def expired_cells(geopop: DataFrame, mappers: DataFrame, as_of, expire_days: float | None) -> DataFrame:
    """Region cells last surveyed at or before ``as_of - expire`` days (all when expire is 0)."""
    return last_surveyed(geopop, mappers).where(_due(F.col("last_update"), as_of, expire_days))


def survey_worklist(geopop: DataFrame, mappers: DataFrame, as_of, expire_days: float | None) -> DataFrame:
    """Cells to add (never surveyed) and to refresh (expired), per region.

    One left join of the region cells to the survey times labels every cell
    add, refresh or retain; retained cells are not listed.
    """
    labelled = _labelled(geopop, mappers, as_of, expire_days)
    return labelled.where(F.col("action") != "retain").select("region", "h3_index", "action", "last_update")


def _labelled(geopop: DataFrame, mappers: DataFrame, as_of, expire_days: float | None) -> DataFrame:
    joined = region_cells(geopop).join(surveyed_cells(mappers), "h3_index", "left")
    action = (
        F.when(F.col("last_update").isNull(), "add")
        .when(_due(F.col("last_update"), as_of, expire_days), "refresh")
        .otherwise("retain")
    )
    return joined.withColumn("action", action)


def worklist_stats(geopop: DataFrame, mappers: DataFrame, as_of, expire_days: float | None) -> DataFrame:
    """Per region: retained, added and refreshed counts and the refresh time range."""
    labelled = _labelled(geopop, mappers, as_of, expire_days)
    refresh = F.col("action") == "refresh"
    stats = labelled.groupBy("region").agg(
        F.count_if(F.col("action") == "retain").alias("n_retain"),
        F.count_if(F.col("action") == "add").alias("n_add"),
        F.count_if(refresh).alias("n_refresh"),
        F.min(F.when(refresh, F.col("last_update"))).alias("earliest_refresh"),
        F.max(F.when(refresh, F.col("last_update"))).alias("latest_refresh"),
    )
    return stats.select(
        "region",
        (F.col("n_add") + F.col("n_refresh")).alias("n_total"),
        "n_retain",
        "n_add",
        "n_refresh",
        "earliest_refresh",
        "latest_refresh",
    )


def batch_worklist(worklist: DataFrame, batch_size: int = 1000) -> DataFrame:
    """New cells first, then oldest surveys first, cut into near-equal batches.

    With n rows and k = ceil(n / batch_size) batches, the first n mod k
    batches hold ceil(n / k) rows and the others floor(n / k).
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    ordered = worklist.withColumn("_new", F.when(F.col("action") == "add", 0).otherwise(1))
    ranked = with_position(ordered, ["_new", F.col("last_update").asc_nulls_first(), "h3_index"], ["region"])
    sizes = worklist.groupBy("region").agg(F.count("*").alias("_n"))
    k = F.ceil(F.col("_n") / F.lit(batch_size))
    sizes = sizes.select("region", "_n", k.alias("_k"))
    sizes = sizes.select("region", (F.col("_n") / F.col("_k")).cast("long").alias("_q"), (F.col("_n") % F.col("_k")).alias("_r"))
    pos, q, r = F.col("position"), F.col("_q"), F.col("_r")
    big = r * (q + 1)
    batch = F.when(pos <= big, F.ceil(pos / (q + 1))).otherwise(r + F.ceil((pos - big) / q))
    return ranked.join(F.broadcast(sizes), "region").select(
        "region", "h3_index", "action", "last_update", "position", batch.cast("int").alias("batch_no")
    )


def child_cells(cells: DataFrame, col: str = "h3_index") -> DataFrame:
    """Each distinct resolution-8 cell with its resolution-9 children (six for a pentagon)."""
    ids = cells.where(F.col(col).isNotNull()).select(F.col(col).alias("h3_index")).distinct()
    v = C.to_long(F.col("h3_index"))
    valid = ids.withColumn("_v", v).where(C.is_cell_at(F.col("_v"), 8))
    kids = valid.select("h3_index", "_v", F.explode(C.child_positions(F.col("_v"), 8)).alias("child_pos"))
    return kids.select(
        "h3_index", F.col("child_pos").cast("int").alias("child_pos"), C.to_hex(C.child(F.col("_v"), F.col("child_pos"), 8)).alias("child_index")
    )


def classify_uplink_replies(replies: DataFrame) -> DataFrame:
    """Each distinct reply as covered, uncovered or retry, with its parent cell.

    Repeats go after the classification, so that no reply body is shuffled.
    """
    return classify_reply_rows(replies).dropDuplicates(["reply_id"])


def classify_reply_rows(once: DataFrame) -> DataFrame:
    """Classify every reply row as it stands (no de-duplication; usable on a stream)."""
    obj = F.from_json(F.col("body"), "map<string,string>")
    n = F.json_array_length(F.element_at(obj, F.lit("uplinks")))
    staged = once.withColumn("_n", F.when(F.col("status") == 200, F.when(F.trim("body").startswith("{"), n)))
    outcome = (
        F.when((F.col("status") == 200) & (F.col("_n") > 0), "covered")
        .when((F.col("status") == 200) & (F.col("_n") == 0), "uncovered")
        .when(F.col("status") == 500, "uncovered")
        .otherwise("retry")
    )
    return staged.select(
        "reply_id",
        "probe_id",
        "child_index",
        C.to_hex(C.parent(C.to_long(F.col("child_index")), 9)).alias("parent_index"),
        outcome.alias("outcome"),
        F.col("_n").cast("int").alias("n_uplinks"),
        "fetched_at",
    )


def _answered_child() -> Column:
    """Position of the child that a classified reply found uncovered; null for other replies and for ids that are no child."""
    d = C.digit(C.to_long(F.col("child_index")), 9)
    pent = C.is_pentagon(C.to_long(F.col("parent_index")), 8)
    return F.when((F.col("outcome") == "uncovered") & (d <= 6) & ~(pent & (d == 1)), d)


def _decision(covered: str, answered: Column) -> Column:
    """Flag of a probe of the cell ``parent_index``, or null while children without an answer may still be covered."""
    expected = F.when(C.is_pentagon(C.to_long(F.col("parent_index")), 8), 6).otherwise(7)
    return F.when(F.col(covered), True).when(answered >= expected, False)


def fold_child_coverage(classified: DataFrame) -> DataFrame:
    """One observation per decided probe: covered if any child has an uplink."""
    folded = classified.groupBy("probe_id", "parent_index").agg(
        F.bool_or(F.col("outcome") == "covered").alias("_covered"),
        F.count_distinct(F.when(_answered_child().isNotNull(), F.col("child_index"))).alias("_answered"),
        F.max("fetched_at").alias("update_time"),
    )
    return folded.where(F.col("parent_index").isNotNull()).select(
        "probe_id", F.col("parent_index").alias("h3_index"), _decision("_covered", F.col("_answered")).alias("mappers_coverage"), "update_time"
    ).where(F.col("mappers_coverage").isNotNull())


def running_child_coverage(classified: DataFrame) -> DataFrame:
    """The same observations from sums of fixed size, as a stream keeps them, with the time of each probe's first reply.

    On a stream, a probe comes again whenever more of its replies land.
    """
    bit = F.call_function("shiftleft", F.lit(1), _answered_child().cast("int"))
    folded = classified.where(F.col("parent_index").isNotNull()).groupBy("probe_id", "parent_index").agg(
        F.bool_or(F.col("outcome") == "covered").alias("_covered"),
        F.bit_or(bit).alias("_answered"),
        F.max("fetched_at").alias("update_time"),
        F.min("fetched_at").alias("first_reply"),
    )
    flag = _decision("_covered", F.bit_count("_answered"))
    rows = folded.select("probe_id", F.col("parent_index").alias("h3_index"), flag.alias("mappers_coverage"), "update_time", "first_reply")
    return rows.where(F.col("mappers_coverage").isNotNull())


def plan_probes(batches: DataFrame) -> DataFrame:
    """Each due cell's children: the probe table of the next survey."""
    kids = child_cells(batches.select("h3_index"))
    return batches.join(kids, "h3_index").select("region", "batch_no", "h3_index", "action", "child_pos", "child_index")


def survey_progress(batches: DataFrame, folded: DataFrame, as_of) -> DataFrame:
    """Per region and batch: finished cells, running total, percent and rate."""
    start = _ts(as_of)
    finished = folded.where(F.col("update_time") > start).groupBy("h3_index").agg(F.max("update_time").alias("_done_at"))
    per_batch = (
        batches.join(finished, "h3_index", "left")
        .groupBy("region", "batch_no")
        .agg(F.count("*").alias("cells"), F.count("_done_at").alias("done"), F.max("_done_at").alias("_last"))
    )
    w = Window.partitionBy("region").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("region")
    staged = per_batch.select(
        "region",
        "batch_no",
        "cells",
        "done",
        F.sum("done").over(w).alias("processed"),
        F.sum("cells").over(whole).alias("_size"),
        F.max("_last").over(w).alias("_last_so_far"),
    )
    elapsed = F.unix_micros(F.col("_last_so_far")) - F.unix_micros(start)
    staged = staged.withColumn("elapsed_s", F.when(F.col("_last_so_far").isNotNull(), elapsed / F.lit(1e6)))
    return staged.select(
        "region",
        "batch_no",
        "cells",
        "done",
        "processed",
        F.when(F.col("_size") != 0, F.round(F.col("processed") * 100.0 / F.col("_size"), 1)).alias("pct_done"),
        "elapsed_s",
        F.when(F.col("elapsed_s") != 0, F.col("processed") / F.col("elapsed_s")).alias("rate"),
    )


def survey_age_histogram(geopop: DataFrame, mappers: DataFrame, as_of) -> DataFrame:
    """Cells and people per region by whole days since the last survey."""
    start = _ts(as_of)
    last = last_surveyed(geopop, mappers).where(F.col("last_update") <= start)
    age = F.floor((F.unix_micros(start) - F.unix_micros(F.col("last_update"))) / F.lit(86_400_000_000)).cast("int")
    aged = last.select("region", "h3_index", age.alias("age_days"))
    people = geopop.groupBy("region", "h3_index").agg(F.sum("population").alias("_pop"))
    return aged.join(people, ["region", "h3_index"], "left").groupBy("region", "age_days").agg(
        F.count("*").alias("cells"), F.sum("_pop").alias("population")
    )


def reply_status_summary(classified: DataFrame) -> DataFrame:
    """Daily reply outcomes and the retry share."""
    day = F.to_date("fetched_at").alias("day")
    out = classified.groupBy(day).agg(
        F.count("*").alias("replies"),
        F.count_if(F.col("outcome") == "covered").alias("covered"),
        F.count_if(F.col("outcome") == "uncovered").alias("uncovered"),
        F.count_if(F.col("outcome") == "retry").alias("retry"),
        F.count_distinct("probe_id").alias("probes"),
    )
    return out.withColumn("retry_share", F.col("retry") / F.col("replies"))


def late_replies(replies: DataFrame, lag_seconds: float = 3600.0) -> DataFrame:
    """Replies that landed more than ``lag_seconds`` after they were fetched."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1e6)
    late = replies.withColumn("delay_s", delay).where(F.col("delay_s") > lag_seconds)
    return late.select("reply_id", "probe_id", "child_index", "fetched_at", "landed_at", "delay_s").dropDuplicates(["reply_id"])


def uplink_signal_by_cell(replies: DataFrame) -> DataFrame:
    """Uplinks heard per parent cell: distinct uplinks and hotspots, best signal, first and last time.

    An uplink without an id is left out; a value that cannot be read is skipped.
    """
    heard = F.from_json(F.element_at(F.from_json("body", "map<string,string>"), F.lit("uplinks")), "array<string>")
    parent = C.to_hex(C.parent(C.to_long(F.col("child_index")), 9))
    answers = replies.where((F.col("status") == 200) & F.trim("body").startswith("{")).select(parent.alias("h3_index"), F.explode(heard).alias("_u"))
    fields = answers.select("h3_index", F.from_json("_u", "map<string,string>").alias("_u"))
    field = lambda name: F.element_at("_u", F.lit(name))
    number = lambda name: F.nanvl(field(name).try_cast("double"), F.lit(None).cast("double"))
    rows = fields.select(
        "h3_index", field("id").alias("id"), field("hotspot_name").alias("hotspot"), number("rssi").alias("rssi"), number("snr").alias("snr"),
        field("timestamp").try_cast("timestamp").alias("heard"),
    )
    return rows.where(F.col("h3_index").isNotNull() & F.col("id").isNotNull()).groupBy("h3_index").agg(
        F.count_distinct("id").alias("uplinks"),
        F.count_distinct("hotspot").alias("hotspots"),
        F.max("rssi").alias("best_rssi"),
        F.max("snr").alias("best_snr"),
        F.min("heard").alias("first_heard"),
        F.max("heard").alias("last_heard"),
    )


# Reference SQL over the landed replies, in the plain relational shape of the question.

LATE_REPLIES_SQL = """
SELECT DISTINCT reply_id, probe_id, child_index, fetched_at, landed_at,
       (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS delay_s
FROM uplink_replies
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > CAST(3600000000 AS BIGINT)
"""
