"""Structured Streaming jobs over the landing folders of the feeds.

Every job reads a folder of landed Parquet files as a stream with a declared
schema, keeps its progress in a checkpoint folder (so a restart resumes where
it stopped and never writes a row twice) and writes to Parquet folders.
Pass ``available_now=True`` to process what has landed and stop, or a
processing-time interval to run continuously.

* :func:`fold_replies` folds child-cell replies into one observation per
  probe, from running sums of its replies.
* :func:`track_current_status` keeps the newest status of every cell.
* :func:`append_hotspot_snapshots` appends each crawl run's distinct cells.
* :func:`refresh_region_stats` republishes region statistics per batch.

Old observations stay valid, so there is no watermark.  The newest status of
the cells lies in a table, not in Spark's state; the folds of replies and of
hotspot pages keep one small state row per probe and per (run, cell), on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcover.operators import feeds as H
from gridcover.operators import survey as U
from gridcover.operators.status import merge_observations, read_status, refresh_region_sums, store_region_cells
from gridcover.sinks.tables import append_table, day_bucket, hour_bucket, read_latest, replace_table
from gridcover.sources.tables import SCHEMAS

OBSERVATIONS = "probe_id bigint, h3_index string, mappers_coverage boolean, update_time timestamp, day date"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "15 minutes")


def landed_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A folder of landed Parquet files of one table, read as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def read_observations(spark: SparkSession, log_out: str) -> DataFrame:
    """The log kept by :func:`fold_replies`, which is empty before the first probe is decided."""
    try:
        return spark.read.schema(OBSERVATIONS).parquet(log_out)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], OBSERVATIONS)


def _append_decided(decided: DataFrame, log_out: str) -> None:
    """Append the probes that the log doesn't hold yet.

    Decided probes come again with later replies, or when a batch is replayed
    after a stop.  Their observation is no older than their first reply, so
    only the days since then are looked up.
    """
    decided = decided.withColumn("day", day_bucket()).persist()
    try:
        first, last = decided.agg(F.min(F.to_date("first_reply")), F.max("day")).first()
        held = read_observations(decided.sparkSession, log_out).where(F.col("day").between(F.lit(first), F.lit(last)) | F.col("day").isNull())
        held = held.select(F.col("probe_id").alias("_probe"), F.col("h3_index").alias("_cell"))
        new = decided.join(held, F.col("probe_id").eqNullSafe(F.col("_probe")) & (F.col("h3_index") == F.col("_cell")), "left_anti")
        append_table(new.drop("first_reply"), log_out, partition_by=["day"], sort_by=["h3_index"])
    finally:
        decided.unpersist()


def fold_replies(
    spark: SparkSession,
    landing: str,
    log_out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append one observation per probe to ``log_out``, partitioned by day, as soon as its replies decide it.

    Spark's state holds a few numbers for each probe.  One stream at a time may append to a log.
    """
    replies = U.classify_reply_rows(landed_stream(spark, landing, "uplink_replies", max_files))
    writer = U.running_child_coverage(replies).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(lambda batch, _: _append_decided(batch, log_out)), available_now, interval).start()


def read_current_status(spark: SparkSession, status_dir: str) -> DataFrame:
    """The status table kept by :func:`track_current_status`."""
    return read_status(spark, status_dir)


def track_current_status(
    spark: SparkSession,
    landing: str,
    status_dir: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep the newest status of every cell (ties OR-ed) in a table keyed by cell.

    The table is the only state.  A batch replayed after a restart merges the
    same rows again, which changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_observations(status_dir, batch)

    updates = landed_stream(spark, landing, "mappers_updates", max_files)
    writer = updates.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now, interval).start()


def append_hotspot_snapshots(
    spark: SparkSession,
    landing: str,
    log_out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each run's distinct located cells once, whatever the page arrival order."""
    pages = landed_stream(spark, landing, "hotspot_pages", max_files)
    entries = pages.select("crawl_started", F.explode("data").alias("e")).select("crawl_started", F.col("e.location_hex").alias("h3_index"))
    cells = entries.where(H.located("h3_index")).dropDuplicates(["crawl_started", "h3_index"])
    rows = cells.select("h3_index", F.lit(True).alias("explorer_coverage"), F.col("crawl_started").alias("update_time"))
    rows = rows.withColumn("hour", hour_bucket())
    writer = rows.writeStream.format("parquet").option("path", log_out).option("checkpointLocation", checkpoint).partitionBy("hour")
    return _trigger(writer.outputMode("append"), available_now, interval).start()


def refresh_region_stats(
    spark: SparkSession,
    landing: str,
    explorer: Callable[[], DataFrame],
    geopop: DataFrame,
    population: DataFrame,
    status_dir: str,
    stats_dir: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """After each batch of observations, republish region_stats over everything seen so far.

    ``explorer`` opens the hotspot log; each batch calls it, so new snapshots
    count at once.  Sums are kept for each bucket of cells beside the
    statistics; a batch renews those of its own cells.
    """
    cells = store_region_cells(f"{stats_dir}-cells", geopop, population)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The sums follow all cells of the batch, so a replay after a stop between the two steps mends them.
        touched = merge_observations(status_dir, batch)
        replace_table(refresh_region_sums(f"{stats_dir}-sums", status_dir, cells, explorer(), touched), stats_dir)

    updates = landed_stream(spark, landing, "mappers_updates", max_files)
    writer = updates.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of a table republished per batch."""
    return read_latest(spark, folder)
