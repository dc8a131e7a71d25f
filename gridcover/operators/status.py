"""Tables that follow the observation log: each cell's newest status, and the region statistics made of it.

Both are kept in buckets by cell.  New observations change a few cells, so only
the buckets of these cells are read, merged and written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.operators import coverage as V
from gridcover.operators import reports as P
from gridcover.sinks.buckets import BUCKETS, bucket, live_buckets, read_buckets, write_buckets

STATUS = "h3_index string, mappers_coverage boolean, update_time timestamp"
_CELLS = "h3_index string, region string, population bigint"
_SUMS = "region string, basis string, h3_indices bigint, earliest_update_time timestamp, latest_update_time timestamp, pop_cover bigint, pop_total bigint"


def read_status(spark: SparkSession, path: str, only: Iterable[int] | None = None) -> DataFrame:
    """One row per cell: its newest observation time, and whether any observation at that time was true."""
    return read_buckets(spark, path, STATUS, only).drop("bucket")


def merge_observations(path: str, observations: DataFrame, buckets: int = BUCKETS) -> set[int]:
    """Merge observations into the status table at ``path`` and return the buckets they fall into.

    A newer observation replaces a cell's status, one of the same time can only
    turn it true, and an older one changes nothing.  A bucket is written only
    if one of its cells changes, so merging the same rows again writes nothing.
    """
    spark = observations.sparkSession
    new = V.current_observation(observations).withColumn("bucket", bucket(buckets=buckets)).persist()
    try:
        touched = {r.bucket for r in new.select("bucket").distinct().collect()}
        known = read_status(spark, path, touched).select("h3_index", V.observation_code().alias("known"))
        later = new.join(known, "h3_index", "left").where(F.col("known").isNull() | (V.observation_code() > F.col("known")))
        changed = {r.bucket for r in later.select("bucket").distinct().collect()}
        if changed:
            rows = read_status(spark, path, changed).unionByName(new.where(F.col("bucket").isin(*changed)).drop("bucket"))
            write_buckets(V.current_observation(rows).withColumn("bucket", bucket(buckets=buckets)), path, changed)
    finally:
        new.unpersist()
    return touched


def _fingerprint(df: DataFrame) -> str:
    """Text that changes with the rows of a table, whatever their order."""
    return "-".join(str(x or 0) for x in df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def store_region_cells(path: str, geopop: DataFrame, population: DataFrame, buckets: int = BUCKETS) -> tuple[str, str]:
    """Keep the people of every region cell in buckets beside ``path``; returns where, and what tells the version apart."""
    cells = geopop.select("h3_index", "region").distinct().join(population.select("h3_index", F.col("population").cast("long").alias("population")), "h3_index", "left")
    version = _fingerprint(cells)
    place = f"{path}-{version}"
    if not live_buckets(geopop.sparkSession, place):
        write_buckets(cells.withColumn("bucket", bucket(buckets=buckets)), place, range(buckets))
    return place, version


def refresh_region_sums(path: str, status_path: str, cells: tuple[str, str], explorer: DataFrame, touched: set[int]) -> DataFrame:
    """Bring the region sums at ``path`` up to date for the ``touched`` buckets and return the region statistics.

    If the hotspot snapshot or the region cells changed, every bucket is summed anew.
    """
    spark = explorer.sparkSession
    place, version = cells
    basis = f"{version} {_fingerprint(V.latest_snapshot(explorer))}"
    if any(r.basis != basis for r in read_buckets(spark, path, _SUMS).select("basis").distinct().collect()):
        touched = set(live_buckets(spark, status_path))
    if touched:
        fused = V.fuse_coverage(explorer, read_status(spark, status_path, touched))
        rows = read_buckets(spark, place, _CELLS, touched).join(fused, "h3_index")
        sums = P.region_sums(rows, "bucket", "region").withColumn("basis", F.lit(basis))
        write_buckets(sums, path, touched)
    return P.region_totals(read_buckets(spark, path, _SUMS))
