"""Table writers: replace, append, and time-partitioned logs.

Tables are Parquet folders.  Replacing writes the new version into a fresh
``version=<stamp>`` folder of the table and then notes it in the list of complete
versions beside the table.  Old versions stay, so a failed job leaves the
previous one readable, and readers open only the newest complete version
(:func:`read_latest`); appends add files.
Sorting within partitions keeps Parquet min/max statistics tight, so readers
that filter on the sort columns skip most row groups.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gridcover.session import work_dir


def prepare(df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str], range_by: Sequence[str] | None) -> DataFrame:
    """Deal and sort rows as their files are to hold them."""
    keys = list(range_by or [*partition_by, *sort_by])
    if keys:
        # Range partitioning splits a hot partition value over many tasks,
        # unlike hash partitioning on it, which would send it to one task.
        df = df.repartitionByRange(*keys)
    if partition_by or sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    return df


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    range_by: Sequence[str] | None = None,
    description: str | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return that version."""
    out = prepare(df, partition_by, sort_by, range_by)
    # Sortable and increasing: nanoseconds since the epoch, then a random tie-break.
    version = f"v{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
    target = f"{path}/version={version}"
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if description:
        writer = writer.option("comment", description)
    writer.parquet(target)
    spark = df.sparkSession
    spark.range(1).select(F.lit(version).alias("version"), F.lit(out.schema.json()).alias("schema")).write.mode("append").parquet(f"{path}-versions")
    return spark.read.schema(out.schema).parquet(target)


def work_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh work folder and return the table read from there.

    Unlike after a checkpoint, Spark then plans with the table's real size.  A checkpoint keeps the estimate
    of its plan, and joins multiply these: in a loop that joins its own results the number itself outgrows memory.
    """
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by :func:`replace_table`, which may be empty."""
    version, schema = spark.read.schema("version string, schema string").parquet(f"{path}-versions").orderBy(F.desc("version")).first()
    return spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(f"{path}/version={version}")


def replaced_versions(spark: SparkSession, path: str, keep_days: float) -> DataFrame:
    """(folder, replaced_at) of the versions of a table that were replaced more than ``keep_days`` ago."""
    versions = spark.read.schema("version string").parquet(f"{path}-versions")
    stamp = F.timestamp_micros((F.substr("version", F.lit(2), F.lit(20)).cast("long") / 1000).cast("long"))
    one_table = Window.partitionBy(F.lit(path)).orderBy("version")  # one small row per version
    timed = versions.select(F.concat(F.lit(f"{path}/version="), "version").alias("folder"), F.lead(stamp).over(one_table).alias("replaced_at"))
    return timed.where(F.col("replaced_at") < F.current_timestamp() - F.make_dt_interval(secs=F.lit(keep_days * 86400)))


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Append the rows of ``df`` to the table at ``path`` (created when absent)."""
    out = prepare(df, partition_by, sort_by, None)
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def hour_bucket(ts: str = "update_time"):
    """Start of the UTC hour of a timestamp column, the hotspot log's partition key."""
    return F.date_trunc("hour", F.col(ts))


def day_bucket(ts: str = "update_time"):
    """UTC day of a timestamp column, the uplink log's partition key."""
    return F.to_date(F.col(ts))
