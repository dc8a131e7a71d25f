"""Distributed dense positions within groups, without a one-task window.

A window ``row_number() over (partition by g order by k)`` sends each group
to one task, so one large group serialises the job.  Here the rows are range
partitioned on (group, order keys) instead, so a large group spreads over
many tasks; each task numbers its rows, and a small table of per-task counts
(at most tasks x groups rows) turns those local numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridcover.session import work_dir


def with_position(df: DataFrame, order: Sequence[Column | str], partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``position``: the 1-based rank of each row in ``order`` within its group.

    The order keys must make the order total (ties broken), as positions of
    tied rows are otherwise arbitrary.
    """
    keys = [*partition_cols, *order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Partition numbers hold for one evaluation only, so the counts and the rows are both read from one stored result.
    folder = work_dir(df.sparkSession, "positions")
    tagged.write.parquet(folder)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(folder)
    grp = list(partition_cols)
    counts = tagged.groupBy(*grp, "_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*grp).orderBy("_pid") if grp else Window.orderBy("_pid")
    offsets = counts.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    out = tagged.join(F.broadcast(offsets), [*grp, "_pid"])
    return out.withColumn("position", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")).drop(
        "_pid", "_mid", "_first", "_offset"
    )
