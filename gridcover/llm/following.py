"""Give each row a value of the row that follows it by id.

Rows are put in order within blocks of neighbouring ids.  The borders of the
blocks are quantiles of the ids, so blocks hold about equally many rows wherever
the ids lie.  Each block also gets the first row of the next one, so each value
is shuffled once and no task sees the whole table.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcover.llm.storage import shuffle_width, stored


def _blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """Add ``_block``, which grows with ``_id``; null ids lie in the first block."""
    ids = rows.withColumn("_place", F.col("_id").cast("double"))
    cuts = ids.approxQuantile("_place", [n / blocks for n in range(1, blocks)] or [0.5], 1 / (4 * blocks)) or [0.0]
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    placed = ids.fillna(-float("inf"), "_place")
    return Bucketizer(splits=splits, inputCol="_place", outputCol="_block").transform(placed).withColumn("_block", F.col("_block").cast("int")).drop("_place")


def with_following(rows: DataFrame, id_col: str, value_col: str, out_col: str, blocks: int | None = None) -> DataFrame:
    """(id, value, following value) of every row; the first row follows the last.

    Rows are ordered by id, a number, nulls first, and rows with one id by value, nulls
    first.  A single row follows itself, and an empty table gives an empty
    result.  ``blocks`` is the number of blocks, by default four for each
    partition of a shuffle.
    """
    quoted = lambda name: F.col(f"`{name}`")
    spark = rows.sparkSession
    rows = _blocks(rows.select(quoted(id_col).alias("_id"), quoted(value_col).alias("_value")), blocks or 4 * shuffle_width(spark))
    # One short row for each block tells which one comes before it.
    firsts = rows.groupBy("_block").agg(F.min(F.struct(F.col("_id").isNotNull().alias("known"), "_id")).alias("first"))
    order = Window.orderBy("_block")
    before = F.coalesce(F.lag("_block").over(order), F.max("_block").over(Window.partitionBy()))
    borders = stored(firsts.select("_block", F.col("first._id").alias("_first"), before.alias("_before")), "block-borders")
    # A filter on ids reaches the scan, so that costly values are computed for the first rows alone.
    ids = [r._first for r in borders.select("_first").collect()]
    starts = rows.where(F.col("_id").isin([i for i in ids if i is not None]) | (F.col("_id").isNull() if None in ids else F.lit(False)))
    starts = starts.join(F.broadcast(borders), "_block").where(F.col("_id").eqNullSafe(F.col("_first")))
    # Nulls come first in a structure too, so the least one is the first row.
    heads = starts.groupBy("_before").agg(F.min(F.struct("_id", "_value")).alias("head"))
    both = rows.select("_block", F.lit(0).alias("_after"), "_id", "_value").union(heads.select("_before", F.lit(1), "head._id", "head._value"))
    following = Window.partitionBy("_block").orderBy("_after", "_id", "_value")
    both = both.withColumn("_next", F.lead("_value").over(following)).where("_after = 0")
    return both.select(F.col("_id").alias(id_col), F.col("_value").alias(value_col), F.col("_next").alias(out_col))
