"""Tables kept in buckets by a key, of which a write replaces only the buckets it touches.

Every write puts its buckets into a folder of its own and then notes, in one
row beside the table, which folder now holds each bucket.  Readers open the
folders that the newest row names, so a table is never seen half written, and a
failed write changes nothing.  Replaced folders stay for readers that began
with them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Buckets of a table.  The number must stay the same for as long as the table lives.
BUCKETS = 32

_LIVE = "version string, folders map<int,string>"


def bucket(key: str = "h3_index", buckets: int = BUCKETS) -> Column:
    """The bucket of a row."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def live_buckets(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder that holds each bucket now; empty before the first write."""
    try:
        newest = spark.read.schema(_LIVE).parquet(f"{path}-live").orderBy(F.desc("version")).first()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return newest.folders if newest else {}


def read_buckets(spark: SparkSession, path: str, schema: str, only: Iterable[int] | None = None) -> DataFrame:
    """The rows of a table, or of some of its buckets, with the column ``bucket``; a table not yet written is empty."""
    live = live_buckets(spark, path)
    chosen = sorted(live if only is None else set(live) & set(only))
    full = T.StructType([*T.StructType.fromDDL(schema), T.StructField("bucket", T.IntegerType())])
    if not chosen:
        return spark.createDataFrame([], full)
    folders = [f"{path}/version={live[b]}/bucket={b}" for b in chosen]
    return spark.read.schema(full).option("basePath", path).parquet(*folders).select(*full.fieldNames())


def write_buckets(rows: DataFrame, path: str, touched: Iterable[int]) -> None:
    """Replace the ``touched`` buckets by ``rows``, which has the column ``bucket`` and no row of another one.

    One writer at a time may change a table.
    """
    spark, version = rows.sparkSession, f"v{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
    target = f"{path}/version={version}"
    rows.repartition("bucket").write.partitionBy("bucket").parquet(target)
    written = spark.read.schema(rows.schema).parquet(target).select("bucket").distinct().collect()
    folders = {b: v for b, v in live_buckets(spark, path).items() if b not in set(touched)} | {r.bucket: version for r in written}
    spark.createDataFrame([(version, folders)], _LIVE).coalesce(1).write.mode("append").parquet(f"{path}-live")
