"""Reading logs by any kind of path, replacing tables, and positions over many partitions."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gridcover.operators.ordering import with_position
from gridcover.sinks.tables import read_latest, replace_table
from gridcover.sources.tables import read_table


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_log_is_found_by_its_own_file_system(spark, small_dir, tmp_path, scheme):
    assert read_table(spark, scheme + small_dir, "mappers_updates").count() > 0
    assert read_table(spark, scheme + str(tmp_path), "mappers_updates").count() == 0
    with pytest.raises(AnalysisException):
        read_table(spark, scheme + str(tmp_path), "area_shapes")


def test_replacing_with_nothing_reads_empty_and_unfinished_versions_are_ignored(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.range(3), path)
    assert read_latest(spark, path).count() == 3
    spark.range(9).write.parquet(f"{path}/version=v9")  # never noted as complete
    assert read_latest(spark, path).count() == 3
    replace_table(spark.range(0), path)
    assert read_latest(spark, path).columns == ["id"] and read_latest(spark, path).count() == 0


def test_positions_are_dense_over_many_partitions(spark):
    n = 1_000_000
    rows = spark.range(n, numPartitions=16).select(F.xxhash64("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    out = with_position(rows, ["key"])
    low, high, count, different = out.agg(F.min("position"), F.max("position"), F.count("*"), F.count_distinct("position")).first()
    assert (low, high, count, different) == (1, n, n, n)
    sizes = out.groupBy(F.ceil(F.col("position") / 1000).alias("batch")).count()
    assert sizes.where("count <> 1000").count() == 0 and sizes.count() == 1000
