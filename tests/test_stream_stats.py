"""Region statistics kept by a stream see a hotspot snapshot that lands between two batches."""

import datetime as dt

from gridcover.sources.tables import SCHEMAS
from gridcover.streaming import jobs as S


def test_new_snapshot_between_batches(spark, tmp_path):
    landing, hot, status, stats, progress = (str(tmp_path / n) for n in ("landing", "hot", "status", "stats", "progress"))
    geopop = spark.createDataFrame([("r", "a"), ("r", "b")], "region string, h3_index string")
    population = spark.createDataFrame([("a", 1), ("b", 3)], "h3_index string, population bigint")

    def land(table, folder, cell, flag, day):
        spark.createDataFrame([(cell, flag, dt.datetime(2026, 1, day))], SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)

    def published():
        S.refresh_region_stats(spark, landing, lambda: spark.read.parquet(hot), geopop, population, status, stats, progress).awaitTermination()
        return {r.region: (r.h3_indices, r.pop_total, r.pop_cover) for r in S.read_published(spark, stats).collect()}

    land("explorer_updates", hot, "x", True, 1)
    land("mappers_updates", landing, "a", False, 1)
    assert published() == {"r": (1, 1, 0), "total": (1, 1, 0)}
    land("explorer_updates", hot, "a", True, 2)
    land("mappers_updates", landing, "b", True, 2)
    assert published() == {"r": (2, 4, 4), "total": (2, 4, 4)}
