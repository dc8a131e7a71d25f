"""Status and region sums kept in buckets: a write touches few of them, and the result equals a full computation."""

import datetime as dt
import random

from gridcover.operators import coverage as V
from gridcover.operators import reports as P
from gridcover.operators.status import merge_observations, read_status, refresh_region_sums, store_region_cells
from gridcover.sinks.buckets import live_buckets
from gridcover.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 1, 1)


def log(spark, rows, table="mappers_updates"):
    return spark.createDataFrame([(c, f, DAY + dt.timedelta(hours=h)) for c, f, h in rows], SCHEMAS[table])


def status(spark, path):
    return {r.h3_index: (r.mappers_coverage, (r.update_time - DAY).total_seconds() / 3600) for r in read_status(spark, path).collect()}


def test_one_cell_rewrites_one_bucket(spark, tmp_path):
    path = str(tmp_path / "status")
    merge_observations(path, log(spark, [(f"c{i}", False, 5) for i in range(40)] + [(None, True, 9)]))
    first = live_buckets(spark, path)
    assert len(first) > 10 and status(spark, path) == {f"c{i}": (False, 5.0) for i in range(40)}
    for rows, want in [([("c1", True, 4)], (False, 5.0)), ([("c1", False, 5)], (False, 5.0)), ([("c1", True, 5), ("c1", False, 5)], (True, 5.0)), ([("c1", False, 6)], (False, 6.0))]:
        before = live_buckets(spark, path)
        touched = merge_observations(path, log(spark, rows))
        after = live_buckets(spark, path)
        assert status(spark, path)["c1"] == want and len(touched) == 1
        assert {b for b in after if after[b] != before[b]} == (touched if rows[0][2] == 6 or len(rows) == 2 else set())
        merge_observations(path, log(spark, rows))
        assert live_buckets(spark, path) == after  # a repeated merge writes nothing
    assert merge_observations(path, log(spark, [])) == set() and len(status(spark, path)) == 40


def test_region_sums_equal_full_statistics_after_every_batch(spark, tmp_path):
    draw = random.Random(3)
    cells = [f"c{i}" for i in range(60)]
    geopop = spark.createDataFrame([(r, c) for r in "xy" for c in cells if draw.random() < 0.6], "region string, h3_index string")
    population = spark.createDataFrame([(c, draw.randrange(9)) for c in [*cells[5:], "c7"]], "h3_index string, population bigint")
    paths = [str(tmp_path / name) for name in ("sums", "status", "cells")]
    stored = store_region_cells(paths[2], geopop, population)
    hot = log(spark, [("c3", True, 1), ("c9", True, 1)], "explorer_updates")
    seen = []
    for batch in range(5):
        rows = [(draw.choice([*cells, None]), draw.random() < 0.4, draw.randrange(30)) for _ in range((25, 3, 0, 1, 8)[batch])]
        seen += rows
        if batch == 3:
            hot = hot.union(log(spark, [("c4", True, 40)], "explorer_updates"))
        got = refresh_region_sums(paths[0], paths[1], stored, hot, merge_observations(paths[1], log(spark, rows)))
        want = P.region_stats(V.most_recent(V.fuse_coverage(hot, log(spark, seen)), geopop), population)
        assert got.collect() == want.collect() and got.columns == want.columns
