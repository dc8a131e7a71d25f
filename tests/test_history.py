"""The daily trend equals region statistics as of the end of each day."""

import datetime as dt

from pyspark.sql import functions as F

from gridcover.operators import history as Y
from gridcover.plans.catalog import Catalog
from gridcover.sources.tables import read_table


def test_trend_matches_point_in_time_stats(spark, small_dir, capsys):
    cat = Catalog(spark, small_dir)
    ex, mp = read_table(spark, small_dir, "explorer_updates"), read_table(spark, small_dir, "mappers_updates")
    trend = Y.coverage_trend_daily(ex, mp, cat.geopop(), cat.population())
    trend.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    trend = trend.cache()
    days = sorted({r.day for r in trend.select("day").distinct().collect()})
    for day in [days[0], days[len(days) // 2], days[-1]]:
        end = dt.datetime.combine(day, dt.time(23, 59, 59, 999999)).strftime("%Y-%m-%d %H:%M:%S.%f")
        want = {r.region: (r.h3_indices, r.pop_total, r.pop_cover, r.percent) for r in Y.coverage_as_of(ex, mp, cat.geopop(), cat.population(), end).collect()}
        got = {r.region: (r.h3_indices, r.pop_total, r.pop_cover, r.percent) for r in trend.where(F.col("day") == day).collect()}
        assert got == want
