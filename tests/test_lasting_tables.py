"""Tables under a lasting folder: a new session's catalog finds what an earlier one ingested."""

import pytest

from gridcover.operators.regions import AreaSet
from gridcover.plans import catalog, jobs
from gridcover.sinks import logs
from gridcover.sinks.tables import read_latest, replace_table, replaced_versions


def test_ingested_rows_last(spark, small_dir, tmp_path):
    before = {r.region: r.h3_indices for r in jobs.region_stats(spark, small_dir).collect()}
    landed = jobs.mappers_log(spark, small_dir).count()
    spark.conf.set(catalog.ROOT_SETTING, str(tmp_path))
    try:
        first = jobs.refresh_coverage(spark, small_dir).collect()
        grown = jobs.mappers_log(spark, small_dir).count()
        assert grown > landed
        catalog._CATALOGS.clear()  # as in a new session
        assert jobs.mappers_log(spark, small_dir).count() == grown
        assert jobs.region_stats(spark, small_dir).collect() == first
        assert jobs.refresh_coverage(spark, small_dir).collect() == first
        assert jobs.mappers_log(spark, small_dir).count() == grown
        assert sorted(read_latest(spark, f"{tmp_path}/reports/region_stats").collect()) == sorted(first)
    finally:
        spark.conf.unset(catalog.ROOT_SETTING)
    assert {r.region: r.h3_indices for r in jobs.region_stats(spark, small_dir).collect()} == before
    assert {r.region: r.h3_indices for r in first} != before


def test_compaction_takes_effect_for_reports_and_appends(spark, small_dir, tmp_path):
    spark.conf.set(catalog.ROOT_SETTING, str(tmp_path))
    try:
        ingested = jobs.ingest_uplink_replies(spark, small_dir)
        rows, stats = {tuple(r) for r in ingested.where("h3_index is not null").collect()}, jobs.region_stats(spark, small_dir).collect()
        began = jobs.mappers_log(spark, small_dir)
        total = began.count()
        counts = {r.table_name: r.row_count for r in jobs.maintain_tables(spark, small_dir, keep_days=0).collect()}
        assert counts["mappers_updates"] == len(rows) and began.count() == total
        assert {tuple(r) for r in jobs.mappers_log(spark, small_dir).collect()} == rows
        assert jobs.region_stats(spark, small_dir).collect() == stats
        assert jobs.ingest_uplink_replies(spark, small_dir).count() == len(rows)  # every probe is already there
        assert {r.table_name: r.row_count for r in jobs.maintain_tables(spark, small_dir).collect()} == counts
    finally:
        spark.conf.unset(catalog.ROOT_SETTING)


def test_rewrite_keeps_rows_appended_meanwhile(spark, tmp_path):
    path, table = f"{tmp_path}/log", lambda *v: spark.createDataFrame([(x,) for x in v], "x int")
    for x in (1, 1, 2):
        logs.write_part(table(x), path)
    seen = logs.live_parts(spark, path)
    logs.write_part(table(3), path)
    logs.write_part(logs.read_parts(spark, path, table().schema, seen).distinct(), path, replaces=seen)
    assert sorted(r.x for r in logs.read_parts(spark, path, table().schema, logs.live_parts(spark, path)).collect()) == [1, 2, 3]


def test_replaced_versions(spark, tmp_path):
    for n in range(3):
        newest = replace_table(spark.range(n), f"{tmp_path}/t")
    old = [r.folder for r in replaced_versions(spark, f"{tmp_path}/t", 0).collect()]
    assert len(set(old)) == 2 and not any(f in newest.inputFiles()[0] for f in old)
    assert replaced_versions(spark, f"{tmp_path}/t", 1).isEmpty()


def test_further_regions_are_configuration(spark, small_dir):
    rows = jobs.add_region(spark, small_dir, AreaSet("pair", "us_states", tuple(r.code for r in jobs.load_boundaries(spark, small_dir).where("layer = 'us_states'").orderBy("code").limit(2).collect())))
    assert rows.columns == ["region", "area_code", "area_name", "covered", "total", "percent"]
    assert all(r.region == "pair" and r.covered <= r.total for r in rows.collect())
    for wrong in (AreaSet("x", "world", ("nowhere",)), AreaSet("x", "no_layer", ("BRA",))):
        with pytest.raises(ValueError, match="has no area"):
            jobs.add_region(spark, small_dir, wrong)
