"""Each query with a statement in SQL equals that statement run by DuckDB."""

import os

import pytest

from gridcover.operators import coverage, feeds, loading, survey
from gridcover.plans import jobs

from helpers import duck, spark_rows, sql_rows

CASES = {
    "latest_observation": (jobs.latest_observation, coverage.LATEST_OBSERVATION_SQL),
    "latest_snapshot": (jobs.latest_snapshot, coverage.LATEST_SNAPSHOT_SQL),
    "fuse_coverage": (jobs.fuse_coverage, coverage.FUSE_COVERAGE_SQL),
    "covered_cells": (jobs.covered_cells, coverage.COVERED_CELLS_SQL),
    "feed_summary": (jobs.feed_summary, coverage.FEED_SUMMARY_SQL),
    "scan_hotspot_pages": (jobs.scan_hotspot_pages, feeds.SCAN_HOTSPOT_PAGES_SQL),
    "build_snapshot": (jobs.build_snapshot, feeds.BUILD_SNAPSHOT_SQL),
    "hotspot_counts": (jobs.hotspot_counts, feeds.HOTSPOT_COUNTS_SQL),
    "snapshot_churn": (jobs.snapshot_churn, feeds.SNAPSHOT_CHURN_SQL),
    "daily_survey_activity": (jobs.daily_survey_activity, feeds.DAILY_SURVEY_ACTIVITY_SQL),
    "coverage_flips": (jobs.coverage_flips, feeds.COVERAGE_FLIPS_SQL),
    "log_quality_summary": (jobs.log_quality_summary, feeds.LOG_QUALITY_SUMMARY_SQL),
    "compact_observation_log": (jobs.compact_observation_log, feeds.COMPACT_OBSERVATION_LOG_SQL),
    "partition_logs": (jobs.partition_logs, feeds.PARTITION_LOGS_SQL),
    "late_replies": (jobs.late_replies, survey.LATE_REPLIES_SQL),
    "recast_nuts_types": (jobs.recast_nuts_types, loading.RECAST_NUTS_TYPES_SQL),
    "nuts_level_areas": (jobs.nuts_level_areas, loading.NUTS_LEVEL_2_AREAS_SQL),
    "load_country_codes": (jobs.load_country_codes, loading.LOAD_COUNTRY_CODES_SQL),
    "scan_row_range": (jobs.scan_row_range, loading.ROW_RANGE_100_FROM_10_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    job, sql = CASES[name]
    got = spark_rows(job(spark, tables))
    want = sql_rows(duck(tables), sql)
    assert got == want
