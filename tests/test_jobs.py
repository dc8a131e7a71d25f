"""Job entry points over the smallest tables: parameters, failures and written outputs."""

import pytest

from gridcover.plans import jobs


def test_plan_survey_rejects_unknown_regions(spark, small_dir):
    with pytest.raises(ValueError, match="unknown region"):
        jobs.plan_survey(spark, small_dir, regions=["usa", "atlantis"])


def test_plan_survey_analyze_reports_without_probes(spark, small_dir):
    stats = jobs.plan_survey(spark, small_dir, regions="usa,canada", analyze=True)
    assert sorted(r.region for r in stats.collect()) == ["canada", "usa"]
    assert set(stats.columns) >= {"n_total", "n_retain", "n_add", "n_refresh"}


def test_plan_survey_probes_match_worklist(spark, small_dir):
    probes = jobs.plan_survey(spark, small_dir, regions="europe")
    work = jobs.batch_worklist(spark, small_dir)
    due = {r.h3_index for r in work.where("region = 'europe'").collect()}
    assert {r.h3_index for r in probes.collect()} <= due
    per_cell = probes.groupBy("h3_index").count().collect()
    assert all(r["count"] in (6, 7) for r in per_cell)


def test_publish_lists_seventeen_reports(spark, small_dir):
    out = {r.report: r.row_count for r in jobs.publish_coverage_reports(spark, small_dir).collect()}
    assert len(out) == 17
    assert "div2_australia_by_local_government_area_geo" in out and "div2_usa_by_county" in out
    assert out["region_stats"] == jobs.region_stats(spark, small_dir).count()


def test_ingest_is_idempotent(spark, small_dir):
    first = jobs.ingest_uplink_replies(spark, small_dir).count()
    again = jobs.ingest_uplink_replies(spark, small_dir).count()
    assert first == again >= jobs.mappers_log(spark, small_dir).count()
    snap1 = jobs.ingest_hotspot_snapshot(spark, small_dir).count()
    assert jobs.ingest_hotspot_snapshot(spark, small_dir).count() == snap1
