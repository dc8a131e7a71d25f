"""Reports over a small hand-made fact table with known answers.

Cells h01..h07 lie in two regions; h09 lies in none.  The expected totals
are worked out by hand from the rules: latest snapshot hour for hotspots,
newest observation per cell for uplinks, surveyed population only.
"""

import datetime as dt

import pytest

from gridcover.operators import coverage as V
from gridcover.operators import reports as P
from gridcover.operators import survey as U


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def tables(spark):
    geopop = spark.createDataFrame(
        [
            ("usa", 1, "h01", "AA", "001", 100),
            ("usa", 2, "h02", "AA", "001", 200),
            ("usa", 3, "h03", "AA", "003", 300),
            ("usa", 4, "h04", "BB", "001", 400),
            ("usa", 5, "h05", "BB", "005", 500),
            ("canada", 6, "h06", "10", "1001", 1),
            ("canada", 7, "h07", "10", "1001", 15),
        ],
        "region string, fid bigint, h3_index string, adm1_code string, adm2_code string, population bigint",
    )
    population = geopop.select("fid", "h3_index", "population")
    explorer = spark.createDataFrame(
        [("h01", True, ts("2022-03-08 10:05:00")), ("h02", True, ts("2022-03-01 10:15:00")),
         ("h05", True, ts("2022-03-08 10:05:00")), ("h09", True, ts("2022-03-08 10:05:00"))],
        "h3_index string, explorer_coverage boolean, update_time timestamp",
    )
    mappers = spark.createDataFrame(
        [("h01", False, ts("2022-03-09 00:00:00")), ("h02", False, ts("2022-03-02 00:00:00")),
         ("h03", True, ts("2022-03-01 00:00:00")), ("h03", False, ts("2022-03-07 00:00:00")),
         ("h04", True, ts("2022-03-03 00:00:00")), ("h06", True, ts("2022-03-04 00:00:00")),
         ("h07", False, ts("2022-03-05 00:00:00")), (None, True, ts("2022-03-05 00:00:00"))],
        "h3_index string, mappers_coverage boolean, update_time timestamp",
    )
    dims = spark.createDataFrame(
        [("usa", 11, "001", "One", "AA", "Alpha"), ("usa", 13, "003", "Three", "AA", "Alpha"),
         ("usa", 14, "001", "One bis", "BB", "Beta"), ("canada", 16, "1001", "Div", "10", "Prov")],
        "region string, feature_id bigint, adm2_code string, adm2_name string, adm1_code string, adm1_name string",
    )
    return geopop, population, explorer, mappers, dims


def test_covered_cells(tables):
    _, _, explorer, mappers, _ = tables
    got = sorted(r.h3_index for r in V.covered_cells(explorer, mappers).collect())
    assert got == ["h01", "h04", "h05", "h06", "h09"]


def test_fused_status(tables):
    _, _, explorer, mappers, _ = tables
    got = {r.h3_index: (r.explorer_coverage, r.mappers_coverage, r.update_time) for r in V.fuse_coverage(explorer, mappers).collect()}
    assert got == {
        "h01": (True, False, ts("2022-03-08 10:05:00")),
        "h02": (False, False, ts("2022-03-02 00:00:00")),
        "h03": (False, False, ts("2022-03-07 00:00:00")),
        "h04": (False, True, ts("2022-03-03 00:00:00")),
        "h06": (False, True, ts("2022-03-04 00:00:00")),
        "h07": (False, False, ts("2022-03-05 00:00:00")),
    }


def test_region_stats(tables):
    geopop, population, explorer, mappers, _ = tables
    recent = V.most_recent(V.fuse_coverage(explorer, mappers), geopop)
    got = [(r.region, r.h3_indices, r.pop_total, r.pop_cover, r.percent) for r in P.region_stats(recent, population).collect()]
    assert got == [("canada", 2, 16, 1, 6.3), ("usa", 4, 1000, 500, 50.0), ("total", 6, 1016, 501, 49.3)]


def test_area_reports(tables):
    geopop, _, explorer, mappers, dims = tables
    cov = V.geopop_coverage(geopop, V.most_recent(V.fuse_coverage(explorer, mappers), geopop))
    adm1 = {r.adm1_code: (r.covered, r.total, r.percent, r.adm1_name) for r in P.coverage_by_adm1(cov, dims).collect()}
    assert adm1 == {"AA": (100, 600, 16.7, "Alpha"), "BB": (400, 400, 100.0, "Beta"), "10": (1, 16, 6.3, "Prov")}
    adm2 = {r.adm2_code: (r.adm1_code, r.covered, r.total, r.percent, r.adm2_name) for r in P.coverage_by_adm2(cov, dims).collect()}
    assert adm2 == {"001": ("AA", 500, 700, 71.4, "One"), "003": ("AA", 0, 300, 0.0, "Three"), "1001": ("10", 1, 16, 6.3, "Div")}
    whole = {r.country: (r.covered, r.total, r.percent) for r in P.coverage_whole_region(cov).collect()}
    assert whole == {"USA": (500, 1000, 50.0), "Canada": (1, 16, 6.3), "Australia": (None, None, None)}


def test_reports_built_on_area_reports(spark, tables):
    geopop, _, explorer, mappers, dims = tables
    cov = V.geopop_coverage(geopop, V.most_recent(V.fuse_coverage(explorer, mappers), geopop))
    by1 = P.coverage_by_adm1(cov, dims)
    assert [tuple(r) for r in P.combine_adm1_reports(by1).collect()] == [("BB", "Beta", 100.0), ("AA", "Alpha", 16.7), ("10", "Prov", 6.3)]
    france = spark.createDataFrame([("europe", "FR", 5, 10, 50.0, "France")], by1.schema)
    countries = P.coverage_by_country(by1.union(france), P.coverage_whole_region(cov)).collect()
    assert [tuple(r) for r in countries] == [("France", 5, 10, 50.0), ("USA", 500, 1000, 50.0), ("Canada", 1, 16, 6.3), ("Australia", None, None, None)]
    top = P.top_uncovered_areas(P.coverage_by_adm2(cov, dims), 1).collect()
    assert sorted(map(tuple, top)) == [("canada", 1, "1001", "Div", 15, 16), ("usa", 1, "003", "Three", 300, 300)]


def test_survey_statistics(tables):
    geopop, _, _, mappers, _ = tables
    stats = sorted(map(tuple, U.worklist_stats(geopop, mappers, "2022-03-06 00:00:00", 3).collect()))
    assert stats == [("canada", 0, 2, 0, 0, None, None), ("usa", 3, 2, 1, 2, ts("2022-03-02 00:00:00"), ts("2022-03-03 00:00:00"))]
    ages = sorted(map(tuple, U.survey_age_histogram(geopop, mappers, "2022-03-06 00:00:00").collect()))
    assert ages == [("canada", 1, 1, 15), ("canada", 2, 1, 1), ("usa", 3, 1, 400), ("usa", 4, 1, 200)]


def test_survey_progress(spark):
    batches = spark.createDataFrame([("r", "c1", 1), ("r", "c2", 1), ("r", "c3", 2)], "region string, h3_index string, batch_no int")
    folded = spark.createDataFrame(
        [("c1", ts("2022-03-01 00:00:10")), ("c2", ts("2022-02-28 00:00:00")), ("c3", ts("2022-03-01 00:00:20"))], "h3_index string, update_time timestamp"
    )
    got = sorted(map(tuple, U.survey_progress(batches, folded, "2022-03-01 00:00:00").collect()))
    assert got == [("r", 1, 2, 1, 1, 33.3, 10.0, 0.1), ("r", 2, 1, 1, 2, 66.7, 20.0, 0.1)]


def test_worklist_and_expiry(tables):
    geopop, _, _, mappers, _ = tables
    assert [r.h3_index for r in U.unsurveyed_cells(geopop, mappers).collect()] == ["h05"]
    expired = sorted(r.h3_index for r in U.expired_cells(geopop, mappers, "2022-03-06 00:00:00", 3).collect())
    assert expired == ["h02", "h04"]
    work = U.survey_worklist(geopop, mappers, "2022-03-06 00:00:00", 3)
    assert sorted((r.h3_index, r.action) for r in work.collect()) == [("h02", "refresh"), ("h04", "refresh"), ("h05", "add")]
    everything = U.survey_worklist(geopop, mappers, "2022-03-06 00:00:00", 0)
    assert everything.count() == 7


def test_batches_are_near_equal(spark):
    rows = [("r", f"c{i:02d}", "add", None) for i in range(10)]
    work = spark.createDataFrame(rows, "region string, h3_index string, action string, last_update timestamp")
    out = U.batch_worklist(work, 4).collect()
    sizes = {}
    for r in out:
        sizes[r.batch_no] = sizes.get(r.batch_no, 0) + 1
    assert sizes == {1: 4, 2: 3, 3: 3}
    assert sorted(r.position for r in out) == list(range(1, 11))
    assert [r.h3_index for r in sorted(out, key=lambda r: r.position)] == [f"c{i:02d}" for i in range(10)]


def test_positions_span_many_partitions(spark):
    from gridcover.operators.ordering import with_position

    df = spark.range(5000).selectExpr("CAST(id % 3 AS STRING) AS g", "id").repartition(16)
    out = with_position(df, ["id"], ["g"]).collect()
    for g in "012":
        ids = sorted((r.position, r.id) for r in out if r.g == g)
        assert [p for p, _ in ids] == list(range(1, len(ids) + 1))
        assert [i for _, i in ids] == sorted(i for _, i in ids)
