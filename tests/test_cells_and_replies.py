"""Cell ids, child expansion, reply classification and folding."""

import datetime as dt
from gridcover.operators import feeds as H
from gridcover.operators import survey as U

T0 = dt.datetime(2026, 12, 28, 10, 0, 0)


def test_children_of_a_cell(spark):
    df = spark.createDataFrame([("8828308281fffff",), ("8828308281fffff",), ("not-a-cell",), (None,)], "h3_index string")
    got = [r.child_index for r in U.child_cells(df).orderBy("child_pos").collect()]
    assert got == [
        "89283082803ffff", "89283082807ffff", "8928308280bffff", "8928308280fffff",
        "89283082813ffff", "89283082817ffff", "8928308281bffff",
    ]


def _replies(spark, rows):
    return spark.createDataFrame(
        [(i, probe, child, status, body, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i + 1)) for i, (probe, child, status, body) in enumerate(rows)],
        "reply_id bigint, probe_id bigint, child_index string, status int, body string, fetched_at timestamp, landed_at timestamp",
    )


CHILDREN = ["89283082803ffff", "89283082807ffff", "8928308280bffff", "8928308280fffff", "89283082813ffff", "89283082817ffff", "8928308281bffff"]


def test_classify_and_fold(spark):
    rows = [(1, CHILDREN[0], 200, '{"uplinks":[{"id":1}]}')]  # covered at once
    rows += [(2, c, 200 if i % 2 else 500, '{"uplinks":[]}' if i % 2 else "error") for i, c in enumerate(CHILDREN)]  # all answered
    rows += [(3, c, 200, '{"uplinks":[]}') for c in CHILDREN[:6]] + [(3, CHILDREN[6], 429, "slow down")]  # undecided
    rows += [(4, CHILDREN[0], 200, "{not json")]
    classified = U.classify_uplink_replies(_replies(spark, rows))
    outcomes = {(r.probe_id, r.outcome) for r in classified.collect()}
    assert (4, "retry") in outcomes and (1, "covered") in outcomes
    assert {r.parent_index for r in classified.collect()} == {"8828308281fffff"}
    folded = {r.probe_id: r.mappers_coverage for r in U.fold_child_coverage(classified).collect()}
    assert folded == {1: True, 2: False}


def test_hotspot_counts_example(spark):
    entry = "struct<address:string,name:string,owner:string,location_hex:string,online:string,timestamp_added:string>"
    data = [("a1", None, None, "a", "online", None), ("a2", None, None, "a", "offline", None), ("a3", None, None, None, "online", None),
            ("a4", None, None, "", "online", None), ("a5", None, None, "b", "offline", None)]
    pages = spark.createDataFrame(
        [(1, T0, 0, T0, None, data), (1, T0, 0, T0, None, data)],
        f"page_id bigint, crawl_started timestamp, page_no int, fetched_at timestamp, cursor string, data array<{entry}>",
    )
    r = H.hotspot_counts(pages).collect()[0]
    assert (r.pages, r.hotspots, r.unlocated, r.cells) == (1, 5, 2, 2)
    snap = sorted(x.h3_index for x in H.build_snapshot(pages).collect())
    assert snap == ["a", "b"]
    assert [x.h3_index for x in H.offline_hotspot_cells(pages).collect()] == ["b"]
