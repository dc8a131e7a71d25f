"""Uplink replies folded by a stream: each probe once, over late replies, restarts and replayed batches."""

import datetime as dt

from gridcover.operators import survey as U
from gridcover.sources.tables import SCHEMAS
from gridcover.streaming import jobs as S

HEARD, SILENT = '{"uplinks": [{"id": "u"}]}', '{"uplinks": []}'


def test_probes_are_appended_once(spark, tmp_path, capsys):
    """Replies made up for this test: probe 1 is heard twice, probe 2 is answered by all children over two batches, probe 3 never ends."""
    day = dt.datetime(2026, 12, 1)
    children = [r.child_index for r in U.child_cells(spark.createDataFrame([("8800003263fffff",)], "h3_index string")).orderBy("child_pos").collect()]
    assert len(children) == 7

    def land(*replies):
        rows = [{"reply_id": i, "probe_id": p, "child_index": children[c], "status": 200, "body": body, "fetched_at": day + dt.timedelta(hours=h), "landed_at": day} for i, p, c, body, h in replies]
        full = [tuple(r.get(f) for f in SCHEMAS["uplink_replies"].fieldNames()) for r in rows]
        spark.createDataFrame(full, SCHEMAS["uplink_replies"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))

    def fold(checkpoint="checkpoint"):
        query = S.fold_replies(spark, str(tmp_path / "landing"), str(tmp_path / "log"), str(tmp_path / checkpoint), max_files=1)
        query.awaitTermination()
        rows = S.read_observations(spark, str(tmp_path / "log")).orderBy("probe_id").collect()
        return query, [(r.probe_id, r.mappers_coverage, r.update_time, r.day) for r in rows]

    one = (1, True, day + dt.timedelta(hours=1), day.date())
    two = (2, False, day + dt.timedelta(hours=30), day.date() + dt.timedelta(days=1))
    land((1, 1, 0, HEARD, 1), *((10 + c, 2, c, SILENT, 2) for c in range(6)), (30, 3, 0, SILENT, 2))
    query, rows = fold()
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan  # no call to Python for every probe
    assert rows == [one]
    land((2, 1, 1, HEARD, 40), (10, 2, 0, SILENT, 2), (16, 2, 6, SILENT, 30), (30, 3, 0, SILENT, 2))
    assert fold()[1] == [one, two]
    assert fold()[1] == [one, two]
    assert fold("lost-checkpoint")[1] == [one, two]
