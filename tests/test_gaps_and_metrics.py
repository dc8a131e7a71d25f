"""Coverage gaps against brute force, coverage of other metrics, and boundary versions, on small tables."""

import math
import random

import pytest

from gridcover.operators import gaps as G
from gridcover.operators import reports as P

PLACES = "region string, h3_index string, lon double, lat double"


def _km(a, b):
    (lon1, lat1), (lon2, lat2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def _brute_groups(cells, link):
    root = {c[:2]: c[1] for c in cells}
    changed = True
    while changed:
        changed = False
        for a in cells:
            for b in cells:
                if a[0] == b[0] and root[a[:2]] > root[b[:2]] and _km(a[2:], b[2:]) <= link:
                    root[a[:2]] = root[b[:2]]
                    changed = True
    return root


@pytest.mark.parametrize("link", [0.0, 5.0])
def test_gap_groups_equal_brute_force(spark, link):
    rng = random.Random(4)
    spread = [("r", f"c{i:03d}", 179.9 + rng.random() / 3, 60 + rng.random() / 3) for i in range(90)]
    cells = [(r, i, lon - 360 if lon > 180 else lon, lat) for r, i, lon, lat in spread]
    cells += [("s", i, lon, lat) for _, i, lon, lat in cells[:20]] + [("r", "same", *cells[0][2:])]
    ids = rng.sample(range(100, 160), 40)
    cells += [("chain", f"d{n}", 0.04 * k, 0.0) for k, n in enumerate(ids)]
    got = {(r.region, r.h3_index): r.gap_id for r in G.gap_groups(spark.createDataFrame(cells, PLACES), link).collect()}
    assert got == _brute_groups(cells, link)
    if link:
        assert {g for (region, _), g in got.items() if region == "chain"} == {f"d{min(ids)}"}


def test_merging_keeps_planned_sizes_real(spark, capsys):
    """Rounds that join their own results must not multiply the size that Spark expects of them."""
    ids = random.Random(7).sample(range(1000), 300)
    groups = G.merge_linked(spark.createDataFrame(list(zip(ids, ids[1:])), "a int, b int"))
    assert {tuple(r) for r in groups.collect()} == {(i, min(ids)) for i in ids}
    capsys.readouterr()
    groups.explain("cost")
    planned = capsys.readouterr().out
    assert "sizeInBytes=" in planned and "E+" not in planned


def test_coverage_gaps(spark):
    ids = lambda *names: spark.createDataFrame([(n,) for n in names], "h3_index string")
    geopop = spark.createDataFrame([("r", c) for c in ("a", "b", "b", "c", "on", "new", None)], "region string, h3_index string")
    people = spark.createDataFrame([("a", 1, 0.0, 0.0), ("b", 2, 0.01, 0.0), ("c", 4, 1.0, 0.0), ("on", 8, 0.0, 0.0), ("new", 16, 0.0, 0.0)], "h3_index string, population bigint, lon double, lat double")
    run = lambda surveyed: sorted(tuple(r) for r in G.coverage_gaps(geopop, people, surveyed, ids("on"), ids("b", "b", "on"), 5.0).collect())
    assert run(ids("a", "b", "c", "on")) == [("r", "a", 2, 3, 1), ("r", "c", 1, 4, 4)]
    assert run(ids()) == []


def test_coverage_of_metric(spark):
    fact = "region string, adm2_code string, adm1_code string, explorer_coverage boolean, mappers_coverage boolean"
    rows = [("r", "1", "A", True, False), ("r", "1", "A", False, False), ("r", "1", None, False, True), ("r", "2", "B", False, False), ("r", "3", "C", True, True), ("s", "1", "A", True, True)]
    metric = spark.createDataFrame([("r", "1", 30.0), ("r", "2", 0.0), ("r", "3", None), ("r", "4", 9.0)], "region string, adm2_code string, value double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in P.coverage_of_metric(spark.createDataFrame(rows, fact), metric).collect()}
    assert got == {("r", "A"): (10.0, 20.0, 50.0), ("r", None): (10.0, 10.0, 100.0), ("r", "B"): (0.0, 0.0, None)}


def test_compare_boundary_versions(spark):
    geopop = spark.createDataFrame([("usa", "a"), ("usa", "a"), ("usa", "b"), ("europe", "e")], "region string, h3_index string")
    countries = spark.createDataFrame([("USA", "b"), ("USA", "c"), ("XAB", "e"), ("XCD", "e"), ("BRA", "a")], "country_code string, h3_index string")
    fused = spark.createDataFrame([("a", True, False), ("b", False, False), ("e", False, True)], "h3_index string, explorer_coverage boolean, mappers_coverage boolean")
    population = spark.createDataFrame([("a", 1), ("a", 2), ("b", 6), ("c", 9), ("e", 5)], "h3_index string, population bigint")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in P.compare_boundary_versions(geopop, countries, fused, population).collect()}
    assert len(got) == 8
    assert got["usa", "areas"] == (2, 1, 3, 9, 33.3) and got["usa", "world"] == (2, 1, 0, 6, 0.0)
    assert got["europe", "areas"] == got["europe", "world"] == (1, 0, 5, 5, 100.0)
    assert got["canada", "world"] == (0, 0, 0, 0, None)
