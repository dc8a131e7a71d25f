"""Operators on texts against plain brute force.  All texts are made up for the tests."""

import hashlib
import itertools
import tracemalloc

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridcover.llm import fingerprints as P
from gridcover.llm import jaccard_join
from gridcover.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates, look_up, text_index, without_duplicates
from gridcover.llm.following import with_following
from gridcover.llm.jaccard_join import index_entries, one_of_each_group, similar_documents
from gridcover.llm.words import word_blocks

SCHEMA = "doc_id long, text string, size int, key string"


@pytest.fixture(scope="module")
def texts():
    """Near copies of one text with edits of their own, copies, ties, and odd rows."""
    draw = np.random.default_rng(3)
    word = lambda: "w" + str(draw.integers(10_000))
    base = [word() for _ in range(120)]
    out = []
    for edits in [0, 1, 1, 2, 2, 3, 4, 6, 9, 15] * 3:
        own = list(base)
        for at in draw.integers(0, len(own), edits):
            own[at] = word()
        out.append(" ".join(own))
    out += [None, "", " \t\n", "One", "one", "one two", "ONE two", out[3], out[3], " ".join(word() for _ in range(20_000)), "é ü x é ü x é"]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], SCHEMA)


def shingles(text, k):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_equal_all_pairs(docs, texts, k, percent):
    sets = [shingles(t, k) for t in texts]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = sorted(map(tuple, similar_documents(docs, words=k, percent=percent).collect()))
    assert got == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_index_entries_meet_above_the_threshold():
    """Sets of frequent shingles only, so that pairs within classes must do the work."""
    draw = np.random.default_rng(5)
    tokens = np.sort(draw.integers(0, 1 << 60, 4000, dtype=np.uint64))
    for size in (10, 19, 40, 127, 130, 1000, 2040):
        for _ in range(20):
            a = np.sort(draw.choice(tokens, size, replace=False))
            lost = draw.integers(0, size // 10 + 1)
            b = np.sort(draw.choice(a, size - lost, replace=False))
            if 100 * len(b) >= 90 * size:
                entries = [index_entries(x, np.full(len(x), 50), len(x), 90) for x in (a, b)]
                assert np.intersect1d(*entries).size


def test_counting_sets_takes_little_more_memory_than_the_shingles():
    draw = np.random.default_rng(2)
    sets = [np.unique(draw.integers(0, 1 << 64, 400, dtype=np.uint64)) for _ in range(2000)]
    for i in range(0, 2000, 20):
        sets[i + 1][:30] = sets[i][:30]
    sets += sets[:100]  # equal sets count once
    keys = np.array([jaccard_join._set_key(x) for x in sets], "S16")
    sizes = np.array([len(x) for x in sets])
    columns = {"part": [0], "keys": [keys.tobytes()], "sizes": [sizes.astype(np.int32).tobytes()], "counts": [sizes.astype(np.int32).tobytes()], "shingles": [np.concatenate(sets).tobytes()], "sets": [np.zeros(sizes.sum(), np.int32).tobytes()]}
    batch = pa.RecordBatch.from_pydict(columns, jaccard_join._PACKED_ARROW)
    tracemalloc.start()
    found = [r for b in jaccard_join._count_sets(1)(iter([batch])) for r in b.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * 8 * sizes.sum()
    shared, counts = (np.frombuffer(b"".join(r[name] for r in found), kind) for name, kind in (("shingles", np.uint64), ("sets", np.int32)))
    want = np.concatenate([sets[i][:30] for i in range(0, 2000, 20)])
    assert sorted(shared.tolist()) == sorted([*want.tolist()] * 2) and set(counts.tolist()) == {2}


def test_exact_duplicates(docs, texts):
    for capacity in (1_000_000, 3):
        for r in exact_duplicates(docs, capacity=capacity).collect():
            same = [i for i, t in enumerate(texts) if (t or "") == (texts[r.doc_id] or "")]
            assert tuple(r)[1:] == (max(same), len(same), max(same) == r.doc_id, hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest())


def test_reference_sql_gives_the_same_duplicates(docs):
    table = docs.select("doc_id", "text").toPandas()
    con = duckdb.connect()
    con.register("documents", table)
    assert sorted(tuple(r) for r in exact_duplicates(docs).collect()) == sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())


def test_rows_are_found_through_their_bucket(spark):
    """Two different texts with one key share a chain; without its bucket, no row of it is found."""
    rows = spark.createDataFrame([(i, t, k << 48) for i, (t, k) in enumerate([("a", 1), ("b", 1), ("b", 1), ("c", 9000), ("d", 30000)])], "id long, text string, key long")
    slots, index = text_index(rows, capacity=2)
    assert slots.select("bucket").distinct().count() == index.select("bucket").distinct().count() == len(index.inputFiles()) > 1
    assert sorted(r.chain for r in index.collect()) == [1, 1, 1, 2]
    light = rows.select("id", "key", F.sha2("text", 256).alias("digest"))
    assert {r.id: (r.keep_id, r.group_size) for r in look_up(light, slots, index).collect()} == {0: (0, 1), 1: (2, 2), 2: (2, 2), 3: (3, 1), 4: (4, 1)}
    lost = index.where("keep_id = 0").first().bucket
    assert {r.id for r in look_up(light, slots, index.where(F.col("bucket") != lost)).collect()}.isdisjoint({0, 1, 2})


def test_one_row_stays_of_repeated_rows(spark):
    rows = [(1, "a", 0, "x"), (1, "a", 0, "x"), (1, "b", 0, "x"), (None, "c", 0, "x"), (None, "c", 0, "x"), (2, "b", 0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id or 0, r.text) for r in without_duplicates(docs).collect()) == [(0, "c"), (1, "a"), (2, "b")]
    assert sum(r.kept for r in exact_duplicates(docs).collect()) == 3


def test_empty_tables(spark, docs):
    empty = docs.where("false")
    assert similar_documents(empty).count() == exact_duplicates(empty).count() == one_of_each_group(empty).count() == without_duplicates(empty).count() == 0


def test_word_hashes_follow_the_words(texts):
    seen: dict[bytes, int] = {}
    for hashes, bounds in word_blocks(pa.array(texts)):
        words = [(t or "").encode().lower().split() for t in texts]
        assert np.diff(bounds).tolist() == [len(w) for w in words]
        for word, h in zip(itertools.chain(*words), hashes.tolist(), strict=True):
            assert seen.setdefault(word, h) == h
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("blocks", [1, 3, 50])
def test_following_rows(spark, blocks):
    """One id lies far from all others, two rows share an id, and one has none."""
    ids = [5, 1, 2, 2, 9, 7, -3, 10**17, 12, None, 13]
    rows = [(i, None if n == 4 else f"t{n}") for n, i in enumerate(ids)]
    table = spark.createDataFrame(rows, "id long, `a.b` string")
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    got = {tuple(r)[:2]: r.next for r in with_following(table, "id", "a.b", "next", blocks).collect()}
    assert got == {r: want[(n + 1) % len(want)][1] for n, r in enumerate(want)}
    assert with_following(table.where("false"), "id", "a.b", "next", blocks).isEmpty()
    assert with_following(table.where("id = 5"), "id", "a.b", "next", blocks).first().next == "t0"


def test_sketches_estimate_and_merge(spark):
    numbers = [" ".join(f"n{i}" for i in range(a, b)) for a, b in ((0, 3004), (1000, 4004), (0, 54), (0, 24))]
    df = spark.createDataFrame([(a, b) for a in [*numbers, None] for b in numbers], "a string, b string")
    df = P.with_sketch(P.with_sketch(df, "a", "x"), "b", "y")
    out = df.select("a", "b", P.resemblance(df.x, df.y).alias("like"), P.containment(df.x, df.y).alias("part"), P.distinct_shingles(df.x).alias("n"), (P.from_text(P.as_text(df.x)) == df.x).alias("same")).collect()
    for r in out:
        a, b = shingles(r.a, 5), shingles(r.b, 5)
        assert r.same and abs(r.like - (len(a & b) / len(a | b) if a | b else 1)) < 0.16
        assert r.part is None or abs(r.part - (len(a & b) / len(a) if a else 1)) < 0.25
        assert abs(r.n - len(a)) <= 0.3 * len(a)
