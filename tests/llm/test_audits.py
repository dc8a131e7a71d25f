"""Source divergence, toxicity and the Merkle manifest against plain brute force.  All texts are made up for the tests."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcover.llm import divergence, merkle, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score int, `a.b` string, tree int"


@pytest.fixture(scope="module")
def rows():
    """Three languages, one with a single source, one without frequent terms; ties, repeated and odd rows."""
    draw = np.random.default_rng(4)
    out = []
    for i in range(400):
        lang = "xxxyyz"[i % 6]
        words = [f"{'TW'[int(w) % 2]}ort{chr(97 + int(w) % 26)}é" for w in 40 * draw.random(draw.integers(1, 60)) ** 2]
        if i % 7 == 1:
            words[:3] = ["nasty", "INSULT", "nasty"]
        source = "only" if lang == "z" else f"s{int(6 * draw.random() ** 2)}"
        out.append((i, ", ".join(words), lang, source, 1, "b", 2))
    out += [(400, None, None, None, 1, None, 2), (401, "", "x", "silent", 1, "b", 2), (402, "rare", "w", "p", 1, "b", 2), (403, "word", "w", "q", 1, "b", 2)]
    return [*out, out[5], out[5], (None, "a\nb", "x", "s1", 1, "b", 2), (404, "long " * 40_000, "x", "s1", 1, "b", 2)]


def test_divergence_equals_brute_force(spark, rows):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())  # the texts have capitals in ASCII only
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    want = []
    for lang, found in docs.items():
        kept, own = [t for t, n in found.items() if n >= 10], {s: c for (x, s), c in counts.items() if x == lang}
        part = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[x] for x in kept) + 2 * len(kept)) for t in kept}
        p, q = {s: part(c) for s, c in own.items()}, part(sum(own.values(), Counter()))
        miss = lambda a, b: (a - b) ** 2 // (a + b)
        for s in own:
            pairs = sorted((-sum(miss(p[s][t], p[o][t]) for t in kept), o) for o in own if o != s)
            terms = sorted((-miss(p[s][t], q[t]), t) for t in kept if own[s][t] and p[s][t] > q[t])[:10]
            want += [(lang, s, kind, item, -v, i + 1) for kind, part_rows in (("pair", pairs), ("term", terms)) for i, (v, item) in enumerate(part_rows)]
    got = divergence.audit_sources(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_divergence_tree_in_small_parts(spark, rows, monkeypatch):
    """Cutting the tree between any two rows changes nothing."""
    batch = {"lang": ["x"] * 4, "terms": [2, 1, 3, 1], "items": [[{"s": s, "p": p, "zero": 2} for s, p in path] for path in ([(1, 5)], [(1, 5), (2, 7)], [(1, 5), (2, 7), (4, 9)], [(2, 7), (4, 9)])]}
    import pyarrow as pa

    def sums():
        out = Counter()
        for part in divergence._tree_rows(iter([pa.RecordBatch.from_pydict(batch)])):
            for r in part.to_pylist():
                out[r["a"], r["b"]] += r["value"]
        return out

    whole = sums()
    f = lambda p, q: (p - q) ** 2 // (p + q)
    fix = lambda p, q: f(p, q) - f(p, 2) - f(2, q) + f(2, 2)
    assert whole == {(1, 2): 4 * fix(5, 7), (1, 4): 3 * fix(5, 9), (2, 4): 4 * fix(7, 9)}
    monkeypatch.setattr(divergence, "_ITEMS", 1)
    assert sums() == whole


def test_toxicity_on_held_out_documents(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.range(404).select(F.col("id").alias("doc_id"), F.when(F.col("id") != 9, (F.col("id") % 7 == 1).cast("int")).alias("toxic"))
    weights = toxicity.fit_toxicity(docs, labels.where(~toxicity.is_held_out()))
    assert 2 <= weights.count() < 200
    got = toxicity.score_toxicity(docs, weights)
    assert got.columns == ["doc_id", "text", "lang", "source", "a.b", "tree", "score"]
    found = got.where(toxicity.is_held_out() & (F.col("doc_id") < 400)).collect()
    assert len(found) > 60 and sum((r.score >= 0.5) == (r.doc_id % 7 == 1) for r in found) >= 0.97 * len(found)
    odd = [r.score for r in got.where("text is null or text = '' or length(text) > 100000").collect()]
    assert len(odd) == 3 and max(odd) < 0.5
    assert toxicity.score_toxicity(docs.where("false"), weights).count() == 0
    nothing = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where("false"))).select("score").distinct().collect()
    assert [r.score for r in nothing] == [0.5]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes, fanout):
    """Root of (digest, members) nodes, and for each member its siblings from the leaf up."""
    proofs = defaultdict(list)
    while len(nodes) > 1:
        above = []
        for run in itertools.batched(nodes, fanout):
            for i, (_, members) in enumerate(run):
                for m in members:
                    proofs[m].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1 :])))
            above.append((sha("".join(d for d, _ in run)), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], proofs


@pytest.mark.parametrize("fanout", [2, 3, 5])
def test_manifest_equals_plain_tree(spark, rows, fanout):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle.manifest(docs, keep=["a.b"], fanout=fanout).withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("path"))).withColumn("proof", merkle.proof_digest(F.col("path")))
    digest = lambda row: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    groups = defaultdict(list)
    for row in rows:
        groups[row[3]].append((-1 if row[0] is None else row[0], digest(row), row))
    names = sorted(groups, key=lambda s: (s is not None, s))
    subroots, below = {}, {}
    for s in names:
        groups[s].sort(key=lambda r: r[:2])
        subroots[s], below[s] = tree([(d, [i]) for i, (_, d, _) in enumerate(groups[s])], fanout)
    root, above = tree([(subroots[s], [s]) for s in names], fanout)
    want = []
    for s in names:
        for i, (_, leaf, row) in enumerate(groups[s]):
            path = below[s][i] + above[s]
            want.append((row[0], row[5], leaf, subroots[s], root, sha("".join(a + b for a, b in path)), root))
    assert sorted(map(repr, (tuple(r) for r in got.drop("path").select("doc_id", "`a.b`", "leaf", "subroot", "root", "proof", "folded").collect()))) == sorted(map(repr, want))


def test_manifest_finds_changes(spark, rows):
    docs = spark.createDataFrame(rows[:50], SCHEMA).withColumn("changed", merkle.record_digest("doc_id", F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))))
    got = merkle.manifest(docs, merkle.record_digest("doc_id", "text"), keep=["changed"])
    wrong = got.where(merkle.folded_root(F.col("changed"), F.col("path")) != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [7]
    lone = merkle.manifest(docs.limit(1)).first()
    assert lone.leaf == lone.subroot == lone.root and lone.path == []
    assert merkle.manifest(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        merkle.manifest(docs, fanout=1)
