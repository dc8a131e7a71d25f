"""Trained models on held-out rows.  All texts are made up for the tests."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridcover.llm import language_model, linear
from gridcover.llm.language_model import Network, score_documents
from gridcover.llm.mixing import fit_rates, mix_documents, reached_weights
from gridcover.llm.quality import score_quality
from gridcover.llm.words import word_blocks

SCHEMA = "doc_id long, text string, lang string, _keep int"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(0)
    out = []
    for i in range(900):
        lang = "ab"[i % 2]
        words = [f"{lang}{'aeiou'[int(x) % 5]}{chr(97 + int(x) // 26)}{chr(97 + int(x) % 26)}n" for x in 600 * draw.random(draw.integers(40, 200)) ** 2]
        if i % 10 == 3:
            words = [w + "$$$" for w in words]
        if i % 10 == 7:
            words = [words[0]] * 80
        if i % 10 == 5:
            words[:4] = ["nasty", "insult"] * 2
        out.append((i, " ".join(words), lang, 0))
    return [*out, (900, None, None, 0), (None, "", "a", 0)]


def test_quality_without_labels(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = score_quality(docs)
    assert got.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", ")[:3], "_weak_label", "_quality", "_keep"]
    wrong = [r.doc_id for r in got.where("doc_id < 900").collect() if r._keep != (r.doc_id % 10 not in (3, 7))]
    assert len(wrong) <= 9 and not any(r._keep for r in got.where("doc_id is null or doc_id = 900").collect())
    assert score_quality(docs.where("false")).count() == 0


def test_mix_reaches_the_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.range(900).where("id % 3 > 0").select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 5, "toxic").otherwise("good").alias("domain"))
    got = mix_documents(docs, labels, {"good": 0.98, "toxic": 0.02}).collect()
    totals = sum(np.array(r._domains) * r._tokens * r._rate for r in got)
    assert totals[1] / totals.sum() == pytest.approx(0.02, abs=1e-3) and min(r._rate for r in got) >= 0
    known = [r for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 0]
    toxic, other = ([r._domains[1] for r in known if (r.doc_id % 10 == 5) == kind] for kind in (True, False))
    assert np.mean(np.array(toxic)[:, None] > np.array(other)) > 0.95
    assert np.mean([(r._domains[1] > 0.5) == (r.doc_id % 10 == 5) for r in known]) > 0.97
    assert mix_documents(docs.where("false"), labels, {"good": 0.5, "toxic": 0.5}).count() == 0


def test_quality_trains_on_one_copy_of_each_text(spark, rows, monkeypatch):
    seen, fit = [], linear.fit
    monkeypatch.setattr(linear, "fit", lambda sample, classes: seen.append(sample.count()) or fit(sample, classes))
    score_quality(spark.createDataFrame([*rows[:50], *rows[:1] * 500], SCHEMA))
    assert seen == [50]


@pytest.mark.parametrize("weights", [{"good": 0.5, "toxic": 0.5}, {"good": 0.98, "toxic": 0.02}])
def test_mix_reaches_targets_of_a_rare_domain(spark, weights):
    docs = spark.range(4000).select((50 + F.col("id") % 100).alias("_tokens"), F.when(F.col("id") % 1000 == 7, F.array(F.lit(0.1), F.lit(0.9))).otherwise(F.array(F.lit(0.999), F.lit(0.001))).alias("_domains"))
    got = reached_weights(docs.withColumn("_rate", fit_rates(docs, list(weights.values()))), weights).collect()
    assert [r.domain for r in got] == list(weights) and all(r.reached == pytest.approx(r.weight, abs=1e-3) for r in got)


def test_language_model(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 7 == 2).collect()}
    words = {i: [*(t or "").lower().split(), None] for i, t, *_ in rows}
    counts = Counter(w for i, own in words.items() if i is None or i % 7 != 2 for w in own)
    n, kinds = counts.total(), len(counts)
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), n) and got[i].base_score == pytest.approx(base)
    held = [r for i, r in got.items() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_documents(docs.where("false"), F.lit(False)).count() == 0


def test_language_model_tells_all_words_apart(spark):
    """Each of 600 equally frequent words has one that follows it, which the model has to learn for all of them."""
    draw = np.random.default_rng(1)
    follower = np.roll(order := draw.permutation(600), -1)[np.argsort(order)]
    texts = []
    for i in range(1400):
        words = [int(draw.integers(600))]
        while len(words) < 80:
            words.append(int(follower[words[-1]]))
        texts.append((i, " ".join(f"w{w}" for w in words), "a", 0))
    held = score_documents(spark.createDataFrame(texts, SCHEMA), F.col("doc_id") % 7 == 2).where("held_out").agg(F.sum("score") / F.sum("n_tokens")).first()[0]
    assert held > -0.7  # frequencies alone give -2.8


def test_network_learns_normalised_probabilities():
    counts = np.zeros((4, 4, 4), int)
    for a in range(4):
        for b in range(4):
            counts[a, b] = [5, 5, 5, 5]
            counts[a, b, (b + 1) % 4] += 100 + 50 * (a == b)
    triples = np.indices(counts.shape).reshape(3, -1)
    network = Network.untrained(counts.sum(axis=(0, 1)))
    squares = np.zeros(len(network.rows), np.float32)
    for _ in range(200):
        network.step(squares, *np.repeat(triples, counts.ravel(), axis=1))
    table = 10 ** network.log_probabilities(*triples).reshape(4, 4, 4)
    assert np.allclose(table.sum(axis=2), 1, atol=1e-4) and (table.argmax(axis=2) == (np.arange(4) + 1) % 4).all()


def test_language_model_scores_many_texts_a_call(monkeypatch):
    """A call visits the whole tree of symbols, so texts are scored together, each as if it were alone."""
    draw = np.random.default_rng(3)
    texts = [" ".join(f"w{i}" for i in draw.integers(0, 300, n)) for n in [5000] * 40 + [3, 0]]
    hashes = np.concatenate([h for h, _ in word_blocks(pa.array(texts))])
    words, counts = np.unique(hashes, return_counts=True)
    vocab = language_model.Vocabulary(words, counts, np.arange(len(words)) + 2, len(texts))
    network = language_model.Network.untrained(np.concatenate([[len(texts), 1], counts]))
    calls, real = [], language_model.Network.log_probabilities
    monkeypatch.setattr(language_model.Network, "log_probabilities", lambda self, *symbols: calls.append(len(symbols[0])) or real(self, *symbols))

    def scores(some):
        rows = pa.RecordBatch.from_arrays([pa.array(range(len(some))), pa.array([False] * len(some)), pa.array(some)], ["id", "held_out", "text"])
        return np.concatenate([b.column("score").to_numpy() for b in language_model._score_rows(vocab, network)(iter([rows]))])

    together = scores(texts)
    assert sum(calls) == 40 * 5001 + 4 + 1 and len(calls) <= 2 < len(list(word_blocks(pa.array(texts))))
    assert np.allclose(together, np.concatenate([scores([t]) for t in texts]), rtol=1e-5)
