"""Toxicity of documents, by logistic regression on hashed word n-grams and skip-grams.

The model is trained online with FTRL-proximal: every feature has a learning
rate of its own, and an L1 penalty keeps the weight of a feature at exactly
zero until there is enough evidence for it.  So a few thousand weights remain
of millions of features, which every task can hold.

A document's features are its distinct words, pairs of neighbouring words, and
pairs of words with one between them.  Words are runs of letters in lower case.
Features keep 32 bits of their hash, so that even a very long text hits hardly
any weight by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.llm.storage import stored
from gridcover.llm.terms import plain_blocks
from gridcover.llm.words import block_words, fold

#: About so many labelled documents train the model.
TRAINING_DOCS = 16_000
#: Features of fewer training documents are left out.
LEAST_DOCS = 3
_BLOCK_BYTES = 1 << 18
_SALTS = np.array([0, 1, 2], np.uint64)


class Ftrl:
    """Logistic regression on sets of features 0 .. n - 1, one document at a time."""

    def __init__(self, n: int, rate: float = 1.0, smooth: float = 1.0, l1: float = 8.0, l2: float = 1.0):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.pull, self.squares = np.zeros(n), np.zeros(n)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        strength = (self.smooth + np.sqrt(self.squares[at])) / self.rate + self.l2
        return np.sign(pull) * np.minimum(self.l1 - np.abs(pull), 0) / strength

    def learn(self, features: np.ndarray, label: float) -> None:
        weights = self.weights(features)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        squares = self.squares[features]
        self.squares[features] = squares + slope * slope
        self.pull[features] += slope - (np.sqrt(squares + slope * slope) - np.sqrt(squares)) / self.rate * weights


def feature_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(features, text of each feature, number of texts) for blocks of whole texts; features may repeat."""
    for data, offsets in plain_blocks(column, _BLOCK_BYTES):
        words, bounds, _ = block_words(data, offsets)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        found, texts = [words], [owner]
        for gap in (1, 2):
            inside = owner[gap:] == owner[:-gap]
            first, second = words[:-gap][inside], words[gap:][inside]
            found.append(fold([first, second, np.full(len(first), _SALTS[gap])]))
            texts.append(owner[gap:][inside])
        yield (np.concatenate(found) >> np.uint64(32)).astype(np.uint32), np.concatenate(texts), len(offsets) - 1


def train(documents: list[np.ndarray], labels: np.ndarray, passes: int = 4) -> tuple[np.ndarray, np.ndarray, float]:
    """(features that have a weight, their weights, the weight all documents have) from documents given as distinct features."""
    # A counter for each of 16 million slots finds nearly all rare features without a table of all features.
    seen = np.zeros(1 << 24, np.uint16)
    for own in documents:
        slots = np.unique(own & np.uint32((1 << 24) - 1))
        seen[slots] = np.minimum(seen[slots], 65534) + 1
    documents = [own[seen[own & np.uint32((1 << 24) - 1)] >= LEAST_DOCS] for own in documents]
    known = np.unique(np.concatenate(documents)) if documents else np.zeros(0, np.uint32)
    rows = [np.append(np.searchsorted(known, own), len(known)) for own in documents]
    model, order = Ftrl(len(known) + 1), np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            model.learn(rows[i], labels[i])
    weights = model.weights()
    used = np.flatnonzero(weights[:-1])
    return known[used], weights[used], float(weights[-1])


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for features, owner, n in feature_blocks(batch.column(2)):
            both = np.unique(owner.astype(np.uint64) << np.uint64(32) | features)
            bounds = np.searchsorted(both, np.arange(n + 1, dtype=np.uint64) << np.uint64(32))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(both.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(first, n) for i in (0, 1)), lists], ["place", "label", "features"])
            first += n


def _train_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    documents, labels = [], []
    for batch in batches:
        documents += [x.values.to_numpy().view(np.uint32) for x in batch.column(2)]
        labels.append(batch.column(1).to_numpy())
    known, weights, bias = train(documents, np.concatenate(labels) if labels else np.zeros(0))
    yield pa.RecordBatch.from_arrays([pa.array([*known.tolist(), None], pa.int64()), pa.array([*weights.tolist(), bias], pa.float64())], ["feature", "weight"])


def _score_rows(known: np.ndarray, weights: np.ndarray, bias: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for features, owner, n in feature_blocks(batch.column(batch.num_columns - 1)):
                total = np.full(n, bias)
                if len(known):
                    at = np.minimum(np.searchsorted(known, features), len(known) - 1)
                    hit = known[at] == features
                    both = np.unique(owner[hit] * len(known) + at[hit])  # each feature counts once a document
                    total += np.bincount(both // len(known), weights[both % len(known)], n)
                scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.concatenate(scores))], [*batch.schema.names[:-1], "score"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Weights (feature, weight) learned from the labelled documents, as a stored table; the null feature's weight holds for all.

    About ``training_docs`` labelled ids, chosen by their hashes, bound what
    the one training task reads.  Null labels and ids are left out.
    """
    label = F.col(f"`{label_col}`").cast("double")
    known = labels.select(F.col(f"`{id_col}`").alias("id"), label.alias("label")).dropna().groupBy("id").agg(F.max("label").alias("label"))
    known = stored(known, "toxicity-labels")
    n = known.count()
    place = F.xxhash64(F.lit("toxicity"), "id")
    chosen = stored(known.where(F.pmod(place, F.lit(1 << 20)) < int((1 << 20) * min(1.0, training_docs / max(n, 1)))), "toxicity-sample")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text")).join(chosen, "id")
    features = rows.select(place.alias("place"), "label", "text").mapInArrow(_feature_rows, "place long, label double, features array<int>")
    ordered = stored(features, "toxicity-features").repartition(1).sortWithinPartitions("place", "features")
    return stored(ordered.mapInArrow(_train_rows, "feature long, weight double"), "toxicity-weights")


def score_toxicity(docs: DataFrame, weights: DataFrame, text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, to the named columns (all by default) of every row.

    The whole text counts and nothing else.  A null text is an empty one and
    has the score of a document without features.  A column of ``docs`` named
    ``score`` is replaced.  An empty table gives an empty result.
    """
    model = {r.feature: r.weight for r in weights.orderBy("feature").collect()}  # L1 keeps this small
    bias = model.pop(None, 0.0)
    kept = [c for c in columns or docs.columns if c != "score"]
    rows = docs.select(*(F.col(f"`{c}`").alias(f"column{i}") for i, c in enumerate(kept)), F.col(f"`{text_col}`").cast("string").alias("score"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:-1])
    run = _score_rows(np.array(list(model), np.uint32), np.array(list(model.values()), np.float64), bias)
    return rows.mapInArrow(run, f"{schema}, score double").toDF(*kept, "score")  # inside, no name needs quotes


def is_held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from training to test the model, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of the table ``documents``, learned from four fifths of the table ``labels``."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~is_held_out())), columns=["doc_id"])
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
