"""Document quality from weak labels: no hand-made label is needed.

Simple rules each look at one signal of a text's form and vote good, poor or
nothing.  Their votes overlap and err.  Expectation-maximisation over the
counts of all vote patterns estimates how often each rule votes how on good and
on poor documents, and from that the probability that a pattern means a good
document.  These posterior labels train a hashed linear scorer, which then
judges every document, also those on which no rule has a say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.llm import linear
from gridcover.llm.signals import SIGNALS, signal_blocks

#: Signal, the value from which a rule votes poor, the value up to which it votes good.  Falling pairs count downwards.
RULES = [("symbols", 0.05, 0.01), ("capitals", 0.5, 0.2), ("marked_words", 0.3, 0.05), ("bare_marks", 0.4, 0.1), ("repeats", 0.2, 0.15), ("distinct", 0.25, 0.45), ("digits", 0.6, 0.2)]
#: Texts of fewer words say little about how often words recur; that rule then abstains.
FEW_WORDS = 30
#: About so many documents train the scorer.
TRAINING_DOCS = 16_000
#: A rule is taken to blame at most this share of good documents.
MOST_BLAMED = 0.02
GOOD, POOR, SILENT = 0, 1, 2


def votes(signals: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """The vote of each rule (column) on each text (row)."""
    out = np.full((len(signals), len(RULES)), SILENT)
    for j, (name, poor, good) in enumerate(RULES):
        x, sign = signals[:, SIGNALS.index(name)], 1 if poor > good else -1
        out[sign * x >= sign * poor, j] = POOR
        out[sign * x <= sign * good, j] = GOOD
        if name == "distinct":
            out[n_words < FEW_WORDS, j] = SILENT
    out[n_words == 0] = SILENT
    return out


def fit_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each pattern to mean a good document, and rule x vote x (good, poor) probabilities."""
    # At first, rules are taken to miss most poor documents and to blame few good ones.
    rates = np.tile(np.array([[0.9, 0.5], [0.02, 0.4], [0.08, 0.1]]), (patterns.shape[1], 1, 1))
    share = np.array([0.8, 0.2])
    for _ in range(rounds):
        joint = np.log(share) + sum(np.log(rates[j, patterns[:, j]]) for j in range(patterns.shape[1]))
        posterior = np.exp(joint - joint.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        weight = posterior * counts[:, None]
        share = (weight.sum(axis=0) + 1) / (counts.sum() + 2)
        for j in range(patterns.shape[1]):
            seen = np.stack([weight[patterns[:, j] == v].sum(axis=0) for v in (GOOD, POOR, SILENT)]) + 0.1
            rates[j] = seen / seen.sum(axis=0)
            rates[j, POOR, 0] = min(rates[j, POOR, 0], MOST_BLAMED)
    return posterior[:, 0], rates


def _vote_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [votes(signals, np.diff(bounds)) @ 3 ** np.arange(len(RULES)) for signals, _, bounds in signal_blocks(batch.column(0))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(codes) if codes else [], pa.int32())], ["text", "pattern"])


def _score_rows(weights: np.ndarray, good: dict[int, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rule, score = [np.zeros(0)], [np.zeros(0)]
            for features, bounds, signals, n_words in linear.feature_blocks(batch.column("_text")):
                codes = votes(signals, n_words) @ 3 ** np.arange(len(RULES))
                rule.append(np.array([good[c] for c in codes.tolist()]))
                score.append(np.where(n_words > 0, linear.probabilities(weights, features, bounds)[:, 0], 0.0))
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.concatenate(rule)), pa.array(np.concatenate(score))], [*batch.schema.names[:-1], "_weak_label", "_quality"])

    return run


def score_quality(docs: DataFrame, text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Judge every document by its whole text.

    Returns the named columns (all by default) of every row and ``_weak_label``
    (probability from the rules alone), ``_quality`` (probability of a good
    document from the scorer) and ``_keep`` (``_quality`` of at least a half).

    A text without words, null included, has quality 0.  An empty table gives
    an empty result.  Columns of ``docs`` with the three new names are replaced.
    """
    new = ["_text", "_weak_label", "_quality", "_keep"]
    text = F.col(text_col).cast("string")
    voted = docs.select(text.alias("text")).mapInArrow(_vote_rows, "text string, pattern int")
    table = np.array([tuple(r) for r in voted.groupBy("pattern").count().orderBy("pattern").collect()], dtype=np.int64).reshape(-1, 2)
    patterns = table[:, :1] // 3 ** np.arange(len(RULES)) % 3
    posterior, _ = fit_rules(patterns, table[:, 1]) if len(table) else (np.zeros(0), None)
    good = dict(zip(table[:, 0].tolist(), posterior.tolist(), strict=True))

    # The hash takes all copies of a text or none; one of each bounds the sample, and sorting fixes its order.
    sample = docs.select(text.alias("text")).where(linear.about(docs, int(table[:, 1].sum()), TRAINING_DOCS, "text")).distinct().sortWithinPartitions("text")
    label = F.element_at(F.create_map(*(F.lit(x) for pair in good.items() for x in pair)), F.col("pattern")) if good else F.lit(0.5)
    labelled = sample.mapInArrow(_vote_rows, "text string, pattern int").select(F.array(label, 1 - label).alias("target"), "text")
    weights = linear.fit(labelled, 2) if good else np.zeros((linear.WIDTH, 2), np.float32)

    rows = docs.select(*(c for c in columns or docs.columns if c not in new), text.alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(_score_rows(weights, good), f"{schema}, _weak_label double, _quality double").withColumn("_keep", F.col("_quality") >= 0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of the table ``documents``."""
    scored = score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), columns=["doc_id"])
    return scored.select("doc_id", F.col("_weak_label").alias("weak_label"), F.col("_quality").alias("quality"), F.col("_keep").alias("keep"))
