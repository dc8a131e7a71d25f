"""A linear classifier on hashed words and binned form signals, trained in numpy on a bounded sample.

A text's features are the buckets of its distinct words and, for each signal of
its form, the bin that holds it.  All count as one, so repeating a word changes
nothing but the signals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.llm.signals import SIGNALS, signal_blocks

WORD_BUCKETS = 1 << 15
BINS = 32
WIDTH = WORD_BUCKETS + len(SIGNALS) * BINS


def feature_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(features of all texts, first feature of each text and the end, signals, words per text) for blocks of whole texts."""
    for signals, hashes, bounds in signal_blocks(column):
        n = len(signals)
        owner = np.repeat(np.arange(n), np.diff(bounds))
        words = np.unique(owner * WIDTH + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))
        scaled = np.sqrt(signals) * (BINS - 1)
        scaled[:, SIGNALS.index("word_length")] = signals[:, SIGNALS.index("word_length")]
        bins = WORD_BUCKETS + np.arange(len(SIGNALS)) * BINS + np.minimum(scaled, BINS - 1).astype(np.int64)
        both = np.sort(np.concatenate([words, (np.arange(n)[:, None] * WIDTH + bins).ravel()]))
        yield both % WIDTH, np.searchsorted(both, np.arange(n + 1) * WIDTH), signals, np.diff(bounds)


def probabilities(weights: np.ndarray, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Class probabilities of each text."""
    scores = np.add.reduceat(weights[features], bounds[:-1], axis=0)
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(features: np.ndarray, bounds: np.ndarray, targets: np.ndarray, steps: int = 750, batch: int = 256, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Weights of a softmax regression on target probabilities, by adaptive gradient steps in a fixed order."""
    weights = np.zeros((WIDTH, targets.shape[1]), np.float32)
    squares = np.full_like(weights, 0.1)  # so that words of a few texts gain little weight
    order = np.random.default_rng(0)
    sizes = np.diff(bounds)
    for _ in range(-(-steps * batch // max(len(targets), 1)) if len(targets) else 0):
        shuffled = order.permutation(len(targets))
        for rows in np.split(shuffled, range(batch, len(shuffled), batch)):
            n = sizes[rows]
            own = np.cumsum(n) - n
            idx = features[np.repeat(bounds[:-1][rows] - own, n) + np.arange(n.sum())]
            miss = (probabilities(weights, idx, np.append(own, n.sum())) - targets[rows]) / len(rows)
            step = np.stack([np.bincount(idx, np.repeat(miss[:, k], n), WIDTH) for k in range(targets.shape[1])], axis=1) + decay * weights
            squares += step**2
            weights -= (rate * step / np.sqrt(squares)).astype(np.float32)
    return weights


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for features, bounds, _, _ in feature_blocks(batch.column(1)):
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(features, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(lists)), lists], ["target", "features"])
            first += len(lists)


def fit(sample: DataFrame, classes: int) -> np.ndarray:
    """Train on rows (target array<double>, text).  The caller bounds their number; only feature numbers reach the driver."""
    rows = sample.mapInArrow(_feature_rows, "target array<double>, features array<int>").toArrow().combine_chunks()
    lists = rows["features"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    targets = np.array(rows["target"].to_pylist(), dtype=np.float64).reshape(-1, classes)
    return train(lists.flatten().to_numpy().astype(np.int64), np.append(0, np.cumsum(lists.value_lengths().to_numpy())), targets)


def about(rows: DataFrame, n: int, most: int, key: str):
    """Condition that keeps about ``most`` of ``n`` rows, chosen by the hash of a key, or all if there are fewer."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 20)) < int((1 << 20) * min(1.0, most / max(n, 1)))
