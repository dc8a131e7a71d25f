"""Mix documents to target weights of domains that each document belongs to in part.

A classifier trained on a labelled table gives every document a probability for
each domain.  Each document then gets a rate, how often it should appear, such
that the expected tokens of the domains match the targets.  Rates start at one
and follow projected gradient steps of a least-squares fit: every step sums the
domains' tokens over all documents in Spark, and the driver sees only these few
totals.  The fit weighs domains by the inverse of their joint token matrix and
documents by the inverse of their length, so full steps are safe and a handful
suffice.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.llm import linear
from gridcover.llm.storage import stored

#: About so many labelled documents train the classifier.
TRAINING_DOCS = 16_000
#: Steps end when each domain is this close to its target, as a share of all tokens.
TOLERANCE = 1e-4
MOST_STEPS = 40
#: They also end when a step moves no domain by more than this share.
STANDSTILL = 1e-7
#: Domains of the labels: good text, poor text, and toxic text of either quality.
LABEL_WEIGHTS = {"good": 0.95, "poor": 0.03, "toxic": 0.02}


def label_domain(quality: str = "quality", toxic: str = "toxic") -> Column:
    """Domain of a row of quality and toxicity labels; null where neither says."""
    return F.when(F.col(toxic) == 1, "toxic").when(F.col(quality) == 0, "poor").when(F.col(quality) == 1, "good")


def _posterior_rows(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, found = [np.zeros(0, np.int64)], [np.zeros((0, weights.shape[1]))]
            for features, bounds, _, n_words in linear.feature_blocks(batch.column("_text")):
                tokens.append(n_words)
                found.append(linear.probabilities(weights, features, bounds))
            both = np.concatenate(found)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(both) + 1) * weights.shape[1], pa.int32()), pa.array(both.ravel()))
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.concatenate(tokens), pa.int64()), lists], [*batch.schema.names[:-1], "_tokens", "_domains"])

    return run


def fit_rates(rows: DataFrame, weights: list[float], anchor: int = 0) -> Column:
    """Rate of each document as an expression on its ``_domains``, from rows with ``_tokens`` and ``_domains``.

    The budget of tokens is set so that the ``anchor`` domain keeps its tokens.
    Rates have no upper bound, so a rare domain reaches its target too.  A
    target may still be out of reach if no document belongs to its domain
    enough; a warning then names the totals.
    """
    k, p = len(weights), [F.get("_domains", F.lit(j)) for j in range(len(weights))]
    sums = lambda *parts: np.array([x or 0.0 for x in rows.agg(*(F.sum(x) for x in parts)).first()], dtype=float)
    joint = sums(*(F.col("_tokens") * a * b for a in p for b in p)).reshape(k, k)
    total = joint.sum(axis=1)
    target = np.array(weights) / weights[anchor] * total[anchor]
    scale = np.linalg.pinv(joint, hermitian=True)
    rate, held, before = F.lit(1.0), total, np.full(k, np.inf)
    for _ in range(MOST_STEPS):
        if np.abs(held - target).max() <= TOLERANCE * total.sum() or np.abs(held - before).max() <= STANDSTILL * total.sum():
            break  # on target, or as near as rates of at least zero allow
        before = held
        step = scale @ (held - target)
        moved = rate - sum((x * float(s) for x, s in zip(p, step, strict=True)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), moved)
        held = sums(*(F.col("_tokens") * x * rate for x in p))
    if np.abs(held - target).max() > TOLERANCE * total.sum():
        warnings.warn(f"domains have {held.round().tolist()} tokens instead of {target.round().tolist()}", stacklevel=2)
    return rate


def reached_weights(mixed: DataFrame, weights: dict[str, float]) -> DataFrame:
    """(domain, weight, reached) for a result of ``mix_documents``: the target share of each domain and its share of the expected tokens."""
    held = mixed.select(F.posexplode("_domains").alias("place", "p"), (F.col("_tokens") * F.col("_rate")).alias("n")).groupBy("place").agg(F.sum(F.col("p") * F.col("n")).alias("n"))
    found = {r.place: r.n or 0.0 for r in held.collect()}
    total, whole = sum(found.values()) or 1.0, sum(weights.values())
    return mixed.sparkSession.createDataFrame([(name, w / whole, found.get(j, 0.0) / total) for j, (name, w) in enumerate(weights.items())], "domain string, weight double, reached double")


def mix_documents(docs: DataFrame, labels: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Give every document a rate so that the expected tokens of the domains have the given weights.

    ``labels`` has the id column and ``domain``; rows with another or no domain
    are left out.  Tokens are words.  The first domain of ``weights`` keeps its
    tokens, the others change to fit.

    Returns the named columns (all by default) of every row and ``_tokens``,
    ``_domains`` (probabilities in the order of ``weights``), ``_rate`` and
    ``_copies``, the whole number of times to use the document: its rate, with
    the fraction decided by the hash of its id.  Columns of these names are
    replaced.  A null or blank text has no tokens.  Without any labelled
    document all domains are equally likely.
    """
    names = list(weights)
    new = ["_text", "_tokens", "_domains", "_rate", "_copies"]
    known = labels.where(F.col("domain").isin(names) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.min("domain").alias("domain"))
    sample = known.where(linear.about(known, known.count(), TRAINING_DOCS, "_id"))
    target = F.array(*(F.when(F.col("domain") == name, 1.0).otherwise(0.0) for name in names))
    # The sample is bounded, so its ids fit in every task.
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(sample), "_id").select(target.alias("target"), "text")
    found = linear.fit(texts, len(names))

    rows = docs.select(*(c for c in columns or docs.columns if c not in new), F.col(text_col).cast("string").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    rows = stored(rows.mapInArrow(_posterior_rows(found), f"{schema}, _tokens long, _domains array<double>"), "domain-posteriors")
    chance = F.pmod(F.xxhash64(F.lit("copies"), F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)
    rated = rows.withColumn("_rate", fit_rates(rows, list(weights.values())))
    return rated.withColumn("_copies", F.floor(F.col("_rate") + chance).cast("long"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates of the table ``documents`` for a mix of mostly good text, with domains learned from the table ``labels``."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    mixed = mix_documents(docs, labels.select("doc_id", label_domain().alias("domain")), LABEL_WEIGHTS, columns=["doc_id"])
    shares = [F.get("_domains", F.lit(j)).alias(name) for j, name in enumerate(LABEL_WEIGHTS)]
    return mixed.select("doc_id", F.col("_tokens").alias("tokens"), *shares, F.col("_rate").alias("rate"), F.col("_copies").alias("copies"))
