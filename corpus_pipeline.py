"""Prepare a training corpus from a folder of tables.

The stages judge quality, remove exact and near copies, mix the domains and
encode the texts.  Each takes the documents its predecessor kept; all but the
last return the columns they were given.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.llm import exact_dedup, jaccard_join, mixing, quality, sentencepiece_bpe
from gridcover.llm.memo import tokenizer_file
from gridcover.llm.storage import stored

#: Poor text is gone when the domains are mixed.
DOMAIN_WEIGHTS = {"good": 0.98, "toxic": 0.02}
#: Size of the Arrow batches in which texts go to Python; each is held several times, by the executor and by its Python worker.
BATCH_BYTES = "4m"


def unclashed(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``work``, which returns the columns it gets, with every column but the id and the text under a plain name.

    So an extra column may have any name, also one that an operator adds or one with a dot.
    """
    plain = docs.toDF(*(name if name in ("doc_id", "text") else f"column{i}" for i, name in enumerate(docs.columns)))
    return work(plain).toDF(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality scorer rejects."""
    return unclashed(docs, lambda rows: quality.score_quality(rows).where("_keep").select(rows.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return unclashed(docs, exact_dedup.without_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return unclashed(docs, lambda rows: jaccard_join.one_of_each_group(rows, words=5, percent=80))


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the domains of the table ``labels`` have their weights."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", mixing.label_domain().alias("domain"))

    def repeated(rows: DataFrame) -> DataFrame:
        mixed = mixing.mix_documents(rows, labels, DOMAIN_WEIGHTS).where("_copies > 0")
        return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(rows.columns)

    return unclashed(docs, repeated)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return sentencepiece_bpe.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


def in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The same stage with bounded Arrow batches.  The session keeps the setting, as the result is computed when it is written."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, tables_dir)

    return run_stage


STAGES = [
    (name, in_small_batches(stage))
    for name, stage in [("quality classifier", keep_good), ("exact dedup", drop_copies), ("n-gram Jaccard join", drop_near_copies), ("mixing to target weights", mix_domains), ("SentencePiece encoding", encode)]
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
