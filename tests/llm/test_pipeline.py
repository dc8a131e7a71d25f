"""The corpus pipeline stage by stage on documents with awkward extra columns.  All texts are made up for the test."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline

EXTRA = ["_text", "_keep", "_digest", "_copy", "_id", "a.b", "column1"]


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    draw = np.random.default_rng(6)
    word = lambda: "".join(draw.choice(list("abcdefghij"), 5))
    texts = {i: " ".join(word() for _ in range(60)) for i in range(300)}
    clean = {i for i in texts if i % 10 not in (3, 7)}
    for i in texts:
        if i % 20 == 5:
            texts[i] += " nasty insult"
        if i % 10 == 3:
            texts[i] = " ".join(w + "$$$" for w in texts[i].split())
        if i % 10 == 7:
            texts[i] = texts[i].split()[0] + " again" * 80
    texts[300] = texts[0]
    texts[301] = texts[1] + " more"
    texts[302] = None
    rows = [(i, t, *(f"{name} {i}" for name in EXTRA)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in EXTRA))
    labels = spark.range(200).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), (F.col("id") % 20 == 5).cast("int").alias("toxic"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    # 300 copies 0 and the larger id stays; 301 nearly copies 1 and the smaller id stays.
    left = [clean | {300, 301}, clean - {0} | {300, 301}, clean - {0} | {300}]
    for (_, stage), want in zip(corpus_pipeline.STAGES[:3], left, strict=False):
        docs = stage(spark, docs, str(tmp_path))
        got = docs.collect()
        assert docs.columns == ["doc_id", "text", *EXTRA]
        assert all(tuple(r)[2:] == tuple(f"{name} {r.doc_id}" for name in EXTRA) for r in got)
        assert {r.doc_id for r in got} == want and len(got) == len(want)
    docs = corpus_pipeline.mix_domains(spark, docs, str(tmp_path))
    mixed = docs.collect()
    assert docs.columns == ["doc_id", "text", *EXTRA] and len({r.doc_id for r in mixed if r.doc_id % 20 != 5}) > 0.95 * len([i for i in clean if i % 20 != 5])
    encoded = corpus_pipeline.encode(spark, docs, str(tmp_path))
    assert encoded.count() == len(mixed) and encoded.where("n_tokens < 60").count() == 0
    assert os.path.isdir(tmp_path / "labels.parquet")


def test_long_texts_reach_python_in_small_batches(spark, tmp_path):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("long text "), 100_000).alias("text"))
    corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert max(r.n for r in docs.mapInArrow(sizes, "n long").collect()) < 8_000_000
