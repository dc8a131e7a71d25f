"""Tokenizers against their libraries, and files read back.  All texts and pages are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcover.llm import token_files, warc
from gridcover.llm.sentencepiece_bpe import PieceCodec, encode_documents
from gridcover.llm.storage import shared_folder
from gridcover.llm.token_counts import TokenCounter, count_tokens

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES, WORDS = os.path.join(TOKENIZERS, "piece_bpe_32k.model"), os.path.join(TOKENIZERS, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    letters = " ▁ \n\t\r abcdeththinerTHE's'll<|endoftext|>0123éüß中文🙂́Σς\x00\x85  .,!?  İ<s></s>"
    made = ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(1500)]
    return [*made, "", "thethe" * 5000, "the other " * 3000, " " * 300, "<|endoftext|> a<|endoftext|>b", "   a  b"]


def test_pieces_equal_the_library(texts):
    own, library = PieceCodec(PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for text in texts:
        ids = own.encode(text)
        assert ids == library.encode(text) and own.decode(ids) == library.decode(ids)
    draw = random.Random(2)
    for _ in range(2000):
        ids = [draw.choice([draw.randrange(32_000), draw.randrange(3, 259), draw.randrange(3)]) for _ in range(draw.randrange(8))]
        assert own.decode(ids) == library.decode(ids), ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(texts, name):
    own, library = TokenCounter(os.path.join(TOKENIZERS, name)), Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    for text in texts:
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_null_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "a b", 5)], "doc_id long, text string, n_tokens int")
    assert {(r.doc_id, r.n_tokens, r.n_bytes) for r in count_tokens(docs, WORDS).collect()} == {(1, 0, 0), (None, 2, 3)}
    assert {(r.doc_id, len(r.ids)) for r in encode_documents(docs, PIECES).collect()} == {(1, 0), (None, 2)}
    assert count_tokens(docs.where("false"), WORDS).count() == encode_documents(docs.where("false"), PIECES).count() == 0


@pytest.mark.parametrize("n", [0, 1, 59, 1023, 1024, 1025, 5000])
def test_packing_round_trip(n):
    draw = np.random.default_rng(n)
    for high in (1, 2, 300, 49_408, 1 << 40, 1 << 63):
        values = draw.integers(0, high, n, dtype=np.uint64)
        values[::97] = draw.choice(np.array([0, (1 << 64) - 1], np.uint64), len(values[::97]))
        words, blocks = token_files.pack(values)
        assert (token_files.unpack(words) == values).all() and len(blocks) == -(-n // token_files.BLOCK)
        assert n <= token_files.BLOCK or (token_files.unpack(words[blocks[1] :]) == values[token_files.BLOCK :]).all()


def test_token_files_round_trip(spark, texts):
    library, start, want = Tokenizer.from_file(WORDS), 0, []
    for i, text in enumerate(texts):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        want.append((3 * i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    docs = spark.createDataFrame([(3 * i, t or None) for i, t in enumerate(texts)], "doc_id long, text string").repartition(7)
    for part in (docs, docs.where("false")):
        folder = shared_folder(spark, "token-files")
        got = token_files.read_token_files(token_files.write_token_files(part, folder, WORDS, 2), folder)
        assert sorted(map(tuple, got.collect())) == (want if part is docs else [])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_equal_the_library(name):
    own, library, draw = token_files.IdEncoder(os.path.join(TOKENIZERS, name)), Tokenizer.from_file(os.path.join(TOKENIZERS, name)), random.Random(3)
    some = lambda letters, most: "".join(draw.choices(letters, k=draw.randrange(most)))
    for _ in range(3000):
        text = some(token_files.LETTERS, 12) + some(token_files.MARKS + "'\u0301", 4) + some("aé1 ", 3)
        assert own.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_archives_round_trip_and_repeat(spark):
    pages = [(i, f"http://example.com/{i % 7} é\r\n", ["<p>a", "<p>é" * 9000, None, "", f"<p>{i}"][i % 5]) for i in range(300)]
    pages += [(299, "u", "<p>299"), (None, None, "<p>a"), (7, "u", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = []
    for rows in (df, df.repartition(5)):
        folder = shared_folder(spark, "warc")
        manifest = warc.write_warc(rows, folder, file_bytes=2000)
        got = warc.read_warc(manifest, folder).collect()
        system, path = warc.open_folder(folder)
        files.append({r.file: hash(system.open_input_file(f"{path}/{r.file}").read()) for r in manifest.collect()})
        assert len(got) == len(pages) and sum(r.record_type == "response" for r in got) == len({h or "" for *_, h in pages})
        for payload in {(r.payload_digest) for r in got}:
            group = [r for r in got if r.payload_digest == payload]
            last = max(r.page_id or -1 for r in group)
            assert [r.page_id for r in group if r.record_type == "response"] == [last] and {r.refers_to for r in group if r.record_type == "revisit"} <= {last}
    assert files[0] == files[1] and len(files[0]) > 4


def test_archives_do_not_depend_on_the_session(spark, monkeypatch):
    monkeypatch.setattr(warc, "LEAST_BYTES", 4000)
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.concat(F.lit("<p>made up "), F.col("id").cast("string"), F.repeat(F.lit("x"), 50)).alias("html"))
    width, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in ("3", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found.append(sorted(tuple(r) for r in warc.write_warc(pages, shared_folder(spark, "warc")).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    assert found[0] == found[1] and len(found[0]) > 3
