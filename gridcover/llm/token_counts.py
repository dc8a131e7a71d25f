"""Token counts by byte-pair merging with a heap and a linked list, without making any ids.

A word's token count is its number of symbols less the number of merges.  The
heap holds the adjacent pairs that can merge, lowest rank first; merging two
symbols unlinks one and adds the pairs with the new neighbours.  The
tokenizer's own rules normalise and split a text; special strings inside it
count one token each.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcover.llm.memo import Memo, tokenizer_file

#: Parts of a text that hold no space or line break.
UNBROKEN = re.compile(r"[^ \n]+")


class TokenCounter:
    """Counts the tokens that a byte-pair tokenizer file gives a text, without begin or end tokens."""

    def __init__(self, tokenizer_json: str):
        with open(tokenizer_json, encoding="utf-8") as f:
            config = json.load(f)
        model = config["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError(f"{tokenizer_json}: only plain byte-pair merging is counted")
        library = Tokenizer.from_file(tokenizer_json)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocab = model["vocab"].keys()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        added = config.get("added_tokens") or []
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"{tokenizer_json}: added tokens with rules of their own are not counted")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"]))) or r"(?!)")
        # If white space only separates, the parts between can be counted alone and remembered.
        self.separate = [p for p, _ in self.splitter.pre_tokenize_str(self._normal("a b\nc"))] == ["a", "b", "c"]
        self.parts: Memo[str, int] = Memo(self._count_part)
        self.words: Memo[str, int] = Memo(self.count_word)

    def _normal(self, text: str) -> str:
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def count_word(self, word: str) -> int:
        """Tokens of one word as the splitter gives it."""
        symbols: list[str] = [*word[:-1], word[-1] + self.suffix]
        symbols = [s for s in symbols if s in self.vocab]  # others have no token
        ranks, n = self.ranks, len(symbols)
        heap = [(rank, i) for i in range(n - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        merges = 0
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j == n or not symbols[i] or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two has merged since
            merges += 1
            symbols[i] += symbols[j]
            symbols[j], after[i] = "", after[j]
            k = after[i]
            if k < n:
                before[k] = i
                if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (rank, h))
        return n - merges

    def _count_part(self, part: str) -> int:
        plain = self.special.split(part)
        return len(plain) - 1 + sum(self.words[w] for p in plain if p for w, _ in self.splitter.pre_tokenize_str(self._normal(p)))

    def count(self, text: str) -> int:
        return sum(map(self.parts.__getitem__, UNBROKEN.findall(text))) if self.separate else self._count_part(text)


@lru_cache(maxsize=2)
def counter(tokenizer_json: str) -> TokenCounter:
    """The counter of a tokenizer file, loaded once per process."""
    return TokenCounter(tokenizer_json)


def _count_rows(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(tokenizer_json)
        for batch in batches:
            counts = [own.count(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).  A null text counts as empty
    and has no tokens.  ``tokenizer_json`` is a path on every executor.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(_count_rows(tokenizer_json), f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_json: str | None = None) -> DataFrame:
    """Token counts over the table ``documents``, against a context of 2,048 tokens."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_json or tokenizer_file("word_bpe_49k.json"))
