"""SentencePiece merge-type encoding and decoding by backtracking.

A sequence of pieces is what the merges yield exactly if every two neighbours
are: merging their joined characters afresh gives the same two pieces.  So a
stretch is encoded from left to right with the longest piece that an
Aho-Corasick automaton finds at the position, if it can stand next to the last
piece, else with its next shorter prefix.  Where none fits, the last piece is
given up, and a bit for the position records that no encoding goes on from
there, so none is tried twice.

Characters outside the vocabulary become byte pieces and never merge.  No piece
has a space after another character or a line break (checked on loading), so a
text splits into words with the white space before them, which encode on their
own and are remembered.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from gridcover.llm.memo import Memo, tokenizer_file

SPACE = "▁"
#: Words and pairs of pieces that a process remembers; with two texts for each word, in up to some 150 MB.
REMEMBERED = 300_000
#: Texts whose ids a task holds at once.
TEXTS = 500
WORDS = re.compile(r"[ \n]+[^ \n]*")


def merged_afresh(text: str, scores: dict[str, float]) -> list[str]:
    """Pieces that plain merging makes of a text: the best-scored joined neighbours first, the leftmost of equals."""
    parts: list[str] = list(text)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = [(-scores[p], i, p) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in scores]
    heapq.heapify(heap)
    while heap:
        _, i, piece = heapq.heappop(heap)
        j = after[i]
        if not parts[i] or j == len(parts) or parts[i] + parts[j] != piece:
            continue
        parts[i], parts[j], after[i] = piece, "", after[j]
        if after[i] < len(parts):
            before[after[i]] = i
            if (p := piece + parts[after[i]]) in scores:
                heapq.heappush(heap, (-scores[p], i, p))
        if before[i] >= 0 and (p := parts[before[i]] + piece) in scores:
            heapq.heappush(heap, (-scores[p], before[i], p))
    return [p for p in parts if p]


class PieceCodec:
    """Encoder and decoder for a merge-type SentencePiece model with byte pieces and unchanged input text."""

    def __init__(self, model_file: str):
        model = model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        kinds = model_pb2.ModelProto.SentencePiece
        self.pieces = [(p.piece, p.type) for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        spec = model.normalizer_spec
        letters = {c for piece in self.ids for c in piece}
        if (
            model.trainer_spec.model_type != model_pb2.TrainerSpec.BPE or len(self.bytes) != 256 or spec.precompiled_charsmap or spec.remove_extra_whitespaces
            or not spec.add_dummy_prefix or letters - self.ids.keys() or "\n" in letters or any(SPACE in p.lstrip(SPACE) for p in self.ids)
        ):
            raise ValueError(f"{model_file}: not a merge-type model with byte pieces, plain text and pieces within words")
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        self.known = re.compile("([" + re.escape("".join(sorted(letters))) + "]+)")
        # Read backwards, the longest match that ends at a place is the longest piece that begins there.
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if merged_afresh(piece, self.scores) == [piece]:
                self.automaton.add_word(piece[::-1], piece)
        self.automaton.make_automaton()
        made = set(self.automaton.values())
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in made), "") for p in made}
        self.neighbours: Memo[tuple[str, str], bool] = Memo(lambda ab: merged_afresh(ab[0] + ab[1], self.scores) == [*ab], REMEMBERED)

    def _stretch(self, text: str) -> list[str]:
        """Pieces of a stretch of known characters."""
        if SPACE * 2 in text:  # pieces of spaces only have equal scores, for which order decides
            return merged_afresh(text, self.scores)
        n = len(text)
        longest = [""] * n
        for end, piece in self.automaton.iter(text[::-1]):
            if len(piece) > len(longest[n - 1 - end]):
                longest[n - 1 - end] = piece
        failed = bytearray(n // 8 + 1)
        out: list[str] = []
        at, piece = 0, longest[0]
        while True:
            end = at + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and (not out or self.neighbours[out[-1], piece]):
                out.append(piece)
                if end == n:
                    return out
                at, piece = end, longest[end]
            elif self.shorter[piece]:
                piece = self.shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = out.pop()
                at -= len(piece)

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word with the spaces and line breaks before it."""
        out: list[int] = []
        for i, stretch in enumerate(self.known.split(word.replace(" ", SPACE))):
            if i % 2:
                out.extend(self.ids[p] for p in self._stretch(stretch))
            else:
                out.extend(self.bytes[b] for b in stretch.encode())
        return out

    def words(self, text: str) -> list[str]:
        """Parts of a text that encode on their own; together they are the text with a space before it."""
        return WORDS.findall(" " + text.replace(SPACE, " ")) if text else []

    def encode(self, text: str) -> list[int]:
        return [i for word in self.words(text) for i in self.encode_word(word)]

    def decode_part(self, ids: Iterable[int]) -> str:
        """Text of ids that stand somewhere after the beginning."""
        out, held = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                held.append(self.byte_of[i])
                continue
            out.append(_characters(held))
            held.clear()
            out.append(self.pieces[i][0].replace(SPACE, " ") if self.pieces[i][0] in self.ids else " ⁇ " if i == self.unknown else "")
        out.append(_characters(held))
        return "".join(out)

    def decode(self, ids: Iterable[int]) -> str:
        """Text of ids, without the space that encoding puts before it."""
        ids = list(ids)
        text = self.decode_part(ids)
        shown = next((i for i in ids if i in self.byte_of or i == self.unknown or self.pieces[i][0] in self.ids), self.unknown)
        return text.removeprefix(" ") if self.pieces[shown][0] in self.ids else text


def _characters(data: bytearray) -> str:
    """UTF-8 characters; each byte that belongs to none becomes a replacement character."""
    return data.decode("utf-8", "surrogateescape").translate({0xDC00 + b: "�" for b in range(128, 256)} if not data.isascii() else {})


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, loaded once per process."""
    return PieceCodec(model_file)


def _encode_rows(model_file: str, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        if not hasattr(own, "remembered"):
            # For each word: its ids as text, and its text again as decoded from the ids.
            own.remembered = Memo(lambda word: (",".join(map(str, ids := own.encode_word(word))), own.decode_part(ids)), REMEMBERED)
        for batch in (b.slice(a, TEXTS) for b in batches for a in range(0, b.num_rows, TEXTS)):
            out: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []} | ({"ids": []} if with_ids else {})
            for text in batch.column(1):
                found = own.remembered.all(own.words(text.as_py() or ""))
                ids = ",".join([f[0] for f in found])
                decoded = "".join([f[1] for f in found]).removeprefix(" ")
                out["n_tokens"].append(ids.count(",") + 1 if ids else 0)
                out["ids_sha256"].append(hashlib.sha256(ids.encode()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decoded.encode()).hexdigest())
                if with_ids:
                    out["ids"].append(np.array(ids.split(",") if ids else [], dtype=np.int32))
            arrays = {name: pa.array(v, {"n_tokens": pa.int64(), "ids": pa.list_(pa.int32())}.get(name, pa.string())) for name, v in out.items()}
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays.values()], ["id", *arrays])
        # The process may serve other stages next, which need the memory.
        own.remembered.clear()
        own.neighbours.clear()

    return run


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode every text, without begin or end ids, and decode it again.

    Returns one row per input row: the id, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas) and ``decoded_sha256``; with ``with_ids`` also
    ``ids``.  A null text counts as empty and has no
    ids.  Texts are never cut.  ``model_file`` is a path on every executor.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return rows.mapInArrow(_encode_rows(model_file, with_ids), schema).withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of the encoded and decoded texts of the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_documents(docs, model_file or tokenizer_file("piece_bpe_32k.model"), with_ids=False)
