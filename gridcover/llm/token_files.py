"""Token ids in binary files, packed by word-aligned Simple-8b coding.

Each 64-bit word holds a selector in its low four bits and as many ids of equal
width as fit above it.  A value too wide for a word takes two escape words, its
low and high half.  Every ``BLOCK`` ids begin a new word whose place the file
records, so a reader can start at any block and decode many words at once.

File: magic, packed words, then the document ids (int64), the lengths of the
documents (int64), the first word of each block (int64), and the three counts
of documents, ids and words (int64).  All numbers are little-endian.
"""

from __future__ import annotations

import re
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcover.llm.memo import Memo, tokenizer_file
from gridcover.llm.storage import attempt_name, open_folder, shared_folder, stored
from gridcover.llm.token_counts import UNBROKEN

MAGIC = b"IDS-S8B1"
BLOCK = 1024
#: Ids packed or unpacked at once.
STEP = 1024 * BLOCK
#: Ids in a word for selectors 1 to 14; selector 0 marks an escape.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = np.array([32, *(60 // COUNTS[1:])])
#: Letters of ASCII and Latin-1, and marks that are no part of contractions or special tokens.
LETTERS = string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
MARKS = ".,;:!?#$%&*"
#: A word of such letters and the marks that may follow it.
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{MARKS}]*)")


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed words of unsigned 64-bit values and the first word of each block."""
    n = len(values)
    starts = np.arange(0, n, BLOCK)
    ends = np.minimum(np.repeat(starts, BLOCK)[:n] + BLOCK, n)
    choice = np.zeros(n, np.int8)
    place = np.arange(n)
    for selector in range(1, len(COUNTS)):
        # A selector fits where its ids end within the block and none is wider than its width.
        wide = np.zeros(n + 1, np.int64)
        np.cumsum(values >> np.uint64(WIDTHS[selector]) != 0, out=wide[1:])
        end = place + COUNTS[selector]
        choice[(end <= ends) & (wide[np.minimum(end, n)] == wide[:-1])] = selector
    # All blocks advance together, one word a step.
    at, found = starts, []
    while len(at):
        found.append(at)
        at = at + COUNTS[choice[at]]
        at = at[(at % BLOCK != 0) & (at < n)]
    first = np.sort(np.concatenate(found)) if found else starts
    chosen = choice[first]
    room = np.where(chosen == 0, 2, 1)
    to = np.cumsum(room) - room
    words = np.zeros(int(room.sum()), np.uint64)
    for selector in np.unique(chosen).tolist():
        own = chosen == selector
        if selector == 0:
            words[to[own]] = (values[first[own]] & np.uint64(0xFFFFFFFF)) << np.uint64(4)
            words[to[own] + 1] = (values[first[own]] >> np.uint64(32)) << np.uint64(4)
            continue
        shifts = (4 + WIDTHS[selector] * np.arange(COUNTS[selector])).astype(np.uint64)
        ids = values[first[own][:, None] + np.arange(COUNTS[selector])]
        words[to[own]] = np.bitwise_or.reduce(ids << shifts, axis=1) | np.uint64(selector)
    return words, to[np.searchsorted(first, starts)]


def unpack(words: np.ndarray) -> np.ndarray:
    """The values of packed words that begin and end with a block."""
    selectors = (words & np.uint64(15)).astype(np.int64)
    counts = COUNTS[selectors]
    escapes = np.flatnonzero(selectors == 0)
    counts[escapes[1::2]] = 0
    to = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors).tolist():
        if selector == 0:
            low, high = words[escapes[::2]] >> np.uint64(4), words[escapes[1::2]] >> np.uint64(4)
            out[to[escapes[::2]]] = low | high << np.uint64(32)
            continue
        own = selectors == selector
        shifts = (4 + WIDTHS[selector] * np.arange(COUNTS[selector])).astype(np.uint64)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        out[to[own][:, None] + np.arange(COUNTS[selector])] = words[own][:, None] >> shifts & mask
    return out


class IdEncoder:
    """The ids that a tokenizer file gives a text, as bytes of little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_file(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        ids = lambda text: self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids
        # Where white space only separates, words encode alone and are remembered.
        self.separate = ids("a b\nc") == ids("a") + ids("b") + ids("c")
        self.ids, self.model = ids, self.library.model
        self.letters = self._letters_before_merging() if self.separate else {}
        self.words: Memo[str, bytes] = Memo(self._work_out)

    def _letters_before_merging(self) -> dict[int, str]:
        """What each plain letter becomes before pieces merge; empty unless letters stay together, apart from marks."""
        normalizer, splitter = self.library.normalizer, self.library.pre_tokenizer
        if normalizer is None or splitter is None or any(t.content.isalpha() for t in self.library.get_added_tokens_decoder().values()):
            return {}
        parts = lambda text: [part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]
        table = {ord(c): "".join(parts(c)) for c in LETTERS}
        apart = all(self.ids("ab" + 2 * mark) == self.ids("ab") + self.ids(2 * mark) for mark in MARKS)
        return table if apart and parts(LETTERS) == [LETTERS.translate(table)] else {}

    def _work_out(self, text: str) -> bytes:
        found = PLAIN_WORD.fullmatch(text) if self.letters else None
        if found is None:
            return array("I", self.ids(text)).tobytes()
        letters, marks = found.groups()
        if marks:
            return self.words[letters] + self.words[marks]
        # Merging alone takes a third of the time of the library's whole way.
        return array("I", [token.id for token in self.model.tokenize(letters.translate(self.letters))]).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, UNBROKEN.findall(text))) if self.separate else self.words.work_out(text)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> IdEncoder:
    """The encoder of a tokenizer file, loaded once per process."""
    return IdEncoder(tokenizer_json)


_FILE = "shard int, file string, documents long, ids long"


def _write_shard(folder: str, tokenizer_json: str, end_id: int):
    """Encode the documents of a partition into one file and describe it in one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, shard = encoder(tokenizer_json), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        system, path = open_folder(folder)
        name, out = attempt_name(f"{shard:06d}"), None
        doc_ids, lengths, blocks, held, n_held, n_words = [], [], [], [], 0, 0

        def flush(n: int) -> None:
            nonlocal held, n_held, n_words
            values = np.frombuffer(b"".join(held), "<u4")
            words, first = pack(values[:n].astype(np.uint64))
            out.write(words.astype("<u8").tobytes())
            blocks.append(first + n_words)
            n_words += len(words)
            held, n_held = [values[n:].tobytes()], len(values) - n

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if out is None:
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{name}")
                    out.write(MAGIC)
                data = own.encode(text.as_py() or "") + end
                doc_ids.append(doc_id)
                lengths.append(len(data) // 4)
                held.append(data)
                n_held += len(data) // 4
                if n_held >= STEP:
                    flush(n_held // BLOCK * BLOCK)
        if out is None:
            return
        flush(n_held)
        for numbers in (doc_ids, lengths, np.concatenate(blocks), [len(doc_ids), sum(lengths), n_words]):
            out.write(np.asarray(numbers, "<i8").tobytes())
        out.close()
        row = {"shard": shard, "file": name, "documents": len(doc_ids), "ids": sum(lengths)}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and write their ids, each document closed by ``end_id``, in ascending order of document id.

    Returns the manifest: ``shard`` (files in this order hold ascending ids),
    ``file``, ``documents``, ``ids`` and ``start`` (ids in all files before).  Only
    files in the manifest belong to the output; a lost or repeated task leaves
    others behind.  A null text counts as empty.  Rows that share an id follow
    each other, ordered by text.  The id column holds whole numbers without null.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    manifest = stored(rows.mapInArrow(_write_shard(folder, tokenizer_json, end_id), _FILE), "token-manifest")
    # One row a file, so one task orders them easily.
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    return manifest.withColumn("start", F.coalesce(before, F.lit(0)))


def _read_shard(folder: str):
    """Decode a file a step at a time, so memory holds its document list and one step of ids."""

    def documents(name: str, start: int) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        with system.open_input_file(f"{path}/{name}") as f:
            size = f.size()
            read = lambda n, at, kind="<i8": np.frombuffer(f.read_at(n * 8, at), kind)
            if f.read_at(len(MAGIC), 0) != MAGIC:
                raise ValueError(f"{name}: not a token file")
            n_docs, n_ids, n_words = read(3, size - 24).tolist()
            n_blocks = -(-n_ids // BLOCK)
            tail = size - 24 - 8 * (2 * n_docs + n_blocks)
            doc_ids, lengths, blocks = read(n_docs, tail), read(n_docs, tail + 8 * n_docs), read(n_blocks, tail + 16 * n_docs)
            ends, sums, doc = np.cumsum(lengths), np.zeros(n_docs, np.int64), 0
            for block in range(0, n_blocks, STEP // BLOCK):
                a, last = int(blocks[block]), block + STEP // BLOCK
                b = int(blocks[last]) if last < n_blocks else n_words
                ids = memoryview(unpack(read(b - a, len(MAGIC) + 8 * a, "<u8")).astype("<u4").tobytes())
                done, upto = block * BLOCK, min(last * BLOCK, n_ids)
                while doc < n_docs:
                    begin = max(int(ends[doc] - lengths[doc]), done)
                    sums[doc] = zlib.crc32(ids[4 * (begin - done) : 4 * (min(int(ends[doc]), upto) - done)], int(sums[doc]))
                    if ends[doc] > upto:
                        break
                    doc += 1
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc_ids, ends - lengths + start, lengths, sums)], ["id", "start", "n_tokens", "ids_crc32"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from documents(row["file"], row["start"])

    return run


def read_token_files(manifest: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Each document of the files: id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    files = manifest.select("file", "start").repartitionByRange(max(1, manifest.count()), "file")  # a task for each file
    return files.mapInArrow(_read_shard(folder), "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_json: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token ids of the table ``documents`` and describe every document as read back from the files."""
    folder = shared_folder(spark, "token-files")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, folder, tokenizer_json or tokenizer_file("word_bpe_49k.json"), end_id), folder)
