"""Exact set-similarity join of documents on their word shingles, with groups of linked documents.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join never compares all pairs:

1. Equal sets count once.  The shingles are dealt to tasks by hash, packed as
   arrays, and each task counts in how many different sets its shingles occur.
   A shingle of one set only can match nothing, so a set with more of those
   than the threshold lets it miss is done.
2. The others index a prefix of their shared shingles, rarest first.  Rare
   shingles are indexed alone.  Frequent ones say little alone, so they are
   indexed in pairs within small hashed classes; a class of ``c`` shingles
   then proves ``c - 1`` of them, and the prefix is extended until the proven
   number exceeds what may be missing.  Small sets index them alone.  Two
   sets above the threshold therefore always share an entry.
3. Within an index entry every set is verified against one hub, the set with
   the fewest shingles of its own.  Two other sets of the same hub are
   compared only if not both linked to it and if their sizes and their
   overlaps with the hub leave the threshold within reach.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.llm.components import connected_components
from gridcover.llm.storage import shuffle_width, stored
from gridcover.llm.words import fold, mix, shingle_sets

#: Shingles of at most this many different sets are indexed alone.
RARE_SETS = 8
#: A class of frequent shingles holds one of so many of a set's shingles, for sets of the smallest size of their band.
CLASS_SHINGLES = 16

#: A task hashes texts until it has about so many shingles, then sends them on.
DEALT_SHINGLES = 1 << 18
#: A task sorts the shingles it owns in so many ranges, one after another, as sorting takes several times their memory.
SORTED_RANGES = 16

_KEY = 16
_PACKED = "part int, keys binary, sizes binary, counts binary, shingles binary, sets binary"


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=_KEY).digest()


def _packed(part: np.ndarray, owner: np.ndarray, keys: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, sets: np.ndarray | None = None) -> Iterator[dict]:
    """One record per part: the sets in it, their sizes, how many shingles of each follow, those shingles and, once known, their set counts."""
    order = np.lexsort((owner, part))
    part, owner, shingles = part[order], owner[order], shingles[order]
    sets = np.zeros(0, np.int32) if sets is None else sets[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(part)], strict=True):
        firsts = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
        who = owner[a:b][firsts]
        yield {
            "part": int(part[a]), "keys": keys[who].tobytes(), "sizes": sizes[who].astype(np.int32).tobytes(),
            "counts": np.diff(firsts, append=b - a).astype(np.int32).tobytes(),
            "shingles": shingles[a:b].tobytes(), "sets": sets[a:b].tobytes(),
        }


def _unpacked(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """All records of a partition, joined: keys, sizes, counts of the entries, then their shingles and set counts."""
    joined = {name: bytearray() for name in ("keys", "sizes", "counts", "shingles", "sets")}
    for batch in batches:
        for name, values in joined.items():
            for value in batch.column(name):
                values += value.as_buffer()
    kinds = (f"S{_KEY}", np.int32, np.int32, np.uint64, np.int32)
    return tuple(np.frombuffer(v, dtype=kind) for v, kind in zip(joined.values(), kinds, strict=True))


def _records(records: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of a few records each, as a record may be large."""
    held: list[dict] = []
    for record in records:
        held.append(record)
        if len(held) == 64:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_PACKED_ARROW = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in ("keys", "sizes", "counts", "shingles", "sets"))])


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for found in shingle_sets(batch.column(1), words):
                sizes.append(len(found))
                keys.append(_set_key(found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary())], ["id", "n_shingles", "set_key"])

    return run


def _deal_shingles(words: int, parts: int):
    """Send every shingle of every set to the task that owns its hash."""

    def packed(found: list[np.ndarray]) -> Iterator[dict]:
        sizes = np.array([len(x) for x in found])
        keys = np.array([_set_key(x) for x in found], dtype=f"S{_KEY}")
        shingles = np.concatenate(found)
        yield from _packed((shingles % np.uint64(parts)).astype(np.int32), np.repeat(np.arange(len(found), dtype=np.int32), sizes), keys, sizes, shingles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[dict]:
            held, n = [], 0
            for batch in batches:
                for found in shingle_sets(batch.column(0), words):
                    if len(found):
                        held.append(found)
                        n += len(found)
                    if n >= DEALT_SHINGLES:
                        yield from packed(held)
                        held, n = [], 0
            if held:
                yield from packed(held)

        yield from _records(records(), _PACKED_ARROW)

    return run


def shared_shingles(shingles: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles that occur more than once, ascending, with the owner of each and the number of times it occurs."""
    found = [(shingles[:0], owner[:0], np.zeros(0, np.int32))]
    place = (shingles >> np.uint64(56)).astype(np.uint8) // np.uint8(256 // SORTED_RANGES)
    for i in range(SORTED_RANGES):
        here = np.flatnonzero(place == i)
        own = shingles[here]
        order = np.argsort(own, kind="stable")
        own = own[order]
        cuts = np.flatnonzero(np.diff(own, prepend=~own[:1]))
        runs = np.diff(cuts, append=len(own)).astype(np.int32)
        sets = np.repeat(runs, runs)
        shared = sets > 1
        found.append((own[shared], owner[here[order[shared]]], sets[shared]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _count_sets(parts: int):
    """Count the different sets of each shingle and send those of two or more on to the owner of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes, counts, shingles, _ = _unpacked(batches)
        if not len(keys):
            return
        _, first = np.unique(keys, return_index=True)  # equal sets send the same shingles; one entry stays
        if len(first) < len(keys):
            once = np.zeros(len(keys), bool)
            once[first] = True
            shingles = shingles[np.repeat(once, counts)]
            keys, sizes, counts = keys[once], sizes[once], counts[once]
        shingles, owner, sets = shared_shingles(shingles, np.repeat(np.arange(len(keys), dtype=np.int32), counts))
        to = np.frombuffer(np.ascontiguousarray(keys).tobytes(), dtype=np.uint64)[::2] % np.uint64(parts)
        yield from _records(_packed(to.astype(np.int32)[owner], owner, keys, sizes, shingles, sets), _PACKED_ARROW)

    return run


def _may_miss(size: int, percent: int) -> int:
    """Shingles that a set may lack in any set it links with."""
    return size - -(-percent * size // 100)


def _bands(size: int, percent: int) -> set[int]:
    """Powers of two that name the size classes of a set; two sets that can link share one."""
    return {size.bit_length(), (size * 100 // percent).bit_length()}


def index_entries(shingles: np.ndarray, sets: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Index entries of one set from its shared shingles, ordered rarest first; see the module's second step."""
    needed = _may_miss(size, percent) - (size - len(shingles)) + 1
    n_rare = int(np.searchsorted(sets, RARE_SETS, side="right"))
    if n_rare >= needed:
        return shingles[:needed]
    entries = [shingles[:n_rare]]
    frequent = shingles[n_rare:]
    for band in _bands(size, percent):
        classes = (1 << (band - 1)) // CLASS_SHINGLES
        if not classes:  # a small set has no shingle to spare
            alone = frequent[: needed - n_rare]
            entries.append(fold([alone, np.full(len(alone), band, np.uint64)]))
            continue
        cls = (mix(frequent) % np.uint64(classes)).astype(np.int64)
        # A shingle that is not the first of its class in the prefix proves one more.
        seen = np.zeros(len(frequent), bool)
        seen[np.unique(cls, return_index=True)[1]] = True
        proven = n_rare + np.cumsum(~seen)
        end = int(np.searchsorted(proven, needed)) + 1
        order = np.argsort(cls[:end], kind="stable")
        tokens, own = frequent[:end][order], cls[:end][order]
        step = 1
        while step < len(tokens):
            same = own[step:] == own[:-step]
            if not same.any():
                break
            a, b = tokens[:-step][same], tokens[step:][same]
            entries.append(fold([np.minimum(a, b), np.maximum(a, b), np.full(len(a), band, np.uint64)]))
            step += 1
    return np.concatenate(entries)


def _index_sets(percent: int):
    """Gather each set's shared shingles; index the sets that may still link with another."""
    schema = pa.schema([("set_key", pa.binary()), ("size", pa.int64()), ("shingles", pa.list_(pa.int64())), ("entries", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes, counts, shingles, sets = _unpacked(batches)
        if not len(keys):
            return
        keys, first, owner = np.unique(keys, return_index=True, return_inverse=True)
        owner = np.repeat(owner, counts)
        order = np.lexsort((shingles, sets, owner))
        shingles, sets = shingles[order], sets[order]
        ends = np.cumsum(np.bincount(owner, minlength=len(keys)))

        def records() -> Iterator[dict]:
            for i, size in enumerate(sizes[first].tolist()):
                a, b = int(ends[i - 1]) if i else 0, int(ends[i])
                if size - (b - a) <= _may_miss(size, percent):
                    entries = index_entries(shingles[a:b], sets[a:b], size, percent)
                    yield {"set_key": keys[i].ljust(_KEY, b"\0"), "size": size, "shingles": shingles[a:b].view(np.int64), "entries": np.unique(entries).view(np.int64)}

        yield from _records(records(), schema)

    return run


def _linked(common, size_a, size_b, percent: int):
    return 100 * common >= percent * (size_a + size_b - common)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets with the number of shingles they share and whether they link."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col("shingles").alias(f"shingles_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.withColumn("common", F.size(F.array_intersect("shingles_a", "shingles_b")))
    return both.select("a", "b", "common", _linked(F.col("common"), F.col("size_a"), F.col("size_b"), percent).alias("linked"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of linked sets that connect all sets which any links connect."""
    entries = sets.select("node", (F.col("size") - F.size("shingles")).alias("own"), F.explode("entries").alias("entry"))
    hubs = entries.groupBy("entry").agg(F.min(F.struct("own", "node")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    hubs = stored(hubs.select("entry", F.col("hub.node").alias("b")), "hubs")
    pairs = entries.join(hubs, "entry").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    stars = stored(_verified(pairs, sets, percent), "hub-pairs")

    # Sets that differ from the hub in the same numbers are compared once, as a class.
    numbers = sets.select(F.col("node").alias("a"), "size", F.size("shingles").alias("shared"))
    members = stored(stars.join(numbers, "a").select("a", "b", "size", "common", (F.col("shared") - F.col("common")).alias("other"), "linked"), "hub-members")
    names = ["size", "common", "other", "linked"]
    classes = members.groupBy("b", *names).agg(F.count("*").alias("n"))
    left = classes.select("b", *(F.col(c).alias(f"{c}_1") for c in [*names, "n"]))
    right = classes.select("b", *(F.col(c).alias(f"{c}_2") for c in names))
    reach = F.least("common_1", "common_2") + F.least("other_1", "other_2")
    first, second = (F.struct(*(f"{c}_{i}" for c in names)) for i in (1, 2))
    near = left.join(right, "b").where(
        ~(F.col("linked_1") & F.col("linked_2")) & (first <= second) & ((first != second) | (F.col("n_1") > 1)) & _linked(reach, F.col("size_1"), F.col("size_2"), percent)
    )
    side = lambda i, name: members.select("b", F.col("a").alias(name), *(F.col(c).alias(f"{c}_{i}") for c in names))
    rest = near.drop("n_1").join(side(1, "x"), ["b", *(f"{c}_1" for c in names)]).join(side(2, "y"), ["b", *(f"{c}_2" for c in names)])
    rest = rest.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    return stars.where("linked").select("a", "b").union(_verified(rest, sets, percent).where("linked").select("a", "b"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets reach a Jaccard similarity of ``percent`` / 100.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that links reach from it, itself included.

    A text with fewer than ``words`` words has one shingle, the whole
    sequence.  A null or blank text has none and links with nothing.  Rows
    that share an id count as one document.  A row with a null id gets the
    smallest id of its group, null if there is none.  Only the two named
    columns are read; an empty table gives an empty result.  ``percent`` is
    an integer from 50 to 100.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    spark, parts = docs.sparkSession, shuffle_width(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    light = stored(rows.mapInArrow(_describe(words), f"id {kind}, n_shingles long, set_key binary"), "shingle-sets")
    nodes = stored(light.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("node")), "distinct-sets")

    dealt = rows.select("text").mapInArrow(_deal_shingles(words, parts), _PACKED)
    counted = dealt.repartitionById(parts, "part").mapInArrow(_count_sets(parts), _PACKED)
    indexed = counted.repartitionById(parts, "part").mapInArrow(_index_sets(percent), "set_key binary, size long, shingles array<long>, entries array<long>")
    indexed = stored(indexed, "indexed-sets")
    sets = stored(indexed.join(nodes, "set_key").where("node is not null").drop("set_key"), "candidate-sets")

    # Rows with one id may have different sets; the id joins them.
    same_id = light.where("n_shingles > 0").join(nodes, "set_key").where("id <> node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    repeated = light.where("id is not null").groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("id").alias("a"))
    links = _links(sets, percent).union(same_id.join(repeated, "a").select("a", "b"))
    groups = connected_components(links)
    named = nodes.join(groups, nodes["node"] == groups["node"], "left").select("set_key", F.coalesce("component", nodes["node"]).alias("component_id"))
    named = stored(named, "set-components")
    out = light.join(named, "set_key", "left")
    return out.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows that stay, with all their columns, when each group of similar documents keeps the one with the smallest id.

    Rows with a null id always stay, as nothing tells them apart.
    """
    groups = similar_documents(docs, id_col, text_col, words, percent)
    others = stored(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), "similar-documents")
    return docs.join(others, id_col, "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles, over the table ``documents``."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=3, percent=90)
