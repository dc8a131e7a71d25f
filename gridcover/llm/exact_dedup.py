"""Exact deduplication through an extendible-hash index on shared files.

The index has one entry for each distinct text: its 64-bit key, its place in
the chain of different texts that share the key, its digest, the row that
stays and the size of the group.  Texts are told apart by comparing their
bytes, never by the key alone.  Entries lie in bucket files; a directory maps
the leading bits of a key to its bucket.  The directory doubles until no
bucket holds more than its capacity, and a bucket splits only where it is
overfull.  One task owns each bucket: it chains the entries of that range of keys
and writes them to one file.  A row finds its group through the directory, in the
chain of its key in that bucket.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcover.llm.storage import stored

#: Index entries a bucket may hold before it splits.
BUCKET_ENTRIES = 1_000_000
#: The directory has at most 2 ** MAX_DEPTH slots, which bounds it to a few megabytes.
MAX_DEPTH = 16

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _prefix(slot, depth, of_depth):
    """Leading ``depth`` bits of a slot of a directory of ``of_depth`` bits."""
    return F.floor(slot / F.pow(F.lit(2.0), F.lit(of_depth) - depth)).cast("int")


def directory(entries: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """(slot, bucket) for each used slot of the deepest directory, from entries with a ``slot`` column.

    A bucket is named ``<depth>-<leading bits>``.
    """
    slots = stored(entries.groupBy("slot").agg(F.count("*").alias("n")), "directory-slots")
    depth = 0
    while depth < MAX_DEPTH:
        fullest = slots.groupBy(_prefix(F.col("slot"), F.lit(depth), MAX_DEPTH)).agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0]
        if (fullest or 0) <= capacity:
            break
        depth += 1  # double the directory
    depths = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(depth))))
    depths = depths.withColumn("prefix", _prefix(F.col("slot"), F.col("depth"), MAX_DEPTH))
    fits = depths.groupBy("depth", "prefix").agg(F.sum("n").alias("held")).where((F.col("held") <= capacity) | (F.col("depth") == depth))
    own = depths.join(fits, ["depth", "prefix"]).groupBy("slot").agg(F.min("depth").alias("depth"))
    return own.select("slot", F.format_string("%02d-%05d", "depth", _prefix(F.col("slot"), F.col("depth"), MAX_DEPTH)).alias("bucket"))


def _slot(key: str = "key") -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int").alias("slot")


def text_index(rows: DataFrame, capacity: int = BUCKET_ENTRIES) -> tuple[DataFrame, DataFrame]:
    """Build the index of rows (id, text, key); returns its directory, and its entries as read from the bucket files."""
    # Copies collapse in the tasks that read them, so a group of any size sends few rows.
    entries = rows.groupBy("key", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = stored(entries.select("key", _slot(), F.sha2("text", 256).alias("digest"), "keep_id", "group_size"), "text-entries")
    slots = stored(directory(entries, capacity), "directory")
    owned = entries.join(F.broadcast(slots), "slot").drop("slot").repartition("bucket")
    chained = owned.withColumn("chain", F.row_number().over(Window.partitionBy("bucket", "key").orderBy("digest")))
    return slots, stored(chained, "text-index", partition_by=["bucket"])


def look_up(rows: DataFrame, slots: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to rows with ``key`` and ``digest``, from the bucket that the directory names."""
    placed = rows.withColumn("slot", _slot()).join(F.broadcast(slots), "slot").drop("slot")
    return placed.join(index.drop("chain"), ["bucket", "key", "digest"]).drop("bucket")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Find for every row the row that stays among those with the same text.

    Returns one row per input row: the id, ``keep_id`` (largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty.  Of repeated rows with the kept id one is
    kept; of a group with null ids only, one.  An empty table gives an empty
    result, and other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    slots, index = text_index(rows, capacity)
    # Numbering the rows once, in a stored table, tells repeated rows apart for good.
    light = stored(rows.select("id", "key", F.sha2("text", 256).alias("digest"), F.monotonically_increasing_id().alias("row")), "text-rows")
    found = look_up(light, slots, index)
    kept = F.col("id").eqNullSafe(F.col("keep_id"))
    repeated = stored(
        found.where(kept & (F.col("group_size") > 1)).groupBy("key", "digest").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-rows"
    )
    return found.join(repeated, ["key", "digest"], "left").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (kept & F.coalesce(F.col("row") == F.col("first"), F.lit(True))).alias("kept"), F.col("digest").alias("text_sha256")
    )


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns: one for each distinct text, that with the largest id."""
    found = exact_duplicates(docs, id_col, text_col).where("group_size > 1")
    # Ids and digests only, so that the table stays small beside the texts, which may then be joined where they lie.
    digest = F.unhex("text_sha256").alias("_digest")
    found = stored(found.select(F.col(id_col).alias("_id"), digest, F.col(id_col).eqNullSafe(F.col("keep_id")).alias("stays")), "found-duplicates")
    rows = docs.withColumn("_digest", F.unhex(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)))
    same = lambda other: rows[id_col].eqNullSafe(other["_id"]) & (rows["_digest"] == other["_digest"])
    others = stored(found.where("not stays").drop("stays"), "dropped-rows")
    again = stored(found.where("stays").groupBy("_id", "_digest").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-rows")
    single = rows.join(others, same(others), "left_anti")
    if not again.isEmpty():  # rows that share the id too; only one of them may stay
        repeated = rows.join(again, same(again), "left_semi").dropDuplicates([id_col, "_digest"])
        single = single.join(again, same(again), "left_anti").union(repeated)
    return single.drop("_digest")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates over the table ``documents``."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
