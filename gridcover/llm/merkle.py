"""A Merkle manifest of a dataset: one root digest for all records, and a proof for each.

Records are leaves.  Within a group they follow their ids, and every run of
``fanout`` neighbours is hashed into a parent until one node is left, the
group's subroot.  The subroots, ordered by group, form a tree of their own,
which ends in the root.  Whoever holds the root and a record's proof can tell
whether the record was changed, without any other record.

Each level is one grouping: conditional aggregates spread the children of a
parent over ``fanout`` slot columns.  All slots joined and hashed give the
parent; the slots but one are that child's siblings.  The levels are then read
downwards, and every join meets each node once, so a group of any size spreads
over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcover.llm.storage import shared_folder, stored
from gridcover.operators.ordering import with_position

FANOUT = 3


def record_digest(*columns: Column | str) -> Column:
    """Hex SHA-256 of a record: each value as its byte count, a colon and its text; ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and the siblings of its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(path: Column) -> Column:
    """Hex SHA-256 of all siblings of a path, from the leaf up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Slot pivots from the lowest level up, each stored, for nodes (tree, i, digest, record); the last has one row a tree."""
    spread = [F.expr(f"max(CASE WHEN i % {fanout} = {s} THEN struct(digest, record) END) AS slot{s}") for s in range(fanout)]
    # Only the first parent of a tree can lack its second child without being the end of a longer row: a lone node.
    lone = "i = 0 AND slot1 IS NULL"
    digest = f"CASE WHEN {lone} THEN slot0.digest ELSE sha2({_joined(range(fanout))}, 256) END AS digest"
    left = (nodes.agg(F.max("i")).first()[0] or 0) + 1
    levels: list[DataFrame] = []
    while left > 1 or not levels:
        pivot = nodes.groupBy("tree", F.expr(f"i div {fanout} AS i")).agg(*spread).selectExpr("*", f"{lone} AS lone", digest)
        levels.append(stored(pivot, "merkle-level"))
        nodes, left = levels[-1].selectExpr("tree", "i", "digest", "CAST(NULL AS boolean) AS record"), -(-left // fanout)
    return levels


def _joined(slots: Sequence[int]) -> str:
    """SQL for the digests of some slots, one after the other."""
    return f"concat({', '.join(['""', *(f'coalesce(slot{s}.digest, "")' for s in slots)])})"


def _paths(tops: DataFrame, levels: list[DataFrame], fanout: int) -> DataFrame:
    """Carry (tree, i, path, ...) of the topmost nodes down to the lowest: each child gets its siblings before its parent's path."""
    children = []
    for s in range(fanout):
        siblings = f"struct({_joined(range(s))} AS left, {_joined(range(s + 1, fanout))} AS right)"
        path = f"CASE WHEN lone THEN path ELSE concat(array({siblings}), path) END"
        children.append(f"CASE WHEN slot{s} IS NOT NULL THEN struct(i * {fanout} + {s} AS i, slot{s}.digest AS digest, slot{s}.record AS record, {path} AS path) END")
    kept = [c for c in tops.columns if c not in ("tree", "i", "path")]
    for pivot in reversed(levels):
        rows = pivot.drop("digest").join(tops.select("tree", "i", "path", *kept), ["tree", "i"])
        tops = rows.selectExpr("tree", *kept, f"inline(array_compact(array({', '.join(children)})))")
    return tops


def manifest(docs: DataFrame, digest: Column | None = None, id_col: str = "doc_id", group_col: str = "source", keep: Sequence[str] = (), fanout: int = FANOUT) -> DataFrame:
    """The tree over all rows of ``docs``, as one row for each of them.

    Returns the id, the columns named in ``keep``, ``leaf`` (the row's digest;
    by default of all columns in their order), ``subroot``, ``root`` and
    ``path``, an array of (left, right) siblings from the leaf up.

    Rows follow their ids, null first, and rows of one id their digests, so
    repeated rows get leaves of their own and the root doesn't depend on the
    order in which rows are stored.  A null group comes before all others.  A
    lone node moves up as it is.  An empty table gives an empty result.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    quoted = {c: F.col(f"`{c}`") for c in docs.columns}
    leaf = record_digest(*quoted.values()) if digest is None else digest
    tree = F.coalesce(F.concat(F.lit("1"), quoted[group_col].cast("string")), F.lit("0"))
    record = F.struct(quoted[id_col].alias("id"), *(quoted[c].alias(f"kept{i}") for i, c in enumerate(keep)))
    shared_folder(docs.sparkSession, "merkle")  # a local session gets its folder for work tables here
    leaves = stored(docs.select(tree.alias("tree"), quoted[id_col].alias("id"), leaf.alias("digest"), record.alias("record")), "merkle-leaves")
    numbered = with_position(leaves, ["id", "digest"], ["tree"]).select("tree", (F.col("position") - 1).alias("i"), "digest", "record")
    levels = _levels(numbered, fanout)

    subroots = stored(levels[-1].select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("record")), "merkle-subroots")
    numbered = with_position(subroots.withColumn("name", F.col("record.tree")), ["name"]).select("tree", (F.col("position") - 1).alias("i"), "digest", "record")
    upper = _levels(numbered, fanout)
    top = upper[-1].select("tree", "i", F.expr("CAST(array() AS array<struct<left:string,right:string>>) AS path"), F.col("digest").alias("root"))
    groups = _paths(top, upper, fanout).select(F.col("record.tree").alias("tree"), F.lit(0).cast("long").alias("i"), "path", F.col("digest").alias("subroot"), "root")
    rows = _paths(stored(groups, "merkle-groups"), levels, fanout)
    return rows.select(F.col("record.id").alias(id_col), *(F.col(f"record.kept{i}").alias(c) for i, c in enumerate(keep)), F.col("digest").alias("leaf"), "subroot", "root", "path")
