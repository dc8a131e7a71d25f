"""How far the sources of a corpus differ in their use of words, language by language.

Every source gives each term of its language a smoothed probability.  The
divergence of two sources adds ``(p - q)**2 / (p + q)`` over all terms, in
integers, so results don't depend on the order of summing.

Most terms occur in few sources, and most pairs of sources lack most terms.
So each pair starts from the value it would have if no term occurred in either
source, and only the terms that do occur correct it:

* in one of the two: corrections per source and distinct probability;
* in both: a frequent-pattern tree.  A term's row is the list of its
  (source, probability) items in the order of sources, and rows with a common
  beginning share a path.  Each node corrects the pairs it forms with its
  ancestors once, times the number of terms that pass through it.

The tree is never held whole.  Its rows are sorted, so a task that reads them
in order meets each node's terms one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcover.llm.storage import stored
from gridcover.llm.terms import plain_blocks, term_array

#: Terms in fewer documents of a language are left out.
LEAST_DOCS = 10
#: A source's most telling terms to list.
TOP_TERMS = 10
#: Probabilities are whole numbers of this part.
SCALE = 1_000_000_000
_BLOCK_BYTES = 4 << 20
#: Tree items that a task corrects at once.
_ITEMS = 1 << 18


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, occurrences, documents) of each block of whole texts."""
    for batch in batches:
        begin = 0
        for data, offsets in plain_blocks(batch.column(2), _BLOCK_BYTES):
            n = len(offsets) - 1
            groups = pa.StructArray.from_arrays([batch.column(i).slice(begin, n) for i in (0, 1)], ["lang", "source"])
            begin += n
            terms, owner = term_array(data, offsets)
            if not len(terms):
                continue
            coded = terms.dictionary_encode()
            names = {g: i for i, g in enumerate(dict.fromkeys(zip(*(f.to_pylist() for f in groups.flatten()), strict=True)))}
            group = np.array([names[g] for g in zip(*(f.to_pylist() for f in groups.flatten()), strict=True)])
            kinds = len(coded.dictionary)
            # One number for (document, term); documents of a group lie apart, so those numbers are counted again by group.
            found, times = np.unique(owner * kinds + coded.indices.to_numpy(), return_counts=True)
            key = group[found // kinds] * kinds + found % kinds
            order = np.argsort(key, kind="stable")
            cuts = np.flatnonzero(np.diff(key[order], prepend=-1))
            keys = key[order][cuts]
            own = list(names)
            lang, source = (pa.array([g[i] for g in own], pa.string()).take(pa.array(keys // kinds)) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [lang, source, coded.dictionary.take(pa.array(keys % kinds)).cast(pa.string()), pa.array(np.add.reduceat(times[order], cuts)), pa.array(np.diff(cuts, append=len(key)))],
                ["lang", "source", "term", "n", "docs"],
            )


def miss(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term adds to a divergence."""
    return (p - q) * (p - q) // (p + q)


def _corrections(rows: pa.Table) -> dict[tuple[int, int], int]:
    """Sums over the tree's nodes and their ancestors, by (source, source), for sorted rows of one language."""
    items, sizes = rows["items"].combine_chunks(), rows["items"].combine_chunks().value_lengths().to_numpy()
    fields = dict(zip((f.name for f in items.type.value_type), items.flatten().flatten(), strict=True))
    source, p, zero = (fields[name].to_numpy() for name in ("s", "p", "zero"))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    depth = np.arange(len(source)) - np.repeat(starts, sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    # An item continues the node above it if the row above has the same item there and the same beginning.
    above = np.where(row > 0, starts[np.maximum(row - 1, 0)] + depth, -1)
    same = (row > 0) & (depth < sizes[np.maximum(row - 1, 0)])
    above = np.where(same, above, 0)
    differs = ~(same & (source == source[above]) & (p == p[above]))
    broken = np.cumsum(differs)
    own_start = np.repeat(starts, sizes)
    new = broken - broken[own_start] + differs[own_start] > 0
    # A node's multiplicity: the terms from its first row to the row before the next node at its depth or above.
    terms = np.concatenate(([0], np.cumsum(rows["terms"].to_numpy())))
    shared = np.bincount(row[~new], minlength=len(sizes))
    end = np.full(len(source), len(sizes))
    for d in range(int(depth.max(initial=-1)) + 1):
        stops = np.flatnonzero(shared <= d)
        at = np.flatnonzero(new & (depth == d))
        nxt = np.searchsorted(stops, row[at], side="right")
        end[at] = np.where(nxt < len(stops), stops[np.minimum(nxt, len(stops) - 1)], len(sizes))
    times = terms[end] - terms[row]
    width = int(source.max(initial=0)) + 1
    sums: dict[tuple[int, int], int] = {}
    for step in range(1, int(depth.max(initial=0)) + 1):
        node = np.flatnonzero(new & (depth >= step))
        up = node - step
        value = times[node] * (miss(p[node], p[up]) - miss(p[node], zero[up]) - miss(zero[node], p[up]) + miss(zero[node], zero[up]))
        pair = source[up] * width + source[node]
        order = np.argsort(pair, kind="stable")
        cuts = np.flatnonzero(np.diff(pair[order], prepend=-1))
        if len(cuts):
            for key, v in zip(pair[order][cuts].tolist(), np.add.reduceat(value[order], cuts).tolist(), strict=True):
                sums[divmod(key, width)] = sums.get(divmod(key, width), 0) + v
    return sums


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk the tree over sorted rows (lang, items, terms), a bounded number of items at a time."""
    for batch in batches:
        table, first = pa.Table.from_batches([batch]), 0
        reach = np.cumsum(table["items"].combine_chunks().value_lengths().to_numpy())
        langs = np.flatnonzero(np.append(True, table["lang"].to_numpy()[1:] != table["lang"].to_numpy()[:-1])) if len(table) else np.zeros(0, int)
        while first < len(table):
            fits = int(np.searchsorted(reach, (reach[first - 1] if first else 0) + _ITEMS, side="right"))
            same = int(np.searchsorted(langs, first, side="right"))
            last = max(first + 1, min(fits, int(langs[same]) if same < len(langs) else len(table)))
            sums = _corrections(table.slice(first, last - first))
            if sums:
                lang = table["lang"][first].as_py()
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(sums), pa.string()), "a": pa.array([k[0] for k in sums], pa.int64()),
                    "b": pa.array([k[1] for k in sums], pa.int64()), "value": pa.array(list(sums.values()), pa.int64()),
                })
            first = last


def _probability(n: str, total: str) -> str:
    """SQL for a smoothed probability; wide numbers keep it exact at any size."""
    return f"1 + (CAST({SCALE} AS decimal(10,0)) * CAST({n} + 2 AS decimal(20,0))) div CAST({total} + 2 * terms AS decimal(20,0))"


def _miss(p: str, q: str) -> str:
    return f"({p} - {q}) * ({p} - {q}) div ({p} + {q})"


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by their terms.

    Returns (lang, source, part, item, value, rank).  Part ``pair`` has every
    other source of the language with its divergence; part ``term`` has the
    terms that set the source apart most from its language, up to
    ``top_terms``.  Rank 1 is the largest value; items break ties.

    Each row counts as a document.  Null texts, languages and sources count as
    empty strings.  A source without terms is compared all the same; in a
    language where no term is in ``least_docs`` documents, all values are 0.
    An empty table gives an empty result.  Other columns are not read.
    """
    fields = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]
    rows = docs.select(*fields)
    counts = rows.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    spread = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("found"))
    kept = stored(spread.where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")

    # Sources and languages: few rows beside the terms, stored so that their size is known when they are joined.
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    by_source = kept.selectExpr("lang", "inline(found)").groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long").alias("s")
    zero = F.when(F.col("terms") > 0, F.expr(_probability("0", "total"))).alias("zero")
    groups = stored(groups.select("*", number, zero), "sources")

    items = kept.selectExpr("lang", "term", "lang_n", "inline(found)").join(groups, ["lang", "source"])
    items = stored(items.selectExpr("lang", "source", "s", "term", "n", f"{_probability('n', 'total')} AS p", "zero", f"{_probability('lang_n', 'lang_total')} AS q"), "term-probabilities")

    paths = items.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("s", "p", "zero"))).alias("items"))
    paths = paths.groupBy("lang", "items").agg(F.count("*").alias("terms"))
    tree = paths.repartitionByRange("lang", "items").sortWithinPartitions("lang", "items").mapInArrow(_tree_rows, "lang string, a long, b long, value long")
    single = items.groupBy("lang", "s", "p", "zero").agg(F.count("*").alias("times"))
    others = groups.selectExpr("lang", "s AS b", "zero AS other")
    single = single.withColumnRenamed("s", "a").join(others, "lang").where("a <> b")
    single = single.selectExpr("lang", "least(a, b) AS a", "greatest(a, b) AS b", f"times * ({_miss('p', 'other')} - {_miss('zero', 'other')}) AS value")
    left = groups.selectExpr("lang", "s AS a", "zero AS p", "terms")
    none = left.join(others, "lang").where("a < b").selectExpr("lang", "a", "b", f"CASE WHEN terms > 0 THEN terms * ({_miss('p', 'other')}) ELSE 0 END AS value")
    halves = stored(none.union(single).union(tree).groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), "source-pairs")
    both = halves.union(halves.selectExpr("lang", "b", "a", "value"))
    name = lambda key, out: groups.selectExpr("lang", f"s AS {key}", f"source AS {out}")
    pairs = both.join(name("a", "source"), ["lang", "a"]).join(name("b", "item"), ["lang", "b"]).selectExpr("lang", "source", "'pair' AS part", "item", "value")

    telling = items.where("p > q").selectExpr("lang", "source", "'term' AS part", "term AS item", f"{_miss('p', 'q')} AS value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(telling.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of the table ``documents`` within each language."""
    return audit_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
