"""Score documents with a log-bilinear neural language model trained by noise-contrastive estimation.

Words are counted over all training documents.  The number of words with vectors
of their own grows with the square root of the training text; the rest share one
symbol.  The network predicts the next symbol from the two before it: the
context words' vectors, each through a matrix for its place, add up to a
predicted vector.  Symbols are the leaves of a tree of three levels, ordered by
the group of documents (such as a language) they occur in most and by frequency.
At each node on the way to a symbol, the products of the predicted vector with
the vectors of the node's branches give their probabilities, so a normalised
probability takes time with the cube root of the vocabulary.

All training text is read by Spark tasks that each train a copy of the network.
A table of their changes is then averaged, row by row, over the tasks that
changed the row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.llm.storage import stored
from gridcover.llm.words import word_blocks

#: Words with vectors of their own: so many times the square root of the training tokens, and at least so many.
WORDS_BY_ROOT = 20
LEAST_WORDS = 50_000
END, RARE = 0, 1
VECTOR = 24
#: Noise samples per training word that the objective stands for.
NOISE = 8
#: Small texts are read again until a copy has made about so many steps.
STEPS = 100
STEP_TOKENS = 200_000
RATE = 0.1
#: A task trains on at least so many tokens for each word, which bounds the table of changes by a share of the text.
TOKENS_A_WORD = 60
#: Rows of the network in one row of that table, and predictions worked out at once.
PIECE = 4096
CHUNK = 4096


@dataclass
class Network:
    """All vectors as rows of one array: context words, the matrices of both places, then the branches of each node.

    The first part of a predicted vector is always one, so that of a branch is its bias.
    """

    size: int
    width: int
    shares: np.ndarray
    rows: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray) -> Network:
        """A network that predicts every symbol by its count alone."""
        n = len(counts)
        width = next(w for w in range(2, n + 3) if w**3 >= n)
        leaves = np.zeros(width**3)
        leaves[:n] = counts
        levels = [leaves.reshape(-1, width**2).sum(axis=1).reshape(1, -1), leaves.reshape(-1, width).sum(axis=1).reshape(width, -1), leaves.reshape(-1, width)]
        shares = np.concatenate([x / np.maximum(x.sum(axis=1, keepdims=True), 1) for x in levels]).astype(np.float32)
        draw = np.random.default_rng(0)
        context = draw.normal(0, 0.3, (n, VECTOR))
        return cls(n, width, shares, np.concatenate([context, np.eye(VECTOR) * 0.5, np.eye(VECTOR), np.zeros((shares.size, VECTOR))]).astype(np.float32))

    def parts(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Views of the context words, both matrices and the branches by node."""
        a, b, c = self.size, self.size + VECTOR, self.size + 2 * VECTOR
        return rows[:a], rows[a:b], rows[b:c], rows[c:].reshape(*self.shares.shape, *rows.shape[1:])

    def predicted(self, two_back: np.ndarray, before: np.ndarray) -> np.ndarray:
        context, far, near, _ = self.parts(self.rows)
        out = (context @ far)[two_back] + (context @ near)[before] if len(before) > self.size else context[two_back] @ far + context[before] @ near
        out[:, 0] = 1
        return out

    def visits(self, symbols: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """(node, first, last, branches taken) for the nodes above sorted symbols."""
        w = self.width
        for first_node, under in ((0, w**3), (1, w**2), (1 + w, w)):
            nodes, branch = first_node + symbols // under, symbols // (under // w) % w
            bounds = np.concatenate([[0], np.flatnonzero(np.diff(nodes)) + 1, [len(nodes)]]).tolist()
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                if a < b:
                    yield int(nodes[a]), a, b, branch[a:b]

    def log_probabilities(self, two_back: np.ndarray, before: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """log10 probability of each symbol after the two before it."""
        order = np.argsort(symbols, kind="stable")
        predicted, branches = self.predicted(two_back[order], before[order]), self.parts(self.rows)[3]
        found = np.zeros(len(order), np.float32)
        for node, first, last, taken in self.visits(symbols[order]):
            used = np.flatnonzero(self.shares[node])
            vectors, bias, place = branches[node][used], np.log(self.shares[node][used])[:, None], np.searchsorted(used, taken)
            for a in range(first, last, CHUNK):
                b = min(a + CHUNK, last)
                scores = vectors @ predicted[a:b].T
                scores += bias
                scores -= scores.max(axis=0)
                own = scores[place[a - first : b - first], np.arange(b - a)]
                found[a:b] += own - np.log(np.exp(scores, out=scores).sum(axis=0))
        out = np.empty_like(found)
        out[order] = found / np.float32(np.log(10))
        return out

    def step(self, squares: np.ndarray, two_back: np.ndarray, before: np.ndarray, symbols: np.ndarray) -> None:
        """Change the rows by one adaptive gradient step; ``squares`` has the squared gradients of each row so far.

        The noise part of the objective is taken over all branches at once, the mean of endless noise samples.
        """
        order = np.argsort(symbols, kind="stable")
        two_back, before = two_back[order], before[order]
        context, far, near, branches = self.parts(self.rows)
        of_context, of_far, of_near, of_branches = self.parts(squares)
        predicted = self.predicted(two_back, before)
        back = np.zeros_like(predicted)

        def change(rows, held, at, gradient):
            held[at] += np.square(gradient).mean(axis=-1)
            rows[at] -= RATE * gradient / np.sqrt(held[at] + 1)[..., None]

        for node, first, last, taken in self.visits(symbols[order]):
            vectors, noise = branches[node], NOISE * self.shares[node]
            gradient = np.zeros_like(vectors)
            for a in range(first, last, CHUNK):
                b = min(a + CHUNK, last)
                # Gradient of -sum(data * log s(x) + noise * log s(-x)), s being the logistic function.
                miss = predicted[a:b] @ vectors.T
                np.exp(np.subtract(np.float32(np.log(NOISE)), miss, out=miss), out=miss)
                miss += 1
                np.reciprocal(miss, out=miss)
                at = np.arange(b - a), taken[a - first : b - first]
                data = miss[at] - 1
                miss *= noise
                miss[at] += data
                back[a:b] += miss @ vectors
                gradient += miss.T @ predicted[a:b]
            change(branches, of_branches, node, gradient)
        back[:, 0] = 0
        matrices = [context[two_back].T @ back, context[before].T @ back]
        gradient = np.zeros((VECTOR, self.size), np.float32)
        for words, matrix in ((two_back, far), (before, near)):
            for total, part in zip(gradient, matrix @ back.T, strict=True):
                total += np.bincount(words, part, self.size)
        seen = np.union1d(two_back, before)
        change(context, of_context, seen, gradient.T[seen])
        for rows, held, gradient in ((far, of_far, matrices[0]), (near, of_near, matrices[1])):
            change(rows, held, slice(None), gradient)


@dataclass
class Vocabulary:
    """The words with vectors of their own by ascending hash, with count and symbol."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    ends: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word, or the number of words held for others."""
        n = len(self.words)
        if not n:
            return np.zeros(len(hashes), np.int64)
        at = np.searchsorted(self.words, hashes)
        return np.where(self.words[np.minimum(at, n - 1)] == hashes, at, n)

    def sequences(self, places: np.ndarray, bounds: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
        """For each text its words and an end: the symbols two back, before and there, and where each text starts."""
        starts = bounds + np.arange(len(bounds))
        symbols = np.full(starts[-1], END)
        inner = np.arange(len(places)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        symbols[inner] = np.append(self.symbols, RARE)[places]
        before, two_back = np.full_like(symbols, END), np.full_like(symbols, END)
        before[1:], two_back[2:] = symbols[:-1], symbols[:-2]
        two_back[starts[:-1]] = END
        return (two_back, before, symbols), starts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch.column(0).dictionary_encode()
        names, code, first = groups.dictionary, groups.indices.to_numpy(zero_copy_only=False), 0
        found = []
        for hashes, bounds in word_blocks(batch.column(1)):
            n = len(bounds) - 1
            found.append((hashes, np.repeat(code[first : first + n], np.diff(bounds))))
            first += n
        if not found:
            continue
        hashes, owner = (np.concatenate(x) for x in zip(*found, strict=True))
        for g in np.unique(owner).tolist():
            words, n = np.unique(hashes[owner == g], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([names[g].as_py()] * len(words), pa.string()), pa.array(words.view(np.int64)), pa.array(n)], ["grp", "word", "n"])


def count_words(training: DataFrame) -> DataFrame:
    """(word, n, grp) over rows (grp, text): count of each word hash and the group that has it most."""
    counted = training.select(F.coalesce("grp", F.lit("")).alias("grp"), "text").mapInArrow(_count_words, "grp string, word long, n long")
    by_group = counted.groupBy("word", "grp").agg(F.sum("n").alias("n"))
    return stored(by_group.groupBy("word").agg(F.sum("n").alias("n"), F.max_by("grp", "n").alias("grp")), "word-counts")


def vocabulary(words: DataFrame, ends: int, tokens: int) -> Vocabulary:
    """The most frequent words, as many as the training tokens allow; symbols go by group, then by frequency."""
    most = max(LEAST_WORDS, int(WORDS_BY_ROOT * tokens**0.5))
    top = words.orderBy(F.desc("n"), "word").limit(most).toPandas()
    hashes, counts = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    symbols = np.empty(len(top), np.int64)
    symbols[np.lexsort((np.arange(len(top)), top["grp"].astype("category").cat.codes))] = np.arange(len(top)) + RARE + 1
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], counts[order], symbols[order], ends)


def _train_copy(vocab: Vocabulary, start: Network, passes: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        held, n = [], 0
        for batch in batches:
            for hashes, bounds in word_blocks(batch.column(0)):
                held.append(vocab.sequences(vocab.find(hashes), bounds)[0])
                n += len(held[-1][0])
                if n >= STEP_TOKENS:
                    yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
                    held, n = [], 0
        if held:
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(start, rows=start.rows.copy())
        squares = np.zeros(len(own.rows), np.float32)
        texts = blocks(batches)
        for _ in range(passes):
            texts = list(texts) if passes > 1 else texts  # only small texts are read again
            for text in texts:
                own.step(squares, *text)
        for a in range(0, len(squares), PIECE):
            changed = np.flatnonzero(squares[a : a + PIECE])
            if len(changed):
                moved = own.rows[a + changed] - start.rows[a + changed]
                yield pa.RecordBatch.from_arrays([pa.array([a // PIECE]), pa.array([changed.astype(np.int32).tobytes()]), pa.array([moved.tobytes()])], ["piece", "changed", "moved"])

    return run


def _mean_change(table: pa.Table) -> pa.Table:
    """Mean change of each row in a piece over the copies that changed it, added up in a fixed order."""
    total, copies = np.zeros((PIECE, VECTOR)), np.zeros(PIECE)
    for row in sorted(table.select(["copy", "changed", "moved"]).to_pylist(), key=lambda r: r["copy"]):
        at = np.frombuffer(row["changed"], np.int32)
        total[at] += np.frombuffer(row["moved"], np.float32).reshape(-1, VECTOR)
        copies[at] += 1
    mean = (total / np.maximum(copies, 1)[:, None]).astype(np.float32)
    return pa.table({"piece": table["piece"][:1], "moved": pa.array([mean.tobytes()])})


def train_network(training: DataFrame, vocab: Vocabulary, tokens: int) -> Network:
    """Train on all texts of a column; ``tokens`` is their number of words and ends."""
    counts = np.zeros(len(vocab.words) + 2)
    counts[vocab.symbols] = vocab.counts
    counts[[END, RARE]] = vocab.ends + 1, tokens - vocab.ends - vocab.counts.sum() + 1
    start = Network.untrained(counts)
    copies = max(1, tokens // (TOKENS_A_WORD * len(counts)))
    passes = max(1, round(STEPS * STEP_TOKENS * copies / max(tokens, 1))) if tokens < STEPS * STEP_TOKENS else 1
    trained = training.coalesce(copies).mapInArrow(_train_copy(vocab, start, min(passes, STEPS)), "piece long, changed binary, moved binary")
    changes = trained.withColumn("copy", F.spark_partition_id()).groupBy("piece").applyInArrow(_mean_change, "piece long, moved binary")
    rows = start.rows.copy()
    for piece, moved in changes.toLocalIterator():
        own = rows[piece * PIECE : (piece + 1) * PIECE]
        own += np.frombuffer(moved, np.float32).reshape(-1, VECTOR)[: len(own)]
    return replace(start, rows=rows)


def _score_rows(vocab: Vocabulary, network: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.append(np.log10(vocab.counts + 1), 0.0)
        sums = lambda values, bounds: np.diff(np.append(0.0, np.cumsum(values))[bounds])

        def log_scores(held: list[tuple[np.ndarray, ...]], lengths: list[np.ndarray]) -> np.ndarray:
            symbols = (np.concatenate(x) for x in zip(*held, strict=True))
            return sums(network.log_probabilities(*symbols).astype(float), np.append(0, np.cumsum(np.concatenate(lengths))))

        for batch in batches:
            out: list[list[np.ndarray]] = [[], [], [], [], []]
            held, lengths = [], []
            for hashes, bounds in word_blocks(batch.column(2)):
                places = vocab.find(hashes)
                symbols, starts = vocab.sequences(places, bounds)
                rare = places == len(vocab.words)
                found = (np.diff(starts), sums(~rare, bounds), sums(known[places], bounds) + np.log10(vocab.ends + 1), (hashes[rare], sums(rare, bounds)))
                for column, x in zip((0, 1, 2, 4), found, strict=True):
                    out[column].append(x)
                # Many texts at once, as every call visits all nodes of the tree.
                held.append(symbols)
                lengths.append(found[0])
                if sum(len(x[0]) for x in held) >= STEP_TOKENS:
                    out[3].append(log_scores(held, lengths))
                    held, lengths = [], []
            if held:
                out[3].append(log_scores(held, lengths))
            if not out[0]:
                continue
            n_tokens, n_known, base, score = (np.concatenate(x) for x in out[:4])
            ends = np.append(0, np.cumsum(np.concatenate([n for _, n in out[4]]))).astype(np.int32)
            rare_words = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([w for w, _ in out[4]]).view(np.int64)))
            arrays = [pa.array(n_tokens, pa.int64()), pa.array(n_known.astype(np.int64)), pa.array(base), pa.array(score), rare_words]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], ["id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])

    return run


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", group_col: str | None = "lang") -> DataFrame:
    """Train on the documents that are not held out and score all of them, whole.

    A text's tokens are its words and one end.  Returns one row per input row:
    the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability from word counts plus one)
    and ``score`` (log10 probability from the model).  Both take all words never
    seen in training as one.

    A null text counts as empty and has the end only.  ``group_col`` may hold
    nulls or be left out.  If nothing is left to train on, every token is unseen.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    group = F.col(group_col).cast("string") if group_col else F.lit("")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), group.alias("grp"), F.col(text_col).cast("string").alias("text"))
    training = rows.where(~F.col("held_out"))
    words, ends = count_words(training), training.count()
    n, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, kinds = n + ends, kinds + (ends > 0)
    vocab = vocabulary(words, ends, n)

    network = train_network(training.select("text"), vocab, n)
    scored = rows.select("id", "held_out", "text").mapInArrow(_score_rows(vocab, network), f"id {kind}, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-documents")

    # Rare words share one symbol by their counts; words seen once tell how much to leave for unseen ones.
    held = int(vocab.counts.sum())
    n_rare = n - ends - held
    once = words.where("n = 1").count() if n_rare else 0
    unseen = (min(once, n_rare) + 1) / (n_rare + 2) if n_rare else 1.0
    share = F.when(F.col("n").isNull(), F.lit(float(np.log10(unseen)))).otherwise(F.log10(F.col("n") * F.lit((1 - unseen) / max(n_rare, 1))))
    rare = scored.select("row", F.explode("rare").alias("word")).join(words.select("word", "n"), "word", "left").groupBy("row")
    rare = rare.agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_base"), F.sum(share).alias("more_score"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + zero("known") + int(ends > 0)).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + zero("more_base") - F.col("n_tokens") * F.lit(float(np.log10(n + kinds + 1)))).alias("base_score"), (F.col("score") + zero("more_score")).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the table ``documents``; a seventh of it, chosen by the id's checksum, is held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), held_out)
