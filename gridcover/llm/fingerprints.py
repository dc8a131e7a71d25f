"""Document fingerprints: bottom-k sketches of word-shingle hashes, as plain column expressions.

A sketch is the sorted array of the ``size`` smallest distinct hashes of a
text's shingles.  Sketches of the parts of a text or corpus merge into the
sketch of the whole, and two sketches estimate how alike their texts are, how
much of one lies in the other, and how many distinct shingles each has.  A
sketch shorter than ``size`` holds every shingle, so its estimates are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes kept; the standard error of a likeness J is sqrt(J * (1 - J) / SKETCH_SIZE).
SKETCH_SIZE = 128
SHINGLE_WORDS = 5
#: Hashes have 48 bits, which six bytes hold.
HASH_BITS = 48


def word_hash_array(text: Column) -> Column:
    """Hashes of the words of a text; a word is a run of anything but ASCII white space."""
    return F.transform(F.filter(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def shingle_hashes(words: Column, length: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``length`` word hashes; of the whole sequence if it is shorter; none without words."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - length), lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get(words, i + j) for j in range(length))), 64 - HASH_BITS))
    whole = F.array(F.shiftrightunsigned(F.xxhash64(words), 64 - HASH_BITS))
    return F.when(F.size(words) >= length, runs).when(F.size(words) > 0, whole).otherwise(F.array().cast("array<bigint>"))


def smallest(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    return F.slice(F.array_distinct(F.sort_array(hashes)), 1, size)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Sketch of the union of the shingles of two sketches."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets, 0 to 1; 1 for two texts without words."""
    union = merged(a, b, size)
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union))


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles."""
    largest = F.element_at(sketch, -1) / F.lit(float(1 << HASH_BITS))
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / largest)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1.

    1 if ``a`` has none; null if no hash of ``a`` lies in the range that the sketch of ``b`` covers.
    """
    covered = F.when(F.size(b) < size, a).otherwise(F.filter(a, lambda h: h <= F.element_at(b, -1)))
    return F.when(F.size(a) == 0, F.lit(1.0)).when(F.size(covered) > 0, F.size(F.array_intersect(covered, b)) / F.size(covered))


def as_text(sketch: Column) -> Column:
    """A sketch as a string, twelve hexadecimal digits per hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), ""))


def from_text(fingerprint: Column) -> Column:
    """The sketch that :func:`as_text` wrote."""
    digits = HASH_BITS // 4
    starts = F.when(F.length(fingerprint) > 0, F.sequence(F.lit(1), F.length(fingerprint), F.lit(digits))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.conv(F.substring(fingerprint, i, F.lit(digits)), 16, 10).cast("bigint"))


def with_sketch(docs: DataFrame, text_col: str, out_col: str, length: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> DataFrame:
    """Add the sketch of a text column, or replace a column of that name.

    A null or blank text has an empty sketch.  Texts of any length are read whole.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = docs.withColumn(out_col, word_hash_array(text))
    return words.withColumn(out_col, smallest(shingle_hashes(F.col(out_col), length), size))
