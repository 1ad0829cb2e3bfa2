"""Document fingerprints: bottom-k sketches of word shingles, using built-in Spark functions.

A sketch is the sorted array of a text's k smallest distinct shingle hashes. The k smallest hashes
across two sketches form the sketch of the union of their shingles. This is a uniform sample of the
union, which all estimates rely on. Estimates are exact for sets of fewer than k shingles.

Words are lowercased. A text shorter than the shingle size produces one shingle. A null text or a
text with no words produces the empty sketch, which is similar only to itself and is contained in
every sketch. See the package docstring for how input tables are handled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from panelcast.functions.literals import quote
from panelcast.llm.corpus import select_texts, extract_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "a sketch has at least two hashes, and a shingle at least one word"
        )

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(word: Column, index: Column) -> Column:
            return xxhash64(
                word, *(get(words, index + i) for i in range(1, shingle_words))
            )

        num_shingles = greatest(size(words) - (shingle_words - 1), lit(1))
        return transform(F.slice(words, 1, num_shingles), hash_shingle_at)

    return _bottom_k(_bind_once(extract_words(lower(text)), hash_shingles), k)


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union. Shingles that would span the two texts are not included."""
    return _bottom_k(concat(left, right), k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the merged sketch present in both inputs."""

    def overlap_fraction(sample: Column) -> Column:
        intersection = array_intersect(sample, array_intersect(left, right))
        return coalesce(try_divide(size(intersection), size(sample)), lit(1.0))

    return _bind_once(merge_sketches(left, right, k), overlap_fraction)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    If the ``reference`` sketch is full, only hashes up to its maximum can be checked. The result is
    null if the reference set is so much larger that no ``query`` hash falls in that range.
    """
    max_hash = coalesce(get(reference, k - 1), lit(2**63 - 1))
    num_comparable = size(F.filter(query, lambda value: value <= max_hash))
    containment = try_divide(size(array_intersect(query, reference)), num_comparable)
    return when(size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count from the k-th smallest hash (the KMV estimator)."""
    quantile = (
        get(hashes, k - 1).cast("decimal(20, 0)") + expr(f"{2**63 + 1}BD")
    ) / 2.0**64
    return coalesce((k - 1) / quantile, size(hashes).cast("double"))


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as 16 lowercase hex digits per hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's ``doc_id``, ``sketch`` and estimated ``distinct_shingles``."""
    hashes = sketch(col("text"), k, shingle_words)
    sketches = select_texts(docs).select("doc_id", hashes.alias("sketch"))
    return sketches.withColumn(
        "distinct_shingles", estimate_distinct_shingles(col("sketch"), k)
    )


def merge_sketches_by_key(df: DataFrame, key: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Merge into one ``sketch`` per ``key``, e.g. chapters by book or documents by source.

    Each task keeps only its k smallest hashes per key, so groups can be arbitrarily large.
    """
    hashes = df.select(
        col(quote(key)).alias("key"), explode_outer("sketch").alias("hash")
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k = hashes.distinct().withColumn("rank", rank).filter(col("rank") <= k)
    return (
        bottom_k.groupBy("key")
        .agg(sort_array(collect_list("hash")))
        .toDF(key, "sketch")
    )
