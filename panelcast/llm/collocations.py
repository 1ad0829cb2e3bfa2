"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

All statistics are computed per language, with a null ``lang`` treated as ``und``. Phrases never
span punctuation or line breaks, and overlapping occurrences are all counted. Duplicate texts with
different ids are counted separately. See the package docstring for other input edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, pmod, row_number, xxhash64

from panelcast.functions.literals import array_sql
from panelcast.llm.chunks import (
    BOUNDARY_MODULUS,
    build_chunk_dictionary,
    find_frequent_ngrams,
)
from panelcast.llm.shuffles import salted_lookup, stage_and_release
from panelcast.runtime.session import shuffle_partitions
from panelcast.runtime.workspace import stage

MAX_WORDS = 5
MIN_COUNT = 100
LISTS_PER_MERGE = 256


def _drop_subsumed(candidates: DataFrame, max_words: int, percent: int) -> DataFrame:
    """Drop a phrase if a longer phrase containing it has at least ``percent`` of its count."""
    subphrase_exprs = (
        f"if(size(words) > {size} AND size(words) >= {start + size},"
        f" array_join(slice(words, {start + 1}, {size}), ' '), NULL)"
        for size in range(2, max_words + 1)
        for start in range(max_words - size + 1)
    )
    containing_counts = (
        candidates.selectExpr(
            "lang", f"explode(array({', '.join(subphrase_exprs)})) AS phrase", "a"
        )
        .filter("phrase IS NOT NULL")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    joined = candidates.join(containing_counts, ["lang", "phrase"], "left")
    return joined.filter(f"longer IS NULL OR 100 * longer < {percent} * a").drop(
        "longer"
    )


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score every two-way split of each phrase and keep the lowest-scoring one.

    In ``counts``, the empty phrase holds the language's total word count.
    """
    part_exprs = {
        "l": "substring_index(phrase, ' ', k)",
        "r": "substring_index(phrase, ' ', k - size(words))",
        "n": "''",
    }
    lookups = array_sql(
        f"named_struct('k', k, 'side', '{side}', 'part', array(lang, {expr}))"
        for side, expr in part_exprs.items()
    )
    parts = F.expr(
        f"inline(flatten(transform(sequence(1, size(words) - 1), k -> {lookups})))"
    )
    part_counts = counts.select(array("lang", "phrase").alias("part"), "count")
    aggs = (
        F.expr(f"max(count) FILTER (WHERE side = '{side}') AS {side}")
        for side in part_exprs
    )
    decimal_casts = {name: f"cast({name} AS decimal(19, 0))" for name in "anlr"}
    score = "(1000 * {a} * {n}) DIV ({l} * {r})".format(**decimal_casts)
    return (
        salted_lookup(
            candidates.select("lang", "phrase", "a", parts),
            part_counts,
            "part",
            "phrase",
        )
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "k")
        .agg(*aggs)
        .groupBy("lang", "phrase", "a")
        .agg(F.expr(f"min(struct({score} AS score, k, l, r, n)) AS cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")
    )


def score_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    subsumed_percent: int = 100,
    modulus: int = BOUNDARY_MODULUS,
) -> DataFrame:
    """Score each ``phrase`` of 2 to ``max_words`` words with count ``a >= min_count`` per language.

    For a two-way split, ``score`` is exactly ``floor(1000 * a * n / (l * r))``, where ``l`` and
    ``r`` are the counts of the two parts and ``n`` is the language's total word count. The
    lowest-scoring split is used, with ties going to the first. A phrase is dropped if a longer
    frequent phrase contains it and has at least ``subsumed_percent`` of its count, even if that
    phrase is also dropped. ``modulus`` controls the chunk size and does not affect the result.
    """
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    dictionary = stage_and_release(
        build_chunk_dictionary(docs, max_words - 1, modulus), "chunks"
    )
    totals = dictionary.groupBy("lang", lit("")).agg(
        F.sum(col("owned") * col("frequency"))
    )
    frequent = find_frequent_ngrams(dictionary, max_words, min_count)
    counts = stage_and_release(frequent.union(totals), "ngram-counts")
    candidates = counts.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    phrases = _drop_subsumed(
        candidates.filter("size(words) > 1"), max_words, subsumed_percent
    )
    return _score_weakest_splits(stage(phrases, "phrases"), counts)


def top_collocations(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` phrases per language, with a 1-based ``rank``.

    Phrases are ordered by descending score, then descending count, then byte order. They are ranked
    within hash buckets and merged in a tree reduction, so no task sorts an entire language.
    """
    order = desc("score"), desc("a"), "phrase"
    num_buckets = shuffle_partitions(scored.sparkSession)
    while True:
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(num_buckets))
        )
        ranked = scored.withColumn(
            "rank", row_number().over(bucket_window.orderBy(*order))
        )
        scored = ranked.filter(col("rank") <= limit)
        if num_buckets == 1:
            return scored.selectExpr(
                "lang", "bigint(rank) AS rank", "* EXCEPT (lang, rank)"
            )
        num_buckets = -(-num_buckets // LISTS_PER_MERGE)
