"""Exact top-k inner product search over vectors sorted by descending norm.

An SVD rotation concentrates most of the data's energy in a few leading coordinates (the head). By
Cauchy-Schwarz, an inner product is at most the product of the two norms, and at most the inner
product of the heads plus the product of the tail norms. The first bound stops a query's scan early
and the second prunes individual vectors. Remaining candidates are scored in exact integer arithmetic.

Vectors are partitioned into blocks by norm, and queries by hash. Each query first scans the block
with the largest norms, and its k-th score there determines which other blocks it needs to scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    size,
    spark_partition_id,
    sqrt,
    transform,
    when,
    xxhash64,
)

from panelcast.functions.literals import typed_literal
from panelcast.llm.arrays import ranges, run_offsets, single_chunk
from panelcast.llm.corpus import choose_group_count, deduplicate_by_key
from panelcast.runtime.workspace import stage

VALUES_PER_BLOCK = 1 << 21
# Only this many leading coordinates are rotated. The rest are included in the tail unrotated.
MAX_ROTATED_DIMENSIONS = 512
HEAD_ENERGY = 0.85
TILE_VECTORS = 256
TILE_QUERIES = 2_048
# Bounds are relaxed by this fraction of the product of the norms, well above any rounding error.
TOLERANCE = 1e-9
MAX_SCORE = 2**63 - 1
NO_THRESHOLD = -(2**63)
# A score that overflows a long is clamped, and ranked by these digits of its exact value.
DIGITS, DIGIT_BITS = ("high", "middle", "low"), 62
HIT_COLUMNS = ("query_id", "vec_id", "score", *DIGITS)
HITS_SCHEMA = ", ".join(f"{name} long" for name in HIT_COLUMNS)


def quantise(embedding: Column | str, scale: float = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; non-finite components become null."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))

    return transform(embedding, quantize_component)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    deduplicated = deduplicate_by_key(
        vectors.select("vec_id", "vector"), "vec_id", "vector"
    )
    with_norms = deduplicated.select(
        col("vec_id").cast("long"), "vector", sqrt(squared_norm).alias("length")
    )
    return with_norms.filter(col("length").isNotNull())


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded to the widest vector and at least ``dimensions``."""
    vectors = single_chunk(vectors)
    widths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), widths.max(initial=dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < widths[:, None]] = vectors.flatten()
    return matrix


def principal_axes(vectors: DataFrame, dimensions: int) -> tuple[np.ndarray, int]:
    """Return the leading coordinates' singular vectors (columns, by descending energy) and the head size."""

    def compute_gram_matrix(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            matrix = _to_padded_matrix(batch["vector"], dimensions).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    truncated = vectors.select(F.slice("vector", 1, dimensions).alias("vector"))
    partial_sums = truncated.mapInArrow(
        compute_gram_matrix, "cell long, product double"
    )
    flat_idx, values = partial_sums.groupBy("cell").sum("product").toArrow().columns
    gram = np.zeros((dimensions, dimensions))
    gram.flat[flat_idx.to_numpy()] = values.to_numpy()
    axes, energy, _ = np.linalg.svd(gram)
    return axes, int(np.searchsorted(np.cumsum(energy), HEAD_ENERGY * energy.sum())) + 1


class VectorBlock(NamedTuple):
    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    outlines: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, axes: np.ndarray, head_size: int) -> VectorBlock:
        """Build a block. Dot products of ``outlines`` (head, tail norm, tolerance) upper-bound scores."""
        exact = _to_padded_matrix(rows["vector"], len(axes))
        norms = rows["length"].to_numpy()
        rotated = np.hstack([exact[:, : len(axes)] @ axes, exact[:, len(axes) :]])
        tail_norms = np.linalg.norm(rotated[:, head_size:], axis=1)
        bound_vectors = np.column_stack(
            [rotated[:, :head_size], tail_norms, norms * TOLERANCE**0.5]
        )
        return cls(rows["vec_id"].to_numpy(), exact, norms, bound_vectors)


def _products(
    left: VectorBlock, rows: np.ndarray, right: VectorBlock, others: np.ndarray
) -> np.ndarray:
    """Compute exact scores and their ``DIGITS``, using Python integers where int64 could overflow."""
    scores = np.zeros((1 + len(DIGITS), len(rows)), np.int64)
    width = min(left.exact.shape[1], right.exact.shape[1])
    left_matrix = left.exact[:, :width]
    right_matrix = right.exact[:, :width]
    chunk_size = max(VALUES_PER_BLOCK // width, 1)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[0, chunk] = np.einsum(
            "ij,ij->i", left_matrix[rows[chunk]], right_matrix[others[chunk]]
        )
    for i in np.flatnonzero(left.lengths[rows] * right.lengths[others] > MAX_SCORE / 2):
        product = left_matrix[rows[i]].astype(object) @ right_matrix[others[i]].astype(
            object
        )
        scores[0, i] = min(max(product, NO_THRESHOLD), MAX_SCORE)
        if not NO_THRESHOLD < product < MAX_SCORE:
            upper, low = divmod(product, 1 << DIGIT_BITS)
            scores[1:, i] = *divmod(upper, 1 << DIGIT_BITS), low
    return scores


def scan_top_k(
    queries: VectorBlock,
    thresholds: np.ndarray,
    vectors: VectorBlock,
    k: int,
    skip_own: bool,
) -> pa.Table:
    """Return each query's top k hits that meet its threshold, given vectors sorted by descending norm."""
    thresholds = thresholds.copy()
    top_hits = np.empty((len(HIT_COLUMNS), 0), np.int64)
    for start in range(0, len(vectors.ids), TILE_VECTORS):
        active = np.flatnonzero(
            queries.lengths * vectors.lengths[start] * (1 + TOLERANCE) >= thresholds
        )
        if not len(active):
            break
        upper_bounds = (
            queries.outlines[active] @ vectors.outlines[start : start + TILE_VECTORS].T
        )
        min_scores = np.where(
            thresholds[active] == NO_THRESHOLD, -np.inf, thresholds[active]
        )
        query_idx, vector_idx = np.nonzero(upper_bounds >= min_scores[:, None])
        query_idx = active[query_idx]
        vector_idx = vector_idx + start
        scores = _products(queries, query_idx, vectors, vector_idx)
        is_hit = scores[0] >= thresholds[query_idx]
        if skip_own:
            is_hit &= queries.ids[query_idx] != vectors.ids[vector_idx]
        top_hits = np.hstack(
            [
                top_hits,
                np.vstack([query_idx, vectors.ids[vector_idx], scores])[:, is_hit],
            ]
        )
        top_hits = top_hits[
            :, np.lexsort((top_hits[1], *~top_hits[:1:-1], top_hits[0]))
        ]
        ranks = ranges(1, np.diff(run_offsets(top_hits[0])))
        thresholds[top_hits[0, ranks == k]] = top_hits[2, ranks == k]
        top_hits = top_hits[:, ranks <= k]
    return pa.table([queries.ids[top_hits[0]], *top_hits[1:]], list(HIT_COLUMNS))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own: bool = True,
    numbers_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top k inner products.

    Both inputs need a ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties
    go to the smaller id, and ``skip_own`` excludes matches with the query's own id. Rows with a null
    id, vector or component are dropped. For duplicate ids, the smallest vector is kept. Short and
    empty vectors are zero-padded, and a very high-dimensional one only reduces the rows per block.
    A product that overflows a long is ranked exactly, but its score is clamped to the long range.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, vectors = stage(
        _filter_valid_vectors(queries), "queries"
    ), _filter_valid_vectors(vectors)
    shape_aggs = [count("*"), F.max(size("vector"))]
    (query_count, query_width), (vector_count, vector_width) = (
        df.agg(*shape_aggs).first() for df in (queries, vectors)
    )
    dimensions = max(query_width or 1, vector_width or 1)
    rows_per_block = max(numbers_per_block // dimensions, 1)
    num_query_blocks = max(-(-query_count // rows_per_block), 1)

    partitioned = vectors.repartitionByRange(
        choose_group_count(vectors.sparkSession, vector_count, rows_per_block),
        desc("length"),
        "vec_id",
    )
    vectors = stage(partitioned.withColumn("block", spark_partition_id()), "vectors")
    max_norms = sorted(
        vectors.groupBy("block").agg(F.max("length").alias("longest")).collect()
    )
    axes, head_size = principal_axes(vectors, min(dimensions, MAX_ROTATED_DIMENSIONS))

    def search_block_pair(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        vector_rows = vector_rows.sort_by(
            [("length", "descending"), ("vec_id", "ascending")]
        )
        block = VectorBlock.of(
            vector_rows if len(query_rows) else vector_rows[:0], axes, head_size
        )
        tiles = [
            query_rows[i : i + TILE_QUERIES]
            for i in range(0, len(query_rows) + 1, TILE_QUERIES)
        ]
        return pa.concat_tables(
            scan_top_k(
                VectorBlock.of(tile, axes, head_size),
                tile["floor"].to_numpy(),
                block,
                k,
                skip_own,
            )
            for tile in tiles
        )

    def search_blocks(probes: DataFrame) -> DataFrame:
        group_keys = ["query_block", "block"]
        probes = probes.withColumn(
            "query_block", pmod(xxhash64("vec_id"), lit(num_query_blocks))
        )
        candidates = vectors.join(
            probes.select(*group_keys).distinct().toDF(*group_keys), "block"
        )
        cogrouped = probes.groupBy(*group_keys).cogroup(
            candidates.toDF(*candidates.columns).groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(search_block_pair, HITS_SCHEMA)

    initial_cols = {
        "floor": lit(NO_THRESHOLD),
        "block": lit(max_norms[0].block if max_norms else 0),
    }
    initial_hits = stage(search_blocks(queries.withColumns(initial_cols)), "first-hits")
    kth_score = when(count("*") == k, F.min("score")).alias("floor")
    thresholds = initial_hits.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
    candidate_blocks = F.filter(
        typed_literal(
            [row.asDict() for row in max_norms[1:]],
            "array<struct<block:int,longest:double>>",
        ),
        lambda block: col("length") * block["longest"] * (1 + TOLERANCE)
        >= col("floor"),
    )
    remaining_hits = search_blocks(
        queries.join(thresholds, "vec_id", "left")
        .withColumn("floor", coalesce("floor", lit(NO_THRESHOLD)))
        .withColumn("block", explode(candidate_blocks["block"]))
    )
    sort_keys = *map(desc, ("score", *DIGITS)), "vec_id"
    rank = row_number().over(Window.partitionBy("query_id").orderBy(*sort_keys))
    ranked = initial_hits.union(remaining_hits).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)
