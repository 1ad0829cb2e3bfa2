"""Compress integer vectors to one byte per subvector, by product quantisation in exact arithmetic.

Vectors are split into equal-length subvectors, and each is replaced by the index of the nearest
centroid in its subspace's codebook. Codebooks are trained on all vectors with Lloyd's algorithm:
tasks sum the subvectors assigned to each centroid, and only the aggregates reach the driver.

The nearest-centroid search runs in the Walsh-Hadamard domain. For a subvector zero-padded to a
power-of-two length P, the transform needs only additions and subtractions and scales every squared
distance by exactly P. Squared differences are accumulated in ascending sequency order, and a
centroid is pruned once its partial distance exceeds the full distance of a promising candidate.

Rows with a null id, vector or component are dropped, and rows are deduplicated by id, keeping the
smallest vector. Short and empty vectors are zero-padded to the length of the longest, rounded up to
a multiple of the number of subspaces. An empty table gives empty codebooks and no rows. Sums that
could overflow 64 bits use Python's arbitrary-precision integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, size
from pyspark.sql.types import StructType

from panelcast.functions.literals import quote
from panelcast.llm.arrays import binary_column, run_offsets, single_chunk
from panelcast.llm.corpus import deduplicate_by_key
from panelcast.llm.shipping import broadcast_with_code
from panelcast.runtime.workspace import stage

NUM_SUBSPACES = 4
NUM_CENTROIDS = 256
NUM_ITERATIONS = 4
# Caps the size of the broadcast codebooks. Allows 256 centroids for 32,768-dimensional vectors.
MAX_CODEBOOK_NUMBERS = 1 << 23
TILE_ROWS = 256
# Number of times candidate centroids are pruned while scanning the coefficients.
ELIMINATIONS = 4
MAX_LONG = 2**63 - 1
SUMS_SCHEMA = "cell long, total decimal(38, 0), parts long"


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Return the unnormalised transform of each zero-padded row, in sequency order."""
    num_rows, dim = rows.shape
    coeffs = np.zeros((num_rows, 1, 1 << (dim - 1).bit_length()), rows.dtype)
    coeffs[:, 0, :dim] = rows
    while coeffs.shape[2] > 1:
        even, odd = coeffs[:, :, ::2], coeffs[:, :, 1::2]
        subbands = np.stack([even + odd, even - odd], axis=2)
        # Swap the subbands of every second band to preserve sequency order.
        subbands[:, 1::2] = subbands[:, 1::2, ::-1].copy()
        coeffs = subbands.reshape(num_rows, 2 * even.shape[1], even.shape[2])
    return coeffs[:, :, 0]


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each subvector's nearest centroid and the squared distance to it.

    Both inputs must already be Walsh-Hadamard transformed. Ties go to the lower index.
    """
    dim = parts.shape[1]
    first_block, *remaining_blocks = np.array_split(
        np.arange(dim), min(ELIMINATIONS, dim)
    )
    distances = sum((parts[:, i, None] - entries[:, i]) ** 2 for i in first_block)
    upper_bound = ((parts - entries[distances.argmin(axis=1)]) ** 2).sum(axis=1)
    row_idx, centroid_idx = np.nonzero(distances <= upper_bound[:, None])
    distances = distances[row_idx, centroid_idx]

    def find_best_candidates() -> np.ndarray:
        min_distances = np.minimum.reduceat(distances, run_offsets(row_idx)[:-1])
        min_idx = np.flatnonzero(distances == min_distances[row_idx])
        return min_idx[run_offsets(row_idx[min_idx])[:-1]]

    for block in remaining_blocks:
        for i in block:
            distances += (
                parts[:, i].take(row_idx) - entries[:, i].take(centroid_idx)
            ) ** 2
        upper_bound = np.minimum(
            upper_bound,
            ((parts - entries[centroid_idx[find_best_candidates()]]) ** 2).sum(axis=1),
        )
        keep_idx = np.flatnonzero(distances <= upper_bound[row_idx])
        row_idx, centroid_idx, distances = (
            row_idx[keep_idx],
            centroid_idx[keep_idx],
            distances[keep_idx],
        )
    best_idx = find_best_candidates()
    return centroid_idx[best_idx], distances[best_idx] // dim


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _split_subvectors(
    vectors: pa.Array | pa.ChunkedArray, parts: int, sub_dim: int
) -> np.ndarray:
    """Zero-pad and split vectors into an array indexed by [subspace, row, component]."""
    vectors = single_chunk(vectors)
    matrix = np.zeros((len(vectors), parts * sub_dim), np.int64)
    value_mask = (
        np.arange(parts * sub_dim) < vectors.value_lengths().to_numpy()[:, None]
    )
    matrix[value_mask] = vectors.flatten()
    return matrix.reshape(len(vectors), parts, sub_dim).swapaxes(0, 1)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` and indexed by [subspace, centroid, component]."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Return the digest of all components, formatted as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def decode(self, code: bytes) -> list[int]:
        """Reconstruct the quantised vector from its code."""
        return self.entries[np.arange(len(code)), list(code)].ravel().tolist()

    def assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each tile's subvectors, nearest centroids and distances, by subspace and row."""
        num_subspaces, _, sub_dim = self.entries.shape
        centroid_max_abs = _max_abs(self.entries)
        transformed = {}
        for start in range(0, len(vectors), TILE_ROWS):
            subvectors = _split_subvectors(
                vectors.slice(start, TILE_ROWS), num_subspaces, sub_dim
            )
            upper_bound = (
                num_subspaces
                * 2
                * (sub_dim * (_max_abs(subvectors) + centroid_max_abs)) ** 2
            )
            dtype = np.int64 if upper_bound <= MAX_LONG else object
            if dtype not in transformed:
                transformed[dtype] = [
                    walsh_hadamard(codebook) for codebook in self.entries.astype(dtype)
                ]
            subvectors = subvectors.astype(dtype)
            assignments = map(
                nearest_entries, map(walsh_hadamard, subvectors), transformed[dtype]
            )
            yield subvectors, *map(np.stack, zip(*assignments))


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by ``vec_id``, keeping all columns."""
    valid_df = vectors.filter(forall("vector", lambda component: component.isNotNull()))
    return deduplicate_by_key(valid_df, "vec_id", "vector")


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one Lloyd iteration: set each non-empty cluster's centroid to its mean, rounded down."""
    codebooks_bc = broadcast_with_code(vectors.sparkSession, codebooks)
    num_subspaces, num_centroids, sub_dim = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_subspaces * num_centroids, sub_dim), object)
        cluster_sizes = np.zeros(num_subspaces * num_centroids, np.int64)
        for batch in batches:
            for subvectors, indexes, _ in codebooks_bc.value.assign(batch["vector"]):
                cluster_ids = (
                    indexes + num_centroids * np.arange(num_subspaces)[:, None]
                ).ravel()
                order = np.argsort(cluster_ids)
                offsets = run_offsets(cluster_ids[order])
                unique_ids = cluster_ids[order[offsets[:-1]]]
                totals[unique_ids] += np.add.reduceat(
                    subvectors.reshape(-1, sub_dim)[order], offsets[:-1]
                )
                cluster_sizes[unique_ids] += np.diff(offsets)
        cells = np.flatnonzero(cluster_sizes.repeat(sub_dim))
        sums = pa.array(totals.ravel()[cells].tolist(), pa.decimal128(38, 0))
        yield pa.record_batch(
            {"cell": cells, "total": sums, "parts": cluster_sizes[cells // sub_dim]}
        )

    means = (
        vectors.select("vector")
        .mapInArrow(compute_partial_sums, SUMS_SCHEMA)
        .groupBy("cell")
        .agg(F.sum("total").alias("total"), F.sum("parts").alias("parts"))
        .selectExpr("cell", "(total - pmod(total, parts)) DIV parts AS mean")
        .toArrow()
    )
    codebooks_bc.unpersist()
    centroids = codebooks.entries.copy()
    centroids.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return Codebooks(centroids)


def fit_codebooks(
    vectors: DataFrame,
    parts: int = NUM_SUBSPACES,
    entries: int = NUM_CENTROIDS,
    num_iterations: int = NUM_ITERATIONS,
) -> Codebooks:
    """Train codebooks on a DataFrame with ``vec_id`` and an integer array column ``vector``.

    Centroids are initialised from the vectors with the smallest ids, so the codebooks are smaller
    if there are fewer vectors than ``entries``. The centroid of an empty cluster is left unchanged.
    """
    if parts < 1 or num_iterations < 0 or not 1 <= entries <= 256:
        raise ValueError(
            "there must be a part, 1 to 256 entries, and no negative number of rounds"
        )
    vectors = stage(filter_valid_vectors(vectors.select("vec_id", "vector")), "vectors")
    sub_dim = -(-(vectors.agg(F.max(size("vector"))).first()[0] or 1) // parts)
    if entries * parts * sub_dim > MAX_CODEBOOK_NUMBERS:
        raise ValueError(
            f"the codebooks would hold more than {MAX_CODEBOOK_NUMBERS} numbers"
        )
    seed_vectors = vectors.orderBy("vec_id").limit(entries).toArrow().sort_by("vec_id")
    codebooks = Codebooks(
        np.ascontiguousarray(_split_subvectors(seed_vectors["vector"], parts, sub_dim))
    )
    for _ in range(num_iterations):
        codebooks = _update_centroids(vectors, codebooks)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``vec_id``, the ``keep`` columns, ``code`` (a byte per subvector) and ``error``.

    Ties go to the lower index. ``error`` is the squared reconstruction error, or null if it
    overflows a long. Encoding fails if a vector is longer than the codebooks support.
    """
    valid_df = filter_valid_vectors(
        vectors.select("vec_id", *map(quote, keep), "vector")
    )
    schema = (
        StructType(valid_df.schema.fields[:-1])
        .add("code", "binary")
        .add("error", "long")
    )
    codebooks_bc = broadcast_with_code(vectors.sparkSession, codebooks)
    column_names = schema.names
    num_subspaces, num_centroids, sub_dim = codebooks.entries.shape

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if (
                not num_centroids
                or batch["vector"].value_lengths().to_numpy().max()
                > num_subspaces * sub_dim
            ):
                raise ValueError(
                    "the codebooks are empty, or were fitted on shorter vectors"
                )
            tiles = [tile[1:] for tile in codebooks_bc.value.assign(batch["vector"])]
            indexes, distances = map(np.hstack, zip(*tiles))
            codes = binary_column(
                indexes.T.astype(np.uint8), num_subspaces * np.arange(len(batch) + 1)
            )
            errors = distances.sum(axis=0)
            errors = pa.array(
                np.minimum(errors, MAX_LONG).astype(np.int64), mask=errors > MAX_LONG
            )
            yield pa.record_batch([*batch.columns[:-1], codes, errors], column_names)

    return valid_df.mapInArrow(encode, schema)
