"""Find all 64-bit fingerprint pairs within a Hamming distance, by the general pigeonhole principle.

Split the bits into m partitions, and give partition i a threshold t_i >= -1. If the thresholds sum
to distance - m + 1, two fingerprints within the distance differ in at most t_i bits of some
partition. Any such allocation finds every pair, so each fingerprint uses the one with the fewest
estimated candidates. A threshold of -1 skips a partition where it falls in a hot bucket.

Buckets too large to verify are excluded from the index. A fingerprint that cannot avoid these
oversized buckets falls back to looking up every possible neighbour, which is also exact and has a
fixed cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, floor, lit, log2

BITS = 64
ALL_BITS = -1
# Shuffling a probe costs about as much as verifying this many candidates.
PROBE_COST = 8
# Track the sizes of up to this many of the largest buckets; assume the average size for the rest.
MAX_TRACKED_BUCKETS = 65_536
# A threshold above the even split is considered only if it needs at most this many probes.
OPTIONAL_PROBES = 1_024
CELLS_PER_STEP = 1 << 20


def _bit_mask(position: int) -> int:
    """Return a signed 64-bit mask with only the given bit set."""
    return -(1 << position) if position == BITS - 1 else 1 << position


def hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(math.comb(num_bits, num_flips) for num_flips in range(radius + 1))


def _hamming_ball(mask: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip up to ``radius`` bits of ``mask``, fewest flips first."""
    bits = [_bit_mask(position) for position in range(BITS) if mask >> position & 1]
    flip_masks = (
        sum(subset)
        for num_flips in range(radius + 1)
        for subset in combinations(bits, num_flips)
    )
    return np.fromiter(flip_masks, np.int64)


def _popcount(mask: int) -> int:
    return (mask % (1 << BITS)).bit_count()


def bit_covariance(fingerprints: DataFrame, num_fingerprints: int) -> np.ndarray:
    def count_cooccurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((BITS, BITS))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            ).astype(float)
            pair_counts += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(BITS * BITS), "pairs": pair_counts.ravel()}
        )

    counts_df = fingerprints.select("fingerprint").mapInArrow(
        count_cooccurrences, "cell long, pairs double"
    )
    joint_probs = np.zeros((BITS, BITS))
    for cell, pair_count in counts_df.groupBy("cell").sum("pairs").collect():
        joint_probs.flat[cell] = pair_count / max(num_fingerprints, 1)
    return joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())


def group_bits(covariance: np.ndarray, part_count: int) -> list[int]:
    """Greedily group the most correlated bits into masks of nearly equal width.

    This confines hot buckets to a few partitions, which the threshold allocation can skip.
    """
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    unassigned, masks = list(range(BITS)), []
    for part in range(part_count):
        selected = [max(unassigned, key=lambda bit: abs_corr[bit, unassigned].sum())]
        unassigned.remove(selected[0])
        while len(selected) < (BITS + part) // part_count:
            selected.append(
                max(unassigned, key=lambda bit: abs_corr[bit, selected].sum())
            )
            unassigned.remove(selected[-1])
        masks.append(sum(map(_bit_mask, selected)))
    return masks


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's minimum-cost thresholds, one row per partition, and their cost.

    ``costs[part, t + 1, fingerprint]`` is the cost of threshold t. The values of t + 1 must sum to
    distance + 1, which is a knapsack problem over the partitions.
    """
    part_count, num_budgets, num_fingerprints = costs.shape
    min_costs = np.full((num_budgets, num_fingerprints), np.inf)
    min_costs[0] = 0
    choices = np.zeros(costs.shape, np.int64)
    for part in range(part_count):
        options = [
            costs[part, : budget + 1] + min_costs[budget::-1]
            for budget in range(num_budgets)
        ]
        choices[part] = [option.argmin(axis=0) for option in options]
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(num_fingerprints, num_budgets - 1)
    thresholds = np.empty((part_count, num_fingerprints), np.int64)
    for part in reversed(range(part_count)):
        thresholds[part] = choices[part, remaining, np.arange(num_fingerprints)] - 1
        remaining -= thresholds[part] + 1
    return thresholds, min_costs[-1]


@dataclass(frozen=True)
class BitPartition:
    """A subset of bits and its bucket size per signature. Oversized buckets have infinite size."""

    mask: int
    radius: int
    signatures: np.ndarray
    sizes: np.ndarray
    usual_size: float

    def costs(self, fingerprints: np.ndarray, distance: int) -> np.ndarray:
        """Estimate the cost of each threshold from -1 to ``distance``, for every fingerprint."""
        probes = (
            fingerprints & self.mask ^ _hamming_ball(self.mask, self.radius)[:, None]
        )
        bucket_sizes = np.full(probes.shape, self.usual_size)
        if len(self.signatures):
            idx = np.searchsorted(self.signatures[:-1], probes)
            np.copyto(
                bucket_sizes, self.sizes[idx], where=self.signatures[idx] == probes
            )
        last_probe_idx = [
            hamming_ball_size(_popcount(self.mask), t) - 1
            for t in range(self.radius + 1)
        ]
        costs = np.full((distance + 2, len(fingerprints)), np.inf)
        costs[0] = 0
        costs[1 : self.radius + 2] = np.cumsum(bucket_sizes + PROBE_COST, axis=0)[
            last_probe_idx
        ]
        return costs


def _generate_probes(
    batch: pa.RecordBatch, mask: int, radius: int
) -> Iterator[pa.RecordBatch]:
    flip_masks = _hamming_ball(mask, radius)
    step = max(CELLS_PER_STEP // len(flip_masks), 1)
    for start in range(0, len(batch), step):
        ids, fingerprints = (
            column.to_numpy() for column in batch.slice(start, step).columns
        )
        signatures = ((fingerprints & mask)[:, None] ^ flip_masks).ravel()
        yield pa.record_batch(
            {
                "mask": np.full(len(signatures), mask, np.int64),
                "signature": signatures,
                "a": ids.repeat(len(flip_masks)),
                "sought": fingerprints.repeat(len(flip_masks)),
            }
        )


def _plan_probes(
    batch: pa.RecordBatch, partitions: list[BitPartition], distance: int
) -> Iterator[pa.RecordBatch]:
    fingerprints = batch["fingerprint"].to_numpy()
    thresholds, cost = allocate_thresholds(
        np.stack([part.costs(fingerprints, distance) for part in partitions])
    )
    needs_fallback = np.isinf(cost)
    thresholds[:, needs_fallback] = -1
    for part, radii in zip(partitions, thresholds):
        for radius in np.unique(radii[radii >= 0]).tolist():
            yield from _generate_probes(
                batch.filter(radii == radius), part.mask, radius
            )
    if needs_fallback.any():
        yield from _generate_probes(batch.filter(needs_fallback), ALL_BITS, distance)


def _build_index(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    mask = explode(array(*(lit(mask).cast("long") for mask in masks)))
    return fingerprints.withColumn("mask", mask).selectExpr(
        "*", "fingerprint & mask AS signature"
    )


def _largest_buckets(index_df: DataFrame) -> np.ndarray:
    """Collect sorted (mask, signature, size) rows, using a size histogram to cap the row count."""
    buckets_df = (
        index_df.groupBy("mask", "signature").count().filter(f"count > {PROBE_COST}")
    )
    log2_size = floor(log2("count"))
    histogram = sorted(buckets_df.groupBy(log2_size).count().collect())
    while sum(num_buckets for _, num_buckets in histogram) > MAX_TRACKED_BUCKETS:
        del histogram[0]
    rows = (
        buckets_df.filter(log2_size >= histogram[0][0]).collect() if histogram else []
    )
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def _choose_bit_partitions(
    fingerprints: DataFrame, distance: int, part_count: int | None, bucket_limit: int
) -> list[BitPartition]:
    """Choose bit partitions just wide enough that an average bucket holds about one fingerprint."""
    num_fingerprints = fingerprints.count()
    part_count = part_count or min(
        max(int(BITS / math.log2(num_fingerprints + 2)), 2), distance + 1
    )
    masks = group_bits(bit_covariance(fingerprints, num_fingerprints), part_count)
    tracked_buckets = _largest_buckets(_build_index(fingerprints, masks))
    partitions = []
    for mask in masks:
        _, signatures, sizes = tracked_buckets[tracked_buckets[:, 0] == mask].T
        allowed_radii = [
            t
            for t in range(distance + 1)
            if hamming_ball_size(_popcount(mask), t) <= OPTIONAL_PROBES
        ]
        radius = max(distance // part_count, *allowed_radii)
        sizes = np.where(sizes > bucket_limit, np.inf, sizes)
        partitions.append(
            BitPartition(
                mask,
                radius,
                signatures.copy(),
                sizes,
                num_fingerprints / 2 ** _popcount(mask),
            )
        )
    return partitions


def find_hamming_pairs(
    fingerprints: DataFrame,
    distance: int,
    part_count: int | None = None,
    bucket_limit: int | None = None,
) -> DataFrame:
    """Return id pairs ``(a, b)``, ``a > b``, whose fingerprints are within ``distance`` bits.

    ``fingerprints`` must be a staged table in which ``id`` and ``fingerprint`` are each unique.
    ``part_count`` (the number of bit partitions) and ``bucket_limit`` (the size above which a
    bucket is excluded from the index) affect only performance.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    fingerprints = fingerprints.select("id", "fingerprint")
    bucket_limit = bucket_limit or min(
        PROBE_COST * hamming_ball_size(BITS, distance), 2**62
    )
    partitions = _choose_bit_partitions(
        fingerprints, distance, part_count, bucket_limit
    )

    def emit_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_probes = max(
            hamming_ball_size(_popcount(part.mask), part.radius) for part in partitions
        )
        step = max(CELLS_PER_STEP // max_probes, 1)
        for batch in batches:
            for start in range(0, len(batch), step):
                yield from _plan_probes(batch.slice(start, step), partitions, distance)

    oversized_buckets = {
        part.mask: part.signatures[np.isinf(part.sizes)].tolist() for part in partitions
    }
    index_df = _build_index(
        fingerprints,
        list(oversized_buckets) + [ALL_BITS] * any(oversized_buckets.values()),
    )
    for mask, signatures in oversized_buckets.items():
        if signatures:
            index_df = index_df.filter(
                f"mask != {mask} OR signature NOT IN ({str(signatures)[1:-1]})"
            )
    return (
        fingerprints.mapInArrow(
            emit_probes, "mask long, signature long, a long, sought long"
        )
        .join(index_df, ["mask", "signature"])
        .filter(f"a > id AND bit_count(sought ^ fingerprint) <= {distance}")
        .select("a", col("id").alias("b"))
        .distinct()
    )
