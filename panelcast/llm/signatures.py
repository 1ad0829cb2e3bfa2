"""Task-level MinHash routines: compute signatures and find near-duplicate pairs within a block.

A signature stores one byte from each of several hundred MinHash values (Li and König, 2010). Eight
bytes form an LSH band, and texts that match on any whole band are candidate pairs. Their signatures
are then compared in batches, and a pair is pruned once the posterior probability that it meets the
threshold is negligible (Satuluri and Parthasarathy, 2012). The remaining pairs are verified using
the exact Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import ceil, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import (
    WordSpans,
    binary_column,
    lengths_to_offsets,
    column_bytes,
    mix64,
    ranges,
    run_offsets,
    split_words,
)

BAND_BYTES = 8
BATCH_BYTES = 32
POSTERIOR_GRID = 10_000
# Odd multiplier that mixes every bit of a MinHash value into its most significant byte.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SKETCH_FIELDS = "n_shingles long, digest binary, signature binary"


def _shingle_starts(
    words: np.ndarray, offsets: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded words, the shingle start indices into them, and shingle counts per text.

    Zeros are appended to each text so that a text shorter than a shingle still yields one.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - shingle_words + 1, 1), 0)
    padded = np.insert(words, offsets[1:].repeat(shingle_words - 1), 0)
    return (
        padded,
        ranges(offsets[:-1] + (shingle_words - 1) * np.arange(len(lengths)), counts),
        counts,
    )


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``miss_probability`` bounds both the probability that a pair at the threshold shares no band, and
    the posterior probability, under a uniform prior, that a pruned pair meets the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 50 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "the threshold is 50 to 100 percent, and a shingle has a word or more"
            )
        if not 0 < self.miss_probability < 1:
            raise ValueError("the miss probability lies between 0 and 1")

    @property
    def bands(self) -> int:
        band_match_prob = min(self.percent / 100, 0.99) ** BAND_BYTES
        return ceil(log(self.miss_probability) / log1p(-band_match_prob))

    @property
    def signature_bytes(self) -> int:
        return self.bands * BAND_BYTES

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum cumulative number of matching bytes needed to avoid pruning after each batch."""
        similarity = (np.arange(POSTERIOR_GRID) + 0.5) / POSTERIOR_GRID
        meets_threshold = similarity + 1 / POSTERIOR_GRID >= self.percent / 100
        # Different MinHash values still collide on the stored byte with probability 1/256.
        match_prob = similarity + (1 - similarity) / 256
        log_match = np.log(match_prob)
        log_mismatch = np.log1p(-match_prob)
        matches = 0
        min_matches = []
        for start in range(0, self.signature_bytes, BATCH_BYTES):
            compared = min(start + BATCH_BYTES, self.signature_bytes)
            while matches < compared:
                log_likelihood = (
                    matches * log_match + (compared - matches) * log_mismatch
                )
                posterior = np.exp(log_likelihood - log_likelihood.max())
                if (
                    posterior[meets_threshold].sum()
                    >= self.miss_probability * posterior.sum()
                ):
                    break
                matches += 1
            min_matches.append(matches)
        return min_matches

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct 64-bit shingle hashes, and per-text offsets."""
        words = WordSpans(pc.ascii_lower(texts))
        padded, starts, counts = _shingle_starts(
            words.hashes(self.seed), words.bounds, self.shingle_words
        )
        hashes = np.zeros(len(padded), np.uint64)
        for position in range(self.shingle_words):
            hashes[: len(padded) - position] += padded[position:]
            mix64(hashes)
        hashes = hashes.take(starts)
        offsets = lengths_to_offsets(counts).tolist()
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        distinct_idx = run_offsets(hashes, np.arange(len(counts)).repeat(counts))[:-1]
        return hashes.take(distinct_idx), np.searchsorted(distinct_idx, offsets)

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's distinct shingle count, 128-bit shingle set digest and signature."""
        hashes, offsets = self.shingle_hashes(texts)
        counts = np.diff(offsets)
        non_empty = np.flatnonzero(counts)
        starts = offsets[non_empty]
        row_offsets = np.arange(len(counts) + 1)
        digests = np.zeros((len(counts), 2), np.uint64)
        digests[non_empty] = np.add.reduceat(
            [hashes, mix64(hashes.copy())], starts, axis=1
        ).T
        signatures = np.zeros((len(counts), self.signature_bytes), np.uint8)
        signatures[non_empty] = (self._minima(hashes, starts) * HASH_MULTIPLIER >> 24).T
        return {
            "n_shingles": pa.array(counts),
            "digest": binary_column(digests, 2 * row_offsets),
            "signature": binary_column(signatures, self.signature_bytes * row_offsets),
        }

    def _minima(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each set's minimum under every permutation (multiplication by an odd factor)."""
        factors = (
            mix64(np.arange(1, self.signature_bytes + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        elements = hashes.astype(np.uint32)
        permuted = np.empty(len(hashes), np.uint32)
        minima = np.empty((len(factors), len(starts)), np.uint32)
        for factor, row in zip(factors, minima):
            np.minimum.reduceat(
                np.multiply(elements, factor, out=permuted), starts, out=row
            )
        return minima

    def survivors(
        self, signatures: np.ndarray, index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that share a band with row ``index`` and pass every pruning step."""
        bands = signatures.view(np.uint64)
        candidates = candidates[(bands[candidates] == bands[index]).any(axis=1)]
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            columns = slice(batch * BATCH_BYTES, (batch + 1) * BATCH_BYTES)
            matches += (
                signatures[candidates, columns] == signatures[index, columns]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def links(self, block: pa.Table) -> pa.Table:
        """Return enough verified edges ``(a, b)`` to span the block's connected components.

        Rows have ``doc_id``, ``text``, ``signature`` and their current ``component``. Pairs already
        in the same component are skipped, so a block of near-duplicates takes linear work.
        """
        block = block.sort_by("doc_id")
        ids = block["doc_id"].to_numpy()
        labels = block["component"].to_numpy().copy()
        signatures = column_bytes(block["signature"])[0].reshape(len(ids), -1).copy()
        shingle_sets = None
        edges = [np.empty((2, 0), np.int64)]
        for i in range(len(ids) - 1):
            unconnected = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            candidates = self.survivors(signatures, i, unconnected)
            if len(candidates):
                shingle_sets = shingle_sets or ShingleSets(
                    block["text"], self.shingle_words
                )
                intersection_sizes, union_sizes = shingle_sets.overlap(i, candidates)
                verified = candidates[
                    100 * intersection_sizes >= self.percent * union_sizes
                ]
                merged_labels, first_idx = np.unique(
                    labels[verified], return_index=True
                )
                labels[np.isin(labels, merged_labels)] = labels[i]
                edges.append(
                    np.stack(
                        [np.full(len(first_idx), ids[i]), ids[verified[first_idx]]]
                    )
                )
        return pa.table(dict(zip("ab", np.hstack(edges))))


class ShingleSets:
    """Exact shingle sets, dictionary-encoded rather than hashed, with one bit per shared shingle."""

    def __init__(self, texts: pa.ChunkedArray, shingle_words: int):
        words, offsets = split_words(pc.ascii_lower(texts))
        word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        padded, starts, counts = _shingle_starts(word_ids, offsets, shingle_words)
        shingles = np.zeros(len(starts), np.int64)
        for position in range(shingle_words):
            shingles, _ = pd.factorize(shingles << 32 | padded[starts + position])
        packed_pairs = pd.unique(np.arange(len(counts)).repeat(counts) << 32 | shingles)
        text_idx = packed_pairs >> 32
        shingles = packed_pairs & 0xFFFFFFFF
        self.sizes = np.bincount(text_idx, minlength=len(counts))

        is_shared = np.bincount(shingles) > 1
        shared_mask = is_shared[shingles]
        text_idx = text_idx[shared_mask]
        bit_idx = (is_shared.cumsum() - 1)[shingles[shared_mask]]
        self.bits = np.zeros((len(counts), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self.bits, (text_idx, bit_idx >> 6), 1 << (bit_idx & 63).astype(np.uint64)
        )

    def overlap(
        self, index: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the set at ``index`` with each candidate."""
        intersection_sizes = np.bitwise_count(
            self.bits[candidates] & self.bits[index]
        ).sum(axis=1, dtype=np.int64)
        return (
            intersection_sizes,
            self.sizes[index] + self.sizes[candidates] - intersection_sizes,
        )
