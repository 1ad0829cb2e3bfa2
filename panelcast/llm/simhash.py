"""Near-duplicate detection using SimHash.

A fingerprint bit is set if it is set in more than half of the XXH64 hashes of a text's word
shingles, counting duplicates, after ASCII lowercasing; a tie leaves it unset. A text shorter than a
shingle counts as one shingle. A text with no words has fingerprint zero and is matched like any
other. See the package docstring for how invalid rows are handled. Fingerprints are deduplicated
before the search, so a group of exact duplicates costs the same as one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from panelcast.llm.arrays import lengths_to_offsets, list_column, ranges, split_words
from panelcast.llm.components import connected_components
from panelcast.llm.corpus import map_slices, select_texts, join_doc_results
from panelcast.llm.pigeonhole import find_hamming_pairs
from panelcast.llm.shuffles import salted_lookup
from panelcast.runtime.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHINGLES_PER_STEP = 16_384


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all space-joined shingles and the shingle count per text."""
    words, offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - shingle_words + 1, 1), 0)
    sizes = np.repeat(np.minimum(lengths, shingle_words), counts)
    flat_words = words.take(ranges(ranges(offsets[:-1], counts), sizes))
    shingles = pc.binary_join(
        list_column(flat_words, lengths_to_offsets(sizes)), " "
    ).cast(pa.binary())
    hashes = np.empty(len(shingles), "<u8")
    for start in range(0, len(shingles), SHINGLES_PER_STEP):
        chunk = shingles.slice(start, SHINGLES_PER_STEP).to_numpy(zero_copy_only=False)
        digests = map(xxhash.xxh64_intdigest, chunk, repeat(HASH_SEED))
        hashes[start : start + len(chunk)] = np.fromiter(digests, np.uint64, len(chunk))
    return hashes, counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using a histogram per byte position."""
    histogram_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    byte_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(counts)).reshape(
            -1, 256
        )
        @ byte_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each document's ``doc_id`` and 64-bit ``fingerprint``, stored as a signed long."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _majority_bits(
                *_shingle_hashes(batch["text"], shingle_words)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return map_slices(
        select_texts(docs), fingerprint_batches, "doc_id long, fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's smallest id)."""
    fingerprints = stage(compute_simhashes(docs, shingle_words), "simhashes")
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct"
    )
    components = connected_components(find_hamming_pairs(distinct, max_distance))
    groups = distinct.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).select("fingerprint", coalesce("component", "id").alias("component_id"))
    labeled_docs = salted_lookup(fingerprints, groups, "fingerprint", "doc_id")
    return labeled_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = stage(
        groups.filter("doc_id != component_id").select("doc_id"), "near-duplicates"
    )
    return join_doc_results(docs, duplicate_ids, "left_anti").select("doc.*")
