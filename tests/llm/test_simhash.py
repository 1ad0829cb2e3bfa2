import itertools

import numpy as np
import pytest
import xxhash

from panelcast.llm import jobs, pigeonhole, simhash
from panelcast.runtime.bounded import create_local_dataframe
from tests.helpers import read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents,
    generate_text,
    split_words,
)


def compute_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    votes = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(1 << bit for bit, vote in enumerate(votes) if 2 * vote > len(hashes))


def brute_force_groups(texts):
    fingerprints = {doc_id: compute_fingerprint(text) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in itertools.combinations(texts, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return {doc_id: (fingerprints[doc_id], labels[doc_id]) for doc_id in texts}


def collect_simhash_groups(docs):
    rows_by_id = collect_by_id(
        simhash.near_duplicate_groups(docs), "fingerprint", "component_id"
    )
    return {
        doc_id: (bits % 2**64, group) for doc_id, (bits, group) in rows_by_id.items()
    }


def test_transitive_near_duplicates_match_brute_force(spark):
    texts = {i: generate_text(i % 4, 1_500 + i // 2) for i in range(60)}
    expected = brute_force_groups(texts)
    assert (
        collect_simhash_groups(make_documents(spark, list(texts.items()))) == expected
    )
    assert len({group for _, group in expected.values()}) < len(set(expected.values()))


def test_job_formats_fingerprints_as_16_hex_digits(spark, small_dir):
    reference = brute_force_groups(
        {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    )
    expected = {
        doc_id: (f"{bits:016x}", group) for doc_id, (bits, group) in reference.items()
    }
    assert (
        collect_by_id(
            jobs.simhash_groups(spark, small_dir), "fingerprint", "component_id"
        )
        == expected
    )


def test_handles_edge_case_documents(odd_docs, no_docs):
    expected = brute_force_groups(EDGE_CASE_TEXTS)
    assert collect_simhash_groups(odd_docs) == expected
    deduplicated = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    assert collect_by_id(deduplicated, "fingerprint") == {
        group: "extra" for _, group in expected.values()
    }
    assert simhash.drop_near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize(
    "distance, parts, bucket_limit",
    [(0, None, None), (2, None, None), (2, 2, 10), (4, 3, None)],
)
def test_finds_all_hamming_pairs_in_dense_clusters(
    spark, distance, parts, bucket_limit
):
    rng = np.random.default_rng(distance)
    centres = rng.integers(-(2**63), 2**63, 40)[rng.geometric(0.4, 600) % 40]
    flips = (rng.random((600, 64)) < 0.03) << np.arange(64)
    fingerprints = np.unique(centres ^ flips.sum(axis=1))
    df = create_local_dataframe(
        spark, enumerate(fingerprints.tolist()), "id long, fingerprint long"
    )
    within_distance = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance
    )
    actual = pigeonhole.find_hamming_pairs(df, distance, parts, bucket_limit).collect()
    assert (
        sorted(map(list, actual)) == np.argwhere(np.tril(within_distance, -1)).tolist()
    )


def test_thresholds_minimise_cost_with_full_recall():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 50)).cumsum(axis=1)
    thresholds, cost = pigeonhole.allocate_thresholds(costs)
    choices = [
        t for t in itertools.product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1
    ]
    totals = np.array(
        [sum(costs[part, t + 1] for part, t in enumerate(c)) for c in choices]
    )
    assert cost == pytest.approx(totals.min(axis=0))
    assert list(map(tuple, thresholds.T)) == [choices[i] for i in totals.argmin(axis=0)]


def test_fingerprint_skips_bit_partition_with_hot_bucket():
    empty = np.empty(0, np.int64)
    skewed = pigeonhole.BitPartition(0xFF, 2, np.array([7]), np.array([5_000.0]), 1.0)
    uniform = [
        pigeonhole.BitPartition(0xFF << shift, 2, empty, empty, 1.0)
        for shift in (8, 16)
    ]
    costs = np.stack([part.costs(np.array([7, 200]), 2) for part in (skewed, *uniform)])
    hot_thresholds, cold_thresholds = pigeonhole.allocate_thresholds(costs)[
        0
    ].T.tolist()
    assert (
        hot_thresholds[0] == -1
        and sorted(hot_thresholds) == [-1, 0, 1]
        and cold_thresholds == [0, 0, 0]
    )


def test_correlated_bits_share_a_partition():
    same_parity = np.add.outer(np.arange(64), np.arange(64)) % 2 == 0
    masks = pigeonhole.group_bits(0.1 * same_parity + 0.15 * np.eye(64), 2)
    assert {mask % 2**64 for mask in masks} == {2**64 // 3, 2**64 // 3 * 2}
