import random
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import jobs, minhash
from panelcast.llm.arrays import column_bytes
from panelcast.llm.signatures import BATCH_BYTES, MinHash
from tests.helpers import read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents,
    split_words,
)

STRICT_MINHASH = MinHash(85)


def get_shingles(text, size=5):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(texts, percent):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in texts}


def groups(docs, *options):
    return collect_by_id(
        minhash.minhash_groups(docs, *options), "n_shingles", "component_id"
    )


def make_numbered_words(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(3)}"
    return " ".join(words)


def test_job_matches_brute_force(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")}
    expected = {
        key: (*row, row[1] == key)
        for key, row in brute_force_clusters(texts, 85).items()
    }
    actual = collect_by_id(
        jobs.minhash_dedup(spark, medium_dir), "n_shingles", "component_id", "kept"
    )
    assert actual == expected
    assert sum(kept for *_, kept in actual.values()) < len(set(texts.values()))


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    # Text 1 shares 85 of text 0's 100 shingles; text 3 shares 84 of text 2's 100.
    texts = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 89),
        make_numbered_words(500, 104),
        make_numbered_words(500, 88),
    ]
    texts += [make_numbered_words(1_000 + 7 * step, 104) for step in (3, 0, 4, 1, 2)]
    actual = groups(make_documents(spark, texts), STRICT_MINHASH)
    assert [actual[i][1] for i in range(9)] == [0, 0, 2, 3, 4, 4, 4, 4, 4]


@pytest.mark.parametrize("block_documents", [3, 512])
def test_many_documents_near_threshold_match_brute_force(spark, block_documents):
    rng = random.Random(0)
    texts = [make_numbered_words(0, 120)]
    while len(texts) < 150:
        texts.append(apply_random_edits(rng.choice(texts[:40]), rng.randint(1, 3), rng))
    rng.shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)), 85)
    assert 20 < len({label for _, label in expected.values()}) < 130
    assert (
        groups(make_documents(spark, texts), STRICT_MINHASH, block_documents)
        == expected
    )


@pytest.fixture
def steps(monkeypatch):
    """Record the number of documents per cell at each comparison step."""
    cell_sizes, original_links = [], minhash._links

    def record_cell_sizes(assignments, *args):
        cell_sizes.append(
            [size for _, size in assignments.groupBy("cell").count().collect()]
        )
        return original_links(assignments, *args)

    monkeypatch.setattr(minhash, "_links", record_cell_sizes)
    return cell_sizes


def test_templated_texts_cluster_correctly_with_linear_work(spark, steps):
    def fill_template(template, unique_words, count, start):
        return [
            f"{template} {make_numbered_words(start + 100 * n, unique_words)}"
            for n in range(count)
        ]

    # Forms have a pairwise Jaccard similarity of 100/124; only the last two are near-duplicates.
    forms = fill_template(make_numbered_words(0, 104), 12, 400, 10_000)
    forms.append(f"{forms[-1]} again")
    # Letters are connected only through their unfilled template, at exactly 85% similarity.
    letter_template = make_numbered_words(500, 106)
    letters = [
        *fill_template(letter_template, 18, 400, 100_000),
        *fill_template(letter_template, 19, 50, 200_000),
        letter_template,
    ]
    texts = forms + letters
    expected = brute_force_clusters(dict(enumerate(texts)), 85)
    assert len({label for _, label in expected.values()}) == 400 + 1 + 50
    assert groups(make_documents(spark, texts), STRICT_MINHASH, 10) == expected
    assert sum(map(sum, steps)) < 2 * len(texts)


def test_large_bucket_with_unmatched_anchor_takes_linear_work(spark, steps):
    rng = random.Random(1)
    texts = [
        make_numbered_words(0, 80),
        *(f"{make_numbered_words(0, 100)} {rng.random()}" for _ in range(2_000)),
    ]
    assert set(groups(make_documents(spark, texts), STRICT_MINHASH, 50).values()) == {
        (76, 0),
        (97, 1),
    }
    # Each document is in one cell, 1/8 are in a second as representatives, and the anchor is in 41 blocks.
    assert len(steps[0]) == 41 and max(steps[0]) < 100 and sum(steps[0]) < 2_350
    # Only the unmatched anchor is still compared with each block; blocks are not compared pairwise.
    assert len(steps[1]) < 45 and max(steps[1]) < 100 and sum(steps[1]) < 2_050


def test_posterior_bound_retains_pairs_at_threshold():
    p_match = 0.85 + 0.15 / 256
    assert (1 - 0.85**8) ** STRICT_MINHASH.bands <= STRICT_MINHASH.miss_probability
    for batch, min_matches in enumerate(STRICT_MINHASH.least_matches, 1):
        # Under a uniform prior, the posterior is a binomial tail with one more trial.
        trials = batch * BATCH_BYTES + 1
        pmf = [
            comb(trials, m) * p_match**m * (1 - p_match) ** (trials - m)
            for m in range(trials)
        ]
        assert sum(pmf[:min_matches]) < 1.1e-6 and sum(pmf[: min_matches + 1]) > 0.9e-6


def test_signatures_estimate_similarity_and_weak_candidates_are_pruned():
    shifts = [0, 20, 50, 300]
    sketch = STRICT_MINHASH.sketch(
        pa.array([make_numbered_words(shift, 1_004) for shift in shifts])
    )
    signatures = column_bytes(sketch["signature"])[0].reshape(4, -1).copy()
    exact_jaccard = [(1_000 - shift) / (1_000 + shift) for shift in shifts]
    assert (signatures == signatures[0]).mean(axis=1) == pytest.approx(
        exact_jaccard, abs=0.08
    )
    signatures[3, :8] = signatures[0, :8]
    assert STRICT_MINHASH.survivors(signatures, 0, np.arange(1, 4)).tolist() == [1, 2]


def test_handles_edge_case_documents(odd_docs, no_docs):
    expected = brute_force_clusters(EDGE_CASE_TEXTS, 80)
    assert groups(odd_docs) == expected and expected[1] == (0, 1)
    deduplicated = minhash.drop_minhash_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    assert collect_by_id(deduplicated, "text").keys() == EDGE_CASE_TEXTS.keys() - {
        9,
        2**62,
    }
    assert groups(no_docs) == {}


@pytest.mark.parametrize(
    "options", [{"percent": 0}, {"shingle_words": 0}, {"miss_probability": 0}]
)
def test_rejects_invalid_settings(options):
    with pytest.raises(ValueError):
        MinHash(**options)
