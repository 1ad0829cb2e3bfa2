import random
import re
from collections import Counter, defaultdict

import pytest

from panelcast.llm import collocations, jobs
from panelcast.llm.chunks import build_chunk_dictionary, find_frequent_ngrams
from panelcast.llm.collocations import score_collocations, top_collocations
from panelcast.runtime.bounded import create_local_dataframe
from tests.helpers import read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
)


def count_ngrams(labelled_texts):
    counts = defaultdict(Counter)
    for lang, text in labelled_texts:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, 6):
                ngrams = zip(*(words[i:] for i in range(size)))
                counts["und" if lang is None else lang].update(ngrams)
    return counts


def brute_force_collocations(labelled_texts, min_count, limit, percent=100):
    rows = []
    for lang, freqs in sorted(count_ngrams(labelled_texts).items()):
        num_words = sum(count for ngram, count in freqs.items() if len(ngram) == 1)
        candidates = [
            ngram
            for ngram, count in freqs.items()
            if len(ngram) > 1 and count >= min_count
        ]
        subsumed = {
            ngram[start : start + size]
            for ngram in candidates
            for size in range(2, len(ngram))
            for start in range(len(ngram) - size + 1)
            if 100 * freqs[ngram] >= percent * freqs[ngram[start : start + size]]
        }
        scored = []
        for ngram in set(candidates) - subsumed:
            splits = [
                (freqs[ngram[:k]], freqs[ngram[k:]]) for k in range(1, len(ngram))
            ]
            scores = [
                1_000 * freqs[ngram] * num_words // (left * right)
                for left, right in splits
            ]
            min_score = min(scores)
            scored.append(
                (
                    " ".join(ngram),
                    freqs[ngram],
                    *splits[scores.index(min_score)],
                    num_words,
                    min_score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:limit], 1)]
    return rows


def generate_repetitive_texts(count):
    """Generate texts from a small vocabulary so phrases overlap, tie and contain one another."""
    rng = random.Random(0)
    parts = [
        "a ",
        "B ",
        "b\t",
        "é ",
        "É  ",
        "🙂 ",
        "～ ",
        "new york city ",
        "a a a a ",
        "x",
    ]
    parts = 6 * parts + list(".,;:!?\n\x0b\x0c\r")
    languages = ["en", "", "und", None]
    return [
        (rng.choice(languages), "".join(rng.choices(parts, k=3 * i)))
        for i in range(count)
    ]


def table(spark, labelled_texts):
    languages, texts = zip(*labelled_texts)
    return make_documents(spark, list(texts), lang=languages)


def test_job_matches_brute_force(spark, medium_dir):
    texts = [(row["lang"], row["text"]) for row in read_rows(medium_dir, "documents")]
    actual = jobs.mine_collocations(spark, medium_dir)
    assert actual.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {dtype for _, dtype in actual.dtypes} == {"string", "bigint"}
    assert sorted(actual.collect()) == brute_force_collocations(texts, 100, 2_000) != []


@pytest.mark.parametrize("modulus, percent, limit", [(1, 100, 10_000), (4, 60, 25)])
def test_handles_overlaps_ties_and_subphrases(spark, modulus, percent, limit):
    texts = generate_repetitive_texts(60)
    scored = score_collocations(table(spark, texts), 5, 3, percent, modulus)
    actual = sorted(top_collocations(scored, limit).collect())
    assert actual == brute_force_collocations(texts, 3, limit, percent)


def test_saturated_sieve_does_not_affect_counts(spark):
    texts = generate_repetitive_texts(40)
    actual = find_frequent_ngrams(
        build_chunk_dictionary(table(spark, texts), 4, 3), 5, 2, sieve_bits=64
    )
    counts = count_ngrams(texts).items()
    expected = [
        (lang, " ".join(ngram), n)
        for lang, freqs in counts
        for ngram, n in freqs.items()
        if n > 1
    ]
    assert sorted(actual.collect()) == sorted(expected)


def test_deduplicates_shared_passage_at_any_offset(spark):
    passage = generate_text("shared", 2_000)
    texts = [f"{generate_text(i, i)} {passage}" for i in range(20)]
    chunks = build_chunk_dictionary(make_documents(spark, texts), window=4).collect()
    assert (
        sum(row.owned * row.frequency for row in chunks) == sum(range(20)) + 20 * 2_000
    )
    assert sum(row.owned for row in chunks) < 2 * 2_000
    assert {len(row.text.split()) - row.owned for row in chunks} == {0, 4}


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**13 + 7
    left = 3 * 10**13 + 1
    right = 7 * 10**13 + 3
    num_words = 10**15 + 9
    counts = [("en", "x", left), ("en", "y", right), ("en", "", num_words)]
    candidates = [("en", "x y", count, ["x", "y"])]
    [row] = collocations._score_weakest_splits(
        create_local_dataframe(
            spark, candidates, "lang string, phrase string, a long, words array<string>"
        ),
        create_local_dataframe(spark, counts, "lang string, phrase string, count long"),
    ).collect()
    assert row == (
        "en",
        "x y",
        count,
        left,
        right,
        num_words,
        1_000 * count * num_words // (left * right),
    )


def test_handles_edge_case_documents(spark, odd_docs, no_docs):
    texts = [
        (None if doc_id in (0, 4, 9) else "en", text)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    actual = top_collocations(score_collocations(odd_docs, min_count=2), 5_000)
    assert sorted(actual.collect()) == brute_force_collocations(texts, 2, 5_000)
    for empty_docs in (no_docs, make_documents(spark, [None, "", "..."])):
        assert score_collocations(empty_docs).collect() == []
