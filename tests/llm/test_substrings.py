import random

import pytest

from panelcast.llm import substrings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    split_words,
)


def deduplicate_substrings(texts, window):
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(passage)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


@pytest.mark.parametrize("window, partitions", [(1, 2), (6, 1), (6, 7)])
def test_dense_repeats_match_brute_force(spark, window, partitions):
    rng = random.Random(window)
    texts = {
        i: " ".join(rng.choices("abc", k=rng.randint(0, 40))) for i in range(-30, 30)
    }
    docs = make_documents(spark, rng.sample(list(texts.items()), 60)).repartition(
        partitions
    )
    actual = collect_by_id(substrings.remove_repeated_passages(docs, window), "text")
    assert {
        key: split_words(text) for key, text in actual.items()
    } == deduplicate_substrings(texts, window)


def test_merges_overlapping_and_adjacent_windows(spark):
    docs = make_documents(spark, ["a b c", "d e", "x a b c d e y a b"])
    assert collect_by_id(substrings.repeated_spans(docs, 2), "spans") == {
        2: [(1, 6), (7, 9)]
    }


def test_thue_morse_text_does_not_collide_with_its_complement(spark):
    texts = [
        " ".join(pair[n.bit_count() % 2] for n in range(1_024))
        for pair in ("ab", "ba", "ab")
    ]
    assert collect_by_id(
        substrings.repeated_spans(make_documents(spark, texts), 1_024), "spans"
    ).keys() == {2}


def test_preserves_whitespace_in_remaining_text(spark):
    docs = make_documents(spark, ["a b", " x\t\ty\na  b\nz \n"])
    actual = collect_by_id(substrings.remove_repeated_passages(docs, 2), "text")
    assert actual == {0: "a b", 1: " x\t\ty\nz \n"}


def test_handles_edge_case_documents(odd_docs, no_docs):
    deduplicated = substrings.remove_repeated_passages(odd_docs)
    actual = collect_by_id(deduplicated, "text", "spans")
    assert deduplicated.dtypes == odd_docs.dtypes
    assert {
        key: split_words(text) for key, (text, _) in actual.items()
    } == deduplicate_substrings(EDGE_CASE_TEXTS, 20)
    assert actual[0] == (None, "extra") and actual[9] == ("", "extra")
    assert substrings.remove_repeated_passages(no_docs).collect() == []
