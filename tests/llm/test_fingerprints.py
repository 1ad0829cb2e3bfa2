import re

import pytest
from pyspark.sql.functions import col, lit

from panelcast.llm import fingerprints as fp
from panelcast.runtime.bounded import create_local_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_physical_plan,
    generate_text,
    split_words,
)


def get_shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def estimate_overlap(spark, pairs):
    left, right = col("one"), col("other")
    texts = create_local_dataframe(spark, pairs, "one string, other string")
    sketches = texts.withColumns({name: fp.sketch(col(name)) for name in texts.columns})
    metrics = (
        fp.estimate_jaccard(left, right),
        fp.estimate_containment(left, right),
        fp.estimate_distinct_shingles(left),
    )
    return sketches.select(*metrics).collect()


def compute_exact_overlap(left, right):
    left = get_shingles(left)
    right = get_shingles(right)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        (generate_text(1, 30), generate_text(1, 60)),
        (generate_text(1, 60), generate_text(1, 30)),
        ("a B", "A b"),
        ("a", "b"),
    ]
    assert estimate_overlap(spark, pairs) == [
        compute_exact_overlap(*pair) for pair in pairs
    ]


def test_large_sets_are_estimated_within_sampling_error(spark):
    pairs = [
        (
            generate_text(seed, 2_000),
            generate_text(seed, 1_000) + generate_text(-seed - 9, 900),
        )
        for seed in range(5)
    ]
    for actual, pair in zip(estimate_overlap(spark, pairs), pairs):
        assert actual[:2] == pytest.approx(compute_exact_overlap(*pair)[:2], abs=0.15)
        assert actual[2] == pytest.approx(compute_exact_overlap(*pair)[2], rel=0.3)


def test_empty_sketch_is_similar_only_to_empty_sketch(spark):
    actual = estimate_overlap(spark, [(None, " "), ("", "word"), ("word", None)])
    assert actual == [(1.0, 1.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0)]


def test_merging_chunks_with_four_word_overlap_matches_full_sketch(spark):
    words = split_words(generate_text(3, 900))
    chunks = [" ".join(words[start : start + 304]) for start in (0, 300, 600)]
    rows = [
        *(("book", chunk) for chunk in chunks),
        (None, " ".join(words)),
        ("blank", None),
    ]
    df = create_local_dataframe(spark, rows, "rank string, text string")
    merged = dict(
        fp.merge_sketches_by_key(
            df.withColumn("sketch", fp.sketch(df.text)), "rank"
        ).collect()
    )
    first, second, third = (fp.sketch(lit(chunk)) for chunk in chunks)
    pairwise = (
        spark.range(1)
        .select(fp.merge_sketches(fp.merge_sketches(first, second), third))
        .first()[0]
    )
    assert merged == {"book": pairwise, None: pairwise, "blank": []}
    assert len(pairwise) == fp.SKETCH_SIZE


def test_handles_edge_case_documents(odd_docs, no_docs):
    sketches = fp.fingerprint_documents(odd_docs).withColumn(
        "hex", fp.sketch_to_hex(col("sketch"))
    )
    actual = collect_by_id(sketches, "hex")
    expected_lengths = {
        doc_id: 16 * min(len(get_shingles(text)), fp.SKETCH_SIZE)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert {
        doc_id: len(hex_sketch) for doc_id, hex_sketch in actual.items()
    } == expected_lengths
    assert actual[8] == actual[9] != actual[7]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sketches))
    assert fp.fingerprint_documents(no_docs).collect() == []
