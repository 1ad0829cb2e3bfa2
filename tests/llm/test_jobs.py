"""Test the jobs and the pipeline on sample tables and edge-case rows."""

from collections import Counter
from zlib import crc32

import duckdb
import pytest

import corpus_pipeline
from panelcast.llm import jobs, jobs_sql, mixing
from panelcast.runtime.workspace import stage
from panelcast.sources.tables import table_path
from tests.helpers import assert_same_table, read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    PASSAGE,
    collect_by_id,
    make_documents,
    generate_text,
    split_words,
)
from tests.llm.test_substrings import deduplicate_substrings

CASES = [
    (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS),
    (jobs.substring_dedup, jobs_sql.WORDS_KEPT_AFTER_SUBSTRING_DEDUP),
    (jobs.minhash_dedup, jobs_sql.SHINGLE_OVERLAP_GROUPS),
    (jobs.compress_embeddings, jobs_sql.PRODUCT_CODES),
    (jobs.mine_collocations, jobs_sql.STRONGEST_COLLOCATIONS),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(table_path(small_dir, name)).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert len(expected)
    assert_same_table(job(spark, small_dir).toArrow(), expected)


def assert_holdout_fold(result, num_folds, fold):
    actual = collect_by_id(result, "held_out")
    assert actual == {
        doc_id: crc32(str(doc_id).encode()) % num_folds == fold for doc_id in actual
    }


def test_language_id_is_accurate_on_holdout(spark, medium_dir):
    labels = spark.read.parquet(table_path(medium_dir, "documents"))
    predicted = jobs.language_id(spark, medium_dir)
    assert_holdout_fold(predicted, 3, 1)
    held_out = predicted.where("held_out").join(labels, "doc_id")
    assert held_out.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98


def test_ngram_model_outperforms_unigrams_on_holdout(spark, large_dir):
    scores = jobs.ngram_scores(spark, large_dir)
    assert_holdout_fold(scores, 7, 2)
    train, held_out = (split for _, split in scores.toPandas().groupby("held_out"))
    assert set(held_out.train_tokens) == {train.n_tokens.sum()}
    per_token = held_out[["score", "base_score"]].sum() / held_out.n_tokens.sum()
    assert per_token.tolist() == pytest.approx([-3.27, -4.19], abs=0.01)


def test_equal_texts_have_equal_fingerprints(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    sketches = collect_by_id(jobs.fingerprint_corpus(spark, small_dir), "sketch")
    seen = {}
    assert sketches.keys() == texts.keys()
    assert all(
        seen.setdefault(texts[key], sketch) == sketch
        for key, sketch in sketches.items()
    )
    assert len({tuple(sketch) for sketch in seen.values()}) > 0.95 * len(seen)


def test_token_store_and_packing_token_counts_match(spark, small_dir):
    packed = jobs.pack_documents(spark, small_dir).groupBy("doc_id").sum("length")
    assert dict(packed.collect()) == collect_by_id(
        jobs.export_token_ids(spark, small_dir), "n_tokens"
    )


def test_pipeline_applies_every_stage(spark, tokenizer, tmp_path):
    clean = f"{PASSAGE} {generate_text(1, 400)}"
    tail = generate_text(2, 40)
    texts = [clean, clean.upper().replace("É", "é"), "1 2 3", f"{PASSAGE} {tail}"]
    docs = make_documents(spark, texts, source=["a", "a", "a", "b"])
    docs.write.parquet(table_path(tmp_path, "documents"))
    chunks = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").collect()
    token_counts = {
        0: len(tokenizer.encode(clean)) + 1,
        3: len(tokenizer.encode(tail)) + 1,
    }
    assert Counter(chunk.doc_id for chunk in chunks) == {0: 1, 3: 3}
    assert {chunk.doc_id: chunk.doc_tokens for chunk in chunks} == token_counts


@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs, tokenizer, name, function
):
    result = stage(function(spark, odd_docs, ""), name)
    assert function(spark, no_docs, "").collect() == []
    if name == "packing":
        token_counts = Counter()
        for doc_id, text in odd_docs.where("doc_id IS NOT NULL")[
            "doc_id", "text"
        ].collect():
            token_counts[doc_id] += (
                len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
            )
        assert dict(result.groupBy("doc_id").sum("length").collect()) == token_counts
        return
    assert result.dtypes == odd_docs.dtypes
    assert result.where("NOT n_chars <=> length(text)").isEmpty()
    actual = sorted((row.doc_id, split_words(row.text)) for row in result.collect())
    expected_words = {
        doc_id: split_words(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    if name == "language_id":
        expected_ids = EDGE_CASE_TEXTS.keys() - {0, 1, 2, 5, 10, 12}
    elif name == "simhash_near_dedup":
        expected_ids = EDGE_CASE_TEXTS.keys() - {1, 2, 9, 2**62}
    elif name == "substring_dedup":
        expected_ids, expected_words = EDGE_CASE_TEXTS, deduplicate_substrings(
            EDGE_CASE_TEXTS, 20
        )
    else:
        sizes = mixing.document_sizes(odd_docs)
        copies = collect_by_id(
            mixing.plan_mix(sizes, mixing.assign_round_robin_weights(sizes)), "copies"
        )
        expected_ids = Counter(copies).elements()
    assert actual == sorted((doc_id, expected_words[doc_id]) for doc_id in expected_ids)
