import math
import re
from collections import Counter

import pytest

from panelcast.llm import ngram_model
from panelcast.llm.ngram_model import NgramModel, fit_ngram_model, score_documents
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents,
    get_physical_plan,
    generate_text,
    split_words,
)

METRIC_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def ngrams(text, order):
    """Return the longest n-gram ending at each token, using None as the start and end marker."""
    tokens = [None, *split_words(ascii_lower(text)), None]
    return [
        tuple(tokens[max(end - order, 0) : end]) for end in range(2, len(tokens) + 1)
    ]


def brute_force_scores(train_texts, texts, order):
    grams = (gram for text in train_texts for gram in ngrams(text, order))
    counts = Counter(gram[i:] for gram in grams for i in range(len(gram)))
    successor_counts = Counter()
    for gram in counts:
        successor_counts[gram[:-1]] += 1
    unigram_counts = [count for gram, count in counts.items() if len(gram) == 1]
    total = sum(unigram_counts)

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (total + len(unigram_counts) + 1)
        context_count = counts[gram[:-1]]
        backoff_prob = probability(gram[1:])
        if not context_count:
            return backoff_prob
        return (
            max(counts[gram] - 0.75, 0)
            + 0.75 * successor_counts[gram[:-1]] * backoff_prob
        ) / context_count

    def compute_metrics(text):
        grams = ngrams(text, order)
        base_score = sum(math.log10(probability(gram[-1:])) for gram in grams)
        score = sum(math.log10(probability(gram)) for gram in grams)
        return (
            len(grams),
            sum(gram[-1:] in counts for gram in grams),
            total,
            base_score,
            score,
        )

    return {
        key: pytest.approx(compute_metrics(text), rel=1e-9)
        for key, text in texts.items()
    }


@pytest.mark.parametrize("order, passes", [(1, 1), (2, 3), (4, 1)])
def test_scores_match_recursive_definition(spark, order, passes):
    texts = {i: generate_text(i, 10 * i, ("a", "B", "c")) for i in range(30)}
    texts |= {30: "new a words b a", 31: ""}
    docs = make_documents(spark, list(texts.items()))
    model = fit_ngram_model(docs.filter("doc_id < 20"), order, passes)
    actual = collect_by_id(score_documents(docs, model, passes), *METRIC_COLUMNS)
    assert actual == brute_force_scores([texts[i] for i in range(20)], texts, order)


def test_word_order_seen_once_scores_higher_than_unseen(spark):
    model = fit_ngram_model(make_documents(spark, ["a b c"]), passes=1)
    scores = collect_by_id(
        score_documents(make_documents(spark, ["a b c", "c b a"]), model, 1), "score"
    )
    assert scores[0] > scores[1] + 1


def test_load_rejects_model_without_all_ngrams(spark, folder, tmp_path):
    folder.write_marker("model.json", {"order": 3, "shards": 8})
    with pytest.raises(ValueError, match="fit it again"):
        NgramModel.load(spark, str(tmp_path))


def test_reloaded_model_scores_edge_case_documents(spark, odd_docs, tmp_path):
    fit_ngram_model(odd_docs, passes=2).save(str(tmp_path))
    actual = collect_by_id(
        score_documents(odd_docs, NgramModel.load(spark, str(tmp_path)), 1),
        *METRIC_COLUMNS,
    )
    assert actual == brute_force_scores(EDGE_CASE_TEXTS.values(), EDGE_CASE_TEXTS, 3)
    with pytest.raises(FileNotFoundError):
        NgramModel.load(spark, str(tmp_path / "entries"))


def test_handles_empty_input(spark, no_docs):
    model = fit_ngram_model(no_docs, passes=1)
    assert score_documents(no_docs, model, 1).collect() == []
    actual = collect_by_id(
        score_documents(make_documents(spark, ["a b"]), model, 1), *METRIC_COLUMNS
    )
    assert actual == {0: (3, 0, 0, 0.0, 0.0)}


def test_ngrams_are_stored_once_and_not_shuffled_during_scoring(
    shuffling_spark, monkeypatch
):
    texts = [generate_text(i, 200, ("a", "b")) for i in range(10)]
    docs = make_documents(shuffling_spark, texts)
    model = fit_ngram_model(docs, passes=2)
    entries = model.entries.toArrow()
    shards = (entries.slice(i, 1) for i in range(len(entries)))
    keys = [
        key
        for shard in shards
        for key in ngram_model._decode_entries(ngram_model.NGRAMS, shard)[0]
    ]
    grams = {
        gram[i:] for text in texts for gram in ngrams(text, 3) for i in range(len(gram))
    }
    assert len(keys) == len(set(keys)) == len(grams)

    monkeypatch.setattr(ngram_model, "stage_and_release", lambda df, _: df)
    lines = get_physical_plan(score_documents(docs, model, 1)).splitlines()
    scans = [i for i, line in enumerate(lines) if "Bucketed: true" in line]
    assert len(scans) == 2
    for scan in scans:
        ancestors, depth = [], math.inf
        for node in (re.search(r"[A-Z]\w+", line) for line in lines[scan::-1]):
            if node.start() < depth:
                ancestors.append(node[0])
                depth = node.start()
        assert "Exchange" not in " ".join(
            ancestors[: ancestors.index("FlatMapCoGroupsInArrow")]
        )


def test_small_model_is_replicated_for_large_corpus(spark, monkeypatch):
    texts = {i: generate_text(i, 100, ("a", "b")) for i in range(20)}
    docs = make_documents(spark, list(texts.items()))
    model = fit_ngram_model(docs.filter("doc_id < 3"), passes=1)
    monkeypatch.setattr(ngram_model, "TEXT_BYTES_PER_SHARD", 2_500 // model.shards)
    actual = collect_by_id(score_documents(docs, model, 1), *METRIC_COLUMNS)
    assert actual == brute_force_scores([texts[i] for i in range(3)], texts, 3)
