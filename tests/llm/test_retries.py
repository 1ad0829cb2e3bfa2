"""Test that a retried task emits the same shuffle payloads even if its input row order changes."""

import random

import pytest

from panelcast.llm import corpus, ngram_model, substrings
from tests.llm.samples import make_documents

SLICE_BYTES = 200


def find_repeats(docs):
    substrings.repeated_spans(docs, window=3)


def count_through_relays(docs):
    ngram_model.fit_ngram_model(docs, passes=1, fan_out=0)


@pytest.mark.parametrize(
    "module, job", [(substrings, find_repeats), (ngram_model, count_through_relays)]
)
def test_shuffle_payloads_are_independent_of_row_order(spark, monkeypatch, module, job):
    attempts = []

    def spy_map_slices(texts, function, schema, size, **options):
        payloads = corpus.map_slices(texts, function, schema, SLICE_BYTES, **options)
        attempts.append(sorted(payloads.collect()))
        return payloads

    monkeypatch.setattr(module, "map_slices", spy_map_slices)
    rng = random.Random(0)
    rows = [(doc_id, " ".join(rng.choices("abc", k=30))) for doc_id in range(40)]
    for _ in range(2):
        job(make_documents(spark, rng.sample(rows, len(rows))).coalesce(1))
    first_attempt, retry = attempts
    assert first_attempt and retry == first_attempt
