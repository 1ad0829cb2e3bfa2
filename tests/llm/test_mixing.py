import random
from collections import Counter

import numpy as np
import pytest

from panelcast.llm import jobs, mixing
from panelcast.runtime.bounded import create_local_dataframe
from tests.helpers import read_rows
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, split_words

SIZES_SCHEMA = "doc_id long, source string, size long"


@pytest.mark.parametrize("fractions", [[0.3, 0.9, 0.5, 0.1, 0.75, 0.5], [0.3] * 6])
def test_pivotal_sampling_preserves_total_and_expected_values(fractions):
    sizes = [50, 20, 20, 7, 3, 1]
    draws = np.random.default_rng(0).random((20_000, 6)).tolist()
    rounded = np.array([mixing.round_group(sizes, fractions, row) for row in draws])
    assert rounded @ sizes == pytest.approx(np.dot(fractions, sizes))
    assert ((rounded > 0) & (rounded < 1)).sum(axis=1).max() == 1
    assert rounded.mean(axis=0) == pytest.approx(fractions, abs=0.015)


def test_very_long_document_is_not_left_as_residual():
    draws = np.random.default_rng(0).random((200, 301)).tolist()
    sizes = [1_000] + [10] * 300
    fractions = [0.4] * 301
    assert {mixing.round_group(sizes, fractions, row)[0] for row in draws} == {0, 1}


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    rows = [(i, source, 1) for i, source in enumerate(["é", None, "a", "Z", "", "a"])]
    weights = mixing.assign_round_robin_weights(
        create_local_dataframe(spark, rows, SIZES_SCHEMA)
    )
    assert dict(weights.collect()) == {"": 1, "Z": 2, "a": 3, "é": 1, None: 2}


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # With a 1,000-word budget, c is capped immediately and b only after c's excess is redistributed.
    sizes = create_local_dataframe(
        spark, [(0, "a", 840), (1, "b", 150), (2, "c", 10), (3, "d", 0)], SIZES_SCHEMA
    )
    weights = create_local_dataframe(
        spark, [("a", 1), ("b", 2), ("c", 3)], "source string, weight int"
    )
    targets = mixing.source_targets(sizes, weights).selectExpr(
        "source_key[0]", "target"
    )
    assert dict(targets.collect()) == pytest.approx(
        {"a": 520, "b": 450, "c": 30, "d": 0}
    )


def test_multilevel_rounding_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["a", "a", "a", "b", "c", None]
    rows = [(i, rng.choice(sources), rng.randint(1, 99)) for i in range(900)]
    sizes = create_local_dataframe(spark, rows, SIZES_SCHEMA)
    weights = mixing.assign_round_robin_weights(sizes)
    first, second = (
        mixing.plan_mix(df, weights, group_documents=8).orderBy("doc_id").toPandas()
        for df in (sizes, sizes.repartition(5))
    )
    assert first.equals(second) and len(first) == 900
    assert (first["copies"] - first["target"] / first["source_size"]).abs().max() < 1
    for _, source in first.groupby("source", dropna=False):
        assert (
            abs(source["size"] @ source["copies"] - source["target"].iloc[0]) <= 99 / 2
        )


def test_standard_pivotal_sampling_is_unbiased_for_single_document_sources(spark):
    sizes = create_local_dataframe(
        spark, [(i, str(i), 10) for i in range(500)], SIZES_SCHEMA
    )
    rounding = mixing.RoundingOptions(
        settle_long_first=False, round_last_to_nearest=False
    )
    plan = mixing.plan_mix(
        sizes, sizes.selectExpr("source", "1 AS weight"), 0.4, rounding=rounding
    )
    assert sum(collect_by_id(plan, "copies").values()) == pytest.approx(200, abs=35)


def compute_reference_targets(totals):
    """Compute targets by capping one source at a time and redistributing the remaining budget."""
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {}
    while True:
        unit = (sum(totals.values()) - sum(targets.values())) / sum(weights.values())
        over_cap = [
            name for name, weight in weights.items() if unit * weight > 3 * totals[name]
        ]
        if not over_cap:
            return targets | {name: unit * weight for name, weight in weights.items()}
        targets[over_cap[0]] = 3 * totals[over_cap[0]]
        del weights[over_cap[0]]


def test_job_meets_reference_targets(spark, medium_dir):
    docs = read_rows(medium_dir, "documents")
    totals = Counter()
    sampled_totals = Counter()
    for doc in docs:
        doc["size"] = len(split_words(doc["text"]))
        totals[doc["source"]] += doc["size"]
    targets = compute_reference_targets(totals)
    columns = ("size", "source_size", "target", "taken")
    actual = collect_by_id(jobs.mix_sources(spark, medium_dir), *columns)
    for doc in docs:
        size = doc["size"]
        total = totals[doc["source"]]
        target = targets[doc["source"]]
        *metrics, sampled_size = actual.pop(doc["doc_id"])
        assert metrics == [size, total, pytest.approx(target)]
        assert sampled_size in (
            size * np.floor(target / total),
            size * np.ceil(target / total),
        )
        sampled_totals[doc["source"]] += sampled_size
    assert not actual
    for source, target in targets.items():
        max_size = max(doc["size"] for doc in docs if doc["source"] == source)
        assert abs(sampled_totals[source] - target) <= max_size / 2


def test_handles_edge_case_documents(odd_docs):
    sizes = mixing.document_sizes(odd_docs)
    plan = mixing.plan_mix(sizes, mixing.assign_round_robin_weights(sizes))
    mixed = mixing.apply_mix(odd_docs, plan)
    copies = collect_by_id(plan, "copies")
    assert collect_by_id(plan, "size") == {
        key: len(split_words(text)) for key, text in EDGE_CASE_TEXTS.items()
    }
    assert [copies[key] for key in (0, 1, 2, 5, 6)] == [0, 0, 0, 3, 3]
    assert mixed.dtypes == odd_docs.dtypes
    sampled_rows = mixed.where("copies = 'extra'").collect()
    assert Counter(row.doc_id for row in sampled_rows) == Counter(copies)


def test_empty_input_returns_empty_mix(no_docs):
    sizes = mixing.document_sizes(no_docs)
    plan = mixing.plan_mix(sizes, mixing.assign_round_robin_weights(sizes))
    assert plan.collect() == mixing.apply_mix(no_docs, plan).collect() == []
