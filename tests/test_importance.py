"""Test feature importance against a reference that rescores each perturbed sequence in full."""

import math
from collections import defaultdict

import numpy as np
import pytest

from panelcast.plans import importance, inputs_sql
from panelcast.spec import DEFAULT_SPEC as SPEC
from panelcast.spec import SUBSCRIBER
from tests.brute_force import StoredModels, md5, replace_feature, build_scoring_inputs
from tests.helpers import assert_same_rows, run_sql

MODELS = ("cnn_12", "cnn_6", "cnn_3")

TEST_CUSTOMERS_SQL = f"""
WITH {inputs_sql.ALL_CUSTOMERS_SPLIT}
SELECT entity_id, labels, fact_state
FROM splits JOIN labelled USING (entity_id) JOIN ends USING (entity_id)
WHERE split = 'test' AND step_count <= 12"""


def compute_expected_draws(data_dir):
    """Yield the hash-derived perturbation value for each test customer and feature."""
    codes = StoredModels(data_dir).codes
    for entity in run_sql(TEST_CUSTOMERS_SQL, data_dir)["entity_id"].to_pylist():
        for feature in SPEC.features:
            u, v = (
                (int(md5(3, entity, feature, k)[:13], 16) + 0.5) / 2**52 for k in (1, 2)
            )
            normal = 0.5 + 0.1 * math.sqrt(-2 * math.log(u)) * math.cos(2 * math.pi * v)
            code = float(math.floor(u * (len(codes[feature]) + 1)))
            yield entity, feature, code if feature in SPEC.categories else normal


class ReferenceImportance:
    def __init__(self, data_dir):
        self.stored = StoredModels(data_dir)
        self.inputs = build_scoring_inputs(data_dir, self.stored)
        rows = run_sql(TEST_CUSTOMERS_SQL, data_dir).to_pylist()
        self.labels = {
            row["entity_id"]: self.stored.scaled_labels(row["labels"]) for row in rows
        }
        self.segments = {
            row["entity_id"]: (
                "subscriber" if row["fact_state"] == SUBSCRIBER else "other"
            )
            for row in rows
        }
        baseline_errors = {
            (m, e): self.error(m, e, self.inputs[e])
            for m in MODELS
            for e in self.labels
        }
        self.changes = {}
        for entity, feature, draw in compute_expected_draws(data_dir):
            for model in MODELS:
                before = baseline_errors[model, entity]
                after = self.error(
                    model, entity, replace_feature(self.inputs[entity], feature, draw)
                )
                delta = np.mean(abs(after**2 - before**2)), np.mean(
                    abs(abs(after) - abs(before))
                )
                self.changes[model, entity, feature] = delta

    def error(self, model, entity, inputs):
        return self.stored.output(model, *inputs) - self.labels[entity]

    def ranking(self, entities):
        groups = defaultdict(lambda: defaultdict(list))
        for (model, entity, feature), delta in self.changes.items():
            if entity in entities:
                groups[self.segments[entity], model][feature].append(delta)
        for key, feature_deltas in groups.items():
            means = {
                feature: np.mean(deltas, axis=0)
                for feature, deltas in feature_deltas.items()
            }
            for i, feature in enumerate(
                sorted(means, key=lambda name: (-means[name][1], name))
            ):
                mse, mae = means[feature]
                yield *key, feature, len(feature_deltas[feature]), mse, mae, mae, i + 1


@pytest.fixture(scope="module")
def study(awkward_dir):
    return ReferenceImportance(awkward_dir)


def test_perturbation_draws(spark, awkward_dir):
    rows = importance.perturbation_draws(spark, awkward_dir).collect()
    assert_same_rows(rows, compute_expected_draws(awkward_dir))


def test_error_delta(spark, awkward_dir, study):
    rows = importance.error_delta(spark, awkward_dir).collect()
    expected = {
        key[1:]: delta for key, delta in study.changes.items() if key[0] == "cnn_12"
    }
    assert_same_rows(rows, [(*key, *delta) for key, delta in expected.items()], 1e-8)


def test_noop_perturbation_has_exactly_zero_error_delta(spark, small_dir):
    inputs = build_scoring_inputs(small_dir, StoredModels(small_dir))
    unchanged = {
        (entity, feature)
        for entity, feature, draw in compute_expected_draws(small_dir)
        if all(
            map(
                np.array_equal,
                replace_feature(inputs[entity], feature, draw),
                inputs[entity],
            )
        )
    }
    zero_delta_rows = (
        importance.error_delta(spark, small_dir).filter("mse = 0 AND mae = 0").collect()
    )
    assert (
        unchanged
        and {(row.entity_id, row.feature) for row in zero_delta_rows} == unchanged
    )


def test_feature_importance(spark, awkward_dir, study):
    rows = importance.feature_importance(spark, awkward_dir).collect()
    assert {row.segment for row in rows} == {"subscriber", "other"}
    assert_same_rows(rows, study.ranking(study.labels))


def test_sample_takes_first_entities_per_segment_in_hash_order(
    spark, awkward_dir, study
):
    shuffled = sorted(study.labels, key=lambda entity: md5(3, entity))
    non_subscribers = [
        entity for entity in shuffled if study.segments[entity] == "other"
    ]
    subscribers = [
        entity for entity in shuffled if study.segments[entity] == "subscriber"
    ]
    rows = importance.feature_importance_sampled(spark, awkward_dir, size=7).collect()
    assert_same_rows(rows, study.ranking(non_subscribers[:7] + subscribers[:1]))


def test_fully_sampled_segment_matches_exact_importance(spark, awkward_dir, study):
    rows = importance.feature_importance_sampled(
        spark, awkward_dir, segments=["other"]
    ).collect()
    assert_same_rows(
        rows, [row for row in study.ranking(study.labels) if row[0] == "other"]
    )


def test_permutation_importance(spark, awkward_dir, study):
    def compute_mse(inputs):
        return np.mean(
            [
                study.error("cnn_12", entity, inputs[entity]) ** 2
                for entity in study.labels
            ]
        )

    expected = []
    baseline_mse = compute_mse(study.inputs)
    for i, feature in enumerate(SPEC.features):
        shuffled = sorted(study.labels, key=lambda entity: md5(3, entity, feature))
        series = [np.hstack(study.inputs[entity][::-1])[:, i] for entity in shuffled]
        replacements = zip(shuffled, series[1:] + series[:1])
        permuted_mse = compute_mse(
            {
                entity: replace_feature(study.inputs[entity], feature, x)
                for entity, x in replacements
            }
        )
        expected.append(
            (
                feature,
                len(shuffled),
                baseline_mse,
                permuted_mse,
                permuted_mse / baseline_mse,
            )
        )
    rows = importance.permutation_importance(spark, awkward_dir).collect()
    assert_same_rows(rows, expected)
    assert [row.mse_ratio for row in rows if row.feature == "page_09"] == [1.0]


def test_rejects_unknown_segments_and_models(spark, small_dir):
    with pytest.raises(ValueError, match="segments"):
        importance.feature_importance(spark, small_dir, segments=["everyone"])
    with pytest.raises(ValueError, match="cnn_24"):
        importance.feature_importance(spark, small_dir, models=["cnn_12", "cnn_24"])
