"""Test that models beat the mean-label baseline on large datasets with default settings."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count, expr, posexplode

from panelcast.operators.history import summarise_history
from panelcast.operators.models import family
from panelcast.operators.training import DEFAULT_TRAINING, Candidate
from panelcast.plans import datasets, training
from panelcast.plans.inputs import Inputs
from panelcast.spec import DEFAULT_SPEC, SUBSCRIBER


@pytest.fixture(scope="module")
def inputs(spark, large_dir):
    return Inputs(spark, large_dir, DEFAULT_SPEC)


def compute_error_ratios(experiment, candidates):
    errors = experiment.test_errors(
        experiment.train(candidates, DEFAULT_TRAINING)
    ).collect()
    assert len(errors) == len(candidates)
    return {name: error / baseline for name, error, baseline in errors}


def test_behaviour_only_model_beats_baseline_for_non_subscribers(inputs, folder):
    experiment = training.Experiment.prepare(
        inputs, folder, learn_from_subscribers=False
    )
    subscribers_df = summarise_history(inputs.history, DEFAULT_SPEC).filter(
        col("last_state") == SUBSCRIBER
    )
    non_subscribers_df = experiment.data.sequences.join(
        subscribers_df, "entity_id", "left_anti"
    )
    experiment = replace(
        experiment, data=replace(experiment.data, sequences=non_subscribers_df)
    )
    assert (
        compute_error_ratios(experiment, [Candidate.of_family("cnn_no_value")])[
            "cnn_no_value"
        ]
        < 1
    )


@pytest.fixture(scope="module")
def cohorts_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("cohorts"))


@pytest.fixture(scope="module")
def large_cohort_means(spark, large_dir, cohorts_dir):
    """Return the mean training label per horizon for saved cohorts with 500+ training customers."""
    train_df = datasets.prepare_all_cohorts(spark, large_dir, cohorts_dir).filter(
        "split = 'train'"
    )
    return (
        train_df.select("cohort_name", "entity_id", posexplode("labels"))
        .distinct()
        .groupBy("cohort_name", expr("pos + 1 AS horizon"))
        .agg(avg("col").alias("mean"), count("*").alias("customers"))
        .filter("customers >= 500")
    )


def compute_relative_squared_error(pairs_df):
    return pairs_df.selectExpr(
        "sum(pow(y_pred - y_true, 2)) / sum(pow(mean - y_true, 2))"
    ).first()[0]


def test_large_cohort_models_beat_baseline_in_aggregate(
    spark, large_dir, large_cohort_means
):
    pairs_df = training.train_per_cohort(spark, large_dir)
    assert (
        compute_relative_squared_error(
            pairs_df.join(large_cohort_means, ["cohort_name", "horizon"])
        )
        < 1
    )
