"""Training tests: convergence, early stopping, and no leakage from outside the train and validation splits."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from panelcast.kernels.descent import TrainingUpdate
from panelcast.kernels.network import Architecture
from panelcast.operators import importance, shards
from panelcast.operators.models import FAMILIES
from panelcast.operators.shards import MAX_SHARD_ROWS, RoundResults, Schedule
from panelcast.operators.training import Candidate, TrainingSettings, fit_forecasters
from panelcast.plans import datasets_sql, inputs_sql, training
from panelcast.plans.end_to_end import Workflow, forecast_end_to_end
from panelcast.plans.importance import feature_importance, permutation_importance
from panelcast.plans.inputs import Inputs
from panelcast.runtime.folders import Folder
from panelcast.sources.model_store import ModelStore
from panelcast.spec import ACTIVE, NEW, SUBSCRIBER
from tests.helpers import assert_same_rows, run_sql
from tests.planted import (
    FAST_SETTINGS,
    CUSTOMERS,
    HOLDOUT_CUSTOMERS,
    write_synthetic_tables,
)
from tests.tiny_panel import TINY_SPEC

LONG_TRAINING_SETTINGS = replace(FAST_SETTINGS, max_epochs=15, learning_rate=0.02)
CNN = Candidate("cnn", FAMILIES["cnn_lstm"])


@pytest.fixture(scope="module")
def experiment(spark, planted_dir, tmp_path_factory):
    folder = Folder(spark, tmp_path_factory.mktemp("experiment"))
    return training.Experiment.prepare(Inputs(spark, planted_dir, TINY_SPEC), folder)


def fit(experiment, settings=FAST_SETTINGS, candidates=(CNN,), **options):
    vocabulary = experiment.fit.vocabulary
    return fit_forecasters(
        experiment.data, candidates, vocabulary, TINY_SPEC, settings, **options
    )


def assert_same_model(left, right):
    assert left.epochs == right.epochs
    np.testing.assert_equal(left.network.params, right.network.params)


def test_every_family_learns_synthetic_signal_and_importance_ranks_it_first(experiment):
    candidates = [
        Candidate(name, arch) for name, arch in FAMILIES.items() if arch.uses_value
    ]
    models = fit(experiment, LONG_TRAINING_SETTINGS, candidates)
    predictions = experiment.predict(models).toPandas()
    variance = predictions.groupby("horizon").y_true.var().mean()
    mse = (
        ((predictions.y_pred - predictions.y_true) ** 2)
        .groupby(predictions.model_name)
        .mean()
    )
    assert set(predictions.entity_id) == HOLDOUT_CUSTOMERS
    assert len(mse) == len(candidates) and (mse < 0.3 * variance).all(), mse / variance

    test_df = experiment.data.sequences.where("split = 'test'")
    changes_df = importance.error_changes(
        test_df, models, experiment.fit.vocabulary, [], TINY_SPEC
    )
    top_features = (
        importance.rank_features(changes_df, []).where("feature_rank = 1").collect()
    )
    assert [row.feature for row in top_features] == [TINY_SPEC.value] * len(candidates)


def test_every_parameter_is_trained(experiment):
    (early_model,), (final_model,) = fit(experiment, pause_after=1), fit(experiment)
    for name, values in final_model.network.params.items():
        assert abs(values - early_model.network.params[name]).max() > 1e-3, name


def test_model_is_independent_of_partitioning_and_other_candidates(experiment):
    repartitioned = replace(
        experiment.data, sequences=experiment.data.sequences.repartition(5)
    )
    candidates = [Candidate("lstm", FAMILIES["lstm"]), CNN]
    _, cnn_model = fit(
        replace(experiment, data=repartitioned), FAST_SETTINGS, candidates
    )
    assert_same_model(cnn_model, fit(experiment)[0])


def test_tree_aggregation_matches_flat_aggregation(experiment):
    (flat,), (tree,) = fit(experiment), fit(
        experiment, replace(FAST_SETTINGS, fan_in=2)
    )
    for name, values in flat.network.params.items():
        np.testing.assert_allclose(tree.network.params[name], values, atol=1e-5)


def test_executor_averaging_collects_one_copy_per_round_and_matches_driver_averaging(
    experiment, monkeypatch
):
    df_class = type(experiment.data.sequences)
    settings = replace(FAST_SETTINGS, workers=4, shard_rows=20)
    collect = df_class.collect
    outcomes = RoundResults.outcomes
    update_counts = []

    def spy_collect(df):
        collected = collect(df)
        update_counts.extend([len(collected)] * ("outcome" in df.columns))
        return collected

    monkeypatch.setattr(df_class, "collect", spy_collect)
    (executor_model,) = fit(experiment, settings)
    assert set(update_counts) == {1}
    monkeypatch.setattr(
        RoundResults, "outcomes", lambda self, fan_in, _: outcomes(self, fan_in, fan_in)
    )
    assert_same_model(executor_model, fit(experiment, settings)[0])
    assert max(update_counts) == 4


@pytest.mark.parametrize(
    "job",
    [
        training.train_lookback_models,
        training.train_and_score_cnn_extended,
        training.train_and_score_dot_attention,
    ],
)
def test_driver_collects_only_weights_and_optimizer_moments(
    spark, planted_dir, monkeypatch, job
):
    df_class, payloads = type(spark.range(0)), []
    collect = df_class.collect

    def spy_collect(df):
        collected = collect(df)
        if "outcome" in df.columns:
            assert len(collected) == len({row.model_name for row in collected})
            payloads.extend(row.outcome for row in collected)
        return collected

    monkeypatch.setattr(df_class, "collect", spy_collect)
    settings = replace(FAST_SETTINGS, max_epochs=1, workers=2, shard_rows=25)
    job(spark, planted_dir, settings=settings, spec=TINY_SPEC)
    weight_count = sum(
        len(TrainingUpdate.from_bytes(payload).positions) for payload in payloads
    )
    # Allow three floats per weight, plus counters and headers for each payload.
    assert 0 < sum(map(len, payloads)) < 12 * weight_count + 500 * len(payloads)


def test_sequences_are_never_collected_to_driver(experiment, monkeypatch):
    df_class = type(experiment.data.sequences)
    collected_columns = set()

    def make_spy(action):
        def spy_action(df):
            collected_columns.update(df.columns)
            return action(df)

        return spy_action

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(df_class, name, make_spy(getattr(df_class, name)))
    candidates = [
        Candidate.of_family(name) for name in ("cnn_extended", "dot_attention")
    ]
    fit(experiment, replace(FAST_SETTINGS, max_epochs=1), candidates)
    assert "outcome" in collected_columns and not collected_columns & {
        "cat_seq",
        "num_seq",
        "scaled_labels",
    }


def test_small_cohorts_trained_together_are_averaged_on_executors(
    spark, planted_dir, monkeypatch
):
    df_class, update_counts = type(spark.range(0)), []
    collect = df_class.collect

    def spy_collect(df):
        collected = collect(df)
        update_counts.extend([len(collected)] * ("outcome" in df.columns))
        return collected

    monkeypatch.setattr(df_class, "collect", spy_collect)
    one_round_settings = replace(FAST_SETTINGS, max_epochs=1, workers=3)
    training.train_per_cohort(
        spark, planted_dir, settings=one_round_settings, spec=TINY_SPEC
    )
    assert update_counts == [2, 2]


def test_model_is_independent_of_codebook_and_chunk_size(experiment, monkeypatch):
    (baseline,) = fit(experiment)
    monkeypatch.setattr(shards, "CODEBOOK_EXAMPLES", 1)
    monkeypatch.setattr(shards, "HEAP_BYTES", 1)
    assert_same_model(fit(experiment)[0], baseline)


def test_steps_scale_with_data_size_and_tasks_with_cluster_size():
    sizes = [1, 1_281, *(10**power for power in range(5, 11))]
    schedules = [Schedule.of(row_count, 64, 1_280, workers=8) for row_count in sizes]
    assert [schedule.workers for schedule in schedules] == [1, 2] + [8] * 6
    for row_count, schedule in zip(sizes, schedules):
        assert schedule.updates == math.ceil(
            math.ceil(row_count / 64) / schedule.workers
        )
        assert (
            (schedule.rounds - 1) * schedule.steps
            < schedule.updates
            <= schedule.rounds * schedule.steps
        )
        assert schedule.steps * 64 <= MAX_SHARD_ROWS + 64
    assert [schedule.rounds for schedule in schedules[:6]] == [1, 1, 3, 10, 77, 763]
    large_schedule = Schedule.of(10**8, 128, 1_280, workers=1_000)
    assert (large_schedule.workers, large_schedule.rounds, large_schedule.updates) == (
        1_000,
        9,
        782,
    )


def test_single_worker_training_is_independent_of_round_count(experiment):
    candidates = [Candidate("steady", Architecture(hidden=3, dropout=0))]
    (single_round,), (multi_round,) = (
        fit(
            experiment,
            replace(FAST_SETTINGS, max_epochs=2, workers=1, shard_rows=row_count),
            candidates,
        )
        for row_count in (1_000, 20)
    )
    np.testing.assert_equal(multi_round.network.params, single_round.network.params)
    np.testing.assert_allclose(multi_round.epochs, single_round.epochs)


@pytest.mark.parametrize("held_codes", [FAST_SETTINGS.held_codes, 0])
def test_extra_validation_shards_do_not_increase_tasks_per_round(
    experiment, monkeypatch, held_codes
):
    candidates = [Candidate("steady", Architecture(hidden=3, dropout=0))]
    settings = replace(FAST_SETTINGS, max_epochs=1, workers=1)
    swap_expr = "CASE split WHEN 'train' THEN 'val' WHEN 'val' THEN 'train' ELSE split END AS split"
    swapped_df = experiment.data.sequences.selectExpr("* EXCEPT (split)", swap_expr)
    mostly_val = replace(
        experiment, data=experiment.data.describe(swapped_df, TINY_SPEC)
    )
    (baseline,), outcomes, task_counts = (
        fit(mostly_val, settings, candidates),
        RoundResults.outcomes,
        set(),
    )

    def spy_outcomes(self, *limits):
        task_counts.add(self.rows.rdd.getNumPartitions())
        return outcomes(self, *limits)

    monkeypatch.setattr(RoundResults, "outcomes", spy_outcomes)
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 32)
    (sharded,) = fit(mostly_val, replace(settings, held_codes=held_codes), candidates)
    assert task_counts == {1}
    np.testing.assert_equal(
        sharded.network.params["head_w"], baseline.network.params["head_w"]
    )
    np.testing.assert_allclose(sharded.epochs, baseline.epochs, rtol=1e-12)


def test_early_stopping_after_consecutive_val_loss_increases(experiment):
    (model,) = fit(
        experiment, replace(FAST_SETTINGS, max_epochs=50, patience=2, learning_rate=0.1)
    )
    increases = 0
    for previous, epoch in zip(model.epochs, model.epochs[1:]):
        assert increases < 2
        increases = increases + 1 if epoch.val_loss > previous.val_loss else 0
        assert (epoch.epoch_no, epoch.rises) == (previous.epoch_no + 1, increases)
    assert increases == 2


def test_resumed_fit_matches_uninterrupted_fit(experiment, folder):
    fit(experiment, progress=folder, pause_after=2)
    first_epoch_mtime = Path(folder / "cnn/epoch-00001.npy").stat().st_mtime_ns
    # Simulate a crash while writing the epoch 2 checkpoint.
    folder.write_bytes("cnn/epoch-00002.json", b'{"setup": "cut sh')
    assert_same_model(fit(experiment, progress=folder)[0], fit(experiment)[0])
    assert Path(folder / "cnn/epoch-00001.npy").stat().st_mtime_ns == first_epoch_mtime
    with pytest.raises(ValueError, match="other settings"):
        fit(experiment, replace(FAST_SETTINGS, batch_size=8), progress=folder)


def test_fit_with_restart_matches_uninterrupted_loss_curve(
    spark, planted_dir, experiment
):
    settings = replace(FAST_SETTINGS, max_epochs=4)
    curve_df = training.fit_with_restart(
        spark, planted_dir, settings=settings, spec=TINY_SPEC
    )
    expected = [
        (*epoch[:3], epoch.rises) for epoch in fit(experiment, settings)[0].epochs
    ]
    assert sorted(map(tuple, curve_df.collect())) == expected


def test_saving_existing_name_overwrites_only_that_model(experiment, folder):
    store = ModelStore(folder)
    old, other = fit(
        experiment, candidates=[CNN, Candidate("a/b c", Architecture(hidden=3))]
    )
    store.save([old, other], experiment.fit)
    store.save([replace(other, name="cnn")], experiment.fit)
    for name in ("cnn", "a/b c"):
        loaded, loaded_fit = store.load(name, TINY_SPEC)
        assert loaded.network.architecture == other.network.architecture
        np.testing.assert_equal(loaded.network.params, other.network.params)
        assert loaded_fit.ranges == experiment.fit.ranges
        assert loaded_fit.vocabulary.inline == experiment.fit.vocabulary.inline
    with pytest.raises(ValueError, match="no complete model"):
        store.load("absent", TINY_SPEC)
    with pytest.raises(ValueError, match="do not share"):
        store.load_together(["cnn", "a/b c"], TINY_SPEC)


def test_predictions_are_independent_of_test_labels_and_masked_values(
    spark, planted_dir, tmp_path
):
    altered_dir = write_synthetic_tables(
        spark,
        tmp_path,
        alter_values=lambda i, values: [i, -5, math.nan, 1e6],
        alter_labels=lambda entity, labels: (
            [1e9, -4] if entity in HOLDOUT_CUSTOMERS else labels
        ),
    )
    before_df, after_df = (
        training.train_without_value(
            spark, data_dir, settings=FAST_SETTINGS, spec=TINY_SPEC
        ).drop("y_true")
        for data_dir in (planted_dir, altered_dir)
    )
    assert_same_rows(after_df.collect(), before_df.collect())


def test_infinite_inputs_produce_finite_forecasts_and_importances(
    spark, tmp_path, folder
):
    def inject_infinities(i, values):
        return (
            [math.inf, 1, -math.inf, math.inf]
            if CUSTOMERS[i] in HOLDOUT_CUSTOMERS
            else values
        )

    data_dir = write_synthetic_tables(spark, tmp_path, inject_infinities)
    predictions_df = training.train_and_score_cnn_extended(
        spark, data_dir, folder.path, FAST_SETTINGS, TINY_SPEC
    )
    assert np.isfinite(predictions_df.toPandas().y_pred).all()
    options = {"model_dir": folder / "models", "spec": TINY_SPEC}
    importance_df = feature_importance(
        spark, data_dir, models=["cnn_extended"], **options
    )
    permutation_df = permutation_importance(spark, data_dir, "cnn_extended", **options)
    assert np.isfinite(
        [*importance_df.toPandas().mse, *permutation_df.toPandas().permuted_mse]
    ).all()


def test_cohort_is_unaffected_by_non_members(spark, planted_dir, tmp_path, caplog):
    altered_dir = write_synthetic_tables(
        spark, tmp_path, lambda i, values: values if i % 2 else [i] * 4
    )
    before, after = (
        training.train_per_cohort(
            spark, data_dir, settings=FAST_SETTINGS, spec=TINY_SPEC
        ).collect()
        for data_dir in (planted_dir, altered_dir)
    )
    assert {row.cohort_name for row in before} == {"joins", "stays"} and len(
        before
    ) == 2 * 40 * 2
    cohort_rows = (
        [row for row in rows if row.cohort_name == "joins"] for rows in (before, after)
    )
    assert_same_rows(*cohort_rows)
    assert "skipping cohort 'no'" in caplog.text


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (training.train_and_score_lstm, "lstm"),
        (training.train_and_score_dot_attention, "dot_attention"),
        (training.train_and_score_multihead, "multihead"),
        (training.train_and_score_cnn_extended, "cnn_extended"),
    ],
)
def test_each_job_trains_and_saves_its_family(
    spark, planted_dir, experiment, folder, job, name
):
    rows = job(spark, planted_dir, folder.path, FAST_SETTINGS, TINY_SPEC).collect()
    saved_model, _ = ModelStore(folder.child("models")).load(name, TINY_SPEC)
    assert saved_model.network.architecture == FAMILIES[name]
    assert_same_rows(
        rows, experiment.predict([saved_model]).select(*training.PAIR_COLUMNS).collect()
    )


def test_later_jobs_reuse_saved_model(
    spark, planted_dir, experiment, folder, monkeypatch
):
    training.forecast_all_customers(
        spark, planted_dir, folder.path, settings=FAST_SETTINGS, spec=TINY_SPEC
    )
    monkeypatch.setattr(training.Experiment, "train", None)
    rows = training.forecast_all_customers(
        spark, planted_dir, folder.path, spec=TINY_SPEC
    ).collect()
    assert len(rows) == 2 * len(CUSTOMERS)
    expected_df = experiment.predict(fit(experiment)).select(
        "entity_id", "horizon", "y_pred"
    )
    # Use a looser tolerance: training sequences are floats, while scoring inputs are doubles.
    assert_same_rows(
        [row for row in rows if row[0] in HOLDOUT_CUSTOMERS],
        expected_df.collect(),
        1e-5,
    )

    options = {
        "models": ["cnn_lstm"],
        "model_dir": folder / "models",
        "spec": TINY_SPEC,
    }
    assert feature_importance(spark, planted_dir, **options).count() == len(
        TINY_SPEC.features
    )


def test_learned_embeddings_cover_every_category_and_null_code(spark, planted_dir):
    rows = training.fit_category_embeddings(
        spark, planted_dir, settings=FAST_SETTINGS, spec=TINY_SPEC
    ).collect()
    assert {
        (row.category, row.code) for row in rows if row.feature == TINY_SPEC.state
    } == {
        (ACTIVE, 0),
        (SUBSCRIBER, 1),
        (NEW, 2),
        (None, 3),
    }
    assert len({tuple(row.embedding) for row in rows}) == len(rows) == 7


def get_labels_by_split(data_dir):
    sql = f"""WITH {inputs_sql.LABELS}
    SELECT entity_id, split, horizon, label FROM ({datasets_sql.ALIGNED_SEQUENCES})
    JOIN labels USING (entity_id)"""
    return dict(iter(run_sql(sql, data_dir).to_pandas().groupby("split")))


def test_lookback_models_score_every_test_customer_in_edge_case_data(
    spark, awkward_dir
):
    test_labels = get_labels_by_split(awkward_dir)["test"].drop(columns="split")
    rows = training.train_lookback_models(
        spark, awkward_dir, settings=FAST_SETTINGS
    ).collect()
    expected = [
        (steps, *row)
        for steps in (12, 6, 3)
        for row in test_labels.itertuples(index=False)
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(math.isfinite(row.y_pred) for row in rows)


def test_all_families_beat_mean_baseline_with_default_settings(
    spark, medium_dir, folder
):
    splits = get_labels_by_split(medium_dir)
    train_means = splits["train"].groupby("horizon").label.mean()
    test_labels = splits["test"]
    baseline_mse = (
        (test_labels.horizon.map(train_means) - test_labels.label) ** 2
    ).mean()
    rows = training.select_forecaster(spark, medium_dir, folder.path).collect()
    best = min(rows, key=lambda row: row.val_loss)
    assert len(rows) == 4 and ModelStore(folder.child("models")).chosen() == best.family
    for row in rows:
        assert row[1:4] == tuple(
            len(splits[name]) // 12 for name in ("train", "val", "test")
        )
        assert (
            row.baseline_mse == pytest.approx(baseline_mse)
            and row.test_mse < 0.8 * baseline_mse
        )
        assert row.chosen == (row is best)
    standalone = training.train_and_score_cnn_lstm(spark, medium_dir).toPandas()
    (selection_mse,) = (row.test_mse for row in rows if row.family == "cnn_lstm")
    assert ((standalone.y_pred - standalone.y_true) ** 2).mean() == pytest.approx(
        selection_mse
    )


def test_interrupted_workflow_resumes_and_matches_direct_training(
    spark, planted_dir, experiment, folder, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    def run_workflow(settings=FAST_SETTINGS):
        return forecast_end_to_end(
            spark, planted_dir, folder.path, settings=settings, spec=TINY_SPEC
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Workflow, "predict", interrupt)
        run_workflow()
    # Simulate a partially written file left by the interrupted stage.
    folder.write_bytes("predictions/part-0.parquet", b"PAR1 cut short")
    for completed_stage in ("prepare", "build_sequences", "train"):
        monkeypatch.setattr(Workflow, completed_stage, interrupt)
    report_df = run_workflow().select(
        "horizon", "entity_count", "label_sum", "pred_sum"
    )

    predictions_by_horizon = (
        experiment.predict(fit(experiment)).toPandas().groupby("horizon")
    )
    expected = [
        (h, len(rows), rows.y_true.sum(), rows.y_pred.sum())
        for h, rows in predictions_by_horizon
    ]
    assert_same_rows(report_df.collect(), expected)
    with pytest.raises(ValueError, match="other settings"):
        run_workflow(LONG_TRAINING_SETTINGS)


def test_rejects_invalid_arguments_before_reading_data(spark):
    with pytest.raises(ValueError, match="unknown family"):
        training.select_forecaster(spark, "nowhere", families=["lstm", "transformer"])
    with pytest.raises(ValueError, match="no multiple of 3"):
        training.train_and_score_multihead(spark, "nowhere", width=20)
    with pytest.raises(ValueError, match="no folder"):
        forecast_end_to_end(spark, "nowhere", output_dir="/")
    with pytest.raises(ValueError, match="positive"):
        TrainingSettings(batch_size=0)
