"""Jobs that train forecasters, save them, and predict for the held-out test customers.

Where a job takes a ``width``, it is the number of hidden units of the LSTM. ``options`` sets
any field of the model's ``Architecture``, such as dropout, layers or the embedding dimensions.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, expr

from panelcast.functions.literals import array_sql, typed_literal
from panelcast.operators import embeddings, sequences
from panelcast.operators.datasets import CohortPopulation, FullPopulation
from panelcast.operators.features import FeatureFit
from panelcast.operators.models import LOOKBACK_MODELS, Forecaster, ModelOptions, family
from panelcast.operators.scoring import forecast, forecast_vectors
from panelcast.operators.training import (
    DEFAULT_TRAINING,
    Candidate,
    TrainingSet,
    TrainingSettings,
    fit_forecasters,
)
from panelcast.plans.inputs import Inputs
from panelcast.runtime.bounded import create_local_dataframe
from panelcast.runtime.folders import Folder
from panelcast.runtime.session import run_concurrently
from panelcast.runtime.workspace import checkpoint, resolve_output_folder
from panelcast.sources.model_store import ModelStore
from panelcast.spec import (
    COHORT,
    DEFAULT_SPEC,
    ENTITY,
    HORIZON,
    MODEL,
    SPLIT,
    SPLITS,
    TEST,
    TRAIN,
    VAL,
    PanelSpec,
    Transition,
)

log = logging.getLogger(__name__)

PAIR_COLUMNS = (ENTITY, HORIZON, "y_true", "y_pred")


def predict_test_pairs(
    labelled_df: DataFrame,
    forecasters: Sequence[Forecaster],
    fit: FeatureFit,
    spec: PanelSpec,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return actual and predicted values in currency units per test customer, model and horizon."""
    test_df = labelled_df.filter(col(SPLIT) == TEST)
    scored_df = forecast(
        test_df, forecasters, fit.ranges, [COHORT, ENTITY, "labels", *keep], spec
    )
    return scored_df.withColumn("y_true", element_at("labels", col(HORIZON))).drop(
        "labels"
    )


@dataclass(frozen=True)
class Experiment:
    """A sequence dataset that is built once and reused to train multiple models."""

    data: TrainingSet
    fit: FeatureFit
    store: ModelStore
    spec: PanelSpec

    @classmethod
    def prepare(
        cls,
        inputs: Inputs,
        folder: Folder,
        transitions: Sequence[Transition] | None = None,
        learn_from_subscribers: bool = True,
    ) -> Experiment:
        spec = inputs.spec
        if transitions is None:
            population = FullPopulation(inputs.history, inputs.labels, spec)
        else:
            population = CohortPopulation(
                inputs.history, inputs.labels, spec, transitions
            )
        fit = population.fit()
        df = sequences.filter_trainable(
            population.sequences(fit), spec, keep_subscribers=True
        )
        if not learn_from_subscribers:
            df = sequences.without_subscribers(df)
        return cls.of_sequences(df, fit, folder, spec)

    @classmethod
    def of_sequences(
        cls, kept: DataFrame, fit: FeatureFit, folder: Folder, spec: PanelSpec
    ) -> Experiment:
        array_cols = ("cat_seq", "num_seq", "labels", "scaled_labels")
        data = TrainingSet.describe(
            checkpoint(kept.select(COHORT, ENTITY, SPLIT, *array_cols)), spec
        )
        return cls(data, fit, ModelStore(folder.child("models")), spec)

    def train(
        self, candidates: Sequence[Candidate], settings: TrainingSettings
    ) -> list[Forecaster]:
        """Train the candidates in shared passes and save each with its vocabulary and ranges."""
        models = fit_forecasters(
            self.data, candidates, self.fit.vocabulary, self.spec, settings
        )
        self.store.save(models, self.fit)
        return models

    def predict(self, forecasters: Sequence[Forecaster]) -> DataFrame:
        return predict_test_pairs(self.data.sequences, forecasters, self.fit, self.spec)

    def predict_vectors(
        self, forecasters: Sequence[Forecaster], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return test predictions as one ``pred_cltv`` array per customer and model."""
        test_df = self.data.sequences.filter(col(SPLIT) == TEST)
        return forecast_vectors(
            test_df, forecasters, self.fit.ranges, [ENTITY, *keep], self.spec
        )

    def test_errors(self, forecasters: Sequence[Forecaster]) -> DataFrame:
        """Return each model's ``test_mse`` and the ``baseline_mse`` of the mean training label."""
        train_df = self.data.sequences.filter(col(SPLIT) == TRAIN)
        means_expr = array_sql(f"avg(labels[{i}])" for i in range(self.spec.horizons))
        mean_label = element_at(train_df.selectExpr(means_expr).scalar(), col(HORIZON))
        return (
            self.predict(forecasters)
            .withColumn("mean_label", mean_label)
            .groupBy(MODEL)
            .agg(
                expr("avg(pow(y_pred - y_true, 2)) AS test_mse"),
                expr("avg(pow(mean_label - y_true, 2)) AS baseline_mse"),
            )
        )


def train_and_score(
    inputs: Inputs,
    candidate: Candidate,
    output_dir: str | None,
    settings: TrainingSettings,
    learn_from_subscribers: bool = True,
) -> DataFrame:
    """Train one model, save it under its name, and predict for the test customers."""
    folder = resolve_output_folder(inputs.spark, output_dir, f"train_{candidate.name}")
    experiment = Experiment.prepare(
        inputs, folder, learn_from_subscribers=learn_from_subscribers
    )
    return experiment.predict(experiment.train([candidate], settings)).select(
        *PAIR_COLUMNS
    )


def train_and_score_cnn_lstm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
    spec: PanelSpec = DEFAULT_SPEC,
    width: int = 12,
    options: ModelOptions | None = None,
) -> DataFrame:
    """Train the CNN-LSTM forecaster and predict for the test customers."""
    candidate = Candidate.of_family("cnn_lstm", options, hidden=width)
    return train_and_score(
        Inputs(spark, data_dir, spec), candidate, output_dir, settings
    )


def train_and_score_lstm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
    spec: PanelSpec = DEFAULT_SPEC,
    width: int = 24,
    layers: int = 2,
    options: ModelOptions | None = None,
) -> DataFrame:
    """Train the stacked LSTM forecaster and predict for the test customers."""
    candidate = Candidate.of_family("lstm", options, hidden=width, layers=layers)
    return train_and_score(
        Inputs(spark, data_dir, spec), candidate, output_dir, settings
    )


def train_and_score_dot_attention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
    spec: PanelSpec = DEFAULT_SPEC,
    width: int = 24,
    options: ModelOptions | None = None,
) -> DataFrame:
    """Train the LSTM with scaled dot-product attention and predict for the test customers."""
    candidate = Candidate.of_family("dot_attention", options, hidden=width)
    return train_and_score(
        Inputs(spark, data_dir, spec), candidate, output_dir, settings
    )


def train_and_score_multihead(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
    spec: PanelSpec = DEFAULT_SPEC,
    width: int = 24,
    options: ModelOptions | None = None,
) -> DataFrame:
    """Train the LSTM with three-head self-attention and predict for the test customers."""
    candidate = Candidate.of_family("multihead", options, hidden=width)
    return train_and_score(
        Inputs(spark, data_dir, spec), candidate, output_dir, settings
    )


def train_and_score_cnn_extended(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
    spec: PanelSpec = DEFAULT_SPEC,
    width: int = 12,
    options: ModelOptions | None = None,
) -> DataFrame:
    """Train the convolutional forecaster with a wide kernel, attention and autoregression."""
    candidate = Candidate.of_family("cnn_extended", options, hidden=width)
    return train_and_score(
        Inputs(spark, data_dir, spec), candidate, output_dir, settings
    )


def train_without_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Forecast from behaviour alone, excluding subscribers and current value from training.

    A subscriber's future payments mostly repeat the last one, which would mask the signal from
    other customers.
    """
    inputs = Inputs(spark, data_dir, spec)
    candidate = Candidate.of_family("cnn_no_value")
    return train_and_score(
        inputs, candidate, output_dir, settings, learn_from_subscribers=False
    )


def forecast_all_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "cnn_lstm",
    settings: TrainingSettings = DEFAULT_TRAINING,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Forecast every customer, labelled or not, with a model loaded from the model store.

    The model is trained first, unless a training job has already saved it under ``output_dir``.
    A history with more rows than there are dates is deduplicated to the last row per date.
    """
    folder = resolve_output_folder(spark, output_dir, "forecast_all_customers")
    inputs = Inputs(spark, data_dir, spec, folder / "models")
    if not ModelStore(folder.child("models")).holds(model):
        candidates = [Candidate.of_family(model)]
        Experiment.prepare(inputs, folder).train(candidates, settings)
    hot_keys, (models, fit) = run_concurrently(
        spark, inputs.crowd, lambda: inputs.stored_models([model])
    )
    scoring_df = sequences.build_all_scoring_inputs(inputs.history, hot_keys, fit, spec)
    return forecast(scoring_df, models, fit.ranges, [ENTITY], spec).select(
        ENTITY, HORIZON, "y_pred"
    )


def train_lookback_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train on the last 12, 6 and 3 snapshots to compare lookback windows."""
    folder = resolve_output_folder(spark, output_dir, "train_lookback_models")
    experiment = Experiment.prepare(Inputs(spark, data_dir, spec), folder)
    models = experiment.train(
        [Candidate(*item) for item in LOOKBACK_MODELS.items()], settings
    )
    lookbacks = {
        name: architecture.lookback for name, architecture in LOOKBACK_MODELS.items()
    }
    lookback = typed_literal(lookbacks, "map<string, int>")[col(MODEL)]
    return experiment.predict(models).select(lookback.alias("lookback"), *PAIR_COLUMNS)


def train_per_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train one forecaster per transition cohort and predict for that cohort's test customers.

    Cohorts without training or validation sequences are skipped with a warning.
    """
    inputs = Inputs(spark, data_dir, spec)
    transitions = inputs.transitions()
    folder = resolve_output_folder(spark, output_dir, "train_per_cohort")
    experiment = Experiment.prepare(inputs, folder, transitions)
    candidates = []
    for cohort in (transition.name for transition in transitions):
        if experiment.data.size(TRAIN, cohort) and experiment.data.size(VAL, cohort):
            candidates.append(
                Candidate(f"cnn_lstm_{cohort}", family("cnn_lstm"), cohort)
            )
        else:
            log.warning(
                "skipping cohort %r: it lacks train or validation sequences", cohort
            )
    return experiment.predict(experiment.train(candidates, settings)).select(
        COHORT, *PAIR_COLUMNS
    )


def fit_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "cnn_lstm",
    pause_after: int = 2,
    settings: TrainingSettings = DEFAULT_TRAINING,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train in two runs, checkpointing every epoch, and return the loss curve.

    The first run stops at epoch ``pause_after``. The second resumes from the checkpoint alone, as
    a rerun into the same folder would after a crash. The curve matches an uninterrupted run.
    """
    candidates = [Candidate.of_family(model)]
    folder = resolve_output_folder(spark, output_dir, "fit_with_restart")
    experiment = Experiment.prepare(Inputs(spark, data_dir, spec), folder)
    run_training = partial(
        fit_forecasters,
        experiment.data,
        candidates,
        experiment.fit.vocabulary,
        spec,
        settings,
        progress=folder.child("progress"),
    )
    run_training(pause_after=pause_after)
    experiment.store.save(run_training(), experiment.fit)
    losses_df = experiment.store.losses().filter(col(MODEL) == model)
    return losses_df.select("epoch_no", "train_loss", "val_loss", "rises")


def select_forecaster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: Sequence[str] = ("lstm", "dot_attention", "multihead", "cnn_lstm"),
    settings: TrainingSettings = DEFAULT_TRAINING,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train several model families on the same splits and select the best by validation loss.

    Test errors are reported alongside a baseline that predicts the mean training label; they are
    not used for model selection.
    """
    candidates = [Candidate.of_family(name) for name in families]
    folder = resolve_output_folder(spark, output_dir, "select_forecaster")
    experiment = Experiment.prepare(Inputs(spark, data_dir, spec), folder)
    models = experiment.train(candidates, settings)
    best = min(
        models, key=lambda model: (model.epochs[-1].val_mse or 0, model.name)
    ).name
    experiment.store.mark_chosen(best)

    errors_df = experiment.test_errors(models).withColumnRenamed(MODEL, "family")
    sizes = [experiment.data.size(split) for split in SPLITS]
    summary_df = create_local_dataframe(
        spark,
        [
            (model.name, *sizes, len(model.epochs), model.epochs[-1].val_mse)
            for model in models
        ],
        "family string, train_entities bigint, val_entities bigint, test_entities bigint,"
        " epochs_run int, val_loss double",
    )
    return summary_df.join(errors_df, "family", "left").withColumn(
        "chosen", col("family") == best
    )


def fit_category_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "cnn_lstm",
    settings: TrainingSettings = DEFAULT_TRAINING,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train a forecaster and export the learned embedding for every category value.

    The table has one row per feature and category, and one with a null category for missing and
    unseen values. Embeddings are exported as the network uses them, after norm clipping and Mish.
    """
    candidates = [Candidate.of_family(model)]
    folder = resolve_output_folder(spark, output_dir, "fit_category_embeddings")
    experiment = Experiment.prepare(Inputs(spark, data_dir, spec), folder)
    (forecaster,) = experiment.train(candidates, settings)
    tables = embeddings.apply_table_activations(
        embeddings.get_forecaster_tables(spark, forecaster), spec.categories
    )
    lookup_df = embeddings.build_lookup_table(tables, experiment.fit.vocabulary)
    lookup_df.write.parquet(folder / "embeddings", mode="overwrite")
    return spark.read.schema(lookup_df.schema).parquet(folder / "embeddings")
