"""Jobs that compute feature importance on the test split.

They use the stored models by default, or the models that a training job saved to ``model_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.functions.literals import quote
from panelcast.operators import importance, sampling
from panelcast.operators.features import FeatureFit
from panelcast.operators.history import summarise_history
from panelcast.operators.models import LOOKBACK_MODELS, Forecaster
from panelcast.operators.sequences import build_scoring_inputs
from panelcast.operators.skew import HotKeys
from panelcast.plans.inputs import Inputs
from panelcast.runtime.session import run_concurrently
from panelcast.spec import DEFAULT_SPEC, ENTITY, EVERYONE, MODEL, TEST, PanelSpec


@dataclass(frozen=True)
class _ImportanceAnalysis:
    """The stored models and test customers used to compute feature importance."""

    inputs: Inputs
    forecasters: list[Forecaster]
    fit: FeatureFit
    crowd: HotKeys
    members: DataFrame
    count: int

    @classmethod
    def load(
        cls, inputs: Inputs, models: Sequence[str], entities: DataFrame | None = None
    ):
        splits, hot_keys, (forecasters, fit) = run_concurrently(
            inputs.spark,
            lambda: inputs.splits(entities),
            inputs.crowd,
            lambda: inputs.stored_models(models),
        )
        return cls(
            inputs,
            forecasters,
            fit,
            hot_keys,
            splits.only(TEST),
            splits.sizes[EVERYONE][TEST],
        )

    def sequences(self, members_df: DataFrame) -> DataFrame:
        """Build model inputs with scaled labels and segment, aggregating only the given members."""
        spec = self.inputs.spec
        labels_df = self.fit.ranges.scale_labels(members_df, spec).select(
            ENTITY, "scaled_labels"
        )
        sequences = build_scoring_inputs(
            self.inputs.history, self.crowd, self.fit, spec, only=members_df
        )
        segment = sampling.segment_of(col(quote(spec.state)))
        return sequences.join(labels_df, ENTITY).withColumn("segment", segment)

    def error_changes(
        self, sequences: DataFrame, count: int, keep: Sequence[str]
    ) -> DataFrame:
        sequences = importance.repartition_for_compute(sequences, count)
        vocabulary = self.fit.vocabulary
        return importance.error_changes(
            sequences, self.forecasters, vocabulary, keep, self.inputs.spec
        )


def _validate_segments(segments: Sequence[str]) -> None:
    if not segments or not set(segments) <= set(sampling.SEGMENTS):
        raise ValueError(
            f"segments must be chosen from {sampling.SEGMENTS}, not {segments!r}"
        )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = tuple(LOOKBACK_MODELS),
    segments: Sequence[str] = sampling.SEGMENTS,
    model_dir: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Rank features by how much replacing them with random values changes each model's error.

    ``segments`` selects active subscribers, non-subscribers, or both.
    """
    _validate_segments(segments)
    analysis = _ImportanceAnalysis.load(
        Inputs(spark, data_dir, spec, model_dir), models
    )
    sequences = analysis.sequences(analysis.members).filter(
        col("segment").isin(*segments)
    )
    error_deltas_df = analysis.error_changes(sequences, analysis.count, ["segment"])
    return importance.rank_features(error_deltas_df, ["segment"])


def feature_importance_sampled(
    spark: SparkSession,
    data_dir: str,
    size: int = 20_000,
    models: Sequence[str] = tuple(LOOKBACK_MODELS),
    segments: Sequence[str] = sampling.SEGMENTS,
    model_dir: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Estimate feature importance from ``size`` non-subscribers and a tenth as many subscribers.

    Sampling runs on a narrow projection, so only sampled customers are aggregated and scored.
    """
    _validate_segments(segments)
    inputs = Inputs(spark, data_dir, spec, model_dir)
    entities_df = summarise_history(inputs.history, spec).select(
        ENTITY, "step_count", sampling.segment_of(col("fact_state")).alias("segment")
    )
    analysis = _ImportanceAnalysis.load(inputs, models, entities_df)
    quotas = {
        name: n for name, n in sampling.segment_quotas(size).items() if name in segments
    }
    eligible_df = analysis.members.filter(f"step_count <= {spec.steps}").drop(
        "draw_rank"
    )
    sample_df = sampling.draw_segment_samples(eligible_df, quotas, spec.seed)
    error_deltas_df = analysis.error_changes(
        analysis.sequences(sample_df), sum(quotas.values()), ["segment"]
    )
    return importance.rank_features(error_deltas_df, ["segment"])


def error_delta(
    spark: SparkSession,
    data_dir: str,
    model: str = "cnn_12",
    model_dir: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the change in a stored model's error per test customer and perturbed feature."""
    analysis = _ImportanceAnalysis.load(
        Inputs(spark, data_dir, spec, model_dir), [model]
    )
    return analysis.error_changes(
        analysis.sequences(analysis.members), analysis.count, [ENTITY]
    ).drop(MODEL)


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    model: str = "cnn_12",
    model_dir: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Measure the increase in error when a feature's histories are permuted across customers."""
    analysis = _ImportanceAnalysis.load(
        Inputs(spark, data_dir, spec, model_dir), [model]
    )
    sequences = analysis.sequences(analysis.members)
    return importance.compute_permutation_errors(
        sequences, analysis.forecasters[0], analysis.count, spec
    )


def perturbation_draws(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the seeded random replacement value for each test customer and feature."""
    inputs = Inputs(spark, data_dir, spec)
    step_counts_df = summarise_history(inputs.history, spec).select(
        ENTITY, "step_count"
    )
    splits, vocabulary = run_concurrently(
        spark,
        lambda: inputs.splits(step_counts_df, keep_labels=False),
        inputs.stored_vocabulary,
    )
    entities_df = splits.only(TEST).filter(f"step_count <= {spec.steps}")
    repartitioned_df = importance.repartition_for_compute(
        entities_df, splits.sizes[EVERYONE][TEST]
    )
    return importance.draw_feature_replacements(repartitioned_df, vocabulary, spec)
