"""Jobs that evaluate logged forecasts and training runs.

Jobs that accept ``forecast_log`` can read a training job's log from that path instead of the
default forecasts table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col

from panelcast.functions.calendar import period_date
from panelcast.functions.errors import SUMS, TOTAL_METRICS
from panelcast.functions.literals import quote
from panelcast.operators import audits, losses, quantiles, reports
from panelcast.operators.forecasts import (
    explode_horizon_pairs,
    build_lifetime_pairs,
    build_wide_table,
)
from panelcast.operators.history import summarise_history
from panelcast.operators.labels import filter_label_rows
from panelcast.plans.inputs import Inputs
from panelcast.runtime.folders import Folder
from panelcast.runtime.session import run_concurrently
from panelcast.runtime.workspace import checkpoint, resolve_output_folder
from panelcast.spec import (
    COHORT,
    DEFAULT_SPEC,
    ENTITY,
    HORIZON,
    MODEL,
    SPLIT,
    PanelSpec,
)

BY_HORIZON = (MODEL, HORIZON)


def forecast_pairs(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Join the latest predictions with their actual values and customer segments."""
    scored = Inputs(spark, data_dir, spec).scored(spec.categories)
    return explode_horizon_pairs(scored, [MODEL, ENTITY, *spec.categories]).select(
        MODEL,
        ENTITY,
        HORIZON,
        period_date(spec.labels, col(HORIZON)).alias("label_date"),
        "y_true",
        "y_pred",
        *map(quote, spec.categories),
    )


def prediction_label_table(
    spark: SparkSession,
    data_dir: str,
    spec: PanelSpec = DEFAULT_SPEC,
    forecast_log: str | None = None,
) -> DataFrame:
    """Return one wide row per model and customer, with predictions followed by actual values."""
    inputs = Inputs(spark, data_dir, spec, forecast_log=forecast_log)
    return build_wide_table(inputs.scored(), [MODEL, ENTITY], spec)


def horizon_totals(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compare predicted and actual totals at each horizon."""
    pairs = explode_horizon_pairs(Inputs(spark, data_dir, spec).scored(), [MODEL])
    return reports.measure(pairs, BY_HORIZON, TOTAL_METRICS)


def save_report(pairs: DataFrame, levels: reports.Levels, folder: Folder) -> DataFrame:
    """Write the horizon totals and the metrics for each report level, and return the metrics."""
    sums = checkpoint(reports.sum_levels(pairs, BY_HORIZON, levels))
    totals = sums.filter("report_level = 'total'").select(*BY_HORIZON, *SUMS)
    totals, metrics = reports.as_metrics(totals, TOTAL_METRICS), reports.as_metrics(
        sums
    )
    run_concurrently(
        folder.spark,
        lambda: totals.write.parquet(folder / "horizon_totals", "overwrite"),
        lambda: metrics.write.parquet(
            folder / "metrics", "overwrite", partitionBy="report_level"
        ),
    )
    return metrics


def save_evaluation(
    scored: DataFrame, levels: reports.Levels, folder: Folder, spec: PanelSpec
) -> DataFrame:
    """Write the ``save_report`` outputs and the wide table, and return the metrics.

    The labelled forecasts in ``scored`` are read twice, so they should be cheap to recompute.
    """
    pairs = explode_horizon_pairs(scored, [MODEL, *reports.level_inputs(levels)])
    wide_table = build_wide_table(scored, [MODEL, ENTITY], spec)
    metrics, _ = run_concurrently(
        folder.spark,
        lambda: save_report(pairs, levels, folder),
        lambda: wide_table.write.parquet(
            folder / "predictions_and_labels", "overwrite"
        ),
    )
    return metrics


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "dc",
    by_state: bool = False,
    spec: PanelSpec = DEFAULT_SPEC,
    forecast_log: str | None = None,
) -> DataFrame:
    """Compute error metrics overall, by state and by signup source for product line cc or dc.

    ``by_state`` also breaks down each source by state. Writes the horizon totals, the metrics and
    the wide table of predictions and labels.
    """
    levels = reports.source_levels(source, spec, by_state)
    inputs = Inputs(spark, data_dir, spec, forecast_log=forecast_log)
    folder = resolve_output_folder(spark, output_dir, "evaluation_report")
    scored = checkpoint(inputs.scored(reports.level_inputs(levels)))
    return save_evaluation(scored, levels, folder, spec)


def funnel_report(
    spark: SparkSession,
    data_dir: str,
    spec: PanelSpec = DEFAULT_SPEC,
    forecast_log: str | None = None,
) -> DataFrame:
    """Compute error metrics overall, by state, and by state and each signup source (cc and dc)."""
    levels = reports.funnel_levels(spec)
    segment_columns = reports.level_inputs(levels)
    scored = Inputs(spark, data_dir, spec, forecast_log=forecast_log).scored(
        segment_columns
    )
    pairs = explode_horizon_pairs(scored, [MODEL, *segment_columns])
    return reports.as_metrics(reports.sum_levels(pairs, BY_HORIZON, levels))


def metrics_by_category(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute error metrics for each value of every categorical feature."""
    scored = Inputs(spark, data_dir, spec).scored(spec.categories)
    unpivoted = scored.unpivot(
        [MODEL, "predictions", "labels"],
        list(map(quote, spec.categories)),
        "feature",
        "category",
    )
    pairs = explode_horizon_pairs(unpivoted, [MODEL, "feature", "category"])
    return reports.measure(pairs, [*BY_HORIZON, "feature", "category"])


def metrics_by_cohort(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute error metrics per transition cohort; customers count in every cohort they match."""
    inputs = Inputs(spark, data_dir, spec)
    pairs = explode_horizon_pairs(
        inputs.forecasts.join(inputs.cohort_members(), ENTITY), [COHORT, MODEL]
    )
    return reports.measure(pairs, [COHORT, *BY_HORIZON])


def lifetime_value_errors(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Evaluate forecasts of each customer's total value over all horizons, by state."""
    group_keys = [MODEL, spec.state]
    scored = Inputs(spark, data_dir, spec).scored([spec.state])
    return reports.measure(build_lifetime_pairs(scored, group_keys, spec), group_keys)


def model_leaderboard(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Rank models at each horizon on customers scored by every model, to avoid coverage bias."""
    inputs = Inputs(spark, data_dir, spec)
    model_count = inputs.table("forecasts").select(MODEL).distinct().count()
    return reports.leaderboard(
        explode_horizon_pairs(inputs.scored(), [MODEL, ENTITY]), model_count
    )


def baseline_errors(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute error metrics for a baseline that predicts each customer's historical mean."""
    inputs = Inputs(spark, data_dir, spec)
    entities = summarise_history(inputs.history, spec, mean_value=True).selectExpr(
        ENTITY, "mean_value", f"last_state AS {quote(spec.state)}"
    )
    mean_forecast = array_repeat("mean_value", spec.horizons)
    scored = inputs.splits(entities).members.withColumn("predictions", mean_forecast)
    return reports.measure(
        explode_horizon_pairs(scored, [SPLIT, spec.state]), [SPLIT, HORIZON, spec.state]
    )


def check_alignment(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Audit whether histories, labels and forecasts are complete and cover the same customers."""
    inputs = Inputs(spark, data_dir, spec)
    outcomes = filter_label_rows(inputs.table("outcomes", spec.labels), spec)
    return audits.audit_alignment(inputs.history, outcomes, inputs.forecasts, spec)


def quantile_buckets(
    spark: SparkSession,
    data_dir: str,
    buckets: int = 10,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Assign customers to quantile buckets by predicted value, for each model and horizon."""
    predictions = explode_horizon_pairs(
        checkpoint(Inputs(spark, data_dir, spec).forecasts), [MODEL, ENTITY]
    )
    edges = quantiles.exact_edges(predictions, BY_HORIZON, buckets)
    return quantiles.assign_buckets(predictions, edges, BY_HORIZON, buckets)


def compute_calibration(
    scored: DataFrame, buckets: int, compute_edges: Callable = quantiles.exact_edges
) -> DataFrame:
    """Compute error metrics for labelled forecasts within each quantile of predicted value."""
    pairs = explode_horizon_pairs(
        checkpoint(scored.select(MODEL, "predictions", "labels")), [MODEL]
    )
    edges = compute_edges(pairs, BY_HORIZON, buckets)
    bucketed_pairs = quantiles.assign_buckets(pairs, edges, BY_HORIZON, buckets)
    return reports.measure(
        bucketed_pairs, [*BY_HORIZON, "bucket_no", "lower_edge", "upper_edge"]
    )


def decile_stats(
    spark: SparkSession,
    data_dir: str,
    buckets: int = 10,
    spec: PanelSpec = DEFAULT_SPEC,
    forecast_log: str | None = None,
) -> DataFrame:
    """Compute calibration metrics for each quantile of predicted value."""
    return compute_calibration(
        Inputs(spark, data_dir, spec, forecast_log=forecast_log).scored(), buckets
    )


def decile_stats_approx(
    spark: SparkSession,
    data_dir: str,
    buckets: int = 10,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute calibration metrics using approximate quantiles to avoid a sort.

    Only the bucket edges are approximate; the metrics within each bucket are exact.
    """
    return compute_calibration(
        Inputs(spark, data_dir, spec).scored(), buckets, quantiles.approximate_edges
    )


def epoch_losses(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Aggregate logged batch losses into training and validation loss curves for each run."""
    return losses.compute_loss_curves(
        Inputs(spark, data_dir, spec).table("batch_losses")
    )


def early_stopping(
    spark: SparkSession,
    data_dir: str,
    patience: int = 3,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Find the epoch at which early stopping would have ended each logged run."""
    return losses.find_stopping_points(epoch_losses(spark, data_dir, spec), patience)
