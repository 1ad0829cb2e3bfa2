"""Align logged forecasts with actual values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.functions.literals import array_sql, quote
from panelcast.operators.history import fill_categories
from panelcast.operators.labels import array_to_columns
from panelcast.spec import ENTITY, HORIZON, MODEL, PanelSpec


def get_latest_forecasts(forecast_log: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the latest forecast for each model and customer as a ``predictions`` array.

    The array has exactly one element per horizon. Missing and NaN predictions become null and
    are never backfilled from older forecasts. ``logged_length`` is the original array length.
    """
    predictions = array_sql(
        f"nanvl(get(latest, {i}), NULL)" for i in range(spec.horizons)
    )
    return (
        forecast_log.groupBy(MODEL, ENTITY)
        .agg(expr("max_by(pred_cltv, scored_at) AS latest"))
        .selectExpr(
            MODEL,
            ENTITY,
            f"{predictions} AS predictions",
            "array_size(latest) AS logged_length",
        )
    )


def join_segments(scored_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Left join customer segments, defaulting to UNKNOWN for customers without a history."""
    segment_cols = [name for name in facts_df.columns if name != ENTITY]
    return fill_categories(scored_df.join(facts_df, ENTITY, "left"), segment_cols)


def explode_horizon_pairs(scored_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per horizon with a non-null ``y_pred``, plus ``y_true`` if labels exist."""
    label_exprs = ["labels[at] AS y_true"] if "labels" in scored_df.columns else []
    return (
        scored_df.selectExpr("*", "posexplode(predictions) AS (at, y_pred)")
        .filter("y_pred IS NOT NULL")
        .selectExpr(
            *map(quote, keep_cols), f"at + 1 AS {HORIZON}", *label_exprs, "y_pred"
        )
    )


def build_lifetime_pairs(
    scored_df: DataFrame, keep_cols: Sequence[str], spec: PanelSpec
) -> DataFrame:
    """Sum labels and predictions over all horizons, skipping forecasts with missing predictions."""

    def sum_sql(array_col):
        return " + ".join(f"{array_col}[{i}]" for i in range(spec.horizons))

    return scored_df.selectExpr(
        *map(quote, keep_cols),
        f"{sum_sql('labels')} AS y_true",
        f"{sum_sql('predictions')} AS y_pred",
    ).filter("y_pred IS NOT NULL")


def build_wide_table(
    scored_df: DataFrame, keep_cols: Sequence[str], spec: PanelSpec
) -> DataFrame:
    """Expand predictions, followed by actual values, into one column per label date."""
    return scored_df.selectExpr(
        *map(quote, keep_cols),
        *array_to_columns("predictions", spec.dated_columns("pred")),
        *array_to_columns("labels", spec.dated_columns("true")),
    )
