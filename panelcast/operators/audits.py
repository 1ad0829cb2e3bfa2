"""Data quality checks for issues that would silently distort cohorts, sequences and forecasts."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
)

from panelcast.functions.literals import (
    array_sql,
    typed_literal,
    literal_sql,
    double_sql,
    quote,
)
from panelcast.operators.features import FeatureFit
from panelcast.operators.history import select_from_distinct_rows, fill_categories
from panelcast.operators.scaling import nan_to_null_exprs
from panelcast.spec import (
    DATE,
    ENTITY,
    MODEL,
    ROW_KEY,
    STATES,
    TIME,
    PanelSpec,
    code_column,
)

# 2**14 registers give a standard error of 0.8% in a sketch of about 16 KB.
SKETCH_BITS = 14

HISTORY_STATUSES = ("none", "short", "full", "long")


def audit_dates(snapshots: DataFrame, spec: PanelSpec) -> DataFrame:
    """Count duplicates, null IDs, restatements, invalid states and missing values per date.

    All metrics except ``row_count`` and ``repeated_rows`` are computed on deduplicated rows.
    """
    state_col = quote(spec.state)
    value_col = quote(spec.value)
    entity_counts = (
        snapshots.groupBy(
            *ROW_KEY,
            expr(f"coalesce({state_col} NOT IN {STATES}, true) AS bad_state"),
            expr(f"{value_col} IS NULL OR isnan({value_col}) AS missing_value"),
        )
        .count()
        .groupBy(expr(f"to_date({TIME}) AS {DATE}"), ENTITY)
        .agg(
            expr("sum(count) AS row_count"),
            expr("count(*) AS distinct_rows"),
            expr("count_if(bad_state) AS bad_states"),
            expr("count_if(missing_value) AS missing_values"),
        )
    )
    is_history = coalesce(col(DATE).isin(*spec.history.dates), lit(False))
    return entity_counts.groupBy(DATE).agg(
        is_history.alias("is_history"),
        expr("sum(row_count) AS row_count"),
        expr("sum(row_count - distinct_rows) AS repeated_rows"),
        expr(f"sum(if({ENTITY} IS NULL, distinct_rows, 0)) AS null_ids"),
        expr(f"count({ENTITY}) AS entity_count"),
        expr(
            f"count_if({ENTITY} IS NOT NULL AND distinct_rows > 1) AS restated_entities"
        ),
        expr("sum(bad_states) AS bad_states"),
        expr("sum(missing_values) AS missing_values"),
    )


def audit_fit_coverage(
    history: DataFrame, fit: FeatureFit, spec: PanelSpec
) -> DataFrame:
    """Count missing values and values outside the fitted range or vocabulary, by date and feature.

    Each row is reduced to one nullable flag per feature before deduplication, and rows with
    identical flags are aggregated before being exploded by feature.
    """
    checks = []
    for name, value in nan_to_null_exprs(history, spec.numerics).items():
        low, high = map(double_sql, fit.ranges.of(name))
        checks.append((value, f"{value} >= {low} AND {value} <= {high}"))
    for name in spec.categories:
        null_code = fit.vocabulary.null_code(name)
        checks.append((quote(name), f"{quote(code_column(name))} != {null_code}"))
    flags = array_sql(
        f"if({value} IS NULL, NULL, ({check}) IS true)" for value, check in checks
    )
    features = literal_sql(spec.features, "array<string>")
    return (
        select_from_distinct_rows(
            fit.vocabulary.encode(history), expr(f"{flags} AS inside")
        )
        .groupBy(expr(f"to_date({TIME}) AS {DATE}"), "inside")
        .count()
        .selectExpr("*", f"posexplode({features}) AS (at, feature)")
        .groupBy(DATE, "feature")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(inside[at] IS NULL, count, 0)) AS missing_count"),
            expr("sum(if(NOT inside[at], count, 0)) AS outside_count"),
        )
        .withColumn(
            "outside_share",
            expr("try_divide(outside_count, row_count - missing_count)"),
        )
    )


def audit_alignment(
    history: DataFrame, label_rows: DataFrame, forecasts: DataFrame, spec: PanelSpec
) -> DataFrame:
    """For each model, count all known customers by history, label and current forecast status.

    To avoid a cross join of customers and models, the number of customers without a forecast
    is computed as the group total minus the number that the model covers.
    """
    entity_records = (
        select_from_distinct_rows(history)
        .selectExpr(ENTITY, "1 AS steps", "false AS labelled")
        .union(label_rows.selectExpr(ENTITY, "0", "true"))
        .union(forecasts.selectExpr(ENTITY, "0", "false"))
        .filter(isnotnull(ENTITY))
    )
    profiles = entity_records.groupBy(ENTITY).agg(
        expr(
            f"""CASE WHEN sum(steps) = 0 THEN 'none' WHEN sum(steps) < {spec.steps} THEN 'short'
            WHEN sum(steps) = {spec.steps} THEN 'full' ELSE 'long' END AS history_status"""
        ),
        expr("bool_or(labelled) AS labelled"),
    )
    group_cols = ["history_status", "labelled"]
    is_full = (
        f"logged_length = {spec.horizons} AND forall(predictions, p -> p IS NOT NULL)"
    )
    coverage_counts = (
        forecasts.selectExpr(MODEL, ENTITY, f"{is_full} AS is_full")
        .join(profiles, ENTITY)
        .groupBy(MODEL, *group_cols)
        .agg(expr("count(*) AS covered"), expr("count_if(is_full) AS whole"))
    )
    all_groups = typed_literal(
        [
            dict(zip(group_cols, values))
            for values in product(HISTORY_STATUSES, (False, True))
        ],
        "array<struct<history_status: string, labelled: boolean>>",
    )
    return (
        forecasts.select(MODEL)
        .distinct()
        .select(MODEL, inline(all_groups))
        .join(profiles.groupBy(*group_cols).count(), group_cols)
        .join(coverage_counts, [MODEL, *group_cols], "left")
        .fillna(0, ["covered", "whole"])
        .selectExpr(
            MODEL,
            *group_cols,
            "stack(3, 'none', count - covered, 'full', whole, 'broken', covered - whole)"
            " AS (forecast_status, entity_count)",
        )
        .filter("entity_count > 0")
    )


def estimate_state_populations(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """Estimate per-date and cumulative distinct customers per state using HyperLogLog sketches."""
    state_col = quote(spec.state)
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy(state_col).orderBy(DATE)
    )
    return (
        fill_categories(history, [spec.state])
        .groupBy(expr(f"to_date({TIME}) AS {DATE}"), state_col)
        .agg(
            expr("count(*) AS row_count"),
            expr(f"hll_sketch_agg(xxhash64({ENTITY}), {SKETCH_BITS}) AS sketch"),
        )
        .withColumns(
            {
                "entities_on_date": hll_sketch_estimate("sketch"),
                "entities_so_far": hll_sketch_estimate(cumulative_sketch),
            }
        )
        .drop("sketch")
    )
