"""Build model inputs by collecting each customer's rows in time order, padded to a fixed length.

A history's *disposition* is the first of these rules that matches:

``too_long``        more steps than the calendar has dates; dropped
``excluded_state``  ends as an active subscriber when subscribers are excluded; dropped
``complete``        exactly as many steps as dates
``new``             shorter, and starts as a new user; left-padded for the time before signup
``lapsed_short``    shorter than ``min_lapsed_steps``, outside the test split; dropped
``lapsed``          any other short history; the customer is assumed to have become non-active
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, size

from panelcast.functions.literals import array_sql, quote
from panelcast.operators.features import FeatureFit
from panelcast.operators.history import is_lapsed
from panelcast.operators.scaling import nan_to_null_array_expr
from panelcast.operators.skew import SALT, HotKeys
from panelcast.operators.vocabulary import Vocabulary
from panelcast.spec import (
    COHORT,
    ENTITY,
    LOADED_AT,
    NEW,
    NON_ACTIVE,
    SPLIT,
    SUBSCRIBER,
    TEST,
    TIME,
    PanelSpec,
)

KEPT_DISPOSITIONS = ("complete", "new", "lapsed")


def disposition(spec: PanelSpec, keep_subscribers: bool) -> Column:
    """Classify a history by its step count, first and last states, and split."""
    is_excluded = "false" if keep_subscribers else f"last_state = '{SUBSCRIBER}'"
    return expr(f"""CASE
        WHEN step_count > {spec.steps} THEN 'too_long'
        WHEN {is_excluded} THEN 'excluded_state'
        WHEN step_count = {spec.steps} THEN 'complete'
        WHEN first_state = '{NEW}' THEN 'new'
        WHEN step_count < {spec.min_lapsed_steps} AND {SPLIT} != '{TEST}' THEN 'lapsed_short'
        ELSE 'lapsed' END AS disposition""")


def model_step_expr(spec: PanelSpec, precision: str) -> str:
    """Return SQL that builds one model input step from an encoded, scaled and imputed row."""
    numerics = array_sql(f"{precision}({quote(name)})" for name in spec.numerics)
    codes = array_sql(map(quote, spec.code_columns))
    categories = ", ".join(map(quote, spec.categories))
    return f"struct({TIME}, {LOADED_AT}, {categories}, {codes} AS codes, {numerics} AS numerics)"


def collect_steps(
    df: DataFrame,
    step_expr: str,
    max_steps: int | None,
    keys: Sequence[str] = (ENTITY,),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Collect each key's rows into a deduplicated, time-ordered ``steps`` array and ``step_count``.

    ``step_expr`` is SQL for a struct that starts with ``TIME`` and ``LOADED_AT``.
    ``passthrough_cols`` must be constant per key. Histories longer than ``max_steps`` are dropped.
    The input must not contain hot keys; use ``HotKeys.thin`` to ensure this.
    """
    prev_step = "get(steps, i - 1)"
    is_duplicate = f"step.{TIME} <=> {prev_step}.{TIME} AND step.{LOADED_AT} <=> {prev_step}.{LOADED_AT}"
    steps_df = (
        df.selectExpr(*keys, *passthrough_cols, f"{step_expr} AS step")
        .groupBy(*keys)
        .agg(
            expr("sort_array(collect_list(step)) AS steps"),
            *(expr(f"first({name}) AS {name}") for name in passthrough_cols),
        )
        .withColumn("steps", expr(f"filter(steps, (step, i) -> NOT ({is_duplicate}))"))
        .withColumn("step_count", size("steps"))
    )
    return (
        steps_df if max_steps is None else steps_df.filter(f"step_count <= {max_steps}")
    )


def collect_latest_steps(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Like ``collect_steps``, but use the last row of each of a customer's most recent dates.

    The transformed input must have at most a few rows per customer and date.
    """
    is_last_of_day = f"NOT to_date(step.{TIME}) <=> to_date(get(steps, i - 1).{TIME})"
    latest_steps = (
        f"slice(filter(steps, (step, i) -> {is_last_of_day}), 1, {spec.steps})"
    )
    return (
        df.selectExpr(ENTITY, f"{model_step_expr(spec, 'double')} AS step")
        .groupBy(ENTITY)
        .agg(expr("sort_array(collect_list(step), false) AS steps"))
        .withColumn("steps", expr(f"reverse({latest_steps})"))
        .withColumn("step_count", size("steps"))
    )


def build_raw_sequences(
    history: DataFrame, hot_keys: HotKeys, spec: PanelSpec
) -> DataFrame:
    """Collect each customer's snapshots into unscaled, unpadded arrays, replacing NaN with null."""
    numerics = nan_to_null_array_expr(history, spec.numerics)
    categories = array_sql(map(quote, spec.categories))
    step_expr = f"struct({TIME}, {LOADED_AT}, {categories} AS categories, {numerics} AS numerics)"
    df = hot_keys.thin(history, spec.steps).repartition(ENTITY)
    return collect_steps(df, step_expr, spec.steps).selectExpr(
        ENTITY,
        "step_count",
        f"steps.{TIME} AS time_seq",
        "steps.numerics AS num_seq",
        "steps.categories AS cat_seq",
    )


def pad_steps(
    steps_df: DataFrame, vocabulary: Vocabulary, spec: PanelSpec, aligned: bool = False
) -> DataFrame:
    """Convert ``steps`` to full-length ``num_seq`` and ``cat_seq``, plus customer attributes.

    New customers are left-padded with zeros and null codes. For lapsed customers, the codes are
    right-padded with the first step's codes, with the state set to non-active. By default that
    state also replaces the first observed one and the numerics are left-padded with zeros, which
    is the layout the stored models were trained on. With ``aligned``, the numerics are right-padded
    too, and observed steps are unchanged.

    The attributes are the last row's time and categories, with a non-active state for lapsed
    customers; ``first_state`` and ``last_state`` keep the observed states.
    """
    state = quote(spec.state)
    state_idx = spec.categories.index(spec.state)
    lapsed = is_lapsed("step_count", f"steps[0].{state}", spec)
    pad_length = f"{spec.steps} - step_count"
    zeros = f"array_repeat(array_repeat(0F, {len(spec.numerics)}), {pad_length})"
    non_active_codes = (
        f"transform(steps[0].codes, (code, i) -> if(i = {state_idx}, _idle_code, code))"
    )
    num_seq = f"concat({zeros}, steps.numerics)"
    if aligned:
        num_seq = f"if({lapsed}, concat(steps.numerics, {zeros}), {num_seq})"
        unpadded_codes = "steps.codes"
    else:
        unpadded_codes = (
            f"concat(array({non_active_codes}), slice(steps.codes, 2, step_count))"
        )
    cat_seq = f"""if(
        {lapsed},
        concat({unpadded_codes}, array_repeat({non_active_codes}, {pad_length})),
        concat(array_repeat(_null_codes, {pad_length}), steps.codes))"""
    attributes = {
        name: f"element_at(steps, -1).{quote(name)}"
        for name in (TIME, *spec.categories)
    }
    last_state = attributes[spec.state]
    attributes[spec.state] = f"if({lapsed}, '{NON_ACTIVE}', {last_state})"
    constants = {
        "_null_codes": vocabulary.null_codes(),
        "_idle_code": vocabulary.state_code(spec.state, NON_ACTIVE),
    }
    return steps_df.withColumns(constants).selectExpr(
        "* EXCEPT (steps, _null_codes, _idle_code)",
        f"steps[0].{state} AS first_state",
        f"{last_state} AS last_state",
        f"{cat_seq} AS cat_seq",
        f"{num_seq} AS num_seq",
        *(f"{sql} AS {quote(name)}" for name, sql in attributes.items()),
    )


def collect_history_steps(
    history: DataFrame,
    hot_keys: HotKeys,
    fit: FeatureFit,
    spec: PanelSpec,
    precision: str,
    only: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Collect the model steps of customers whose raw history is not too long.

    If given, ``only`` restricts the result to the customers it contains. Rows are shuffled once,
    while their values are still small integers, and scaled afterwards.
    """
    df = hot_keys.thin(history, spec.steps)
    if only is not None:
        df = df.join(only.select(ENTITY), ENTITY, "left_semi")
    transformed = fit.transform(df, spec, by_entity=True, partitions=partitions)
    return collect_steps(transformed, model_step_expr(spec, precision), spec.steps)


def collect_dataset_steps(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Collect model steps from transformed rows that already have cohort, split and labels.

    All rows of a customer share one ``SALT``; input bucketed by both needs no shuffle.
    """
    keys = (ENTITY, SALT, COHORT, SPLIT)
    return collect_steps(
        df, model_step_expr(spec, "float"), spec.steps, keys, ["labels"]
    ).drop(SALT)


def build_scoring_inputs(
    history: DataFrame,
    hot_keys: HotKeys,
    fit: FeatureFit,
    spec: PanelSpec,
    only: DataFrame | None = None,
) -> DataFrame:
    """Build padded, double-precision inputs for the customers ``collect_history_steps`` keeps."""
    steps_df = collect_history_steps(history, hot_keys, fit, spec, "double", only)
    return pad_steps(steps_df, fit.vocabulary, spec)


def build_all_scoring_inputs(
    history: DataFrame, hot_keys: HotKeys, fit: FeatureFit, spec: PanelSpec
) -> DataFrame:
    """Like ``build_scoring_inputs``, but include every customer.

    Histories that are too long are reduced to the last row of each date.
    """
    df = fit.transform(
        hot_keys.thin_dates(history, spec.steps + 1), spec, by_entity=True
    )
    is_last_of_day = f"NOT to_date(step.{TIME}) <=> to_date(get(steps, i + 1).{TIME})"
    daily_steps = f"filter(steps, (step, i) -> {is_last_of_day})"
    steps_df = (
        collect_steps(df, model_step_expr(spec, "double"), max_steps=None)
        .withColumn(
            "steps", expr(f"if(step_count > {spec.steps}, {daily_steps}, steps)")
        )
        .withColumn("step_count", size("steps"))
    )
    return pad_steps(steps_df, fit.vocabulary, spec)


def build_labelled_sequences(
    steps_df: DataFrame, fit: FeatureFit, spec: PanelSpec, aligned: bool = False
) -> DataFrame:
    """Build padded inputs with ``scaled_labels`` from collected steps and their ``labels``."""
    padded = pad_steps(
        fit.ranges.scale_labels(steps_df, spec), fit.vocabulary, spec, aligned
    )
    return padded.withColumn(
        "scaled_labels", expr("cast(scaled_labels AS array<float>)")
    )


def filter_trainable(
    sequences: DataFrame, spec: PanelSpec, keep_subscribers: bool
) -> DataFrame:
    """Add the ``disposition`` column and keep the sequences eligible for training."""
    classified = sequences.select("*", disposition(spec, keep_subscribers))
    return classified.filter(f"disposition IN {KEPT_DISPOSITIONS}")


def require_full_length(sequences: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add a check that fails on read unless a sequence has exactly one step per history date."""
    error_message = (
        f"concat('a sequence of ', {ENTITY}, ' does not have {spec.steps} steps')"
    )
    return sequences.withColumns(
        {
            name: expr(
                f"if(size({name}) = {spec.steps}, {name}, raise_error({error_message}))"
            )
            for name in ("cat_seq", "num_seq")
        }
    )


def without_subscribers(sequences: DataFrame) -> DataFrame:
    """Drop sequences whose last observed state is subscriber, except in the test split."""
    return sequences.filter(f"{SPLIT} = '{TEST}' OR last_state != '{SUBSCRIBER}'")


def drop_value_feature(sequences: DataFrame) -> DataFrame:
    """Remove the first numeric feature, current value, from every step."""
    return sequences.withColumn(
        "num_seq", expr("transform(num_seq, s -> slice(s, 2, size(s)))")
    )
