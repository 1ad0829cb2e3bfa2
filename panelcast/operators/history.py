"""Filter and summarise customer histories.

Rows are ordered by snapshot time, then load time, so a restated row follows its original.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    expr,
    isnotnull,
    rank,
    row_number,
    to_date,
)

from panelcast.functions.calendar import is_on_calendar, period_date, period_number
from panelcast.functions.literals import array_of, array_sql, quote, nan_to_null
from panelcast.operators.ranking import with_running_totals
from panelcast.operators.skew import HotKeys, top_n_per_key
from panelcast.runtime.session import run_concurrently, shuffle_partitions
from panelcast.runtime.workspace import stage
from panelcast.spec import (
    DATE,
    ENTITY,
    LOADED_AT,
    NEW,
    NON_ACTIVE,
    ROW_KEY,
    TIME,
    UNKNOWN,
    PanelSpec,
)

TIME_ORDER = f"struct({TIME}, {LOADED_AT})"
HAS_KEY = f"{ENTITY} IS NOT NULL AND {TIME} IS NOT NULL"


def filter_history_rows(snapshots: DataFrame, spec: PanelSpec) -> DataFrame:
    """Keep rows that have a non-null ID and fall on a history date."""
    return snapshots.filter(isnotnull(ENTITY) & is_on_calendar(spec.history))


def filter_valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep rows with a non-null ID and timestamp, on any date, and add ``snapshot_date``."""
    return snapshots.filter(HAS_KEY).withColumn(DATE, to_date(TIME))


def get_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key."""
    return top_n_per_key(df, keys, [desc(TIME), desc(LOADED_AT)])


def daily_rows(dated: DataFrame) -> DataFrame:
    """Return the latest row for each customer and date."""
    return get_latest_rows(dated, [ENTITY, DATE])


def select_from_distinct_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the row key and ``columns``, then drop duplicates."""
    return df.select(*ROW_KEY, *columns).distinct()


def fill_categories(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: expr(f"coalesce({quote(name)}, '{UNKNOWN}')") for name in categories}
    )


def pack_event_counts(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Replace the event count columns with one ``event_counts`` array at the same position."""
    other_cols = [quote(name) for name in df.columns if name not in spec.event_counts]
    position = df.columns.index(spec.event_counts[0])
    counts_array = array_of(spec.event_counts, spec.count_type).alias("event_counts")
    return df.select(*other_cols[:position], counts_array, *other_cols[position:])


def is_lapsed(step_count: str, first_state: str, spec: PanelSpec) -> str:
    """Return a SQL predicate matching short histories whose first state is not NEW."""
    return f"({step_count} < {spec.steps} AND NOT {first_state} <=> '{NEW}')"


def summarise_history(
    history: DataFrame,
    spec: PanelSpec,
    categories: Sequence[str] = (),
    mean_value: bool = False,
) -> DataFrame:
    """Return one row per customer summarising its history length and first and last snapshots.

    ``step_count`` counts distinct rows. ``fact_state`` is the state to report: the latest state,
    or non-active for a ``lapsed`` customer. ``categories`` come from the latest row. Null states
    and categories become UNKNOWN. ``mean_value`` adds the mean value, ignoring nulls and NaNs and
    defaulting to 0.

    Both shuffles follow a partial aggregation, so histories of any length are supported.
    """
    state_col = quote(spec.state)
    other_categories = [name for name in categories if name != spec.state]
    last_fields = ", ".join([TIME, state_col, *map(quote, other_categories)])
    columns = [state_col, *map(quote, other_categories)]
    agg_exprs = [
        "count(*) AS step_count",
        f"min_by(struct({TIME}, {state_col}), {TIME_ORDER}) AS _first",
        f"max_by(struct({last_fields}), {TIME_ORDER}) AS _last",
    ]
    if mean_value:
        columns.append(nan_to_null(quote(spec.value)).alias("_value"))
        agg_exprs.append("coalesce(avg(_value), 0D) AS mean_value")
    lapsed_sql = is_lapsed("step_count", f"_first.{state_col}", spec)
    agg_df = (
        select_from_distinct_rows(history, *columns)
        .groupBy(ENTITY)
        .agg(*map(expr, agg_exprs))
    )
    summary = agg_df.selectExpr(
        "* EXCEPT (_first, _last)",
        f"_first.{TIME} AS first_time",
        f"_first.{state_col} AS first_state",
        f"_last.{TIME} AS last_time",
        f"_last.{state_col} AS last_state",
        f"{lapsed_sql} AS lapsed",
        f"if({lapsed_sql}, '{NON_ACTIVE}', _last.{state_col}) AS fact_state",
        *(f"_last.{quote(name)}" for name in other_categories),
    )
    return fill_categories(
        summary, ["first_state", "last_state", "fact_state", *other_categories]
    )


def get_report_segments(
    history: DataFrame, spec: PanelSpec, categories: Sequence[str]
) -> DataFrame:
    """Return each customer's reporting segments, treating lapsed customers as non-active."""
    summary = summarise_history(history, spec, categories).withColumnRenamed(
        "fact_state", spec.state
    )
    return summary.select(ENTITY, *map(quote, categories))


def get_latest_facts(
    df: DataFrame, spec: PanelSpec, columns: Sequence[str] = (TIME,)
) -> DataFrame:
    """Return each customer's latest ``columns`` and categories; null categories become UNKNOWN."""
    fields = ", ".join(map(quote, (*columns, *spec.categories)))
    latest_df = df.groupBy(ENTITY).agg(
        expr(f"max_by(struct({fields}), {TIME_ORDER}) AS last")
    )
    return fill_categories(latest_df.select(ENTITY, "last.*"), spec.categories)


def compute_completeness(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """Report whether each customer's history is complete by row count and by date coverage."""
    presence_flags = array_sql(
        f"bool_or(step = {step})" for step in range(1, spec.steps + 1)
    )
    first_missing_step = expr("nullif(array_position(present, false), 0)")
    return (
        history.groupBy(*ROW_KEY)
        .count()
        .withColumn("step", period_number(spec.history))
        .groupBy(ENTITY)
        .agg(
            expr("sum(count) AS row_count"),
            expr("count(*) AS distinct_rows"),
            expr(f"{presence_flags} AS present"),
        )
        .withColumn("date_count", expr("size(array_remove(present, false))"))
        .withColumns(
            {
                "complete_by_rows": expr(f"row_count = {spec.steps}"),
                "complete_by_dates": expr(f"date_count = {spec.steps}"),
                "first_missing_date": period_date(spec.history, first_missing_step),
            }
        )
        .drop("present")
    )


def order_by_length(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """Number the distinct rows by history length (longest first), customer and time.

    Histories longer than the calendar are excluded. Customer offsets are computed from the key
    columns alone and determine each wide row's output partition, so the partitions are in
    ``row_no`` order without a sampling pass or a global sort.
    """
    spark = history.sparkSession
    lengths = (
        select_from_distinct_rows(history)
        .groupBy(ENTITY)
        .agg(expr("count(*) AS step_count"))
        .filter(f"step_count <= {spec.steps}")
    )
    order = [desc("step_count"), ENTITY]
    hot_keys, totals = run_concurrently(
        spark,
        lambda: HotKeys.find(history),
        lambda: with_running_totals(
            lengths, [], order, col("step_count"), single_window_rows=0
        ),
    )
    partitions = shuffle_partitions(spark)
    offsets = totals.withColumn(
        "_part", expr(f"int(weight_before / group_weight * {partitions})")
    )
    entity_window = Window.partitionBy("_part", "weight_before").orderBy(
        TIME, LOADED_AT
    )
    return (
        hot_keys.thin(history, spec.steps)
        .join(stage(offsets, "places"), ENTITY)
        .repartitionById(partitions, "_part")
        .withColumns(
            {
                "step_no": dense_rank().over(entity_window),
                "_original": rank().over(entity_window)
                == row_number().over(entity_window),
            }
        )
        .filter("_original")
        .selectExpr(
            "weight_before + step_no AS row_no",
            "int(step_count) AS step_count",
            "step_no",
            *map(quote, history.columns),
        )
        .sortWithinPartitions("row_no")
    )
