"""Cohorts of customers who transitioned between lifecycle states."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr, inline, when

from panelcast.functions.calendar import period_date, period_number
from panelcast.functions.literals import (
    array_sql,
    typed_literal,
    literal_sql,
    index_in,
    quote,
)
from panelcast.operators.history import TIME_ORDER
from panelcast.runtime.bounded import collect_bounded
from panelcast.spec import (
    COHORT,
    DATE,
    ENTITY,
    HORIZON,
    LOADED_AT,
    STATES,
    TIME,
    UNKNOWN,
    PanelSpec,
    Transition,
)

log = logging.getLogger(__name__)

MAX_RULES = 1_000
ABSENT = "ABSENT"


def valid_transitions(rules_df: DataFrame) -> list[Transition]:
    """Parse a rule table into transitions sorted by name, logging and skipping invalid rules."""
    transitions = []
    for rule in collect_bounded(rules_df, MAX_RULES, "cohort rules"):
        try:
            states = tuple(rule.initial_states), tuple(rule.converted_states)
            transitions.append(Transition(rule.cohort_name, *states))
        except ValueError as exc:
            log.warning("skipping an invalid rule: %s", exc)
    return sorted(transitions, key=lambda transition: transition.name)


def transition_members(
    history: DataFrame, transitions: Sequence[Transition], spec: PanelSpec
) -> DataFrame:
    """Return one row per cohort and customer whose full history matches the cohort's transition.

    Rows on the first two dates count only if the rule allows their state. A customer qualifies
    when the remaining row count, including duplicates, equals the number of history dates. An
    extra row can therefore mask a missing date, in which case ``all_dates`` is false. A single
    fixed-size aggregation supports any number of rules.
    """

    def state_counts_sql(step):
        return array_sql(
            f"count_if(step = {step} AND state = {i})" for i in range(len(STATES))
        )

    def allowed_count_sql(counts_col, flags_col):
        return " + ".join(
            f"if({flags_col}[{i}], {counts_col}[{i}], 0)" for i in range(len(STATES))
        )

    rules = [
        {
            COHORT: rule.name,
            "initial": [state in rule.initial for state in STATES],
            "converted": [state in rule.converted for state in STATES],
        }
        for rule in transitions
    ]
    rule_type = (
        f"struct<{COHORT}: string, initial: array<boolean>, converted: array<boolean>>"
    )
    later_date_counts = [
        f"bit_count(bit_or(if(step BETWEEN {start} AND {start + 63}, shiftleft(1L, step), 0)))"
        for start in range(3, spec.steps + 1, 64)
    ]
    return (
        history.select(
            ENTITY,
            period_number(spec.history).alias("step"),
            index_in(STATES, spec.state).alias("state"),
        )
        .groupBy(ENTITY)
        .agg(
            expr(f"{state_counts_sql(1)} AS on_first"),
            expr(f"{state_counts_sql(2)} AS on_second"),
            expr("count_if(step > 2) AS later_rows"),
            expr(
                f"{' + '.join(['2', *later_date_counts])} = {spec.steps} AS all_later_dates"
            ),
        )
        .select("*", inline(typed_literal(rules, f"array<{rule_type}>")))
        .withColumns(
            {
                "first_rows": expr(allowed_count_sql("on_first", "initial")),
                "second_rows": expr(allowed_count_sql("on_second", "converted")),
            }
        )
        .filter(f"first_rows + second_rows + later_rows = {spec.steps}")
        .selectExpr(
            COHORT,
            ENTITY,
            "first_rows > 0 AND second_rows > 0 AND all_later_dates AS all_dates",
        )
    )


def matches_cohort_rule(transitions: Sequence[Transition], spec: PanelSpec) -> Column:
    """Return a predicate for history rows that satisfy the rule of their assigned cohort."""
    rules = {transition.name: asdict(transition) for transition in transitions}
    rule_type = "struct<initial: array<string>, converted: array<string>>"
    rule = typed_literal(rules, f"map<string, {rule_type}>")[col(COHORT)]
    step = period_number(spec.history)
    state = col(quote(spec.state))
    return (
        when(step == 1, array_contains(rule["initial"], state))
        .when(step == 2, array_contains(rule["converted"], state))
        .otherwise(True)
    )


def value_curves(members: DataFrame) -> DataFrame:
    """Aggregate the members' ``labels`` into actual value per cohort and horizon."""
    cumulative_sum = F.sum("label_sum").over(
        Window.partitionBy(COHORT).orderBy(HORIZON)
    )
    return (
        members.selectExpr(COHORT, "posexplode(labels) AS (at, label)")
        .groupBy(COHORT, expr(f"at + 1 AS {HORIZON}"))
        .agg(
            expr("count(*) AS entity_count"),
            expr("count_if(label > 0) AS paying_count"),
            expr("sum(label) AS label_sum"),
        )
        .withColumns(
            {
                "mean_label": expr("label_sum / entity_count"),
                "cumulative_mean": cumulative_sum / col("entity_count"),
            }
        )
    )


def count_state_transitions(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """Count customers for each state transition between consecutive dates.

    The state for a date comes from its latest row, or is ABSENT if the customer has no row.
    """
    state_sql = f"coalesce({quote(spec.state)}, '{UNKNOWN}')"
    daily_states_sql = array_sql(
        f"max_by({state_sql}, {TIME_ORDER}) FILTER (WHERE step = {step})"
        for step in range(1, spec.steps + 1)
    )
    from_state_total = F.sum("entity_count").over(
        Window.partitionBy("from_date", "from_state")
    )
    return (
        history.withColumn("step", period_number(spec.history))
        .groupBy(ENTITY)
        .agg(expr(f"{daily_states_sql} AS states"))
        .selectExpr(
            "states",
            f"posexplode(slice(states, 2, {spec.steps - 1})) AS (at, to_state)",
        )
        .withColumn("from_state", expr("states[at]"))
        .filter("from_state IS NOT NULL OR to_state IS NOT NULL")
        .fillna(ABSENT, ["from_state", "to_state"])
        .withColumn("from_date", period_date(spec.history, expr("at + 1")))
        .groupBy("from_date", "from_state", "to_state")
        .agg(expr("count(*) AS entity_count"))
        .withColumn("entity_share", col("entity_count") / from_state_total)
    )


def detect_transitions(
    histories: DataFrame, transitions: Sequence[Transition], spec: PanelSpec
) -> DataFrame:
    """Return one row per customer, with transitions spanning exactly one period in ``moves``.

    The input has one row per customer, with its snapshots in an unordered ``rows`` array, so no
    shuffle is needed. The state for a date comes from its latest snapshot.
    """
    is_latest_for_date = f"NOT day.{DATE} <=> get(days, i - 1).{DATE}"
    time_fields = f"own.{TIME}, own.{LOADED_AT}, to_date(own.{TIME}) AS {DATE}"
    snapshots = f"transform(rows, own -> struct({time_fields}, own.{quote(spec.state)} AS state))"
    cohorts_by_states = {
        source: {
            target: [
                t.name
                for t in transitions
                if source in t.initial and target in t.converted
            ]
            for target in STATES
        }
        for source in STATES
    }
    lookup = literal_sql(cohorts_by_states, "map<string, map<string, array<string>>>")
    previous = f"try_element_at(states, day.{DATE} - {spec.history.period_days})"
    names = f"coalesce(try_element_at(try_element_at({lookup}, {previous}), day.state), array())"
    move = f"struct(name AS {COHORT}, day.{DATE}, {previous} AS from_state, day.state AS to_state)"
    return (
        histories.selectExpr(ENTITY, f"sort_array({snapshots}, false) AS days")
        .withColumn("days", expr(f"filter(days, (day, i) -> {is_latest_for_date})"))
        .withColumn("states", expr(f"map_from_arrays(days.{DATE}, days.state)"))
        .selectExpr(
            ENTITY,
            f"flatten(transform(days, day -> transform({names}, name -> {move}))) AS moves",
        )
    )
