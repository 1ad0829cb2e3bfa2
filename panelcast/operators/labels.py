"""Labels: each customer's total value at each forecast horizon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from panelcast.functions.calendar import is_on_calendar, period_number
from panelcast.functions.literals import array_sql, quote
from panelcast.spec import ENTITY, HORIZON, PanelSpec


def filter_label_rows(outcomes: DataFrame, spec: PanelSpec) -> DataFrame:
    """Keep outcomes with a non-null id that fall on a label date, and add their ``horizon``."""
    label_rows = outcomes.filter(isnotnull(ENTITY) & is_on_calendar(spec.labels))
    return label_rows.withColumn(HORIZON, period_number(spec.labels))


def settled(total: str) -> str:
    """Return SQL that replaces a null or NaN ``total`` with 0."""
    return f"coalesce(nanvl({total}, 0D), 0D)"


def sum_by_horizon(df: DataFrame, amount_col: str, spec: PanelSpec) -> DataFrame:
    """Return one row per customer with ``labels``, an array of amounts summed by ``horizon``.

    The horizons are known from the calendar, which avoids the job a pivot would run to find them.
    """
    horizons = range(1, spec.horizons + 1)
    sum_exprs = (
        f"sum({quote(amount_col)}) FILTER (WHERE {HORIZON} = {h})" for h in horizons
    )
    return df.groupBy(ENTITY).agg(
        expr(f"{array_sql(map(settled, sum_exprs))} AS labels")
    )


def build_label_vectors(outcomes: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return one row per labelled customer with its ``labels`` array."""
    return sum_by_horizon(filter_label_rows(outcomes, spec), spec.value, spec)


def array_to_columns(array_expr: str, names: Sequence[str]) -> list[str]:
    """Return SQL expressions that unpack an array into named columns; missing elements are null."""
    return [
        f"get({array_expr}, {index}) AS {quote(name)}"
        for index, name in enumerate(names)
    ]
