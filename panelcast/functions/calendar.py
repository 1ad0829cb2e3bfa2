"""Column expressions that map timestamps to calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_add, expr, lit

from panelcast.spec import TIME, Calendar


def _days_since_first(calendar: Calendar) -> str:
    return f"datediff(to_date({TIME}), DATE'{calendar.first}')"


def is_on_calendar(calendar: Calendar) -> Column:
    """Check whether a row's snapshot time falls on a calendar date, ignoring the time of day."""
    return expr(
        f"{TIME} BETWEEN TIMESTAMP_NTZ'{calendar.first} 00:00:00'"
        f" AND TIMESTAMP_NTZ'{calendar.last} 23:59:59.999999'"
        f" AND {_days_since_first(calendar)} % {calendar.period_days} = 0"
    )


def period_number(calendar: Calendar) -> Column:
    """Return the 1-based period number of a row's snapshot date."""
    return expr(f"int({_days_since_first(calendar)} DIV {calendar.period_days}) + 1")


def period_date(calendar: Calendar, period: Column) -> Column:
    """Return the calendar date for a 1-based period number."""
    return date_add(
        lit(calendar.first), (period.cast("int") - 1) * calendar.period_days
    )
