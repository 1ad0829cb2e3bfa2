"""Helpers for quoting identifiers and building Spark SQL literals.

Expressions over a hundred feature columns are built as SQL strings: a string needs a single JVM
call, whereas the equivalent tree of ``Column`` objects needs thousands.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nanvl


def quote(name: str) -> str:
    """Quote a column name for SQL; feature names may contain dots, colons and dashes."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float | None) -> str:
    """Format a double as a SQL expression that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array_sql(exprs: Iterable[str]) -> str:
    return f"array({', '.join(exprs)})"


def array_of(columns: Iterable[str], element_type: str) -> Column:
    """Cast the columns to ``element_type`` and combine them into an array column."""
    return expr(array_sql(f"cast({quote(name)} AS {element_type})" for name in columns))


def literal_sql(value: Any, data_type: str) -> str:
    """Format nested lists and dicts as SQL that Spark constant-folds into a single literal.

    The value is serialized as JSON with quotes and dollar signs escaped, so its contents cannot
    terminate the literal or trigger variable substitution.
    """
    escaped_json = json.dumps(value).replace("'", "\\u0027").replace("$", "\\u0024")
    return f"from_json(r'{escaped_json}', '{data_type}')"


def typed_literal(value: Any, data_type: str) -> Column:
    return expr(literal_sql(value, data_type))


def index_in(names: Iterable[str], column: str) -> Column:
    """Return the 0-based index of a column's value in ``names``, or -1 if it is not found."""
    names_sql = literal_sql(list(names), "array<string>")
    return expr(f"int(array_position({names_sql}, {quote(column)})) - 1")


def nan_to_null(column: Column | str) -> Column:
    return nanvl(column, lit(None))
