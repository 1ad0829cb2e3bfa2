"""Helpers for reading and writing test tables and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.sources.tables import table_path, table_schemas
from panelcast.spec import DEFAULT_SPEC

TABLES = tuple(table_schemas(DEFAULT_SPEC))


def read_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def copy_tables(source_dir, target, **overrides):
    """Copy all input tables to ``target``, replacing the rows of those named in ``overrides``."""
    Path(target).mkdir(exist_ok=True)
    for name in TABLES:
        table = pq.read_table(table_path(source_dir, name))
        if name in overrides:
            table = pa.Table.from_pylist(overrides[name], table.schema)
        pq.write_table(table, table_path(target, name))
    return str(target)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        exact_items = [
            item for item in value if not isinstance(item, (float, list, tuple))
        ]
        return repr(exact_items) + "".join(map(_sort_key, value))
    return f"{value + 0:.5e}" if isinstance(value, float) else ""


def _is_close(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        items_close = (_is_close(*pair, tolerance) for pair in zip(left, right))
        return left == right or (len(left) == len(right) and all(items_close))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row}\nis not\n{expected_row}"


def _type_name(dtype):
    return (
        f"[{_type_name(dtype.value_type)}]" if pa.types.is_list(dtype) else str(dtype)
    )


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows."""
    schemas = [
        [(f.name, _type_name(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]}\nis not\n{schemas[1]}"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
