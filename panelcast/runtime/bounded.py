"""Helpers for moving small tables, such as rules and weights, between Spark and the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising an error rather than truncating if ``max_rows`` is exceeded."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{description}: expected at most {max_rows} rows")
    return rows


def local_if_small(df: DataFrame, max_rows: int) -> DataFrame | None:
    """Return a copy of ``df`` materialized on the driver, or None if it exceeds ``max_rows``."""
    head = df.limit(max_rows + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(head, df.schema)
        if len(head) <= max_rows
        else None
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a local copy with a broadcast hint, or ``df`` unchanged if it exceeds ``max_rows``."""
    local_df = local_if_small(df, max_rows)
    return df if local_df is None else local_df.hint("broadcast")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid running Python tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
