"""Parquet tables partitioned by snapshot date."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, to_date
from pyspark.sql.types import StructType

from panelcast.runtime.bounded import collect_bounded
from panelcast.runtime.folders import Folder
from panelcast.runtime.session import shuffle_partitions
from panelcast.spec import DATE, TIME

log = logging.getLogger(__name__)

MAX_DATES = 100_000


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the sorted, distinct non-null dates in a column, for use in partition pruning."""
    rows = collect_bounded(df.select(column).distinct(), MAX_DATES, "dates")
    return sorted(day for (day,) in rows if day is not None)


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Rebalance ``df`` for a write partitioned by ``column``.

    Spark splits skewed partitions and coalesces small ones to even out task and file sizes. A high
    initial partition count makes it unlikely that two hot keys hash to the same partition.
    """
    return df.hint("rebalance", max(shuffle_partitions(df.sparkSession), 64), column)


def write_date_partitions(df: DataFrame, folder: Folder) -> None:
    """Overwrite ``folder`` with ``df`` partitioned by date, dropping rows with a null timestamp."""
    dated_df = df.filter(isnotnull(TIME)).withColumn(DATE, to_date(TIME))
    writer = rebalance_by(dated_df, DATE).write.partitionBy(DATE)
    writer.option("partitionOverwriteMode", "static").parquet(
        folder.path, mode="overwrite"
    )


def is_date_partitioned(folder: Folder) -> bool:
    return folder.has(f"{DATE}=*")


def read_date_partitions(
    folder: Folder, dates: Iterable[date], schema: StructType | str
) -> DataFrame:
    """Read the partitions for ``dates`` without listing files in others; warn on missing ones."""
    requested = {f"{DATE}={day}": day for day in dates}
    existing = requested.keys() & set(folder.names())
    missing = [str(day) for name, day in requested.items() if name not in existing]
    if missing:
        log.warning("%s has no folder for %s", folder.path, ", ".join(missing))
    return folder.spark.read.schema(schema).parquet(
        *(folder / name for name in sorted(existing))
    )
