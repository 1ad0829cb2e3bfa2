"""Helpers for overwriting selected partitions of a Parquet table without affecting the rest."""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame

from panelcast.runtime.folders import Folder

# The partition name Spark uses for an empty string value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def list_partition_folders(table: Folder, column: str) -> dict[str, Folder]:
    """Map each value of a table's first partition column to its folder."""
    return {
        unquote(name.removeprefix(f"{column}=")).replace(
            HIVE_DEFAULT_PARTITION, ""
        ): table.child(name)
        for name in table.names()
    }


def truncate_partitions(
    template_df: DataFrame,
    table: Folder,
    column: str,
    values: Collection[str],
    *subpartition_columns: str,
) -> None:
    """Overwrite the partitions for ``values`` with an empty DataFrame."""
    for value, folder in list_partition_folders(table, column).items():
        if value in values:
            writer = (
                template_df.drop(column)
                .limit(0)
                .write.option("partitionOverwriteMode", "static")
            )
            writer.parquet(
                folder.path, "overwrite", partitionBy=list(subpartition_columns)
            )


def replace_partitions(
    df: DataFrame, table: Folder, column: str, values: Collection[str]
) -> None:
    """Replace the data for the given ``values`` of the first partition column with ``df``.

    Dynamic partition overwrite only affects partitions that receive rows. The target partitions are
    truncated first so that those with no rows in ``df`` do not retain stale data.
    """
    truncate_partitions(df, table, column, values)
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(table.path, "overwrite", partitionBy=column)
