"""An upsert sink for update-mode streams, stored as plain Parquet partitioned by batch ID."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from panelcast.functions.literals import quote
from panelcast.runtime.folders import Folder

BATCH_ID_COLUMN = "batch_id"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: batches write a full row per changed key and reads return the latest.

    The stream only writes to the table. A replayed batch overwrites its own partition, so upserts
    are idempotent. The partitions from any batch ID onward form a change feed from that point.
    """

    folder: Folder
    schema: str
    keys: tuple[str, ...]

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        output_df = changes_df.selectExpr(
            *map(quote, StructType.fromDDL(self.schema).names)
        )
        output_df.write.parquet(
            self.folder / f"{BATCH_ID_COLUMN}={batch_id}", "overwrite"
        )

    def read(self) -> DataFrame:
        self.folder.create("")
        reader = self.folder.spark.read.schema(f"{self.schema}, {BATCH_ID_COLUMN} long")
        changelog_df = reader.parquet(self.folder.path)
        value_columns = (
            quote(name)
            for name in changelog_df.columns
            if name not in (*self.keys, BATCH_ID_COLUMN)
        )
        latest_exprs = (
            expr(f"max_by({name}, {BATCH_ID_COLUMN}) AS {name}")
            for name in value_columns
        )
        return changelog_df.groupBy(*self.keys).agg(*latest_exprs)
