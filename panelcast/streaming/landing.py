"""A ``foreachBatch`` sink that ingests snapshot rows exactly once.

Incoming rows are deduplicated against the output table, so the stream is stateless.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from panelcast.operators import history
from panelcast.operators.skew import deduplicate_snapshots
from panelcast.runtime.folders import Folder
from panelcast.sources.dated import rebalance_by, collect_distinct_dates
from panelcast.sources.tables import table_schemas
from panelcast.spec import DATE, ROW_KEY, TIME, PanelSpec


class SnapshotLanding:
    """Appends deduplicated snapshots to date partitions and quarantines rows with a null key.

    Each micro-batch overwrites only its own subpartition of each date, so retries are idempotent.
    Previously ingested rows are detected by reading the key columns for the dates in the batch.
    """

    def __init__(self, folder: Folder, spec: PanelSpec):
        self.folder = folder.child("snapshots")
        self.schema = table_schemas(spec)["snapshots"]

    def _rows(self, status: str, dates: Iterable[date] | None = None) -> DataFrame:
        root = self.folder.child(f"status={status}")
        partition_names = set(root.names())
        if dates is not None:
            partition_names &= {f"{DATE}={day}" for day in dates}
        reader = root.spark.read.schema(f"{self.schema}, {DATE} date, batch_id bigint")
        if partition_names:
            reader = reader.option("basePath", root.path)
        return reader.parquet(*(root / name for name in sorted(partition_names)))

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.selectExpr(
            "*", f"if({history.HAS_KEY}, to_date({TIME}), NULL) AS {DATE}"
        )
        new_df = deduplicate_snapshots(dated_df)
        if self.folder.has("status=landed"):
            existing_df = self._rows(
                "landed", collect_distinct_dates(dated_df, DATE)
            ).filter(f"batch_id < {batch_id}")
            new_df = new_df.join(
                existing_df.select(*ROW_KEY).hint("merge"), list(ROW_KEY), "left_anti"
            )
        status_expr = f"if({DATE} IS NULL, 'set_aside', 'landed') AS status"
        (
            rebalance_by(
                new_df.selectExpr("*", status_expr, f"{batch_id} AS batch_id"), DATE
            )
            .write.partitionBy("status", DATE, "batch_id")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.folder.path, mode="overwrite")
        )

    def read(self) -> DataFrame:
        return self._rows("landed").drop("batch_id")

    def set_aside(self) -> DataFrame:
        """Return rows quarantined for a null entity ID or snapshot time, with their batch ID."""
        return self._rows("set_aside").drop(DATE)
