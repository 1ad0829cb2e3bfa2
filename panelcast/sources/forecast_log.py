"""An append-only log of forecasts, with the schema that all reports read."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from panelcast.runtime.folders import Folder
from panelcast.sources.tables import table_schemas
from panelcast.spec import ENTITY, MODEL, PanelSpec


def _timestamp_literal(scored_at: datetime) -> Column:
    return lit(scored_at.isoformat()).cast("timestamp_ntz")


class ForecastLog:
    """A Parquet log of forecasts. A *run* is identified by its model name and scoring timestamp."""

    def __init__(self, folder: Folder, spec: PanelSpec):
        self.folder = folder
        self.schema = table_schemas(spec)["forecasts"]

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)

    def run(self, model: str, scored_at: datetime) -> DataFrame:
        in_run = (col(MODEL) == model) & (
            col("scored_at") == _timestamp_literal(scored_at)
        )
        return self.read().filter(in_run)

    def require_new(self, model: str, scored_at: datetime) -> None:
        """Raise if the run already exists, as a duplicate would make the latest run ambiguous."""
        self.folder.create("")
        if not self.run(model, scored_at).isEmpty():
            raise ValueError(
                f"{self.folder.path} already has a run of {model!r} at {scored_at}"
            )

    def append(self, forecasts_df: DataFrame, scored_at: datetime) -> None:
        """Append rows of customer, model name and ``pred_cltv`` without changing existing files."""
        df = forecasts_df.select(
            ENTITY, MODEL, _timestamp_literal(scored_at).alias("scored_at"), "pred_cltv"
        )
        df.write.parquet(self.folder.path, mode="append")
