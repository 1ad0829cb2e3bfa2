"""Storage for named models and the category codes and scaling ranges they were trained with."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial, reduce
from urllib.parse import quote as url_quote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from panelcast.functions.literals import typed_literal
from panelcast.kernels.network import Architecture
from panelcast.operators.embeddings import get_forecaster_tables
from panelcast.operators.features import FeatureFit
from panelcast.operators.models import Forecaster, load_forecaster, read_parameters
from panelcast.operators.scaling import Ranges
from panelcast.operators.vectors import VECTORS_SCHEMA, rows_of_parameters
from panelcast.operators.vocabulary import Vocabulary
from panelcast.runtime.bounded import create_local_dataframe
from panelcast.runtime.folders import Folder
from panelcast.runtime.session import run_concurrently
from panelcast.sources.partitions import replace_partitions
from panelcast.sources.tables import (
    CODES_SCHEMA,
    RANGES_SCHEMA,
    WEIGHTS_SCHEMA,
    table_path,
)
from panelcast.spec import COHORT, EVERYONE, MODEL, PanelSpec

SCHEMAS = {
    "model_weights": WEIGHTS_SCHEMA,
    "model_codes": f"{MODEL} string, {CODES_SCHEMA}",
    "model_ranges": f"{MODEL} string, {RANGES_SCHEMA}",
    "model_losses": (
        f"{MODEL} string, epoch_no int, train_loss double, val_loss double, val_mse double,"
        " rises int"
    ),
    "model_vectors": f"{MODEL} string, {VECTORS_SCHEMA}",
}


class ModelStore:
    """Stores models in Parquet tables partitioned by model name, with one marker file per model.

    ``model_weights`` has one row per parameter. Embedding tables with remote rows are stored in
    ``model_vectors`` instead, with one row per code.

    The marker contains the architecture and an ID shared by models with the same feature fit. It is
    cleared before a save and written afterwards, so a partially overwritten model is never loaded.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    @staticmethod
    def _marker(name: str) -> str:
        return f"architectures/{url_quote(name, safe='')}.json"

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            table_path(self.folder.path, table)
        )

    def _write(
        self, model_names: list[str], table: str, rows: DataFrame | list[tuple]
    ) -> None:
        if isinstance(rows, list):
            rows = create_local_dataframe(self.spark, rows, SCHEMAS[table]).coalesce(1)
        target = Folder(self.spark, table_path(self.folder.path, table))
        replace_partitions(rows, target, MODEL, model_names)

    def _has_vectors(self) -> bool:
        return self.folder.has("model_vectors.parquet")

    def _vectors(self) -> DataFrame:
        vectors_df = rows_of_parameters(self._read("model_weights"))
        return (
            vectors_df.unionByName(self._read("model_vectors"))
            if self._has_vectors()
            else vectors_df
        )

    def _large_tables(self, forecasters: Sequence[Forecaster]) -> DataFrame:
        embedding_dfs = (
            table.rows.withColumns({MODEL: lit(model.name), "param_name": lit(name)})
            for model in forecasters
            for name, table in get_forecaster_tables(self.spark, model).items()
            if name in model.network.held
        )
        empty_df = create_local_dataframe(self.spark, [], SCHEMAS["model_vectors"])
        return reduce(DataFrame.unionByName, embedding_dfs, empty_df)

    def save(self, forecasters: Sequence[Forecaster], fit: FeatureFit) -> None:
        """Save models by name, overwriting only their own partitions."""
        weights = []
        ranges = []
        losses = []
        names_by_cohort = {}
        for model in forecasters:
            cohort = EVERYONE if model.cohort is None else model.cohort
            params, cohort_ranges = model.network.params, fit.ranges.by_cohort[cohort]
            local_params = {
                key: p for key, p in params.items() if key not in model.network.held
            }
            weights += [
                (model.name, key, p.shape, p.ravel()) for key, p in local_params.items()
            ]
            ranges += [
                (model.name, feature, *bounds)
                for feature, bounds in cohort_ranges.items()
            ]
            losses += [(model.name, *epoch) for epoch in model.epochs]
            names_by_cohort.setdefault(cohort, []).append(model.name)
            self.folder.write_marker(self._marker(model.name), {})
        cohort_models = typed_literal(names_by_cohort, "map<string, array<string>>")[
            col(COHORT)
        ]
        codes_df = fit.vocabulary.table.withColumn(MODEL, explode(cohort_models)).drop(
            COHORT
        )
        writes = list(zip(SCHEMAS, (weights, codes_df, ranges, losses)))
        if self._has_vectors() or any(model.network.held for model in forecasters):
            writes.append(("model_vectors", self._large_tables(forecasters)))
        names = [model.name for model in forecasters]
        run_concurrently(
            self.spark, *(partial(self._write, names, *args) for args in writes)
        )
        save_id = uuid4().hex
        for model in forecasters:
            architecture = asdict(model.network.architecture)
            marker = {"architecture": architecture, "fit": f"{save_id} {model.cohort}"}
            self.folder.write_marker(self._marker(model.name), marker)

    def holds(self, name: str) -> bool:
        return bool(self.folder.read_marker(self._marker(name)))

    def load(self, name: str, spec: PanelSpec) -> tuple[Forecaster, FeatureFit]:
        """Load a saved model and the feature fit that transforms raw snapshots into its inputs."""
        (model,), fit = self.load_together([name], spec)
        return model, fit

    def load_together(
        self, names: Sequence[str], spec: PanelSpec
    ) -> tuple[list[Forecaster], FeatureFit]:
        """Load models that were trained on the same sequences and so can score the same inputs."""
        markers = {name: self.folder.read_marker(self._marker(name)) for name in names}
        for name, marker in markers.items():
            if not marker:
                raise ValueError(
                    f"{self.folder.path} holds no complete model called {name!r}"
                )
        if len({marker["fit"] for marker in markers.values()}) != 1:
            raise ValueError(
                f"the models {list(names)} do not share their codes and ranges"
            )
        is_first_model = col(MODEL) == names[0]
        params, vocabulary, ranges = run_concurrently(
            self.spark,
            lambda: read_parameters(self._read("model_weights"), names),
            lambda: Vocabulary.from_table(
                self._read("model_codes").filter(is_first_model), spec.categories
            ),
            lambda: Ranges.from_table(
                self._read("model_ranges").filter(is_first_model)
            ),
        )
        architectures = {
            name: Architecture(**marker["architecture"])
            for name, marker in markers.items()
        }
        models = [
            load_forecaster(
                name, architectures[name], params[name], self._vectors, vocabulary, spec
            )
            for name in markers
        ]
        return models, FeatureFit(vocabulary, ranges)

    def losses(self) -> DataFrame:
        """Return the loss curves of all saved models."""
        return self._read("model_losses")

    def mark_chosen(self, name: str) -> None:
        self.folder.write_marker("chosen.json", {MODEL: name})

    def chosen(self) -> str | None:
        return (self.folder.read_marker("chosen.json") or {}).get(MODEL)
