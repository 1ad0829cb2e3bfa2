"""Access to a job's input tables and the datasets commonly derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.cohorts import transition_members, valid_transitions
from panelcast.operators.features import FeatureFit
from panelcast.operators.forecasts import get_latest_forecasts, join_segments
from panelcast.operators.history import filter_history_rows, get_report_segments
from panelcast.operators.labels import build_label_vectors
from panelcast.operators.models import (
    STORED_MODELS,
    Forecaster,
    load_forecaster,
    read_parameters,
)
from panelcast.operators.sampling import Splits, assign_splits
from panelcast.operators.scaling import Ranges
from panelcast.operators.skew import HotKeys
from panelcast.operators.vectors import rows_of_parameters
from panelcast.operators.vocabulary import Vocabulary
from panelcast.runtime.folders import Folder
from panelcast.runtime.session import run_concurrently
from panelcast.sources.forecast_log import ForecastLog
from panelcast.sources.model_store import ModelStore
from panelcast.sources.tables import read_table, table_path
from panelcast.spec import ENTITY, Calendar, PanelSpec, Transition


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in ``data_dir``. Properties are lazy; methods may trigger Spark jobs.

    Models are also loaded from these tables, unless ``model_dir`` points to the ``models`` folder
    saved by a training job. If set, ``forecast_log`` is read instead of the ``forecasts`` table.
    """

    spark: SparkSession
    data_dir: str
    spec: PanelSpec
    model_dir: str | None = None
    forecast_log: str | None = None

    def signature(self) -> str:
        """Return a fingerprint that changes whenever a snapshots or outcomes file changes."""
        paths = (table_path(self.data_dir, name) for name in ("snapshots", "outcomes"))
        return " ".join(Folder(self.spark, path).signature() for path in paths)

    def table(self, name: str, calendar: Calendar | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, self.spec, calendar)

    @cached_property
    def history(self) -> DataFrame:
        return filter_history_rows(
            self.table("snapshots", self.spec.history), self.spec
        )

    @cached_property
    def labels(self) -> DataFrame:
        return build_label_vectors(self.table("outcomes", self.spec.labels), self.spec)

    @cached_property
    def forecasts(self) -> DataFrame:
        if self.forecast_log is None:
            return get_latest_forecasts(self.table("forecasts"), self.spec)
        log = ForecastLog(Folder(self.spark, self.forecast_log), self.spec)
        return get_latest_forecasts(log.read(), self.spec)

    def scored(
        self, segments: Sequence[str] = (), log_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest forecasts of labelled customers, joined to labels and ``segments``.

        If given, the rows in ``log_df`` are used instead of the full forecast log.
        """
        forecasts_df = (
            self.forecasts
            if log_df is None
            else get_latest_forecasts(log_df, self.spec)
        )
        scored_df = forecasts_df.join(self.labels, ENTITY)
        if not segments:
            return scored_df
        return join_segments(
            scored_df, get_report_segments(self.history, self.spec, segments)
        )

    def transitions(self) -> list[Transition]:
        return valid_transitions(self.table("cohort_rules"))

    def cohort_members(self) -> DataFrame:
        """Return the labelled members of each valid rule's cohort, with their labels."""
        members_df = transition_members(self.history, self.transitions(), self.spec)
        return members_df.join(self.labels, ENTITY)

    def splits(
        self, entities_df: DataFrame | None = None, keep_labels: bool = True
    ) -> Splits:
        """Split the labelled customers with a history; ``entities_df`` has one row per customer."""
        entities_df = (
            self.history.select(ENTITY).distinct()
            if entities_df is None
            else entities_df
        )
        labels_df = self.labels if keep_labels else self.labels.select(ENTITY)
        return assign_splits(entities_df.join(labels_df, ENTITY), self.spec.seed)

    def crowd(self) -> HotKeys:
        return HotKeys.find(self.history)

    def stored_vocabulary(self) -> Vocabulary:
        return Vocabulary.from_table(self.table("model_codes"), self.spec.categories)

    def stored_fit(self) -> FeatureFit:
        """Load the vocabulary and scaling ranges of the stored models."""
        vocabulary, ranges = run_concurrently(
            self.spark,
            self.stored_vocabulary,
            lambda: Ranges.from_table(self.table("model_ranges")),
        )
        return FeatureFit(vocabulary, ranges)

    def stored_models(
        self, names: Sequence[str]
    ) -> tuple[list[Forecaster], FeatureFit]:
        """Load the named models, validated against their architectures, and their feature fit."""
        if self.model_dir is not None:
            return ModelStore(Folder(self.spark, self.model_dir)).load_together(
                names, self.spec
            )
        unknown = [name for name in names if name not in STORED_MODELS]
        if unknown:
            raise ValueError(f"no stored model is called {', '.join(unknown)}")
        weights_df = self.table("model_weights")
        parameters, fit = run_concurrently(
            self.spark, partial(read_parameters, weights_df, names), self.stored_fit
        )
        load_vectors = partial(rows_of_parameters, weights_df)
        models = [
            load_forecaster(
                name,
                STORED_MODELS[name],
                arrays,
                load_vectors,
                fit.vocabulary,
                self.spec,
            )
            for name, arrays in parameters.items()
        ]
        return models, fit
