"""Streaming jobs over the input tables.

Each job processes all available data and returns its output table. Rerun it with the same
``output_dir`` to resume from the checkpoint or ingest new files. Results do not depend on arrival
order, micro-batch boundaries or restarts.

Where supported, ``groups`` sets the number of customer state groups. By default, the first run
derives it from the input size. If you expect many more customers, use one group per thousand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.history import pack_event_counts
from panelcast.plans.inputs import Inputs
from panelcast.runtime.folders import Folder
from panelcast.runtime.workspace import resolve_output_folder
from panelcast.sources.tables import table_path
from panelcast.spec import DEFAULT_SPEC, PanelSpec
from panelcast.streaming import views
from panelcast.streaming.days import resolve_state_group_count
from panelcast.streaming.landing import SnapshotLanding
from panelcast.streaming.source import (
    DEFAULT_BATCHES,
    process_available_batches,
    read_table_stream,
)


def refresh(
    view: views.IncrementalView,
    data_dir: str,
    folder: Folder,
    spec: PanelSpec,
    batches: int,
) -> DataFrame:
    """Refresh a view with all available data and return its result."""
    stream = read_table_stream(
        data_dir, view.source, folder, spec, batches, view.columns
    )
    process_available_batches(view.changes(stream), folder, view)
    return view.read()


def stream_snapshot_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Ingest snapshots into date partitions exactly once, quarantining rows with a null key."""
    folder = resolve_output_folder(spark, output_dir, "stream_snapshot_ingest")
    sink = SnapshotLanding(folder, spec)
    process_available_batches(
        read_table_stream(data_dir, "snapshots", folder, spec, batches), folder, sink
    )
    return pack_event_counts(sink.read(), spec)


def stream_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Keep every customer's labels up to date as outcomes, refunds and late bookings arrive."""
    folder = resolve_output_folder(spark, output_dir, "stream_labels")
    return refresh(
        views.LabelAccumulator(folder, spec), data_dir, folder, spec, batches
    )


def stream_latest_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Maintain each customer's current state, segments and value from the snapshot stream."""
    folder = resolve_output_folder(spark, output_dir, "stream_latest_facts")
    return refresh(views.LatestFacts(folder, spec), data_dir, folder, spec, batches)


def stream_transitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    spec: PanelSpec = DEFAULT_SPEC,
    groups: int | None = None,
) -> DataFrame:
    """Detect transitions matching cohort rules, such as conversion or churn, as snapshots arrive."""
    folder = resolve_output_folder(spark, output_dir, "stream_transitions")
    groups = resolve_state_group_count(
        folder, table_path(data_dir, "snapshots"), groups
    )
    transition_log = views.TransitionLog(
        folder, Inputs(spark, data_dir, spec).transitions(), spec, groups
    )
    return refresh(transition_log, data_dir, folder, spec, batches)


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "cnn_12",
    model_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    spec: PanelSpec = DEFAULT_SPEC,
    groups: int | None = None,
) -> DataFrame:
    """Rescore customers as their snapshots arrive, with a stored model or one in ``model_dir``."""
    (forecaster,), fit = Inputs(spark, data_dir, spec, model_dir).stored_models([model])
    folder = resolve_output_folder(spark, output_dir, "stream_scoring")
    groups = resolve_state_group_count(
        folder, table_path(data_dir, "snapshots"), groups
    )
    forecasts = views.RollingForecasts(folder, forecaster, fit, spec, groups)
    return refresh(forecasts, data_dir, folder, spec, batches)


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Monitor the per-horizon errors of the current forecasts as outcomes arrive."""
    folder = resolve_output_folder(spark, output_dir, "stream_forecast_errors")
    monitor = views.ErrorMonitor(folder, Inputs(spark, data_dir, spec).forecasts, spec)
    return refresh(monitor, data_dir, folder, spec, batches)
