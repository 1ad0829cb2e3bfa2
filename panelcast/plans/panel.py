"""Jobs that store, validate and reshape the snapshot panel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from panelcast.operators import audits, history
from panelcast.operators.labels import array_to_columns
from panelcast.operators.sequences import build_raw_sequences
from panelcast.plans.inputs import Inputs
from panelcast.runtime.folders import Folder
from panelcast.runtime.workspace import resolve_output_folder
from panelcast.sources.dated import read_date_partitions, write_date_partitions
from panelcast.sources.facts_csv import read_facts, write_facts
from panelcast.sources.merged_table import MergedTable
from panelcast.spec import DATE, DEFAULT_SPEC, ENTITY, LOADED_AT, Calendar, PanelSpec


def _round_trip_date_partitions(
    rows: DataFrame, folder: Folder, calendar: Calendar
) -> DataFrame:
    write_date_partitions(rows, folder)
    return read_date_partitions(folder, calendar.dates, rows.drop(LOADED_AT).schema)


def scan_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write snapshots partitioned by date and read the history dates back as a single panel.

    Any job can use the saved table as input and read only the partitions it needs.
    """
    snapshots = Inputs(spark, data_dir, spec).table("snapshots")
    folder = resolve_output_folder(spark, output_dir, "scan_snapshots").child(
        "snapshots.parquet"
    )
    return history.pack_event_counts(
        _round_trip_date_partitions(snapshots, folder, spec.history), spec
    )


def scan_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write outcomes partitioned by date and read back ID, time and value for the label dates."""
    outcomes = Inputs(spark, data_dir, spec).table("outcomes")
    folder = resolve_output_folder(spark, output_dir, "scan_outcomes").child(
        "outcomes.parquet"
    )
    return _round_trip_date_partitions(outcomes, folder, spec.labels)


def audit_snapshots(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count duplicates, null IDs, restatements, invalid states and missing values per date."""
    return audits.audit_dates(Inputs(spark, data_dir, spec).table("snapshots"), spec)


def merge_delivery(batch: DataFrame, folder: Folder) -> MergedTable:
    """Upsert a batch of snapshots into the panel, keeping the latest row per customer and date.

    The merge is idempotent and independent of arrival order, so batches can be replayed or
    applied out of order.
    """
    valid_rows = history.filter_valid_snapshots(batch)
    panel = MergedTable(folder, valid_rows.schema, DATE, history.daily_rows)
    panel.upsert(valid_rows)
    return panel


def upsert_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the rows loaded before ``cutoff`` as a panel, then upsert the remaining rows.

    The cutoff defaults to the last history date. The result has one row per customer and date.
    """
    snapshots = Inputs(spark, data_dir, spec).table("snapshots")
    folder = resolve_output_folder(spark, output_dir, "upsert_snapshots").child("panel")
    before_cutoff = expr(f"{LOADED_AT} < TIMESTAMP_NTZ'{cutoff or spec.history.last}'")
    merge_delivery(snapshots.filter(before_cutoff), folder)
    return history.pack_event_counts(
        merge_delivery(snapshots.filter(~before_cutoff), folder).read(), spec
    )


def fact_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Export each customer's latest segments to CSV, read them back and validate the row count."""
    latest_facts = history.get_latest_facts(Inputs(spark, data_dir, spec).history, spec)
    path = resolve_output_folder(spark, output_dir, "fact_csv_round_trip") / "facts"
    write_metrics = Observation()
    write_facts(
        latest_facts.observe(write_metrics, expr("count(*) AS customers")), path, spec
    )
    facts = read_facts(spark, path, spec)
    rows_read = facts.count()
    rows_written = write_metrics.get["customers"]
    if rows_read != rows_written:
        raise ValueError(
            f"{path} reads back as {rows_read} rows for {rows_written} customers"
        )
    return facts


def label_matrix(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Pivot outcomes to one row per customer, with one value column per label date."""
    label_columns = array_to_columns("labels", spec.dated_columns("label"))
    return Inputs(spark, data_dir, spec).labels.selectExpr(ENTITY, *label_columns)


def history_completeness(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Flag whether each history is complete by row and date count, and whether it has labels."""
    inputs = Inputs(spark, data_dir, spec)
    labelled = inputs.labels.selectExpr(ENTITY, "true AS labelled")
    summary = history.compute_completeness(inputs.history, spec)
    return summary.join(labelled, ENTITY, "left").fillna(False, ["labelled"])


def history_endpoints(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Summarise each history by its length, first and last snapshots, and reporting state."""
    return history.summarise_history(Inputs(spark, data_dir, spec).history, spec)


def order_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Export the panel sorted by history length, customer and time to group equal lengths."""
    sorted_panel = history.order_by_length(Inputs(spark, data_dir, spec).history, spec)
    path = resolve_output_folder(spark, output_dir, "order_panel") / "ordered"
    sorted_panel.write.parquet(path, mode="overwrite")
    return history.pack_event_counts(
        spark.read.schema(sorted_panel.schema).parquet(path), spec
    )


def collect_sequences(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Collect each customer's snapshots into time-ordered arrays, without scaling or padding."""
    inputs = Inputs(spark, data_dir, spec)
    return build_raw_sequences(inputs.history, inputs.crowd(), spec)


def distinct_entities_approx(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate distinct customers by state, per history date and cumulatively, to size cohorts."""
    return audits.estimate_state_populations(
        Inputs(spark, data_dir, spec).history, spec
    )
