"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.literals import quote
from panelcast.runtime.folders import Folder
from panelcast.sources.dated import is_date_partitioned, read_date_partitions
from panelcast.spec import (
    DATE,
    DEFAULT_SPEC,
    ENTITY,
    LOADED_AT,
    TIME,
    Calendar,
    PanelSpec,
)

CODES_SCHEMA = "feature string, category string, code int"
RANGES_SCHEMA = "feature string, min_value double, max_value double"
WEIGHTS_SCHEMA = (
    "model_name string, param_name string, dims array<int>, weights array<double>"
)


def build_ddl_fields(names: tuple[str, ...], data_type: str) -> list[str]:
    return [f"{quote(name)} {data_type}" for name in names]


def table_schemas(spec: PanelSpec) -> dict[str, str]:
    base_fields = [
        f"{ENTITY} string",
        f"{TIME} timestamp_ntz",
        f"{quote(spec.value)} double",
    ]
    feature_fields = [
        *build_ddl_fields(spec.behaviour, spec.count_type),
        *build_ddl_fields(spec.categories, "string"),
    ]
    loaded_at_field = f"{LOADED_AT} timestamp_ntz"
    return {
        "snapshots": ", ".join([*base_fields, *feature_fields, loaded_at_field]),
        "outcomes": ", ".join([*base_fields, loaded_at_field]),
        "forecasts": (
            f"{ENTITY} string, model_name string, scored_at timestamp_ntz, pred_cltv array<double>"
        ),
        "batch_losses": (
            "run_id bigint, epoch_no int, phase string, batch_no int, batch_size int,"
            " loss double, logged_at timestamp_ntz"
        ),
        "cohort_rules": (
            "cohort_name string, initial_states array<string>, converted_states array<string>"
        ),
        "model_codes": CODES_SCHEMA,
        "model_ranges": RANGES_SCHEMA,
        "model_weights": WEIGHTS_SCHEMA,
    }


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, ``<name>.parquet``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spec: PanelSpec = DEFAULT_SPEC,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Read a table, pruning partitions to the ``calendar`` dates if it is partitioned by date."""
    folder = Folder(spark, table_path(data_dir, name))
    schema = table_schemas(spec)[name]
    if calendar and is_date_partitioned(folder):
        return read_date_partitions(folder, calendar.dates, schema)
    return spark.read.schema(schema).parquet(folder.path).drop(DATE)
