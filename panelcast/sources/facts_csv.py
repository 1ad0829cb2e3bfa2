"""Lossless CSV serialization of the fact table, which has one row of segments per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelcast.functions.literals import quote
from panelcast.sources.tables import build_ddl_fields
from panelcast.spec import ENTITY, TIME, PanelSpec

# RFC 4180 quoting, no trimming, no line-ending conversion, and microsecond-precision timestamps.
CSV_DIALECT = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 1_000_000


def write_facts(
    df: DataFrame, path: str, spec: PanelSpec, by: tuple[str, ...] = ()
) -> None:
    """Write facts as CSV partitioned by ``by``. Nulls in string columns must already be filled."""
    (
        df.select(ENTITY, TIME, *map(quote, spec.categories), *by)
        .write.options(**CSV_DIALECT, maxRecordsPerFile=ROWS_PER_FILE)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .csv(path, mode="overwrite")
    )


def read_facts(
    spark: SparkSession, path: str, spec: PanelSpec, by: tuple[str, ...] = ()
) -> DataFrame:
    """Read ``write_facts`` output. Facts have no nulls, so empty fields become empty strings."""
    fields = [
        f"{ENTITY} string",
        f"{TIME} timestamp_ntz",
        *build_ddl_fields(spec.categories + by, "string"),
    ]
    df = spark.read.options(**CSV_DIALECT).csv(path, ", ".join(fields), mode="FAILFAST")
    string_cols = (ENTITY, *spec.categories)
    return df.withColumns(
        {name: expr(f"coalesce({quote(name)}, '')") for name in string_cols}
    )
