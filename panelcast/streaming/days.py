"""Track the latest row per customer and date in Spark's state store."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    to_date,
    to_json,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from panelcast.functions.literals import array_sql, quote
from panelcast.kernels.days import get_changed_customers, get_latest_daily_rows
from panelcast.kernels.records import from_parcel, coalesce_batches, serialize_rows
from panelcast.operators.history import HAS_KEY
from panelcast.runtime.folders import Folder
from panelcast.runtime.session import shuffle_partitions
from panelcast.spec import DATE, ENTITY, LOADED_AT, TIME

# Approximate input file size per state group.
SOURCE_BYTES_PER_GROUP = 256 << 10
MIN_GROUPS = 1_024
GROUPS_PER_PARTITION = 8

_STATE_SCHEMA = "parcel binary"
_HEAP_BYTES = 32 << 20
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def resolve_state_group_count(
    folder: Folder, source_path: str, groups: int | None = None
) -> int:
    """Return the number of state groups that the stream in ``folder`` hashes customers into.

    The first run persists the count, which cannot change afterwards. If ``groups`` is omitted, the
    count is derived from the size of the files at ``source_path``.
    """
    if groups is not None and groups < 1:
        raise ValueError("a stream needs at least one group of customers")
    if not (marker := folder.read_marker("groups.json")):
        groups_for_size = (
            Folder(folder.spark, source_path).size() // SOURCE_BYTES_PER_GROUP
        )
        groups_for_parallelism = GROUPS_PER_PARTITION * shuffle_partitions(folder.spark)
        marker = {
            "groups": groups or max(groups_for_size, groups_for_parallelism, MIN_GROUPS)
        }
        folder.write_marker("groups.json", marker)
    if groups not in (None, marker["groups"]):
        raise ValueError(
            f"{folder.path} keeps its customers in {marker['groups']} groups"
        )
    return marker["groups"]


class DailyRows:
    """Tracks each customer's daily snapshot rows, for all dates or only the latest ``max_dates``.

    A date that leaves that window can never re-enter it, so it is evicted. State stores each row as
    a JSON string with one array per column type, so Python never handles the wide ``schema``.

    Calling into Python costs far more than processing one customer's rows, so customers are hashed
    into ``groups``, each with one state key and one compressed table. A micro-batch rewrites the
    groups it changes. The group count must stay fixed for the lifetime of the stream.
    """

    def __init__(
        self, schema: StructType, max_dates: int | None = None, groups: int = MIN_GROUPS
    ):
        self.max_dates, self.groups = max_dates, groups
        columns_by_type: dict[str, list[str]] = {}
        for field in schema:
            if field.name != ENTITY:
                columns_by_type.setdefault(field.dataType.simpleString(), []).append(
                    quote(field.name)
                )
        self._arrays = {
            f"c{i}": type_group for i, type_group in enumerate(columns_by_type.items())
        }

    def changes(self, stream: DataFrame) -> DataFrame:
        """Emit one row per customer changed by a micro-batch, with its history in ``rows``."""
        max_dates = self.max_dates
        chunk_bytes = _HEAP_BYTES
        string_type = pa.string()
        arrow_schema = pa.schema(
            {
                ENTITY: string_type,
                "day": pa.int32(),
                "stamp": string_type,
                "row": string_type,
            }
        )

        def deduplicate_batches(batches):
            """Deduplicate before the shuffle so hot keys send one row per date and Arrow batch."""
            for batch in batches:
                table = pa.Table.from_batches([batch]).sort_by("stamp")
                grouped = table.group_by([ENTITY, "day"], use_threads=False)
                latest = grouped.aggregate([("stamp", "last"), ("row", "last")])
                yield from latest.rename_columns(batch.schema.names).to_batches()

        def add_is_new_flag(batch, is_new):
            return batch.append_column("is_new", pa.repeat(is_new, len(batch)))

        def to_record_batch(pdf):
            return pa.record_batch(
                [pa.array(pdf[f.name], f.type) for f in arrow_schema],
                schema=arrow_schema,
            )

        def update_state(_, pdf_iter, state):
            state_batches = (
                [add_is_new_flag(from_parcel(*state.get), False)]
                if state.exists
                else []
            )
            for chunk in coalesce_batches(map(to_record_batch, pdf_iter), chunk_bytes):
                combined = pa.concat_batches(
                    [*state_batches, add_is_new_flag(chunk, True)]
                )
                state_batches = [get_latest_daily_rows(combined, ENTITY, max_dates)]
            if state_batches and len(
                changed := get_changed_customers(state_batches[0], ENTITY)
            ):
                state.update(
                    (serialize_rows(state_batches[0].select(arrow_schema.names)),)
                )
                yield changed.to_pandas(use_threads=False, deduplicate_objects=False)

        array_columns = (
            expr(array_sql(names)).alias(key)
            for key, (_, names) in self._arrays.items()
        )
        packed_df = stream.where(HAS_KEY).select(
            ENTITY,
            unix_date(to_date(TIME)).alias("day"),
            # The concatenated timestamp strings still sort chronologically.
            expr(f"concat_ws(' ', string({TIME}), string({LOADED_AT})) AS stamp"),
            to_json(struct(*array_columns), _TIMESTAMP_OPTIONS).alias("row"),
        )
        return (
            packed_df.mapInArrow(deduplicate_batches, packed_df.schema.toNullable())
            .withColumn("group", pmod(xxhash64(ENTITY), lit(self.groups)))
            .groupBy("group")
            .applyInPandasWithState(
                update_state,
                f"{ENTITY} string, rows array<string>",
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )

    def _parsed(self) -> Column:
        """Parse a customer's ``rows`` as one JSON array to avoid creating a parser per row."""
        row_ddl = ", ".join(
            f"{key} array<{data_type}>" for key, (data_type, _) in self._arrays.items()
        )
        json_array = expr("concat('[', concat_ws(',', rows), ']')")
        return from_json(json_array, f"array<struct<{row_ddl}>>", _TIMESTAMP_OPTIONS)

    def _columns(self, prefix: str = "") -> list[str]:
        return [
            f"{prefix}{key}[{i}] AS {name}"
            for key, (_, names) in self._arrays.items()
            for i, name in enumerate(names)
        ]

    def histories(self, changes_df: DataFrame) -> DataFrame:
        """Parse each customer's ``rows`` in ``changes_df`` into structs of snapshot columns."""
        rows_expr = f"transform(rows, packed -> struct({', '.join(self._columns('packed.'))})) AS rows"
        return changes_df.withColumn("rows", self._parsed()).selectExpr(
            ENTITY, rows_expr
        )

    def unpacked(self, changes_df: DataFrame) -> DataFrame:
        """Explode ``changes_df`` back into snapshot rows and add ``snapshot_date``."""
        snapshots_df = changes_df.select(ENTITY, inline(self._parsed())).selectExpr(
            ENTITY, *self._columns()
        )
        return snapshots_df.withColumn(DATE, to_date(TIME))
