"""Parquet folders bucketed by a key.

A join or aggregation on the bucket key does not shuffle the bucketed side. Spark stores bucketing
metadata in its catalog, so a folder is registered as an external table for only as long as it
takes to plan a read or complete a write.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelcast.functions.literals import quote
from panelcast.runtime.folders import Folder
from panelcast.runtime.workspace import new_scratch_path

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000


class BucketLayout(NamedTuple):
    """A bucketing spec: the ``key`` columns to hash and the number of ``buckets``."""

    key: Sequence[str]
    buckets: int


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet folder with a fixed ``schema``, hash-bucketed by one or more ``key`` columns."""

    folder: Folder
    schema: StructType
    key: str | Sequence[str]
    buckets: int

    @property
    def key_columns(self) -> list[str]:
        return list(map(quote, [self.key] if isinstance(self.key, str) else self.key))

    @contextmanager
    def _declared(self, clauses: str = "") -> Iterator[str]:
        spark = self.folder.spark
        table_name = f"panelcast_{uuid4().hex}"
        location = re.sub(r"[\\'{]", r"\\\g<0>", self.folder.qualified())
        spark.sql(
            f"CREATE TABLE {table_name} ({self.schema.toNullable().toDDL()}) USING parquet {clauses}"
            f" CLUSTERED BY ({', '.join(self.key_columns)}) INTO {self.buckets} BUCKETS"
            f" LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def append(self, df: DataFrame) -> None:
        """Append rows without a shuffle. Each task writes one file per bucket it has rows for."""
        with self._declared() as table_name:
            df.selectExpr(*map(quote, self.schema.names)).write.insertInto(table_name)

    def replace_partitions(self, df: DataFrame, columns: Sequence[str]) -> None:
        """Like ``append``, but partitioned by ``columns`` with dynamic partition overwrite."""
        ordered_cols = [
            *(name for name in self.schema.names if name not in columns),
            *columns,
        ]
        clause = f"PARTITIONED BY ({', '.join(map(quote, columns))})"
        with self._declared(
            f"OPTIONS (partitionOverwriteMode 'dynamic') {clause}"
        ) as table_name:
            df.selectExpr(*map(quote, ordered_cols)).write.insertInto(
                table_name, overwrite=True
            )

    def read(self) -> DataFrame:
        with self._declared() as table_name:
            return self.folder.spark.table(table_name)


def create_scratch_buckets(
    df: DataFrame, name: str, key: str | tuple[str, ...], num_buckets: int
) -> BucketedFolder:
    """Return an empty bucketed folder in the application's scratch space with ``df``'s schema."""
    spark = df.sparkSession
    return BucketedFolder(
        Folder(spark, new_scratch_path(spark, name)), df.schema, key, num_buckets
    )


def stage_in_buckets(df: DataFrame, name: str, key: str, num_buckets: int) -> DataFrame:
    """Stage ``df`` bucketed by ``key`` so that later joins do not shuffle it again."""
    staging_table = create_scratch_buckets(df, name, key, num_buckets)
    staging_table.append(df.repartition(num_buckets, *staging_table.key_columns))
    return staging_table.read()
