"""Mitigate data skew from hot keys, such as the ID shared by all anonymous devices.

Aggregations need no special handling, because Spark partially aggregates before the shuffle. Joins
and history collection shuffle whole rows, so they first need ``HotKeys``, computed in one pass over
the key columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    to_date,
    try_element_at,
    when,
    xxhash64,
)

from panelcast.functions.literals import typed_literal, quote
from panelcast.runtime.session import shuffle_partitions
from panelcast.spec import ENTITY, LOADED_AT, ROW_KEY, TIME

# An ID with more than HOT_KEY_ROW_THRESHOLD rows is a hot key. One that falls outside the top
# MAX_HOT_KEYS can still have up to SKEW_TOLERANCE_ROWS rows without overloading a single task.
HOT_KEY_ROW_THRESHOLD = 500
SKEW_TOLERANCE_ROWS = 20_000
MAX_HOT_KEYS = 2_000

SALT = "_salt"
# Salts are hash-partitioned, so several are needed per partition to balance the load.
ROWS_PER_SALT = 50
SALTS_PER_PARTITION = 16


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows for each key.

    Spark applies the limit within each input partition before the shuffle, so only a few rows of a
    hot key are shuffled. Only keys are compared, regardless of row width.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(f"_position <= {n}")
        .drop("_position")
    )


def deduplicate_snapshots(df: DataFrame) -> DataFrame:
    """Deduplicate wide snapshot rows, keeping all restatements."""
    return top_n_per_key(df, ROW_KEY, [LOADED_AT])


def distribution_hash(*columns: Column | str) -> Column:
    """Return a non-negative hash of ``columns`` and the partition ID.

    Duplicates in different partitions hash differently. The hash does not depend on row order, so
    a retried task sends each row to the same partition.
    """
    return shiftrightunsigned(F.hash(*columns, spark_partition_id()), 1)


def compute_salt(df: DataFrame, id_cols: Sequence[str]) -> Column:
    """Return a salt that spreads rows evenly over all partitions by hashing ``id_cols``."""
    num_salts = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    return pmod(xxhash64(*map(quote, id_cols)), lit(num_salts))


def replicate_by_salt(
    salted_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each ``lookup_df`` row once per ``SALT`` value its key has in ``salted_df``."""
    return (
        salted_df.select(*keys, SALT)
        .distinct()
        .join(lookup_df.hint("merge"), list(keys))
    )


class HotKey(NamedTuple):
    entity: str
    rows: int
    distinct_at_least: int


@dataclass(frozen=True)
class HotKeys:
    """The IDs with the most rows. ``complete`` means all others are within the skew tolerance."""

    ids: tuple[HotKey, ...]
    complete: bool

    @staticmethod
    def census(df: DataFrame) -> DataFrame:
        """Return each ID's row count and a lower bound on its distinct row count."""
        # Duplicates set the same bit of a 64-bit mask, so each set bit implies a distinct row.
        min_distinct = (
            f"bit_count(bit_or(shiftleft(1L, hash({TIME}, {LOADED_AT}) & 63)))"
        )
        return df.groupBy(ENTITY).agg(
            expr("count(*) AS row_count"), expr(f"{min_distinct} AS seen")
        )

    @classmethod
    def find(cls, df: DataFrame, **limits: int) -> HotKeys:
        return cls.among(cls.census(df), **limits)

    @classmethod
    def among(
        cls,
        key_counts: DataFrame,
        crowded_rows: int = HOT_KEY_ROW_THRESHOLD,
        tolerated_rows: int = SKEW_TOLERANCE_ROWS,
        max_ids: int = MAX_HOT_KEYS,
    ) -> HotKeys:
        candidates = key_counts.filter(f"row_count > {crowded_rows}")
        top_keys = candidates.orderBy(desc("row_count"), ENTITY).take(max_ids + 1)
        complete = all(row.row_count <= tolerated_rows for row in top_keys[max_ids:])
        return cls(tuple(HotKey(*row) for row in top_keys[:max_ids]), complete)

    def join(
        self,
        df: DataFrame,
        entity_df: DataFrame,
        num_buckets: int | None = None,
        use_hash_join: bool = False,
    ) -> DataFrame:
        """Inner join on the entity ID, salting hot keys across all partitions.

        With ``num_buckets``, the result keeps ``SALT`` and has that many partitions by ID and salt,
        even if Spark broadcasts ``entity_df``. A shuffle join reuses the same shuffle.
        With ``use_hash_join``, each task builds a hash table from its partition of ``entity_df``
        and streams ``df`` without sorting it.
        """
        join_keys = [ENTITY]
        if num_buckets or self.ids or not self.complete:
            join_keys.append(SALT)
            df, entity_df = self._salted(df, entity_df)
        if use_hash_join:
            entity_df = entity_df.hint("shuffle_hash")
        if num_buckets:
            return df.repartition(num_buckets, ENTITY, SALT).join(entity_df, join_keys)
        return df.join(entity_df, join_keys).drop(SALT)

    def _salted(
        self, df: DataFrame, entity_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Salt ``df`` and replicate ``entity_df`` to match.

        If the hot key list is incomplete, unlisted IDs are salted too, and are replicated only for
        the salts that occur in their rows.
        """
        max_salts = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
        salt_counts = {
            key.entity: min(max_salts, -(-key.rows // ROWS_PER_SALT))
            for key in self.ids
        }
        is_hot_key = col(ENTITY).isin(list(salt_counts))
        key_salt_count = try_element_at(
            typed_literal(salt_counts, "map<string, int>"), ENTITY
        )
        num_salts = when(is_hot_key, key_salt_count).otherwise(1)
        salt = distribution_hash(TIME, LOADED_AT) % num_salts
        replicated = entity_df.withColumn(
            SALT, explode(sequence(lit(0), num_salts - 1))
        )
        if not self.complete:
            time_salt = pmod(F.hash(TIME, LOADED_AT), lit(max_salts))
            unlisted_salts = (
                df.filter(~is_hot_key).select(ENTITY, time_salt.alias(SALT)).distinct()
            )
            replicated = replicated.filter(is_hot_key).unionByName(
                unlisted_salts.join(entity_df, ENTITY)
            )
            salt = when(is_hot_key, salt).otherwise(time_salt)
        return df.withColumn(SALT, salt), replicated

    def thin_dates(self, df: DataFrame, rows_per_date: int) -> DataFrame:
        """Cap hot keys for grouping, keeping at least each date's latest ``rows_per_date`` rows."""

        def cap_rows(frame):
            day_keys = [ENTITY, to_date(TIME)]
            latest_first = [desc(TIME), desc(LOADED_AT)]
            return top_n_per_key(
                deduplicate_snapshots(frame), day_keys, latest_first, rows_per_date
            )

        if not self.complete:
            return cap_rows(df)
        is_hot_key = col(ENTITY).isin([key.entity for key in self.ids])
        return df.filter(~is_hot_key).unionByName(cap_rows(df.filter(is_hot_key)))

    def thin(self, df: DataFrame, max_steps: int) -> DataFrame:
        """Cap hot keys before grouping by customer, for jobs that drop over-long histories.

        A history with up to ``max_steps`` distinct rows keeps all of them. A longer one is either
        dropped here or still exceeds ``max_steps``, so the job's own length filter removes it.
        """

        def exclude_ids(ids):
            return df.filter(~col(ENTITY).isin(ids)) if ids else df

        def cap_rows(frame):
            return top_n_per_key(
                deduplicate_snapshots(frame), [ENTITY], [TIME, LOADED_AT], max_steps + 1
            )

        too_long_ids = [
            key.entity for key in self.ids if key.distinct_at_least > max_steps
        ]
        ids_to_dedupe = [
            key.entity for key in self.ids if key.distinct_at_least <= max_steps
        ]
        if not self.complete:
            return cap_rows(exclude_ids(too_long_ids))
        if not ids_to_dedupe:
            return exclude_ids(too_long_ids)
        deduplicated = cap_rows(df.filter(col(ENTITY).isin(ids_to_dedupe)))
        return exclude_ids(too_long_ids + ids_to_dedupe).unionByName(deduplicated)
