"""Exact ranks and running totals for groups that are too large for one task.

Rows are split into ordered partitions. Each partition is numbered independently, and local row
numbers are offset by the sizes of the preceding partitions to give global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    get,
    least,
    lit,
    log2,
    row_number,
    spark_partition_id,
)

from panelcast.functions.draws import uniform
from panelcast.functions.literals import typed_literal
from panelcast.runtime.session import shuffle_partitions
from panelcast.runtime.workspace import cached, stage
from panelcast.spec import ENTITY

BUCKETS_PER_PARTITION = 16
SINGLE_WINDOW_ROWS = 500_000
# Candidate sampling thresholds per halving of the key range; this oversamples by about 2%.
THRESHOLDS_PER_HALVING = 32


class Ranked(NamedTuple):
    """Rows with their ``draw_rank``, and the number of rows in each group."""

    frame: DataFrame
    sizes: list[int]


def buckets_per_group(df: DataFrame, groups: int) -> int:
    """Return a bucket count that balances the shuffle partitions; it never affects results."""
    return -(
        -BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession) // max(groups, 1)
    )


def rank_by_random_key(
    entities: DataFrame,
    key: Column,
    group_index: Column | None = None,
    groups: int = 1,
    key_fraction: Column | float = 1.0,
) -> Ranked:
    """Add ``draw_rank``, the 1-based rank by random key within each group, breaking ties by id.

    ``group_index`` ranges from 0 to ``groups - 1``. Keys are uniform over the first
    ``key_fraction`` of their range, so their leading digits give balanced buckets without sampling.
    Only the bucket sizes are collected.
    """
    group_index = lit(0) if group_index is None else group_index
    num_buckets = buckets_per_group(entities, groups)
    bucket = least(
        (uniform(col("_key")) / key_fraction * num_buckets).cast("int"),
        lit(num_buckets - 1),
    )
    bucket_window = Window.partitionBy("_bucket").orderBy("_key", ENTITY)
    locally_ranked = stage(
        entities.withColumn("_key", key)
        .withColumn("_bucket", group_index * num_buckets + bucket)
        .withColumn("_local", row_number().over(bucket_window))
        .drop("_key"),
        "ranks",
    )
    counts = dict(locally_ranked.groupBy("_bucket").count().collect())
    offsets, group_sizes = [], []
    for group in range(groups):
        bucket_sizes = (
            counts.get(group * num_buckets + bucket, 0) for bucket in range(num_buckets)
        )
        *bucket_offsets, group_size = accumulate(bucket_sizes, initial=0)
        offsets += bucket_offsets
        group_sizes.append(group_size)
    rank = get(typed_literal(offsets, "array<bigint>"), "_bucket") + col("_local")
    return Ranked(
        locally_ranked.withColumn("draw_rank", rank).drop("_bucket", "_local"),
        group_sizes,
    )


def top_n_by_random_key(
    entities: DataFrame,
    key: Column,
    quotas: Sequence[int],
    group_index: Column | None = None,
) -> Ranked:
    """Return each group's top rows by ``rank_by_random_key``, up to its quota, and its full size.

    One pass builds a log-scale histogram of the keys, which has a bounded number of bins per group.
    This gives the lowest threshold that fills each quota, and only rows up to it are ranked.
    """
    group_index = lit(0) if group_index is None else group_index
    key_bin = ceil(log2(uniform(key)) * THRESHOLDS_PER_HALVING)
    group_sizes = [0] * len(quotas)
    thresholds = [None] * len(quotas)
    with cached(
        entities.withColumns({"_group": group_index, "_level": key_bin})
    ) as binned:
        for group, bin_id, count in sorted(
            binned.groupBy("_group", "_level").count().collect()
        ):
            if group_sizes[group] < quotas[group]:
                thresholds[group] = bin_id
            group_sizes[group] += count
        threshold = get(typed_literal(thresholds, "array<bigint>"), group_index)
        candidates = binned.filter(col("_level") <= threshold).drop("_group", "_level")
        key_fraction = F.pow(2.0, threshold / THRESHOLDS_PER_HALVING)
        ranked, _ = rank_by_random_key(
            candidates, key, group_index, len(quotas), key_fraction
        )
    quota = get(typed_literal(list(quotas), "array<bigint>"), group_index)
    return Ranked(ranked.filter(col("draw_rank") <= quota), group_sizes)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    weight: Column,
    single_window_rows: int = SINGLE_WINDOW_ROWS,
) -> DataFrame:
    """Add each group's exclusive running total (``weight_before``) and total (``group_weight``).

    ``order`` must be unique within a group. A table of up to ``single_window_rows`` uses a plain
    window; a larger one is range-partitioned and materialized so that its partitions cannot change.
    """

    def sum_preceding(amount, window):
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(amount).over(preceding_rows), lit(0))

    group_window = Window.partitionBy(*by)
    df = stage(df, "unranked")
    if df.count() <= single_window_rows:
        return df.withColumns(
            {
                "weight_before": sum_preceding(weight, group_window.orderBy(*order)),
                "group_weight": F.sum(weight).over(group_window),
            }
        )

    range_partitioned = df.repartitionByRange(*by, *order)
    staged = stage(
        range_partitioned.withColumn("_slice", spark_partition_id()), "slices"
    )
    partition_totals = staged.groupBy(*by, "_slice").agg(F.sum(weight).alias("_weight"))
    partition_offsets = partition_totals.select(
        *by,
        "_slice",
        sum_preceding("_weight", group_window.orderBy("_slice")).alias("_start"),
        F.sum("_weight").over(group_window).alias("group_weight"),
    )
    local_running_total = sum_preceding(
        weight, Window.partitionBy(*by, "_slice").orderBy(*order)
    )
    return (
        staged.join(partition_offsets, [*by, "_slice"])
        .withColumn("weight_before", col("_start") + local_running_total)
        .drop("_slice", "_start")
    )
