"""Reproducible customer samples, splits and minibatches with exact sizes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, get, lit, when

from panelcast.functions.draws import sampling_key
from panelcast.functions.literals import typed_literal, index_in
from panelcast.kernels.shuffle import swap_or_not
from panelcast.operators.ranking import top_n_by_random_key, rank_by_random_key
from panelcast.runtime.session import shuffle_partitions
from panelcast.spec import COHORT, ENTITY, EVERYONE, SPLIT, SUBSCRIBER, TEST, TRAIN, VAL

# Cumulative fractions of the shuffled customers at which the train and validation splits end.
TRAIN_END, VAL_END = 0.7, 0.8

OTHER_SEGMENT, SUBSCRIBER_SEGMENT = SEGMENTS = ("other", "subscriber")


@dataclass(frozen=True)
class Splits:
    """Customers with their cohort, ``draw_rank`` and ``split``, and the size of every split."""

    members: DataFrame
    sizes: dict[str, dict[str, int]]

    @property
    def cohorts(self) -> tuple[str, ...]:
        return tuple(self.sizes)

    def only(self, split: str) -> DataFrame:
        return self.members.filter(col(SPLIT) == split)


def compute_split_sizes(total: int) -> dict[str, int]:
    train_end = int(total * TRAIN_END)
    val_end = int(total * VAL_END)
    return {TRAIN: train_end, VAL: val_end - train_end, TEST: total - val_end}


def assign_splits(
    entities: DataFrame,
    seed: int,
    cohorts: Sequence[str] | None = None,
    cap: int | None = None,
) -> Splits:
    """Randomly split customers into train, validation and test sets.

    If ``cohorts`` is given, rows must have a cohort name and each cohort is split independently.
    ``cap`` first downsamples each cohort to at most that many customers.
    """
    if cap is not None and cap < 1:
        raise ValueError("a cap on the customers must be positive")
    if cohorts is None:
        entities = entities.withColumn(COHORT, lit(EVERYONE))
        cohorts = [EVERYONE]
    key = sampling_key(seed, ENTITY)
    cohort_index = index_in(cohorts, COHORT)
    if cap is None:
        ranked, cohort_sizes = rank_by_random_key(
            entities, key, cohort_index, len(cohorts)
        )
    else:
        ranked, cohort_sizes = top_n_by_random_key(
            entities, key, [cap] * len(cohorts), cohort_index
        )
    split_sizes = [
        compute_split_sizes(min(total, cap or total)) for total in cohort_sizes
    ]

    def is_in_splits(*splits):
        max_ranks = [sum(sizes[split] for split in splits) for sizes in split_sizes]
        return col("draw_rank") <= get(
            typed_literal(max_ranks, "array<bigint>"), cohort_index
        )

    split = (
        when(is_in_splits(TRAIN), TRAIN)
        .when(is_in_splits(TRAIN, VAL), VAL)
        .otherwise(TEST)
    )
    return Splits(ranked.withColumn(SPLIT, split), dict(zip(cohorts, split_sizes)))


def draw_sample(entities: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` customers, or all if there are fewer, and add their ``draw_rank``."""
    return top_n_by_random_key(entities, sampling_key(seed, ENTITY), [size]).frame


def segment_of(state: Column) -> Column:
    return when(state == SUBSCRIBER, SUBSCRIBER_SEGMENT).otherwise(OTHER_SEGMENT)


def segment_quotas(sample_size: int) -> dict[str, int]:
    """Return sample sizes by segment. Subscribers are rare, so they get a tenth, rounded up."""
    return {OTHER_SEGMENT: sample_size, SUBSCRIBER_SEGMENT: -(-sample_size // 10)}


def draw_segment_samples(
    entities: DataFrame, quotas: Mapping[str, int], seed: int
) -> DataFrame:
    """Draw a sample stratified by ``segment``, with ``draw_rank`` and the full ``segment_size``."""
    segment_index = index_in(list(quotas), "segment")
    eligible = entities.filter(segment_index >= 0)
    sample, sizes = top_n_by_random_key(
        eligible, sampling_key(seed, ENTITY), list(quotas.values()), segment_index
    )
    return sample.withColumn(
        "segment_size", get(typed_literal(sizes, "array<bigint>"), segment_index)
    )


def permute(
    rows: DataFrame, position_col: str, size_expr: str, key_expr: str
) -> DataFrame:
    """Apply a random permutation of ``[0, size_expr)``, keyed by ``key_expr``, to ``position_col``.

    All three are integer SQL expressions. Each row is mapped independently, so no sort is needed.
    The shuffle rounds are vectorized because they run in every training epoch.
    """

    def permute_positions(
        positions: pa.Array, sizes: pa.Array, keys: pa.Array
    ) -> pa.Array:
        return pa.array(
            swap_or_not(positions.to_numpy(), sizes.to_numpy(), keys.to_numpy())
        )

    udf_args = (expr(f"bigint({sql})") for sql in (position_col, size_expr, key_expr))
    return rows.withColumn(
        position_col, arrow_udf(permute_positions, "bigint")(*udf_args)
    )


def deal_batches(rows: DataFrame, batch_size: int, seed: int) -> DataFrame:
    """Shuffle each ``split`` per ``epoch_no`` and assign a 1-based ``batch_no``.

    Rows need ``total``, the size of their split, and ``place``, their 0-based position in it.
    ``place`` is overwritten with the shuffled position.
    """
    keyed = rows.selectExpr("*", f"xxhash64({seed}, {SPLIT}, epoch_no) AS _key")
    permuted = permute(keyed, "place", "total", "_key")
    return permuted.selectExpr(
        "* EXCEPT (_key)", f"place DIV {batch_size} + 1 AS batch_no"
    )


def build_minibatches(
    splits: Splits, batch_size: int, epochs: int, seed: int
) -> DataFrame:
    """Assign one cohort's train and validation customers to batches, reshuffling every epoch.

    Only the last batch of each split and epoch can be smaller than ``batch_size``.
    """
    if batch_size < 1 or epochs < 1:
        raise ValueError("the batch size and the number of epochs must be positive")
    (sizes,) = splits.sizes.values()
    is_train = f"{SPLIT} = '{TRAIN}'"
    customer_epochs = (
        splits.members.filter(col(SPLIT) != TEST)
        .repartition(shuffle_partitions(splits.members.sparkSession), ENTITY)
        .selectExpr(
            ENTITY,
            SPLIT,
            f"draw_rank - 1 - if({is_train}, 0, {sizes[TRAIN]}) AS place",
            f"if({is_train}, {sizes[TRAIN]}L, {sizes[VAL]}L) AS total",
            f"explode(sequence(1, {epochs})) AS epoch_no",
        )
    )
    return deal_batches(customer_epochs, batch_size, seed).selectExpr(
        ENTITY,
        SPLIT,
        "epoch_no",
        "batch_no",
        f"int(least({batch_size}, total - (place - place % {batch_size}))) AS batch_size",
    )
