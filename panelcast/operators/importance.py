"""Feature importance: the change in a forecaster's errors when one input is replaced.

Replacements for each customer and feature are generated in Spark, either as a random draw or from
another customer's history. The perturbed sequences exist only inside the scoring task.
All errors are in scaled units and use outputs that are not floored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    desc,
    expr,
    first,
    floor,
    get,
    inline,
    lead,
    lit,
    row_number,
    transform,
    try_divide,
    when,
    xxhash64,
)

from panelcast.functions.draws import sampling_key, key_bucket, normal, uniform
from panelcast.functions.literals import typed_literal
from panelcast.kernels.batches import replace_infinities
from panelcast.operators.models import Forecaster
from panelcast.operators.ranking import buckets_per_group
from panelcast.operators.scoring import map_networks
from panelcast.operators.vectors import codes_in_sequence
from panelcast.operators.vocabulary import Vocabulary
from panelcast.runtime.workspace import checkpoint, stage
from panelcast.spec import ENTITY, MODEL, PanelSpec

# Normal distribution parameters, in scaled units, for numeric feature replacements.
DRAW_MEAN, DRAW_DEVIATION = 0.5, 0.1

CUSTOMERS_PER_TASK = 20_000


def _build_feature_array(vocabulary: Vocabulary, spec: PanelSpec) -> Column:
    cardinalities = {name: vocabulary.null_code(name) + 1 for name in spec.categories}
    features = [
        {"feature": name, "codes": cardinalities.get(name)} for name in spec.features
    ]
    return typed_literal(features, "array<struct<feature: string, codes: int>>")


def _random_replacement(feature: Column, cardinality: Column, seed: int) -> Column:
    """Draw a normal value for a numeric feature, or any category code including the null code."""
    u1, u2 = (uniform(sampling_key(seed, ENTITY, feature, lit(salt))) for salt in "12")
    normal_value = normal(u1, u2, DRAW_MEAN, DRAW_DEVIATION)
    return when(cardinality.isNull(), normal_value).otherwise(floor(u1 * cardinality))


def _estimate_task_count(customers: DataFrame, customer_count: int) -> int:
    cores = customers.sparkSession.sparkContext.defaultParallelism
    return max(cores, -(-customer_count // CUSTOMERS_PER_TASK))


def repartition_for_compute(customers: DataFrame, customer_count: int) -> DataFrame:
    """Repartition by expected compute cost, since data size alone would yield too few tasks."""
    return customers.repartition(
        _estimate_task_count(customers, customer_count), xxhash64(ENTITY)
    )


def draw_feature_replacements(
    entities: DataFrame, vocabulary: Vocabulary, spec: PanelSpec
) -> DataFrame:
    """Return one row per customer and feature with a random replacement value in ``draw``."""
    features = entities.select(ENTITY, inline(_build_feature_array(vocabulary, spec)))
    replacement = _random_replacement(col("feature"), col("codes"), spec.seed)
    return features.select(ENTITY, "feature", replacement.alias("draw"))


def _explode_by_feature(
    results: DataFrame, array_cols: Sequence[str], spec: PanelSpec
) -> DataFrame:
    passthrough_cols = [name for name in results.columns if name not in array_cols]
    return results.withColumn(
        "feature", typed_literal(spec.features, "array<string>")
    ).selectExpr(
        *passthrough_cols, f"inline(arrays_zip(feature, {', '.join(array_cols)}))"
    )


def error_changes(
    sequences: DataFrame,
    forecasters: Sequence[Forecaster],
    vocabulary: Vocabulary,
    passthrough_cols: Sequence[str],
    spec: PanelSpec,
) -> DataFrame:
    """Compute the error change per sequence and model when each feature is replaced at all steps.

    ``mse`` and ``mae`` are the means over horizons of the absolute change in squared and in
    absolute error, so an improvement counts too. All models use the same random replacements.
    """

    def compute_error_deltas(network, codes, numerics, labels, draws):
        numeric_draws, category_draws = np.split(
            draws[:, None, :], [numerics.shape[2]], axis=2
        )
        new_codes = np.broadcast_to(category_draws.astype(codes.dtype), codes.shape)
        new_numerics = np.broadcast_to(numeric_draws, numerics.shape)
        outputs = network.run_replaced(
            codes, replace_infinities(numerics), new_codes, new_numerics
        )
        baseline, perturbed = np.split(
            np.abs(outputs - labels[:, None, :]), [1], axis=1
        )
        return np.abs(perturbed**2 - baseline**2).mean(2), np.abs(
            perturbed - baseline
        ).mean(2)

    def get_required_codes(category_index: int) -> Column:
        replacement_code = col("draws")[len(spec.numerics) + category_index]
        return array_append(
            codes_in_sequence(category_index), replacement_code.cast("int")
        )

    draws = transform(
        _build_feature_array(vocabulary, spec),
        lambda x: _random_replacement(x["feature"], x["codes"], spec.seed),
    )
    error_deltas = map_networks(
        sequences.withColumn("draws", draws),
        forecasters,
        passthrough_cols,
        inputs=["cat_seq", "num_seq", "scaled_labels", "draws"],
        outputs=["mse", "mae"],
        compute=compute_error_deltas,
        codes_of=get_required_codes,
    )
    return _explode_by_feature(error_deltas, ["mse", "mae"], spec)


def rank_features(error_deltas: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Average ``error_changes`` and rank each model's features by descending importance.

    The root of one customer's squared error is its absolute error, so ``rmse`` equals ``mae``.
    """
    rank = row_number().over(
        Window.partitionBy(*group_cols, MODEL).orderBy(desc("rmse"), "feature")
    )
    return (
        error_deltas.groupBy(*group_cols, MODEL, "feature")
        .agg(
            expr("count(*) AS entity_count"),
            expr("avg(mse) AS mse"),
            expr("avg(mae) AS rmse"),
            expr("avg(mae) AS mae"),
        )
        .withColumn("feature_rank", rank)
    )


def permute_histories(
    sequences: DataFrame, num_partitions: int, spec: PanelSpec
) -> DataFrame:
    """Permute each feature's history across customers and return the results in ``donated``.

    Customers are randomly ordered per feature, and a circular shift gives each one the next
    customer's history. The ordering is split into buckets that are processed in parallel; the last
    customer in a bucket gets the first history of the next bucket. The result is partitioned by
    customer into ``num_partitions``.
    """

    def transpose_sql(array_col, num_features):
        return f"transform(sequence(0, {num_features - 1}), n -> transform({array_col}, s -> double(s[n])))"

    series_exprs = transpose_sql("num_seq", len(spec.numerics)), transpose_sql(
        "cat_seq", len(spec.categories)
    )
    feature = get(typed_literal(spec.features, "array<string>"), "at")
    num_buckets = buckets_per_group(sequences, len(spec.features))
    bucket_window = Window.partitionBy("at", "bucket").orderBy("key", ENTITY)
    shifted = stage(
        sequences.selectExpr(
            ENTITY, f"posexplode(concat({', '.join(series_exprs)})) AS (at, series)"
        )
        .withColumn("key", sampling_key(spec.seed, ENTITY, feature))
        .withColumn("bucket", key_bucket(col("key"), num_buckets))
        .select(
            ENTITY,
            "at",
            "bucket",
            lead("series").over(bucket_window).alias("gift"),
            when(row_number().over(bucket_window) == 1, col("series")).alias("head"),
        ),
        "neighbours",
    )
    feature_window = Window.partitionBy("at").orderBy("bucket")
    next_head = coalesce(
        lead("head").over(feature_window), first("head").over(feature_window)
    )
    next_bucket_heads = shifted.filter("head IS NOT NULL").select(
        "at", "bucket", next_head.alias("gift")
    )
    bucket_tails = (
        shifted.filter("gift IS NULL")
        .drop("gift")
        .join(next_bucket_heads, ["at", "bucket"])
    )
    return (
        shifted.filter("gift IS NOT NULL")
        .unionByName(bucket_tails)
        .repartition(num_partitions, ENTITY)
        .groupBy(ENTITY)
        .agg(expr("sort_array(collect_list(struct(at, gift))).gift AS donated"))
    )


def compute_permutation_errors(
    sequences: DataFrame, forecaster: Forecaster, approx_count: int, spec: PanelSpec
) -> DataFrame:
    """Compute the mean squared error before and after permuting each feature across customers.

    ``approx_count`` is the approximate number of sequences and is only used to size the tasks.
    """

    def compute_mse(network, codes, numerics, labels, histories):
        new_numerics, new_codes = np.split(
            histories.swapaxes(1, 2), [numerics.shape[2]], axis=2
        )
        numerics = replace_infinities(numerics)
        new_numerics = replace_infinities(new_numerics)
        outputs = network.run_replaced(
            codes, numerics, new_codes.astype(codes.dtype), new_numerics
        )
        base_mse, permuted_mse = np.split(
            np.square(outputs - labels[:, None, :]).mean(2), [1], axis=1
        )
        return np.broadcast_to(base_mse, permuted_mse.shape), permuted_mse

    def get_required_codes(category_index: int) -> Column:
        permuted_codes = col("donated")[len(spec.numerics) + category_index]
        return concat(
            codes_in_sequence(category_index), permuted_codes.cast("array<int>")
        )

    inputs = sequences.select(ENTITY, "cat_seq", "num_seq", "scaled_labels")
    sequences = checkpoint(repartition_for_compute(inputs, approx_count))
    num_tasks = _estimate_task_count(inputs, approx_count)
    permuted_histories = permute_histories(sequences, num_tasks, spec)
    errors = map_networks(
        sequences.repartition(num_tasks, ENTITY).join(
            permuted_histories.hint("merge"), ENTITY
        ),
        [forecaster],
        keep=[],
        inputs=["cat_seq", "num_seq", "scaled_labels", "donated"],
        outputs=["base", "permuted"],
        compute=compute_mse,
        codes_of=get_required_codes,
    )
    return (
        _explode_by_feature(errors, ["base", "permuted"], spec)
        .groupBy("feature")
        .agg(
            expr("count(*) AS entity_count"),
            expr("avg(base) AS base_mse"),
            expr("avg(permuted) AS permuted_mse"),
        )
        .withColumn("mse_ratio", try_divide("permuted_mse", "base_mse"))
    )
