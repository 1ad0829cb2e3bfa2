"""Distributed embedding tables that are too large for a single machine.

Every task keeps a *local* copy of the rows for a table's lowest codes (its most frequent values)
and its null codes, which would be hot keys in a join. All other rows are *remote*: they are stored
in a Spark table, and each task receives only those that its customers use. The local/remote cutoff
affects neither the trained model nor its forecasts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    expr,
    lit,
    struct,
    transform,
)

from panelcast.kernels.batches import from_table_rows
from panelcast.kernels.descent import ShardTrainer
from panelcast.kernels.network import TableRows
from panelcast.runtime.buckets import create_scratch_buckets
from panelcast.runtime.session import shuffle_partitions

MAX_LOCAL_CODES = 1_024
VECTOR_KEY = ("param_name", "code")
VECTORS_SCHEMA = "param_name string, code int, vector array<double>"
# During training, each vector holds the weights followed by AdamW's two moments.
STATES_SCHEMA = "param_name string, code int, vector array<float>"


def is_local_code(local_codes: np.ndarray, code: Column) -> Column:
    """Return whether ``code`` is in ``local_codes``, which must be sorted in ascending order."""
    prefix_len = int((local_codes == np.arange(len(local_codes))).sum())
    return code.between(0, prefix_len - 1) | code.isin(
        local_codes[prefix_len:].tolist()
    )


def is_local_row(local_codes: Mapping[str, np.ndarray]) -> Column:
    """Return whether the embedding row identified by ``VECTOR_KEY`` is local."""
    name, code = map(col, VECTOR_KEY)
    return reduce(
        or_, ((name == k) & is_local_code(v, code) for k, v in local_codes.items())
    )


def codes_in_sequence(column: int) -> Column:
    """Extract one categorical feature's codes from every step of ``cat_seq``."""
    return transform("cat_seq", lambda step: step[column])


def get_remote_keys(
    category_indices: Mapping[str, tuple[int, ...]],
    local_codes: Mapping[str, np.ndarray],
    get_codes: Callable[[int], Column] = codes_in_sequence,
) -> Column:
    """Return an array of distinct ``VECTOR_KEY`` structs for the remote rows a customer uses."""

    def get_table_keys(name: str) -> Column:
        codes = array_distinct(concat(*map(get_codes, category_indices[name])))
        return transform(
            F.filter(codes, lambda code: ~is_local_code(local_codes[name], code)),
            lambda code: struct(lit(name).alias("param_name"), code.alias("code")),
        )

    return concat(*map(get_table_keys, local_codes))


def rows_of_parameters(weights: DataFrame) -> DataFrame:
    """Explode each flattened matrix in a weights table into one row per code."""
    row_sql = "transform(sequence(0, dims[1] - 1), at -> weights[code * dims[1] + at])"
    rows_sql = f"transform(sequence(0, dims[0] - 1), code -> {row_sql})"
    matrices = weights.filter("size(dims) = 2")
    return matrices.selectExpr(
        "* EXCEPT (dims, weights)", f"posexplode({rows_sql}) AS (code, vector)"
    )


def initialise_vectors(spark: SparkSession, trainer: ShardTrainer) -> DataFrame:
    """Initialise the remote embedding rows of a new model."""

    def initialise_table(name: str) -> DataFrame:
        def generate_rows(batches):
            for codes in (batch["id"].to_numpy() for batch in batches):
                rows = TableRows(codes, trainer.initial_rows(name, codes))
                yield pa.RecordBatch.from_struct_array(from_table_rows({name: rows}))

        local_codes = trainer.held[name]
        codes_df = spark.range(int(local_codes[-1])).filter(
            ~is_local_code(local_codes, col("id"))
        )
        return codes_df.mapInArrow(generate_rows, STATES_SCHEMA)

    return reduce(DataFrame.union, map(initialise_table, trainer.held))


def with_zero_moments(vectors: DataFrame) -> DataFrame:
    state_sql = (
        "concat(cast(vector AS array<float>), array_repeat(0F, 2 * size(vector)))"
    )
    return vectors.withColumn("vector", expr(state_sql))


class RemoteStates:
    """Training state of a model's remote embedding rows, in a bucketed table on shared storage.

    Lookups and updates are shuffled to match the buckets; the table itself is never shuffled. Each
    round writes a new version, which truncates the lineage. The previous version is retained for
    one more round: if an executor is lost, the other models in the same round need it to recompute
    their results.
    """

    def __init__(self, states: DataFrame):
        self._buckets = shuffle_partitions(states.sparkSession)
        self._versions = []
        self._replace(states.repartition(self._buckets, *VECTOR_KEY))

    def _replace(self, states: DataFrame) -> None:
        version = create_scratch_buckets(states, "vectors", VECTOR_KEY, self._buckets)
        version.append(states)
        for stale_version in self._versions[:-1]:
            stale_version.folder.remove("")
        self._versions, self.states = [*self._versions[-1:], version], version.read()

    def fetch(self, requests: DataFrame) -> DataFrame:
        return requests.join(self.states, list(VECTOR_KEY))

    def average(self, updates: DataFrame) -> None:
        """Set each updated row to the mean of its per-shard states, weighted by ``rows``.

        States are summed in ``shard`` order, so the result does not depend on arrival order.
        """
        weighted_sum = "aggregate(parts, 0D, (sum, part) -> sum + double(part.vector[at]) * part.rows)"
        total_weight = "aggregate(parts, 0D, (sum, part) -> sum + part.rows)"
        mean_sql = (
            f"transform(vector, (_, at) -> float({weighted_sum} / {total_weight}))"
        )
        shard_states = expr(
            "sort_array(collect_list(struct(shard, rows, vector))) AS parts"
        )
        updates_by_key = updates.groupBy(*VECTOR_KEY).agg(shard_states)
        joined = self.states.join(updates_by_key, list(VECTOR_KEY), "left")
        self._replace(
            joined.selectExpr(*VECTOR_KEY, f"nvl2(parts, {mean_sql}, vector) AS vector")
        )

    def vectors(self) -> DataFrame:
        """Return the embedding weights without the optimiser moments."""
        weights_sql = "cast(slice(vector, 1, int(size(vector) / 3)) AS array<double>)"
        return self.states.withColumn("vector", expr(weights_sql))
