"""Map category codes to vectors by joining to embedding tables of any size.

Tables within the size threshold are broadcast. Larger tables use a salted join so that no code,
including the null code, becomes a hot key. Lookups never pass vectors through the driver or Python,
and the query plan does not grow with table size.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    zip_with,
)

from panelcast.functions.literals import double_sql, quote
from panelcast.operators.models import MAX_PARAMETERS, Forecaster
from panelcast.operators.skew import SALT, compute_salt, replicate_by_salt
from panelcast.operators.vectors import VECTORS_SCHEMA, rows_of_parameters
from panelcast.operators.vocabulary import Vocabulary
from panelcast.runtime.bounded import collect_bounded, create_local_dataframe
from panelcast.spec import ENTITY, MODEL

MAX_BROADCAST_WEIGHTS = 1 << 18


@dataclass(frozen=True)
class EmbeddingTable:
    """A table of ``size`` (``code``, ``vector``) rows with embedding dimension ``width``."""

    rows: DataFrame
    size: int
    width: int

    def activated(self, zero_for_code_0: bool = False) -> EmbeddingTable:
        """Clip each vector's L2 norm to ``sqrt(width)`` and apply Mish, as the network does."""
        max_norm = double_sql(self.width**0.5)
        norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
        scale = f"if({zero_for_code_0} AND code = 0, 0D, {max_norm} / greatest({norm}, {max_norm}))"
        clipped = "transform(vector, x -> x * factor + 0D)"
        activated_df = self.rows.selectExpr("*", f"{scale} AS factor").selectExpr(
            "code", f"transform({clipped}, x -> x * tanh(log1p(exp(x)))) AS vector"
        )
        return replace(self, rows=activated_df)


Tables = Mapping[str, EmbeddingTable]


def load_embedding_tables(
    weights: DataFrame, model: str, names: Sequence[str]
) -> Tables:
    """Load a model's named embedding tables, raising if any is missing, duplicated or malformed."""
    model_weights = weights.filter(
        (col(MODEL) == model) & col("param_name").isin(*names)
    )
    shapes = model_weights.select("param_name", "dims", F.size("weights"))
    tables = {}
    for name, dims, size in collect_bounded(shapes, MAX_PARAMETERS, "model parameters"):
        if name in tables or len(dims) != 2 or prod(dims) != size:
            raise ValueError(
                f"{model}.{name} is repeated or does not fill its shape {dims}"
            )
        vectors_df = rows_of_parameters(model_weights.filter(col("param_name") == name))
        tables[name] = EmbeddingTable(vectors_df.select("code", "vector"), *dims)
    if missing := [name for name in names if name not in tables]:
        raise ValueError(f"no stored model called {model} has {', '.join(missing)}")
    return tables


def get_forecaster_tables(spark: SparkSession, model: Forecaster) -> Tables:
    """Return a forecaster's embedding tables, combining in-memory and remote rows."""
    network, tables = model.network, {}
    for name in network.readers:
        vectors = network.params[name]
        codes = network.held.get(name, np.arange(len(vectors)))
        df = create_local_dataframe(
            spark, [(name, *row) for row in zip(codes, vectors)], VECTORS_SCHEMA
        )
        if name in network.held:
            df = df.unionByName(model.remote.filter(col("param_name") == name))
        tables[name] = EmbeddingTable(df.drop("param_name"), *model.shapes[name])
    return tables


def apply_table_activations(
    tables: Tables, categories: Sequence[str], zero_for_code_0: Collection[str] = ()
) -> Tables:
    """Activate each category's table, zeroing code 0 for categories in ``zero_for_code_0``."""
    if unknown := set(zero_for_code_0) - set(categories):
        raise ValueError(f"unknown categories: {sorted(unknown)}")
    return {
        name: tables[f"emb_{name}"].activated(name in zero_for_code_0)
        for name in categories
    }


def _add_vectors(one: Column, other: Column) -> Column:
    return zip_with(one, other, lambda x, y: x + y)


def with_embedding_lookups(
    df: DataFrame,
    lookups: Mapping[str, tuple[EmbeddingTable, Sequence[Column]]],
    id_cols: Sequence[str],
) -> DataFrame:
    """Add one column per lookup containing the sum of the embedding vectors for its codes.

    A code missing from its table raises an error. ``id_cols`` identify each row and are used to
    compute the salt. Each code looked up in a large table adds a column-pruned scan of ``df``.
    """
    salted_df = df.withColumn(SALT, compute_salt(df, id_cols))
    joined_df, columns = salted_df, []
    for name, (table, codes) in lookups.items():
        vectors = []
        for code in codes:
            key, vector = (
                f"_{part}_{len(columns)}_{len(vectors)}" for part in ("code", "vector")
            )
            lookup_df = table.rows.toDF(key, vector)
            joined_df = joined_df.withColumn(key, code)
            if table.size * table.width <= MAX_BROADCAST_WEIGHTS:
                joined_df = joined_df.join(broadcast(lookup_df), key, "left")
            else:
                replicated_df = replicate_by_salt(
                    salted_df.withColumn(key, code), lookup_df, [key]
                )
                joined_df = joined_df.join(replicated_df, [key, SALT], "left")
            missing_code_error = raise_error(
                "a category code lies outside its embedding table"
            )
            vectors.append(coalesce(vector, missing_code_error))
        columns.append(reduce(_add_vectors, vectors).alias(name))
    return joined_df.select(*map(quote, df.columns), *columns)


def with_embedding(
    df: DataFrame, tables: Tables, codes: Sequence[Column], id_cols: Sequence[str]
) -> DataFrame:
    """Look up one code per table and concatenate the vectors into an ``embedding`` column."""
    pairs = enumerate(zip(tables.values(), codes, strict=True))
    lookups = {f"_part_{i}": (table, [code]) for i, (table, code) in pairs}
    joined_df = with_embedding_lookups(df, lookups, id_cols)
    return joined_df.withColumn("embedding", concat(*lookups)).drop(*lookups)


def build_sequence_embeddings(sequences: DataFrame, tables: Tables) -> DataFrame:
    """Build each customer's ``embedding_seq`` by embedding every step of its ``cat_seq``."""
    steps_df = sequences.selectExpr(ENTITY, "posexplode(cat_seq) AS (step, codes)")
    codes = [col("codes")[i] for i in range(len(tables))]
    sequence_sql = (
        "sort_array(collect_list(struct(step, embedding))).embedding AS embedding_seq"
    )
    embedded_df = with_embedding(steps_df, tables, codes, [ENTITY, "step"])
    return embedded_df.groupBy(ENTITY).agg(expr(sequence_sql))


def build_lookup_table(tables: Tables, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per feature and category with its code and ``embedding``.

    A row with a null category holds each feature's vector for missing and unseen values.
    """
    feature_dfs = (
        table.rows.withColumn("feature", lit(name)) for name, table in tables.items()
    )
    return (
        reduce(DataFrame.union, feature_dfs)
        .join(vocabulary.table, ["feature", "code"], "left")
        .selectExpr("feature", "category", "code", "vector AS embedding")
    )
