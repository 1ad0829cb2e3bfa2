"""Jobs that fit category encodings and scaling ranges, or apply stored ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get

from panelcast.functions.literals import array_of, typed_literal, quote
from panelcast.kernels.network import EmbeddingBag
from panelcast.operators import audits, embeddings
from panelcast.operators.datasets import FullPopulation
from panelcast.operators.history import select_from_distinct_rows
from panelcast.operators.models import BAGS
from panelcast.operators.scaling import Ranges, compute_ranges
from panelcast.operators.sequences import build_all_scoring_inputs
from panelcast.operators.stages import CategoryCoder, RangeScaler
from panelcast.operators.vocabulary import rank_categories
from panelcast.plans.inputs import Inputs
from panelcast.runtime.bounded import create_local_dataframe
from panelcast.runtime.session import run_concurrently
from panelcast.runtime.workspace import resolve_output_folder
from panelcast.spec import (
    COHORT,
    DEFAULT_SPEC,
    ENTITY,
    HORIZON,
    ROW_KEY,
    SPLIT,
    TRAIN,
    PanelSpec,
    code_column,
)


def category_vocabulary(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Fit a frequency-ordered vocabulary for each categorical feature on the training split."""
    inputs = Inputs(spark, data_dir, spec)
    train_df = FullPopulation(inputs.history, inputs.labels, spec).train_rows()
    return rank_categories(train_df, spec.categories).drop(COHORT)


def column_ranges(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the training min/max of each numeric feature and label; flag which are scalable."""
    inputs = Inputs(spark, data_dir, spec)
    population = FullPopulation(inputs.history, inputs.labels, spec)
    ranges_df = compute_ranges(
        population.train_rows(), "numerics", spec.numerics
    ).union(
        compute_ranges(population.splits.only(TRAIN), "labels", spec.label_features)
    )
    features_df = create_local_dataframe(
        spark, zip((*spec.numerics, *spec.label_features)), "feature string"
    )
    return features_df.join(ranges_df, "feature", "left").selectExpr(
        "feature",
        "coalesce(value_count, 0) AS value_count",
        "min_value",
        "max_value",
        "coalesce(max_value > min_value, false) AS scalable",
    )


def scale_labels(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Scale each horizon's labels by its training range; include the range for inverse scaling."""
    splits = Inputs(spark, data_dir, spec).splits()
    ranges = Ranges.fit(
        splits.only(TRAIN), "labels", spec.label_features, splits.cohorts
    )
    min_values, max_values = zip(*map(ranges.of, spec.label_features))
    return (
        ranges.scale_labels(splits.members, spec)
        .selectExpr("*", "posexplode(labels) AS (at, label)")
        .select(
            ENTITY,
            SPLIT,
            expr(f"at + 1 AS {HORIZON}"),
            "label",
            expr("scaled_labels[at] AS scaled_label"),
            get(typed_literal(min_values, "array<double>"), "at").alias("min_value"),
            get(typed_literal(max_values, "array<double>"), "at").alias("max_value"),
        )
    )


def build_event_total_stage(spec: PanelSpec) -> SQLTransformer:
    """Build a stage that sums each row's event counts as ``event_total``, null if all are null."""
    count_cols = list(map(quote, spec.event_counts))
    sum_expr = " + ".join(f"coalesce({name}, 0L)" for name in count_cols)
    total_expr = f"if(coalesce({', '.join(count_cols)}) IS NULL, NULL, {sum_expr}) AS event_total"
    return SQLTransformer(statement=f"SELECT *, {total_expr} FROM __THIS__")


def fit_feature_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_min: float = 0.0,
    target_max: float = 1.0,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Fit and save a ``pyspark.ml`` encoding and scaling pipeline, then reload and apply it.

    The first stage is an example of a user-supplied transformer: it derives a feature that is
    then scaled like the others. The pipeline is fitted on the training customers' history rows,
    saved to a new ``feature_chain`` folder, and applied to every snapshot row.
    """
    numeric_cols = [*spec.numerics, "event_total"]
    stages = [
        build_event_total_stage(spec),
        CategoryCoder(inputCols=list(spec.categories)),
        RangeScaler(inputCols=numeric_cols, min=target_min, max=target_max),
    ]
    path = (
        resolve_output_folder(spark, output_dir, "fit_feature_chain") / "feature_chain"
    )
    inputs = Inputs(spark, data_dir, spec)
    splits, hot_keys = run_concurrently(
        spark, lambda: inputs.splits(keep_labels=False), inputs.crowd
    )
    train_df = hot_keys.join(inputs.history, splits.only(TRAIN).select(ENTITY))
    Pipeline(stages=stages).fit(train_df).save(path)
    transformed_df = PipelineModel.load(path).transform(inputs.table("snapshots"))
    scaled_features = array_of(numeric_cols, "double").alias("scaled_features")
    return transformed_df.select(
        *ROW_KEY, *map(quote, spec.code_columns), scaled_features
    )


def apply_stored_fit(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Encode, scale and impute all snapshots with the stored fit, in one pass with no shuffle."""
    inputs = Inputs(spark, data_dir, spec)
    transformed_df = inputs.stored_fit().transform(inputs.table("snapshots"), spec)
    return transformed_df.select(
        *ROW_KEY,
        quote(spec.value),
        array_of(spec.behaviour, "double").alias("scaled_features"),
        *map(quote, (*spec.code_columns, *spec.categories)),
    )


def stored_fit_coverage(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Report data drift per date against the stored vocabulary and ranges, to show when to refit."""
    inputs = Inputs(spark, data_dir, spec)
    return audits.audit_fit_coverage(inputs.history, inputs.stored_fit(), spec)


def _code_columns(categories: Sequence[str]) -> list[Column]:
    return [F.col(quote(code_column(name))) for name in categories]


def _category_table_names(spec: PanelSpec) -> list[str]:
    return [f"emb_{name}" for name in spec.categories]


def _load_encoded_rows_and_tables(
    inputs: Inputs, model: str, table_names: Sequence[str], categories: Sequence[str]
) -> tuple[DataFrame, embeddings.Tables]:
    """Return distinct history rows with stored category codes, and the named embedding tables."""
    vocabulary, tables = run_concurrently(
        inputs.spark,
        inputs.stored_vocabulary,
        lambda: embeddings.load_embedding_tables(
            inputs.table("model_weights"), model, table_names
        ),
    )
    return (
        select_from_distinct_rows(
            vocabulary.encode(inputs.history), *_code_columns(categories)
        ),
        tables,
    )


def embed_categories(
    spark: SparkSession,
    data_dir: str,
    model: str = "cnn_12",
    zero_for_code_0: Sequence[str] = (),
    spec: PanelSpec = DEFAULT_SPEC,
    column_each: bool = False,
) -> DataFrame:
    """Replace each snapshot's categorical features with a stored model's concatenated embedding.

    For the features listed in ``zero_for_code_0``, code 0 maps to the zero vector. With
    ``column_each``, each feature gets its own ``<category>_embedding`` column instead.
    """
    inputs = Inputs(spark, data_dir, spec)
    code_cols = _code_columns(spec.categories)
    encoded_df, raw_tables = _load_encoded_rows_and_tables(
        inputs, model, _category_table_names(spec), spec.categories
    )
    tables = embeddings.apply_table_activations(
        raw_tables, spec.categories, zero_for_code_0
    )
    if not column_each:
        return embeddings.with_embedding(encoded_df, tables, code_cols, ROW_KEY).select(
            *ROW_KEY, "embedding"
        )
    lookups = {
        f"{name}_embedding": (tables[name], [col])
        for name, col in zip(tables, code_cols)
    }
    return embeddings.with_embedding_lookups(encoded_df, lookups, ROW_KEY).select(
        *ROW_KEY, *map(quote, lookups)
    )


def embed_sequences(
    spark: SparkSession,
    data_dir: str,
    model: str = "cnn_12",
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return a stored model's embeddings for each step of each customer's padded history.

    A history with more rows than history dates is deduplicated to the latest row per date.
    """
    inputs = Inputs(spark, data_dir, spec)
    hot_keys, fit, raw_tables = run_concurrently(
        spark,
        inputs.crowd,
        inputs.stored_fit,
        lambda: embeddings.load_embedding_tables(
            inputs.table("model_weights"), model, _category_table_names(spec)
        ),
    )
    categorical_spec = replace(spec, measures=(), event_counts=())
    padded_df = build_all_scoring_inputs(
        inputs.history, hot_keys, fit, categorical_spec
    )
    tables = embeddings.apply_table_activations(raw_tables, spec.categories)
    return embeddings.build_sequence_embeddings(padded_df, tables)


def embed_category_bag(
    spark: SparkSession,
    data_dir: str,
    model: str = "bags",
    bags: Sequence[EmbeddingBag] = BAGS,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Look up related categories in a shared embedding table and sum their vectors per snapshot."""
    categories = [name for bag in bags for name in bag.categories]
    table_names = [f"bag_{bag.name}" for bag in bags]
    encoded_df, tables = _load_encoded_rows_and_tables(
        Inputs(spark, data_dir, spec), model, table_names, categories
    )
    lookups = {
        f"{name}_vector": (tables[f"bag_{name}"], _code_columns(bag_categories))
        for name, bag_categories, _ in bags
    }
    return embeddings.with_embedding_lookups(encoded_df, lookups, ROW_KEY).select(
        *ROW_KEY, *map(quote, lookups)
    )
