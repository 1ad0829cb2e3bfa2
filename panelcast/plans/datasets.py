"""Jobs that prepare training datasets and convert them to sequences."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr

from panelcast.functions.literals import array_of, quote
from panelcast.operators import sequences
from panelcast.operators.datasets import CohortPopulation, FullPopulation
from panelcast.operators.history import summarise_history
from panelcast.operators.skew import deduplicate_snapshots
from panelcast.plans.inputs import Inputs
from panelcast.runtime.folders import Folder
from panelcast.runtime.workspace import resolve_output_folder
from panelcast.sources.dataset_store import DatasetStore
from panelcast.sources.sequence_store import SequenceStore
from panelcast.spec import (
    COHORT,
    DEFAULT_SPEC,
    ENTITY,
    EVERYONE,
    LOADED_AT,
    NEW_TO_SUBSCRIBER,
    SPLIT,
    SUBSCRIBER,
    TIME,
    PanelSpec,
    Transition,
)

log = logging.getLogger(__name__)


def save_datasets(
    inputs: Inputs,
    folder: Folder,
    transitions: Sequence[Transition] | None = None,
    max_entities: int | None = None,
    distinct_dates: bool = False,
    resume: bool = False,
) -> DatasetStore:
    """Save a dataset with its vocabulary and scaling ranges, per cohort or for all customers.

    With ``resume``, cohorts already saved with the same configuration and unchanged input files
    are skipped.
    """
    store = DatasetStore(folder, inputs.spec)
    rules = (
        {EVERYONE: None}
        if transitions is None
        else {rule.name: rule for rule in transitions}
    )
    settings = f"{max_entities=} {distinct_dates=} {inputs.signature()} {inputs.spec}"
    signatures = {name: f"{rule} {settings}" for name, rule in rules.items()}
    if resume:
        signatures = {
            name: sig
            for name, sig in signatures.items()
            if not store.is_saved(name, sig)
        }
    if signatures:
        population_args = inputs.history, inputs.labels, inputs.spec
        if transitions is None:
            population = FullPopulation(*population_args, max_entities)
        else:
            pending = [rules[name] for name in signatures]
            population = CohortPopulation(
                *population_args, pending, max_entities, distinct_dates
            )
        store.save(population, population.fit(), signatures)
    return store


def _select_dataset_columns(
    rows: DataFrame, spec: PanelSpec, before=(), after=()
) -> DataFrame:
    return rows.select(
        *before,
        ENTITY,
        TIME,
        quote(spec.value),
        "labels",
        *map(quote, (*spec.code_columns, *spec.categories)),
        array_of(spec.behaviour, "double").alias("scaled_features"),
        LOADED_AT,
        SPLIT,
        *after,
    )


def _select_sequence_columns(rows: DataFrame, spec: PanelSpec) -> DataFrame:
    array_cols = ("cat_seq", "num_seq", "scaled_labels")
    return rows.select(
        ENTITY, SPLIT, "disposition", *array_cols, TIME, *map(quote, spec.categories)
    )


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transition: Transition = NEW_TO_SUBSCRIBER,
    max_entities: int | None = None,
    distinct_dates: bool = False,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build and save the training dataset of one transition cohort, and return the saved rows.

    ``max_entities`` samples the cohort before it is split. ``distinct_dates`` requires a row on
    every history date; otherwise only the row count is checked.
    """
    folder = resolve_output_folder(spark, output_dir, "prepare_dataset")
    inputs = Inputs(spark, data_dir, spec)
    store = save_datasets(inputs, folder, [transition], max_entities, distinct_dates)
    return _select_dataset_columns(store.rows([transition.name]), spec)


def prepare_ragged_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build and save the dataset of all labelled customers, with variable-length histories."""
    folder = resolve_output_folder(spark, output_dir, "prepare_ragged_dataset")
    return _select_dataset_columns(
        save_datasets(Inputs(spark, data_dir, spec), folder).rows([EVERYONE]), spec
    )


def prepare_all_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = True,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build and save a dataset per valid cohort rule, with its own split, vocabulary and ranges.

    A rerun into the same folder rebuilds only cohorts that are missing, incomplete or redefined.
    All cohorts are rebuilt if the input files have changed or ``resume`` is False.
    """
    inputs = Inputs(spark, data_dir, spec)
    transitions = inputs.transitions()
    folder = resolve_output_folder(spark, output_dir, "prepare_all_cohorts")
    store = save_datasets(inputs, folder, transitions, resume=resume)
    return _select_dataset_columns(
        store.rows([rule.name for rule in transitions]), spec, before=[COHORT]
    )


def load_prepared(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Load the saved training dataset of all customers, building it first if missing or stale.

    Rows are deduplicated, the current value and labels are scaled using the saved training
    ranges, and missing values are filled.
    """
    folder = resolve_output_folder(spark, output_dir, "load_prepared")
    store = save_datasets(Inputs(spark, data_dir, spec), folder, resume=True)
    log.info("loading distinct customers per split: %s", store.sizes(EVERYONE))
    fit = store.fit(EVERYONE)
    df = fit.finish(deduplicate_snapshots(store.rows([EVERYONE])), spec)
    return _select_dataset_columns(
        fit.ranges.scale_labels(df, spec), spec, after=["scaled_labels"]
    )


def load_saved_sequences(store: DatasetStore, cohort: str) -> DataFrame:
    """Build labelled sequences from a cohort's saved dataset."""
    histories = store.histories(cohort)
    fit = store.fit(cohort)
    spec = store.spec
    step_dfs = (
        sequences.collect_dataset_steps(fit.finish(df, spec), spec) for df in histories
    )
    return sequences.build_labelled_sequences(
        reduce(DataFrame.unionByName, step_dfs), fit, spec
    )


def _build_all_sequences(inputs: Inputs, aligned: bool = False) -> DataFrame:
    population = FullPopulation(inputs.history, inputs.labels, inputs.spec)
    return population.sequences(population.fit(), aligned)


def build_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build and save one padded sequence per labelled customer, with labels and latest attributes.

    Active subscribers are excluded, and their count is saved in ``exclusions.json``.
    """
    store = SequenceStore(
        resolve_output_folder(spark, output_dir, "build_sequences"), spec
    )
    padded_df = _build_all_sequences(Inputs(spark, data_dir, spec))
    observation = Observation()
    is_subscriber = col("last_state") == SUBSCRIBER
    observed_df = padded_df.observe(
        observation, count_if(is_subscriber).alias("subscribers")
    )
    store.save(sequences.filter_trainable(observed_df, spec, keep_subscribers=False))
    saved_df = store.read()
    # Spark optimises away an empty plan along with its observation, so fall back to a count.
    excluded_count = (
        padded_df.filter(is_subscriber).count()
        if saved_df.isEmpty()
        else observation.get["subscribers"]
    )
    store.record_exclusions(excluded_count)
    log.info("left out %d active subscribers", excluded_count)
    return _select_sequence_columns(saved_df, spec)


def load_sequence_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exclude_subscribers: bool = True,
    exclude_value: bool = True,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Save all customers' sequences and reload them, by default without subscribers or current value.

    The test split keeps its subscribers so that all variants are evaluated on the same customers.
    """
    store = SequenceStore(
        resolve_output_folder(spark, output_dir, "load_sequence_store"), spec
    )
    padded_df = _build_all_sequences(Inputs(spark, data_dir, spec))
    store.save(sequences.filter_trainable(padded_df, spec, keep_subscribers=True))
    loaded_df = store.load(
        exclude_subscribers=exclude_subscribers, exclude_value=exclude_value
    )
    return _select_sequence_columns(loaded_df, spec)


def aligned_sequences(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build sequences with lapsed customers' numeric and categorical features aligned by step."""
    padded_df = _build_all_sequences(Inputs(spark, data_dir, spec), aligned=True)
    return _select_sequence_columns(
        sequences.filter_trainable(padded_df, spec, keep_subscribers=True), spec
    )


def exclusion_counts(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count customers and steps by split and disposition (complete, or why padded or excluded)."""
    inputs = Inputs(spark, data_dir, spec)
    summary_df = summarise_history(inputs.history, spec).select(
        ENTITY, "step_count", "first_state", "last_state"
    )
    return (
        inputs.splits(summary_df, keep_labels=False)
        .members.groupBy(SPLIT, sequences.disposition(spec, keep_subscribers=False))
        .agg(expr("count(*) AS entity_count"), expr("sum(step_count) AS step_count"))
    )
