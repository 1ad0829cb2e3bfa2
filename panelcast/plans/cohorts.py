"""Customer selection jobs: transition cohorts, samples, splits and minibatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from panelcast.operators import cohorts, sampling
from panelcast.operators.history import pack_event_counts, summarise_history
from panelcast.plans.inputs import Inputs
from panelcast.runtime.bounded import create_local_dataframe
from panelcast.runtime.session import run_concurrently
from panelcast.spec import COHORT, DEFAULT_SPEC, ENTITY, SPLIT, SPLITS, PanelSpec


def transition_cohorts(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """List the labelled customers with a full history who match each transition rule."""
    return (
        Inputs(spark, data_dir, spec)
        .cohort_members()
        .select(COHORT, ENTITY, "all_dates")
    )


def transition_counts(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count state transitions between consecutive snapshots to identify cohorts worth building."""
    return cohorts.count_state_transitions(Inputs(spark, data_dir, spec).history, spec)


def cohort_value_curves(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the actual value of each transition cohort at each horizon."""
    return cohorts.value_curves(Inputs(spark, data_dir, spec).cohort_members())


def sample_entities(
    spark: SparkSession,
    data_dir: str,
    size: int = 120_000,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Sample exactly ``size`` customers, or all if there are fewer, with their full histories."""
    inputs = Inputs(spark, data_dir, spec)
    entities = inputs.history.select(ENTITY).distinct()
    sample, hot_keys = run_concurrently(
        spark, lambda: sampling.draw_sample(entities, size, spec.seed), inputs.crowd
    )
    return hot_keys.join(pack_event_counts(inputs.history, spec), sample)


def sample_segment(
    spark: SparkSession,
    data_dir: str,
    size: int = 20_000,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Sample ``size / 10`` active subscribers and ``size`` other customers for costly analyses."""
    summary = summarise_history(Inputs(spark, data_dir, spec).history, spec)
    entities = summary.filter(f"step_count <= {spec.steps}").select(
        sampling.segment_of(col("fact_state")).alias("segment"), ENTITY
    )
    sample = sampling.draw_segment_samples(
        entities, sampling.segment_quotas(size), spec.seed
    )
    return sample.withColumn("draw_rank", expr("int(draw_rank)"))


def split_entities(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Split the labelled customers into train, validation and test sets of exact sizes."""
    splits = Inputs(spark, data_dir, spec).splits(keep_labels=False)
    return splits.members.select(ENTITY, "draw_rank", SPLIT)


def split_counts(
    spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Summarise each split's size, history length and future value, including empty splits."""
    inputs = Inputs(spark, data_dir, spec)
    label_sum_sql = " + ".join(f"labels[{i}]" for i in range(spec.horizons))
    counts = (
        inputs.splits(inputs.history.groupBy(ENTITY).count())
        .members.withColumn("total", expr(label_sum_sql))
        .groupBy(SPLIT)
        .agg(
            expr("count(*) AS entity_count"),
            expr("sum(count) AS row_count"),
            expr(f"count_if(count = {spec.steps}) AS complete_count"),
            expr("count_if(total > 0) AS paying_count"),
            expr("avg(total) AS mean_total_label"),
        )
    )
    all_splits = create_local_dataframe(
        spark, [(split,) for split in SPLITS], f"{SPLIT} string"
    )
    return all_splits.join(counts, SPLIT, "left").fillna(
        0, ["entity_count", "row_count", "complete_count", "paying_count"]
    )


def assign_minibatches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = 64,
    epochs: int = 50,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Reshuffle the train and validation customers into batches for every epoch."""
    splits = Inputs(spark, data_dir, spec).splits(keep_labels=False)
    return sampling.build_minibatches(splits, batch_size, epochs, spec.seed)
