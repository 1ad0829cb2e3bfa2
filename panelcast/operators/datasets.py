"""Training datasets: history rows with labels, a split, category codes and scaled features.

Vocabularies and scaling ranges are fitted on the train split only. All cohorts are processed in
the same passes, each with its own split and fit.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelcast.functions.literals import quote
from panelcast.operators.cohorts import matches_cohort_rule, transition_members
from panelcast.operators.features import FeatureFit
from panelcast.operators.sampling import assign_splits
from panelcast.operators.scaling import Ranges, nan_to_null_array_expr
from panelcast.operators.sequences import (
    collect_dataset_steps,
    collect_history_steps,
    build_labelled_sequences,
)
from panelcast.operators.skew import SALT, HotKeys
from panelcast.operators.vocabulary import Vocabulary
from panelcast.runtime.buckets import MAX_BUCKETS
from panelcast.runtime.session import run_concurrently, shuffle_partitions
from panelcast.runtime.workspace import cached, checkpoint
from panelcast.spec import COHORT, ENTITY, ROW_KEY, SPLIT, TRAIN, PanelSpec, Transition

CUSTOMERS_PER_BUCKET = 50_000


def choose_bucket_count(spark: SparkSession, customers: int) -> int:
    """Choose a bucket count based on the number of customers and the default parallelism.

    A shuffle join raises a lower partition count to the session's shuffle partition count. In
    that case, use a divisor of that count so that each task still holds rows from only one bucket.
    """
    target = max(
        -(-customers // CUSTOMERS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    partitions = shuffle_partitions(spark)
    divisors = (
        count for count in range(target, partitions + 1) if partitions % count == 0
    )
    return min(next(divisors, target), MAX_BUCKETS)


class Population(ABC):
    """Labelled customers selected for a dataset and assigned to splits."""

    def __init__(
        self,
        history: DataFrame,
        key_counts: DataFrame,
        labelled_df: DataFrame,
        spec: PanelSpec,
        cohorts: Sequence[str] | None,
        max_entities: int | None,
    ):
        self.history = history
        self.spec = spec
        self.splits, self.crowd = run_concurrently(
            history.sparkSession,
            lambda: assign_splits(labelled_df, spec.seed, cohorts, max_entities),
            lambda: HotKeys.among(key_counts),
        )
        self.members = self.splits.members.select(COHORT, ENTITY, SPLIT, "labels")
        member_count = sum(sum(sizes.values()) for sizes in self.splits.sizes.values())
        self.buckets = choose_bucket_count(history.sparkSession, member_count)

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the members' history rows, including duplicates, with cohort, split and labels.

        Rows are partitioned by ID and ``SALT`` into ``buckets`` partitions. Only the hot keys in
        ``crowd`` are salted.
        """

    @abstractmethod
    def train_rows(self) -> DataFrame:
        """Return the train split's rows with the cohort, categories and ``numerics`` array."""

    @abstractmethod
    def _gather(self, fit: FeatureFit) -> DataFrame:
        """Collect model input steps into one row per member, excluding overlong histories."""

    def _packed(self, rows: DataFrame, *keys: str) -> DataFrame:
        numerics_sql = f"{nan_to_null_array_expr(rows, self.spec.numerics)} AS numerics"
        return rows.selectExpr(*keys, *map(quote, self.spec.categories), numerics_sql)

    def fit(self) -> FeatureFit:
        """Fit the category vocabulary and the scaling ranges of all numeric features and labels."""
        train_df = self.train_rows()
        cohorts = self.splits.cohorts
        spec = self.spec
        numeric_ranges, vocabulary, label_ranges = run_concurrently(
            train_df.sparkSession,
            lambda: Ranges.fit(train_df, "numerics", spec.numerics, cohorts),
            lambda: Vocabulary.fit(train_df, spec.categories, cohorts),
            lambda: Ranges.fit(
                self.splits.only(TRAIN), "labels", spec.label_features, cohorts
            ),
        )
        return FeatureFit(vocabulary, numeric_ranges | label_ranges)

    def sequences(self, fit: FeatureFit, aligned: bool = False) -> DataFrame:
        """Build the members' padded inputs and labels without writing an intermediate dataset."""
        return build_labelled_sequences(self._gather(fit), fit, self.spec, aligned)


class FullPopulation(Population):
    """All labelled customers with a history of any length.

    These customers account for nearly every row, so materialising the join would cost more than
    it saves. Each pass rescans the history and joins as late and with as few columns as possible.

    When the customers exceed one bucket, the joins scale ``partitions`` with the customer count
    and avoid sorting wide rows, so per-task memory does not grow with the history.
    """

    def __init__(
        self,
        history: DataFrame,
        labels: DataFrame,
        spec: PanelSpec,
        max_entities: int | None = None,
    ):
        with cached(HotKeys.census(history)) as key_counts:
            labelled_df = key_counts.select(ENTITY).join(labels, ENTITY)
            super().__init__(history, key_counts, labelled_df, spec, None, max_entities)
            customers = key_counts.count()
        is_large = customers > CUSTOMERS_PER_BUCKET
        self.partitions = (
            choose_bucket_count(history.sparkSession, customers) if is_large else None
        )

    def rows(self) -> DataFrame:
        return self.crowd.join(self.history, self.members, self.buckets)

    def train_rows(self) -> DataFrame:
        members = self.splits.only(TRAIN).select(COHORT, ENTITY)
        features = self._packed(self.history, *ROW_KEY)
        return self.crowd.join(
            features, members, self.partitions, bool(self.partitions)
        ).drop(SALT)

    def _gather(self, fit: FeatureFit) -> DataFrame:
        steps_df = collect_history_steps(
            self.history,
            self.crowd,
            fit,
            self.spec,
            "float",
            partitions=self.partitions,
        )
        members = self.members.hint("shuffle_hash") if self.partitions else self.members
        return steps_df.join(members, ENTITY)


class CohortPopulation(Population):
    """Labelled customers with a full history, grouped into one cohort per transition.

    Members account for only a subset of the rows, so the history is joined once and the result
    is checkpointed. ``distinct_dates`` excludes members whose row count matches only because an
    extra row masks a missing date.
    """

    def __init__(
        self,
        history: DataFrame,
        labels: DataFrame,
        spec: PanelSpec,
        transitions: Sequence[Transition],
        max_entities: int | None = None,
        distinct_dates: bool = False,
    ):
        entities = transition_members(history, transitions, spec)
        if distinct_dates:
            entities = entities.filter("all_dates")
        cohorts = [transition.name for transition in transitions]
        labelled_df = entities.join(labels, ENTITY)
        super().__init__(
            history, HotKeys.census(history), labelled_df, spec, cohorts, max_entities
        )
        df = self.crowd.join(history, self.members).filter(
            matches_cohort_rule(transitions, spec)
        )
        self.crowd = HotKeys((), complete=True)
        unsalted_df = df.withColumn(SALT, lit(0))
        self._rows = checkpoint(unsalted_df.repartition(self.buckets, ENTITY, SALT))

    def rows(self) -> DataFrame:
        return self._rows

    def train_rows(self) -> DataFrame:
        return self._packed(self._rows.filter(col(SPLIT) == TRAIN), COHORT)

    def _gather(self, fit: FeatureFit) -> DataFrame:
        """Collect steps without skew handling, since each member has one row per history date."""
        return collect_dataset_steps(fit.transform(self._rows, self.spec), self.spec)
