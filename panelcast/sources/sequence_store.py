"""Storage for labelled sequences (Parquet) and their facts (CSV), both partitioned by split.

A sequence row is about fifty times as wide as its facts, so it is written to the customer bucket it
was aggregated in and never reshuffled. Only the facts are shuffled for the join on load.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from panelcast.functions.literals import quote
from panelcast.operators.sequences import (
    require_full_length,
    without_subscribers,
    drop_value_feature,
)
from panelcast.operators.skew import SALT
from panelcast.runtime.buckets import MAX_BUCKETS, BucketedFolder, BucketLayout
from panelcast.runtime.folders import Folder
from panelcast.runtime.session import shuffle_partitions
from panelcast.sources.facts_csv import read_facts, write_facts
from panelcast.sources.partitions import truncate_partitions, list_partition_folders
from panelcast.sources.tables import build_ddl_fields
from panelcast.spec import COHORT, ENTITY, SPLIT, SPLITS, TIME, PanelSpec


def _with_zero_salt(rows: DataFrame) -> DataFrame:
    """Add a salt of 0 to every row. A literal would be constant-folded, losing the bucketing."""
    return rows.withColumn(SALT, F.hash(ENTITY) % 1)


class SequenceStore:
    """Stores each customer once; training variants are filters applied on load.

    A save is committed once the marker file containing the bucket layout is written.
    """

    def __init__(self, folder: Folder, spec: PanelSpec):
        self.folder = folder
        self.spec = spec
        fields = [
            *build_ddl_fields((COHORT, ENTITY, "disposition", "last_state"), "string"),
            "cat_seq array<array<int>>, num_seq array<array<float>>",
            f"labels array<double>, scaled_labels array<float>, {TIME} timestamp_ntz",
            *build_ddl_fields((*spec.categories, SPLIT), "string"),
        ]
        self.schema = StructType.fromDDL(", ".join(fields))

    def save(self, sequences: DataFrame, layout: BucketLayout | None = None) -> None:
        """Overwrite the store. The write fails if any sequence has the wrong length.

        ``layout`` describes the input's existing partitioning. If omitted, rows are repartitioned
        by customer; Spark skips that shuffle if the sequences were just aggregated the same way.
        """
        self.folder.write_marker("finished.json", {})
        self.folder.write_marker("exclusions.json", {})
        validated_df = require_full_length(sequences, self.spec).select(
            *map(quote, self.schema.names)
        )
        if layout is None:
            layout = BucketLayout(
                [ENTITY], min(shuffle_partitions(self.folder.spark), MAX_BUCKETS)
            )
            validated_df = validated_df.repartition(layout.buckets, ENTITY)
        salted_df = _with_zero_salt(validated_df)
        table = BucketedFolder(
            self.folder.child("sequences"), salted_df.schema, *layout
        )
        truncate_partitions(salted_df, table.folder, SPLIT, SPLITS)
        table.replace_partitions(salted_df, [SPLIT])
        write_facts(self.read(), self.folder / "facts", self.spec, by=(SPLIT,))
        self.folder.write_marker("finished.json", layout._asdict())

    def record_exclusions(self, active_subscribers: int) -> None:
        """Record the number of intentionally excluded customers alongside the sequences."""
        self.folder.write_marker(
            "exclusions.json", {"active_subscribers": active_subscribers}
        )

    def exclusions(self) -> dict[str, int]:
        return self.folder.read_marker("exclusions.json") or {}

    def read(self) -> DataFrame:
        """Read the sequences exactly as they were saved."""
        return self.folder.spark.read.schema(self.schema).parquet(
            self.folder / "sequences"
        )

    def _require_same_customers(
        self, facts_df: DataFrame, splits: Sequence[str]
    ) -> None:
        keys = [ENTITY, SPLIT]
        mismatch = (
            self.read()
            .selectExpr(*keys, "1 AS side")
            .union(facts_df.selectExpr(*keys, "-1"))
            .filter(col(SPLIT).isin(list(splits)))
            .groupBy(keys)
            .agg(expr("sum(side) AS balance"))
            .filter("balance != 0")
            .first()
        )
        if mismatch:
            raise ValueError(
                f"facts and labels differ, for example in {mismatch[ENTITY]!r}"
            )

    def _with_facts(self, splits: Sequence[str]) -> DataFrame:
        if not (marker := self.folder.read_marker("finished.json")):
            raise ValueError(f"{self.folder.path} holds no finished sequences")
        layout = BucketLayout(**marker)
        folders = list_partition_folders(self.folder.child("sequences"), SPLIT)
        facts_df = read_facts(
            self.folder.spark, self.folder / "facts", self.spec, (SPLIT,)
        )
        self._require_same_customers(facts_df, splits)
        empty_df = self.read().limit(0)
        schema = (
            _with_zero_salt(empty_df).drop(SPLIT, TIME, *self.spec.categories).schema
        )

        def join_split_facts(split: str) -> DataFrame:
            sequences = BucketedFolder(folders[split], schema, *layout).read()
            split_facts_df = _with_zero_salt(facts_df.filter(col(SPLIT) == split))
            return sequences.join(split_facts_df, list(layout.key)).drop(SALT)

        split_dfs = (join_split_facts(split) for split in folders if split in splits)
        return reduce(DataFrame.unionByName, split_dfs, empty_df)

    def load(
        self,
        splits: Sequence[str] = SPLITS,
        exclude_subscribers: bool = False,
        exclude_value: bool = False,
    ) -> DataFrame:
        """Load sequences joined with the CSV facts, which must cover the same customers.

        Raises ``ValueError`` if the last save did not complete.
        """
        sequences = self._with_facts(splits)
        if exclude_subscribers:
            sequences = without_subscribers(sequences)
        return drop_value_feature(sequences) if exclude_value else sequences
