"""Prepared datasets stored as Parquet, partitioned by cohort and split and bucketed by customer."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from urllib.parse import quote as url_quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.types import StructType

from panelcast.functions.literals import array_of, quote
from panelcast.operators.datasets import Population
from panelcast.operators.features import FeatureFit
from panelcast.operators.labels import array_to_columns
from panelcast.operators.scaling import Ranges
from panelcast.operators.skew import SALT, HotKeys, HotKey
from panelcast.operators.vocabulary import Vocabulary
from panelcast.runtime.buckets import BucketedFolder, BucketLayout
from panelcast.runtime.folders import Folder
from panelcast.runtime.session import run_concurrently
from panelcast.sources.partitions import (
    truncate_partitions,
    list_partition_folders,
    replace_partitions,
)
from panelcast.sources.tables import CODES_SCHEMA, RANGES_SCHEMA, build_ddl_fields
from panelcast.spec import COHORT, ENTITY, LOADED_AT, SPLIT, SPLITS, TIME, PanelSpec

log = logging.getLogger(__name__)

BUCKET_KEY = (ENTITY, SALT)


class DatasetStore:
    """Storage for the rows, category codes and scaling ranges of any number of cohorts.

    A cohort is committed once its marker is written. The marker records the recipe used to build
    the cohort, the number of customers in each split, and its layout: the number of buckets and
    the hot keys whose rows are salted across all of them.
    """

    def __init__(self, folder: Folder, spec: PanelSpec):
        self.folder = folder
        self.spec = spec

    @staticmethod
    def _marker(cohort: str) -> str:
        return f"finished/{url_quote(cohort, safe='')}.json"

    def _write(self, table: str, df: DataFrame, cohorts: Collection[str]) -> None:
        replace_partitions(df, self.folder.child(table), COHORT, cohorts)

    def _write_rows(
        self, df: DataFrame, cohorts: Collection[str], num_buckets: int
    ) -> None:
        table = BucketedFolder(
            self.folder.child("rows"), df.schema, BUCKET_KEY, num_buckets
        )
        truncate_partitions(df, table.folder, COHORT, cohorts, SPLIT)
        table.replace_partitions(df, [COHORT, SPLIT])

    def _read(self, table: str, schema: str) -> DataFrame:
        reader = self.folder.spark.read.schema(f"{schema}, {COHORT} string")
        return reader.parquet(self.folder / table).fillna("", [COHORT])

    def is_saved(self, cohort: str, recipe: str) -> bool:
        return (self.folder.read_marker(self._marker(cohort)) or {}).get(
            "recipe"
        ) == recipe

    def _finished(self, cohort: str) -> dict:
        marker = self.folder.read_marker(self._marker(cohort))
        if not marker:
            raise ValueError(
                f"{self.folder.path} holds no finished dataset of {cohort!r}"
            )
        return marker

    def sizes(self, cohort: str) -> dict[str, int]:
        """Return the number of customers in each split of a saved cohort."""
        return self._finished(cohort)["entities"]

    def layout(self, cohort: str) -> BucketLayout | None:
        """Return a saved cohort's bucket layout, which also applies to sequences built from it."""
        marker = self._finished(cohort)
        return (
            BucketLayout(BUCKET_KEY, marker["buckets"]) if "buckets" in marker else None
        )

    def save(
        self, population: Population, fit: FeatureFit, recipes: Mapping[str, str]
    ) -> None:
        """Overwrite the population's cohorts, leaving other cohorts unchanged."""
        spark, spec = self.folder.spark, self.spec
        df = fit.prepare(population.rows(), spec).selectExpr(
            ENTITY,
            TIME,
            quote(spec.value),
            *array_to_columns("labels", spec.dated_columns("label")),
            *map(quote, (*spec.code_columns, *spec.categories, *spec.behaviour)),
            LOADED_AT,
            SALT,
            COHORT,
            SPLIT,
        )
        if not fit.vocabulary.is_inline:
            df = df.repartition(population.buckets, *BUCKET_KEY)
        for cohort in recipes:
            self.folder.write_marker(self._marker(cohort), {})
        run_concurrently(
            spark,
            partial(self._write_rows, df, recipes, population.buckets),
            partial(self._write, "codes", fit.vocabulary.table, recipes),
            partial(
                self._write, "ranges", fit.ranges.to_table(spark).coalesce(1), recipes
            ),
        )
        hot_keys = population.crowd
        layout = (
            {"buckets": population.buckets, "salted": hot_keys.ids}
            if hot_keys.complete
            else {}
        )
        for cohort, sizes in population.splits.sizes.items():
            marker = {"recipe": recipes[cohort], "entities": sizes, **layout}
            self.folder.write_marker(self._marker(cohort), marker)
            log.info("saved cohort %s with customers per split: %s", cohort, sizes)

    def _fields(self) -> str:
        spec = self.spec
        fields = [
            f"{ENTITY} string",
            f"{TIME} timestamp_ntz",
            *build_ddl_fields((spec.value, *spec.dated_columns("label")), "double"),
            *build_ddl_fields(spec.code_columns, "int"),
            *build_ddl_fields(spec.categories, "string"),
            *build_ddl_fields(spec.behaviour, "double"),
            f"{LOADED_AT} timestamp_ntz",
        ]
        return ", ".join(fields)

    def _with_label_array(self, df: DataFrame) -> DataFrame:
        label_cols = self.spec.dated_columns("label")
        return df.withColumn("labels", array_of(label_cols, "double")).drop(*label_cols)

    def rows(self, cohorts: Sequence[str], splits: Sequence[str] = SPLITS) -> DataFrame:
        """Read saved rows with ``labels`` as an array, scanning only the requested partitions."""
        if not cohorts:
            self.folder.create("rows")
        saved_cohorts = [cohort for cohort in cohorts if self.sizes(cohort)]
        df = self._read("rows", f"{self._fields()}, {SPLIT} string")
        partition_filter = col(COHORT).isin(saved_cohorts) & col(SPLIT).isin(
            list(splits)
        )
        return self._with_label_array(df.filter(partition_filter))

    def histories(self, cohort: str) -> list[DataFrame]:
        """Return a cohort's rows as DataFrames that are safe to aggregate (see ``HotKeys.thin``).

        All but the hot keys are read from bucketed tables, so aggregating them needs no shuffle.
        """
        marker = self._finished(cohort)
        steps = self.spec.steps
        df = self.rows([cohort])
        folder = list_partition_folders(self.folder.child("rows"), COHORT).get(cohort)
        if "buckets" not in marker or not (
            splits := folder and list_partition_folders(folder, SPLIT)
        ):
            return [HotKeys.find(df).thin(df, steps).withColumn(SALT, lit(0))]

        def read_split(split: str) -> DataFrame:
            schema = StructType.fromDDL(f"{self._fields()}, {SALT} int")
            split_df = BucketedFolder(
                splits[split], schema, BUCKET_KEY, marker["buckets"]
            ).read()
            return split_df.withColumns({COHORT: lit(cohort), SPLIT: lit(split)})

        hot_keys = HotKeys(
            tuple(HotKey(*entry) for entry in marker["salted"]), complete=True
        )
        is_salted = col(ENTITY).isin([key.entity for key in hot_keys.ids])
        parts = [
            self._with_label_array(read_split(split).filter(~is_salted))
            for split in splits
        ]
        if any(key.distinct_at_least <= steps for key in hot_keys.ids):
            parts.append(
                hot_keys.thin(df.filter(is_salted), steps).withColumn(SALT, lit(0))
            )
        return parts

    def require_whole(self, cohort: str) -> None:
        """Raise if a cohort is missing or uncommitted, or if its customer counts have changed."""
        expected = {split: size for split, size in self.sizes(cohort).items() if size}
        actual = dict(
            self.rows([cohort]).groupBy(SPLIT).agg(count_distinct(ENTITY)).collect()
        )
        if actual != expected:
            raise ValueError(
                f"the dataset of {cohort!r} has the customers {actual}, not {expected}"
            )

    def fit(self, cohort: str) -> FeatureFit:
        """Load the category codes and scaling ranges fitted on a cohort's training split."""
        in_cohort = col(COHORT) == cohort
        codes_df = self._read("codes", CODES_SCHEMA)
        ranges_df = self._read("ranges", RANGES_SCHEMA)
        return FeatureFit(
            Vocabulary.from_table(codes_df.filter(in_cohort), self.spec.categories),
            Ranges.from_table(ranges_df.filter(in_cohort)),
        )
