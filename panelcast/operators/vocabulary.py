"""Integer encoding of categorical features, ordered by frequency in the training data.

A feature with K distinct values has codes 0 to K-1. K is the null code, used for missing and unseen
values. Free text can make K as large as the data, so the vocabulary is stored in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from panelcast.functions.literals import (
    array_sql,
    typed_literal,
    literal_sql,
    index_in,
    quote,
)
from panelcast.operators.ranking import with_running_totals
from panelcast.operators.skew import SALTS_PER_PARTITION, distribution_hash
from panelcast.runtime.session import shuffle_partitions
from panelcast.spec import COHORT, ENTITY, EVERYONE, ROW_KEY, STATES, code_column

# A feature's lowest codes are looked up in a map literal. They belong to the most frequent values,
# which would otherwise be hot keys in a join. The other two limits cap the literal's size.
INLINE_CODES = 256
INLINE_CODES_OF_ALL_COHORTS = 2_048
INLINE_VALUE_BYTES = 4_096


def rank_categories(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Assign codes per cohort and feature by descending row count, breaking ties by code point."""
    counts = (
        df.unpivot(COHORT, [quote(name) for name in categories], "feature", "category")
        .filter("category IS NOT NULL")
        .groupBy(COHORT, "feature", "category")
        .agg(expr("count(*) AS row_count"))
    )
    order_by = [desc("row_count"), "category"]
    return with_running_totals(
        counts, [COHORT, "feature"], order_by, lit(1)
    ).selectExpr(
        COHORT,
        "feature",
        "category",
        "int(weight_before) AS code",
        "row_count",
        "int(group_weight) AS null_code",
    )


@dataclass(frozen=True)
class Vocabulary:
    """A code lookup table for one or more cohorts, with a bounded subset inlined as literals.

    ``sizes`` and ``inline`` are keyed by cohort and feature. With multiple cohorts, input rows need
    a ``cohort_name`` column and are encoded with their own cohort's vocabulary.
    """

    table: DataFrame
    cohorts: tuple[str, ...]
    categories: tuple[str, ...]
    sizes: dict[tuple[str, str], int]
    inline: dict[tuple[str, str], dict[str, int]]

    @classmethod
    def fit(
        cls, df: DataFrame, categories: Sequence[str], cohorts: Sequence[str]
    ) -> Vocabulary:
        return cls.from_table(rank_categories(df, categories), categories, cohorts)

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        categories: Sequence[str],
        cohorts: Sequence[str] | None = None,
        inline_limit: int = INLINE_CODES,
    ) -> Vocabulary:
        """Build a vocabulary from a table with feature, category and code columns.

        If ``cohorts`` is given, the table must also have a cohort column.
        """
        if cohorts is None:
            table = table.withColumn(COHORT, lit(EVERYONE))
            cohorts = [EVERYONE]
        table = table.select(COHORT, "feature", "category", "code")
        inline_limit = min(
            inline_limit, INLINE_CODES_OF_ALL_COHORTS // max(len(cohorts), 1)
        )
        is_short = f"octet_length(category) <= {INLINE_VALUE_BYTES}"
        is_inline = f"(code < {inline_limit} AND {is_short}) OR category IN {STATES}"
        summaries = (
            table.filter(col("feature").isin(*categories))
            .groupBy(COHORT, "feature")
            .agg(
                expr("count(*)"),
                expr(
                    f"collect_list(struct(code, category)) FILTER (WHERE {is_inline})"
                ),
            )
            .collect()
        )
        sizes = {(cohort, feature): size for cohort, feature, size, _ in summaries}
        inline_maps = {
            (cohort, feature): {category: code for code, category in sorted(entries)}
            for cohort, feature, _, entries in summaries
        }
        return cls(table, tuple(cohorts), tuple(categories), sizes, inline_maps)

    def null_code(self, feature: str, cohort: str = EVERYONE) -> int:
        return self.sizes.get((cohort, feature), 0)

    @property
    def is_inline(self) -> bool:
        """Whether all codes are inlined, so ``encode`` avoids the join and its shuffle."""
        return all(len(self.inline[key]) == size for key, size in self.sizes.items())

    def _inline(self, feature: str, cohort: str) -> dict[str, int]:
        return self.inline.get((cohort, feature), {})

    def _cohort_no(self) -> Column:
        return index_in(self.cohorts, COHORT) if len(self.cohorts) > 1 else lit(0)

    def null_codes(self) -> Column:
        """Return the null codes of all categorical features as an array column."""
        codes = [
            [self.null_code(name, c) for name in self.categories] for c in self.cohorts
        ]
        return get(typed_literal(codes, "array<array<int>>"), self._cohort_no())

    def state_code(self, feature: str, state: str) -> Column:
        """Return the code of a lifecycle state, or the null code if it was unseen in training."""
        codes = [
            self._inline(feature, cohort).get(state, self.null_code(feature, cohort))
            for cohort in self.cohorts
        ]
        return get(typed_literal(codes, "array<int>"), self._cohort_no())

    def encode(
        self,
        df: DataFrame,
        by_entity: bool = False,
        outputs: Sequence[str] | None = None,
        partitions: int | None = None,
    ) -> DataFrame:
        """Encode each categorical column by exact match, into ``cat_<category>`` or ``outputs``.

        Values that are not inlined are resolved in a single join for all columns. ``by_entity``
        partitions the result by customer and reuses that shuffle for the join; it requires that no
        customer has a very large row count. Spark chooses the partition count unless ``partitions``
        is given.
        """
        df = df.withColumn("_cohort_no", self._cohort_no())
        outputs = outputs or list(map(code_column, self.categories))
        codes = {}
        rare_keys = []
        for i, name in enumerate(self.categories):
            inline_maps = [self._inline(name, cohort) for cohort in self.cohorts]
            sizes = [self.null_code(name, cohort) for cohort in self.cohorts]
            cohort_map = f"get({literal_sql(inline_maps, 'array<map<string, int>>')}, _cohort_no)"
            lookups = [f"try_element_at({cohort_map}, {quote(name)})"]
            if sizes != [len(mapping) for mapping in inline_maps]:
                lookup_key = f"concat(_cohort_no, ' {i} ', {quote(name)})"
                rare_keys.append(f"if({lookups[0]} IS NULL, {lookup_key}, NULL)")
                lookups.append(f"try_element_at(_rare_codes, {lookup_key})")
            lookups.append(f"get({literal_sql(sizes, 'array<int>')}, _cohort_no)")
            codes[outputs[i]] = expr(f"coalesce({', '.join(lookups)})")
        if rare_keys:
            df = self._with_rare_codes(df, rare_keys, by_entity, partitions)
        elif by_entity:
            df = _repartition_by_customer(df, partitions)
        return df.withColumns(codes).drop("_cohort_no", "_rare_codes", "_key")

    def _with_rare_codes(
        self,
        df: DataFrame,
        rare_keys: list[str],
        by_entity: bool,
        partitions: int | None,
    ) -> DataFrame:
        """Add ``_rare_codes``, a map of codes for the row's ``rare_keys`` found in the table.

        The lookup runs on a narrow projection. Unless the wide rows are joined by customer, the
        join key is salted, so neither null nor any other value can become a hot key.
        """
        join_key = ENTITY if by_entity else "_key"
        requests_df = wide_df = df
        if by_entity:
            wide_df = _repartition_by_customer(df, partitions)
        else:
            id_cols = [name for name in ROW_KEY if name in df.columns] or df.columns
            num_salts = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
            salt = pmod(F.hash(*map(quote, id_cols)), lit(num_salts))
            salted_key = xxhash64(salt, *map(expr, rare_keys))
            needs_lookup = coalesce(*map(expr, rare_keys)).isNotNull()
            requests_df = df.withColumn(join_key, salted_key)
            wide_df = df.withColumn(
                join_key,
                when(needs_lookup, salted_key).otherwise(distribution_hash(salt)),
            )
        cohort_no = self._cohort_no()
        feature_no = index_in(self.categories, "feature")
        lookup_key = concat_ws(
            " ", cohort_no.cast("string"), feature_no.cast("string"), "category"
        )
        lookup_df = self.table.select(lookup_key.alias("entry"), "code")
        matched_df = (
            requests_df.selectExpr(
                join_key, f"explode({array_sql(rare_keys)}) AS entry"
            )
            .filter("entry IS NOT NULL")
            .distinct()
            .join(lookup_df, "entry")
        )
        if by_entity and partitions:
            # Otherwise the join would repartition the wide rows to this side's partition count.
            matched_df = _repartition_by_customer(matched_df, partitions)
        code_map = expr(
            "map_from_entries(collect_list(struct(entry, code))) AS _rare_codes"
        )
        return wide_df.join(
            matched_df.groupBy(join_key).agg(code_map), join_key, "left"
        )


def _repartition_by_customer(df: DataFrame, partitions: int | None) -> DataFrame:
    return df.repartition(partitions, ENTITY) if partitions else df.repartition(ENTITY)
