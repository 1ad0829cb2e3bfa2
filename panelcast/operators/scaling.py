"""Min-max scaling with ranges fitted on training rows.

Values outside the range are not clipped. A feature whose range is zero or unknown cannot be
scaled and becomes null, or 0 if ``fill`` is set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.literals import (
    array_sql,
    literal_sql,
    double_sql,
    index_in,
    quote,
)
from panelcast.runtime.bounded import collect_bounded, create_local_dataframe
from panelcast.sources.tables import RANGES_SCHEMA
from panelcast.spec import COHORT, EVERYONE, HORIZON, PanelSpec

MAX_RANGES = 200_000
UNIT_INTERVAL = (0.0, 1.0)

Range = tuple[float | None, float | None]


def nan_to_null_exprs(df: DataFrame, features: Sequence[str]) -> dict[str, str]:
    """Return SQL per feature that converts NaN to null, since Spark sorts NaN above all numbers."""
    float_cols = {
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    }
    return {
        name: f"nanvl({quote(name)}, NULL)" if name in float_cols else quote(name)
        for name in features
    }


def nan_to_null_array_expr(df: DataFrame, features: Sequence[str]) -> str:
    """Return SQL that packs the ``nan_to_null_exprs`` into one array of doubles."""
    return array_sql(
        f"double({expr})" for expr in nan_to_null_exprs(df, features).values()
    )


def compute_ranges(df: DataFrame, array_col: str, features: Sequence[str]) -> DataFrame:
    """Compute the count, min and max per cohort of the ``features`` packed in ``array_col``.

    Most event counts are zero, so zeros are filtered out before aggregating. A sentinel element
    counts each cohort's rows, and a feature's zero count is that total minus its remaining rows.
    """
    feature_stats = "try_element_at(cells, at)"
    zero_count = f"try_element_at(cells, {len(features)}).seen - coalesce({feature_stats}.seen, 0)"
    return (
        df.selectExpr(COHORT, f"posexplode(array_append({array_col}, 1D)) AS (at, x)")
        .filter("NOT x <=> 0")
        .groupBy(COHORT, "at")
        .agg(
            F.expr(
                "struct(count(*) seen, count(x) present, min(x) low, max(x) high) AS cell"
            )
        )
        .groupBy(COHORT)
        .agg(F.expr("map_from_entries(collect_list(struct(at, cell))) AS cells"))
        .selectExpr(
            "*",
            f"posexplode({literal_sql(features, 'array<string>')}) AS (at, feature)",
        )
        .selectExpr(
            COHORT,
            "feature",
            f"coalesce({feature_stats}.present, 0) + {zero_count} AS value_count",
            f"least({feature_stats}.low, if({zero_count} > 0, 0D, NULL)) AS min_value",
            f"greatest({feature_stats}.high, if({zero_count} > 0, 0D, NULL)) AS max_value",
        )
    )


@dataclass(frozen=True)
class Ranges:
    """The minimum and maximum of each feature, for one or more cohorts.

    With multiple cohorts, rows need a ``cohort_name`` and are scaled by their own cohort's ranges.
    The ranges are inlined as literals, so scaling is a projection and never a join.
    """

    by_cohort: dict[str, dict[str, Range]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        array_col: str,
        features: Sequence[str],
        cohorts: Sequence[str],
    ) -> Ranges:
        """Fit per-cohort ranges for the ``features`` packed in ``array_col``."""
        by_cohort = {
            cohort: dict.fromkeys(features, (None, None)) for cohort in cohorts
        }
        for cohort, feature, _, low, high in compute_ranges(
            df, array_col, features
        ).collect():
            by_cohort[cohort][feature] = low, high
        return cls(by_cohort)

    @classmethod
    def from_table(cls, table: DataFrame) -> Ranges:
        """Load one set of ranges from rows of feature, minimum and maximum."""
        rows = collect_bounded(table, MAX_RANGES, "scaling ranges")
        return cls(
            {EVERYONE: {row.feature: (row.min_value, row.max_value) for row in rows}}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (cohort, feature, *bounds)
            for cohort, ranges in self.by_cohort.items()
            for feature, bounds in ranges.items()
        ]
        return create_local_dataframe(spark, rows, f"{COHORT} string, {RANGES_SCHEMA}")

    def __or__(self, other: Ranges) -> Ranges:
        return Ranges(
            {
                cohort: ranges | other.by_cohort[cohort]
                for cohort, ranges in self.by_cohort.items()
            }
        )

    def of(self, feature: str, cohort: str = EVERYONE) -> Range:
        return self.by_cohort[cohort].get(feature, (None, None))

    def _low_and_span(self, feature: str) -> tuple[str, str]:
        def build_cohort_lookup(values):
            literals = [double_sql(value) for value in values] or [double_sql(None)]
            return (
                literals[0]
                if len(set(literals)) == 1
                else f"get({array_sql(literals)}, _cohort_no)"
            )

        bounds = [self.of(feature, cohort) for cohort in self.by_cohort]
        spans = [None if low is None else high - low for low, high in bounds]
        return build_cohort_lookup(low for low, _ in bounds), build_cohort_lookup(spans)

    def _scaled(
        self, feature: str, value_expr: str, fill: bool, target=UNIT_INTERVAL
    ) -> str:
        low, span = self._low_and_span(feature)
        scaled_expr = f"try_divide({value_expr} - {low}, {span})"
        if target != UNIT_INTERVAL:
            scaled_expr += (
                f" * {double_sql(target[1] - target[0])} + {double_sql(target[0])}"
            )
        return f"coalesce(nanvl({scaled_expr}, 0D), 0D)" if fill else scaled_expr

    def _with_columns(
        self, df: DataFrame, column_exprs: Mapping[str, str]
    ) -> DataFrame:
        projection = {name: quote(name) for name in df.columns}
        projection |= {
            name: f"{sql} AS {quote(name)}" for name, sql in column_exprs.items()
        }
        if len(self.by_cohort) > 1:
            df = df.withColumn("_cohort_no", index_in(self.by_cohort, COHORT))
        return df.selectExpr(*projection.values())

    def scale(
        self,
        df: DataFrame,
        features: Sequence[str],
        fill: bool = False,
        target: tuple[float, float] = UNIT_INTERVAL,
        output_cols: Sequence[str] | None = None,
    ) -> DataFrame:
        """Map the fitted range of ``features`` to ``target``, in place or into ``output_cols``."""
        scaled_exprs = (
            self._scaled(name, quote(name), fill, target) for name in features
        )
        return self._with_columns(
            df, dict(zip(output_cols or features, scaled_exprs, strict=True))
        )

    def scale_labels(self, df: DataFrame, spec: PanelSpec) -> DataFrame:
        """Add ``scaled_labels`` by scaling each element of ``labels`` with its horizon's range."""
        features = enumerate(spec.label_features)
        scaled_exprs = (
            self._scaled(name, f"labels[{index}]", fill=True)
            for index, name in features
        )
        return self._with_columns(df, {"scaled_labels": array_sql(scaled_exprs)})

    def _in_money(self, scaled_expr: str, horizon_expr: str, spec: PanelSpec) -> str:
        lows, spans = zip(*map(self._low_and_span, spec.label_features))
        low, span = (
            f"element_at({array_sql(exprs)}, {horizon_expr})" for exprs in (lows, spans)
        )
        return f"{scaled_expr} * {span} + {low}"

    def restore(
        self, df: DataFrame, scaled_expr: str, output_col: str, spec: PanelSpec
    ) -> DataFrame:
        """Add ``output_col``: ``scaled_expr`` unscaled to monetary units by its horizon's range."""
        return self._with_columns(
            df, {output_col: self._in_money(scaled_expr, HORIZON, spec)}
        )

    def restore_all(
        self, df: DataFrame, scaled_expr: str, output_col: str, spec: PanelSpec
    ) -> DataFrame:
        """Like ``restore``, for an array with one value per horizon."""
        unscaled_expr = f"transform({scaled_expr}, (x, at) -> {self._in_money('x', 'at + 1', spec)})"
        return self._with_columns(df, {output_col: unscaled_expr})
