"""Incremental views maintained from a stream using Spark's state store.

Each view defines ``changes``, a stateful streaming query that, in update mode, emits only the rows
changed by a micro-batch. The view is then called with each micro-batch and its id to persist it,
and ``read`` returns the persisted result. The cost of a batch therefore depends on its own size,
not on the amount of data already processed.

Rows may arrive months late and must still be counted, so there is no watermark and keys never
expire. State is bounded per customer, and total state grows with the number of customers. Views
built on ``DailyRows`` store customers in groups, so their cost also depends on the groups that a
batch touches.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, to_date
from pyspark.sql.types import StructType

from panelcast.functions.errors import SUMS, TOTAL_METRICS, rolled_up_sums
from panelcast.functions.literals import quote, nan_to_null
from panelcast.operators import history, reports
from panelcast.operators.cohorts import detect_transitions
from panelcast.operators.features import FeatureFit
from panelcast.operators.forecasts import explode_horizon_pairs
from panelcast.operators.labels import filter_label_rows, settled
from panelcast.operators.models import Forecaster
from panelcast.operators.scoring import forecast
from panelcast.operators.sequences import collect_latest_steps, pad_steps
from panelcast.runtime.buckets import stage_in_buckets
from panelcast.runtime.folders import Folder
from panelcast.runtime.session import shuffle_partitions
from panelcast.runtime.workspace import cached
from panelcast.sources.tables import table_schemas, build_ddl_fields
from panelcast.spec import (
    COHORT,
    DATE,
    ENTITY,
    HORIZON,
    LOADED_AT,
    MODEL,
    ROW_KEY,
    TIME,
    PanelSpec,
    Transition,
)
from panelcast.streaming.days import MIN_GROUPS, DailyRows
from panelcast.streaming.upserts import BATCH_ID_COLUMN, UpsertTable

_KEY_FIELDS = f"{ENTITY} string, {TIME} timestamp_ntz, {LOADED_AT} timestamp_ntz"
_INFINITY = "double('inf')"


class IncrementalView(Protocol):
    """An incrementally maintained view over ``columns`` (all if None) of the ``source`` table."""

    source: str
    columns: Sequence[str] | None = None

    def changes(self, stream: DataFrame) -> DataFrame: ...

    def __call__(self, changes: DataFrame, batch_id: int) -> None: ...

    def read(self) -> DataFrame: ...


class LabelAccumulator(IncrementalView):
    """Maintains each customer's label at each horizon.

    The state holds the raw sum, including NaN, so that a later amount cannot make an invalid label
    valid again.
    """

    source = "outcomes"

    def __init__(self, folder: Folder, spec: PanelSpec):
        self.spec = spec
        value_fields = "label double, row_count bigint, last_loaded_at timestamp_ntz"
        schema = f"{ENTITY} string, {HORIZON} int, {value_fields}"
        self.table = UpsertTable(folder.child("labels"), schema, (ENTITY, HORIZON))

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            filter_label_rows(stream, self.spec)
            .groupBy(ENTITY, HORIZON)
            .agg(
                expr(settled(f"sum({quote(self.spec.value)})")).alias("label"),
                expr("count(*) AS row_count"),
                expr(f"max({LOADED_AT}) AS last_loaded_at"),
            )
        )

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        self.table.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class ErrorMonitor(IncrementalView):
    """Updates the error totals of a fixed set of forecasts after each batch of outcomes.

    The state holds every label. A batch's input rows are emitted alongside the updated labels so
    that the previous labels can be derived. The old errors are then retracted from the totals and
    the new ones added. Totals are grouped by label magnitude, so retracting the last label of a
    magnitude, such as a huge amount booked by mistake, also discards its rounding errors.
    """

    source = "outcomes"
    # Every row also counts at this sentinel horizon, used to detect a customer's first label.
    ANY_HORIZON = 0
    CLASS = (MODEL, HORIZON, "label_class", "prediction_class")

    def __init__(self, folder: Folder, forecasts: DataFrame, spec: PanelSpec):
        self.spec = spec
        self.totals = folder.child("error_sums")
        num_buckets = shuffle_partitions(folder.spark)
        self.forecasts = stage_in_buckets(forecasts, "forecasts", ENTITY, num_buckets)
        metric_fields = ", ".join(build_ddl_fields(tuple(TOTAL_METRICS)[1:], "double"))
        schema = f"{MODEL} string, {HORIZON} int, entity_count bigint, {metric_fields}"
        self.reports = UpsertTable(folder.child("reports"), schema, (MODEL, HORIZON))
        # Split each amount into components that can be retracted. NaN counts as both infinities.
        value = quote(spec.value)
        self.parts = {
            "rows": "1L",
            "finite": f"if(abs({value}) < {_INFINITY}, {value}, 0D)",
            "ups": f"if({value} >= {_INFINITY}, 1L, 0L)",
            "downs": f"if(-{value} >= {_INFINITY}, 1L, 0L)",
        }

    def changes(self, stream: DataFrame) -> DataFrame:
        deltas = filter_label_rows(stream, self.spec).selectExpr(
            ENTITY,
            f"explode(array({self.ANY_HORIZON}, {HORIZON})) AS {HORIZON}",
            *(f"{sql} AS {name}" for name, sql in self.parts.items()),
        )
        totals = deltas.groupBy(ENTITY, HORIZON).agg(
            *(F.sum(n).alias(n) for n in self.parts)
        )
        return totals.selectExpr("*", "1 AS sign").union(deltas.selectExpr("*", "-1"))

    def _revisions(self, changes: DataFrame) -> DataFrame:
        """Return two rows per changed customer: old ``labels`` with ``sign`` -1 and new with 1.

        A label is null where there is nothing to retract or add.
        """

        def label_sql(filter_clause: str) -> str:
            finite, pos_count, neg_count = (
                f"sum(sign * {name}) {filter_clause}" for name in list(self.parts)[1:]
            )
            pos_inf, neg_inf = (
                f"if({count} > 0, {_INFINITY}, 0)" for count in (pos_count, neg_count)
            )
            return settled(f"{finite} + {pos_inf} - {neg_inf}")

        def label_array_sql(version: str, default: str) -> str:
            element = f"coalesce(try_element_at(changed, h).{version}, {default})"
            return f"transform(sequence(1, {self.spec.horizons}), h -> {element})"

        is_new = f"changed[{self.ANY_HORIZON}].is_new"
        old = f"if({is_new}, NULL, {label_array_sql('old', 'NULL')})"
        new = label_array_sql("new", f"if({is_new}, 0D, NULL)")
        versions = (
            f"{label_sql('')} AS old, {label_sql('FILTER (WHERE sign = 1)')} AS new"
        )
        return (
            changes.groupBy(ENTITY, HORIZON)
            .agg(expr(f"struct({versions}, sum(sign * rows) = 0 AS is_new) AS label"))
            .groupBy(ENTITY)
            .agg(
                expr(
                    f"map_from_entries(collect_list(struct({HORIZON}, label))) AS changed"
                )
            )
            .selectExpr(ENTITY, f"stack(2, -1, {old}, 1, {new}) AS (sign, labels)")
        )

    def _totals_after(self, batch_id: int, schema: StructType) -> DataFrame:
        paths = [self.totals / f"{BATCH_ID_COLUMN}={batch_id}"] if batch_id >= 0 else []
        return self.totals.spark.read.schema(schema).parquet(*paths)

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        def signed_sum(name: str):
            """Sum by sign, but keep a non-finite value, which all pairs in its class share."""
            non_finite = f"max({name}) FILTER (WHERE abs({name}) >= {_INFINITY})"
            return expr(f"coalesce({non_finite}, sum(sign * {name})) AS {name}")

        class_exprs = (
            f"if(abs(y_true) = {_INFINITY}, y_true, floor(log(1e4, abs(y_true)))) AS label_class",
            f"if(abs(y_pred) = {_INFINITY}, y_pred, 0D) AS prediction_class",
        )
        with cached(self._revisions(changes)) as revisions:
            # Spark commits state only once the batch is fully read, which a join doesn't guarantee.
            revisions.count()
            pairs = explode_horizon_pairs(
                revisions.join(self.forecasts, ENTITY), [MODEL, "sign"]
            )
            pairs = pairs.filter("y_true IS NOT NULL").selectExpr("*", *class_exprs)
            deltas = reports.sum_errors(pairs, [*self.CLASS, "sign"])
            schema = deltas.drop("sign").schema
            previous = self._totals_after(batch_id - 1, schema).withColumn(
                "sign", lit(1)
            )
            updated = (
                deltas.unionByName(previous)
                .groupBy(*self.CLASS)
                .agg(*map(signed_sum, SUMS))
            )
            updated.filter("entity_count != 0").write.parquet(
                self.totals / f"{BATCH_ID_COLUMN}={batch_id}", "overwrite"
            )
        totals = (
            self._totals_after(batch_id, schema)
            .groupBy(MODEL, HORIZON)
            .agg(*rolled_up_sums())
        )
        self.reports.upsert(reports.as_metrics(totals, TOTAL_METRICS), batch_id)

    def read(self) -> DataFrame:
        return self.reports.read()


class LatestFacts(IncrementalView):
    """Maintains each customer's value and segments from its latest snapshot."""

    source = "snapshots"

    def __init__(self, folder: Folder, spec: PanelSpec):
        self.spec = spec
        self.columns = (*ROW_KEY, spec.value, *spec.categories)
        fields = [
            _KEY_FIELDS,
            f"{quote(spec.value)} double",
            *build_ddl_fields(spec.categories, "string"),
        ]
        self.table = UpsertTable(folder.child("facts"), ", ".join(fields), (ENTITY,))

    def changes(self, stream: DataFrame) -> DataFrame:
        value = nan_to_null(quote(self.spec.value))
        snapshots = stream.filter(history.HAS_KEY).withColumn(self.spec.value, value)
        return history.get_latest_facts(
            snapshots, self.spec, (TIME, LOADED_AT, self.spec.value)
        )

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        self.table.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class TransitionLog(IncrementalView):
    """Tracks the transitions between each customer's daily states.

    A restated row can retract a transition, so a changed customer's whole list is replaced.
    """

    source = "snapshots"

    def __init__(
        self,
        folder: Folder,
        transitions: Sequence[Transition],
        spec: PanelSpec,
        groups: int = MIN_GROUPS,
    ):
        self.spec, self.transitions = spec, transitions
        self.columns = (*ROW_KEY, spec.state)
        state_schema = StructType.fromDDL(f"{_KEY_FIELDS}, {quote(spec.state)} string")
        self.days = DailyRows(state_schema, groups=groups)
        transition_fields = (
            f"{COHORT} string, {DATE} date, from_state string, to_state string"
        )
        schema = f"{ENTITY} string, moves array<struct<{transition_fields}>>"
        self.table = UpsertTable(folder.child("transitions"), schema, (ENTITY,))

    def changes(self, stream: DataFrame) -> DataFrame:
        return self.days.changes(stream)

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        updates = detect_transitions(
            self.days.histories(changes), self.transitions, self.spec
        )
        self.table.upsert(updates, batch_id)

    def read(self) -> DataFrame:
        transitions = self.table.read().selectExpr(ENTITY, "inline(moves)")
        return transitions.select(COHORT, ENTITY, DATE, "from_state", "to_state")


class RollingForecasts(IncrementalView):
    """Forecasts from each customer's latest dates, rescoring the customers changed by a batch."""

    source = "snapshots"

    def __init__(
        self,
        folder: Folder,
        forecaster: Forecaster,
        fit: FeatureFit,
        spec: PanelSpec,
        groups: int = MIN_GROUPS,
    ):
        self.forecaster = forecaster
        self.fit = fit
        self.spec = spec
        snapshot_schema = StructType.fromDDL(table_schemas(spec)["snapshots"])
        self.days = DailyRows(snapshot_schema, spec.steps, groups)
        schema = f"{ENTITY} string, {HORIZON} int, origin_date date, step_count int, y_pred double"
        self.table = UpsertTable(folder.child("forecasts"), schema, (ENTITY, HORIZON))

    def changes(self, stream: DataFrame) -> DataFrame:
        return self.days.changes(stream)

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        spec, fit = self.spec, self.fit
        # Looking up rare codes reads the batch twice; cache it so state is updated only once.
        with cached(changes):
            features = fit.transform(self.days.unpacked(changes), spec, by_entity=True)
            sequences = pad_steps(
                collect_latest_steps(features, spec), fit.vocabulary, spec
            )
            inputs = sequences.withColumn("origin_date", to_date(TIME))
            keep_columns = [ENTITY, "origin_date", "step_count"]
            self.table.upsert(
                forecast(inputs, [self.forecaster], fit.ranges, keep_columns, spec),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.table.read()
