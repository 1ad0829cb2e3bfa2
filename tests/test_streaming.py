"""Streaming tests: late and restated rows, late-arriving files, and replayed micro-batches."""

import math
import random
from contextlib import redirect_stdout
from datetime import timedelta
from io import StringIO
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from panelcast.plans import reports
from panelcast.runtime.folders import Folder
from panelcast.sources.tables import table_schemas
from panelcast.spec import ACTIVE, NEW, SUBSCRIBER
from panelcast.spec import DEFAULT_SPEC as SPEC
from panelcast.streaming import jobs
from panelcast.streaming.days import MIN_GROUPS, DailyRows, resolve_state_group_count
from panelcast.streaming.landing import SnapshotLanding
from panelcast.streaming.source import process_available_batches, read_table_stream
from panelcast.streaming.upserts import UpsertTable
from tests import tiny_panel
from tests.brute_force import StoredModels, get_distinct_histories
from tests.helpers import assert_same_rows, read_rows
from tests.tiny_panel import TINY_SPEC


def restate_row(row, state):
    return (*row[:-2], state, row[-1] + timedelta(days=40))


def expected_forecasts(data_dir):
    models = StoredModels(data_dir)
    for entity, rows in get_distinct_histories(
        read_rows(data_dir, "snapshots")
    ).items():
        rows_by_date = {row["snapshot_time"].date(): row for row in rows}
        steps = list(rows_by_date.values())[-12:]
        for i, amount in enumerate(
            models.money(models.output("cnn_12", *models.inputs(steps)))
        ):
            yield entity, i + 1, max(rows_by_date), len(steps), amount


def test_stream_scoring_uses_latest_twelve_dates(spark, awkward_dir):
    rows = jobs.stream_scoring(spark, awkward_dir).collect()
    assert_same_rows(rows, expected_forecasts(awkward_dir))


@pytest.fixture
def deliver(spark, folder):
    """Return a function that appends rows to the input tables and resumes a job from its checkpoint."""

    def append_and_run(job, **tables):
        data_dir = folder / "in"
        for name, rows in tables.items():
            input_df = tiny_panel.frame(spark, name, rows).coalesce(1)
            input_df.write.parquet(f"{data_dir}/{name}.parquet", mode="append")
        return job(spark, data_dir, folder / "out", batches=1, spec=TINY_SPEC)

    return append_and_run


def test_late_amounts_accumulate_but_nan_label_stays_zero(deliver):
    for a, b in ((111, "nan"), (-11, 5)):
        rows = tiny_panel.outcomes("a", [a]) + tiny_panel.outcomes("b", [b])
        labels_df = deliver(jobs.stream_labels, outcomes=rows)
    assert sorted(row[:4] for row in labels_df.collect()) == [
        ("a", 1, 100, 2),
        ("b", 1, 0, 2),
    ]


def test_batch_writes_only_changed_rows_without_reading_existing_output(
    spark, folder, deliver
):
    def make_outcomes(count):
        return [row for n in range(count) for row in tiny_panel.outcomes(f"c{n}", [n])]

    deliver(jobs.stream_labels, outcomes=make_outcomes(5_000))
    for file in Path(folder / "out/labels").glob("*/*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"PAR1 spoilt")
    deliver(jobs.stream_labels, outcomes=make_outcomes(1_000))
    saved_df = spark.read.parquet(folder / "out/labels/batch_id=1").select(
        "entity_id", "label"
    )
    assert dict(saved_df.collect()) == {f"c{n}": 2 * n for n in range(1_000)}


def test_landing_is_idempotent_and_quarantines_null_keys(spark, folder):
    first, second = tiny_panel.history("a", [NEW, ACTIVE])
    null_key_rows = [(None, *first[1:]), (first[0], None, *first[2:])]
    batches = [
        [first, first, null_key_rows[0]],
        [first, restate_row(first, ACTIVE), second, null_key_rows[1]],
    ]
    landing = SnapshotLanding(folder, TINY_SPEC)
    for batch_id in (0, 0, 1, 1):
        landing(tiny_panel.frame(spark, "snapshots", batches[batch_id]), batch_id)
    assert_same_rows(landing.read().drop("snapshot_date").collect(), batches[1][:3])
    assert_same_rows(landing.set_aside().drop("batch_id").collect(), null_key_rows)


def test_restatements_retract_and_add_transitions(deliver):
    new, subscribed = tiny_panel.history("a", [NEW, SUBSCRIBER])
    retracted = restate_row(subscribed, ACTIVE)
    rules = [("converts", [NEW], [SUBSCRIBER])]
    assert (
        deliver(
            jobs.stream_transitions, snapshots=[subscribed], cohort_rules=rules
        ).count()
        == 0
    )
    arrivals = [new, retracted, subscribed, restate_row(retracted, SUBSCRIBER)]
    counts = [
        deliver(jobs.stream_transitions, snapshots=[row]).count() for row in arrivals
    ]
    assert counts == [1, 0, 0, 1]


def test_hot_key_is_deduplicated_first_and_state_keeps_only_latest_dates(spark, folder):
    values = [1, math.nan, -math.inf, 0.1 + 0.2]
    latest_rows = tiny_panel.history(
        "crowd", [NEW, None, ACTIVE, 'a "b"\n'], values, clicks=None
    )
    load_offsets = [timedelta(microseconds=n) for n in range(5_000)]
    rows = [
        (*row[:-1], row[-1] - offset) for row in latest_rows for offset in load_offsets
    ]
    data_dir = tiny_panel.write_tables(spark, folder / "in", snapshots=rows)
    daily_rows = DailyRows(
        StructType.fromDDL(table_schemas(TINY_SPEC)["snapshots"]), max_dates=3
    )
    emitted = []

    changes_df = daily_rows.changes(
        read_table_stream(data_dir, "snapshots", folder, TINY_SPEC, batches=1)
    )
    process_available_batches(
        changes_df,
        folder,
        lambda df, _: emitted.extend(daily_rows.unpacked(df).collect()),
    )
    columns = tiny_panel.frame(spark, "snapshots", []).columns
    assert_same_rows(
        [[row[name] for name in columns] for row in emitted], latest_rows[1:]
    )
    plan = changes_df._jdf.queryExecution().analyzed().toString()
    assert plan.index("FlatMapGroupsInPandasWithState") < plan.index("MapInArrow")


def test_customers_share_state_key_and_only_changed_customers_are_emitted(
    spark, folder
):
    a, b, c = (tiny_panel.history(name, [NEW, ACTIVE, ACTIVE]) for name in "abc")
    daily_rows = DailyRows(
        StructType.fromDDL(table_schemas(TINY_SPEC)["snapshots"]), max_dates=2, groups=1
    )
    columns = tiny_panel.frame(spark, "snapshots", []).columns

    def collect_changes(rows):
        data_dir = tiny_panel.write_tables(spark, folder / "in", snapshots=rows)
        emitted = []
        changes_df = daily_rows.changes(
            read_table_stream(data_dir, "snapshots", folder, TINY_SPEC, batches=1)
        )
        process_available_batches(
            changes_df,
            folder,
            lambda df, _: emitted.extend(daily_rows.unpacked(df).collect()),
        )
        return [[row[name] for name in columns] for row in emitted]

    assert_same_rows(collect_changes(a + b + c[:1]), a[1:] + b[1:] + c[:1])
    expired = restate_row(a[0], SUBSCRIBER)
    restated = restate_row(b[1], SUBSCRIBER)
    assert_same_rows(collect_changes([a[2], expired, restated]), [restated, b[2]])
    assert spark.read.format("statestore").load(folder / "offsets").count() == 1


def test_transitions_require_no_extra_shuffle(spark, folder, monkeypatch):
    rows = tiny_panel.history("a", [NEW, SUBSCRIBER])
    rules = [("joins", [NEW], [SUBSCRIBER])]
    data_dir = tiny_panel.write_tables(
        spark, folder / "in", snapshots=rows, cohort_rules=rules
    )
    upsert, plans = UpsertTable.upsert, StringIO()

    def explain_and_upsert(table, changes_df, batch_id):
        with redirect_stdout(plans):
            changes_df.explain()
        upsert(table, changes_df, batch_id)

    monkeypatch.setattr(UpsertTable, "upsert", explain_and_upsert)
    (transition,) = jobs.stream_transitions(
        spark, data_dir, batches=1, spec=TINY_SPEC
    ).collect()
    assert (transition.entity_id, transition.from_state, transition.to_state) == (
        "a",
        NEW,
        SUBSCRIBER,
    )
    assert "Physical Plan" in plans.getvalue() and "Exchange" not in plans.getvalue()


def test_state_group_count_is_fixed_by_initial_input_size(folder, monkeypatch):
    monkeypatch.setattr(Folder, "size", lambda _: 0)
    assert resolve_state_group_count(folder, "in") == MIN_GROUPS
    monkeypatch.setattr(Folder, "size", lambda _: 1 << 40)
    assert resolve_state_group_count(folder, "in") == MIN_GROUPS
    assert resolve_state_group_count(folder.child("later"), "in") == 1 << 22
    with pytest.raises(ValueError, match=f"{MIN_GROUPS} groups"):
        resolve_state_group_count(folder, "in", groups=5)


def test_batches_respect_max_batch_bytes(spark, folder, tmp_path):
    for amount in range(4):
        rows = tiny_panel.outcomes("a", [amount])
        data_dir = tiny_panel.write_tables(spark, tmp_path / "in", outcomes=rows)
    max_bytes = 2 * max(file.stat().st_size for file in tmp_path.glob("in/*/*.parquet"))
    stream_df = read_table_stream(
        data_dir, "outcomes", folder, TINY_SPEC, batches=1, max_batch_bytes=max_bytes
    )
    row_counts = []
    process_available_batches(
        stream_df, folder, lambda df, _: row_counts.append(df.count())
    )
    assert row_counts == [2, 2]


def test_rejects_changed_source_file(spark, small_dir, medium_dir, folder):
    for _ in range(2):
        read_table_stream(small_dir, "outcomes", folder, SPEC)
    with pytest.raises(ValueError, match="another file"):
        jobs.stream_labels(spark, medium_dir, folder.path)


def test_error_report_matches_full_recompute_after_every_batch(spark, folder, deliver):
    rng = random.Random(3)
    day = tiny_panel.outcomes("", [0])[0][1]
    forecasts = [(name, "m", day, [rng.random(), rng.random()]) for name in "abcd"]
    forecasts += [
        ("a", "partial", day, [math.nan, 2.0]),
        ("b", "endless", day, [math.inf]),
    ]
    tiny_panel.write_tables(spark, folder / "in", forecasts=forecasts)
    # A huge amount is refunded and an infinite total becomes NaN; all horizon 1 labels end at zero.
    batches = [
        {"a": [0.25], "b": [2.0**50, 3], "unscored": [9]},
        {"b": [-(2.0**50)], "c": [0.3, math.inf]},
        {"a": [-0.25, 4], "c": ["nan", -math.inf]},
    ]
    for amounts in batches:
        rows = [
            row
            for customer in amounts.items()
            for row in tiny_panel.outcomes(*customer)
        ]
        report_df = deliver(jobs.stream_forecast_errors, outcomes=rows)
        expected_df = reports.horizon_totals(spark, folder / "in", spec=TINY_SPEC)
        assert_same_rows(report_df.collect(), expected_df.collect())
