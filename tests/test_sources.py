"""Tests for persisted data: exact round trips and recovery from interrupted writes."""

from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from panelcast.functions.literals import quote
from panelcast.plans import datasets, panel, reports
from panelcast.plans.inputs import Inputs
from panelcast.runtime import workspace
from panelcast.runtime.bounded import collect_bounded, create_local_dataframe
from panelcast.runtime.folders import Folder
from panelcast.sources.dataset_store import DatasetStore
from panelcast.sources.facts_csv import read_facts, write_facts
from panelcast.sources.sequence_store import SequenceStore
from panelcast.spec import ACTIVE, EVERYONE, NEW, SUBSCRIBER
from panelcast.streaming import jobs
from tests import tiny_panel
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.helpers import assert_same_rows
from tests.tiny_panel import TINY_SPEC


def list_data_files(folder, pattern):
    return set(Path(folder.path).glob(f"{pattern}/**/*.parquet"))


def write_two_cohorts(spark, folder):
    states_by_id = {
        f"c{n}": [NEW, SUBSCRIBER if n % 2 else ACTIVE, ACTIVE, ACTIVE]
        for n in range(20)
    }
    return tiny_panel.write_tables(
        spark,
        folder,
        snapshots=[
            row
            for customer in states_by_id.items()
            for row in tiny_panel.history(*customer)
        ],
        outcomes=[
            row
            for entity in states_by_id
            for row in tiny_panel.outcomes(entity, [1, 2])
        ],
        cohort_rules=[
            ("paid", [NEW], [SUBSCRIBER]),
            ("free", [NEW], [ACTIVE]),
            ("bad", [NEW], []),
        ],
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(' \t\r\n"\\,a'), min_size=30))
@example(EDGE_CASE_STRINGS)
def test_facts_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    rows = [
        (text, datetime(2020, 2, 6, 23, 59, 59, 1), text[::-1], text) for text in texts
    ]
    key_schema = "entity_id string, snapshot_time timestamp_ntz"
    schema = f"{key_schema}, `home.land` string, `life-stage` string"
    path = str(tmp_path_factory.mktemp("facts"))
    write_facts(create_local_dataframe(spark, rows, schema), path, TINY_SPEC)
    assert_same_rows(read_facts(spark, path, TINY_SPEC).collect(), rows)


@pytest.mark.parametrize("dates", [0, 2])
def test_missing_date_partitions_are_logged(spark, tmp_path, caplog, dates):
    rows = tiny_panel.history("a", [ACTIVE] * dates)
    data_dir = tiny_panel.write_tables(spark, tmp_path, snapshots=rows)
    assert panel.scan_snapshots(spark, data_dir, spec=TINY_SPEC).count() == dates
    assert "2024-01-15, 2024-01-22" in caplog.text


def test_jobs_read_only_required_date_partitions(spark, tmp_path, folder):
    rows = tiny_panel.history("a", [NEW, ACTIVE])
    future_row = (rows[0][0], datetime(2030, 1, 1), *rows[0][2:])
    data_dir = tiny_panel.write_tables(
        spark, tmp_path / "in", snapshots=[*rows, future_row]
    )
    panel.scan_snapshots(spark, data_dir, folder.path, TINY_SPEC)
    summary = panel.history_endpoints(spark, folder.path, TINY_SPEC)
    assert len(summary.inputFiles()) == summary.first().step_count == 2
    assert (
        jobs.stream_latest_facts(spark, folder.path, spec=TINY_SPEC)
        .first()
        .snapshot_time
        == future_row[1]
    )


def test_ordered_export_is_sorted_across_files(spark, small_dir, folder):
    count = panel.order_panel(spark, small_dir, folder.path).count()
    files = sorted(list_data_files(folder, "ordered"))
    row_numbers = [
        n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1 and row_numbers == list(range(1, count + 1))


def test_merge_preserves_other_partitions_and_recovers_from_interruption(
    spark, folder, monkeypatch
):
    def merge(rows):
        table = panel.merge_delivery(tiny_panel.frame(spark, "snapshots", rows), folder)
        return table.read().drop("snapshot_date")

    first, second = tiny_panel.history("a", [NEW, ACTIVE])
    updated = (*second[:-2], None, second[-1] + timedelta(days=1))
    merge([first, second])
    original_files = list_data_files(folder, "*/snapshot_date=2024-01-01")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "write_marker", None)
        merge([updated])
    assert_same_rows(merge([]).collect(), [first, second])
    for batch in ([updated], [updated], [second]):
        assert_same_rows(merge(batch).collect(), [first, updated])
    table = panel.merge_delivery(tiny_panel.frame(spark, "snapshots", []), folder)
    assert [Path(path).name for path in table.superseded()] == [
        "snapshot_date=2024-01-08"
    ] * 3
    assert (
        original_files
        and list_data_files(folder, "*/snapshot_date=2024-01-01") == original_files
    )


def test_rerun_rebuilds_only_incomplete_cohorts(spark, tmp_path, folder, caplog):
    data_dir = write_two_cohorts(spark, tmp_path / "in")
    rows = datasets.prepare_all_cohorts(
        spark, data_dir, folder.path, spec=TINY_SPEC
    ).collect()
    assert "'bad' has an empty list" in caplog.text
    assert folder.names("rows") == ["cohort_name=free", "cohort_name=paid"]
    free_files, paid_files = (
        list_data_files(folder, f"rows/{name}") for name in folder.names("rows")
    )

    folder.write_marker("finished/paid.json", {})
    rerun_df = datasets.prepare_all_cohorts(
        spark, data_dir, folder.path, spec=TINY_SPEC
    )
    assert_same_rows(rerun_df.collect(), rows)
    assert list_data_files(folder, "rows/cohort_name=free") == free_files
    assert not list_data_files(folder, "rows/cohort_name=paid") & paid_files


def test_overwrite_with_smaller_dataset_removes_stale_data(spark, tmp_path, folder):
    data_dir = write_two_cohorts(spark, tmp_path / "in")
    assert (
        datasets.prepare_dataset(spark, data_dir, folder.path, spec=TINY_SPEC).count()
        == 40
    )
    df = datasets.prepare_dataset(
        spark, data_dir, folder.path, max_entities=1, spec=TINY_SPEC
    )
    assert df.select("split", "scaled_features").collect() == [("test", [None] * 3)] * 4
    sizes = DatasetStore(folder, TINY_SPEC).sizes("new_to_subscriber")
    assert sizes == {"train": 0, "val": 0, "test": 1}
    assert [
        spark.read.parquet(folder / name).count() for name in ("rows", "codes")
    ] == [4, 0]


def test_saved_dataset_is_reused_until_source_changes(spark, tmp_path, folder):
    def load():
        row_count = datasets.load_prepared(
            spark, data_dir, folder.path, TINY_SPEC
        ).count()
        return row_count, list_data_files(folder, "rows")

    data_dir = write_two_cohorts(spark, tmp_path / "in")
    row_count, files = load()
    assert files and load() == (row_count, files)
    snapshots = tiny_panel.history("late", [NEW])
    outcomes = tiny_panel.outcomes("late", [1])
    tiny_panel.write_tables(spark, data_dir, snapshots=snapshots, outcomes=outcomes)
    assert load()[0] == row_count + 1


@pytest.mark.parametrize("copies", [1, 300])
def test_builds_sequences_from_saved_dataset_without_shuffle(
    spark, tmp_path, folder, copies
):
    first = tiny_panel.history("crowd", [NEW])[0]
    hot_key_rows = [
        (*first[:-1], first[-1] + timedelta(seconds=n)) for n in range(4_000)
    ]
    data_dir = tiny_panel.write_tables(
        spark,
        write_two_cohorts(spark, tmp_path / "in"),
        snapshots=hot_key_rows + tiny_panel.history("echo", [NEW, ACTIVE]) * copies,
        outcomes=tiny_panel.outcomes("crowd", [1]) + tiny_panel.outcomes("echo", [2]),
    )
    inputs = Inputs(spark, data_dir, TINY_SPEC)
    store = datasets.save_datasets(inputs, folder.child("it's here"))
    actual = datasets.load_saved_sequences(store, EVERYONE)
    expected = datasets._build_all_sequences(inputs).select(*map(quote, actual.columns))
    assert_same_rows(actual.collect(), expected.collect())
    files = list_data_files(store.folder, "rows")
    assert len(files) <= 3 * spark.sparkContext.defaultParallelism
    assert max(pq.read_metadata(file).num_rows for file in files) < 3_000
    # Only hot keys whose rows may deduplicate to a short history need a shuffle.
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert ("Exchange" in plan) == (copies > 1) and "Bucketed: true" in plan


def test_sequence_store_rejects_short_sequences_and_mismatched_facts(
    spark, tmp_path, folder
):
    expected = datasets.build_sequences(
        spark, write_two_cohorts(spark, tmp_path / "in"), folder.path, TINY_SPEC
    )
    store = SequenceStore(folder, TINY_SPEC)
    columns = [f"`{name}`" for name in expected.columns]
    assert_same_rows(store.load().select(columns).collect(), expected.collect())
    assert store.load(["val"]).count() == 2

    write_facts(
        store.read().filter("entity_id != 'c3'"),
        folder / "facts",
        TINY_SPEC,
        by=("split",),
    )
    with pytest.raises(ValueError, match="c3"):
        store.load()
    truncated_df = store.read().selectExpr(
        "* EXCEPT (cat_seq)", "slice(cat_seq, 1, 3) AS cat_seq"
    )
    with pytest.raises(Exception, match="does not have 4 steps"):
        SequenceStore(folder.child("other"), TINY_SPEC).save(truncated_df)


def test_evaluation_report_writes_output_tables(spark, small_dir, folder):
    metrics = reports.evaluation_report(spark, small_dir, folder.path, source="cc")
    expected_tables = {
        "metrics": metrics,
        "horizon_totals": reports.horizon_totals(spark, small_dir),
        "predictions_and_labels": reports.prediction_label_table(spark, small_dir),
    }
    for name, expected in expected_tables.items():
        saved = spark.read.parquet(folder / name).select(expected.columns)
        assert_same_rows(saved.collect(), expected.collect())
    with pytest.raises(ValueError, match="source"):
        reports.evaluation_report(spark, small_dir, source="web")


def test_evaluation_report_groups_sources_by_state(spark, small_dir):
    report = reports.evaluation_report(spark, small_dir, source="cc", by_state=True)
    expected = reports.funnel_report(spark, small_dir).filter(
        "report_level != 'state_dc'"
    )
    assert_same_rows(report.collect(), expected.collect())


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 3"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    file, *_ = workspace.stage(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
