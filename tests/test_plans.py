"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from panelcast.operators import datasets
from panelcast.operators.datasets import choose_bucket_count
from panelcast.operators.features import FeatureFit
from panelcast.operators.scaling import Ranges
from panelcast.operators.sequences import build_scoring_inputs
from panelcast.operators.skew import HotKeys, deduplicate_snapshots
from panelcast.operators.vocabulary import Vocabulary
from panelcast.plans import cohorts, features, panel, reports
from panelcast.plans.datasets import aligned_sequences, build_sequences
from panelcast.sources.tables import read_table
from panelcast.spec import DEFAULT_SPEC, EVERYONE
from tests.helpers import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE), plan

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (panel.label_matrix, 1),
        (panel.history_endpoints, 2),
        (panel.audit_snapshots, 3),
        (cohorts.transition_cohorts, 2),
        (cohorts.transition_counts, 3),
        (reports.horizon_totals, 4),
        (reports.funnel_report, 7),
    ],
)
def test_summaries_run_in_jvm_and_prune_event_count_columns(
    spark, small_dir, plan_of, job, shuffles
):
    operators, plan = plan_of(job(spark, small_dir))
    assert operators.count("Exchange") <= shuffles
    assert not re.search(
        "desktop_01|Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_applying_stored_fit_only_scans_and_projects(spark, small_dir, plan_of):
    operators, _ = plan_of(features.apply_stored_fit(spark, small_dir))
    assert set(operators) == {"Scan", "Project"}


def test_duplicates_are_dropped_before_shuffle(spark, small_dir, plan_of):
    operators, _ = plan_of(
        deduplicate_snapshots(read_table(spark, small_dir, "snapshots"))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_shuffle_join_yields_one_bucket_per_partition(
    shuffling_spark, small_dir, plan_of
):
    df = read_table(shuffling_spark, small_dir, "snapshots")
    num_buckets = choose_bucket_count(shuffling_spark, customers=450_000)
    joined = HotKeys((), complete=True).join(
        df, df.select("entity_id").distinct(), num_buckets
    )
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", plan_of(joined)[1], re.MULTILINE
    )
    assert sum("desktop_01" in columns for columns in shuffle_inputs) == 1
    bucket_expr = f"pmod(hash(entity_id, _salt), {num_buckets})"
    partition_buckets = set(
        joined.selectExpr("spark_partition_id()", bucket_expr).collect()
    )
    assert len(partition_buckets) == len(dict(partition_buckets)) > 1


def test_large_vocabularies_do_not_reshuffle_wide_rows(
    shuffling_spark, small_dir, plan_of
):
    table = shuffling_spark.range(600).selectExpr(
        "explode(array('cc_purpose', 'dc_purpose')) AS feature",
        "string(id) AS category",
        "int(id) AS code",
    )
    fit = FeatureFit(
        Vocabulary.from_table(table, DEFAULT_SPEC.categories), Ranges({EVERYONE: {}})
    )
    fit.ranges.by_cohort[EVERYONE]["desktop_01"] = 0.0, 1.0
    df = read_table(shuffling_spark, small_dir, "snapshots")
    _, plan = plan_of(
        build_scoring_inputs(df, HotKeys((), complete=True), fit, DEFAULT_SPEC)
    )
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    assert (
        len(shuffle_inputs) > 1
        and sum("desktop_01" in columns for columns in shuffle_inputs) == 1
    )


def find_operator_inputs(operator, plan):
    return re.findall(rf"^\(\d+\) {operator}\b.*\nInput.*", plan, re.MULTILINE)


def test_column_ranges_do_not_sort_numerics_at_scale(
    shuffling_spark, awkward_dir, plan_of, monkeypatch
):
    expected = features.column_ranges(shuffling_spark, awkward_dir).collect()
    monkeypatch.setattr(datasets, "CUSTOMERS_PER_BUCKET", 20)
    ranges = features.column_ranges(shuffling_spark, awkward_dir)
    assert not any(
        "numerics" in columns
        for columns in find_operator_inputs("Sort", plan_of(ranges)[1])
    )
    assert_same_rows(ranges.collect(), expected)


def test_sequences_use_more_partitions_and_are_not_sorted_at_scale(
    shuffling_spark, awkward_dir, plan_of, monkeypatch
):
    jobs = aligned_sequences, build_sequences
    expected = [job(shuffling_spark, awkward_dir).collect() for job in jobs]
    monkeypatch.setattr(datasets, "CUSTOMERS_PER_BUCKET", 3)
    actual = [job(shuffling_spark, awkward_dir) for job in jobs]
    _, plan = plan_of(actual[0])
    assert not any(
        re.search("steps|num_seq", columns)
        for columns in find_operator_inputs("(?:Sort|Exchange)", plan)
    )
    assert (
        max(map(int, re.findall(r"hashpartitioning\(entity_id#\d+, (\d+)\)", plan)))
        > 32
    )
    for df, rows in zip(actual, expected):
        assert_same_rows(df.collect(), rows)
