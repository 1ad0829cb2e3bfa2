"""Tests for the invariants and error bounds of randomised and approximate jobs."""

import numpy as np

from panelcast.plans import cohorts, cohorts_sql, inputs_sql, panel, reports
from tests.helpers import assert_same_rows, run_sql


def test_minibatches_are_full_and_reshuffled_each_epoch(spark, medium_dir):
    batches_df = cohorts.assign_minibatches(spark, medium_dir).toPandas()
    splits_df = run_sql(cohorts_sql.ENTITY_SPLITS, medium_dir).to_pandas()
    groups = batches_df.groupby(["split", "epoch_no"])
    assert set(groups.groups) == {
        (split, n + 1) for split in ("train", "val") for n in range(50)
    }
    for (split, _), epoch_df in groups:
        assert sorted(epoch_df.entity_id) == sorted(
            splits_df.entity_id[splits_df.split == split]
        )
        assert sorted(epoch_df.batch_no) == [i // 64 + 1 for i in range(len(epoch_df))]
        assert (
            epoch_df.batch_size
            == epoch_df.groupby("batch_no").batch_no.transform("size")
        ).all()
    train_df = batches_df[batches_df.split == "train"].pivot(
        index="entity_id", columns="epoch_no"
    )["batch_no"]
    correlations = np.corrcoef([np.arange(len(train_df)), *train_df.to_numpy().T])
    assert abs(correlations - np.eye(51)).max() < 5 / len(train_df) ** 0.5


def test_minibatch_assignment_is_deterministic(spark, awkward_dir):
    first_df, second_df = (
        cohorts.assign_minibatches(spark, awkward_dir, 8, 3) for _ in range(2)
    )
    assert_same_rows(first_df.collect(), second_df.collect())


def test_approx_deciles_are_within_tolerance_with_exact_metrics(spark, any_dir):
    pairs_df = run_sql(
        f"WITH {inputs_sql.PAIRS} SELECT * FROM pairs", any_dir
    ).to_pandas()
    report_df = (
        reports.decile_stats_approx(spark, any_dir).toPandas().sort_values("bucket_no")
    )
    report_groups = report_df.groupby(["model_name", "horizon"])
    for key, group in pairs_df.groupby(["model_name", "horizon"]):
        buckets = report_groups.get_group(key)
        sorted_preds = np.sort(group.y_pred)
        count = len(group)
        edges = [buckets.lower_edge.iloc[0], *buckets.upper_edge]
        assert list(buckets.bucket_no) == list(range(len(buckets)))
        assert list(buckets.lower_edge) == edges[:-1]
        assert (edges[0], edges[-1]) == (sorted_preds[0], sorted_preds[-1])
        for k in range(1, 10):
            within_tolerance = (
                abs(np.arange(1, count + 1) - k * count / 10) <= 0.001 * count + 1
            )
            assert set(sorted_preds[within_tolerance]) & set(edges)
        by_bucket = group.groupby(np.searchsorted(edges[1:], group.y_pred))
        assert list(buckets.entity_count) == list(by_bucket.size())
        np.testing.assert_allclose(buckets.label_sum, by_bucket.y_true.sum(), atol=1e-9)
        np.testing.assert_allclose(buckets.pred_sum, by_bucket.y_pred.sum(), atol=1e-9)


def test_approx_distinct_counts_are_within_five_percent(spark, data_root, awkward_dir):
    sql = f"""WITH {inputs_sql.HISTORY}
    SELECT snapshot_time::DATE AS day, coalesce(business_funnel, 'UNKNOWN') AS state,
        count(*) AS row_count, list(DISTINCT entity_id) AS entities
    FROM history GROUP BY 1, 2 ORDER BY 1"""
    for data_dir in (str(data_root / "sf0.1"), awkward_dir):
        estimated = panel.distinct_entities_approx(spark, data_dir).collect()
        rows_by_key = {row[:2]: row[2:] for row in estimated}
        seen_by_state = {}
        for day, state, count, entities in map(
            dict.values, run_sql(sql, data_dir).to_pylist()
        ):
            seen_by_state.setdefault(state, set()).update(entities)
            row_count, *estimates = rows_by_key.pop((day, state))
            assert row_count == count
            for estimate, exact_count in zip(
                estimates, (len(entities), len(seen_by_state[state]))
            ):
                assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
        assert not rows_by_key
