"""Tests for scoring with the stored models, checked against a per-customer reference implementation."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from panelcast.plans import features
from panelcast.spec import DEFAULT_SPEC as SPEC
from tests.brute_force import StoredModels, get_distinct_histories, build_scoring_inputs
from tests.helpers import assert_same_rows, read_rows


def expected_forecasts(data_dir, model, calendar=SPEC.history):
    models = StoredModels(data_dir)
    for entity, inputs in build_scoring_inputs(data_dir, models, calendar).items():
        output = models.output(model, *inputs)
        for i, pair in enumerate(zip(output.tolist(), models.money(output).tolist())):
            yield entity, i + 1, *pair


def expected_backtest(data_dir, origin):
    """Yield expected backtest metrics for one model and origin, scoring one customer at a time."""
    models = StoredModels(data_dir)
    labels = defaultdict(lambda: np.zeros(12))
    past, future = (
        [origin + timedelta(30 * sign * n) for n in range(12)] for sign in (-1, 1)
    )
    for row in read_rows(data_dir, "outcomes"):
        day = row["snapshot_time"] and row["snapshot_time"].date()
        if row["entity_id"] is not None and day in future:
            labels[row["entity_id"]][future.index(day)] += row["cltv_30d"] or 0
    pairs = []
    for entity, rows in get_distinct_histories(
        read_rows(data_dir, "snapshots"), past
    ).items():
        daily_rows = list({row["snapshot_time"].date(): row for row in rows}.values())
        if entity in labels:
            output = models.output(
                "cnn_6", *models.inputs(rows if len(rows) <= 12 else daily_rows)
            )
            pairs.append((np.nan_to_num(labels[entity]), models.money(output)))
    for i, (y, y_pred) in enumerate(np.transpose(pairs, (2, 1, 0))):
        relative_error = abs(y_pred.sum() - y.sum()) / y.sum() if y.sum() else None
        errors = np.mean((y_pred - y) ** 2) ** 0.5, np.mean(abs(y_pred - y))
        yield "cnn_6", origin, i + 1, future[i], len(
            y
        ), y.sum(), y_pred.sum(), relative_error, *errors


def test_embeds_every_history_regardless_of_length(spark, small_dir):
    histories = get_distinct_histories(
        read_rows(small_dir, "snapshots"), SPEC.history.dates
    )
    embedded = features.embed_sequences(spark, small_dir).collect()
    assert max(map(len, histories.values())) > 12
    assert {entity: len(steps) for entity, steps in embedded} == dict.fromkeys(
        histories, 12
    )


def test_per_category_columns_concatenate_to_full_embedding(spark, small_dir):
    per_category_df = features.embed_categories(spark, small_dir, column_each=True)
    assert per_category_df.columns[3:] == [
        f"{name}_embedding" for name in SPEC.categories
    ]
    concatenated = [(*row[:3], sum(row[3:], [])) for row in per_category_df.collect()]
    assert_same_rows(
        concatenated, features.embed_categories(spark, small_dir).collect()
    )
