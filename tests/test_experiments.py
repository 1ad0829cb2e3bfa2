"""End-to-end tests for model options, large vocabularies and restated histories."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from panelcast.operators.models import family
from panelcast.plans import reports, training
from panelcast.spec import ACTIVE
from tests import tiny_panel
from tests.planted import FAST_SETTINGS, CUSTOMERS, write_synthetic_tables
from tests.tiny_panel import TINY_SPEC

FAST_EXPERIMENT_KWARGS = {"settings": FAST_SETTINGS, "spec": TINY_SPEC}
# This product line's signup source column is missing from the tables, so it is read as null.
SPEC_WITH_SOURCE = replace(
    TINY_SPEC, categories=(*TINY_SPEC.categories, "cc_source"), product_lines=("cc",)
)


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (training.train_and_score_cnn_lstm, {"options": {"depth": 2}}),
        (training.train_and_score_lstm, {"options": {"dropout": 1.5}}),
    ],
)
def test_rejects_invalid_settings_before_reading_data(spark, job, options):
    with pytest.raises(ValueError):
        job(spark, "nowhere", **options)


def test_trains_distinct_embedding_per_value_in_large_vocabulary(spark, tmp_path):
    snapshots, outcomes = [], []
    for i in range(2_000):
        rows = tiny_panel.history(f"c{i}", [ACTIVE] * 4)
        snapshots += [(*row[:6], f"land {i} {row[3]}", *row[7:]) for row in rows]
        outcomes += tiny_panel.outcomes(f"c{i}", [i % 7, i % 5])
    data_dir = tiny_panel.write_tables(
        spark, tmp_path, snapshots=snapshots, outcomes=outcomes
    )

    def fit_embeddings(epochs):
        settings = replace(FAST_SETTINGS, max_epochs=epochs, shard_rows=300)
        df = training.fit_category_embeddings(
            spark, data_dir, settings=settings, spec=TINY_SPEC
        )
        country_rows = df.filter("category LIKE 'land%'").collect()
        return {row.category: tuple(row.embedding) for row in country_rows}

    after_one_epoch = fit_embeddings(1)
    after_two_epochs = fit_embeddings(2)
    assert len(set(after_two_epochs.values())) == 4 * 1_400
    assert all(
        after_two_epochs[value] != after_one_epoch[value] for value in after_two_epochs
    )


def test_forecast_uses_latest_row_per_date_for_restated_and_oversized_histories(
    spark, folder
):
    data_dir = write_synthetic_tables(spark, folder / "in")

    def make_history(entity, num_earlier_loads):
        latest_rows = tiny_panel.history(entity, [ACTIVE] * 4)
        stale_values = (*latest_rows[0][:2], 99.0, *latest_rows[0][3:-1])
        return latest_rows + [
            (*stale_values, latest_rows[0][-1] - timedelta(n + 1))
            for n in range(num_earlier_loads)
        ]

    new_rows = (
        make_history("plain", 0)
        + make_history("restated", 1)
        + make_history("crowded", 900)
    )
    tiny_panel.write_tables(spark, data_dir, snapshots=new_rows)
    forecasts_df = training.forecast_all_customers(
        spark, data_dir, **FAST_EXPERIMENT_KWARGS
    ).filter("horizon = 1")
    actual = dict(forecasts_df.drop("horizon").collect())
    assert len(actual) == len(CUSTOMERS) + 3
    assert [actual["restated"], actual["crowded"]] == pytest.approx(
        [actual["plain"]] * 2, rel=1e-12
    )
