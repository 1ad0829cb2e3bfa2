"""Unit tests for the operators, including their code paths for very large or heavily skewed data."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from panelcast.operators import losses, ranking, sequences
from panelcast.operators.datasets import CohortPopulation, FullPopulation
from panelcast.operators.features import FeatureFit
from panelcast.operators.labels import build_label_vectors
from panelcast.operators.ranking import with_running_totals
from panelcast.operators.sampling import (
    assign_splits,
    draw_segment_samples,
    permute,
    segment_quotas,
    compute_split_sizes,
)
from panelcast.operators.scaling import Ranges
from panelcast.operators.skew import HotKeys
from panelcast.operators.vocabulary import Vocabulary, rank_categories
from panelcast.runtime.bounded import create_local_dataframe
from panelcast.spec import (
    ACTIVE,
    EVERYONE,
    NEW,
    STATES,
    Calendar,
    PanelSpec,
    Transition,
)
from tests import tiny_panel
from tests.brute_force import md5
from tests.helpers import assert_same_rows
from tests.tiny_panel import TINY_SPEC


def shift_load_time(row, seconds):
    return (*row[:-1], row[-1] + timedelta(seconds=seconds))


@pytest.mark.parametrize(
    "build",
    [
        lambda: Transition("typo", (NEW,), ("SUBSCRIBER",)),
        lambda: Transition("empty", (), (NEW,)),
        lambda: Calendar("2024-01-01"),
        lambda: Calendar(date(2024, 1, 1), count=0),
        lambda: PanelSpec(state="mood"),
        lambda: PanelSpec(measures=("cltv_30d",)),
        lambda: PanelSpec(labels=Calendar(date(2020, 6, 1))),
    ],
)
def test_rejects_invalid_specs(build):
    with pytest.raises(ValueError):
        build()


def test_split_and_sample_sizes():
    sizes = [tuple(compute_split_sizes(total).values()) for total in (0, 1, 10, 90)]
    assert sizes == [(0, 0, 0), (0, 0, 1), (7, 1, 2), (62, 10, 18)]
    assert segment_quotas(21) == {"other": 21, "subscriber": 3}


@pytest.mark.parametrize("partitions", [1, 7])
def test_capped_split_selects_first_customers_in_hash_order(spark, partitions):
    entities = spark.range(0, 500, 1, partitions).selectExpr("string(id) AS entity_id")
    members = (
        assign_splits(entities, seed=9, cap=90).members.orderBy("draw_rank").collect()
    )
    ordered_ids = sorted(map(str, range(500)), key=lambda entity: md5(9, entity))
    assert [row.entity_id for row in members] == ordered_ids[:90]
    assert [row.split for row in members] == ["train"] * 62 + ["val"] * 10 + [
        "test"
    ] * 18


def test_sampling_ranks_only_slightly_more_customers_than_it_returns(
    spark, monkeypatch
):
    staged, stage = [], ranking.stage
    monkeypatch.setattr(
        ranking, "stage", lambda *args: staged.append(stage(*args)) or staged[-1]
    )
    segment = "CASE WHEN id < 7 THEN 'few' WHEN id < 100 THEN 'unwanted' ELSE 'many' END AS segment"
    entities = spark.range(200_000).selectExpr("string(id) AS entity_id", segment)
    quotas = {"many": 2_000, "few": 10, "unwanted": 0, "absent": 5}
    actual = draw_segment_samples(entities, quotas, seed=4).collect()
    expected = []
    for name, ids in {"many": range(100, 200_000), "few": range(7)}.items():
        sampled_ids = sorted(map(str, ids), key=lambda entity: md5(4, entity))[
            : quotas[name]
        ]
        expected += [
            (entity, name, rank, len(ids)) for rank, entity in enumerate(sampled_ids, 1)
        ]
    assert_same_rows(actual, expected)
    bucket_sizes = [size for _, size in staged[0].groupBy("_bucket").count().collect()]
    assert len(staged) == 1 and sum(bucket_sizes) < 2_100 and max(bucket_sizes) < 120


def test_permutations_are_uniformly_distributed(spark):
    df = spark.range(4 * 4800).selectExpr("id DIV 4 AS key", "id % 4 AS place")
    positions = permute(df, "place", "4", "key").toPandas().place.to_numpy()
    permutation_counts = Counter(map(tuple, positions.reshape(-1, 4)))
    assert set(permutation_counts) == set(permutations(range(4)))
    assert all(abs(count - 200) < 4 * 200**0.5 for count in permutation_counts.values())


@pytest.mark.parametrize("single_window_rows", [0, 10_000])
def test_running_totals(spark, single_window_rows):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaaaaabc"), key, rng.randrange(5))
        for key in rng.sample(range(999), 600)
    ]
    df = create_local_dataframe(spark, rows, "name string, key int, weight int")
    totals = with_running_totals(
        df, ["name"], [desc("key")], col("weight"), single_window_rows
    )

    def sum_weights_above(name, key):
        return sum(row[2] for row in rows if row[0] == name and row[1] > key)

    columns = [*df.columns, "weight_before", "group_weight"]
    expected = [
        (*row, sum_weights_above(*row[:2]), sum_weights_above(row[0], -1))
        for row in rows
    ]
    assert_same_rows(totals.select(columns).collect(), expected)


@pytest.fixture(scope="module")
def crowded_rows():
    rows = [row for n in range(60) for row in tiny_panel.history(f"c{n}", [ACTIVE] * 4)]
    rows += [
        shift_load_time(tiny_panel.history("crowd", [NEW])[0], n) for n in range(400)
    ]
    rows += tiny_panel.history("echo", [NEW, ACTIVE]) * 100
    return (
        rows
        + [shift_load_time(tiny_panel.history("five", [NEW])[0], n) for n in range(5)]
        * 10
    )


@pytest.mark.parametrize("max_ids", [0, 1, 10])
def test_hot_key_trimming_caps_group_size_and_keeps_short_histories(
    spark, crowded_rows, max_ids
):
    df = tiny_panel.frame(spark, "snapshots", crowded_rows)
    hot_keys = HotKeys.find(df, crowded_rows=20, tolerated_rows=20, max_ids=max_ids)
    assert (
        max(Counter(row.entity_id for row in hot_keys.thin(df, 4).collect()).values())
        <= 5
    )
    lengths = sequences.build_raw_sequences(df, hot_keys, TINY_SPEC).select(
        "entity_id", "step_count"
    )
    assert dict(lengths.collect()) == {f"c{n}": 4 for n in range(60)} | {"echo": 2}


@pytest.mark.parametrize("max_ids", [0, 1, 10])
def test_salted_join_preserves_rows_and_spreads_hot_keys(
    shuffling_spark, crowded_rows, max_ids
):
    df = tiny_panel.frame(shuffling_spark, "snapshots", crowded_rows)
    tags = df.selectExpr("entity_id", "upper(entity_id) AS tag").distinct()
    hot_keys = HotKeys.find(df, crowded_rows=20, tolerated_rows=20, max_ids=max_ids)
    joined = hot_keys.join(df, tags).withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in joined], [(*row, row[0].upper()) for row in crowded_rows]
    )
    assert (
        max(Counter(row.task for row in joined if row.entity_id == "crowd").values())
        < 200
    )


@pytest.mark.parametrize("inline_codes", [0, 1, 100])
def test_inline_and_join_encoding_assign_codes_by_frequency(spark, inline_codes):
    train = [("one", text) for text in ["b", "a", "c", "c", None]] + [("two", "z")]
    schema = "cohort_name string, `free.text` string"
    table = rank_categories(create_local_dataframe(spark, train, schema), ["free.text"])
    vocabulary = Vocabulary.from_table(
        table, ["free.text"], ["one", "two"], inline_codes
    )
    expected = [("one", "c", 0), ("one", "a", 1), ("one", "b", 2), ("one", None, 3)]
    expected += [("one", "z", 3), ("two", "z", 0), ("two", "a", 1)]
    df = create_local_dataframe(spark, [row[:2] for row in expected], schema)
    assert_same_rows(vocabulary.encode(df).collect(), expected)


def test_join_encoding_balances_partitions_for_any_hot_value(shuffling_spark):
    table = shuffling_spark.range(600).selectExpr(
        "'note' AS feature", "string(id) AS category", "int(id) AS code"
    )
    # Half of the rows are null, and a third hold one value that was rare in training.
    code = (
        "CASE WHEN id % 6 < 3 THEN 600 WHEN id % 6 < 5 THEN 599 ELSE id DIV 6 % 600 END"
    )
    df = shuffling_spark.range(64_000).selectExpr(
        "string(id) AS entity_id",
        f"{code} AS expected",
        f"string(nullif({code}, 600)) AS note",
    )
    encoded = Vocabulary.from_table(table, ["note"]).encode(df)
    encoded = encoded.withColumn("task", spark_partition_id()).toPandas()
    assert len(encoded) == 64_000 and (encoded.cat_note == encoded.expected).all()
    assert encoded.task.value_counts().max() < 1.5 * 64_000 / 32


def test_ranges_include_zeros_and_ignore_nulls(spark):
    columns = {
        "positive": ([10, 20, 30], (10, 30)),
        "with_zero": ([0, 5, None], (0, 5)),
        "negative": ([-3, 0, -1], (-3, 0)),
        "null_is_no_zero": ([7, None, 7], (7, 7)),
        "zeros": ([0, 0, 0], (0, 0)),
        "nulls": ([None, None, None], (None, None)),
    }
    rows = [("some", row) for row in zip(*(values for values, _ in columns.values()))]
    df = create_local_dataframe(spark, rows, "cohort_name string, x array<double>")
    assert Ranges.fit(df, "x", list(columns), ["some", "nobody"]).by_cohort == {
        "some": {name: bounds for name, (_, bounds) in columns.items()},
        "nobody": dict.fromkeys(columns, (None, None)),
    }


def test_scaling_does_not_clip_and_returns_null_for_constant_columns(spark):
    ranges = Ranges({EVERYONE: {"x": (10.0, 30.0), "constant": (7.0, 7.0)}})
    df = create_local_dataframe(
        spark, [(40, 9), (0, 7), (math.nan, None)], "x double, constant int"
    )
    assert ranges.scale(df, df.columns).take(2) == [(1.5, None), (-0.5, None)]
    assert ranges.scale(df, df.columns, fill=True).collect() == [
        (1.5, 0),
        (-0.5, 0),
        (0, 0),
    ]
    assert ranges.scale(df, ["x"], target=(-1.0, 1.0)).take(2) == [(2, 9), (-2, 7)]


def test_fit_uses_only_training_rows(spark):
    ordered_ids = sorted(
        (f"c{n}" for n in range(10)), key=lambda entity: md5(TINY_SPEC.seed, entity)
    )
    snapshots, outcomes = [], []
    for i, entity in enumerate(ordered_ids):
        country, scale = ("seen", 1) if i < 7 else ("unseen", 100)
        snapshots += tiny_panel.history(entity, [ACTIVE], [scale * i], country)
        outcomes += tiny_panel.outcomes(entity, [-scale * i])
    labels = build_label_vectors(
        tiny_panel.frame(spark, "outcomes", outcomes), TINY_SPEC
    )
    fit = FullPopulation(
        tiny_panel.frame(spark, "snapshots", snapshots), labels, TINY_SPEC
    ).fit()
    assert (fit.ranges.of(TINY_SPEC.value), fit.ranges.of("label_01")) == (
        (0, 6),
        (-6, 0),
    )
    assert fit.vocabulary.inline[EVERYONE, "home.land"] == {"seen": 0}


@pytest.mark.parametrize(
    ("distinct_dates", "kept"), [(False, {"full", "gap"}), (True, {"full"})]
)
def test_duplicate_masks_missing_date_unless_distinct_dates_required(
    spark, distinct_dates, kept
):
    gap_rows = tiny_panel.history("gap", [NEW, ACTIVE, ACTIVE])
    rows = [
        *tiny_panel.history("full", [NEW, ACTIVE, ACTIVE, ACTIVE]),
        *gap_rows,
        gap_rows[-1],
    ]
    history = tiny_panel.frame(spark, "snapshots", rows)
    labels = history.selectExpr("entity_id", "array(0D, 0D) AS labels").distinct()
    rule = Transition("stays", (NEW,), (ACTIVE,))
    cohorts = CohortPopulation(
        history, labels, TINY_SPEC, [rule], distinct_dates=distinct_dates
    )
    assert {row.entity_id for row in cohorts.rows().collect()} == kept


def test_sequence_filtering_and_padding_for_each_disposition(spark):
    # States are written as their codes: 0 non-active, 1 active, 2 subscriber, 3 past, 4 new.
    cases = {
        ("1111+", "train"): None,
        ("1112", "train"): None,
        ("1223", "train"): ("complete", [1, 2, 3, 4], [1, 2, 2, 3], STATES[3]),
        ("41", "train"): ("new", [0, 0, 1, 2], [5, 5, 4, 1], STATES[1]),
        ("231", "train"): ("lapsed", [0, 1, 2, 3], [0, 3, 1, 0], STATES[0]),
        ("23", "train"): None,
        ("23", "test"): ("lapsed", [0, 0, 1, 2], [0, 3, 0, 0], STATES[0]),
    }
    snapshots = []
    for states, split in cases:
        rows = tiny_panel.history(
            f"{states} {split}", [STATES[int(code)] for code in states[:4]]
        )
        snapshots += [
            *rows,
            shift_load_time(rows[-1], 1 if states.endswith("+") else 0),
        ]
    codes = [(TINY_SPEC.state, state, code) for code, state in enumerate(STATES)]
    table = create_local_dataframe(
        spark, codes, "feature string, category string, code int"
    )
    vocabulary = Vocabulary.from_table(table, TINY_SPEC.categories)
    fit = FeatureFit(vocabulary, Ranges({EVERYONE: {TINY_SPEC.value: (0.0, 1.0)}}))
    history = tiny_panel.frame(spark, "snapshots", snapshots)
    padded = sequences.build_scoring_inputs(
        history, HotKeys.find(history), fit, TINY_SPEC
    )
    padded = padded.withColumn("split", expr("split_part(entity_id, ' ', 2)"))
    actual = {
        tuple(row.entity_id.split()): (
            row.disposition,
            [step[0] for step in row.num_seq],
            [step[1] for step in row.cat_seq],
            row[TINY_SPEC.state],
        )
        for row in sequences.filter_trainable(
            padded, TINY_SPEC, keep_subscribers=False
        ).collect()
    }
    assert actual == {case: expected for case, expected in cases.items() if expected}


def compute_bucket_edges(values, num_buckets):
    values, edges = sorted(values), set()
    for k in range(num_buckets + 1):
        index, remainder = divmod(k * (len(values) - 1), num_buckets)
        lower = values[index]
        upper = values[index + bool(remainder)]
        edges.add(
            lower
            if lower == upper
            else lower + (upper - lower) * (remainder / num_buckets)
        )
    return sorted(edges)


def test_early_stopping_compares_with_previous_epoch(spark):
    runs = {
        1: [[0.5], [0.4], [0.45], [0.44], [0.46], [0.47], [0.48], [0.1]],
        # Summing these as doubles in this order would make the last epoch's loss appear to increase.
        2: [[0.05], [0.1], [0.3, 0.2, 0.1], [0.1, 0.2, 0.3]],
    }
    rows = [
        (run, epoch + 1, "val", batch, loss)
        for run, epochs in runs.items()
        for epoch, batches in enumerate(epochs)
        for batch, loss in enumerate(batches)
    ]
    schema = "run_id int, epoch_no int, phase string, batch_no int, loss double"
    log = create_local_dataframe(spark, rows, schema)
    points = losses.find_stopping_points(
        losses.compute_loss_curves(log.coalesce(1)), patience=3
    )
    assert_same_rows(
        points.collect(), [(1, 7, True, 0.48, 2, 0.4), (2, 4, False, 0.2, 1, 0.05)]
    )


def test_mean_losses_are_exact_at_any_magnitude(spark):
    epochs = [
        [3e9, 0.1, 0.2],
        [1e-30, 3e-30],
        [1e300, -2e299, 5.0],
        [0.0],
        [0.1, 0.3],
        [0.2, None],
    ]
    exact_losses = [
        [Fraction(str(loss)) for loss in epoch if loss is not None] for epoch in epochs
    ]
    expected = [float(sum(epoch) / len(epoch)) for epoch in exact_losses]
    epochs += [[1.0, math.inf], [1.0, math.nan], [None]]
    rows = [
        (1, i, "val", *batch)
        for i, epoch in enumerate(epochs)
        for batch in enumerate(epoch)
    ]
    schema = "run_id int, epoch_no int, phase string, batch_no int, loss double"
    log = create_local_dataframe(spark, rows, schema)
    curve = losses.compute_loss_curves(log.repartition(3)).orderBy("epoch_no").collect()
    assert [row.val_loss for row in curve] == [*expected, math.inf, None, None]
