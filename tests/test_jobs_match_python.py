"""Test data preparation jobs against a row-by-row Python reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from panelcast.plans import cohorts, datasets, features, panel
from panelcast.spec import DEFAULT_SPEC as SPEC
from panelcast.spec import ENTITY, LOADED_AT, NEW, SUBSCRIBER, TIME
from tests.brute_force import get_distinct_histories, md5
from tests.helpers import assert_same_rows, read_rows


def is_known(x):
    return x is not None and not math.isnan(x)


def cells(row, columns):
    return [row[name] for name in columns]


def shuffle_entities(entities):
    return sorted(entities, key=lambda entity: (md5(SPEC.seed, entity), entity))


def filter_to_calendar(rows, calendar):
    valid_rows = (
        row for row in rows if row[ENTITY] is not None and row[TIME] is not None
    )
    return [row for row in valid_rows if row[TIME].date() in calendar.dates]


class ReferencePanel:
    """Expected histories, labels, splits and training-set statistics for a data directory."""

    def __init__(self, data_dir):
        self.snapshots = read_rows(data_dir, "snapshots")
        self.rows = filter_to_calendar(self.snapshots, SPEC.history)
        self.outcomes = filter_to_calendar(read_rows(data_dir, "outcomes"), SPEC.labels)
        histories = get_distinct_histories(self.rows)
        self.histories = {
            entity: rows for entity, rows in histories.items() if len(rows) <= 12
        }

        sums = defaultdict(lambda: [0.0] * 12)
        for row in self.outcomes:
            sums[row[ENTITY]][SPEC.labels.dates.index(row[TIME].date())] += (
                row[SPEC.value] or 0
            )
        shuffled = shuffle_entities(sums.keys() & histories.keys())
        self.labels = {
            key: [x if is_known(x) else 0.0 for x in sums[key]] for key in shuffled
        }
        train_end = int(0.7 * len(shuffled))
        val_end = int(0.8 * len(shuffled))
        self.splits = {
            entity: "train" if i < train_end else "val" if i < val_end else "test"
            for i, entity in enumerate(shuffled)
        }

        train_rows = [
            row for row in self.rows if self.splits.get(row[ENTITY]) == "train"
        ]
        self.values = {
            n: [row[n] for row in train_rows if is_known(row[n])] for n in SPEC.numerics
        }
        self.values.update(
            zip(SPEC.label_features, zip(*map(self.labels.get, shuffled[:train_end])))
        )
        self.ranges = {
            name: (min(values, default=None), max(values, default=None))
            for name, values in self.values.items()
        }
        self.counts, self.codes = {}, {}
        for name in SPEC.categories:
            counts = self.counts[name] = Counter(
                r[name] for r in train_rows if r[name] is not None
            )
            by_count = sorted(counts, key=lambda value: (-counts[value], value))
            self.codes[name] = {value: code for code, value in enumerate(by_count)}

    def coded(self, row):
        return [codes.get(row[name], len(codes)) for name, codes in self.codes.items()]

    def scaled(self, name, x):
        low, high = self.ranges[name]
        return None if x is None or low == high else (x - low) / (high - low)


@pytest.fixture(scope="module")
def plain(awkward_dir):
    return ReferencePanel(awkward_dir)


@pytest.fixture
def result(spark, awkward_dir):
    return lambda job, **options: job(spark, awkward_dir, **options).collect()


def test_scan_outcomes_filters_to_label_dates(result, awkward_dir):
    rows = (row for row in read_rows(awkward_dir, "outcomes") if row[TIME] is not None)
    label_rows = (row for row in rows if row[TIME].date() in SPEC.labels.dates)
    expected = (cells(row, (ENTITY, TIME, SPEC.value)) for row in label_rows)
    assert_same_rows((row[:3] for row in result(panel.scan_outcomes)), expected)


def test_upsert_keeps_latest_row_per_date(result, plain):
    def generate_expected_rows():
        for history in get_distinct_histories(plain.snapshots).values():
            for day, row in {row[TIME].date(): row for row in history}.items():
                leading_values = cells(row, (ENTITY, TIME, *SPEC.numerics[:3]))
                trailing_values = cells(row, (*SPEC.categories, LOADED_AT))
                yield *leading_values, cells(
                    row, SPEC.numerics[3:]
                ), *trailing_values, day

    assert_same_rows(result(panel.upsert_snapshots), generate_expected_rows())


def test_raw_sequences_are_in_time_order(result, plain):
    def to_timestep(row):
        numerics = [
            float(x) if is_known(x) else None for x in cells(row, SPEC.numerics)
        ]
        return row[TIME], numerics, cells(row, SPEC.categories)

    expected = (
        (entity, len(rows), *map(list, zip(*map(to_timestep, rows))))
        for entity, rows in plain.histories.items()
    )
    assert_same_rows(result(panel.collect_sequences), expected)


def test_segment_sample_takes_first_entities_in_hash_order(result, plain):
    segments = {"other": [], "subscriber": []}
    for entity in shuffle_entities(plain.histories):
        states = [row[SPEC.state] for row in plain.histories[entity]]
        is_subscriber = states[-1] == SUBSCRIBER and (
            len(states) == 12 or states[0] == NEW
        )
        segments["subscriber" if is_subscriber else "other"].append(entity)
    expected = (
        (segment, entity, rank, len(members))
        for (segment, members), sample_size in zip(segments.items(), (20, 2))
        for rank, entity in enumerate(members[:sample_size], 1)
    )
    assert_same_rows(result(cohorts.sample_segment, size=20), expected)


def test_splits_are_assigned_in_hash_order(result, plain):
    expected = (
        (e, rank, split) for rank, (e, split) in enumerate(plain.splits.items(), 1)
    )
    assert_same_rows(result(cohorts.split_entities), expected)


def test_category_codes_are_ordered_by_training_frequency(result, plain):
    expected = (
        (name, value, code, plain.counts[name][value], len(codes))
        for name, codes in plain.codes.items()
        for value, code in codes.items()
    )
    assert_same_rows(result(features.category_vocabulary), expected)


def test_column_ranges_match_training_min_and_max(result, plain):
    expected = (
        (name, len(plain.values[name]), low, high, low != high)
        for name, (low, high) in plain.ranges.items()
    )
    assert_same_rows(result(features.column_ranges), expected)


def test_labels_are_scaled_per_horizon(result, plain):
    expected = (
        (
            entity,
            split,
            horizon,
            label,
            plain.scaled(name, label) or 0.0,
            *plain.ranges[name],
        )
        for entity, split in plain.splits.items()
        for horizon, (name, label) in enumerate(
            zip(SPEC.label_features, plain.labels[entity]), 1
        )
    )
    assert_same_rows(result(features.scale_labels), expected)


def test_ragged_dataset_includes_all_rows_for_labelled_customers(result, plain):
    expected = (
        (
            *cells(row, (ENTITY, TIME, SPEC.value)),
            plain.labels[row[ENTITY]],
            *plain.coded(row),
            *cells(row, SPEC.categories),
            [plain.scaled(name, row[name]) for name in SPEC.behaviour],
            row[LOADED_AT],
            plain.splits[row[ENTITY]],
        )
        for row in plain.rows
        if row[ENTITY] in plain.splits
    )
    assert_same_rows(result(datasets.prepare_ragged_dataset), expected)
