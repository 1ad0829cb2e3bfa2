"""Test jobs on a seven-customer panel against hand-calculated results."""

from datetime import datetime, timedelta
from math import nan

import pytest

from panelcast.kernels.network import EmbeddingBag
from panelcast.plans import cohorts, datasets, features, panel, reports
from panelcast.sources.sequence_store import SequenceStore
from panelcast.spec import ACTIVE, NEW, NON_ACTIVE, SUBSCRIBER, UNKNOWN
from panelcast.spec import PAST_SUBSCRIBER as PAST
from tests import tiny_panel
from tests.brute_force import md5
from tests.helpers import assert_same_rows
from tests.tiny_panel import TINY_SPEC, history, outcomes

# Sorted by split hash: three train customers, one validation customer and one test customer.
FULL, LAPSED, BRIEF, JOINER, RESTATED = sorted(
    "abcde", key=lambda entity: md5(TINY_SPEC.seed, entity)
)
UNLABELLED, NO_HISTORY = "f", "g"
DAY_1, DAY_2, DAY_3, DAY_4 = TINY_SPEC.history.dates
EDGE_CASE_COUNTRY = ' z, "q"\n'

VALUE = "`net value`"
LAND = "`home.land`"
STAGE = "`life-stage`"
SUM_EXPRESSIONS = "entity_count", "int(label_sum)", "pred_sum", "total_abs_error"
FIRST_NUMERICS = "transform(num_seq, s -> s[0])"
STAGE_CODES = "transform(cat_seq, s -> s[1])"


def restate_row(row, state):
    return (*row[:-2], state, row[-1] + timedelta(days=3))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    lapsed = history(LAPSED, [ACTIVE, ACTIVE, PAST], [5, nan, 15], "y")
    [original], unlabelled = history(RESTATED, [ACTIVE], [2.5]), history(
        UNLABELLED, [ACTIVE] * 4
    )
    snapshots = [
        *history(FULL, [NEW, SUBSCRIBER, SUBSCRIBER, SUBSCRIBER], [0, 10, 10, 20]),
        *[*lapsed, lapsed[-1]],
        *history(BRIEF, [None], [10], None),
        *history(JOINER, [NEW, ACTIVE], [0, 40], EDGE_CASE_COUNTRY),
        *[original, restate_row(original, SUBSCRIBER)],
        *[*unlabelled, restate_row(unlabelled[-1], ACTIVE)],
        (None, *original[1:]),
        (FULL, None, *original[2:]),
    ]
    amounts = {FULL: [20, 40], BRIEF: [10], JOINER: [-5, nan], RESTATED: [30, 20]}
    amounts[NO_HISTORY] = [4, 4]
    outcome_rows = [
        row for entity in amounts for row in outcomes(entity, amounts[entity])
    ]
    old = datetime(2024, 1, 1)
    new = datetime(2024, 2, 1)
    return tiny_panel.write_tables(
        spark,
        tmp_path_factory.mktemp("worked"),
        snapshots=snapshots,
        outcomes=outcome_rows + 2 * outcomes(LAPSED, [0, 5])[1:],
        cohort_rules=[("joins", [NEW], [SUBSCRIBER]), ("stays", [ACTIVE], [ACTIVE])],
        forecasts=[
            (FULL, "m", new, [22, 36]),
            (LAPSED, "m", old, [9, 9]),
            (LAPSED, "m", new, [1, nan]),
            (RESTATED, "m", new, [27]),
            (NO_HISTORY, "m", new, [4, 6]),
            *2 * [(FULL, "n", new, [18, 40])],
            (LAPSED, "n", new, [3, 10]),
        ],
        model_codes=[
            ("home.land", "x", 0),
            ("home.land", "y", 1),
            ("life-stage", ACTIVE, 0),
        ],
        model_ranges=[("net value", 0, 10)],
        model_weights=[("bags", "bag_both", [3, 1], [1, 10, 100])],
    )


@pytest.fixture
def run(spark, data_dir):
    def collect_job_rows(job, *columns, where="true", **options):
        result_df = job(spark, data_dir, spec=TINY_SPEC, **options).filter(where)
        return result_df.selectExpr(*columns or "*").collect()

    return collect_job_rows


def test_audit_snapshots(run):
    expected = [
        (DAY_1, True, 8, 0, 1, 6, 1, 1, 0),
        (DAY_2, True, 4, 0, 0, 4, 0, 0, 1),
        (DAY_3, True, 4, 1, 0, 3, 0, 0, 0),
        (DAY_4, True, 3, 0, 0, 2, 1, 0, 0),
        (None, False, 1, 0, 0, 1, 0, 0, 0),
    ]
    assert_same_rows(run(panel.audit_snapshots), expected)


def test_history_completeness(run):
    expected = [
        (FULL, 4, 4, 4, True, True, None, True),
        (LAPSED, 4, 3, 3, True, False, DAY_4, True),
        (BRIEF, 1, 1, 1, False, False, DAY_2, True),
        (JOINER, 2, 2, 2, False, False, DAY_3, True),
        (RESTATED, 2, 2, 1, False, False, DAY_2, True),
        (UNLABELLED, 5, 5, 4, False, True, None, False),
    ]
    assert_same_rows(run(panel.history_completeness), expected)


def test_transition_counts(run):
    expected = [
        (DAY_1, NEW, SUBSCRIBER, 1, 0.5),
        (DAY_1, NEW, ACTIVE, 1, 0.5),
        (DAY_1, ACTIVE, ACTIVE, 2, 1.0),
        (DAY_1, UNKNOWN, "ABSENT", 1, 1.0),
        (DAY_1, SUBSCRIBER, "ABSENT", 1, 1.0),
        (DAY_2, SUBSCRIBER, SUBSCRIBER, 1, 1.0),
        *((DAY_2, ACTIVE, state, 1, 1 / 3) for state in (PAST, "ABSENT", ACTIVE)),
        (DAY_3, SUBSCRIBER, SUBSCRIBER, 1, 1.0),
        (DAY_3, PAST, "ABSENT", 1, 1.0),
        (DAY_3, ACTIVE, ACTIVE, 1, 1.0),
    ]
    assert_same_rows(run(cohorts.transition_counts), expected)


def test_cohort_value_curves(run):
    expected = [
        ("joins", 1, 1, 1, 20.0, 20.0, 20.0),
        ("joins", 2, 1, 1, 40.0, 40.0, 60.0),
        ("stays", 1, 1, 0, 0.0, 0.0, 0.0),
        ("stays", 2, 1, 1, 10.0, 10.0, 10.0),
    ]
    assert_same_rows(run(cohorts.cohort_value_curves), expected)


def test_split_counts(run):
    expected = [
        ("train", 3, 9, 2, 3, 80 / 3),
        ("val", 1, 2, 0, 0, -5.0),
        ("test", 1, 2, 0, 1, 50.0),
    ]
    assert_same_rows(run(cohorts.split_counts), expected)


def test_stored_fit_coverage(run):
    predicate = f"snapshot_date <= '{DAY_2}' AND feature IN ('net value', 'home.land', 'age.weeks')"
    expected = [
        (DAY_1, "net value", 7, 0, 0, 0.0),
        (DAY_1, "home.land", 7, 1, 1, 1 / 6),
        (DAY_1, "age.weeks", 7, 0, 7, 1.0),
        (DAY_2, "net value", 4, 1, 1, 1 / 3),
        (DAY_2, "home.land", 4, 0, 1, 0.25),
        (DAY_2, "age.weeks", 4, 0, 4, 1.0),
    ]
    assert_same_rows(run(features.stored_fit_coverage, where=predicate), expected)


def test_embed_category_bag(run):
    bags = [EmbeddingBag("both", TINY_SPEC.categories, 1)]
    sums = {FULL: [11] * 4, LAPSED: [11, 11, 20], BRIEF: [110], JOINER: [110, 101]}
    sums |= {RESTATED: [2, 11], UNLABELLED: [2] * 5}
    expected = [(entity, [float(total)]) for entity in sums for total in sums[entity]]
    actual = run(features.embed_category_bag, "entity_id", "both_vector", bags=bags)
    assert_same_rows(actual, expected)


def test_exclusion_counts(run):
    expected = [
        ("train", "excluded_state", 1, 4),
        ("train", "lapsed", 1, 3),
        ("train", "lapsed_short", 1, 1),
        ("val", "new", 1, 2),
        ("test", "excluded_state", 1, 2),
    ]
    assert_same_rows(run(datasets.exclusion_counts), expected)


def test_build_sequences_saves_excluded_subscriber_count(run, folder):
    actual = run(datasets.build_sequences, "entity_id", output_dir=folder.path)
    assert_same_rows(actual, [(LAPSED,), (JOINER,)])
    assert SequenceStore(folder, TINY_SPEC).exclusions() == {"active_subscribers": 2}


# Train split ranges: value 0 to 20, age 0 to 3, and labels 0 to 20 and 0 to 40 for the two horizons.
# Its stages are encoded as subscriber 0, active 1, past 2 and new 3; any other stage maps to 4.


def test_load_prepared(run):
    steps = {
        (FULL, 0, "x", (1.0, 1.0)): [(0.0, 3), (0.5, 0), (0.5, 0), (1.0, 0)],
        (LAPSED, 1, "y", (0.0, 0.25)): [(0.25, 1), (0.0, 1), (0.75, 2)],
        (BRIEF, 2, UNKNOWN, (0.5, 0.0)): [(0.5, 4)],
        (JOINER, 2, EDGE_CASE_COUNTRY, (-0.25, 0.0)): [(0.0, 3), (2.0, 1)],
        (RESTATED, 0, "x", (1.5, 0.5)): [(0.125, 1), (0.125, 0)],
    }
    columns = (
        "entity_id",
        "`cat_home.land`",
        LAND,
        "scaled_labels",
        VALUE,
        "`cat_life-stage`",
    )
    expected = [(*customer, *step) for customer in steps for step in steps[customer]]
    assert_same_rows(run(datasets.load_prepared, *columns), expected)


def test_aligned_sequences(run):
    expected = [
        (FULL, "complete", [0.0, 0.5, 0.5, 1.0], [3, 0, 0, 0], SUBSCRIBER),
        (LAPSED, "lapsed", [0.25, 0.0, 0.75, 0.0], [1, 1, 2, 4], NON_ACTIVE),
        (JOINER, "new", [0.0, 0.0, 0.0, 2.0], [4, 4, 3, 1], ACTIVE),
        (RESTATED, "lapsed", [0.125, 0.125, 0.0, 0.0], [1, 0, 4, 4], NON_ACTIVE),
    ]
    columns = "entity_id", "disposition", FIRST_NUMERICS, STAGE_CODES, STAGE
    assert_same_rows(run(datasets.aligned_sequences, *columns), expected)


def test_load_sequence_store(run):
    expected = [
        (LAPSED, [0.0, 0.0, 1 / 3, 2 / 3], [4, 1, 2, 4], "y"),
        (JOINER, [0.0, 0.0, 0.0, 1 / 3], [4, 4, 3, 1], EDGE_CASE_COUNTRY),
        (RESTATED, [0.0, 0.0, 0.0, 0.0], [4, 0, 4, 4], "x"),
    ]
    actual = run(
        datasets.load_sequence_store, "entity_id", FIRST_NUMERICS, STAGE_CODES, LAND
    )
    assert_same_rows(actual, expected, tolerance=1e-6)


def test_forecast_pairs(run):
    first, second = TINY_SPEC.labels.dates
    expected = [
        ("m", FULL, 1, first, 20.0, 22.0, "x", SUBSCRIBER),
        ("m", FULL, 2, second, 40.0, 36.0, "x", SUBSCRIBER),
        ("m", LAPSED, 1, first, 0.0, 1.0, "y", NON_ACTIVE),
        ("m", RESTATED, 1, first, 30.0, 27.0, "x", NON_ACTIVE),
        ("m", NO_HISTORY, 1, first, 4.0, 4.0, UNKNOWN, UNKNOWN),
        ("m", NO_HISTORY, 2, second, 4.0, 6.0, UNKNOWN, UNKNOWN),
    ]
    assert_same_rows(run(reports.forecast_pairs, where="model_name = 'm'"), expected)


def test_metrics_by_category(run):
    expected = [
        ("home.land", "x", 2, 50, 49.0, 5.0),
        ("home.land", "y", 1, 0, 1.0, 1.0),
        ("home.land", UNKNOWN, 1, 4, 4.0, 0.0),
        ("life-stage", SUBSCRIBER, 1, 20, 22.0, 2.0),
        ("life-stage", NON_ACTIVE, 2, 30, 28.0, 4.0),
        ("life-stage", UNKNOWN, 1, 4, 4.0, 0.0),
    ]
    predicate = "model_name = 'm' AND horizon = 1"
    actual = run(
        reports.metrics_by_category,
        "feature",
        "category",
        *SUM_EXPRESSIONS,
        where=predicate,
    )
    assert_same_rows(actual, expected)


def test_metrics_by_cohort(run):
    expected = [
        ("joins", "m", 1, 1, 20, 22.0, 2.0),
        ("joins", "m", 2, 1, 40, 36.0, 4.0),
        ("joins", "n", 1, 1, 20, 18.0, 2.0),
        ("joins", "n", 2, 1, 40, 40.0, 0.0),
        ("stays", "m", 1, 1, 0, 1.0, 1.0),
        ("stays", "n", 1, 1, 0, 3.0, 3.0),
        ("stays", "n", 2, 1, 10, 10.0, 0.0),
    ]
    actual = run(
        reports.metrics_by_cohort,
        "cohort_name",
        "model_name",
        "horizon",
        *SUM_EXPRESSIONS,
    )
    assert_same_rows(actual, expected)


def test_lifetime_value_errors(run):
    expected = [
        ("m", SUBSCRIBER, 1, 60, 58.0, 2.0),
        ("m", UNKNOWN, 1, 8, 10.0, 2.0),
        ("n", SUBSCRIBER, 1, 60, 58.0, 2.0),
        ("n", NON_ACTIVE, 1, 10, 13.0, 3.0),
    ]
    assert_same_rows(
        run(reports.lifetime_value_errors, "model_name", STAGE, *SUM_EXPRESSIONS),
        expected,
    )


def test_model_leaderboard(run):
    expected = [
        ("m", 1, 2, 2.5**0.5, 1.5, 2, 1),
        ("n", 1, 2, 6.5**0.5, 2.5, 1, 2),
        ("m", 2, 1, 4.0, 4.0, 0, 2),
        ("n", 2, 1, 0.0, 0.0, 1, 1),
    ]
    assert_same_rows(run(reports.model_leaderboard), expected)


def test_baseline_errors(run):
    expected = [
        ("train", SUBSCRIBER, 1, 20, 10.0, 10.0),
        ("train", PAST, 1, 0, 10.0, 10.0),
        ("train", UNKNOWN, 1, 10, 10.0, 0.0),
        ("val", ACTIVE, 1, -5, 20.0, 25.0),
        ("test", SUBSCRIBER, 1, 30, 2.5, 27.5),
    ]
    actual = run(
        reports.baseline_errors, "split", STAGE, *SUM_EXPRESSIONS, where="horizon = 1"
    )
    assert_same_rows(actual, expected)


def test_check_alignment(run):
    expected = [
        *((model, "full", True, "full", 1) for model in "mn"),
        *((model, "long", False, "none", 1) for model in "mn"),
        ("m", "short", True, "broken", 2),
        ("m", "short", True, "none", 2),
        ("m", "none", True, "full", 1),
        ("n", "short", True, "full", 1),
        ("n", "short", True, "none", 3),
        ("n", "none", True, "none", 1),
    ]
    assert_same_rows(run(reports.check_alignment), expected)
