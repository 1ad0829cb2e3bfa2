"""Small input tables of edge-case rows.

All data is synthetic, including the deliberately malformed text.
"""

import random
from datetime import datetime, time, timedelta

from panelcast.spec import ACTIVE, NEW, NON_ACTIVE, PAST_SUBSCRIBER, STATES, SUBSCRIBER
from panelcast.spec import DEFAULT_SPEC as SPEC
from tests.helpers import copy_tables, read_rows

NAN = float("nan")

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "null",
    "N/A",
    "UNKNOWN",
    "ALL",
    '"',
    '""',
    'say "hi", then go',
    "it's ${HOME}",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\ttab",
    "#comment",
    "nul\0byte",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\U0001f600",
    "long " * 1500,
]

TRANSITION_RULES = {
    "new_to_subscriber": ([NEW], [SUBSCRIBER]),
    "anyone / to=anything": (list(STATES), list(STATES)),
    "007": ([ACTIVE, NEW, ACTIVE], [SUBSCRIBER, ACTIVE]),
    "": ([NON_ACTIVE, ACTIVE], list(STATES)),
    "hardly_anyone": ([PAST_SUBSCRIBER], [NEW]),
    "empty": ([NEW], []),
    "misspelt": ([NEW], [SUBSCRIBER, "active_user"]),
    "null_state": ([NEW, None], [SUBSCRIBER]),
}


def midnight(day):
    return datetime.combine(day, time())


def make_snapshot(entity, timestamp, state=ACTIVE, load_time=None, **values):
    """Build a snapshot row; unspecified columns are null."""
    timestamp = (
        timestamp
        if timestamp is None or isinstance(timestamp, datetime)
        else midnight(timestamp)
    )
    keys = {
        "entity_id": entity,
        "snapshot_time": timestamp,
        "loaded_at": load_time or timestamp,
    }
    return keys | {"business_funnel": state} | values


def outcome(entity, day, amount, load_time=None):
    keys = {"entity_id": entity, "snapshot_time": midnight(day)}
    return keys | {"cltv_30d": amount, "loaded_at": load_time or midnight(day)}


def _random_timestamp(rng, day):
    offset = rng.choice([0, 0, 0, 0, 1, 86_399_999_999, rng.randrange(86_400_000_000)])
    return midnight(day) + timedelta(microseconds=offset)


def _random_load_time(rng, day):
    return midnight(day) + timedelta(
        rng.choice([0, 0, 0, 120]), microseconds=rng.randrange(10**11)
    )


def _random_amount(rng):
    typical_amounts = [rng.randrange(400) / 4 for _ in range(12)]
    return rng.choice([0.0, 0.0, -0.0, None, NAN, -2.5, *typical_amounts])


def _random_snapshot(rng, entity, day, state=None):
    values = {name: rng.choice([0, 0, 0, 1, 7, 900, None]) for name in SPEC.behaviour}
    values |= {"page_09": 0, "download_21": None, "cltv_30d": _random_amount(rng)}
    values |= {
        "country": rng.choice(["XQ", "XQ", "XW", "xq", None]),
        "cc_source": rng.choice(["DESKTOP", "MOBILE", "ALL", "", None]),
        "cc_purpose": rng.choice(["JOB", None, *EDGE_CASE_STRINGS]),
        "dc_source": rng.choice(["WEB", "MOBILE", "UNKNOWN", None]),
        "dc_purpose": rng.choice(["HOBBY", None, f"free text {rng.randrange(2000)}"]),
    }
    state = state or rng.choice([*STATES, *STATES, None, "", "active_user", "UNKNOWN"])
    return make_snapshot(
        entity,
        _random_timestamp(rng, day),
        state,
        _random_load_time(rng, day),
        **values,
    )


def _random_history(rng, entity):
    days = [*SPEC.history.shifted(-1).dates, *SPEC.history.shifted(11).dates[:2]]
    scenario = rng.choice(
        ["full", "full", "convert", "new", "lapsed", "gappy", "hidden_gap"]
    )
    states = {}
    if scenario in ("convert", "hidden_gap"):
        states = {days[1]: NEW, days[2]: SUBSCRIBER}
    if scenario == "hidden_gap":
        days[rng.randrange(1, 13)] = days[rng.randrange(1, 13)]
    elif scenario == "new":
        days = days[rng.randrange(2, 13) :]
        states = {days[0]: NEW}
    elif scenario == "lapsed":
        days = days[: rng.choice([2, 5, 10, 11, 12])]
    elif scenario == "gappy":
        days = [*rng.sample(days, rng.choice([3, 11, 12])), days[3] + timedelta(2)]
    rows = [_random_snapshot(rng, entity, day, states.get(day)) for day in days]
    if rng.random() < 0.15:
        original = rng.choice(rows)
        restated = _random_snapshot(rng, entity, original["snapshot_time"].date())
        rows.append(restated | {"snapshot_time": original["snapshot_time"]})
    if rng.random() < 0.15:
        rows.append(rng.choice(rows))
    return rows


def _random_outcomes(rng, entity):
    before_window = SPEC.labels.first - timedelta(30)
    days = rng.choices([*SPEC.labels.dates, before_window], k=rng.choice([1, 20]))
    rows = [
        outcome(entity, day, _random_amount(rng), _random_load_time(rng, day))
        | {"snapshot_time": _random_timestamp(rng, day)}
        for day in days
    ]
    return [*rows, rows[0], rows[0] | {"snapshot_time": None}]


def _random_forecasts(rng, entity):
    rows = []
    for model in rng.sample(["first", "second", "constant"], rng.choice([1, 3, 3])):
        for rerun in range(rng.choice([1, 1, 2])):
            values = [
                (
                    5.0
                    if model == "constant"
                    else rng.choice([0.0, -0.0, rng.uniform(-1, 60)])
                )
                for _ in range(rng.choice([12] * 9 + [0, 7, 14]))
            ]
            if values and rng.random() < 0.1:
                values[rng.randrange(len(values))] = rng.choice([None, NAN])
            row = {
                "entity_id": entity,
                "model_name": model,
                "scored_at": datetime(2021, 1, 2 + rerun),
                "pred_cltv": values if rng.random() < 0.95 else None,
            }
            rows += [row] * rng.choice([1, 2])
    return rows


def _random_batch_losses(rng):
    rows = []
    for run in range(25):
        base_loss = 0.5
        for epoch in sorted(rng.sample(range(1, 16), rng.randrange(1, 15))):
            base_loss += rng.choice([-0.03125, 0, 0.03125, 0.03125])
            for phase in rng.sample(
                ["train", "val", "VAL"], rng.choice([1, 3, 3, 3, 3])
            ):
                for batch in (1, 2, 3):
                    loss = rng.choice(
                        [base_loss + batch / 8] * 30 + [None, NAN, 1e12, 1e-30]
                    )
                    row = {
                        "run_id": run,
                        "epoch_no": epoch,
                        "phase": phase,
                        "batch_no": batch,
                    }
                    row |= {
                        "batch_size": 64,
                        "loss": loss,
                        "logged_at": datetime(2021, 1, 1),
                    }
                    rows += [row] * rng.choice([1, 1, 2])
    return rows


def write_edge_case_tables(target, models_dir):
    """Write the edge-case tables, reusing the models in ``models_dir`` minus one feature range."""
    rng = random.Random(11)
    entities = [f"c{n:03d}" for n in range(110)] + ["C001", *EDGE_CASE_STRINGS]
    snapshots = [
        row for entity in [*entities[5:], None] for row in _random_history(rng, entity)
    ]
    # Skewed keys: one id with many distinct rows, and one with many duplicates of a few rows.
    dates = SPEC.history.dates
    snapshots += [_random_snapshot(rng, "crowd", rng.choice(dates)) for _ in range(700)]
    snapshots += [_random_snapshot(rng, "echo", day) for day in dates[:11]] * 60
    snapshots += [row | {"snapshot_time": None} for row in snapshots[:3]] * 2
    labelled = [*entities[:100], *entities[105:], "crowd", "echo"]
    tables = {
        "snapshots": snapshots,
        "outcomes": [
            row for entity in [*labelled, None] for row in _random_outcomes(rng, entity)
        ],
        "forecasts": [
            row
            for entity in [*entities[2:], "ghost"]
            for row in _random_forecasts(rng, entity)
        ],
        "batch_losses": _random_batch_losses(rng),
        "cohort_rules": [
            {
                "cohort_name": name,
                "initial_states": initial,
                "converted_states": converted,
            }
            for name, (initial, converted) in TRANSITION_RULES.items()
        ],
        "model_ranges": [
            row
            for row in read_rows(models_dir, "model_ranges")
            if row["feature"] != "mobile_03"
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return copy_tables(models_dir, target, **tables)
