"""A small synthetic panel dataset with a signal that a forecaster can learn in a few epochs."""

import random

from panelcast.operators.training import TrainingSettings
from panelcast.spec import ACTIVE, NEW, SUBSCRIBER
from tests import tiny_panel
from tests.brute_force import md5
from tests.tiny_panel import TINY_SPEC

FAST_SETTINGS = TrainingSettings(max_epochs=3, batch_size=16, shard_rows=50)

CUSTOMERS = [f"c{n}" for n in range(400)]
HOLDOUT_CUSTOMERS = set(
    sorted(CUSTOMERS, key=lambda entity: md5(TINY_SPEC.seed, entity))[320:]
)


def write_synthetic_tables(
    spark, output_dir, alter_values=lambda _, x: x, alter_labels=lambda _, y: y
):
    """Write tables for synthetic customers whose labels depend only on their last two values."""
    rng = random.Random(7)
    snapshots = []
    outcomes = []
    for i, entity in enumerate(CUSTOMERS):
        values = [rng.randrange(100) for _ in range(4)]
        states = [NEW, SUBSCRIBER, ACTIVE, ACTIVE] if i % 2 else [ACTIVE] * 4
        country = rng.choice(["x", "y", None])
        clicks = rng.choice([None, 0, 1, 5])
        snapshots += tiny_panel.history(
            entity, states, alter_values(i, values), country, clicks
        )
        outcomes += tiny_panel.outcomes(
            entity, alter_labels(entity, [values[3], sum(values[2:])])
        )
    rules = [
        ("joins", [NEW], [SUBSCRIBER]),
        ("stays", [ACTIVE], [ACTIVE]),
        ("no", [NEW], [NEW]),
    ]
    return tiny_panel.write_tables(
        spark, output_dir, snapshots=snapshots, outcomes=outcomes, cohort_rules=rules
    )
