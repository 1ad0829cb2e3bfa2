"""Panel specification: calendars, feature columns and lifecycle states."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

ENTITY = "entity_id"
TIME = "snapshot_time"
LOADED_AT = "loaded_at"
DATE = "snapshot_date"
COHORT = "cohort_name"
SPLIT = "split"
MODEL = "model_name"
HORIZON = "horizon"

# Deduplication key for snapshot rows.
ROW_KEY = (ENTITY, TIME, LOADED_AT)

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")

# Customer lifecycle states.
NON_ACTIVE = "NON_ACTIVE_USER"
ACTIVE = "ACTIVE_USER"
SUBSCRIBER = "ACTIVE_SUBSCRIBER"
PAST_SUBSCRIBER = "PAST_SUBSCRIBER"
NEW = "GROSS_NEW_USER"
STATES = (NON_ACTIVE, ACTIVE, SUBSCRIBER, PAST_SUBSCRIBER, NEW)

# Placeholder for missing categories in reports.
UNKNOWN = "UNKNOWN"

# Number of event count columns per event type.
EVENT_KINDS = {
    "desktop": 15,
    "mobile": 16,
    "download": 21,
    "service": 9,
    "visit": 26,
    "page": 15,
}


@dataclass(frozen=True)
class Calendar:
    """A series of ``count`` dates, ``period_days`` apart, starting on ``first``."""

    first: date
    count: int = 12
    period_days: int = 30

    def __post_init__(self):
        if type(self.first) is not date:
            raise ValueError(f"a calendar starts on a date, not on {self.first!r}")
        if self.count < 1 or self.period_days < 1:
            raise ValueError(
                "a calendar needs at least one date and a period of at least a day"
            )

    @property
    def dates(self) -> tuple[date, ...]:
        return tuple(
            self.first + timedelta(self.period_days * n) for n in range(self.count)
        )

    @property
    def last(self) -> date:
        return self.dates[-1]

    def shifted(self, periods: int) -> Calendar:
        return replace(self, first=self.first + timedelta(self.period_days * periods))


@dataclass(frozen=True)
class PanelSpec:
    """Calendars and column roles shared by all jobs.

    ``value`` is the monetary column to forecast; ``measures`` and ``event_counts`` are the other
    numeric features, stored as the Spark type ``count_type``; ``state`` is the categorical column
    for the lifecycle state. Each of the ``product_lines`` has its signup source in the categorical
    column ``<line>_source``. A lapsed history needs at least ``min_lapsed_steps`` steps to be used
    for training. ``seed`` makes all sampling, splitting and random draws reproducible.
    """

    history: Calendar = Calendar(date(2020, 2, 6))
    labels: Calendar = Calendar(date(2021, 1, 1))
    value: str = "cltv_30d"
    measures: tuple[str, ...] = ("trial_count", "signup_age")
    event_counts: tuple[str, ...] = tuple(
        f"{event_type}_{n:02d}"
        for event_type, count in EVENT_KINDS.items()
        for n in range(1, count + 1)
    )
    count_type: str = "int"
    categories: tuple[str, ...] = (
        "country",
        "cc_source",
        "cc_purpose",
        "dc_source",
        "dc_purpose",
        "business_funnel",
    )
    state: str = "business_funnel"
    product_lines: tuple[str, ...] = ("cc", "dc")
    min_lapsed_steps: int = 10
    seed: int = 3

    def __post_init__(self):
        for name in (self.state, *self.source_columns.values()):
            if name not in self.categories:
                raise ValueError(f"{name!r} must be one of the categories")
        if len(set(self.features)) != len(self.features):
            raise ValueError("a column can have only one role")
        if self.labels.first < self.history.last:
            raise ValueError("labels cannot start before the last history date")

    @property
    def steps(self) -> int:
        return self.history.count

    @property
    def horizons(self) -> int:
        return self.labels.count

    @property
    def numerics(self) -> tuple[str, ...]:
        return (self.value, *self.behaviour)

    @property
    def behaviour(self) -> tuple[str, ...]:
        """The numeric feature columns, excluding the current value."""
        return (*self.measures, *self.event_counts)

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numerics, *self.categories)

    @property
    def code_columns(self) -> tuple[str, ...]:
        return tuple(code_column(name) for name in self.categories)

    @property
    def source_columns(self) -> dict[str, str]:
        return {line: f"{line}_source" for line in self.product_lines}

    @property
    def label_features(self) -> tuple[str, ...]:
        """The feature names used to store each horizon's scaling range."""
        return tuple(f"label_{h:02d}" for h in range(1, self.horizons + 1))

    def at_origin(self, origin: date) -> PanelSpec:
        """Return a copy whose history ends and whose labels start on ``origin``."""
        history = replace(
            self.history, first=self.history.first + (origin - self.history.last)
        )
        return replace(self, history=history, labels=replace(self.labels, first=origin))

    def dated_columns(self, prefix: str) -> tuple[str, ...]:
        """Return one column name per horizon, such as ``label_cltv_2021_01_01``."""
        return tuple(f"{prefix}_cltv_{day:%Y_%m_%d}" for day in self.labels.dates)


@dataclass(frozen=True)
class Transition:
    """A cohort rule: an ``initial`` state on one snapshot date, a ``converted`` one on the next."""

    name: str
    initial: tuple[str, ...]
    converted: tuple[str, ...]

    def __post_init__(self):
        if not self.initial or not self.converted:
            raise ValueError(f"cohort {self.name!r} has an empty list of states")
        unknown_states = [
            state for state in (*self.initial, *self.converted) if state not in STATES
        ]
        if unknown_states:
            raise ValueError(
                f"cohort {self.name!r} names unknown states: {unknown_states}"
            )


def code_column(category: str) -> str:
    return f"cat_{category}"


DEFAULT_SPEC = PanelSpec()
NEW_TO_SUBSCRIBER = Transition("new_to_subscriber", (NEW,), (SUBSCRIBER,))

# Cohort name for datasets and feature fits that are not tied to a transition.
EVERYONE = "everyone"
