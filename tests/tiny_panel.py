"""A test panel with four weekly steps, two horizons, and column names that require quoting."""

from datetime import date

from panelcast.runtime.bounded import create_local_dataframe
from panelcast.sources.tables import table_path, table_schemas
from panelcast.spec import Calendar, PanelSpec
from tests.awkward_tables import midnight

TINY_SPEC = PanelSpec(
    history=Calendar(date(2024, 1, 1), count=4, period_days=7),
    labels=Calendar(date(2024, 1, 29), count=2, period_days=7),
    value="net value",
    measures=("age.weeks",),
    event_counts=("page:sign-in", "order"),
    categories=("home.land", "life-stage"),
    state="life-stage",
    product_lines=(),
    min_lapsed_steps=3,
    seed=5,
)


def history(entity, states, values=None, country="x", clicks=0):
    """Build one snapshot per state, starting on the first date. Values default to 1, 2, 3 and so on."""
    values = values or range(1, len(states) + 1)
    return [
        (
            entity,
            midnight(day),
            float(value),
            age,
            clicks,
            0,
            country,
            state,
            midnight(day),
        )
        for age, (day, state, value) in enumerate(
            zip(TINY_SPEC.history.dates, states, values)
        )
    ]


def outcomes(entity, amounts):
    days = map(midnight, TINY_SPEC.labels.dates)
    return [(entity, day, float(amount), day) for day, amount in zip(days, amounts)]


def frame(spark, table_name, rows):
    return create_local_dataframe(spark, rows, table_schemas(TINY_SPEC)[table_name])


def write_tables(spark, data_dir, **tables):
    """Append each table's rows to its Parquet directory and return the base path."""
    for table_name, rows in tables.items():
        frame(spark, table_name, rows).write.parquet(
            table_path(str(data_dir), table_name), mode="append"
        )
    return str(data_dir)
