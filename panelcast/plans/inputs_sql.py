"""Shared SQL fragments for the ``*_sql`` modules.

Those modules define each job's expected output for the default spec in plain DuckDB SQL. They
favour clarity over scalability, share no logic with the jobs, and serve as reference
implementations in the tests. Each input table must be registered as a view with the same name.
"""

from __future__ import annotations

from collections.abc import Iterable

from panelcast.spec import DEFAULT_SPEC as SPEC
from panelcast.spec import STATES


def format_each(template: str, items: Iterable, separator: str = ", ") -> str:
    """Format ``template`` with each item (``{0}``) and its 1-based index (``{1}``), then join."""
    return separator.join(
        template.format(item, index) for index, item in enumerate(items, 1)
    )


HISTORY_DATES = "[" + format_each("DATE '{0}'", SPEC.history.dates) + "]"
LABEL_DATES = "[" + format_each("DATE '{0}'", SPEC.labels.dates) + "]"
STATE_NAMES = str(list(STATES))
CATEGORIES = format_each("{0}", SPEC.categories)
FILLED_CATEGORIES = format_each("coalesce({0}, 'UNKNOWN') AS {0}", SPEC.categories)
USABLE_VALUE = "if(isnan(cltv_30d), NULL, cltv_30d)"
ORDER_BY_LATEST = "ORDER BY snapshot_time DESC, loaded_at DESC"

PANEL_COLUMNS = f"""entity_id, snapshot_time, cltv_30d, trial_count, signup_age,
    [{format_each("{0}", SPEC.event_counts)}] AS event_counts, {CATEGORIES}"""

HISTORY = f"""history AS (
    SELECT * FROM snapshots
    WHERE entity_id IS NOT NULL AND list_contains({HISTORY_DATES}, snapshot_time::DATE)
)"""

DISTINCT_HISTORY = "(SELECT DISTINCT * FROM history)"

STEPS = f"""{HISTORY},
steps AS (
    SELECT *,
        row_number() OVER (PARTITION BY entity_id ORDER BY snapshot_time, loaded_at) AS step_no,
        count(*) OVER (PARTITION BY entity_id) AS step_count
    FROM {DISTINCT_HISTORY}
)"""

ENDPOINTS = f"""{STEPS},
ends AS (
    SELECT entity_id, z.step_count,
        a.snapshot_time AS first_time, coalesce(a.business_funnel, 'UNKNOWN') AS first_state,
        z.snapshot_time AS last_time, coalesce(z.business_funnel, 'UNKNOWN') AS last_state,
        z.step_count < 12 AND first_state <> 'GROSS_NEW_USER' AS lapsed,
        CASE WHEN lapsed THEN 'NON_ACTIVE_USER' ELSE last_state END AS fact_state,
        z.country, z.cc_source, z.cc_purpose, z.dc_source, z.dc_purpose
    FROM steps a JOIN steps z USING (entity_id)
    WHERE a.step_no = 1 AND z.step_no = z.step_count
)"""

DAILY = f"""daily AS (
    SELECT *, snapshot_time::DATE AS snapshot_date FROM snapshots
    WHERE entity_id IS NOT NULL AND snapshot_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id, snapshot_time::DATE {ORDER_BY_LATEST}) = 1
)"""

LABELS = f"""label_rows AS (
    SELECT *, list_position({LABEL_DATES}, snapshot_time::DATE)::INT AS horizon FROM outcomes
    WHERE entity_id IS NOT NULL AND list_contains({LABEL_DATES}, snapshot_time::DATE)
),
labels AS (
    SELECT entity_id, horizon, CASE WHEN NOT isnan(amount) THEN amount ELSE 0 END AS label
    FROM (SELECT DISTINCT entity_id, unnest(range(1, 13))::INT AS horizon FROM label_rows)
    LEFT JOIN (SELECT entity_id, horizon, sum(cltv_30d) AS amount FROM label_rows GROUP BY ALL)
        USING (entity_id, horizon)
),
labelled AS (SELECT entity_id, list(label ORDER BY horizon) AS labels FROM labels GROUP BY ALL)"""

RULES = f"""rules AS (
    SELECT * FROM cohort_rules
    WHERE len(initial_states) > 0 AND len(converted_states) > 0 AND list_bool_and([
        coalesce(list_contains({STATE_NAMES}, s), false) FOR s IN initial_states || converted_states
    ])
)"""

# The next two fragments define ``chosen``, a dataset's history rows. Use after HISTORY and LABELS.
ALL_CUSTOMER_ROWS = """chosen AS (
    SELECT 'everyone' AS cohort_name, * FROM history JOIN labelled USING (entity_id)
)"""

COHORT_ROWS = f"""{RULES},
chosen AS (
    SELECT cohort_name, history.*, labels
    FROM history JOIN labelled USING (entity_id)
    JOIN rules ON CASE list_position({HISTORY_DATES}, snapshot_time::DATE)
        WHEN 1 THEN list_contains(initial_states, business_funnel)
        WHEN 2 THEN list_contains(converted_states, business_funnel)
        ELSE true END
    QUALIFY count(*) OVER (PARTITION BY cohort_name, entity_id) = 12
)"""

SPLITS = """splits AS (
    SELECT *,
        row_number() OVER (PARTITION BY cohort_name ORDER BY md5('3:' || entity_id), entity_id)
            AS draw_rank,
        count(*) OVER (PARTITION BY cohort_name) AS n,
        CASE WHEN draw_rank <= floor(0.7::DOUBLE * n) THEN 'train'
            WHEN draw_rank <= floor(0.8::DOUBLE * n) THEN 'val' ELSE 'test' END AS split
    FROM (SELECT DISTINCT cohort_name, entity_id FROM chosen)
),
train AS (SELECT * FROM chosen JOIN splits USING (cohort_name, entity_id) WHERE split = 'train')"""

ALL_CUSTOMERS_SPLIT = f"{ENDPOINTS},\n{LABELS},\n{ALL_CUSTOMER_ROWS},\n{SPLITS}"
COHORTS_SPLIT = f"{HISTORY},\n{LABELS},\n{COHORT_ROWS},\n{SPLITS}"

VOCABULARY = f"""vocabulary AS (
    SELECT cohort_name, feature, category, count(*) AS row_count,
        row_number() OVER (PARTITION BY cohort_name, feature ORDER BY count(*) DESC, category)::INT
            - 1 AS code,
        count(*) OVER (PARTITION BY cohort_name, feature)::INT AS null_code
    FROM (SELECT cohort_name, {CATEGORIES} FROM train)
        UNPIVOT (category FOR feature IN ({CATEGORIES}))
    GROUP BY cohort_name, feature, category
)"""

STORED_CODE = """coalesce(
    (SELECT code FROM model_codes WHERE feature = '{0}' AND category = r.{0}),
    (SELECT count(*) FROM model_codes WHERE feature = '{0}'))::INT"""

STORED_BOUNDS = f"""bounds AS (
    SELECT list(min_value ORDER BY n) AS lows, list(max_value ORDER BY n) AS highs
    FROM (VALUES {format_each("('{0}', {1})", SPEC.numerics)}) features(feature, n)
    LEFT JOIN model_ranges USING (feature)
)"""

# A row's numeric features, min-max scaled using ``bounds``, with missing values filled with 0.
STORED_SCALED = f"""[
    CASE WHEN NOT isnan(v[1]) AND v[3] <> v[2] THEN (v[1] - v[2]) / (v[3] - v[2]) ELSE 0 END
    FOR v IN list_zip([{format_each("{0}::DOUBLE", SPEC.numerics)}], lows, highs)
]"""

WITH_BOUNDS = "(SELECT lows FROM bounds) AS lows, (SELECT highs FROM bounds) AS highs"

LATEST_PREDICTIONS = """latest AS (
    SELECT * FROM forecasts
    QUALIFY row_number() OVER (PARTITION BY model_name, entity_id ORDER BY scored_at DESC) = 1
),
predictions AS (
    SELECT model_name, entity_id, horizon, pred_cltv[horizon] AS y_pred
    FROM (SELECT *, unnest(range(1, 13))::INT AS horizon FROM latest)
    WHERE NOT isnan(pred_cltv[horizon])
)"""

PAIRS = f"""{LABELS},
{LATEST_PREDICTIONS},
pairs AS (SELECT *, label AS y_true FROM predictions JOIN labels USING (entity_id, horizon))"""

METRICS = """count(*) AS entity_count, sum(y_true) AS label_sum, sum(y_pred) AS pred_sum,
    abs(sum(y_pred) - sum(y_true)) / nullif(sum(y_true), 0) AS total_error_percentage,
    sum(abs(y_pred - y_true)) AS total_abs_error,
    sqrt(avg((y_pred - y_true) ** 2)) AS rmse,
    avg(abs(y_pred - y_true)) AS avg_abs_error,
    abs(avg(y_pred) - avg(y_true)) / nullif(avg(y_true), 0) AS mape,
    sqrt(avg((y_pred - y_true) ** 2)) / nullif(avg(y_true), 0) AS normalized_rmse,
    avg(abs(y_pred - y_true)) / nullif(avg(y_true), 0) AS normalized_mae"""
