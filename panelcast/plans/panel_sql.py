"""DuckDB reference queries for the panel jobs."""

from panelcast.plans.inputs_sql import (
    CATEGORIES,
    DAILY,
    ENDPOINTS,
    FILLED_CATEGORIES,
    HISTORY,
    HISTORY_DATES,
    LABEL_DATES,
    LABELS,
    ORDER_BY_LATEST,
    PANEL_COLUMNS,
    SPEC,
    STATE_NAMES,
    STEPS,
    USABLE_VALUE,
    format_each,
)

HISTORY_PANEL = f"""
SELECT {PANEL_COLUMNS} FROM snapshots WHERE list_contains({HISTORY_DATES}, snapshot_time::DATE)"""

LABEL_DATE_OUTCOMES = f"""
SELECT entity_id, snapshot_time, cltv_30d FROM outcomes
WHERE list_contains({LABEL_DATES}, snapshot_time::DATE)"""

SNAPSHOT_AUDIT = f"""
WITH copies AS (SELECT *, count(*) AS copies FROM snapshots GROUP BY ALL),
versions AS (
    SELECT *, count(*) OVER (PARTITION BY entity_id, snapshot_time::DATE) AS versions FROM copies
)
SELECT snapshot_time::DATE AS snapshot_date,
    coalesce(list_contains({HISTORY_DATES}, snapshot_time::DATE), false) AS is_history,
    sum(copies)::BIGINT AS row_count,
    sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (entity_id IS NULL) AS null_ids,
    count(DISTINCT entity_id) AS entity_count,
    count(DISTINCT entity_id) FILTER (versions > 1) AS restated_entities,
    count(*) FILTER (list_contains({STATE_NAMES}, business_funnel) IS NOT true) AS bad_states,
    count(*) FILTER (cltv_30d IS NULL OR isnan(cltv_30d)) AS missing_values
FROM versions GROUP BY 1, 2"""

MERGED_PANEL = (
    f"WITH {DAILY} SELECT {PANEL_COLUMNS}, loaded_at, snapshot_date FROM daily"
)

FACT_TABLE = f"""
WITH {HISTORY}
SELECT entity_id, snapshot_time, {FILLED_CATEGORIES} FROM history
QUALIFY row_number() OVER (PARTITION BY entity_id {ORDER_BY_LATEST}) = 1"""

LABEL_MATRIX = f"""
WITH {LABELS}
SELECT entity_id, {format_each("labels[{1}] AS {0}", SPEC.dated_columns("label"))} FROM labelled"""

HISTORY_COMPLETENESS = f"""
WITH {ENDPOINTS}, {LABELS},
seen AS (
    SELECT entity_id, count(*) AS row_count, list(DISTINCT snapshot_time::DATE) AS dates
    FROM history GROUP BY ALL
)
SELECT entity_id, row_count, step_count AS distinct_rows, len(dates)::INT AS date_count,
    row_count = 12 AS complete_by_rows, len(dates) = 12 AS complete_by_dates,
    list_min([d FOR d IN {HISTORY_DATES} IF NOT list_contains(dates, d)]) AS first_missing_date,
    entity_id IN (SELECT entity_id FROM label_rows) AS labelled
FROM seen JOIN ends USING (entity_id)"""

HISTORY_ENDPOINTS = f"""
WITH {ENDPOINTS}
SELECT entity_id, step_count, first_time, first_state, last_time, last_state, lapsed, fact_state
FROM ends"""

ORDERED_PANEL = f"""
WITH {STEPS}
SELECT row_number() OVER (ORDER BY step_count DESC, entity_id, step_no) AS row_no,
    step_count::INT AS step_count, step_no::INT AS step_no, {PANEL_COLUMNS}, loaded_at
FROM steps WHERE step_count <= 12"""

RAW_SEQUENCES = f"""
WITH {STEPS}
SELECT entity_id, count(*)::INT AS step_count,
    list(snapshot_time ORDER BY step_no) AS time_seq,
    list([{USABLE_VALUE}, {format_each("{0}", SPEC.behaviour)}] ORDER BY step_no) AS num_seq,
    list([{CATEGORIES}] ORDER BY step_no) AS cat_seq
FROM steps WHERE step_count <= 12 GROUP BY entity_id"""
