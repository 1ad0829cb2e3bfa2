"""DuckDB reference queries for the cohort, sample and split jobs."""

from panelcast.plans.inputs_sql import (
    COHORTS_SPLIT,
    DAILY,
    ENDPOINTS,
    ALL_CUSTOMERS_SPLIT,
    HISTORY,
    HISTORY_DATES,
    PANEL_COLUMNS,
)

TRANSITION_COHORTS = f"""
WITH {COHORTS_SPLIT}
SELECT cohort_name, entity_id, count(DISTINCT snapshot_time::DATE) = 12 AS all_dates
FROM chosen GROUP BY ALL"""

TRANSITION_COUNTS = f"""
WITH {DAILY},
states AS (
    SELECT entity_id, snapshot_date, coalesce(business_funnel, 'UNKNOWN') AS state FROM daily
),
moves AS (
    SELECT coalesce(a.snapshot_date, b.snapshot_date - 30) AS from_date,
        coalesce(a.state, 'ABSENT') AS from_state, coalesce(b.state, 'ABSENT') AS to_state
    FROM states a FULL JOIN states b
        ON a.entity_id = b.entity_id AND a.snapshot_date + 30 = b.snapshot_date
)
SELECT from_date, from_state, to_state, count(*) AS entity_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_date, from_state) AS entity_share
FROM moves WHERE list_contains({HISTORY_DATES}[:11], from_date) GROUP BY 1, 2, 3"""

COHORT_VALUE_CURVES = f"""
WITH {COHORTS_SPLIT}
SELECT cohort_name, horizon, count(*) AS entity_count,
    count(*) FILTER (label > 0) AS paying_count, sum(label) AS label_sum, avg(label) AS mean_label,
    sum(sum(label)) OVER (PARTITION BY cohort_name ORDER BY horizon) / count(*) AS cumulative_mean
FROM splits JOIN labels USING (entity_id) GROUP BY 1, 2"""

SAMPLED_HISTORIES = f"""
WITH {HISTORY}
SELECT {PANEL_COLUMNS}, loaded_at,
    dense_rank() OVER (ORDER BY md5('3:' || entity_id), entity_id) AS draw_rank
FROM history QUALIFY draw_rank <= 120000"""

SEGMENT_SAMPLES = f"""
WITH {ENDPOINTS}
SELECT CASE fact_state WHEN 'ACTIVE_SUBSCRIBER' THEN 'subscriber' ELSE 'other' END AS segment,
    entity_id,
    row_number() OVER (PARTITION BY segment ORDER BY md5('3:' || entity_id), entity_id)::INT
        AS draw_rank,
    count(*) OVER (PARTITION BY segment) AS segment_size
FROM ends WHERE step_count <= 12
QUALIFY draw_rank <= CASE segment WHEN 'other' THEN 20000 ELSE 2000 END"""

ENTITY_SPLITS = (
    f"WITH {ALL_CUSTOMERS_SPLIT} SELECT entity_id, draw_rank, split FROM splits"
)

SPLIT_COUNTS = f"""
WITH {ALL_CUSTOMERS_SPLIT},
totals AS (
    SELECT entity_id, split, count(*) AS row_count, list_sum(any_value(labels)) AS total
    FROM chosen JOIN splits USING (entity_id) GROUP BY 1, 2
)
SELECT split, count(entity_id) AS entity_count, coalesce(sum(row_count), 0)::BIGINT AS row_count,
    count(*) FILTER (totals.row_count = 12) AS complete_count,
    count(*) FILTER (total > 0) AS paying_count, avg(total) AS mean_total_label
FROM (VALUES ('train'), ('val'), ('test')) names(split) LEFT JOIN totals USING (split)
GROUP BY split"""
