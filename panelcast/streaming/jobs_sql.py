"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from panelcast.plans.inputs_sql import (
    DAILY,
    FILLED_CATEGORIES,
    LABELS,
    ORDER_BY_LATEST,
    PANEL_COLUMNS,
    RULES,
    USABLE_VALUE,
)

LANDED_SNAPSHOTS = f"""
SELECT DISTINCT {PANEL_COLUMNS}, loaded_at, snapshot_time::DATE AS snapshot_date
FROM snapshots WHERE entity_id IS NOT NULL AND snapshot_time IS NOT NULL"""

LABEL_LEDGER = f"""
WITH {LABELS}
SELECT entity_id, horizon, label, count(*) AS row_count, max(loaded_at) AS last_loaded_at
FROM label_rows JOIN labels USING (entity_id, horizon) GROUP BY 1, 2, 3"""

LATEST_FACTS = f"""
WITH {DAILY}
SELECT entity_id, snapshot_time, loaded_at, {USABLE_VALUE} AS cltv_30d, {FILLED_CATEGORIES}
FROM daily QUALIFY row_number() OVER (PARTITION BY entity_id {ORDER_BY_LATEST}) = 1"""

DETECTED_TRANSITIONS = f"""
WITH {DAILY}, {RULES}
SELECT cohort_name, b.entity_id, b.snapshot_date,
    a.business_funnel AS from_state, b.business_funnel AS to_state
FROM daily a JOIN daily b ON a.entity_id = b.entity_id AND a.snapshot_date + 30 = b.snapshot_date
JOIN rules ON list_contains(initial_states, a.business_funnel)
    AND list_contains(converted_states, b.business_funnel)"""
