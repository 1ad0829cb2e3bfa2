"""DuckDB reference queries for the input features of the stored models."""

from panelcast.plans.inputs_sql import (
    DISTINCT_HISTORY,
    ENDPOINTS,
    ORDER_BY_LATEST,
    SPEC,
    STORED_BOUNDS,
    STORED_CODE,
    STORED_SCALED,
    WITH_BOUNDS,
    format_each,
)

_NULL_CODE = "(SELECT count(*)::INT FROM model_codes WHERE feature = '{0}')"

MODEL_INPUTS = f"""
WITH {ENDPOINTS}, {STORED_BOUNDS},
encoded AS (
    SELECT entity_id, step_no, {STORED_SCALED} AS numerics,
        [{format_each(STORED_CODE, SPEC.categories)}] AS codes
    FROM (SELECT *, {WITH_BOUNDS} FROM steps WHERE step_count <= 12) r
),
gathered AS (
    SELECT entity_id, 12 - count(*) AS missing, list(numerics ORDER BY step_no) AS numerics,
        list(codes ORDER BY step_no) AS codes
    FROM encoded GROUP BY 1
),
fillers AS (
    SELECT *, [{format_each(_NULL_CODE, SPEC.categories)}] AS null_codes,
        codes[1][:5] || [coalesce(
            (SELECT code FROM model_codes
                WHERE feature = 'business_funnel' AND category = 'NON_ACTIVE_USER'),
            {_NULL_CODE.format("business_funnel")})] AS idle
    FROM gathered
)
SELECT entity_id, step_count::INT AS step_count, fact_state AS business_funnel,
    CASE WHEN lapsed THEN [idle] || codes[2:] || repeat([idle], missing)
        ELSE repeat([null_codes], missing) || codes END AS cat_seq,
    repeat([repeat([0::DOUBLE], 105)], missing) || numerics AS num_seq
FROM fillers JOIN ends USING (entity_id)"""

_DAILY_IF_TOO_LONG = f"""(
    SELECT * FROM {DISTINCT_HISTORY}
    QUALIFY count(*) OVER (PARTITION BY entity_id) <= 12
        OR row_number() OVER (PARTITION BY entity_id, snapshot_time::DATE {ORDER_BY_LATEST}) = 1
)"""

INPUTS_FOR_ALL = MODEL_INPUTS.replace(DISTINCT_HISTORY, _DAILY_IF_TOO_LONG)
