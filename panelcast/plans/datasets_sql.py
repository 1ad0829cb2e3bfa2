"""DuckDB SQL reference queries for the dataset and sequence jobs."""

from panelcast.plans.inputs_sql import (
    CATEGORIES,
    COHORTS_SPLIT,
    ALL_CUSTOMERS_SPLIT,
    FILLED_CATEGORIES,
    SPEC,
    USABLE_VALUE,
    VOCABULARY,
    format_each,
)

_CODE = """coalesce(
    (SELECT code FROM vocabulary v
        WHERE v.cohort_name = r.cohort_name AND feature = '{0}' AND category = r.{0}),
    (SELECT count(*) FROM vocabulary v WHERE v.cohort_name = r.cohort_name AND feature = '{0}')
)::INT AS cat_{0}"""

_PREPARED = f"""{VOCABULARY},
bounds AS (
    SELECT cohort_name, [{format_each("min({0})::DOUBLE", SPEC.behaviour)}] AS lows,
        [{format_each("max({0})::DOUBLE", SPEC.behaviour)}] AS highs
    FROM train GROUP BY cohort_name
),
prepared AS (
    SELECT cohort_name, entity_id, snapshot_time, cltv_30d, labels,
        {format_each(_CODE, SPEC.categories)}, {CATEGORIES},
        [(v[1] - v[2]) / nullif(v[3] - v[2], 0)
            FOR v IN list_zip([{format_each("{0}", SPEC.behaviour)}], lows, highs)] AS scaled_features,
        loaded_at, split
    FROM chosen r JOIN splits USING (cohort_name, entity_id) LEFT JOIN bounds USING (cohort_name)
)"""

_LOADED = f"""{ALL_CUSTOMERS_SPLIT}, {_PREPARED},
money AS (
    SELECT cohort_name, min({USABLE_VALUE}) AS low, max({USABLE_VALUE}) AS high,
        [{format_each("min(labels[{1}])", SPEC.label_features)}] AS lows,
        [{format_each("max(labels[{1}])", SPEC.label_features)}] AS highs
    FROM train GROUP BY cohort_name
),
loaded AS (
    SELECT entity_id, snapshot_time,
        coalesce(({USABLE_VALUE} - low) / nullif(high - low, 0), 0) AS cltv_30d, labels,
        {format_each("{0}", SPEC.code_columns)}, {FILLED_CATEGORIES},
        [coalesce(x, 0) FOR x IN scaled_features] AS scaled_features, loaded_at, split,
        [coalesce((v[1] - v[2]) / nullif(v[3] - v[2], 0), 0)
            FOR v IN list_zip(labels, lows, highs)] AS scaled_labels
    FROM (SELECT DISTINCT * FROM prepared) LEFT JOIN money USING (cohort_name)
)"""

_NULL_CODE = "(SELECT count(*)::INT FROM vocabulary WHERE feature = '{0}')"
_ORDER_BY_TIME = "ORDER BY snapshot_time, loaded_at"

_COLLECTED_STEPS = f"""{_LOADED},
gathered AS (
    SELECT entity_id, split, count(*) AS n, any_value(scaled_labels)::FLOAT[] AS scaled_labels,
        list([{format_each("{0}", SPEC.code_columns)}] {_ORDER_BY_TIME}) AS codes,
        list([cltv_30d] || scaled_features {_ORDER_BY_TIME})::FLOAT[][] AS numerics,
        first(business_funnel {_ORDER_BY_TIME}) AS first_state,
        last(struct_pack(snapshot_time, {CATEGORIES}) {_ORDER_BY_TIME}) AS fact
    FROM loaded GROUP BY entity_id, split HAVING count(*) <= 12
),
fillers AS (
    SELECT *,
        CASE WHEN n = 12 THEN 'complete' WHEN first_state = 'GROSS_NEW_USER' THEN 'new'
            ELSE 'lapsed' END AS disposition,
        repeat([repeat([0::FLOAT], 105)], 12 - n) AS zeros,
        repeat([[{format_each(_NULL_CODE, SPEC.categories)}]], 12 - n) AS null_codes,
        codes[1][:5] || [coalesce(
            (SELECT code FROM vocabulary
                WHERE feature = 'business_funnel' AND category = 'NON_ACTIVE_USER'),
            {_NULL_CODE.format("business_funnel")})] AS idle
    FROM gathered
),
kept AS (SELECT * FROM fillers WHERE disposition <> 'lapsed' OR n >= 10 OR split = 'test')"""

_CAT_SEQ = """CASE disposition WHEN 'lapsed' THEN [idle] || codes[2:] || repeat([idle], 12 - n)
    ELSE null_codes || codes END AS cat_seq"""

_FACTS = """scaled_labels, fact.snapshot_time, fact.country, fact.cc_source, fact.cc_purpose,
    fact.dc_source, fact.dc_purpose,
    CASE disposition WHEN 'lapsed' THEN 'NON_ACTIVE_USER' ELSE fact.business_funnel END
        AS business_funnel"""

NEW_TO_SUBSCRIBER_DATASET = f"""
WITH cohort_rules AS (
    SELECT 'new_to_subscriber' AS cohort_name, ['GROSS_NEW_USER'] AS initial_states,
        ['ACTIVE_SUBSCRIBER'] AS converted_states
), {COHORTS_SPLIT}, {_PREPARED}
SELECT * EXCLUDE (cohort_name) FROM prepared"""

RAGGED_DATASET = f"WITH {ALL_CUSTOMERS_SPLIT}, {_PREPARED} SELECT * EXCLUDE (cohort_name) FROM prepared"

COHORT_DATASETS = f"WITH {COHORTS_SPLIT}, {_PREPARED} SELECT * FROM prepared"

LOADED_DATASET = f"WITH {_LOADED} SELECT * FROM loaded"

PADDED_SEQUENCES = f"""
WITH {_COLLECTED_STEPS}
SELECT entity_id, split, disposition, {_CAT_SEQ}, zeros || numerics AS num_seq, {_FACTS}
FROM kept WHERE fact.business_funnel <> 'ACTIVE_SUBSCRIBER'"""

SEQUENCES_WITHOUT_VALUE = f"""
WITH {_COLLECTED_STEPS}
SELECT entity_id, split, disposition, {_CAT_SEQ},
    [step[2:] FOR step IN zeros || numerics] AS num_seq, {_FACTS}
FROM kept WHERE fact.business_funnel <> 'ACTIVE_SUBSCRIBER' OR split = 'test'"""

ALIGNED_SEQUENCES = f"""
WITH {_COLLECTED_STEPS}
SELECT entity_id, split, disposition,
    CASE disposition WHEN 'lapsed' THEN codes || repeat([idle], 12 - n)
        ELSE null_codes || codes END AS cat_seq,
    CASE disposition WHEN 'lapsed' THEN numerics || zeros ELSE zeros || numerics END AS num_seq,
    {_FACTS}
FROM kept"""

EXCLUSION_COUNTS = f"""
WITH {ALL_CUSTOMERS_SPLIT}
SELECT split,
    CASE WHEN step_count > 12 THEN 'too_long'
        WHEN last_state = 'ACTIVE_SUBSCRIBER' THEN 'excluded_state'
        WHEN step_count = 12 THEN 'complete'
        WHEN first_state = 'GROSS_NEW_USER' THEN 'new'
        WHEN step_count <= 9 AND split <> 'test' THEN 'lapsed_short'
        ELSE 'lapsed' END AS disposition,
    count(*) AS entity_count, sum(step_count)::BIGINT AS step_count
FROM splits JOIN ends USING (entity_id) GROUP BY 1, 2"""
