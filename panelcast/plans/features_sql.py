"""DuckDB SQL reference queries for the encoding, scaling and embedding jobs."""

from panelcast.plans.inputs_sql import (
    CATEGORIES,
    ALL_CUSTOMERS_SPLIT,
    FILLED_CATEGORIES,
    SPEC,
    STEPS,
    STORED_BOUNDS,
    STORED_CODE,
    STORED_SCALED,
    USABLE_VALUE,
    VOCABULARY,
    WITH_BOUNDS,
    format_each,
)
from panelcast.plans.scoring_sql import INPUTS_FOR_ALL

_NUMERIC_VALUES = f"""unnest({list(SPEC.numerics)}) AS feature,
    unnest([{USABLE_VALUE}, {format_each("{0}", SPEC.behaviour)}]) AS x"""

_CODE_COLUMNS = format_each(STORED_CODE + " AS cat_{0}", SPEC.categories)

CATEGORY_VOCABULARY = f"""
WITH {ALL_CUSTOMERS_SPLIT}, {VOCABULARY}
SELECT feature, category, code, row_count, null_code FROM vocabulary"""

COLUMN_RANGES = f"""
WITH {ALL_CUSTOMERS_SPLIT},
measured AS (
    SELECT {_NUMERIC_VALUES} FROM train
    UNION ALL
    SELECT printf('label_%02d', horizon), label FROM labels JOIN splits USING (entity_id)
    WHERE split = 'train'
    UNION ALL
    SELECT unnest({[*SPEC.numerics, *SPEC.label_features]}), NULL
)
SELECT feature, count(x) AS value_count, min(x) AS min_value, max(x) AS max_value,
    coalesce(max(x) > min(x), false) AS scalable
FROM measured GROUP BY feature"""

SCALED_LABELS = f"""
WITH {ALL_CUSTOMERS_SPLIT},
bounded AS (
    SELECT *, min(label) FILTER (split = 'train') OVER (PARTITION BY horizon) AS min_value,
        max(label) FILTER (split = 'train') OVER (PARTITION BY horizon) AS max_value
    FROM splits JOIN labels USING (entity_id)
)
SELECT entity_id, split, horizon, label,
    coalesce((label - min_value) / nullif(max_value - min_value, 0), 0) AS scaled_label,
    min_value, max_value
FROM bounded"""

_FITTED_CODE = STORED_CODE.replace("model_codes", "vocabulary") + " AS cat_{0}"
_WITH_EVENT_TOTAL = f"""[{USABLE_VALUE}, {format_each("{0}", SPEC.behaviour)},
    list_sum([{format_each("{0}", SPEC.event_counts)}])::DOUBLE]"""

CHAINED_FEATURES = f"""
WITH {ALL_CUSTOMERS_SPLIT}, {VOCABULARY},
extremes AS (
    SELECT place, min(x) AS low, max(x) AS high
    FROM (
        SELECT unnest(xs) AS x, generate_subscripts(xs, 1) AS place
        FROM (SELECT {_WITH_EVENT_TOTAL} AS xs FROM train)
    ) GROUP BY place
),
bounds AS (SELECT list(low ORDER BY place) lows, list(high ORDER BY place) highs FROM extremes)
SELECT entity_id, snapshot_time, loaded_at, {format_each(_FITTED_CODE, SPEC.categories)},
    [coalesce((v[1] - v[2]) / nullif(v[3] - v[2], 0), 0)
        FOR v IN list_zip({_WITH_EVENT_TOTAL}, lows, highs)] AS scaled_features
FROM (SELECT *, {WITH_BOUNDS} FROM snapshots) r"""

ENCODED_SNAPSHOTS = f"""
WITH {STORED_BOUNDS},
scaled AS (SELECT *, {STORED_SCALED} AS numerics FROM (SELECT *, {WITH_BOUNDS} FROM snapshots))
SELECT entity_id, snapshot_time, loaded_at, numerics[1] AS cltv_30d,
    numerics[2:] AS scaled_features, {_CODE_COLUMNS}, {FILLED_CATEGORIES}
FROM scaled r"""

STORED_FIT_COVERAGE = f"""
WITH {STEPS},
judged AS (
    SELECT snapshot_time, feature, x IS NULL AS missing, x BETWEEN min_value AND max_value AS inside
    FROM (SELECT snapshot_time, {_NUMERIC_VALUES} FROM steps) LEFT JOIN model_ranges USING (feature)
    UNION ALL
    SELECT snapshot_time, feature, category IS NULL, code IS NOT NULL
    FROM (
        SELECT snapshot_time, unnest({list(SPEC.categories)}) AS feature,
            unnest([{CATEGORIES}]) AS category
        FROM steps
    ) LEFT JOIN model_codes USING (feature, category)
)
SELECT snapshot_time::DATE AS snapshot_date, feature, count(*) AS row_count,
    count(*) FILTER (missing) AS missing_count,
    count(*) FILTER (NOT missing AND inside IS NOT true) AS outside_count,
    outside_count / nullif(row_count - missing_count, 0) AS outside_share
FROM judged GROUP BY 1, 2"""

_TABLE_ROWS = f"""{STEPS},
coded AS (SELECT entity_id, snapshot_time, loaded_at, {_CODE_COLUMNS} FROM steps r),
table_rows AS (
    SELECT model_name, param_name, code, weights[code * dims[2] + 1:(code + 1) * dims[2]] AS v
    FROM (SELECT *, unnest(range(dims[1])) AS code FROM model_weights WHERE len(dims) = 2)
)"""

_EMBEDDED = "(SELECT v FROM activated WHERE param_name = 'emb_{0}' AND code = cat_{0})"

_ACTIVATED = f"""{_TABLE_ROWS},
capped AS (
    SELECT *, least(1, sqrt(len(v)) / sqrt(list_inner_product(v, v))) AS factor
    FROM table_rows WHERE model_name = 'cnn_12'
),
activated AS (
    SELECT param_name, code, [x * factor * tanh(ln(1 + exp(x * factor))) FOR x IN v] AS v
    FROM capped
)"""

CATEGORY_EMBEDDINGS = f"""
WITH {_ACTIVATED}
SELECT entity_id, snapshot_time, loaded_at, {format_each(_EMBEDDED, SPEC.categories, " || ")} AS embedding
FROM coded"""

SEQUENCE_EMBEDDINGS = f"""
WITH {_ACTIVATED},
padded AS (
    SELECT entity_id, step, {format_each("cat_seq[step][{1}] AS cat_{0}", SPEC.categories)}
    FROM (SELECT *, unnest(range(1, 13)) AS step FROM ({INPUTS_FOR_ALL}))
)
SELECT entity_id, list({format_each(_EMBEDDED, SPEC.categories, " || ")} ORDER BY step) AS embedding_seq
FROM padded GROUP BY entity_id"""

_BAG = """(
    SELECT [a.v[1] + b.v[1], a.v[2] + b.v[2], a.v[3] + b.v[3]]
    FROM bags a JOIN bags b USING (param_name)
    WHERE param_name = 'bag_{0}' AND a.code = cat_cc_{0} AND b.code = cat_dc_{0}
) AS {0}_vector"""

CATEGORY_BAGS = f"""
WITH {_TABLE_ROWS}, bags AS (SELECT * FROM table_rows WHERE model_name = 'bags')
SELECT entity_id, snapshot_time, loaded_at, {format_each(_BAG, ["source", "purpose"])} FROM coded"""
