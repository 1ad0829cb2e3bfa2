"""DuckDB reference queries for the report jobs."""

from panelcast.plans.inputs_sql import (
    CATEGORIES,
    COHORT_ROWS,
    LATEST_PREDICTIONS,
    ENDPOINTS,
    ALL_CUSTOMERS_SPLIT,
    FILLED_CATEGORIES,
    HISTORY,
    LABEL_DATES,
    METRICS,
    PAIRS,
    SPEC,
    USABLE_VALUE,
    format_each,
)

_SEGMENTED = f"""{PAIRS}, {ENDPOINTS},
segmented AS (
    SELECT model_name, entity_id, horizon, {LABEL_DATES}[horizon] AS label_date, y_true, y_pred,
        {FILLED_CATEGORIES}
    FROM pairs LEFT JOIN (SELECT *, fact_state AS business_funnel FROM ends) USING (entity_id)
)"""

FORECAST_PAIRS = f"WITH {_SEGMENTED} SELECT * FROM segmented"

PREDICTION_LABEL_TABLE = f"""
WITH {PAIRS}
SELECT model_name, entity_id,
    {format_each("if(isnan(pred_cltv[{1}]), NULL, pred_cltv[{1}]) AS {0}", SPEC.dated_columns("pred"))},
    {format_each("labels[{1}] AS {0}", SPEC.dated_columns("true"))}
FROM latest JOIN labelled USING (entity_id)"""

HORIZON_TOTALS = f"""
WITH {PAIRS}
SELECT model_name, horizon, count(*) AS entity_count,
    sum(y_true) AS sum_true_cltv, sum(y_pred) AS sum_pred_cltv,
    abs(sum(y_true) - sum(y_pred)) / nullif(sum(y_true), 0) AS total_percentage_error,
    avg((y_pred - y_true) ** 2) AS mse, avg(abs(y_pred - y_true)) AS mae,
    sum(abs(y_pred - y_true)) AS total_abs_error
FROM pairs GROUP BY 1, 2"""

EVALUATION_REPORT = f"""
WITH {_SEGMENTED},
levelled AS (
    SELECT *, unnest(['total', 'state', 'source']) AS report_level,
        unnest(['ALL', business_funnel, dc_source]) AS segment
    FROM segmented
)
SELECT model_name, horizon, report_level, segment, {METRICS} FROM levelled GROUP BY 1, 2, 3, 4"""

FUNNEL_REPORT = f"""
WITH {_SEGMENTED},
levelled AS (
    SELECT *, unnest(['total', 'state', 'state_cc', 'state_dc']) AS report_level,
        unnest(['ALL', business_funnel, business_funnel, business_funnel]) AS state,
        unnest(['ALL', 'ALL', cc_source, dc_source]) AS signup_source
    FROM segmented
)
SELECT model_name, horizon, report_level, state AS business_funnel, signup_source, {METRICS}
FROM levelled GROUP BY 1, 2, 3, 4, 5"""

METRICS_BY_CATEGORY = f"""
WITH {_SEGMENTED}
SELECT model_name, horizon, feature, category, {METRICS}
FROM segmented UNPIVOT (category FOR feature IN ({CATEGORIES})) GROUP BY 1, 2, 3, 4"""

METRICS_BY_COHORT = f"""
WITH {PAIRS}, {HISTORY}, {COHORT_ROWS}
SELECT cohort_name, model_name, horizon, {METRICS}
FROM pairs JOIN (SELECT DISTINCT cohort_name, entity_id FROM chosen) USING (entity_id)
GROUP BY 1, 2, 3"""

LIFETIME_VALUE_ERRORS = f"""
WITH {_SEGMENTED},
totals AS (
    SELECT model_name, entity_id, business_funnel, sum(y_true) AS y_true, sum(y_pred) AS y_pred
    FROM segmented GROUP BY 1, 2, 3 HAVING count(*) = 12
)
SELECT model_name, business_funnel, {METRICS} FROM totals GROUP BY 1, 2"""

MODEL_LEADERBOARD = f"""
WITH {PAIRS},
shared AS (
    SELECT *, abs(y_pred - y_true) AS miss, min(abs(y_pred - y_true)) OVER rivals AS least_miss
    FROM pairs WINDOW rivals AS (PARTITION BY entity_id, horizon)
    QUALIFY count(*) OVER rivals = (SELECT count(DISTINCT model_name) FROM forecasts)
),
measured AS (
    SELECT model_name, horizon, count(*) AS entity_count, sqrt(avg(miss ** 2)) AS rmse,
        avg(miss) AS mae, count(*) FILTER (miss = least_miss) AS wins
    FROM shared GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY horizon ORDER BY rmse, model_name)::INT AS model_rank
FROM measured"""

BASELINE_ERRORS = f"""
WITH {ALL_CUSTOMERS_SPLIT},
means AS (
    SELECT entity_id, coalesce(avg({USABLE_VALUE}), 0) AS y_pred FROM steps GROUP BY 1
)
SELECT split, horizon, last_state AS business_funnel, {METRICS}
FROM splits JOIN means USING (entity_id) JOIN ends USING (entity_id)
    JOIN (SELECT *, label AS y_true FROM labels) USING (entity_id)
GROUP BY 1, 2, 3"""

ALIGNMENT_COUNTS = f"""
WITH {PAIRS}, {ENDPOINTS},
everyone AS (
    SELECT entity_id, unnest((SELECT list(DISTINCT model_name) FROM forecasts)) AS model_name
    FROM (
        SELECT entity_id FROM history UNION SELECT entity_id FROM label_rows
        UNION SELECT entity_id FROM forecasts
    )
)
SELECT model_name,
    CASE WHEN step_count IS NULL THEN 'none' WHEN step_count < 12 THEN 'short'
        WHEN step_count = 12 THEN 'full' ELSE 'long' END AS history_status,
    l.labels IS NOT NULL AS labelled,
    CASE WHEN scored_at IS NULL THEN 'none'
        WHEN len(pred_cltv) = 12 AND len([p FOR p IN pred_cltv IF NOT isnan(p)]) = 12 THEN 'full'
        ELSE 'broken' END AS forecast_status,
    count(*) AS entity_count
FROM everyone LEFT JOIN ends USING (entity_id) LEFT JOIN labelled l USING (entity_id)
    LEFT JOIN latest USING (entity_id, model_name)
GROUP BY 1, 2, 3, 4"""

# Assigns each row of the ``placed`` CTE to a decile of predicted value.
_DECILES = """sorted AS (
    SELECT model_name, horizon, list(y_pred ORDER BY y_pred) AS p, count(*) - 1 AS top
    FROM placed GROUP BY 1, 2
),
cuts AS (
    SELECT model_name, horizon, list_sort(list_distinct([
        p[k * top // 10 + 1] + (p[(k * top + 9) // 10 + 1] - p[k * top // 10 + 1])
            * (k * top % 10 / 10)
        FOR k IN range(11)
    ])) AS edges
    FROM sorted
),
deciles AS (
    SELECT * EXCLUDE (edges), edges[bucket_no + 1] AS lower_edge,
        edges[least(bucket_no + 2, len(edges))] AS upper_edge
    FROM (
        SELECT *, len([e FOR e IN edges[2:] IF e < y_pred])::INT AS bucket_no
        FROM placed JOIN cuts USING (model_name, horizon)
    )
)"""

QUANTILE_BUCKETS = f"""
WITH {LATEST_PREDICTIONS}, placed AS (SELECT * FROM predictions), {_DECILES} SELECT * FROM deciles"""

DECILE_STATS = f"""
WITH {PAIRS}, placed AS (SELECT * FROM pairs), {_DECILES}
SELECT model_name, horizon, bucket_no, lower_edge, upper_edge, {METRICS}
FROM deciles GROUP BY 1, 2, 3, 4, 5"""

_MEAN_LOSS = """CASE WHEN NOT bool_or(isnan(loss)) FILTER (phase = '{0}')
    THEN list_avg(list(loss ORDER BY loss) FILTER (phase = '{0}')) END AS {0}_loss"""

EPOCH_LOSSES = f"""
SELECT run_id, epoch_no, {format_each(_MEAN_LOSS, ["train", "val"])},
    count(*) FILTER (phase = 'train') AS train_batches,
    count(*) FILTER (phase = 'val') AS val_batches
FROM (SELECT DISTINCT * FROM batch_losses) GROUP BY 1, 2"""

STOPPING_POINTS = f"""
WITH curves AS ({EPOCH_LOSSES}),
flagged AS (
    SELECT *, val_loss > lag(val_loss, 1) OVER run
        AND lag(val_loss, 1) OVER run > lag(val_loss, 2) OVER run
        AND lag(val_loss, 2) OVER run > lag(val_loss, 3) OVER run AS third_rise
    FROM curves WINDOW run AS (PARTITION BY run_id ORDER BY epoch_no)
),
stops AS (
    SELECT run_id, coalesce(min(epoch_no) FILTER (third_rise), max(epoch_no)) AS stop_epoch,
        count(*) FILTER (third_rise) > 0 AS stopped
    FROM flagged GROUP BY 1
)
SELECT run_id, stop_epoch, stopped,
    max(val_loss) FILTER (epoch_no = stop_epoch) AS final_val_loss,
    first(epoch_no ORDER BY val_loss, epoch_no) FILTER (val_loss IS NOT NULL) AS best_epoch,
    min(val_loss) AS best_val_loss
FROM stops JOIN curves USING (run_id) WHERE epoch_no <= stop_epoch GROUP BY 1, 2, 3"""
