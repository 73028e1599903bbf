"""DuckDB SQL equivalents of the jobs in ``scoring``."""

from wearwatch.ml.requests import INVALID_BODY
from wearwatch.plans.common_sql import (
    FAILURES,
    MODELS,
    format_each,
    margin,
    production_scores_sql,
    hours_between,
    within_horizon,
)
from wearwatch.plans.features_sql import TRAINING_TABLE
from wearwatch.plans.training_sql import (
    COMPLETE_ROWS,
    FEATURE_MATRIX,
    complete_rows_sql,
)
from wearwatch.schema import FEATURES

_FEATURE_LIST = f"[{format_each('{0}::DOUBLE', FEATURES)}]"


def fleet_scores_sql(training_query: str) -> str:
    """Build a query that scores the complete rows of a training table with the production model."""
    return production_scores_sql(complete_rows_sql(training_query), _FEATURE_LIST)


_FLEET_SCORES = fleet_scores_sql(TRAINING_TABLE)

# Deduplicated requests with their parsed feature vectors (null for invalid requests).
REQUESTS = f"""
WITH members AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS lists
    FROM (SELECT DISTINCT * FROM score_requests)),
numbers AS (
    SELECT *, list_transform(lists, lambda one: list_transform(json_extract(one, '$[*]'),
        lambda x: CASE WHEN json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(x AS DOUBLE) END)) AS parsed
    FROM members)
SELECT request_id, machine_id, ts,
    CASE WHEN list_bool_and(list_transform(parsed,
        lambda one: len(one) = 37 AND len(list_filter(one, lambda x: isfinite(x))) = 37)) THEN parsed END AS vectors
FROM numbers"""

_VECTORS = f"""
SELECT request_id, machine_id, ts, generate_subscripts(vectors, 1)::INTEGER AS vector_no, unnest(vectors) AS vector
FROM ({REQUESTS})"""

PREDICTED_VECTORS = production_scores_sql(_VECTORS, "vector")

BATCH_PREDICT = f"SELECT machine_id, ts, model_version, probability, prediction FROM ({_FLEET_SCORES})"

FLEET_RISK_RANKING = f"""
SELECT machine_id, ts, model, age, probability, prediction,
    row_number() OVER (ORDER BY margin DESC, machine_id) AS risk_rank
FROM (FROM ({_FLEET_SCORES}) QUALIFY ts = max(ts) OVER (PARTITION BY machine_id))"""

DECODE_REQUESTS = f"""
SELECT request_id, coalesce(vector_no, 0) AS vector_no, vector_no IS NOT NULL AS valid, r.machine_id,
    strftime(r.ts, '%m/%d/%Y %H:%M:%S') AS stamp,
    {", ".join(f"vector[{index}] AS {name}" for index, name in enumerate(FEATURES, start=1))}
FROM ({REQUESTS}) r LEFT JOIN ({_VECTORS}) USING (request_id)"""

ANSWER_REQUESTS = f"""
SELECT request_id, count(prediction)::INTEGER AS n_predictions,
    '{{"result": [' || string_agg(prediction::VARCHAR, ', ' ORDER BY vector_no) || ']}}' AS result_json,
    IF(count(prediction) = 0, '{{"error":"{INVALID_BODY}"}}', NULL) AS error_json
FROM ({REQUESTS}) LEFT JOIN ({PREDICTED_VECTORS}) USING (request_id) GROUP BY request_id"""

HOLDOUT_REPORT = f"""
SELECT class_label, count(*) FILTER (y_1 = class_label) AS n_actual,
    count(*) FILTER (prediction = class_label) AS n_predicted, count(*) FILTER (y_1 = prediction) AS n_correct,
    n_correct / nullif(n_predicted, 0) AS precision_rate, n_correct / nullif(n_actual, 0) AS recall_rate,
    2 * n_correct / nullif(n_actual + n_predicted, 0) AS f1
FROM (VALUES (0), (1)) classes(class_label)
LEFT JOIN (FROM ({_FLEET_SCORES}) WHERE ts > TIMESTAMP '2015-10-15') ON class_label IN (y_1, prediction)
GROUP BY class_label"""

BACKTEST_MODELS = f"""
WITH scored AS (
    SELECT model_version, y_1, ({margin(_FEATURE_LIST)} > 0)::INTEGER AS prediction
    FROM ({COMPLETE_ROWS}) JOIN ({MODELS}) ON created_at <= ts
    QUALIFY row_number() OVER (PARTITION BY machine_id, ts ORDER BY created_at DESC, model_version DESC) = 1)
SELECT model_version, count(*) AS n_rows, sum(y_1)::BIGINT AS positives, sum(prediction)::BIGINT AS alarms,
    sum(y_1 * prediction)::BIGINT AS hits, avg((y_1 = prediction)::INTEGER) AS accuracy
FROM scored GROUP BY model_version"""

FAILURE_WARNINGS = f"""
SELECT f.machine_id, f.ts, count(s.ts) AS scored_rows, count(*) FILTER (prediction = 1) AS alarms,
    max(probability) AS top_probability, {hours_between("min(s.ts) FILTER (prediction = 1)", "f.ts")} AS lead_hours
FROM ({FAILURES}) f LEFT JOIN ({_FLEET_SCORES}) s ON f.machine_id = s.machine_id AND {within_horizon("s.ts", "f.ts")}
WHERE code = 1 GROUP BY f.machine_id, f.ts"""

_MOMENTS = f"""
SELECT feature, avg(value) AS {{side}}_mean, stddev_pop(value) AS {{side}}_sd
FROM {{side}} UNPIVOT (value FOR feature IN ({", ".join(FEATURES)})) GROUP BY feature"""

REQUEST_FEATURE_DRIFT = f"""
WITH train AS (FROM ({FEATURE_MATRIX}) WHERE split = 'train'), request AS ({DECODE_REQUESTS})
SELECT *, (request_mean - train_mean) / nullif(train_sd, 0) AS shift
FROM (SELECT unnest({list(FEATURES)}) AS feature)
LEFT JOIN ({_MOMENTS.format(side="train")}) USING (feature)
LEFT JOIN ({_MOMENTS.format(side="request")}) USING (feature)"""
