"""DuckDB SQL equivalents of the streaming output tables after all input has been processed."""

from wearwatch.plans.common_sql import (
    FAILURES,
    FINITE_SENSORS,
    format_each,
    rolling_statistics_sql,
    within_horizon,
)
from wearwatch.plans.scoring_sql import PREDICTED_VECTORS, REQUESTS
from wearwatch.schema import WINDOWS

STREAM_HISTORY = f"""
WITH judged AS (
    SELECT *, machine_id IS NOT NULL AND ts IS NOT NULL AND coalesce(ts > max(ts) OVER (
        PARTITION BY machine_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS accepted
    FROM (SELECT DISTINCT seq, machine_id, ts, {FINITE_SENSORS} FROM telemetry))
SELECT * EXCLUDE (accepted),
    IF(accepted, count(*) FILTER (accepted) OVER (PARTITION BY machine_id ORDER BY seq), NULL) AS reading_no,
    CASE WHEN NOT accepted THEN 'error' WHEN reading_no < 336 THEN 'warmup' ELSE 'ready' END AS status
FROM judged"""

STREAM_MACHINE_STATE = f"""
SELECT machine_id, reading_no AS n_accepted, count(*) FILTER (status = 'error') OVER machine AS n_rejected,
    ts AS last_ts, {format_each("{0}")}, min(ts) FILTER (status = 'ready') OVER machine AS ready_since
FROM ({STREAM_HISTORY}) WINDOW machine AS (PARTITION BY machine_id) QUALIFY reading_no = max(reading_no) OVER machine"""

STREAM_SENSOR_FEATURES = f"""
SELECT * EXCLUDE (reading_no)
FROM (SELECT machine_id, ts, reading_no, {rolling_statistics_sql("seq", WINDOWS)} FROM ({STREAM_HISTORY}) WHERE status != 'error')
WHERE reading_no % 3 = 0"""

STREAM_PREDICTION_COUNTS = f"""
SELECT r.machine_id, r.ts::DATE AS request_date, count(DISTINCT request_id) AS n_requests,
    count(*) FILTER (prediction IS NULL) AS n_invalid, count(prediction) AS n_predictions,
    count(*) FILTER (prediction = 1) AS n_alarms
FROM ({REQUESTS}) r LEFT JOIN ({PREDICTED_VECTORS}) USING (request_id)
WHERE r.machine_id IS NOT NULL AND r.ts IS NOT NULL GROUP BY ALL"""

STREAM_PREDICTION_OUTCOMES = f"""
SELECT request_id, vector_no, p.machine_id, p.ts, prediction, min(f.ts) AS failed_at, (count(f.ts) > 0)::INTEGER AS y_1
FROM ({PREDICTED_VECTORS}) p LEFT JOIN (FROM ({FAILURES}) WHERE code = 1) f
    ON p.machine_id = f.machine_id AND {within_horizon("p.ts", "f.ts")}
WHERE p.machine_id IS NOT NULL AND p.ts IS NOT NULL GROUP BY ALL"""
