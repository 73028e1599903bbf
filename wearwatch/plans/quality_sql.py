"""DuckDB SQL equivalents of the jobs in ``quality``."""

from wearwatch.plans.common_sql import EVENTS, READING_TIMES, READINGS, format_each

CHECK_FEATURE_FILES = r"""
WITH lines AS (
    SELECT file_name, len(string_split(line_text, ',')) AS width,
        line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header
    FROM feature_lines WHERE NOT regexp_full_match(line_text, '[\t-\r ]*'))
SELECT file_name, (max(width - 1) FILTER (is_header))::INTEGER AS feature_columns,
    coalesce(feature_columns = 37, false) AS passed,
    count(*) FILTER (NOT is_header) AS n_records, count(*) FILTER (NOT is_header AND width != 38) AS bad_records
FROM (SELECT DISTINCT file_name FROM feature_lines) LEFT JOIN lines USING (file_name) GROUP BY file_name"""

CHECK_JOIN_KEYS = f"""
SELECT table_name, machine_id, ts, code, count(*) AS n_rows FROM (
    SELECT 'telemetry' AS table_name, machine_id, ts, NULL::INTEGER AS code FROM telemetry WHERE ts IS NOT NULL
    UNION ALL SELECT IF(kind = 'm', 'maintenance', 'failures'), machine_id, ts, code FROM ({EVENTS})
        WHERE kind != 'e' AND ts IS NOT NULL AND code IS NOT NULL
    UNION ALL SELECT 'machines', machine_id, NULL, NULL FROM machines)
WHERE machine_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

RECONCILE_MAINTENANCE = f"""
WITH counted AS (
    SELECT kind, machine_id, ts, code, count(*) AS n FROM ({EVENTS})
    WHERE machine_id IS NOT NULL AND ts IS NOT NULL AND code IS NOT NULL GROUP BY ALL)
SELECT machine_id, ts, code,
    CASE WHEN f.n IS NULL THEN 'left_only' WHEN m.n IS NULL THEN 'right_only' ELSE 'both' END AS side,
    coalesce(m.n, 0) AS maintenance_rows, coalesce(f.n, 0) AS failure_rows,
    maintenance_rows <= 1 AND failure_rows <= 1 AS one_to_one
FROM (FROM counted WHERE kind = 'm') m FULL JOIN (FROM counted WHERE kind = 'f') f USING (machine_id, ts, code)"""

UNMATCHED_EVENTS = f"""
WITH times AS (SELECT *, true AS met FROM ({READING_TIMES})),
service AS (SELECT machine_id, min(ts) AS first_ts, max(ts) AS last_ts FROM times GROUP BY machine_id)
SELECT kind, machine_id, ts, code,
    CASE WHEN machine_id IS NULL OR ts IS NULL THEN 'no_key'
        WHEN code IS NULL OR code NOT BETWEEN 1 AND 4 THEN 'bad_code'
        WHEN first_ts IS NULL THEN 'no_readings'
        WHEN ts < first_ts OR ts > last_ts THEN 'outside_service'
        WHEN met IS NULL THEN 'between_readings' END AS reason
FROM ({EVENTS}) LEFT JOIN service USING (machine_id) LEFT JOIN times USING (machine_id, ts)
WHERE reason IS NOT NULL"""

MACHINE_COVERAGE = f"""
WITH gaps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY machine_id ORDER BY ts)) AS gap
    FROM ({READING_TIMES}))
SELECT machine_id, count(listed) > 0 AS registered, count(ts) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
    max(gap) // 3600000000 AS longest_gap_hours
FROM gaps FULL JOIN (SELECT machine_id, true AS listed FROM machines) USING (machine_id) GROUP BY machine_id"""

REPORTING_TIMES = "SELECT ts, count(DISTINCT machine_id) AS n_machines FROM telemetry WHERE ts IS NOT NULL GROUP BY ts"

LATEST_READINGS = f"""
SELECT machine_id, ts, (row_number() OVER (PARTITION BY machine_id ORDER BY ts DESC))::INTEGER AS recency, {format_each("{0}")}
FROM ({READINGS}) QUALIFY recency <= 336"""

FIRST_MACHINES = (
    f"SELECT * FROM ({READINGS}) QUALIFY dense_rank() OVER (ORDER BY machine_id) <= 2"
)

MACHINE_PERIOD_ERRORS = """
SELECT machine_id, ts, CASE error_id WHEN 'volt' THEN 'error1' WHEN 'rotate' THEN 'error2'
    WHEN 'pressure' THEN 'error3' WHEN 'vibration' THEN 'error4' ELSE error_id END AS error_id
FROM error_log WHERE machine_id = 1 AND ts BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2016-01-01'"""
