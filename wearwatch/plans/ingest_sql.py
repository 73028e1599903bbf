"""DuckDB reference queries for the jobs in ``ingest``."""

from wearwatch.plans.common_sql import (
    EVENTS,
    FINITE_SENSORS,
    IS_USABLE,
    READINGS,
    category_code_sql,
    format_each,
)
from wearwatch.schema import SENSORS

_SENSOR_TEXTS = ", ".join(
    f"fields[{index}] AS {sensor}_text" for index, sensor in enumerate(SENSORS, start=3)
)
_BAD_SENSOR = format_each(
    r"""NOT ({0}_text IN ('', 'NaN') OR regexp_full_match({0}_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND coalesce(isfinite(TRY_CAST({0}_text AS DOUBLE)), false))""",
    separator=" OR ",
)

PARSED_LINES = rf"""
WITH split AS (
    SELECT *, list_transform(
        string_split(line_text, ','), lambda x: regexp_replace(x, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')) AS fields
    FROM delivery_lines),
typed AS (
    SELECT *, {_SENSOR_TEXTS}, fields[IF(feed = 'machines', 1, 2)] AS machine_text,
        CASE WHEN feed = 'machines' THEN NULL
            WHEN regexp_full_match(fields[1], '\d\d?/\d\d?/\d{{4}} (0?[1-9]|1[0-2]):\d\d:\d\d [AP]M')
                THEN try_strptime(fields[1], '%m/%d/%Y %I:%M:%S %p')
            WHEN regexp_full_match(fields[1], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') END AS ts,
        {category_code_sql("fields[3]", "feed = 'errors'")} AS code
    FROM split)
SELECT line_id, feed, TRY_CAST(machine_text AS BIGINT) AS machine_id, ts, code,
    {format_each("TRY_CAST(nullif({0}_text, 'NaN') AS DOUBLE) AS {0}")},
    nullif(fields[2], '') AS model, TRY_CAST(fields[3] AS INTEGER) AS age,
    CASE WHEN line_no = 1 THEN 'header'
        WHEN regexp_full_match(line_text, '[\t-\r ]*') THEN 'blank'
        WHEN feed NOT IN ('telemetry', 'errors', 'maintenance', 'failures', 'machines') THEN 'bad_feed'
        WHEN len(fields) != IF(feed = 'telemetry', 6, 3) THEN 'bad_width'
        WHEN feed != 'machines' AND (ts IS NULL OR year(ts) < 1) THEN 'bad_time'
        WHEN NOT regexp_full_match(machine_text, '\d{{1,18}}') THEN 'bad_machine'
        WHEN CASE feed WHEN 'telemetry' THEN {_BAD_SENSOR}
            WHEN 'machines' THEN NOT regexp_full_match(fields[3], '|NaN|\d{{1,9}}')
            ELSE code IS NULL END THEN 'bad_value'
        ELSE 'loaded' END AS status
FROM typed"""


def _upsert(target_sql: str, feed: str, keys: str, value_columns: str) -> str:
    return f"""
    WITH old AS ({target_sql}), new AS (
        SELECT * FROM ({PARSED_LINES}) WHERE feed = '{feed}' AND status = 'loaded'
        QUALIFY line_id = max(line_id) OVER (PARTITION BY {keys}))
    SELECT {keys}, {value_columns}, 'kept' AS outcome FROM old ANTI JOIN new USING ({keys})
    UNION ALL SELECT {keys}, {value_columns}, 'updated' FROM new SEMI JOIN old USING ({keys})
    UNION ALL SELECT {keys}, {value_columns}, 'inserted' FROM new ANTI JOIN old USING ({keys})"""


CLEAN_READINGS = f"""
SELECT DISTINCT machine_id, ts, seq, {FINITE_SENSORS}, count(DISTINCT seq) OVER reading AS n_versions
FROM telemetry WHERE machine_id IS NOT NULL AND ts IS NOT NULL
WINDOW reading AS (PARTITION BY machine_id, ts) QUALIFY seq = max(seq) OVER reading"""

EVENT_CODES = f"SELECT *, {IS_USABLE} AS usable FROM ({EVENTS})"

UPSERT_TELEMETRY = _upsert(READINGS, "telemetry", "machine_id, ts", format_each("{0}"))

UPSERT_MACHINES = _upsert(
    "SELECT * FROM machines", "machines", "machine_id", "model, age"
)

APPEND_EVENT_FILES = f"""
SELECT kind, machine_id, ts, code, 'stored' AS origin, NULL::BIGINT AS line_id FROM ({EVENTS})
UNION ALL
SELECT feed[1], machine_id, ts, code, 'delivered', line_id FROM ({PARSED_LINES})
WHERE status = 'loaded' AND feed IN ('errors', 'maintenance', 'failures')"""

HISTORY_STORE = f"""
SELECT machine_id, count(ts) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, {format_each("sum({0}) AS {0}_sum")}
FROM ({READINGS}) FULL JOIN machines USING (machine_id) GROUP BY machine_id"""
