"""DuckDB reference queries for the jobs in ``features``."""

from wearwatch.plans.common_sql import (
    CATEGORIES,
    EVENTS,
    FAILURES,
    FINITE_SENSORS,
    READING_TIMES,
    READINGS,
    format_each,
    rolling_statistics_sql,
    hours_between,
    within_horizon,
)
from wearwatch.schema import (
    CODES,
    EVENT_LOGS,
    LABELS,
    SENSORS,
    WINDOWS,
    code_columns,
    statistic_columns,
)

_STATISTICS = statistic_columns(SENSORS, WINDOWS)
_FLAGS_AND_CLOCKS = ", ".join(
    name
    for kind in EVENT_LOGS
    for name in code_columns(kind) + code_columns(f"d{kind}")
)
_CATEGORY_FILTER = "FILTER (kind || '_' || code = '{0}')"


def _event_counts(timestamps_sql: str, events_sql: str) -> str:
    return f"""
    SELECT machine_id, ts, {format_each(f"(count(*) {_CATEGORY_FILTER})::INTEGER AS {{0}}", CATEGORIES)}
    FROM ({timestamps_sql}) LEFT JOIN ({events_sql}) USING (machine_id, ts) GROUP BY machine_id, ts"""


def training_table_sql(readings_sql: str, events_sql: str, machines_sql: str) -> str:
    """Build the training table query from subqueries for readings, encoded events and machines."""
    return f"""
    WITH readings AS ({readings_sql}),
    rolled AS (
        SELECT machine_id, ts, row_number() OVER by_time AS row_no, {rolling_statistics_sql("ts", WINDOWS)},
            {format_each("IF(row_number() OVER by_time = 3, 1, max({0}) OVER (by_time ROWS 5 PRECEDING)) AS {0}", CATEGORIES)}
        FROM readings JOIN ({_event_counts("FROM readings", events_sql)}) USING (machine_id, ts)
        WINDOW by_time AS (PARTITION BY machine_id ORDER BY ts)),
    kept AS (
        SELECT machine_id, ts, {format_each("first_value({0} IGNORE NULLS) OVER onward AS {0}", _STATISTICS)},
            {format_each("{0}, " + hours_between("max(ts) FILTER ({0} = 1) OVER so_far", "ts") + " AS d{0}", CATEGORIES)}
        FROM rolled WHERE row_no % 3 = 0
        WINDOW so_far AS (PARTITION BY machine_id ORDER BY ts),
            onward AS (PARTITION BY machine_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
    labels AS (
        SELECT kept.machine_id, kept.ts, {format_each("(count(*) FILTER (later.f_{0} = 1) > 0)::INTEGER AS y_{0}", CODES)}
        FROM kept LEFT JOIN (FROM kept WHERE 1 IN ({format_each("f_{0}", CODES)})) later
            ON kept.machine_id = later.machine_id AND {within_horizon("kept.ts", "later.ts")}
        GROUP BY ALL)
    SELECT machine_id, ts, {", ".join(_STATISTICS)}, {_FLAGS_AND_CLOCKS}, model, age, {", ".join(LABELS)}
    FROM kept JOIN labels USING (machine_id, ts) LEFT JOIN ({machines_sql}) USING (machine_id)"""


TRAINING_TABLE = training_table_sql(READINGS, EVENTS, "FROM machines")

SENSOR_FEATURES = (
    f"SELECT machine_id, ts, {', '.join(_STATISTICS)} FROM ({TRAINING_TABLE})"
)

EVENT_FEATURES = f"SELECT machine_id, ts, {_FLAGS_AND_CLOCKS} FROM ({TRAINING_TABLE})"

FAILURE_LABELS = f"SELECT machine_id, ts, {', '.join(LABELS)} FROM ({TRAINING_TABLE})"

EVENT_COUNTS = _event_counts(READING_TIMES, EVENTS)

ROLLING_BY_ARRIVAL = f"""
SELECT seq, machine_id, {rolling_statistics_sql("seq", [12])}
FROM (SELECT DISTINCT seq, machine_id, {FINITE_SENSORS} FROM telemetry WHERE machine_id IS NOT NULL)"""

STRIDE_SAMPLE_GLOBAL = f"""
SELECT machine_id, ts, row_number() OVER (ORDER BY machine_id, ts) AS fleet_row_no,
    row_number() OVER (PARTITION BY machine_id ORDER BY ts) AS machine_row_no, {format_each("{0}")}
FROM ({READINGS}) QUALIFY fleet_row_no % 3 = 0"""

HOURS_SINCE_EVENT = f"""
SELECT r.machine_id, r.ts, {format_each(hours_between(f"max(e.ts) {_CATEGORY_FILTER}", "r.ts") + " AS d{0}", CATEGORIES)}
FROM ({READING_TIMES}) r LEFT JOIN ({EVENTS}) e ON r.machine_id = e.machine_id AND e.ts <= r.ts
GROUP BY r.machine_id, r.ts"""

EVENT_CONTEXT = f"""
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY ts) AS row_no FROM ({EVENT_FEATURES})),
by_code AS (
    SELECT machine_id, ts, row_no, unnest({list(CODES)}) AS code, unnest([{format_each("e_{0}", CODES)}]) AS flag,
        unnest([{format_each("de_{0}", CODES)}]) AS hours_since
    FROM numbered)
SELECT a.machine_id, a.code, a.ts AS anchor_ts, (n.row_no - a.row_no)::INTEGER AS row_offset, n.ts, n.flag,
    n.hours_since
FROM by_code a JOIN by_code n
    ON a.machine_id = n.machine_id AND a.code = n.code AND n.row_no BETWEEN a.row_no - 3 AND a.row_no + 4
WHERE a.flag = 1"""

FAILURE_LABELS_UNSAMPLED = f"""
SELECT r.machine_id, r.ts, {format_each("(count(*) FILTER (code = {0}) > 0)::INTEGER AS y_{0}", CODES)},
    max(r.ts) OVER (PARTITION BY r.machine_id) >= r.ts + INTERVAL 48 HOUR AS horizon_complete
FROM ({READING_TIMES}) r LEFT JOIN ({FAILURES}) f ON r.machine_id = f.machine_id AND {within_horizon("r.ts", "f.ts")}
GROUP BY r.machine_id, r.ts"""

WARNING_INTERVALS = f"""
SELECT f.*, f.ts - INTERVAL 48 HOUR AS starts_at, f.ts - INTERVAL 3 HOUR AS ends_at, count(r.ts) AS n_readings
FROM ({FAILURES}) f LEFT JOIN ({READING_TIMES}) r ON r.machine_id = f.machine_id AND {within_horizon("r.ts", "f.ts")}
GROUP BY ALL"""
