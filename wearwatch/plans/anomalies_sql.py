"""DuckDB reference queries for the non-recursive jobs in ``anomalies``."""

from wearwatch.plans.common_sql import READINGS, format_each

SENSOR_SERIES = f"""
SELECT machine_id, sensor, ts, row_number() OVER (PARTITION BY machine_id, sensor ORDER BY ts) AS point_no, value
FROM ({READINGS}) UNPIVOT (value FOR sensor IN ({format_each("{0}")}))"""

SEASONAL_BASELINE = f"""
SELECT machine_id, sensor, hour(ts)::INTEGER AS hour_of_day, count(*) AS n_points, median(value) AS expected
FROM ({SENSOR_SERIES}) GROUP BY ALL"""
