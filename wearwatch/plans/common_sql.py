"""Shared SQL fragments for the ``*_sql`` modules.

Those modules define each job's expected output in plain DuckDB SQL, over views named after the input tables. The
queries favour clarity over scalability, using ordinary windows and range joins. Tests compare job output against them.
"""

from collections.abc import Iterable

from wearwatch.schema import CODES, EVENT_LOGS, FEATURES, SENSORS

CATEGORIES = [f"{kind}_{code}" for kind in EVENT_LOGS for code in CODES]


def format_each(template: str, names: Iterable = SENSORS, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def category_code_sql(category: str, sensor_condition: str) -> str:
    """Build SQL that maps a category to its code, accepting sensor names only where ``sensor_condition`` is true."""
    return f"""CASE WHEN {sensor_condition} AND {category} IN {SENSORS} THEN list_position({list(SENSORS)}, {category})
        ELSE TRY_CAST(nullif(regexp_extract({category}, '[0-9]$'), '') AS INTEGER) END"""


def hours_between(start_ts: str, end_ts: str) -> str:
    """Build SQL for the number of whole hours between two timestamps."""
    return f"(epoch_us({end_ts}) - epoch_us({start_ts})) // 3600000000"


def within_horizon(row_ts: str, failure_ts: str) -> str:
    """Build a SQL predicate that checks whether a failure occurs 3 to 48 hours after a row's timestamp."""
    return f"{failure_ts} BETWEEN {row_ts} + INTERVAL 3 HOUR AND {row_ts} + INTERVAL 48 HOUR"


def rolling_statistics_sql(order_by: str, window_sizes: Iterable[int]) -> str:
    """Build SQL for each sensor's rolling mean and standard deviation, partitioned by machine."""
    columns = []
    for size in window_sizes:
        over = f"OVER (PARTITION BY machine_id ORDER BY {order_by} ROWS {size - 1} PRECEDING)"
        for stat, function in (("ma", "avg"), ("sd", "stddev_samp")):
            is_full = f"count({{0}}) {over} = {size}"
            columns.append(
                format_each(
                    f"CASE WHEN {is_full} THEN {function}({{0}}) {over} END AS {{0}}_{stat}_{size}"
                )
            )
    return ", ".join(columns)


def margin(vector: str) -> str:
    """Build SQL for the log-odds of a feature vector, using the model's ``intercept`` and ``weights`` columns."""
    return f"(intercept + list_sum(list_transform(list_zip(weights, {vector}), lambda pair: pair[1] * pair[2])))"


def is_full_vector(vector: str) -> str:
    """Build a SQL predicate that checks whether a vector has exactly one finite value per feature."""
    size = len(FEATURES)
    return f"len({vector}) = {size} AND len(list_filter({vector}, lambda x: isfinite(x))) = {size}"


FINITE_SENSORS = format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}")

READINGS = f"""
SELECT machine_id, ts, {FINITE_SENSORS} FROM telemetry
WHERE machine_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine_id, ts ORDER BY seq DESC) = 1"""

READING_TIMES = "SELECT DISTINCT machine_id, ts FROM telemetry WHERE machine_id IS NOT NULL AND ts IS NOT NULL"

EVENTS = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, machine_id, ts, {column} AS category, {category_code_sql(column, str(kind == 'e'))} AS code "
    f"FROM {table}"
    for kind, (table, column) in EVENT_LOGS.items()
)

IS_USABLE = "coalesce(machine_id IS NOT NULL AND ts IS NOT NULL AND code BETWEEN 1 AND 4, false)"

FAILURES = f"SELECT DISTINCT machine_id, ts, code FROM ({EVENTS}) WHERE kind = 'f' AND {IS_USABLE}"

MODELS = f"SELECT * FROM model_registry WHERE isfinite(intercept) AND {is_full_vector('weights')}"


def production_scores_sql(source_sql: str, vector: str) -> str:
    """Build a query that adds the production model's ``margin``, ``probability`` and ``prediction`` for ``vector``."""
    return f"""
    SELECT *, {margin(vector)} AS margin, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS prediction
    FROM (SELECT *, (SELECT max(model_version) FROM ({MODELS})) AS model_version FROM ({source_sql}))
    JOIN ({MODELS}) USING (model_version)"""
