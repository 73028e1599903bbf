"""Column names and table schemas shared by all jobs."""

from collections.abc import Iterable

MACHINE_KEY = ("machine_id",)
READING_KEY = ("machine_id", "ts")

# Sensor i monitors component i, so a sensor's 1-based position is also its event code.
SENSORS = ("volt", "rotate", "pressure", "vibration")
CODES = (1, 2, 3, 4)

# Rolling window sizes, in number of readings.
WINDOWS = (3, 12)

# Event kind -> (table name, category column).
EVENT_LOGS = {
    "e": ("error_log", "error_id"),
    "m": ("maintenance", "comp"),
    "f": ("failures", "failure"),
}


def code_columns(prefix: str, codes: Iterable[int] = CODES) -> tuple[str, ...]:
    """Return one column name per code, such as ``e_1`` to ``e_4``."""
    return tuple(f"{prefix}_{code}" for code in codes)


def statistic_columns(
    sensors: Iterable[str], windows: Iterable[int]
) -> tuple[str, ...]:
    """Return the rolling mean (``ma``) and standard deviation (``sd``) column names, in model input order."""
    return tuple(
        f"{sensor}_{stat}_{window}"
        for window in windows
        for stat in ("ma", "sd")
        for sensor in sensors
    )


# The model inputs, in the order of stored weights and of the vectors in scoring requests. The failure flags
# f_1 to f_4 are excluded to avoid target leakage, since the labels are derived from them.
FEATURES = (
    *statistic_columns(SENSORS, WINDOWS),
    *code_columns("e"),
    *code_columns("de"),
    *code_columns("m"),
    *code_columns("dm"),
    *code_columns("df"),
    "age",
)
LABELS = code_columns("y")

SENSOR_FIELDS = ", ".join(f"{sensor} double" for sensor in SENSORS)

TRAINING_SCHEMA = ", ".join(
    [
        "machine_id bigint, ts timestamp_ntz",
        *(f"{name} double" for name in statistic_columns(SENSORS, WINDOWS)),
        *(
            f"{name} {data_type}"
            for kind in EVENT_LOGS
            for prefix, data_type in ((kind, "int"), (f"d{kind}", "bigint"))
            for name in code_columns(prefix)
        ),
        "model string, age int",
        *(f"{name} int" for name in LABELS),
    ]
)

TABLES = {
    "telemetry": f"seq bigint, ts timestamp_ntz, machine_id bigint, {SENSOR_FIELDS}",
    "machines": "machine_id bigint, model string, age int",
    "error_log": "ts timestamp_ntz, machine_id bigint, error_id string",
    "maintenance": "ts timestamp_ntz, machine_id bigint, comp string",
    "failures": "ts timestamp_ntz, machine_id bigint, failure string",
    "delivery_lines": "line_id bigint, file_name string, feed string, line_no int, line_text string",
    "score_requests": "request_id bigint, machine_id bigint, ts timestamp_ntz, body string",
    "golden_set": "example_id bigint, features array<double>, y_1 int",
    "feature_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "model_runs": (
        "run_id bigint, search_id bigint, candidate_no int, learner string, finished_at timestamp_ntz, "
        "auc_weighted double, accuracy double"
    ),
    "model_registry": (
        "model_version bigint, created_at timestamp_ntz, run_id bigint, intercept double, weights array<double>"
    ),
}
