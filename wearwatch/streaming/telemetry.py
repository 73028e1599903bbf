"""Streaming queries over telemetry. Each takes a stream, an output directory and an optional trigger interval."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wearwatch.anomaly.sliding import SlidingTest, flag_newest
from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.operators.features import FeatureSpec
from wearwatch.operators.readings import by_sensor
from wearwatch.operators.rolling import rolling_lags, rolling_statistics
from wearwatch.operators.series import Layout, apply_by_series, with_lags
from wearwatch.operators.smoothing import STATE_SCHEMA, Smoother, smooth
from wearwatch.schema import MACHINE_KEY, READING_KEY, SENSOR_FIELDS, SENSORS
from wearwatch.session import run_in_parallel
from wearwatch.sources.history import append_history
from wearwatch.streaming.admission import (
    WARM_UP_READINGS,
    Batch,
    start_admission_stream,
)
from wearwatch.streaming.runner import BatchLog

_KEY_FIELDS = "machine_id bigint, ts timestamp_ntz"

ARRIVALS = BatchLog(
    "arrivals",
    f"seq bigint, {_KEY_FIELDS}, {SENSOR_FIELDS}, reading_no bigint, status string",
)
AVERAGES = BatchLog(
    "averages",
    ", ".join([_KEY_FIELDS, *(f"{sensor}_avg double" for sensor in SENSORS)]),
)
FLAGS = BatchLog(
    "flags", ", ".join([_KEY_FIELDS, *(f"{sensor}_an boolean" for sensor in SENSORS)])
)

ONLINE_SMOOTHER = Smoother(length=24, keep_first=True)


def get_feature_log(spec: FeatureSpec = FeatureSpec()) -> BatchLog:
    """Return the table that ``start_sensor_features`` appends to."""
    return BatchLog(
        "features",
        ", ".join([_KEY_FIELDS, *(f"{name} double" for name in spec.statistics)]),
    )


def start_machine_state(
    telemetry: DataFrame,
    output_dir: str,
    every: str | None = None,
    warm_up: int = WARM_UP_READINGS,
) -> StreamingQuery:
    """Start a query that only maintains the state table read by ``admission.read_machines``."""
    return start_admission_stream(telemetry, output_dir, every=every, warm_up=warm_up)


def start_history(
    telemetry: DataFrame,
    output_dir: str,
    every: str | None = None,
    warm_up: int = WARM_UP_READINGS,
) -> StreamingQuery:
    """Append accepted readings to each machine's ``history``, quarantine rejected ones, and log all to ``ARRIVALS``."""
    status = f"CASE WHEN reading_no >= {warm_up} THEN 'ready' WHEN reading_no > 0 THEN 'warmup' ELSE 'error' END"

    def process_batch(batch: Batch) -> None:
        writes = [
            lambda: append_history(
                batch.accepted, f"{output_dir}/history", batch.number
            ),
            batch.set_rejected_aside,
            lambda: batch.append(
                ARRIVALS, with_expressions(batch.rows, {"status": status})
            ),
        ]
        run_in_parallel(batch.rows.sparkSession, writes)

    return start_admission_stream(telemetry, output_dir, process_batch, every, warm_up)


def start_running_average(
    telemetry: DataFrame,
    output_dir: str,
    every: str | None = None,
    smoother: Smoother = ONLINE_SMOOTHER,
) -> StreamingQuery:
    """Append each sensor's running average to ``AVERAGES`` for every accepted reading."""

    def smooth_readings(
        layout: Layout, readings: DataFrame, state: DataFrame
    ) -> DataFrame:
        return smooth(layout, readings, smoother, state)

    def process_batch(batch: Batch) -> None:
        previous_state = batch.load_state("averages", STATE_SCHEMA)
        averages = batch.append(
            AVERAGES, apply_by_series(smooth_readings, batch.accepted, previous_state)
        )
        latest_averages = summarise(
            averages,
            MACHINE_KEY,
            {f"{sensor}_avg": f"max_by({sensor}_avg, ts)" for sensor in SENSORS},
        )
        counts = summarise(
            batch.accepted,
            MACHINE_KEY,
            {f"{sensor}_count": f"count({sensor})" for sensor in SENSORS},
        )
        updates = by_sensor(
            latest_averages.join(counts, "machine_id"),
            MACHINE_KEY,
            added="{}_count",
            level="{}_avg",
        )
        merged = updates.join(
            previous_state.drop("level"), [*MACHINE_KEY, "sensor"], "left"
        )
        new_state = project(
            merged,
            [*MACHINE_KEY, "sensor", "level"],
            {"seen": "coalesce(seen, 0) + added"},
        )
        batch.save_state("averages", STATE_SCHEMA, new_state)

    return start_admission_stream(telemetry, output_dir, process_batch, every)


def start_anomaly_flags(
    telemetry: DataFrame,
    output_dir: str,
    every: str | None = None,
    sliding: SlidingTest = SlidingTest(),
) -> StreamingQuery:
    """Run anomaly detection on each accepted reading that ends a full window, and append the results to ``FLAGS``."""

    def process_batch(batch: Batch) -> None:
        readings = batch.with_recent(sliding.window - 1).select(
            *READING_KEY, "reading_no", *SENSORS
        )
        batch.append(FLAGS, flag_newest(readings, "reading_no", sliding))

    return start_admission_stream(
        telemetry, output_dir, process_batch, every, sliding.window
    )


def start_sensor_features(
    telemetry: DataFrame,
    output_dir: str,
    every: str | None = None,
    spec: FeatureSpec = FeatureSpec(),
) -> StreamingQuery:
    """Append rolling statistics for every ``stride``-th accepted reading to the ``get_feature_log`` table.

    Missing values are not filled.
    """

    def process_batch(batch: Batch) -> None:
        readings = batch.with_recent(max(spec.windows) - 1)
        lagged = with_lags(
            readings,
            MACHINE_KEY,
            "reading_no",
            rolling_lags(spec.sensors, spec.windows),
        )
        sampled = lagged.filter(f"seq IS NOT NULL AND reading_no % {spec.stride} = 0")
        batch.append(
            get_feature_log(spec),
            project(
                sampled, READING_KEY, rolling_statistics(spec.sensors, spec.windows)
            ),
        )

    return start_admission_stream(telemetry, output_dir, process_batch, every)
