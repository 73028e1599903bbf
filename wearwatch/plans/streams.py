"""Job entry points for the Structured Streaming queries.

Each job processes the data that has arrived since its last run with the same output directory and returns its output
table. Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep the query running instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from wearwatch.anomaly.sliding import SlidingTest
from wearwatch.ml.registry import Registry
from wearwatch.operators.smoothing import Smoother
from wearwatch.plans.common import resolve_output_dir, read_events
from wearwatch.sources.tables import read_table, stream_table
from wearwatch.streaming import files, monitoring, predictions, scoring, telemetry
from wearwatch.streaming.admission import read_machines

__all__ = [
    "stream_history",
    "stream_machine_state",
    "stream_running_average",
    "stream_sensor_features",
    "stream_anomalies",
    "stream_ingest_files",
    "stream_scoring",
    "stream_fleet_predictions",
    "stream_prediction_counts",
    "stream_prediction_outcomes",
]


def stream_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming readings to each machine's history, rejecting late data and flagging the warm-up period."""
    output_dir = resolve_output_dir(spark, output_dir)
    telemetry.start_history(
        stream_table(spark, data_dir, "telemetry"), output_dir, every
    ).awaitTermination()
    return telemetry.ARRIVALS.read(spark, output_dir)


def stream_machine_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of each machine's latest reading and warm-up state."""
    output_dir = resolve_output_dir(spark, output_dir)
    telemetry.start_machine_state(
        stream_table(spark, data_dir, "telemetry"), output_dir, every
    ).awaitTermination()
    return read_machines(spark, output_dir)


def stream_running_average(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    smoother: Smoother = telemetry.ONLINE_SMOOTHER,
) -> DataFrame:
    """Maintain a running average for each sensor as readings arrive."""
    output_dir = resolve_output_dir(spark, output_dir)
    readings = stream_table(spark, data_dir, "telemetry")
    telemetry.start_running_average(
        readings, output_dir, every, smoother
    ).awaitTermination()
    return telemetry.AVERAGES.read(spark, output_dir)


def stream_sensor_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute rolling statistics over the telemetry stream for use in scoring requests."""
    output_dir = resolve_output_dir(spark, output_dir)
    telemetry.start_sensor_features(
        stream_table(spark, data_dir, "telemetry"), output_dir, every
    ).awaitTermination()
    return telemetry.get_feature_log().read(spark, output_dir)


def stream_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    sliding: SlidingTest = SlidingTest(),
) -> DataFrame:
    """Flag anomalous sensors by testing each incoming reading against a sliding window of its machine's readings."""
    output_dir = resolve_output_dir(spark, output_dir)
    readings = stream_table(spark, data_dir, "telemetry")
    telemetry.start_anomaly_flags(
        readings, output_dir, every, sliding
    ).awaitTermination()
    return telemetry.FLAGS.read(spark, output_dir)


def stream_ingest_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    line_id: Column | None = None,
) -> DataFrame:
    """Upsert readings from telemetry CSV files as they arrive in the landing directory."""
    output_dir = resolve_output_dir(spark, output_dir)
    files.start_file_ingest(
        spark, landing_dir, output_dir, every, line_id
    ).awaitTermination()
    return files.readings_table(spark, output_dir).read().drop("day")


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    sliding: SlidingTest = SlidingTest(),
    version: int | None = None,
) -> DataFrame:
    """Serve the production model: decode requests, update machine history, flag anomalies, score, log and respond."""
    output_dir = resolve_output_dir(spark, output_dir)
    model = Registry(spark, data_dir).load(version)
    requests = stream_table(spark, data_dir, "score_requests")
    scoring.start_scoring(
        requests, model, output_dir, every, sliding
    ).awaitTermination()
    return scoring.RESULTS.read(spark, output_dir)


def stream_fleet_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    sliding: SlidingTest = SlidingTest(),
    version: int | None = None,
) -> DataFrame:
    """Predict failures from the raw telemetry stream: flag anomalies, build features, score and log predictions."""
    output_dir = resolve_output_dir(spark, output_dir)
    model = Registry(spark, data_dir).load(version)
    readings = stream_table(spark, data_dir, "telemetry")
    static_dfs = read_events(spark, data_dir, "mf"), read_table(
        spark, data_dir, "machines"
    )
    predictions.start_fleet_predictions(
        readings, *static_dfs, model, output_dir, every, sliding
    ).awaitTermination()
    return predictions.RESULTS.read(spark, output_dir)


def stream_prediction_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor scoring with daily counts of requests, invalid bodies, predictions and alarms per machine."""
    output_dir = resolve_output_dir(spark, output_dir)
    model = Registry(spark, data_dir).load()
    requests = stream_table(spark, data_dir, "score_requests")
    monitoring.start_daily_counts(requests, model, output_dir, every).awaitTermination()
    return monitoring.daily_counts_table(spark, output_dir).read()


def stream_prediction_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join predictions to subsequently reported failures to determine which alarms were true positives."""
    output_dir = resolve_output_dir(spark, output_dir)
    model = Registry(spark, data_dir).load()
    requests, failures = (
        stream_table(spark, data_dir, name) for name in ("score_requests", "failures")
    )
    monitoring.start_outcomes(
        requests, failures, model, output_dir, every
    ).awaitTermination()
    return monitoring.outcomes_table(spark, output_dir).read().drop("day")
