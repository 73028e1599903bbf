"""Jobs that build the training table and its individual feature blocks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearwatch.anomaly.detector import Detector
from wearwatch.functions.columns import project, summarise
from wearwatch.functions.times import Horizon
from wearwatch.operators.events import (
    encode_events,
    counts_at_readings,
    distinct_events,
    reconcile_replacements,
    time_since_events,
)
from wearwatch.operators.features import FeatureSpec, feature_rows, rows_around_flags
from wearwatch.operators.intervals import aggregate_before_failures
from wearwatch.operators.labels import label_readings
from wearwatch.operators.readings import sample_by_global_stride, reading_times
from wearwatch.operators.rolling import statistics_by_arrival
from wearwatch.operators.series import running_sum
from wearwatch.operators.validation import (
    count_kept_readings,
    count_readings,
    require_aligned_blocks,
    require_unique,
)
from wearwatch.plans.anomalies import FLEET_DETECTOR, fleet_anomalies
from wearwatch.plans.common import resolve_output_dir, read_events, run_step
from wearwatch.plans.quality import report_join_keys
from wearwatch.schema import LABELS, MACHINE_KEY, READING_KEY, TABLES, TRAINING_SCHEMA
from wearwatch.session import run_in_parallel
from wearwatch.sources.folders import fingerprint
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import quarantine, read_table, replace_table, table_path

__all__ = [
    "training_table",
    "training_table_from_detections",
    "sensor_features",
    "rolling_by_arrival",
    "stride_sample_global",
    "event_counts",
    "event_features",
    "hours_since_event",
    "event_context",
    "failure_labels",
    "failure_labels_unsampled",
    "warning_intervals",
]

STORED_TRAINING_TABLE = "spark.wearwatch.trainingTable"


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training data for downstream jobs.

    Read from the directory in ``spark.wearwatch.trainingTable`` if it is set; otherwise return a lazy plan.
    """
    if stored_path := spark.conf.get(STORED_TRAINING_TABLE, None):
        return spark.read.schema(TRAINING_SCHEMA).parquet(stored_path)
    telemetry, machines = (
        read_table(spark, data_dir, name) for name in ("telemetry", "machines")
    )
    build_features = partial(
        feature_rows, telemetry, read_events(spark, data_dir), machines
    )
    features, _ = run_in_parallel(
        spark,
        [build_features, partial(require_unique, machines, MACHINE_KEY, "machines")],
    )
    return features


def training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anomalies_dir: str | None = None,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Build and write the training table: sensor statistics, event flags and recency, machine attributes and labels.

    If ``anomalies_dir`` is set, the anomalies stored there replace the error log. Duplicate keys are reported under
    ``reports`` and events with a null code are quarantined. The job fails if the machines table has duplicate keys, or
    if the output row count differs from the expected count.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    telemetry, machines = (
        read_table(spark, data_dir, name) for name in ("telemetry", "machines")
    )
    require_unique(machines, MACHINE_KEY, "machines")
    if anomalies_dir:
        detections = encode_events(
            {"e": spark.read.schema(TABLES["error_log"]).parquet(anomalies_dir)}
        )
        events = detections.unionByName(read_events(spark, data_dir, "mf"))
    else:
        events = read_events(spark, data_dir)
    report_tasks = [
        partial(
            replace_table,
            reconcile_replacements(events),
            f"{output_dir}/reports/reconciled_maintenance",
        ),
        partial(quarantine, events.filter("code IS NULL"), output_dir, "events"),
    ]
    counts, *_ = run_in_parallel(
        spark, [partial(materialize, count_readings(telemetry)), *report_tasks]
    )

    def write_training_table() -> DataFrame:
        features = feature_rows(telemetry, events, machines, spec, counts)
        return replace_table(features, f"{output_dir}/training_table", compact=True)

    checks = partial(count_kept_readings, counts, spec.stride), partial(
        report_join_keys, counts, data_dir, output_dir
    )
    training_df, n_kept, _ = run_in_parallel(spark, [write_training_table, *checks])
    _check_blocks(training_df, spec, n_kept)
    return training_df


def training_table_from_detections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    detector: Detector = FLEET_DETECTOR,
) -> DataFrame:
    """Detect and store anomalies, then build the training table with them in place of the logged errors."""
    output_dir = resolve_output_dir(spark, output_dir)
    detection_result = detection_step(spark, data_dir, output_dir, detector)
    return training_table(spark, data_dir, output_dir, detection_result["folder"])


def detection_step(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    detector: Detector = FLEET_DETECTOR,
) -> dict:
    """Detect and write anomalies unless already stored for this input. Return ``folder`` and ``n_anomalies``."""

    def detect_anomalies() -> dict:
        anomalies = fleet_anomalies(spark, data_dir, output_dir, detector)
        return {"folder": f"{output_dir}/anomalies", "n_anomalies": anomalies.count()}

    input_fingerprint = (
        f"{fingerprint(spark, table_path(data_dir, 'telemetry'))} {detector}"
    )
    return run_step(spark, output_dir, "detect", input_fingerprint, detect_anomalies)


def sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's backfilled rolling means and standard deviations at every third reading."""
    return _feature_block(spark, data_dir, FeatureSpec(kinds=(), horizon=None))


def rolling_by_arrival(
    spark: SparkSession, data_dir: str, window: int = 12
) -> DataFrame:
    """Compute rolling means and standard deviations in arrival order, for feeds with unreliable timestamps."""
    return statistics_by_arrival(read_table(spark, data_dir, "telemetry"), window)


def stride_sample_global(
    spark: SparkSession, data_dir: str, stride: int = 3
) -> DataFrame:
    """Sample one in every ``stride`` readings, counted across the fleet instead of per machine."""
    return sample_by_global_stride(read_table(spark, data_dir, "telemetry"), stride)


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per category at each reading's timestamp."""
    return counts_at_readings(
        read_table(spark, data_dir, "telemetry"), read_events(spark, data_dir)
    )


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recent-event flags and hours since the last event per category, at every third reading."""
    return _feature_block(spark, data_dir, FeatureSpec(sensors=(), horizon=None))


def hours_since_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours since the latest event per category for every reading, using exact event timestamps."""
    return time_since_events(
        read_table(spark, data_dir, "telemetry"), read_events(spark, data_dir)
    )


def event_context(spark: SparkSession, data_dir: str, kind: str = "e") -> DataFrame:
    """Return the feature rows around each flagged row, for inspecting event flags and recency features."""
    features = _feature_block(
        spark, data_dir, FeatureSpec(sensors=(), kinds=(kind,), horizon=None)
    )
    return rows_around_flags(features, kind)


def failure_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every third reading using the failure flags of the following two days."""
    return _feature_block(
        spark, data_dir, FeatureSpec(sensors=(), kinds=("f",))
    ).select(*READING_KEY, *LABELS)


def failure_labels_unsampled(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Label every reading using exact failure timestamps, so a failure only labels strictly earlier rows."""
    return label_readings(
        read_table(spark, data_dir, "telemetry"),
        read_events(spark, data_dir, "f"),
        horizon,
    )


def warning_intervals(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Compute the actionable warning interval before each failure and count the readings in it."""
    failures = distinct_events(read_events(spark, data_dir, "f"))
    timestamps = reading_times(read_table(spark, data_dir, "telemetry"))
    interval_counts = aggregate_before_failures(
        failures, timestamps, {"n_readings": running_sum("1")}, horizon
    )
    interval_exprs = {
        "starts_at": f"ts - INTERVAL {horizon.far_hours} HOURS",
        "ends_at": f"ts - INTERVAL {horizon.near_hours} HOURS",
        "n_readings": "coalesce(n_readings, 0)",
    }
    return project(interval_counts, failures.columns, interval_exprs)


def _feature_block(spark: SparkSession, data_dir: str, spec: FeatureSpec) -> DataFrame:
    events = read_events(spark, data_dir, spec.kinds) if spec.kinds else None
    return feature_rows(read_table(spark, data_dir, "telemetry"), events, spec=spec)


def _check_blocks(training_df: DataFrame, spec: FeatureSpec, n_kept: int) -> None:
    """Require flags, recency features and labels for every sampled reading. Statistics and machine data may be null."""
    count_exprs = {
        name: f"count({', '.join(columns)})"
        for name, columns in spec.blocks.items()
        if columns
    }
    counts = (
        summarise(training_df, [], count_exprs | {"sensors": "count(*)"})
        .first()
        .asDict()
    )
    require_aligned_blocks(
        {"key": READING_KEY, "machines": ("model", "age"), **spec.blocks},
        counts | {"key": n_kept},
    )
