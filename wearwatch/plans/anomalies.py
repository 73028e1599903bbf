"""Jobs that smooth sensor time series, detect anomalies and evaluate the detections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from wearwatch.anomaly.detector import (
    Detector,
    annotate_anomalies,
    count_anomalies,
    detect,
)
from wearwatch.anomaly.esd import EsdTest
from wearwatch.anomaly.sliding import SlidingTest
from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.operators.events import encode_events, distinct_events
from wearwatch.operators.intervals import aggregate_before_failures
from wearwatch.operators.medians import (
    estimate_hourly_medians,
    estimate_spread,
    hourly_medians,
)
from wearwatch.operators.readings import by_sensor, sensor_points
from wearwatch.operators.series import running_min
from wearwatch.operators.smoothing import Smoother, smooth_telemetry
from wearwatch.plans.common import resolve_output_dir, read_events
from wearwatch.schema import CODES, MACHINE_KEY, READING_KEY, SENSORS
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import read_table, replace_table, create_small_dataframe

__all__ = [
    "fleet_anomalies",
    "recent_anomalies",
    "annotate_readings",
    "sensor_series",
    "recursive_average",
    "seasonal_baseline",
    "approx_seasonal_baseline",
    "approx_series_spread",
    "seasonal_esd",
    "seasonal_esd_one_sided",
    "seasonal_esd_longterm",
    "seasonal_esd_stl",
    "detector_settings_sweep",
    "detections_vs_error_log",
    "anomaly_lead_times",
]

FLEET_DETECTOR = Detector(EsdTest(), Smoother(length=12))

_POINT = (*MACHINE_KEY, "sensor", "ts")


def detected_errors(
    telemetry: DataFrame, detector: Detector = FLEET_DETECTOR
) -> DataFrame:
    """Return anomalies in the error log schema, so they can be used in place of logged errors."""
    return detect(telemetry, detector).selectExpr(
        "ts", "machine_id", "sensor AS error_id"
    )


def fleet_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    detector: Detector = FLEET_DETECTOR,
) -> DataFrame:
    """Run smoothing and anomaly detection for each machine and sensor, and write the anomalies for training."""
    anomalies = detected_errors(read_table(spark, data_dir, "telemetry"), detector)
    return replace_table(
        anomalies, f"{resolve_output_dir(spark, output_dir)}/anomalies"
    )


def recent_anomalies(
    spark: SparkSession, data_dir: str, detector: Detector = FLEET_DETECTOR
) -> DataFrame:
    """Return anomalies in the last 24 hours of each series for scheduled alerting, flagging those in the last hour."""
    anomalies = detect(read_table(spark, data_dir, "telemetry"), detector).filter(
        "ts > series_end - INTERVAL 24 HOURS"
    )
    return project(
        anomalies, _POINT, {"in_last_hour": "ts > series_end - INTERVAL 1 HOUR"}
    )


def annotate_readings(
    spark: SparkSession, data_dir: str, smoother: Smoother = FLEET_DETECTOR.smoother
) -> DataFrame:
    """Return the raw value, smoothed value and anomaly flag for each reading and sensor."""
    return annotate_anomalies(
        read_table(spark, data_dir, "telemetry"), Detector(smoother=smoother)
    )


def sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot readings into one time series per machine and sensor, with sequentially numbered points."""
    return sensor_points(read_table(spark, data_dir, "telemetry"))


def recursive_average(
    spark: SparkSession, data_dir: str, smoother: Smoother = FLEET_DETECTOR.smoother
) -> DataFrame:
    """Apply exponential smoothing to each series, using a cumulative mean during warm-up."""
    smoothed = smooth_telemetry(read_table(spark, data_dir, "telemetry"), smoother)
    points = by_sensor(smoothed, READING_KEY, value="{}", smoothed="{}_avg")
    return points.filter("value IS NOT NULL").select(*_POINT, "value", "smoothed")


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly detection baseline: the median per machine, sensor and hour of day."""
    return hourly_medians(read_table(spark, data_dir, "telemetry"))


def approx_seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the hourly medians with sketches, in a single pass even for very long series."""
    return estimate_hourly_medians(read_table(spark, data_dir, "telemetry"))


def approx_series_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' centre and spread, to screen for shifted, noisy or stuck sensors."""
    return estimate_spread(read_table(spark, data_dir, "telemetry"))


def seasonal_esd(
    spark: SparkSession, data_dir: str, test: EsdTest = EsdTest()
) -> DataFrame:
    """Run seasonal ESD on each unsmoothed series and return the outliers with their expected values."""
    return detect(read_table(spark, data_dir, "telemetry"), Detector(test)).select(
        *_POINT, "value", "expected"
    )


def seasonal_esd_one_sided(
    spark: SparkSession,
    data_dir: str,
    alpha: float = EsdTest.alpha,
    max_share: float = EsdTest.max_share,
) -> DataFrame:
    """Detect high (``pos``) and low (``neg``) outliers with two separate one-sided ESD tests."""
    directions = ["pos", "neg"]
    detectors = (
        Detector(EsdTest(alpha, max_share, direction)) for direction in directions
    )
    direction_col = get(lit(directions), "detector_no").alias("direction")
    anomalies = detect(read_table(spark, data_dir, "telemetry"), *detectors)
    return anomalies.select(
        *MACHINE_KEY, "sensor", direction_col, "ts", "value", "expected"
    )


def seasonal_esd_longterm(
    spark: SparkSession,
    data_dir: str,
    test: EsdTest = EsdTest(),
    block_hours: int = 336,
) -> DataFrame:
    """Run seasonal ESD per time block (two weeks by default), so gradual drift is not flagged as anomalous."""
    anomalies = detect(
        read_table(spark, data_dir, "telemetry"),
        Detector(test, block_hours=block_hours),
    )
    return anomalies.select(*_POINT, "block_no", "value", "expected")


def seasonal_esd_stl(
    spark: SparkSession, data_dir: str, test: EsdTest = EsdTest()
) -> DataFrame:
    """Run seasonal ESD with daily seasonality from robust STL decomposition instead of hourly medians."""
    anomalies = detect(
        read_table(spark, data_dir, "telemetry"), Detector(test, season="stl")
    )
    return anomalies.select(*_POINT, "value", "expected")


def detector_settings_sweep(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (12, 24)
) -> DataFrame:
    """Count anomalies per sensor for each combination of smoothing length and test setting (batch or online)."""
    telemetry = read_table(spark, data_dir, "telemetry")
    tests = {"batch": EsdTest(), "online": SlidingTest().test}
    configs = [(length, setting) for length in lengths for setting in tests]
    counts = count_anomalies(
        telemetry,
        *(Detector(tests[setting], Smoother(length)) for length, setting in configs),
    )
    group_keys = ["sensor", "detector_no"]
    aggs = {
        "n_series": "count(*)",
        "n_points": "sum(n_points)",
        "n_anomalies": "sum(n_anomalies)",
        "series_flagged": "count_if(n_anomalies > 0)",
    }
    grid = create_small_dataframe(
        spark,
        [
            (sensor, detector_no, *config)
            for sensor in SENSORS
            for detector_no, config in enumerate(configs)
        ],
        "sensor string, detector_no int, smoothing_n int, setting string",
    )
    return (
        grid.join(summarise(counts, group_keys, aggs), group_keys, "left")
        .drop("detector_no")
        .fillna(0)
    )


def detections_vs_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamps with only a detected anomaly, only a logged error, or both, per machine and code."""
    detections = encode_events(
        {"e": detected_errors(read_table(spark, data_dir, "telemetry"))}
    )
    detected = project(detections, [*READING_KEY, "code"], {"detected": "true"})
    logged = with_expressions(
        distinct_events(read_events(spark, data_dir, "e")), {"logged": "true"}
    )
    aggs = {
        "n_both": "count_if(detected AND logged)",
        "n_detected_only": "count_if(logged IS NULL)",
        "n_logged_only": "count_if(detected IS NULL)",
    }
    return summarise(
        detected.join(logged, [*READING_KEY, "code"], "full"),
        [*MACHINE_KEY, "code"],
        aggs,
    )


def anomaly_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures preceded by an anomaly and compute the mean lead time, per component and sensor."""
    anomalies = materialize(detected_errors(read_table(spark, data_dir, "telemetry")))
    earliest_ts = {
        sensor: running_min(f"IF(error_id = '{sensor}', ts, NULL)")
        for sensor in SENSORS
    }
    failures = aggregate_before_failures(
        distinct_events(read_events(spark, data_dir, "f")), anomalies, earliest_ts
    )
    lead_times = by_sensor(
        failures, ["code"], lead_hours="bigint((ts - {}) * 1000000) / 3.6e9"
    )
    aggs = {
        "n_failures": "count(*)",
        "n_warned": "count(lead_hours)",
        "mean_lead_hours": "avg(lead_hours)",
    }
    grid = create_small_dataframe(
        spark,
        [(code, sensor) for code in CODES for sensor in SENSORS],
        "code int, sensor string",
    )
    return grid.join(
        summarise(lead_times, grid.columns, aggs), grid.columns, "left"
    ).fillna(0, ["n_failures", "n_warned"])
