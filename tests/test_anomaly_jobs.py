"""Tests comparing the anomaly detection jobs with brute-force reference implementations on the small fleet."""

from collections import Counter
from datetime import timedelta
from functools import partial

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_dataframe,
    hour,
    to_sorted_tuples,
    run_jobs_concurrently,
    run_sql,
    write_fleet,
)
from wearwatch.anomaly.detector import Detector, detect
from wearwatch.anomaly.esd import EsdTest
from wearwatch.operators.smoothing import Smoother, smooth_telemetry
from wearwatch.plans import anomalies
from wearwatch.plans.common_sql import EVENTS, FAILURES, IS_USABLE
from wearwatch.schema import SENSORS

POINT_KEY_COLUMNS = ("machine_id", "sensor", "ts")


@pytest.fixture(scope="module")
def telemetry(fleet_dir):
    return brute_force.read_table_rows(fleet_dir, "telemetry")


@pytest.fixture(scope="module")
def expected(telemetry):
    """Return the (machine_id, sensor, ts) key of each anomaly in the smoothed series."""
    anomaly_keys = [
        outlier[:3] for outlier in brute_force.fleet_outliers(telemetry, smoothing=12)
    ]
    assert len(anomaly_keys) > 1000 and any(
        machine_id == 1 for machine_id, *_ in anomaly_keys
    )
    return anomaly_keys


@pytest.fixture(scope="module")
def results(spark, fleet_dir):
    jobs = {
        name: partial(getattr(anomalies, name), spark, fleet_dir)
        for name in anomalies.__all__
    }
    return {
        name: future.result() for name, future in run_jobs_concurrently(jobs).items()
    }


def test_fleet_anomalies_overwrites_previous_output(
    spark, fleet_dir, expected, tmp_path
):
    anomalies.fleet_anomalies(spark, fleet_dir, str(tmp_path), Detector())
    stored_df = anomalies.fleet_anomalies(spark, fleet_dir, str(tmp_path))
    assert to_sorted_tuples(stored_df, "machine_id", "error_id", "ts") == expected


def test_unsmoothed_esd_matches_brute_force(results, telemetry):
    assert to_sorted_tuples(results["seasonal_esd"]) == brute_force.fleet_outliers(
        telemetry
    )


def test_one_sided_esd_matches_brute_force(results, telemetry):
    expected_rows = [
        (direction, *outlier)
        for direction in ("neg", "pos")
        for outlier in brute_force.fleet_outliers(telemetry, direction=direction)
    ]
    assert (
        to_sorted_tuples(
            results["seasonal_esd_one_sided"],
            "direction",
            *POINT_KEY_COLUMNS,
            "value",
            "expected",
        )
        == expected_rows
    )


def test_longterm_esd_evaluates_blocks_independently(results, telemetry):
    assert to_sorted_tuples(
        results["seasonal_esd_longterm"]
    ) == brute_force.block_outliers(telemetry, 336)


def test_split_and_unsplit_series_have_same_anomalies_for_each_detector(
    spark, splitting_spark, fleet_dir
):
    detectors = [
        anomalies.FLEET_DETECTOR,
        Detector(EsdTest(direction="neg"), block_hours=100),
        Detector(season="stl"),
    ]
    unsplit_result, split_result = (
        detect(session.read.parquet(f"{fleet_dir}/telemetry.parquet"), *detectors)
        .filter("machine_id = 1")
        .toArrow()
        for session in (spark, splitting_spark)
    )
    assert set(unsplit_result["detector_no"].to_pylist()) == {0, 1, 2}
    assert_same_rows(split_result, unsplit_result)


def test_stl_detects_injected_spikes_under_strong_seasonality(spark, tmp_path):
    offsets = np.arange(720)
    volt = (
        170
        + 30 * np.sin(offsets / 24 * 2 * np.pi)
        + np.random.default_rng(0).uniform(-1, 1, 720)
    )
    volt[[114, 510]] += [15, -15]
    rows = [
        (offset, hour(offset), 1, value, 450.0, None, None)
        for offset, value in enumerate(volt.tolist())
    ]
    anomalies_df = anomalies.seasonal_esd_stl(
        spark, write_fleet(tmp_path, telemetry=rows)
    )
    assert to_sorted_tuples(anomalies_df, "sensor", "ts", "expected") == [
        ("volt", hour(114), pytest.approx(140, abs=1)),
        ("volt", hour(510), pytest.approx(200, abs=1)),
    ]


def test_stl_detects_isolated_spikes_in_ten_minute_readings(either_spark, tmp_path):
    offsets = np.arange(1800) / 6
    volt = (
        170
        + 3 * np.sin(offsets / 24 * 2 * np.pi)
        + np.random.default_rng(0).uniform(-1, 1, 1800)
    )
    volt[[687, 903]] += [5, -5]
    rows = [
        (step, hour(step / 6), 1, value, None, None, None)
        for step, value in enumerate(volt.tolist())
    ]
    anomalies_df = anomalies.seasonal_esd_stl(
        either_spark, write_fleet(tmp_path, telemetry=rows)
    )
    assert to_sorted_tuples(anomalies_df, "ts", "expected") == [
        (hour(114.5), pytest.approx(167, abs=0.5)),
        (hour(150.5), pytest.approx(173, abs=0.5)),
    ]


def test_recent_anomalies_are_relative_to_latest_timestamp_per_series(
    results, telemetry, expected
):
    latest_ts = {
        series: points[-1][0]
        for series, points in brute_force.group_sensor_series(telemetry).items()
    }
    ages = [(point, latest_ts[point[:2]] - point[2]) for point in expected]
    recent_rows = [
        (*point, age < timedelta(hours=1))
        for point, age in ages
        if age < timedelta(hours=24)
    ]
    assert recent_rows and to_sorted_tuples(results["recent_anomalies"]) == recent_rows


def test_annotated_readings_have_expected_averages_and_anomaly_flags(results, expected):
    rows = results["annotate_readings"].to_pylist()
    sensor_readings = [
        ((row["machine_id"], sensor, row["ts"]), sensor, row)
        for row in rows
        for sensor in SENSORS
    ]
    assert (
        sorted(point for point, sensor, row in sensor_readings if row[f"{sensor}_an"])
        == expected
    )
    averages = [
        (*point, row[name], row[f"{name}_avg"])
        for point, name, row in sensor_readings
        if row[f"{name}_avg"] is not None
    ]
    assert sorted(averages) == to_sorted_tuples(results["recursive_average"])


def test_recursive_average_matches_brute_force(either_spark, fleet_dir, telemetry):
    window_sizes = (12, 24, 300, 1)
    smoothed_rows = to_sorted_tuples(
        anomalies.recursive_average(either_spark, fleet_dir, Smoother(window_sizes))
    )
    expected_averages = [
        average
        for (_, sensor), points in sorted(
            brute_force.group_sensor_series(telemetry).items()
        )
        for average in brute_force.smoothed(
            [value for _, value in points], window_sizes[SENSORS.index(sensor)]
        )
    ]
    np.testing.assert_allclose(
        [row[-1] for row in smoothed_rows], expected_averages, rtol=1e-12
    )


@pytest.mark.parametrize(
    "keep_first, averages",
    [(False, [10, 20, 25, 30, 36.666667]), (True, [10, 15, 20, 26.666667, 34.444444])],
)
def test_both_smoothing_modes_match_hand_computed_values(spark, keep_first, averages):
    telemetry_df = make_dataframe(
        spark,
        "telemetry",
        [(step, hour(step), 1, 10.0 * step, 0.1, None, None) for step in range(1, 6)],
    )
    result = to_sorted_tuples(
        smooth_telemetry(telemetry_df, Smoother(3, keep_first)),
        "volt_avg",
        "rotate_avg",
        "pressure_avg",
    )
    assert result == [(pytest.approx(average), 0.1, None) for average in averages]


def test_settings_sweep_counts_match_brute_force(results, telemetry):
    series_sizes = [
        (sensor, len(points))
        for (_, sensor), points in brute_force.group_sensor_series(telemetry).items()
    ]
    expected_rows = []
    for window_size in (12, 24):
        for setting, options in {
            "batch": {},
            "online": {"alpha": 0.1, "one_in": 20},
        }.items():
            outliers = brute_force.fleet_outliers(telemetry, window_size, **options)
            for sensor in SENSORS:
                tested_sizes = [
                    size for name, size in series_sizes if name == sensor and size >= 48
                ]
                flagged_ids = [
                    machine_id for machine_id, name, *_ in outliers if name == sensor
                ]
                expected_rows.append(
                    (
                        sensor,
                        window_size,
                        setting,
                        len(tested_sizes),
                        sum(tested_sizes),
                        len(flagged_ids),
                        len(set(flagged_ids)),
                    )
                )
    assert to_sorted_tuples(results["detector_settings_sweep"]) == sorted(expected_rows)


def test_split_and_unsplit_series_have_same_sweep_counts(
    splitting_spark, fleet_dir, results
):
    unsplit_rows = [
        row
        for row in to_sorted_tuples(results["detector_settings_sweep"])
        if row[1] == 12
    ]
    assert (
        to_sorted_tuples(
            anomalies.detector_settings_sweep(splitting_spark, fleet_dir, [12])
        )
        == unsplit_rows
    )


def test_detections_are_reconciled_with_error_log(results, fleet_dir, expected):
    errors = run_sql(
        f"SELECT machine_id, code, ts FROM ({EVENTS}) WHERE kind = 'e' AND {IS_USABLE}",
        fleet_dir,
    )
    logged = set(to_sorted_tuples(errors))
    detected = {
        (machine_id, SENSORS.index(sensor) + 1, ts)
        for machine_id, sensor, ts in expected
    }
    match_counts = [
        Counter(point[:2] for point in subset)
        for subset in (detected & logged, detected - logged, logged - detected)
    ]
    expected_rows = [
        (*key, *(counts[key] for counts in match_counts))
        for key in sorted(sum(match_counts, Counter()))
    ]
    assert (
        all(match_counts)
        and to_sorted_tuples(results["detections_vs_error_log"]) == expected_rows
    )


def test_lead_times_are_measured_from_earliest_warning(results, fleet_dir, expected):
    failures = to_sorted_tuples(run_sql(FAILURES, fleet_dir))
    for code, sensor, n_failures, n_warned, mean_lead in to_sorted_tuples(
        results["anomaly_lead_times"]
    ):
        gaps_per_failure = [
            [
                (failed_at - ts) / timedelta(hours=1)
                for *series, ts in expected
                if series == [machine_id, sensor]
            ]
            for machine_id, failed_at, failure_code in failures
            if failure_code == code
        ]
        lead_times = [
            max(warning_gaps)
            for gaps in gaps_per_failure
            if (warning_gaps := [gap for gap in gaps if 3 <= gap <= 48])
        ]
        assert (n_failures, n_warned) == (len(gaps_per_failure), len(lead_times))
        assert mean_lead == (pytest.approx(np.mean(lead_times)) if lead_times else None)


def is_approx_median(estimate, values):
    sorted_values, size = sorted(values), len(values)
    return (
        sorted_values[max(int(0.49 * size) - 1, 0)]
        <= estimate
        <= sorted_values[min(int(0.51 * size) + 1, size - 1)]
    )


def test_approx_baselines_are_close_to_exact_medians(results, telemetry):
    series = brute_force.group_sensor_series(telemetry)
    estimates = to_sorted_tuples(results["approx_seasonal_baseline"])
    assert [row[:4] for row in estimates] == [
        row[:4] for row in to_sorted_tuples(results["seasonal_baseline"])
    ]
    for machine_id, sensor, hour_of_day, _, estimate in estimates:
        assert is_approx_median(
            estimate,
            [x for ts, x in series[machine_id, sensor] if ts.hour == hour_of_day],
        )


def test_approx_median_and_mad_are_within_tolerance(either_spark, fleet_dir, telemetry):
    series = brute_force.group_sensor_series(telemetry)
    estimates = to_sorted_tuples(
        anomalies.approx_series_spread(either_spark, fleet_dir)
    )
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(points)) for key, points in series.items()
    )
    for machine_id, sensor, _, median, mad in estimates:
        values = [value for _, value in series[machine_id, sensor]]
        assert is_approx_median(median, values)
        assert is_approx_median(mad, [abs(value - median) for value in values])
