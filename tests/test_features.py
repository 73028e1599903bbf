"""Test feature computation on hand-checkable examples, and the steps of the feature jobs."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests import brute_force
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    make_dataframe,
    hour,
    to_sorted_tuples,
    run_sql,
    write_fleet,
)
from wearwatch.anomaly.detector import Detector
from wearwatch.functions.times import MICROS_PER_MINUTE, Horizon
from wearwatch.operators.events import encode_events
from wearwatch.operators.features import FeatureSpec, feature_rows
from wearwatch.operators.validation import (
    DataCheckError,
    count_kept_readings,
    count_readings,
    require_aligned_blocks,
)
from wearwatch.plans import anomalies, features, features_sql


def make_ramp_telemetry(machine_id, count):
    """Return hourly telemetry rows whose voltage equals the hour offset."""
    return [
        (1000 * machine_id + step, hour(step), machine_id, float(step), 0.1, None, 1e9)
        for step in range(count)
    ]


def build_feature_rows(spark, telemetry, failures, **spec):
    events_df = encode_events({"f": make_dataframe(spark, "failures", failures)})
    return feature_rows(
        make_dataframe(spark, "telemetry", telemetry),
        events_df,
        spec=FeatureSpec(kinds=("f",), **spec),
    )


@pytest.fixture(scope="module")
def rows(spark):
    failures = [
        (hour(60), 1, "comp1"),
        *[(hour(30), 1, "comp2")] * 2,
        (hour(30.5), 1, "comp3"),
    ]
    table = build_feature_rows(
        spark, make_ramp_telemetry(0, 9) + make_ramp_telemetry(1, 72), failures
    ).toArrow()
    return {(row["machine_id"], row["ts"]): row for row in table.to_pylist()}


@pytest.mark.parametrize(
    "at, mean, flag, clock, label",
    [
        (2, 5.5, 1, 0, 0),
        (11, 5.5, 0, 9, 0),
        (14, 8.5, 0, 12, 1),
        (59, 53.5, 0, 57, 1),
        (62, 56.5, 1, 0, 1),
        (65, 59.5, 1, 0, 0),
        (68, 62.5, 0, 3, 0),
    ],
)
def test_features_for_ramp_with_single_failure(rows, at, mean, flag, clock, label):
    row = rows[1, hour(at)]
    assert (row["volt_ma_12"], row["volt_sd_12"]) == pytest.approx((mean, 13**0.5))
    assert (row["f_1"], row["df_1"], row["y_1"]) == (flag, clock, label)


def test_isolated_failure_labels_seventeen_rows(rows):
    assert sum(row["y_1"] for row in rows.values()) == 17


def test_duplicate_and_unaligned_events_do_not_reset_time_since_event(rows):
    row = rows[1, hour(32)]
    assert (row["f_2"], row["df_2"], row["f_3"], row["df_3"]) == (2, 30, 0, 30)
    assert not any(row["y_2"] or row["y_3"] for row in rows.values())


def test_constant_values_have_zero_stddev_and_backfill_is_per_machine(rows):
    assert {
        (row["rotate_ma_3"], row["rotate_sd_3"], row["vibration_sd_3"])
        for row in rows.values()
    } == {(0.1, 0, 0)}
    assert [rows[0, hour(step)]["volt_ma_12"] for step in (2, 5, 8)] == [None] * 3


def test_heavily_duplicated_reading_does_not_change_features(spark, splitting_spark):
    telemetry = make_ramp_telemetry(1, 72)
    failures = [(hour(60), 1, "comp1")]
    result_df = build_feature_rows(
        splitting_spark, telemetry + [telemetry[60]] * 5000, failures
    )
    assert_same_rows(result_df, build_feature_rows(spark, telemetry, failures))


def test_custom_windows_stride_time_unit_and_duplicate_handling(spark):
    spec = {
        "sensors": ("volt",),
        "windows": (2,),
        "stride": 2,
        "codes": (7,),
        "event_window": 2,
    }
    options = {
        "count_repeats": False,
        "clock_unit": MICROS_PER_MINUTE,
        "horizon": Horizon(1, 2),
    }
    result_df = build_feature_rows(
        spark, make_ramp_telemetry(1, 8), [(hour(4), 1, "comp7")] * 2, **spec, **options
    )
    assert to_sorted_tuples(result_df, "volt_ma_2", "f_7", "df_7", "y_7") == [
        (0.5, 1, 0, 0),
        (2.5, 0, 120, 1),
        (4.5, 1, 0, 0),
        (6.5, 0, 120, 0),
    ]


def test_training_table_rejects_duplicate_machine_ids(spark, tmp_path):
    data_dir = write_fleet(
        tmp_path,
        telemetry=make_ramp_telemetry(1, 6),
        machines=[(1, "a", 1), (1, "b", 2)],
    )
    with pytest.raises(DataCheckError, match="machines repeats"):
        features.training_table(spark, data_dir)


@pytest.mark.parametrize(
    "blocks, counts",
    [
        ({"a": ["x"], "b": ["x"]}, {"a": 1, "b": 1}),
        ({"a": ["x"], "b": ["y"]}, {"a": 1, "b": 2}),
    ],
)
def test_rejects_misaligned_blocks(blocks, counts):
    with pytest.raises(DataCheckError):
        require_aligned_blocks(blocks, counts)


@pytest.mark.parametrize("damage", [lambda df: df.limit(2), lambda df: df.union(df)])
def test_training_table_fails_on_row_count_mismatch(
    spark, tmp_path, monkeypatch, damage
):
    monkeypatch.setattr(
        features, "feature_rows", lambda *args: damage(feature_rows(*args))
    )
    with pytest.raises(DataCheckError, match="differ in length"):
        features.training_table(
            spark, write_fleet(tmp_path, telemetry=make_ramp_telemetry(1, 10) * 2)
        )


def test_jobs_can_reuse_stored_training_table(spark, tmp_path):
    stored_df = features.training_table(
        spark,
        write_fleet(tmp_path / "in", telemetry=make_ramp_telemetry(1, 10)),
        str(tmp_path),
    )
    session = spark.newSession()
    session.conf.set(features.STORED_TRAINING_TABLE, str(tmp_path / "training_table"))
    assert_same_rows(
        features.training_rows(session, "no other input is read"), stored_df
    )


def test_reading_counts_report_duplicates_series_lengths_and_sample_size(spark):
    null_key_rows = [
        (9001, None, 1, 0.0, 0.0, 0.0, 0.0),
        (9002, hour(0), None, 0.0, 0.0, 0.0, 0.0),
    ] * 2
    counts_df = count_readings(
        make_dataframe(
            spark,
            "telemetry",
            [
                *make_ramp_telemetry(1, 7),
                *make_ramp_telemetry(1, 1) * 2,
                *make_ramp_telemetry(2, 2),
                *null_key_rows,
            ],
        )
    )
    assert set(to_sorted_tuples(counts_df)) == {
        (1, hour(0), 3, 1),
        (1, None, 6, 6),
        (2, None, 2, 2),
    }
    assert [count_kept_readings(counts_df, stride) for stride in (1, 2, 3)] == [9, 4, 2]


def test_precomputed_counts_skip_scan_for_long_series(spark):
    telemetry_df = make_dataframe(
        spark, "telemetry", make_ramp_telemetry(1, 6)
    ).repartition(2)
    failing_df = telemetry_df.mapInArrow(lambda _: iter([1 / 0]), telemetry_df.schema)
    features_df = feature_rows(
        failing_df,
        None,
        None,
        FeatureSpec(kinds=(), horizon=None),
        count_readings(telemetry_df),
    )
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        features_df.collect()


def test_detections_replace_error_log(spark, fleet_dir, tmp_path):
    output_dir = tmp_path / "output"
    training_df = features.training_table_from_detections(
        spark, fleet_dir, str(output_dir)
    )

    inputs = {
        name: brute_force.read(fleet_dir, name)
        for name in ("telemetry", "maintenance", "failures", "machines")
    }
    outliers = brute_force.fleet_outliers(inputs["telemetry"].to_pylist(), smoothing=12)
    error_log = [(ts, machine_id, sensor) for machine_id, sensor, ts, *_ in outliers]
    reference_dir = write_fleet(tmp_path / "swapped", error_log=error_log, **inputs)
    assert_same_rows(training_df, run_sql(features_sql.TRAINING_TABLE, reference_dir))

    key_checks = json.loads((output_dir / "reports/key_checks.json").read_text())
    assert [name for name, check in key_checks.items() if check["passed"]] == [
        "machines"
    ]
    assert (
        spark.read.parquet(str(output_dir / "reports/reconciled_maintenance"))
        .filter("NOT one_to_one")
        .count()
        > 0
    )
    assert ("comp4 ",) in to_sorted_tuples(
        spark.read.parquet(str(output_dir / "quarantine/events")), "category"
    )


def test_detection_reruns_only_when_input_or_output_changes(spark, tmp_path):
    data_dir = write_fleet(tmp_path / "input", telemetry=make_ramp_telemetry(1, 60))

    def run_and_list_files():
        return set(
            Path(
                features.detection_step(spark, data_dir, str(tmp_path / "output"))[
                    "folder"
                ]
            ).iterdir()
        )

    initial_files = run_and_list_files()
    assert run_and_list_files() == initial_files
    add_parquet_file(data_dir, "telemetry", make_ramp_telemetry(2, 60))
    assert run_and_list_files() != initial_files
    replacement_files = anomalies.fleet_anomalies(
        spark, data_dir, str(tmp_path / "output"), Detector()
    ).inputFiles()
    assert not {Path(file).name for file in replacement_files} & {
        file.name for file in run_and_list_files()
    }
