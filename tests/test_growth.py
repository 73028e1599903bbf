"""Test that shuffle volume, cache usage and task counts scale with fleet size."""

import re
import time
from unittest.mock import Mock, patch

import pytest

from tests.support import (
    assert_same_rows,
    make_dataframe,
    hour,
    to_sorted_tuples,
    session_with_limit,
)
from wearwatch.anomaly import detector
from wearwatch.anomaly.esd import EsdTest
from wearwatch.ml.matrix import Examples
from wearwatch.ml.search import cross_validate
from wearwatch.operators import joins
from wearwatch.operators.readings import reading_times, deduplicate_readings
from wearwatch.operators.series import TASK_ROWS
from wearwatch.plans import anomalies, features, quality, refresh
from wearwatch.schema import SENSORS
from wearwatch.sources.delivery import parse_lines
from wearwatch.sources.folders import size_in_bytes
from wearwatch.sources.history import append_history, read_history, save_history
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.scratch import BROADCAST_SETTING, materialize
from wearwatch.sources.tables import read_table, create_small_dataframe
from wearwatch.sources.text_lines import read_lines
from wearwatch.streaming import predictions


def test_large_upsert_shuffles_only_existing_rows_in_key_range(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, 0)
    table = KeyedTable(session, str(tmp_path), "key bigint, value int", ["key"])
    table.upsert(
        create_small_dataframe(
            session, [(key, 0) for key in (*range(100), None)], table.schema
        )
    )
    table.upsert(create_small_dataframe(session, [(90, 1), (92, 1)], table.schema))
    with patch.object(joins, "salted_join", wraps=joins.salted_join) as salted_join_spy:
        assert to_sorted_tuples(table.read()) == [
            (key, int(key in (90, 92))) for key in (*range(100), None)
        ]
    assert to_sorted_tuples(salted_join_spy.call_args.args[0], "key") == [
        (90,),
        (91,),
        (92,),
    ]


def test_small_files_are_packed_into_fewer_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    for i in range(30):
        (tmp_path / f"{i:02d}.csv").write_text("a\nb\n")
    lines_df = read_lines(session, str(tmp_path))
    expected = [
        (f"{i:02d}.csv", *line) for i in range(30) for line in enumerate("ab", 1)
    ]
    assert to_sorted_tuples(lines_df, "file_name", "line_no", "line_text") == expected
    assert len(lines_df.inputFiles()) <= 8


class SlowCandidate:
    """Stub model candidate that records the peak number of concurrent fit calls."""

    learner = "slow"

    def __init__(self):
        self.running, self.most = [], 0

    def fit(self, examples):
        self.running.append(examples.label)
        self.most = max(self.most, len(self.running))
        time.sleep(0.5)
        self.running.pop()
        return Mock()


def test_cross_validation_limits_concurrency_on_large_folds(spark, monkeypatch):
    monkeypatch.setattr("wearwatch.ml.search.with_scores", lambda model, df: df)
    scored_df = spark.range(4).selectExpr(
        "id div 2 AS fold", "id % 2 AS y", "double(y) AS probability", "y AS prediction"
    )
    folds = [
        Examples(scored_df.filter(f"fold = {fold}"), "y", n_rows=10**7, positives=1)
        for fold in range(2)
    ]
    candidate = SlowCandidate()
    assert [trial.auc for trial in cross_validate(folds, [candidate] * 3)] == [1.0] * 3
    assert candidate.most <= len(folds)


def with_task_rows(spark, task_rows):
    session = spark.newSession()
    session.conf.set(TASK_ROWS, task_rows)
    return session


def assert_tasks_scale_with_rows(job, spark, fleet_dir, capsys):
    """Assert that sizing tasks at a tenth of the readings yields at least ten tasks and the same result."""
    n_readings = reading_times(read_table(spark, fleet_dir, "telemetry")).count()
    result_df = job(with_task_rows(spark, n_readings // 10), fleet_dir)
    result_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(machine_id#\d+L, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert len(partition_counts) == 1 and int(partition_counts[0]) >= 10
    assert_same_rows(result_df, job(spark, fleet_dir))


def test_machine_coverage_has_bounded_task_size(spark, fleet_dir, capsys):
    assert_tasks_scale_with_rows(quality.machine_coverage, spark, fleet_dir, capsys)


@pytest.mark.parametrize("stored_seq, needs_join", [(10**15, False), (2**63 - 1, True)])
def test_delivered_readings_are_upserted_by_version(
    spark, capsys, stored_seq, needs_join
):
    values = (1.0,) * len(SENSORS)
    telemetry_df = make_dataframe(
        spark,
        "telemetry",
        [(1, hour(0), 7, *values), (stored_seq, hour(1), 7, *values)],
    )
    lines_df = parse_lines(
        make_dataframe(
            spark,
            "delivery_lines",
            [(2, "a.csv", "telemetry", 2, f"{hour(1)},7,5,,5,5")],
        )
    )
    merged_df = refresh._merged_telemetry(
        telemetry_df, lines_df, joins.KeySet(lines_df, "machine_id")
    )
    merged_df.explain()
    assert ("LeftAnti" in capsys.readouterr().out) == needs_join
    assert to_sorted_tuples(
        deduplicate_readings(merged_df), "ts", "volt", "rotate"
    ) == [(hour(0), 1.0, 1.0), (hour(1), 5.0, None)]


def test_streaming_features_repartition_and_materialize_once(spark, capsys):
    session = with_task_rows(spark, 10)
    columns = (
        "id AS seq",
        "7L AS machine_id",
        "TIMESTAMP_NTZ '2015-01-01' + id * INTERVAL 1 HOUR AS ts",
    )
    readings_df = session.range(1, 31).selectExpr(
        *columns, "id AS reading_no", *(f"1D AS {name}" for name in SENSORS)
    )
    events_df = readings_df.filter("seq = 12").selectExpr(
        "machine_id", "ts", "'m' AS kind", "1 AS code"
    )
    batch = Mock(
        load_state=lambda name, schema: create_small_dataframe(session, [], schema)
    )
    with patch.object(predictions, "materialize", wraps=materialize) as materialize_spy:
        features_df = predictions._build_features(batch, readings_df, events_df)
    materialize_spy.call_args.args[0].explain()
    assert (
        materialize_spy.call_count,
        capsys.readouterr().out.count("REPARTITION"),
    ) == (1, 1)
    assert [hours for _, hours in to_sorted_tuples(features_df, "ts", "dm_1")] == [
        0,
        3,
        6,
        0,
        0,
        3,
        6,
        9,
        12,
        15,
    ]


def test_detectors_share_residuals_of_long_series(spark):
    rows = [
        (i, hour(i), 7, i * 37 % 101 + {50: 900.0, 70: -900.0}.get(i, 0.0), *[None] * 3)
        for i in range(240)
    ]
    detectors = [
        detector.Detector(EsdTest(direction=direction)) for direction in ("pos", "neg")
    ]
    with patch.object(
        detector, "long_series_outliers", wraps=detector.long_series_outliers
    ) as long_series_spy:
        outliers_df = detector.detect(
            make_dataframe(session_with_limit(spark, 200), "telemetry", rows),
            *detectors,
        )
    assert long_series_spy.call_args.args[1].count() == len(rows)
    assert to_sorted_tuples(outliers_df, "detector_no", "ts") == [
        (0, hour(50)),
        (1, hour(70)),
    ]


def test_large_history_batch_is_compressed_and_round_trips(spark, tmp_path):
    session = with_task_rows(spark, 10)
    readings_df = make_dataframe(
        session,
        "telemetry",
        [(i, hour(i), i % 3, i / 7, None, 1.0, 2.0) for i in range(30)],
    )
    append_history(readings_df, str(tmp_path), 0)
    assert list(tmp_path.glob("*/*/*.csv.gz")) and not list(tmp_path.glob("*/*/*.csv"))
    columns = "machine_id", "ts", *SENSORS
    assert to_sorted_tuples(
        read_history(session, str(tmp_path)), *columns
    ) == to_sorted_tuples(readings_df, *columns)
    assert (
        to_sorted_tuples(read_history(session, str(tmp_path), 0), *columns)
        == to_sorted_tuples(readings_df, *columns)[:10]
    )


def test_training_rows_has_bounded_task_size(spark, fleet_dir, capsys):
    assert_tasks_scale_with_rows(features.training_rows, spark, fleet_dir, capsys)


def test_save_history_skips_shuffle_for_prepartitioned_readings(spark, tmp_path):
    session = with_task_rows(spark, 10)
    telemetry_df = make_dataframe(
        session,
        "telemetry",
        [(i, hour(i), i % 3, i / 7, None, 1.0, 2.0) for i in range(60)],
    )
    save_history(deduplicate_readings(telemetry_df), str(tmp_path), gathered=True)
    assert len(list(tmp_path.glob("*/*/*.csv"))) == 3
    columns = "machine_id", "ts", *SENSORS
    assert to_sorted_tuples(
        read_history(session, str(tmp_path)), *columns
    ) == to_sorted_tuples(telemetry_df, *columns)


def test_compact_materialization_reduces_size_of_sorted_data(spark):
    df = spark.range(50_000).selectExpr(
        "id", "TIMESTAMP_NTZ '2015-01-01' + id * INTERVAL 1 HOUR AS ts"
    )
    tables = materialize(df), materialize(df, compact=True)
    default_bytes, compact_bytes = (
        sum(size_in_bytes(spark, file) for file in table.inputFiles())
        for table in tables
    )
    assert compact_bytes < default_bytes / 4
    assert_same_rows(*tables)


def test_seasonal_esd_has_bounded_task_size(spark, fleet_dir, capsys):
    assert_tasks_scale_with_rows(anomalies.seasonal_esd, spark, fleet_dir, capsys)


def test_warning_intervals_has_bounded_task_size(spark, fleet_dir, capsys):
    assert_tasks_scale_with_rows(features.warning_intervals, spark, fleet_dir, capsys)


def test_hours_since_event_has_bounded_task_size(spark, fleet_dir, capsys):
    assert_tasks_scale_with_rows(features.hours_since_event, spark, fleet_dir, capsys)


def test_failure_labels_unsampled_has_bounded_task_size(spark, fleet_dir, capsys):
    assert_tasks_scale_with_rows(
        features.failure_labels_unsampled, spark, fleet_dir, capsys
    )
