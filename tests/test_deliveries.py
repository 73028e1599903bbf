"""Tests for parsing delivery lines, loading files and merging deliveries into stored tables. All data is synthetic."""

import logging
import os
from datetime import datetime

import numpy as np
import pytest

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
from wearwatch.ml.registry import Registry
from wearwatch.plans import ingest, ingest_sql, quality, refresh
from wearwatch.schema import FEATURES
from wearwatch.sources.delivery import parse_lines
from wearwatch.sources.tables import read_table
from wearwatch.sources.text_lines import read_lines

TIME = "2015-11-21 06:00:00"

STATUS_CASES = [
    ("errors", "12/31/2015 12:00:00 AM,1,volt", "loaded"),
    ("errors", "02/29/2016 09:59:59 PM,1,error5", "loaded"),
    ("errors", f"\v{TIME}\f,\t007 ,volt\r", "loaded"),
    ("errors", "\v\f\r", "blank"),
    ("errors", "\u00a0", "bad_width"),
    ("Errors", f"{TIME},1,volt", "bad_feed"),
    ("errors", f"{TIME},1,volt,", "bad_width"),
    *(
        ("errors", f"{timestamp},x,x", "bad_time")
        for timestamp in (
            "2/29/2015 1:00:00 AM",
            "1/1/2015 0:00:00 AM",
            "1/1/2015 1:00:60 AM",
            "1/1/2015 1:00:00 am",
            "1/1/15 1:00:00 AM",
            "2015-11-21 24:00:00",
            "2015-11-21T06:00:00",
            "2015-1-21 06:00:00",
            "0000-01-01 00:00:00",
            f"{TIME}.5",
            f"{TIME}\u2028",
        )
    ),
    *(
        ("errors", f"{TIME},{machine_id},x", "bad_machine")
        for machine_id in ("", "-1", "1.0", "１", "1" * 19)
    ),
    *(
        ("failures", f"{TIME},1,{category}", "bad_value")
        for category in ("volt", "", "comp３")
    ),
    *(
        ("telemetry", f"{TIME},1,1,2,3,{value}", "loaded")
        for value in ("", "NaN", "+1.", "-.5E-3")
    ),
    *(
        ("telemetry", f"{TIME},1,1,2,3,{value}", "bad_value")
        for value in ("nan", "1e999", "Infinity", "1d", ".")
    ),
    *(("machines", f"1,any text,{age}", "loaded") for age in ("", "NaN", "9" * 9)),
    *(
        ("machines", f"1,any text,{age}", "bad_value")
        for age in ("-1", "1e1", "9" * 10)
    ),
]


def write_text(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())


def delivery(first_line_id, feed, *lines):
    """Build the ``delivery_lines`` rows for a single feed file, including its header."""
    indexed_lines = enumerate(["header", *lines])
    return [
        (first_line_id + index, f"{feed}{first_line_id}.csv", feed, index + 1, text)
        for index, text in indexed_lines
    ]


def test_parse_lines_assigns_first_matching_status(spark):
    lines = [
        (line_id, "file", feed, 2, text)
        for line_id, (feed, text, _) in enumerate(STATUS_CASES)
    ]
    parsed_rows = to_sorted_tuples(
        parse_lines(make_dataframe(spark, "delivery_lines", lines)),
        "line_id",
        "feed",
        "line_text",
        "status",
        "ts",
    )
    assert [row[1:4] for row in parsed_rows] == STATUS_CASES
    assert [row[4] for row in parsed_rows[:2]] == [
        datetime(2015, 12, 31),
        datetime(2016, 2, 29, 21, 59, 59),
    ]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    write_text(tmp_path / "site one/long.csv", *map(str, range(1, 501)))
    write_text(tmp_path / "short.csv", "1", "2")
    lines = to_sorted_tuples(
        read_lines(session, str(tmp_path)),
        "line_id",
        "line_no",
        "line_text",
        "file_name",
    )
    assert [line_id - lines[0][0] for line_id, *_ in lines] == list(range(502))
    assert all(str(line_no) == text for _, line_no, text, _ in lines)
    assert {name for *_, name in lines} == {"site one/long.csv", "short.csv"}


def test_loading_files_into_input_tables_is_idempotent(spark, tmp_path):
    readings = ["\ufeffheader\r", "", f"{TIME},1,1,2,,4\r", f"{TIME},x,1,2,3,4"]
    write_text(tmp_path / "telemetry/a/telemetry_01.csv", *readings)
    write_text(tmp_path / "telemetry/a/errors_01.csv", "header", f"{TIME},1,pressure")
    write_text(tmp_path / "telemetry/machines.csv", "header", "1,m1,7")
    write_text(tmp_path / "telemetry/readme.txt", "header", "hello")
    for _ in range(2):
        ingest.load_fleet_files(
            spark, str(tmp_path / "telemetry"), str(tmp_path / "out")
        )

    tables_dir = str(tmp_path / "out/tables")
    timestamp = datetime.fromisoformat(TIME)
    assert to_sorted_tuples(read_table(spark, tables_dir, "telemetry").drop("seq")) == [
        (timestamp, 1, 1.0, 2.0, None, 4.0)
    ]
    assert to_sorted_tuples(read_table(spark, tables_dir, "machines")) == [(1, "m1", 7)]
    assert to_sorted_tuples(ingest.event_codes(spark, tables_dir), "kind", "code") == [
        ("e", 3)
    ]
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out/quarantine/lines")),
        "file_name",
        "line_no",
        "status",
    ) == [
        ("a/telemetry_01.csv", 4, "bad_machine"),
        ("readme.txt", 2, "bad_feed"),
    ]


def test_feature_validation_handles_directory_file_and_missing_paths(
    spark, tmp_path, caplog
):
    labelled_line = ",".join([*FEATURES, "y_1"])
    write_text(tmp_path / "good.csv", labelled_line, labelled_line, "1,2")
    write_text(tmp_path / "unlabelled.csv", ",".join(FEATURES))
    assert to_sorted_tuples(quality.check_feature_folder(spark, str(tmp_path))) == [
        ("good.csv", 37, True, 2, 1),
        ("unlabelled.csv", 36, False, 0, 0),
    ]
    assert to_sorted_tuples(
        quality.check_feature_folder(spark, str(tmp_path / "good.csv")), "file_name"
    ) == [("good.csv",)]
    with caplog.at_level(logging.WARNING):
        assert (
            quality.check_feature_folder(spark, str(tmp_path / "missing")).count() == 0
        )
    assert "missing" in caplog.text


def test_upsert_merges_second_delivery_into_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    machines = [(1, "old", 1), (2, "old", 2)]
    first_dir = write_fleet(
        tmp_path / "a",
        machines=machines,
        delivery_lines=delivery(0, "machines", "2,,", "3,new,3"),
    )
    second_dir = write_fleet(
        tmp_path / "b",
        machines=machines,
        delivery_lines=delivery(10, "machines", "3,newer,4"),
    )
    ingest.upsert_machines(spark, first_dir, output_dir)
    assert to_sorted_tuples(ingest.upsert_machines(spark, second_dir, output_dir)) == [
        (1, "old", 1, "kept"),
        (2, None, None, "kept"),
        (3, "newer", 4, "updated"),
    ]


def test_staged_deliveries_are_appended_exactly_once(spark, tmp_path):
    data_dir = write_fleet(tmp_path / "fleet")
    for day in (1, 1, 2):
        file = tmp_path / f"day{day}/failures.csv"
        write_text(file, "header", f"{TIME},1,comp2")
        os.utime(file, (day * 86400, day * 86400))
        ingest.stage_delivery(spark, str(file.parent), data_dir)
        events_df = ingest.append_event_files(spark, data_dir, str(tmp_path / "out"))
        assert to_sorted_tuples(events_df, "kind", "code") == [("f", 2)] * day


@pytest.mark.parametrize(
    ("job", "log"),
    [
        (ingest.append_event_files, "events"),
        (refresh.refresh_anomaly_store, "loaded_lines"),
        (refresh.refresh_training_table, "loaded_lines"),
    ],
)
def test_lines_load_exactly_once_with_equal_mtimes_or_restaged_folder(
    spark, tmp_path, job, log
):
    data_dir = write_fleet(tmp_path / "fleet")
    for machine_id, (folder, mtime) in enumerate(
        [("north", 1000), ("south", 1000), ("north", 2000)]
    ):
        file = tmp_path / f"{folder}/failures_{machine_id}.csv"
        write_text(file, "header", f"{TIME},{machine_id},comp2")
        os.utime(file, (mtime, mtime))
        ingest.stage_delivery(spark, str(file.parent), data_dir)
        job(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out" / log)), "machine_id"
    ) == [(0,), (1,), (2,)]


def test_ambiguous_file_name_is_rejected_unless_resolved_by_feed_patterns(
    spark, tmp_path
):
    write_text(
        tmp_path / "failures/from_maintenance_team.csv", "header", f"{TIME},1,comp2"
    )
    write_text(tmp_path / "telemetry/machines_1-50.csv", "header", f"{TIME},1,1,2,3,4")

    def get_load_statuses(**options):
        return to_sorted_tuples(
            ingest.load_fleet_files(spark, str(tmp_path), **options).filter(
                "line_no = 2"
            ),
            "feed",
            "status",
        )

    assert get_load_statuses() == [
        ("failures", "loaded"),
        ("telemetry or machines", "bad_feed"),
    ]
    folder_patterns = {"failures": "^failures/", "telemetry": "^telemetry/"}
    assert get_load_statuses(feed_patterns=folder_patterns) == [
        ("failures", "loaded"),
        ("telemetry", "loaded"),
    ]


def test_score_delivery_logs_only_new_and_changed_predictions_exactly_once(
    spark, tmp_path
):
    telemetry = [
        (
            100 * machine_id + step,
            hour(step),
            machine_id,
            30.0 * ((machine_id, step) == (2, 14)),
            0.0,
            0.0,
            0.0,
        )
        for machine_id in (1, 2, 3, 4)
        for step in range(15)
    ]
    lines = [
        f"{hour(14)},1,30,0,0,0",
        f"{hour(14)},2,0,0,0,0",
        f"{hour(12.5)},3,0,0,0,0",
    ]
    data_dir = write_fleet(
        tmp_path / "in",
        telemetry=telemetry,
        machines=[(machine_id, "m", 1) for machine_id in (1, 2, 3, 4)],
        delivery_lines=delivery(0, "telemetry", *lines),
        model_registry=[(1, hour(0), None, -1.0, [1.0] + [0.0] * 36)],
    )
    expected_changes = [
        (1, hour(14), "raised"),
        (2, hour(14), "cleared"),
        (3, hour(13), "added"),
        (3, hour(14), "removed"),
    ]
    for _ in range(2):
        report_df = refresh.score_delivery(spark, data_dir, str(tmp_path))
        assert (
            to_sorted_tuples(
                report_df.filter("change != 'same'"), "machine_id", "ts", "change"
            )
            == expected_changes
        )
        assert report_df.count() == 21
        log_rows = to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "prediction_log")),
            "run",
            "machine_id",
            "ts",
            "prediction",
        )
        assert log_rows[20:] == [
            (1, 1, hour(14), 1),
            (1, 2, hour(14), 0),
            (1, 3, hour(13), 0),
        ]


def test_score_delivery_logs_no_duplicates_after_model_rollback_is_reverted(
    spark, tmp_path
):
    data_dir = write_fleet(
        tmp_path / "in",
        telemetry=[(step, hour(step), 1, 0.0, 0.0, 0.0, 0.0) for step in range(15)],
        machines=[(1, "m", 1)],
        delivery_lines=delivery(0, "telemetry", f"{hour(14)},1,30,0,0,0"),
        model_registry=[
            (version, hour(version), None, -version / 10, [1.0] + [0.0] * 36)
            for version in (11, 12)
        ],
    )
    for version in (12, 11, 12):
        Registry(spark, data_dir).announce(version)
        refresh.score_delivery(spark, data_dir, str(tmp_path))
    log_df = spark.read.parquet(str(tmp_path / "prediction_log"))
    assert to_sorted_tuples(log_df.groupBy("run", "model_version").count()) == [
        (0, 12, 5),
        (1, 12, 1),
        (2, 11, 5),
    ]


def test_append_event_files_is_idempotent(spark, fleet_dir, tmp_path):
    ingest.append_event_files(spark, fleet_dir, str(tmp_path))
    rerun_df = ingest.append_event_files(spark, fleet_dir, str(tmp_path))
    assert_same_rows(rerun_df, run_sql(ingest_sql.APPEND_EVENT_FILES, fleet_dir))


def test_incremental_anomaly_refresh_matches_full_recompute(spark, fleet_dir):
    merged_rows = run_sql(
        f"SELECT *, 0 AS seq FROM ({ingest_sql.UPSERT_TELEMETRY})", fleet_dir
    ).to_pylist()
    expected = [
        (*outlier[:3], outlier[0] in (1, 2, 3))
        for outlier in brute_force.fleet_outliers(merged_rows, smoothing=12)
    ]
    store_df = refresh.refresh_anomaly_store(spark, fleet_dir)
    assert (
        to_sorted_tuples(store_df, "machine_id", "error_id", "ts", "refreshed")
        == expected
    )


def test_corrected_reading_removes_all_stale_anomalies_for_machine(spark, tmp_path):
    volts = [0.0] * 3 + np.random.default_rng(0).uniform(-1, 1, 400).tolist()
    telemetry = [
        (
            machine_id * 1000 + step,
            hour(step),
            machine_id,
            9e3 if step == 150 else volt,
            None,
            None,
            None,
        )
        for machine_id in (1, 2)
        for step, volt in enumerate(volts)
    ]
    correction = delivery(0, "telemetry", f"{hour(150)},1,0,,,")
    data_dir = write_fleet(tmp_path / "in", telemetry=telemetry)
    output_dir = str(tmp_path / "out")

    def refresh_and_get_machine_ids():
        return set(
            to_sorted_tuples(
                refresh.refresh_anomaly_store(spark, data_dir, output_dir), "machine_id"
            )
        )

    assert refresh_and_get_machine_ids() == {(1,), (2,)}
    add_parquet_file(data_dir, "delivery_lines", correction)
    assert refresh_and_get_machine_ids() == refresh_and_get_machine_ids() == {(2,)}
