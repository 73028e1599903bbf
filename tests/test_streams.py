"""Tests that streaming output is unaffected by micro-batch boundaries and mid-batch failures."""

from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from tests import brute_force
from tests.small_fleet import INTERCEPT, WEIGHTS, body, generate_small_fleet_tables
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    hour,
    to_sorted_tuples,
    run_jobs_concurrently,
    run_sql,
    write_fleet,
)
from wearwatch.anomaly.sliding import SlidingTest
from wearwatch.plans import ingest_sql, streams, streams_sql
from wearwatch.schema import SENSOR_FIELDS
from wearwatch.sources.history import read_history
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.tables import MAX_BATCH_BYTES_KEY, create_small_dataframe
from wearwatch.streaming.admission import Batch

TABLE_STREAMS = [name for name in streams.__all__ if name != "stream_ingest_files"]


def delete_checkpoint_commit(output_dir, batch_no):
    """Delete a batch's commit files to simulate a crash after its output is written but before Spark commits it."""
    for name in (f"{batch_no}", f".{batch_no}.crc"):
        (Path(output_dir) / "checkpoint/commits" / name).unlink()


def run_in_batches(spark, job, folder):
    """Run a job on three slightly overlapping input batches, forcing a replay of the second."""
    tables = generate_small_fleet_tables()
    telemetry, requests = (
        sorted(tables[name], key=lambda row: row[0])
        for name in ("telemetry", "score_requests")
    )
    batches_by_table = {
        "telemetry": [telemetry[:3001], telemetry[2995:3900], telemetry[3899:]],
        "score_requests": [requests[:66], requests[60:386], requests[380:]],
        "failures": [tables["failures"][:2], [], tables["failures"]],
    }
    if job is streams.stream_fleet_predictions:
        batches_by_table["failures"] = [tables["failures"], [], []]
    static_tables = {
        name: tables[name] for name in ("model_registry", "machines", "maintenance")
    }
    data_dir = write_fleet(folder / "in", **static_tables)
    output_dir = str(folder / "out")
    for batch_no in range(3):
        for name, batches in batches_by_table.items():
            add_parquet_file(data_dir, name, batches[batch_no])
        result_df = job(spark, data_dir, output_dir)
        if batch_no == 1:
            delete_checkpoint_commit(output_dir, batch_no)
    return result_df


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def results(spark, folder):
    jobs = {
        name: partial(run_in_batches, spark, getattr(streams, name), folder / name)
        for name in TABLE_STREAMS
    }
    return run_jobs_concurrently(jobs)


@pytest.fixture(scope="module")
def telemetry(fleet_dir):
    return brute_force.read_table_rows(fleet_dir, "telemetry")


def make_table_like(table, rows):
    return pa.Table.from_pylist(
        [dict(zip(table.column_names, row)) for row in rows], table.schema
    )


@pytest.mark.parametrize(
    "name", [name for name in TABLE_STREAMS if hasattr(streams_sql, name.upper())]
)
def test_final_table_matches_reference_sql(results, fleet_dir, name):
    assert_same_rows(
        results[name].result(), run_sql(getattr(streams_sql, name.upper()), fleet_dir)
    )


def test_running_averages(results, telemetry):
    assert to_sorted_tuples(results["stream_running_average"].result()) == sorted(
        brute_force.moving_averages(telemetry)
    )


def test_running_averages_of_split_series_resume_from_state(
    splitting_spark, telemetry, tmp_path
):
    sorted_readings = sorted(
        generate_small_fleet_tables()["telemetry"], key=lambda row: row[0]
    )
    for batch in (sorted_readings[:2250], sorted_readings[2250:]):
        add_parquet_file(tmp_path, "telemetry", batch)
        averages = streams.stream_running_average(
            splitting_spark, str(tmp_path), str(tmp_path / "out")
        ).toArrow()
        assert 1 in averages["machine_id"].to_pylist()
    assert_same_rows(
        averages, make_table_like(averages, brute_force.moving_averages(telemetry))
    )


def test_anomaly_flags(results, telemetry):
    flags = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(results["stream_anomalies"].result())
    }
    windows = {
        (machine_id, history[end - 1]["ts"]): history[end - 336 : end]
        for machine_id, history in brute_force.in_order_readings_by_machine(
            telemetry
        ).items()
        for end in range(336, len(history) + 1)
    }
    assert flags.keys() == windows.keys()
    # The brute-force reference is slow, so check only every tenth window and every third flagged window.
    sampled_keys = [
        *list(windows)[::10],
        *[key for key in windows if any(flags[key])][::3],
    ]
    assert [flags[key] for key in sampled_keys] == [
        brute_force.latest_outlier_flags(windows[key]) for key in sampled_keys
    ]


def test_readings_are_routed_to_history_or_quarantine(spark, results, folder):
    readings = results["stream_history"].result().to_pandas()
    output_dir = folder / "stream_history/out"
    accepted = readings[readings.status != "error"]
    assert read_history(spark, str(output_dir / "history")).count() == len(accepted)
    assert (
        read_history(spark, str(output_dir / "history"), 2).count()
        == (accepted.machine_id == 2).sum()
    )
    assert spark.read.parquet(str(output_dir / "quarantine/rejected")).count() == len(
        readings
    ) - len(accepted)


def test_scoring_writes_responses_log_and_history_exactly_once(
    spark, results, fleet_dir, folder
):
    responses = results["stream_scoring"].result()
    output_dir = folder / "stream_scoring/out"
    requests = brute_force.read_table_rows(fleet_dir, "score_requests")
    assert_same_rows(
        responses,
        make_table_like(
            responses, brute_force.expected_responses(requests, INTERCEPT, WEIGHTS, 336)
        ),
    )

    sorted_responses = responses.to_pandas().sort_values("request_id")
    scored = sorted_responses[sorted_responses.status == "scored"]
    assert len(scored) == 15 and scored.e_1.sum() > 0
    log_df = spark.read.parquet(str(output_dir / "prediction_log"))
    assert to_sorted_tuples(log_df, "request_id", "prediction") == list(
        zip(scored.request_id, scored.prediction)
    )
    status_expr = "CASE WHEN reply.error IS NOT NULL THEN 'error' WHEN reply.volt IS NOT NULL THEN 'warmup' ELSE 'scored' END"
    replies_df = spark.read.json(str(output_dir / "replies")).selectExpr(
        "request_id", f"{status_expr} AS status"
    )
    assert to_sorted_tuples(replies_df) == list(
        zip(sorted_responses.request_id, sorted_responses.status)
    )
    history_df = read_history(spark, str(output_dir / "history"), 2)
    assert (history_df.count(), history_df.where("volt_an").count()) == (
        350,
        scored.e_1.sum(),
    )


def test_live_predictions_match_brute_force(
    spark, results, fleet_dir, telemetry, folder
):
    flags = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(results["stream_anomalies"].result())
    }
    events = to_sorted_tuples(
        run_sql(ingest_sql.EVENT_CODES, fleet_dir), "kind", "machine_id", "ts", "code"
    )
    events = [event for event in events if event[0] != "e"]
    events += [
        ("e", *key, code)
        for key, sensor_flags in flags.items()
        for code, flag in enumerate(sensor_flags, 1)
        if flag
    ]
    ages = {
        row["machine_id"]: row["age"]
        for row in brute_force.read_table_rows(fleet_dir, "machines")
    }
    predictions = results["stream_fleet_predictions"].result()
    expected = list(
        brute_force.live_predictions(telemetry, events, ages, (5, INTERCEPT, WEIGHTS))
    )
    assert_same_rows(predictions, make_table_like(predictions, expected))
    assert {row[2] for row in expected} == {"warmup", "incomplete", "scored"}
    log_df = spark.read.parquet(
        str(folder / "stream_fleet_predictions/out/prediction_log")
    )
    assert to_sorted_tuples(log_df, "machine_id", "ts") == sorted(
        row[:2] for row in expected if row[2] == "scored"
    )


def test_scoring_accepts_out_of_order_request_ids_and_quarantines_redeliveries(
    spark, tmp_path
):
    data_dir = write_fleet(
        tmp_path / "in", model_registry=generate_small_fleet_tables()["model_registry"]
    )
    requests = {
        request_id: (
            request_id,
            request_id // 10 % 2,
            hour(request_id),
            body([1.0] * 37),
        )
        for request_id in (10, 20, 30, 40)
    }
    for batch_no, request_ids in enumerate([(10, 30), (20, 30, 40), (10, 20)]):
        add_parquet_file(data_dir, "score_requests", map(requests.get, request_ids))
        responses_df = streams.stream_scoring(spark, data_dir, str(tmp_path))
        if batch_no == 1:
            delete_checkpoint_commit(tmp_path, batch_no)
    assert to_sorted_tuples(responses_df, "request_id", "status") == [
        (request_id, "warmup") for request_id in requests
    ]
    assert to_sorted_tuples(
        spark.read.json(str(tmp_path / "replies")), "request_id"
    ) == [(request_id,) for request_id in requests]
    redelivered_df = spark.read.parquet(str(tmp_path / "quarantine/redelivered"))
    assert to_sorted_tuples(redelivered_df, "batch", "seq") == [
        (1, 30),
        (2, 10),
        (2, 20),
    ]


def test_batch_size_limit_defers_files_and_history_file_count_is_bounded(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, 1)
    for start_id in (5000, 0):
        rows = [
            (start_id + offset, hour(0), start_id + offset, 1.0, 2.0, 3.0, 4.0)
            for offset in range(1000)
        ]
        add_parquet_file(tmp_path / "in", "telemetry", rows)
    readings_df = streams.stream_history(session, str(tmp_path / "in"), str(tmp_path))
    assert to_sorted_tuples(readings_df.groupBy("status").count()) == [("warmup", 2000)]
    assert [
        len(list(batch_dir.glob("*/*.csv")))
        for batch_dir in (tmp_path / "history").glob("batch=*")
    ] == [64, 64]
    assert to_sorted_tuples(
        read_history(spark, str(tmp_path / "history"), 70), "machine_id"
    ) == [(70,)]


def test_one_new_reading_writes_one_row_of_window_state(spark, tmp_path):
    def run_batch(steps_by_machine, **options):
        rows = [
            (10 * n + machine_id, hour(n), machine_id, n % 5, 0, 0, 0)
            for machine_id, steps in steps_by_machine.items()
            for n in steps
        ]
        add_parquet_file(tmp_path / "in", "telemetry", rows)
        return streams.stream_anomalies(
            spark, str(tmp_path / "in"), str(tmp_path), **options
        )

    run_batch({1: range(400), 2: range(335)})
    assert to_sorted_tuples(run_batch({2: [335]}).groupBy("machine_id").count()) == [
        (1, 65),
        (2, 1),
    ]
    state_dirs = sorted((tmp_path / "state/recent_335").glob("*-from-*"))
    assert [spark.read.parquet(str(folder)).count() for folder in state_dirs] == [
        2 * 335,
        1,
    ]
    with pytest.raises(Exception, match="another window"):
        run_batch({2: [336]}, sliding=SlidingTest(window=100))


def test_ring_buffer_returns_recent_readings_across_wraparound_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "wearwatch.streaming.admission.KeyedTable", partial(KeyedTable, max_folders=3)
    )
    schema, totals = (
        f"seq bigint, machine_id bigint, ts timestamp_ntz, reading_no bigint, {SENSOR_FIELDS}",
        [0, 0, 0],
    )
    for batch_no, counts in enumerate(
        [(9, 1, 2), (1, 1, 0), (3, 1, 0), (0, 2, 0), (1, 1, 1)]
    ):
        new_readings = [
            (machine_id, totals[machine_id] + step + 1)
            for machine_id, count in enumerate(counts)
            for step in range(count)
        ]
        batch_df = create_small_dataframe(
            spark,
            [(0, machine_id, hour(n), n, n, 0, 0, 0) for machine_id, n in new_readings],
            schema,
        )
        buffered_readings = [
            (machine_id, n)
            for machine_id in range(3)
            if counts[machine_id]
            for n in range(1, totals[machine_id] + 1)[-4:]
        ]
        result_df = Batch(batch_df, str(tmp_path), batch_no).with_recent(4)
        assert to_sorted_tuples(result_df, "machine_id", "volt") == sorted(
            buffered_readings + new_readings
        )
        totals = [total + count for total, count in zip(totals, counts)]


def test_landed_files_are_ingested_once_and_deduplicated_to_latest_line(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    # Synthetic data with one deliberately malformed line.
    files = [
        [f"{hour(0)},1,1,1,1,1", f"{hour(0)},1,2,2,2,2", f"{hour(1)},1,3,3,3,3"],
        [f"{hour(0)},1,,4,4,4", "?"],
        [],
    ]
    for batch_no, lines in enumerate(files):
        (landing_dir / f"{9 - batch_no}.csv").write_text("\n".join(["header", *lines]))
        telemetry_df = streams.stream_ingest_files(spark, str(landing_dir), output_dir)
        if batch_no == 1:
            delete_checkpoint_commit(output_dir, batch_no)
    assert to_sorted_tuples(telemetry_df, "ts", "volt", "rotate", "n_lines") == [
        (hour(0), None, 4.0, 3),
        (hour(1), 3.0, 3.0, 1),
    ]
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine/lines")
    assert to_sorted_tuples(quarantined_df, "file_name", "line_no", "status") == [
        ("8.csv", 3, "bad_width")
    ]
