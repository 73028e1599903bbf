"""Tests for keyed tables, prediction logs, histories and scratch tables."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, hour, to_sorted_tuples
from wearwatch.schema import SENSOR_FIELDS, SENSORS
from wearwatch.sources.change_log import log_changes
from wearwatch.sources.history import read_history, save_history
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.scratch import (
    materialize_and_cleanup,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from wearwatch.sources.tables import create_small_dataframe

SCHEMA = "key int, value string"
READINGS_SCHEMA = f"machine_id bigint, ts timestamp_ntz, {SENSOR_FIELDS}"


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_folders=3)
    keyed_table.upsert(
        create_small_dataframe(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d")], SCHEMA)
    )
    return keyed_table


def test_upsert_replaces_all_rows_for_matching_keys_across_compaction(
    spark, table, tmp_path
):
    table.upsert(
        create_small_dataframe(spark, [(1, "e")], SCHEMA),
        clear=create_small_dataframe(spark, [(1,), (2,)], "key int"),
    )
    table.upsert(create_small_dataframe(spark, [(4, "f")], SCHEMA))
    assert to_sorted_tuples(table.read()) == [(1, "e"), (3, "d"), (4, "f")]
    table.upsert(
        create_small_dataframe(spark, [(2, "g")], SCHEMA),
        clear=create_small_dataframe(spark, [(3,)], "key int"),
    )
    assert (tmp_path / "0000000003-from-0").exists()
    assert to_sorted_tuples(table.read()) == [(1, "e"), (2, "g"), (4, "f")]
    assert to_sorted_tuples(table.read(before_version=2)) == [(1, "e"), (3, "d")]


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_folders=3)
    table.upsert(
        spark.range(5000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    for key in range(4):
        table.upsert(
            create_small_dataframe(spark, [(0, f"after {key}")], SCHEMA),
            clear=create_small_dataframe(spark, [(key,)], "key int"),
        )
    folders = {
        Path(file).parent.name
        for file in table.read().inputFiles()
        if str(tmp_path) in file
    }
    assert folders == {"0000000000-from-0", "0000000003-from-1", "0000000004-from-4"}
    assert (
        to_sorted_tuples(table.read().filter("key < 4")) == [(0, "after 3")]
        and table.read().count() == 4997
    )


def test_upsert_of_existing_version_is_a_noop(spark, table):
    table.upsert(create_small_dataframe(spark, [(3, "first")], SCHEMA), version=1)
    table.upsert(create_small_dataframe(spark, [(3, "again")], SCHEMA), version=1)
    assert (3, "first") in to_sorted_tuples(table.read())


def test_partial_write_is_ignored_and_overwritten(spark, table, tmp_path):
    initial_rows = to_sorted_tuples(table.read())
    (tmp_path / "0000000001-from-1").mkdir()
    (tmp_path / "0000000001-from-1/part-0.parquet").write_text("cut off, on purpose")
    assert to_sorted_tuples(table.read()) == initial_rows
    table.upsert(create_small_dataframe(spark, [(9, "z")], SCHEMA))
    assert to_sorted_tuples(table.read()) == [*initial_rows, (9, "z")]


def test_upserts_and_reads_of_latest_two_versions_skip_directory_listing(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(
            "wearwatch.sources.keyed_table.children",
            lambda *_: pytest.fail("all folders were listed"),
        )
        for version in range(1, 5):
            table.upsert(
                create_small_dataframe(spark, [(3, f"v{version}")], SCHEMA),
                version=version,
            )
        assert to_sorted_tuples(table.read().filter("key = 3")) == [(3, "v4")]
        assert to_sorted_tuples(table.read(before_version=4).filter("key = 3")) == [
            (3, "v3")
        ]
    assert to_sorted_tuples(table.read(before_version=2).filter("key = 3")) == [
        (3, "v1")
    ]


@pytest.mark.parametrize("remains", ["", '{"folders": ["00'])
def test_truncated_manifest_does_not_lose_versions(spark, table, tmp_path, remains):
    table.upsert(create_small_dataframe(spark, [(1, "e")], SCHEMA))
    (tmp_path / "_recent.json").write_text(remains)
    assert (
        to_sorted_tuples(table.read()) == [(1, "e"), (2, "c"), (3, "d")]
        and table.next_version() == 2
    )


@pytest.fixture
def log_run(spark, tmp_path):
    """Provide a function that logs a model version's predictions by key and returns the entries from all runs."""

    def log_predictions(version, **predictions):
        entries = [
            (key, version, prediction) for key, prediction in predictions.items()
        ]
        predictions_df = create_small_dataframe(
            spark, entries, "key string, model_version bigint, prediction int"
        )
        assert (
            to_sorted_tuples(
                log_changes(predictions_df, ["key"], version, str(tmp_path), "log")
            )
            == entries
        )
        return to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "log")),
            "run",
            "model_version",
            "key",
            "prediction",
        )

    return log_predictions


def test_logs_only_changed_predictions_per_model_version(log_run):
    log_run(12, a=0, b=0)
    log_run(11, a=0)
    log_run(12, a=1)
    assert log_run(12, a=0, b=0)[2:] == [
        (1, 11, "a", 0),
        (2, 12, "a", 1),
        (3, 12, "a", 0),
    ]


def test_failure_between_log_write_and_digest_upsert_does_not_duplicate_entries(
    log_run, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_, **__: 1 / 0)
        log_run(12, a=1)
    log_run(11, a=0)
    assert log_run(12, a=1) == [(0, 12, "a", 1), (1, 11, "a", 0)]


def test_all_history_files_are_listed_and_read_on_executors(
    spark, tmp_path, monkeypatch
):
    history_dir = tmp_path / "a store, für 100%"
    readings = [
        (machine_id, hour(step / 7), machine_id / 3, None, 1e-300, -4e22)
        for machine_id in range(-5, 150)
        for step in range(3)
    ]
    save_history(
        create_small_dataframe(spark, readings, READINGS_SCHEMA), str(history_dir)
    )
    (history_dir / "shard=1/_temporary").mkdir()
    (history_dir / "shard=1/_temporary/part-0.csv").write_text("cut off, on purpose")
    history_df = read_history(spark, str(history_dir))
    assert to_sorted_tuples(history_df, "machine_id", "ts", *SENSORS) == readings
    assert not any(".csv" in file for file in history_df.inputFiles())
    monkeypatch.setattr("wearwatch.sources.history._arrow_uri", lambda *_: None)
    assert_same_rows(read_history(spark, str(history_dir)), history_df)


def test_history_round_trips_losslessly_and_is_partitioned_by_machine(spark, tmp_path):
    dst_transition_ts = datetime(2015, 10, 4, 2, 30, 0, 250)
    initial_rows = [
        (1, dst_transition_ts, 0.1 + 0.2, None, 1e-300, -4.0),
        (12, hour(0), 1.0, 2.0, 3.0, 4.0),
    ]
    save_history(
        create_small_dataframe(spark, initial_rows, READINGS_SCHEMA), str(tmp_path)
    )
    save_history(
        create_small_dataframe(
            spark, [(12, hour(1), 5.0, 6.0, 7.0, 8.0)], READINGS_SCHEMA
        ),
        str(tmp_path),
    )

    assert to_sorted_tuples(read_history(spark, str(tmp_path), 1)) == [
        (
            dst_transition_ts,
            1,
            0.1 + 0.2,
            0.1 + 0.2,
            False,
            None,
            None,
            False,
            1e-300,
            1e-300,
            False,
            -4.0,
            -4.0,
            False,
        )
    ]
    assert to_sorted_tuples(read_history(spark, str(tmp_path), 12), "ts") == [
        (hour(1),)
    ]
    assert all(
        "machine=12/" in path
        for path in read_history(spark, str(tmp_path), 12).inputFiles()
    )
    assert read_history(spark, str(tmp_path), 99).count() == 0
    header, line = next(tmp_path.glob("*/machine=12/*.csv")).read_text().splitlines()
    assert header.startswith(
        "ts,machine_id,volt,volt_avg,volt_an,"
    ) and line.startswith("2015-09-18 01:00:00,12,5.0,")


def test_scratch_tables_use_shared_folder_and_cleanup_preserves_other_contents(
    tmp_path, spark, monkeypatch
):
    monkeypatch.setattr(
        "wearwatch.sources.scratch._shared_folder", lambda session: str(tmp_path)
    )
    (tmp_path / "someone_elses").mkdir()
    with scratch_scope():
        assert materialize(spark.range(3)).count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert list(tmp_path.iterdir()) == [tmp_path / "someone_elses"]


def test_materialize_and_cleanup_keeps_only_result_until_outer_scope_exits(
    tmp_path, spark, monkeypatch
):
    monkeypatch.setattr(
        "wearwatch.sources.scratch._shared_folder", lambda session: str(tmp_path)
    )
    with scratch_scope():
        result_df = materialize_and_cleanup(
            lambda: materialize_and_cleanup(
                lambda: materialize(spark.range(9)).filter("id > 2")
            ).filter("id < 5")
        )
        assert (
            to_sorted_tuples(result_df) == [(3,), (4,)]
            and len(list(tmp_path.iterdir())) == 1
        )
    assert not list(tmp_path.iterdir())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "/shared/"}
    )
    assert Path(new_scratch_path(configured_session)).parent == Path("/shared")
