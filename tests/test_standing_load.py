"""Tests for appended, corrected and replayed files in the incremental load and standalone jobs. All data is synthetic."""

import random
from collections import Counter

import pytest

from tests.support import hour, to_sorted_tuples, write_fleet
from wearwatch.plans import ingest, refresh
from wearwatch.sources.fleet_stores import FleetStores
from wearwatch.sources.line_ledger import LineIdRegistry
from wearwatch.sources.tables import create_small_dataframe

FAILURE = f"{hour(12)},7,comp1"
BROKEN = f"{hour(13)},seven,comp3"


def make_reading_line(volt, step=0):
    return f"{hour(step)},7,{volt},0,0,0"


def write_delivery_files(folder, **files):
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(["header", *lines]))
    return str(folder)


def test_appended_corrected_and_replayed_files_keep_stores_consistent(spark, tmp_path):
    data_dir = write_fleet(
        tmp_path,
        telemetry=[(0, hour(0), 7, 0.5, 0.0, 0.0, 0.0)],
        failures=[(hour(1), 7, "comp4")],
    )
    first_delivery = {
        "failures": [FAILURE, BROKEN, FAILURE],
        "telemetry": [make_reading_line(1)],
        "machines": ["7,m,1"],
    }
    second_delivery = {
        "failures": [FAILURE, BROKEN.replace("seven", "7"), FAILURE, FAILURE],
        "telemetry": [make_reading_line(1), make_reading_line(2), "?"],
        "machines_later": ["7,m,2"],
    }
    for delivery_no, files in enumerate(
        [first_delivery, second_delivery, first_delivery], 1
    ):
        write_delivery_files(tmp_path / f"deliveries/{delivery_no}", **files)
    output_dir = str(tmp_path / "out")
    report, rerun_report = (
        to_sorted_tuples(
            ingest.ingest_successive_deliveries(spark, data_dir, output_dir)
        )
        for _ in range(2)
    )
    assert report == rerun_report and len(report) == 15
    assert [row for row in report if row[2]] == [
        (1, "failures", 4, 4, 2, 1, 3, 6.0),
        (1, "machines", 2, 2, 1, 0, 1, 1.0),
        (1, "telemetry", 2, 2, 1, 0, 1, 1.0),
        (2, "failures", 5, 2, 2, 0, 5, 10.0),
        (2, "machines", 2, 2, 1, 0, 1, 2.0),
        (2, "telemetry", 4, 2, 1, 1, 1, 2.0),
        (3, "failures", 4, 0, 0, 0, 5, 10.0),
        (3, "machines", 2, 0, 0, 0, 1, 2.0),
        (3, "telemetry", 2, 0, 0, 0, 1, 2.0),
    ]
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine/lines")
    assert to_sorted_tuples(quarantined_df, "delivery_no", "line_text") == [
        (1, BROKEN),
        (2, "?"),
    ]


@pytest.mark.parametrize("broken_step", ["parse_lines", "quarantine"])
def test_interrupted_delivery_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, broken_step
):
    first_dir = write_delivery_files(
        tmp_path / "first", failures=[FAILURE, BROKEN], telemetry=[make_reading_line(1)]
    )
    second_dir = write_delivery_files(
        tmp_path / "second",
        failures=[FAILURE, BROKEN, FAILURE],
        telemetry=[make_reading_line(1), make_reading_line(2)],
    )
    stores = FleetStores(spark, str(tmp_path / "out"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(f"wearwatch.sources.fleet_stores.{broken_step}", lambda *_: 1 / 0)
        ingest.apply_delivery(spark, first_dir, stores.folder)
    reports = [
        ingest.apply_delivery(spark, folder, stores.folder)
        for folder in (second_dir, first_dir)
    ]
    new_line_counts = [
        to_sorted_tuples(report_df.filter("feed = 'failures'"), "delivery_no", "n_new")
        for report_df in reports
    ]
    assert new_line_counts == (
        [[(1, 4)], [(2, 0)]] if broken_step == "parse_lines" else [[(2, 1)], [(1, 3)]]
    )
    assert (
        stores.read("failures").count(),
        to_sorted_tuples(stores.read("telemetry"), "volt"),
    ) == (2, [(2.0,)])
    assert spark.read.parquet(f"{stores.folder}/quarantine/lines").count() == 1


def test_registry_reads_only_entries_for_delivered_files(spark, tmp_path):
    registry = LineIdRegistry(spark, str(tmp_path))

    def identify_line(address, line_id):
        schema = "address string, line_no int, line_text string, line_id bigint"
        return registry.identify(
            create_small_dataframe(spark, [(address, 1, "text", line_id)], schema)
        )

    for entry_no, address in enumerate("abc", 1):
        registry.record(new_file_df := identify_line(address, 10 * entry_no), entry_no)
        assert not new_file_df.inputFiles()
    replayed_df = identify_line("b", 99)
    assert (
        to_sorted_tuples(replayed_df, "line_id", "is_new") == [(20, False)]
        and registry.highest_id() == 30
    )
    assert {
        file.split("/")[-2]
        for file in replayed_df.inputFiles()
        if str(tmp_path) in file
    } == {"entry=2"}


def test_inserted_removed_and_reordered_lines_do_not_duplicate_events(spark, tmp_path):
    inserted_line = f"{hour(5)},7,comp2"
    latest_line = f"{hour(20)},7,comp4"
    file_versions = [
        [FAILURE, BROKEN, FAILURE],
        [inserted_line, FAILURE, BROKEN, FAILURE],
        [latest_line, FAILURE, FAILURE, inserted_line],
    ]
    stores = FleetStores(spark, str(tmp_path / "out"))
    new_line_counts = []
    for version, lines in enumerate(file_versions):
        report_df = ingest.apply_delivery(
            spark,
            write_delivery_files(tmp_path / str(version), failures=lines),
            stores.folder,
        )
        new_line_counts.append(report_df.filter("feed = 'failures'").first().n_new)
    assert new_line_counts == [4, 1, 1]
    assert to_sorted_tuples(stores.read("failures"), "code") == [(1,), (1,), (2,), (4,)]
    assert spark.read.parquet(f"{stores.folder}/quarantine/lines").count() == 1


def test_record_skipped_as_header_is_loaded_after_header_is_added(spark, tmp_path):
    data_dir = write_fleet(tmp_path / "fleet")
    landing_dir = tmp_path / "landing"
    lines = [FAILURE, f"{hour(20)},7,comp2"]
    landing_dir.mkdir()
    for header, expected_codes in (([], [(2,)]), (["header"], [(1,), (2,)])):
        (landing_dir / "failures.csv").write_text("\n".join([*header, *lines]))
        ingest.stage_delivery(spark, str(landing_dir), data_dir)
        assert (
            to_sorted_tuples(
                ingest.append_event_files(spark, data_dir, str(tmp_path / "out")),
                "code",
            )
            == expected_codes
        )


def test_registry_tracks_max_occurrences_of_each_line_across_file_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wearwatch.sources.line_ledger._BLOCK_LINES", 8)
    registry = LineIdRegistry(spark, str(tmp_path))
    rng = random.Random(3)
    registered_counts, lines_by_id = Counter(), {}
    for entry_no, size in enumerate([60, 90, 40, 95], 1):
        lines = [
            (address, line_no, text)
            for address in ("north", "south")
            for line_no, text in enumerate(
                ["header", *rng.choices("aaaabbcdefgh", k=size)], 1
            )
        ]
        lines_with_ids = [
            (*line, 1000 * entry_no + index) for index, line in enumerate(lines)
        ]
        schema = "address string, line_no int, line_text string, line_id bigint"
        identified_df = registry.identify(
            create_small_dataframe(spark, lines_with_ids, schema)
        )
        identified_rows = to_sorted_tuples(
            identified_df, "line_id", "address", "line_text", "is_new"
        )
        registry.record(identified_df, entry_no)

        delivered_counts = Counter((address, text) for address, _, text in lines)
        assert (
            Counter(
                (address, text)
                for _, address, text, is_new in identified_rows
                if is_new
            )
            == delivered_counts - registered_counts
        )
        assert (
            len({line_id for line_id, *_ in identified_rows})
            == len(identified_rows)
            == len(lines)
        )
        for line_id, address, text, is_new in identified_rows:
            assert is_new == (line_id not in lines_by_id)
            assert lines_by_id.setdefault(line_id, (address, text)) == (address, text)
        registered_counts |= delivered_counts


def test_staging_appended_file_adds_only_new_lines_and_preserves_labels(
    spark, tmp_path
):
    telemetry = [(step, hour(step), 7, 0.0, 0.0, 0.0, 0.0) for step in range(30)]
    data_dir = write_fleet(tmp_path / "fleet", telemetry=telemetry)
    output_dir = str(tmp_path / "out")
    for lines in ([FAILURE], [FAILURE, f"{hour(20)},7,comp2"]):
        ingest.stage_delivery(
            spark, write_delivery_files(tmp_path / "landing", failures=lines), data_dir
        )
        assert ingest.append_event_files(spark, data_dir, output_dir).count() == len(
            lines
        )
        training_df = refresh.refresh_training_table(spark, data_dir, output_dir)
        assert to_sorted_tuples(training_df.selectExpr("max(f_1)", "sum(y_1)")) == [
            (1, 5)
        ]


@pytest.mark.parametrize(
    ("job", "value"),
    [
        (ingest.upsert_telemetry, "max(volt)"),
        (ingest.upsert_machines, "max(age)"),
        (refresh.refresh_training_table, "least(max(age), max(3 * volt_ma_3))"),
    ],
)
def test_replayed_delivery_does_not_revert_corrections(spark, tmp_path, job, value):
    data_dir = write_fleet(
        tmp_path / "fleet",
        telemetry=[(n, hour(n), 7, 0.0, 0.0, 0.0, 0.0) for n in range(3)],
    )
    original_dir, corrected_dir = (
        write_delivery_files(
            tmp_path / str(n), telemetry=[make_reading_line(n)], machines=[f"7,m,{n}"]
        )
        for n in (3, 6)
    )
    for folder, expected in ((original_dir, 3), (corrected_dir, 6), (original_dir, 6)):
        ingest.stage_delivery(spark, folder, data_dir)
        assert (
            job(spark, data_dir, str(tmp_path / "out")).selectExpr(value).first()[0]
            == expected
        )
