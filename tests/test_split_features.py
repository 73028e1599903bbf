"""A busy machine's feature rows are finished where they are made, and stored compactly."""

import pyarrow.parquet as pq

from tests.support import (
    assert_same_rows,
    count_shuffles,
    make_dataframe,
    hour,
    to_sorted_tuples,
    session_with_limit,
)
from wearwatch.functions.times import MICROS_PER_HOUR, Horizon
from wearwatch.operators.events import encode_events
from wearwatch.operators.features import feature_rows
from wearwatch.operators.labels import EFFECTIVE_TS, label_by_period
from wearwatch.operators.series import (
    Reach,
    SplitSeries,
    WholeSeries,
    backward_fill,
    running_max,
    running_sum,
)
from wearwatch.plans.features import training_table_from_detections
from wearwatch.sources.tables import create_small_dataframe


def test_feature_rows_of_a_split_machine_are_never_shuffled(spark):
    # The voltage is missing for longer than a block, and each failure's horizon spans several blocks.
    readings = [
        (at, hour(at), 7, None if 40 < at < 100 else at / 7, 1.0, 2.0, at % 5.0)
        for at in range(200)
    ]

    def build(session):
        failures = make_dataframe(
            session, "failures", [(hour(62), 7, "comp1"), (hour(141), 7, "comp2")]
        )
        return feature_rows(
            make_dataframe(session, "telemetry", readings),
            encode_events({"f": failures}),
        )

    splitting = session_with_limit(spark, 20)
    assert count_shuffles(lambda: build(spark), "ts", "volt") == 1
    assert count_shuffles(lambda: build(splitting), "ts", "volt_ma_3") == 0
    assert_same_rows(build(splitting), build(spark))


def test_a_scan_goes_on_in_the_blocks_of_the_step_before(spark):
    content = [(at // 50, at, None if at % 13 else at % 7 - 3.0) for at in range(60)]
    rows = create_small_dataframe(
        session_with_limit(spark, 5), content, "key int, at int, value double"
    )
    columns = {
        f"{make.__name__}_{reach.name}": make("value", reach)
        for make in (running_sum, running_max)
        for reach in Reach
    }

    def scanned(layout):
        numbered = layout.numbered(
            rows, ["key"], ["at"], {"value": 2}, keep_blocks=True
        )
        result = layout.scan(
            numbered, ["key"], ["at"], columns | {"value": backward_fill("value")}
        )
        return result.select(*sorted(result.columns))

    assert_same_rows(
        scanned(SplitSeries(total_rows=60, block_rows=10)), scanned(WholeSeries())
    )


def test_labels_by_period_include_both_ends_of_the_horizon(spark):
    hours = range(-100, 250)
    failures = {-42, 3, 92, 93, 184, 240}
    content = [(7, at * MICROS_PER_HOUR, at in failures) for at in hours]
    rows = create_small_dataframe(
        spark, content, f"machine_id bigint, {EFFECTIVE_TS} bigint, failed boolean"
    )
    expected = [
        (
            at * MICROS_PER_HOUR,
            int(any(3 <= failure - at <= 48 for failure in failures)),
        )
        for at in hours
    ]
    assert (
        to_sorted_tuples(
            label_by_period(rows, {1: "failed"}, Horizon()), EFFECTIVE_TS, "y_1"
        )
        == expected
    )


def test_the_training_table_stores_its_clocks_as_differences(
    spark, fleet_dir, tmp_path
):
    table = training_table_from_detections(spark, fleet_dir, str(tmp_path))
    largest = max(
        (tmp_path / "training_table").glob("*.parquet"),
        key=lambda file: file.stat().st_size,
    )
    clock = pq.read_metadata(largest).row_group(0).column(table.columns.index("de_1"))
    assert clock.compression == "ZSTD" and "DELTA_BINARY_PACKED" in clock.encodings
