"""Test that streaming predictions shuffle each reading as few times as possible."""

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    count_shuffles,
    make_dataframe,
    hour,
    session_with_limit,
)
from wearwatch.anomaly import sliding
from wearwatch.schema import SENSORS
from wearwatch.sources.tables import create_small_dataframe
from wearwatch.streaming.admission import validate_arrivals


@pytest.mark.parametrize(
    "order, most_shuffled", [(["machine_id", "seq"], 0.4), (["volt"], 1)]
)
def test_sliding_detection_shuffles_only_rows_near_partition_boundaries(
    spark, monkeypatch, order, most_shuffled
):
    values = np.random.default_rng(1).normal(size=(1500, len(SENSORS)))
    values[::41] += 9
    readings = [
        (i % 1200 + 1, hour(i), i // 1200, *sensor_values)
        for i, sensor_values in enumerate(values.tolist())
    ]
    readings_df = (
        make_dataframe(spark, "telemetry", readings)
        .repartitionByRange(2, *order)
        .sortWithinPartitions(*order)
    )
    sliding_test = sliding.SlidingTest(window=72)
    original_flag_newest = sliding.flag_newest
    shuffled_dfs = []
    monkeypatch.setattr(
        sliding,
        "flag_newest",
        lambda df, *args: shuffled_dfs.append(df) or original_flag_newest(df, *args),
    )
    actual = sliding.detect_latest_outliers(readings_df, "seq", sliding_test).toArrow()
    assert_same_rows(
        actual,
        original_flag_newest(readings_df, "seq", sliding_test).filter(
            " OR ".join(f"{name}_an" for name in SENSORS)
        ),
    )
    assert len(actual) > 25 and shuffled_dfs[0].count() <= most_shuffled * len(readings)


def test_hot_key_validation_and_row_numbering_share_partitioning(spark):
    session = session_with_limit(spark, 20)
    telemetry_df = make_dataframe(
        session, "telemetry", [(i, hour(i), 7, 1.0, 2.0, 3.0, 4.0) for i in range(50)]
    )
    arrivals_df = telemetry_df.selectExpr("*", "string(NULL) AS fault")
    machine_state_df = create_small_dataframe(
        session, [], "machine_id bigint, last_ts timestamp_ntz, n_accepted bigint"
    )
    # One shuffle for non-skewed machines, one to split the hot key into blocks, and one to distribute the blocks.
    assert (
        count_shuffles(
            lambda: validate_arrivals(arrivals_df, machine_state_df), "ts", "volt"
        )
        == 3
    )
