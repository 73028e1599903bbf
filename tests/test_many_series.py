"""Test that batched smoothing and outlier detection across machines match per-series results."""

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_dataframe,
    hour,
    to_sorted_tuples,
    session_with_limit,
)
from wearwatch.anomaly import esd
from wearwatch.anomaly.detector import Detector, detect
from wearwatch.anomaly.esd import EsdTest, outlier_positions
from wearwatch.operators import smoothing
from wearwatch.operators.ragged import Ragged, SensorSeries, map_machines
from wearwatch.operators.smoothing import Smoother
from wearwatch.schema import SENSORS
from wearwatch.sources.scratch import BROADCAST_SETTING

SERIES_SIZES = [1, 2, 13, 47, 48, 49, *range(60, 300, 6), 2000]


def make_fleet_series(sizes, missing=0.1):
    rng = np.random.default_rng(0)
    values = np.where(
        rng.random((4, sum(sizes))) < missing,
        np.nan,
        rng.normal(100, 30, (4, sum(sizes))),
    )
    return SensorSeries(
        pa.table(
            {
                "machine_id": np.repeat(np.arange(len(sizes)), sizes),
                **dict(zip(SENSORS, values)),
            }
        )
    )


@pytest.mark.parametrize(
    "smoother", [Smoother(), Smoother((1, 2, 24, 500), keep_first=True)]
)
@pytest.mark.parametrize("most_seen", [0, 30])
def test_batched_smoothing_matches_per_series_exactly(smoother, most_seen):
    series = make_fleet_series(SERIES_SIZES)
    rng = np.random.default_rng(1)
    prior_counts = rng.integers(0, most_seen + 1, 4 * len(SERIES_SIZES))
    levels = rng.normal(size=4 * len(SERIES_SIZES))
    series_args = zip(
        series.sensor_nos,
        np.split(series.values, series.shape.ends),
        prior_counts,
        levels,
    )
    expected = np.concatenate(
        [
            smoother.run(SENSORS[sensor_index], *args)
            for sensor_index, *args in series_args
        ]
    )
    assert (
        smoother.run_together(series, prior_counts, levels).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("direction", ["both", "pos", "neg"])
@pytest.mark.parametrize("decimals", [-1, 0, 6])
def test_batched_esd_matches_per_series_including_ties(direction, decimals):
    esd_test = EsdTest(alpha=0.2, max_share=0.3, direction=direction)
    series = Ragged([0, *SERIES_SIZES, 0])
    residuals = (
        (6 * np.random.default_rng(2).standard_t(1.5, sum(SERIES_SIZES)))
        .clip(-90, 90)
        .round(decimals)
    )
    expected = [
        start + outlier_positions(esd_test, residuals[start:end])
        for start, end in zip(series.starts, series.ends)
    ]
    assert (
        outlier_positions(esd_test, residuals, series).tolist()
        == np.concatenate(expected).tolist()
        != []
    )


def test_similar_length_series_avoid_per_series_fallback(monkeypatch):
    monkeypatch.setattr(
        smoothing,
        "_smooth_in_lanes",
        lambda *_: pytest.fail("a series was smoothed alone"),
    )
    monkeypatch.setattr(
        esd, "_low_removals", lambda *_: pytest.fail("a series was walked alone")
    )
    series = make_fleet_series([500] * 8 + [300, 70], missing=0)
    outlier_positions(EsdTest(), Smoother().run_together(series), series.shape)


def test_map_machines_never_splits_a_machine_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    df = session.range(400).selectExpr(
        "IF(id < 100, id div 10, bigint(sqrt(id))) AS machine_id", "-id AS ts"
    )

    def summarize_batch(batch):
        groups = Ragged.of_keys(batch)
        first_rows = batch.take(groups.starts)
        return first_rows.append_column("n", [groups.sizes]).append_column(
            "at_once", [[len(batch)] * len(first_rows)]
        )

    schema = "machine_id bigint, ts bigint, n bigint, at_once bigint"
    actual = map_machines(
        df.repartition(1, "machine_id"), summarize_batch, schema, rows_at_once=25
    ).toArrow()
    expected_df = df.groupBy("machine_id").agg({"ts": "min", "*": "count"})
    assert to_sorted_tuples(actual, "machine_id", "ts", "n") == to_sorted_tuples(
        expected_df, "machine_id", "min(ts)", "count(1)"
    )
    assert (
        25 <= min(actual["at_once"].to_pylist())
        and max(actual["at_once"].to_pylist()) < 75
    )


def test_single_task_detection_matches_brute_force_and_split_without_broadcast(spark):
    rng = np.random.default_rng(3)
    sizes = {machine_id: 40 + 9 * machine_id for machine_id in range(16)}
    rows = [
        (0, hour(i), machine_id, *rng.standard_t(2, 3), None)
        for machine_id, size in sizes.items()
        for i in range(size)
    ]
    single_task_session = spark.newSession()
    split_session = session_with_limit(spark, 170)
    single_task_session.conf.set("spark.sql.shuffle.partitions", 1)
    split_session.conf.set(BROADCAST_SETTING, 0)
    telemetry_df = make_dataframe(single_task_session, "telemetry", rows)
    actual = detect(telemetry_df, Detector(smoother=Smoother(3))).toArrow()
    expected = brute_force.fleet_outliers(
        telemetry_df.toArrow().to_pylist(), smoothing=3
    )
    assert (
        to_sorted_tuples(actual, "machine_id", "sensor", "ts")
        == [outlier[:3] for outlier in expected]
        != []
    )
    assert_same_rows(
        detect(
            make_dataframe(split_session, "telemetry", rows),
            Detector(smoother=Smoother(3)),
        ),
        actual,
    )
