"""Tests for the shuffle count and memory usage of anomaly detection on long series."""

import tracemalloc

import numpy as np

from tests.support import assert_same_rows, count_shuffles, make_dataframe, hour
from wearwatch.anomaly.esd import EsdTest
from wearwatch.operators.series import SplitSeries, WholeSeries
from wearwatch.operators.smoothing import STATE_SCHEMA, Smoother, smooth
from wearwatch.sources.tables import create_small_dataframe


def test_smoothing_split_series_shuffles_readings_once(spark):
    rows = [
        (
            step,
            hour(step),
            step // 70,
            step * 37 % 11.0,
            None if 5 < step < 60 else step / 7,
            None,
            1.0,
        )
        for step in range(100)
    ]
    readings_df = make_dataframe(spark, "telemetry", rows)
    state_df = create_small_dataframe(spark, [(1, "volt", 3, 40.0)], STATE_SCHEMA)
    layout = SplitSeries(total_rows=100, block_rows=20)
    assert (
        count_shuffles(
            lambda: smooth(layout, readings_df, Smoother(), state_df), "ts", "volt"
        )
        == 1
    )
    assert_same_rows(
        smooth(layout, readings_df, Smoother(), state_df),
        smooth(WholeSeries(), readings_df, Smoother(), state_df),
    )


def test_esd_peak_memory_is_bounded_with_many_significant_steps():
    n_steps = 100_000
    residuals = np.arange(1_000_000.0)
    lo = np.zeros(n_steps, int)
    hi = len(residuals) - np.arange(n_steps)
    tracemalloc.start()
    try:
        is_significant = EsdTest().significant(residuals.take, lo, hi, np.ones(n_steps))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert is_significant.all() and peak_bytes < 200 * n_steps
