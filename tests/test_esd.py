"""Check the single-task, distributed and sliding-window ESD tests against a brute-force reference."""

from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import hour, to_sorted_tuples
from wearwatch.anomaly import season
from wearwatch.anomaly.esd import EsdTest, outlier_positions
from wearwatch.anomaly.long_series import long_series_outliers
from wearwatch.anomaly.season import median_profile, stl_profile
from wearwatch.anomaly.sliding import SlidingTest, flag_newest
from wearwatch.operators.series import SplitSeries
from wearwatch.operators.smoothing import Smoother
from wearwatch.schema import SENSOR_FIELDS, SENSORS
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import create_small_dataframe

DIRECTIONS = ("both", "pos", "neg")


def edge_case_samples(size):
    """Return samples that exercise ties, the stopping rule, outlier masking, and a median next to a gap."""
    rng = np.random.default_rng(3)
    return {
        "heavy tails": rng.standard_t(2, size),
        "few distinct values": rng.standard_t(1, size).round(),
        "masked cluster": np.where(rng.random(size) < 0.08, 7, 0)
        + rng.normal(size=size),
        "two modes": np.where(
            np.arange(size) % 2, 100 + rng.normal(size=size), rng.normal(0, 1e-3, size)
        ),
        "turns flat": np.where(rng.random(size) < 0.47, 0, rng.standard_cauchy(size)),
        "upper half equal": np.minimum(0, rng.normal(size=size)) ** 3,
        "constant": np.zeros(size),
    }


@pytest.mark.parametrize(
    "size, alpha, expected",
    [
        (54, 0.05, 3.158794),
        (336, 0.1, 3.584859),
        (321, 0.1, 3.571848),
        (720, 0.005, 4.465471),
        (649, 0.005, 4.440570),
    ],
)
def test_known_critical_values(size, alpha, expected):
    assert EsdTest(alpha).limits(size) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("size", [25, 48, 1000, 2_000_000])
@pytest.mark.parametrize("alpha", [0.001, 0.5])
def test_critical_values_match_numerical_integration(size, alpha):
    assert EsdTest(alpha).limits(size) == pytest.approx(
        brute_force.critical_value(size, alpha, 2), abs=1e-7
    )
    one_sided = EsdTest(alpha, direction="pos").limits(size)
    assert one_sided == pytest.approx(
        brute_force.critical_value(size, alpha, 1), abs=1e-7
    )


def test_step_count_is_robust_to_floating_point_error():
    assert EsdTest(max_share=0.29).steps(100) == 29
    assert [EsdTest().steps(size) for size in (47, 48, 59, 60)] == [0, 4, 5, 6]


@pytest.mark.parametrize(
    "arguments", [{"alpha": 0}, {"max_share": 0.5}, {"direction": "up"}]
)
def test_rejects_invalid_parameters(arguments):
    with pytest.raises(ValueError):
        EsdTest(**arguments)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(-3, 3) | st.sampled_from([-40, -20, 20, 40]),
        min_size=48,
        max_size=90,
    ),
    st.sampled_from(DIRECTIONS),
    st.sampled_from([0.1, 0.49]),
)
def test_single_task_esd_handles_ties(values, direction, max_share):
    esd_test = EsdTest(0.1, max_share, direction)
    actual = outlier_positions(esd_test, np.array(values, dtype=float))
    assert set(actual.tolist()) == brute_force.esd_outliers(
        values, 0.1, esd_test.steps(len(values)), direction
    )


def test_distributed_esd_matches_brute_force(spark):
    size = 801
    esd_tests = [
        *(EsdTest(direction=direction) for direction in DIRECTIONS),
        EsdTest(0.1, 0.3),
    ]
    samples = [
        (values - np.median(values)).tolist()
        for values in edge_case_samples(size).values()
    ]
    series, points, expected = [], [], []
    for series_id, (values, esd_test) in enumerate(product(samples, esd_tests)):
        series.append((series_id, esd_tests.index(esd_test), size))
        points += [(series_id, *point) for point in enumerate(values)]
        outliers = brute_force.esd_outliers(
            values, esd_test.alpha, esd_test.steps(size), esd_test.direction
        )
        expected += [(series_id, time) for time in sorted(outliers)]
    outliers_df = long_series_outliers(
        SplitSeries(size, 160),
        create_small_dataframe(
            spark, points, "series_id bigint, time bigint, residual double"
        ),
        create_small_dataframe(
            spark, series, "series_id bigint, detector_no int, n_points bigint"
        ),
        esd_tests,
    )
    assert len(expected) > 500
    assert to_sorted_tuples(outliers_df, "series_id", "time") == expected


def test_distributed_esd_converges_in_few_iterations_with_ties(spark):
    size = 40_001
    values = np.random.default_rng(1).standard_t(1, size).round()
    points_df = create_small_dataframe(
        spark, enumerate(values.tolist()), "time bigint, residual double"
    )
    series_df = create_small_dataframe(
        spark, [(0, 0, size)], "series_id bigint, detector_no int, n_points bigint"
    )
    # Pages of 10 points give 50 segments. The pages and final plan are materialized, plus two tables per iteration.
    with patch(
        "wearwatch.anomaly.long_series.materialize", wraps=materialize
    ) as materialize_spy:
        outliers_df = long_series_outliers(
            SplitSeries(1, 320),
            points_df.selectExpr("*", "0L series_id"),
            series_df,
            [EsdTest()],
        )
    assert (materialize_spy.call_count - 2) // 2 <= 3
    assert to_sorted_tuples(outliers_df, "time") == [
        (time,) for time in sorted(outlier_positions(EsdTest(), values))
    ]


@pytest.mark.parametrize("hours_apart", [1, 0.05])
def test_sliding_window_flags_latest_point(spark, hours_apart):
    rng, window_size = np.random.default_rng(5), 100
    samples = edge_case_samples(320)
    columns = [
        samples[name]
        for name in (
            "heavy tails",
            "few distinct values",
            "masked cluster",
            "turns flat",
        )
    ]
    columns[0][rng.random(320) < 0.4] = np.nan
    columns[2][120:230] = np.nan
    rows = [
        {
            "machine_id": 1,
            "ts": hour(i * hours_apart),
            "number": i + 1,
            **dict(zip(SENSORS, values)),
        }
        for i, values in enumerate(np.column_stack(columns).tolist())
    ]
    data = [
        [None if value != value else value for value in row.values()] for row in rows
    ]
    readings_df = create_small_dataframe(
        spark,
        data,
        f"machine_id bigint, ts timestamp_ntz, number bigint, {SENSOR_FIELDS}",
    )
    flagged_df = flag_newest(readings_df, "number", SlidingTest(window_size))
    expected = [
        (end, *brute_force.latest_outlier_flags(rows[end - window_size : end]))
        for end in range(window_size, 321)
    ]
    assert any(any(flags) for _, *flags in expected)
    assert (
        to_sorted_tuples(flagged_df, "number", *(f"{sensor}_an" for sensor in SENSORS))
        == expected
    )


def test_hourly_median_averages_middle_values_for_even_counts():
    profile = median_profile(
        np.array([3, 3, 23, 3, 3, 0]), np.array([9.0, 1.0, 5.0, 2.0, 4.0, 7.0])
    )
    assert profile[[0, 3, 23]].tolist() == [7.0, 3.0, 5.0]


def test_stl_recovers_seasonality_despite_trend_spikes_and_gaps():
    rng = np.random.default_rng(2)
    hours = np.delete(np.arange(900), slice(300, 411))
    seasonal = 3 * np.sin(np.arange(24) / 24 * 2 * np.pi)
    spikes = np.where(rng.random(len(hours)) < 0.03, 60, 0)
    values = (
        100
        + 0.2 * hours
        + seasonal[hours % 24]
        + rng.normal(0, 0.3, len(hours))
        + spikes
    )
    assert np.abs(stl_profile(hours, values) - seasonal).max() < 0.25
    assert not stl_profile(hours, np.full(len(hours), 5.0)).any()


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize(("seed", "length"), [(17, 72), (26, 72), (46, 60)])
def test_damping_does_not_loosen_stl_tolerance(seed, length):
    values = np.random.default_rng(seed).standard_t(2, length)
    centred = values - np.median(values)
    with patch.object(season, "_local_line", wraps=season._local_line) as trend_fit_spy:
        seasonal = stl_profile(np.arange(length), values)
    previous_seasonal = (centred - trend_fit_spy.call_args.args[1])[:24]
    damping = 20 / (trend_fit_spy.call_count + 1)
    assert damping < 1
    assert (
        np.abs(seasonal - previous_seasonal).max() / damping
        <= season.STL_TOLERANCE * np.abs(centred).mean()
    )


def test_stl_warns_on_non_convergence():
    with pytest.warns(RuntimeWarning, match="did not settle"):
        assert np.isfinite(
            stl_profile(np.arange(72), np.random.default_rng(11).standard_t(2, 72))
        ).all()


@pytest.mark.parametrize("length", [1, 2, 12])
def test_vectorized_smoothing_of_long_series_matches_brute_force_exactly(length):
    values = np.random.default_rng(0).normal(170, 6, 40_001)
    values[5000:9000], values[20_000] = 170.1, 1e200
    assert Smoother(length).run("volt", values).tolist() == brute_force.smoothed(
        values.tolist(), length
    )
    assert set(Smoother(length).run("volt", np.full(40_001, 0.1))) == {0.1}
