"""Median and STL estimators of a series' daily seasonal profile, each returning 24 hourly values."""

import warnings
from itertools import count

import numpy as np

from wearwatch.anomaly.esd import median
from wearwatch.operators.ragged import Ragged

PERIOD = 24

# The trend uses a tricube-weighted window of 37 hours, the smallest odd span covering one and a half periods.
_TREND_REACH = 18
_OFFSETS = np.arange(-_TREND_REACH, _TREND_REACH + 1)
_TRICUBE = (1 - np.abs(_OFFSETS / (_TREND_REACH + 1)) ** 3) ** 3
# The profile has converged once an undamped pass would change no hour by more than this fraction of the values' mean
# absolute deviation from the median.
STL_TOLERANCE = 1e-3
# Robustness weights can oscillate indefinitely, so updates are increasingly damped after this many passes.
_UNDAMPED_PASSES = 20
# An oscillation is considered persistent once the pass count grows by this factor without its amplitude halving.
_PATIENCE = 4


def median_profile(
    hour_of_day: np.ndarray, values: np.ndarray, series: Ragged | None = None
) -> np.ndarray:
    """Return the median for each hour of the day, with one column per series if ``series`` is given.

    The result is arbitrary for hours with no data.
    """
    series_nos, n_series = (series.numbers(), len(series.sizes)) if series else (0, 1)
    groups = Ragged(
        np.bincount(hour_of_day * n_series + series_nos, minlength=PERIOD * n_series)
    )
    sorted_values = groups.sort(
        values[np.argsort(hour_of_day.astype(np.int8), kind="stable")]
    )
    medians = median(
        lambda rank: sorted_values.take(rank, mode="clip"), groups.starts, groups.ends
    )
    return medians.reshape(PERIOD, n_series) if series else medians


def stl_profile(hour_no: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Return the zero-centred seasonal component of a robust STL decomposition (Cleveland et al., 1990).

    ``means`` has one value per distinct, ascending ``hour_no``. A local linear trend and the weighted mean of each
    hour of the day are fitted alternately, downweighting large residuals, until ``STL_TOLERANCE`` is met. With only a
    few days of data, the weights may never converge. The damped profile is then returned with a warning.
    """
    phase = hour_no % PERIOD
    means = means - np.median(means)
    # Gaps longer than the trend window's half-width all give the same fit, so cap their length.
    slots = np.cumsum(
        np.minimum(np.diff(hour_no, prepend=hour_no[0]), _TREND_REACH + 1)
    )
    profile = np.zeros(PERIOD)
    trend = 0.0
    weights = np.ones(len(means))
    tolerance = STL_TOLERANCE * np.abs(means).mean()
    amplitude = np.inf
    last_halved_pass = 0
    for pass_no in count(1):
        previous = profile
        weight_sums = np.bincount(phase, weights, PERIOD)
        weighted_totals = np.bincount(phase, weights * (means - trend), PERIOD)
        profile = np.divide(
            weighted_totals, weight_sums, out=previous.copy(), where=weight_sums > 0
        )
        profile -= profile[np.unique(phase)].mean()
        max_change = np.abs(profile - previous).max()
        damping = min(_UNDAMPED_PASSES / pass_no, 1)
        profile = previous + (profile - previous) * damping
        if pass_no > 1 and not max_change > tolerance:
            return profile
        if pass_no <= _UNDAMPED_PASSES or max_change <= amplitude / 2:
            amplitude, last_halved_pass = max_change, pass_no
        elif (
            pass_no > _PATIENCE * last_halved_pass and max_change * damping <= tolerance
        ):
            warnings.warn(
                f"the daily cycle of {len(means)} hours did not settle in {pass_no} passes",
                RuntimeWarning,
            )
            return profile
        trend = _local_line(slots, means - profile[phase], weights)
        abs_residuals = np.abs(means - profile[phase] - trend)
        weights = np.square(
            1
            - np.square(
                np.minimum(abs_residuals / max(6 * np.median(abs_residuals), 1e-12), 1)
            )
        )


def _local_line(
    slots: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted local linear regression at each slot, keeping the input value where all nearby weights are zero."""

    def kernel_moment(terms: np.ndarray, power: int) -> np.ndarray:
        grid = np.bincount(
            slots + _TREND_REACH, terms, slots[-1] + 2 * _TREND_REACH + 1
        )
        return np.correlate(grid, _TRICUBE * _OFFSETS**power)[slots]

    sum_w, sum_wx, sum_wxx = (kernel_moment(weights, power) for power in range(3))
    sum_wy, sum_wxy = (kernel_moment(weights * values, power) for power in range(2))
    determinant = sum_w * sum_wxx - sum_wx**2
    has_weight = sum_w > 1e-9
    local_mean = np.divide(sum_wy, sum_w, out=values.copy(), where=has_weight)
    has_slope = has_weight & (determinant > 1e-3 * sum_w**2)
    return np.divide(
        sum_wxx * sum_wy - sum_wx * sum_wxy,
        determinant,
        out=local_mean,
        where=has_slope,
    )
