"""Numerical routines for the robust generalized extreme studentized deviate (ESD) test.

The test is Rosner's (Technometrics, 1983), with the median and the median absolute deviation (MAD) in place of mean
and standard deviation, as in Hochenbaum, Vallis and Kejariwal (2017). Each step removes the point farthest from the
median; all points removed up to the last significant step are outliers.

The removed point is always the minimum or maximum, so the remaining points form a rank range ``[lo, hi)`` of the
sorted residuals. These functions only look up values by rank, which lets a task work on a few pages of a long series.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np

from wearwatch.operators.ragged import Ragged

Ranks = np.ndarray | int
RankLookup = Callable[[Ranks], np.ndarray]

# Two daily cycles of hourly readings; shorter series are not tested.
MIN_POINTS = 48
# Scales the MAD to estimate the standard deviation of normally distributed data.
MAD_TO_SIGMA = 1.4826
# Below this MAD the remaining points are treated as constant and the test stops.
FLAT_MAD = 1e-9

_NODES, _WEIGHTS = np.polynomial.laguerre.laggauss(24)
# Batch size for critical values. Bounds memory on long series, as each value needs several temporaries per node.
_LIMITS_AT_ONCE = 4096


@dataclass(frozen=True)
class EsdTest:
    """ESD test with a significance level, maximum outlier fraction and direction (``both``, ``pos`` or ``neg``)."""

    alpha: float = 0.005
    max_share: float = 0.1
    direction: str = "both"

    def __post_init__(self) -> None:
        if not (
            0 < self.alpha < 1
            and 0 < self.max_share < 0.5
            and self.direction in ("both", "pos", "neg")
        ):
            raise ValueError(
                f"need 0 < alpha < 1, 0 < max_share < 0.5 and direction both, pos or neg; got {self}"
            )

    def steps(self, n_points: int) -> int:
        """Return the maximum number of points to remove from a series of this length."""
        return (
            int(n_points * Fraction(str(self.max_share)))
            if n_points >= MIN_POINTS
            else 0
        )

    def limits(self, n_remaining: np.ndarray | int) -> np.ndarray:
        """Compute the critical values for steps that start with ``n_remaining`` points.

        With ``a`` half the degrees of freedom and ``u = a log(1 + t^2/(2a))``, the Student's t tail is ``exp(-u)``
        times a smooth integral suited to Gauss-Laguerre quadrature. Newton's method solves for ``u``.
        """
        size = np.asarray(n_remaining, dtype=float)
        a = size / 2 - 1
        stirling = (
            1 / (8 * a) - 1 / (192 * a**3) + 1 / (640 * a**5) - 17 / (14336 * a**7)
        )
        two_tailed_p = self.alpha / size * (1 if self.direction == "both" else 2)
        target = np.log(two_tailed_p) + np.log(np.pi * a) / 2 + stirling
        u = -np.log(two_tailed_p)
        for _ in range(4):
            integral = (
                _WEIGHTS / np.sqrt(-np.expm1(-(u[..., None] + _NODES) / a[..., None]))
            ).sum(axis=-1)
            u = u + (np.log(integral) - u - target) * integral * np.sqrt(
                -np.expm1(-u / a)
            )
        return (size - 1) * np.sqrt(-np.expm1(-u / a) / size)

    def peel(
        self, value_at: RankLookup, time_at: RankLookup, lo: int, hi: int, steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the remaining rank range before each step and after the last. Ties remove the earlier point."""
        n_removed = np.arange(steps + 1)
        if self.direction == "both":
            lower_bounds = lo + _low_removals(value_at, time_at, lo, hi, steps)
        else:
            lower_bounds = lo + n_removed * (self.direction == "neg")
        return lower_bounds, lower_bounds + (hi - lo) - n_removed

    def significant(
        self, value_at: RankLookup, lo: np.ndarray, hi: np.ndarray, mad: np.ndarray
    ) -> np.ndarray:
        """Return whether the score of each range's most extreme point exceeds the critical value."""
        centre = median(value_at, lo, hi)
        high_deviation = value_at(hi - 1) - centre
        low_deviation = centre - value_at(lo)
        deviation = {
            "pos": high_deviation,
            "neg": low_deviation,
            "both": np.maximum(high_deviation, low_deviation),
        }[self.direction]
        score = deviation / (MAD_TO_SIGMA * np.maximum(mad, FLAT_MAD))
        mask = score > self._lowest_limit
        if mask.any():
            sizes, size_index = np.unique((hi - lo)[mask], return_inverse=True)
            batches = np.array_split(sizes, len(sizes) // _LIMITS_AT_ONCE + 1)
            mask[mask] = (
                score[mask]
                > np.concatenate([self.limits(batch) for batch in batches])[size_index]
            )
        return mask

    @cached_property
    def _lowest_limit(self) -> float:
        """Lower bound on the critical values, which grow with sample size. Lets most steps skip computing theirs."""
        return float(self.limits(MIN_POINTS // 2))


def outlier_positions(
    test: EsdTest, residuals: np.ndarray, series: Ragged | None = None
) -> np.ndarray:
    """Return the positions of the outliers in the residuals of one or more series, each ordered by time."""
    series = series or Ragged([len(residuals)])
    sizes, size_index = np.unique(series.sizes, return_inverse=True)
    steps = Ragged(np.array([test.steps(size) for size in sizes.tolist()])[size_index])
    if not steps.sizes.any():
        return np.empty(0, dtype=int)
    value_at = partial(series.sort(residuals).take, mode="clip")
    # Positions are only needed in the two tails, where ties must be ordered with the earliest point outermost.
    order = np.empty(len(residuals), dtype=int)
    starts = steps.spread(series.starts)
    ends = steps.spread(series.ends)
    order[starts + steps.places] = _bottom_k_positions(
        residuals, value_at(series.starts + steps.sizes - 1), series, steps
    )
    order[ends - 1 - steps.places] = _bottom_k_positions(
        -residuals, -value_at(series.ends - steps.sizes), series, steps
    )

    if test.direction == "both":
        removes_low = _compute_removal_sides(value_at, order.take, series, steps)
    else:
        removes_low = np.full(len(starts), test.direction == "neg")
    n_low = steps.count_before(removes_low)
    lo = starts + n_low
    hi = ends - (steps.places - n_low)
    mad = median_abs_deviation(value_at, lo, hi)
    is_flat = ~(mad >= FLAT_MAD)
    is_significant = (
        test.significant(value_at, lo, hi, mad)
        & ~is_flat
        & (steps.count_before(is_flat) == 0)
    )
    return order[
        np.where(removes_low, lo, hi - 1)[steps.count_onward(is_significant) > 0]
    ]


def median(value_at: RankLookup, lo: Ranks, hi: Ranks) -> np.ndarray:
    """Return the median of each rank range."""
    return (value_at((lo + hi - 1) // 2) + value_at((lo + hi) // 2)) / 2


def nearest_window_start(
    value_at: RankLookup, centre: np.ndarray, length: Ranks, first: Ranks, last: Ranks
) -> Ranks:
    """Binary-search ``[first, last]`` for the start rank of the ``length`` values nearest to ``centre``."""
    while np.any(is_active := first < last):
        mid = (first + last) // 2
        move_right = is_active & (
            centre - value_at(mid) > value_at(mid + length) - centre
        )
        first = np.where(move_right, mid + 1, first)
        last = np.where(move_right, last, mid)
    return first


def median_abs_deviation(
    value_at: RankLookup,
    lo: np.ndarray,
    hi: np.ndarray,
    start_bounds: tuple[int, int] | None = None,
) -> np.ndarray:
    """Compute each range's MAD by binary search: the half of its points nearest the median is a contiguous rank window.

    With ``start_bounds``, only windows that start between those two ranks are considered. This can only overestimate
    the MAD, and returns infinity where no such window fits the range.
    """
    centre = median(value_at, lo, hi)
    half = (hi - lo) // 2
    first, last = lo, hi - half - 1
    if start_bounds:
        first = np.maximum(first, start_bounds[0])
        last = np.minimum(last, start_bounds[1])
    start = nearest_window_start(value_at, centre, half + 1, first, last)
    first_dev, second_dev, penultimate_dev, last_dev = (
        np.abs(value_at(start + k) - centre) for k in (0, 1, half - 1, half)
    )
    outer_dev = np.maximum(first_dev, last_dev)
    inner_dev = np.minimum(
        np.maximum(first_dev, penultimate_dev), np.maximum(second_dev, last_dev)
    )
    return np.where(
        first > last,
        np.inf,
        np.where((hi - lo) % 2, outer_dev, (inner_dev + outer_dev) / 2),
    )


def count_confirmed_outliers(
    test: EsdTest, value_at: RankLookup, lo: np.ndarray, hi: np.ndarray
) -> np.ndarray:
    """Count the outliers, given the rank range before each step along the last axis."""
    mad = median_abs_deviation(value_at, lo, hi)
    is_significant = test.significant(
        value_at, lo, hi, mad
    ) & np.logical_and.accumulate(mad >= FLAT_MAD, axis=-1)
    return (is_significant * np.arange(1, lo.shape[-1] + 1)).max(axis=-1)


def _bottom_k_positions(
    values: np.ndarray, upper_bounds: np.ndarray, series: Ragged, steps: Ragged
) -> np.ndarray:
    """Return the positions of each series' smallest values, one per step. None may exceed its ``upper_bounds`` entry."""
    positions = np.flatnonzero(~(values > series.spread(upper_bounds)))
    offsets = np.searchsorted(positions, series.starts)
    series_nos = np.searchsorted(series.ends, positions, "right")
    return positions[
        np.lexsort((values[positions], series_nos))[
            steps.spread(offsets) + steps.places
        ]
    ]


def _compute_removal_sides(
    value_at: RankLookup, time_at: RankLookup, series: Ragged, steps: Ragged
) -> np.ndarray:
    """Return a mask over the steps of each series: true if the step removes the minimum, false for the maximum."""
    removes_low = np.zeros(steps.sizes.sum(), dtype=bool)
    order, active_counts, longest_series = steps.lockstep()
    offsets = steps.starts[order]
    lo = series.starts[order]
    hi = series.ends[order]
    for step, n_active in enumerate(active_counts):
        lo, hi = lo[:n_active], hi[:n_active]
        centre = median(value_at, lo, hi)
        max_rank = hi - 1
        low_deviation = centre - value_at(lo)
        high_deviation = value_at(max_rank) - centre
        is_low = np.where(
            low_deviation == high_deviation,
            time_at(lo) < time_at(max_rank),
            low_deviation > high_deviation,
        )
        removes_low[offsets[:n_active] + step] = is_low
        lo, hi = lo + is_low, max_rank + is_low
    for series_no in longest_series:
        series_mask = removes_low[steps.starts[series_no] : steps.ends[series_no]]
        n_removed = len(active_counts)
        lo = series.starts[series_no] + series_mask.sum()
        hi = series.ends[series_no] - n_removed + series_mask.sum()
        series_mask[n_removed:] = np.diff(
            _low_removals(value_at, time_at, lo, hi, len(series_mask) - n_removed)
        )
    return removes_low


def _low_removals(
    value_at: RankLookup, time_at: RankLookup, lo: int, hi: int, steps: int
) -> np.ndarray:
    offsets = np.arange(steps)
    low_values = value_at(lo + offsets).tolist()
    low_times = time_at(lo + offsets)
    high_values = value_at(hi - 1 - offsets).tolist()
    high_times = time_at(hi - 1 - offsets)
    # The median depends only on the difference between the low-side and high-side removal counts.
    centres = median(value_at, lo + np.arange(1 - steps, steps), hi).tolist()
    counts, n_low = [0], 0
    for step in range(steps):
        n_high = step - n_low
        centre = centres[steps - 1 + n_low - n_high]
        low_deviation = centre - low_values[n_low]
        high_deviation = high_values[n_high] - centre
        if low_deviation > high_deviation or (
            low_deviation == high_deviation and low_times[n_low] < high_times[n_high]
        ):
            n_low += 1
        counts.append(n_low)
    return np.array(counts)
