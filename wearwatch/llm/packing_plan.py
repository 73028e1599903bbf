"""Build a packing plan from a length histogram (Krell et al., "Efficient Sequence Packing", 2021).

A pattern lists the chunk lengths packed into one sequence, and a plan maps each pattern to its repeat count. The cost
depends only on the sequence length, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from itertools import count

import numpy as np

Plan = Counter[tuple[int, ...]]

# Stop fitting once the loss is provably this close to the optimum, as a fraction of the total token count.
FIT_TOLERANCE = 1e-6


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Return a plan that uses exactly ``histogram[n]`` chunks of each length n. The last n is the sequence length."""
    patterns = exact_fit_patterns(histogram)
    plan, residual = round_repeat_counts(
        patterns, fit_repeat_counts(patterns, histogram), histogram
    )
    return plan + best_fit_decreasing(residual)


def exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all patterns of up to three observed lengths that fill a sequence exactly, as zero-padded columns."""
    capacity = len(histogram) - 1
    is_usable = histogram > 0
    is_usable[0] = True
    patterns = [np.zeros((3, 0), np.int64)]
    for longest in np.flatnonzero(histogram):
        remaining = capacity - longest
        middle = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        middle = middle[is_usable[middle] & is_usable[remaining - middle]]
        patterns.append(
            np.stack([np.full_like(middle, longest), middle, remaining - middle])
        )
    return np.concatenate(patterns, axis=1)


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray, tolerance: float = FIT_TOLERANCE
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram using non-negative least squares.

    The loss sums ``length * residual ** 2 / count`` over the lengths, since short chunks are easy to pack afterwards.
    With no patterns in use it equals the token count. The solution is sparse, so each iteration optimises only the
    patterns in use plus one entering pattern per longest length, until the duality gap is within the tolerance.
    """
    lengths = np.arange(len(histogram))
    weights = lengths / np.maximum(histogram, 1)
    repeats = np.zeros(patterns.shape[1])
    _, group_starts, group_sizes = np.unique(
        patterns[0], return_index=True, return_counts=True
    )
    # Without seeded noise, all entering patterns would compete for the same few short lengths.
    rng = np.random.default_rng(0)
    for n_steps in count(100, 5):
        residual = histogram - _count_chunks_used(
            patterns[:, repeats > 0], repeats[repeats > 0], len(histogram)
        )
        weighted_residual = weights * residual
        gains = weighted_residual[patterns].sum(axis=0)
        # All patterns have equal token counts, so a per-token penalty cancels every gain, giving a dual feasible point.
        duals = weighted_residual - gains.max(initial=0) * lengths / lengths[-1]
        lower_bound = max(histogram @ (duals * (2 - duals / np.maximum(lengths, 1))), 0)
        if weighted_residual @ residual - lower_bound <= tolerance * (
            lengths @ histogram
        ):
            return repeats
        scores = gains * rng.random(len(gains)) ** 0.3
        is_entering = (gains > 0) & (
            scores == np.repeat(np.maximum.reduceat(scores, group_starts), group_sizes)
        )
        active = np.flatnonzero((repeats > 0) | is_entering)
        repeats[active] = _projected_gradient_descent(
            patterns[:, active].copy(), repeats[active], histogram, weights, n_steps
        )


def _count_chunks_used(
    patterns: np.ndarray, repeats: np.ndarray, n_lengths: int
) -> np.ndarray:
    return sum(np.bincount(lengths, repeats, n_lengths) for lengths in patterns)


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    """Run projected gradient descent with Nesterov momentum. Step sizes account for patterns that share lengths."""
    step_sizes = 1 / (
        weights * _count_chunks_used(patterns, np.ones(len(repeats)), len(histogram))
    )[patterns].sum(axis=0)
    lookahead = repeats
    for step in range(n_steps):
        weighted_residual = weights * (
            histogram - _count_chunks_used(patterns, lookahead, len(histogram))
        )
        prev = repeats
        repeats = np.maximum(
            lookahead + step_sizes * weighted_residual.take(patterns).sum(axis=0), 0
        )
        lookahead = repeats + step / (step + 3) * (repeats - prev)
    return repeats


def round_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Plan, np.ndarray]:
    """Round repeat counts without exceeding the available chunks, and return the plan and the residual histogram.

    Rounding error carries over to the next pattern, so the many patterns with less than one repeat aren't lost.
    """
    rounded = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    remaining = histogram.tolist()
    plan: Plan = Counter()
    for column in np.flatnonzero(rounded)[::-1]:
        pattern = tuple(length for length in patterns[:, column].tolist() if length)
        if n_repeats := min(
            int(rounded[column]),
            *(remaining[length] // pattern.count(length) for length in pattern),
        ):
            plan[pattern] = n_repeats
            for length in pattern:
                remaining[length] -= n_repeats
    return plan, np.array(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> Plan:
    """Pack chunks longest first into the fullest sequence that fits them, filling identical sequences in bulk."""
    capacity = len(histogram) - 1
    # Each entry is a group of identical sequences: (free space, pattern, count). The last represents empty sequences.
    bins = [(capacity, (), int(histogram.sum()) + 1)]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, pattern, n_bins = bins.pop(bisect_left(bins, (length,)))
            chunks_per_bin = min(free_space // length, remaining)
            n_filled = min(n_bins, remaining // chunks_per_bin)
            insort(
                bins,
                (
                    free_space - chunks_per_bin * length,
                    pattern + (length,) * chunks_per_bin,
                    n_filled,
                ),
            )
            if n_filled < n_bins:
                insort(bins, (free_space, pattern, n_bins - n_filled))
            remaining -= chunks_per_bin * n_filled
    plan: Plan = Counter()
    for _, pattern, n_bins in bins[:-1]:
        plan[pattern] += n_bins
    return plan
