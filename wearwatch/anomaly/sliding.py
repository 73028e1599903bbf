"""Sliding-window outlier detection that tests each reading against the preceding readings."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from wearwatch.anomaly.esd import EsdTest, count_confirmed_outliers, median
from wearwatch.anomaly.season import PERIOD
from wearwatch.functions.columns import with_expressions
from wearwatch.functions.times import MICROS_PER_HOUR
from wearwatch.operators.joins import attach
from wearwatch.operators.ragged import Ragged
from wearwatch.operators.series import CHUNK, overlapping_chunks
from wearwatch.schema import MACHINE_KEY, SENSORS
from wearwatch.sources.scratch import materialize

# Each chunk yields this many windows. Their residuals are computed in slices that fit in the CPU cache.
_WINDOWS_PER_CHUNK = 4096
_WINDOWS_IN_CACHE = 96
# Number of Arrow batches to combine, so that few runs of readings are split at batch boundaries.
_BATCHES_AT_ONCE = 16

_FLAGS = tuple(f"{sensor}_an" for sensor in SENSORS)


@dataclass(frozen=True)
class SlidingTest:
    """Configuration of the outlier test for new readings. The default window is two weeks of hourly readings."""

    window: int = 14 * PERIOD
    test: EsdTest = EsdTest(alpha=0.1, max_share=0.05)


def flag_newest(
    rows: DataFrame, number: str, sliding: SlidingTest = SlidingTest()
) -> DataFrame:
    """Return the last row of each full window, with ``<sensor>_an`` set if its value is an outlier in that window.

    A window consists of one machine's rows with consecutive values in the ``number`` column. Windows are independent,
    so a machine with many readings is distributed across many tasks.
    """
    columns, window = rows.columns, sliding.window

    def flag_chunk(chunk: pa.Table) -> pa.Table:
        flagged, runs = _flag_runs(
            chunk.select(columns).sort_by(number), number, sliding
        )
        return flagged.filter(runs.places >= window - 1)

    schema = with_expressions(rows, dict.fromkeys(_FLAGS, "false")).schema
    chunks_df = overlapping_chunks(
        rows, MACHINE_KEY, number, window - 1, _WINDOWS_PER_CHUNK
    )
    return chunks_df.groupBy(*MACHINE_KEY, CHUNK).applyInArrow(flag_chunk, schema)


def detect_latest_outliers(
    rows: DataFrame, number: str, sliding: SlidingTest = SlidingTest()
) -> DataFrame:
    """Return the rows of ``flag_newest`` that contain an outlier.

    The ``number`` column must start at 1 for a machine's first-ever reading. Input may be in any order, but runs of
    consecutive readings are tested within their partition. Only the rows near run boundaries are shuffled.
    """
    window = sliding.window
    has_outlier = " OR ".join(_FLAGS)

    def flag_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_AT_ONCE):
            flagged, runs = _flag_runs(
                pa.Table.from_batches(batch_group), number, sliding
            )
            is_untested = runs.places < window - 1
            is_near_end = runs.spread(runs.sizes) - runs.places < window
            is_needed = np.any(
                [
                    is_untested,
                    is_near_end,
                    *(flagged[name].to_numpy() for name in _FLAGS),
                ],
                axis=0,
            )
            yield from flagged.append_column("_untested", pa.array(is_untested)).filter(
                is_needed
            ).to_batches()

    schema = with_expressions(
        rows, dict.fromkeys([*_FLAGS, "_untested"], "false")
    ).schema
    flagged_df = materialize(rows.mapInArrow(flag_partition, schema), compact=True)
    split_keys_df = (
        flagged_df.filter(f"_untested AND {number} >= {window}")
        .select(*MACHINE_KEY)
        .distinct()
    )
    boundary_df = flag_newest(
        attach(flagged_df.drop(*_FLAGS), split_keys_df, MACHINE_KEY, "left_semi"),
        number,
        sliding,
    )
    return (
        flagged_df.unionByName(boundary_df.filter("_untested"))
        .filter(has_outlier)
        .drop("_untested")
    )


def _flag_runs(
    table: pa.Table, number: str, sliding: SlidingTest
) -> tuple[pa.Table, Ragged]:
    """Return the table with outlier flags added, along with its runs of consecutive readings.

    Flags stay false until a run fills a window.
    """
    runs = Ragged.of_runs(
        table["machine_id"].to_numpy(), table[number].to_numpy() - np.arange(len(table))
    )
    lookback = sliding.window - 1
    fills_window = runs.sizes >= sliding.window
    chunks = [
        slice(chunk_start, min(chunk_start + lookback + _WINDOWS_PER_CHUNK, end))
        for start, end in zip(runs.starts[fills_window], runs.ends[fills_window])
        for chunk_start in range(start, end - lookback, _WINDOWS_PER_CHUNK)
    ]
    hour_of_day = table["ts"].to_numpy().view(np.int64) // MICROS_PER_HOUR % PERIOD
    for sensor, flag_col in zip(SENSORS, _FLAGS):
        values = table[sensor].to_numpy()
        flags = np.zeros(len(table), bool)
        for chunk in chunks:
            flags[chunk][lookback:] = _latest_point_flags(
                hour_of_day[chunk], values[chunk], sliding
            )
        table = table.append_column(flag_col, pa.array(flags))
    return table, runs


def _latest_point_flags(
    hour_of_day: np.ndarray, values: np.ndarray, sliding: SlidingTest
) -> np.ndarray:
    """Return whether the latest point of each full window of ``values`` is an outlier. NaN marks a missing value."""
    window, test = sliding.window, sliding.test
    baselines, sizes = _window_baselines(hour_of_day, values, window)
    windows = sliding_window_view(values, window)
    hours = sliding_window_view(hour_of_day, window)
    baseline_offsets = np.arange(0, baselines.size, PERIOD)[:, None]

    def compute_residuals(indices: np.ndarray | slice) -> np.ndarray:
        return windows[indices] - baselines.take(
            hours[indices] + baseline_offsets[indices], mode="wrap"
        )

    # Rank the latest point from both ends, placing it last among ties. Most ranks exceed the number of ESD steps,
    # so those windows can be skipped.
    rank_asc, rank_desc = np.empty((2, len(windows)), dtype=np.int32)
    for start in range(0, len(windows), _WINDOWS_IN_CACHE):
        block = slice(start, start + _WINDOWS_IN_CACHE)
        residuals = compute_residuals(block)
        rank_asc[block] = (residuals <= residuals[:, -1:]).sum(axis=1, dtype=np.int32)
        rank_desc[block] = (residuals >= residuals[:, -1:]).sum(axis=1, dtype=np.int32)
    distinct_sizes, size_index = np.unique(sizes, return_inverse=True)
    steps = np.array([test.steps(size) for size in distinct_sizes.tolist()])[size_index]
    is_candidate = (rank_asc > 0) & (np.minimum(rank_asc, rank_desc) <= steps)
    flags = np.zeros(len(windows), dtype=bool)
    for step_count in np.unique(steps[is_candidate]):
        indices = np.flatnonzero(is_candidate & (steps == step_count))
        low_counts, high_counts = _outlier_counts(
            compute_residuals(indices), sizes[indices], step_count, test
        )
        flags[indices] = (rank_asc[indices] <= low_counts) | (
            rank_desc[indices] <= high_counts
        )
    return flags


def _window_baselines(
    hour_of_day: np.ndarray, values: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 24 hourly medians and the number of non-missing values for each window.

    At most two medians change between consecutive windows, so only those are recomputed.
    """
    mask = (hour_of_day == np.arange(PERIOD)[:, None]) & ~np.isnan(values)
    values_by_hour = np.append(np.broadcast_to(values, mask.shape)[mask], np.inf)
    cum_counts = np.cumsum(mask).reshape(mask.shape)
    starts = (cum_counts - mask)[:, : len(values) - window + 1]
    stops = cum_counts[:, window - 1 :]
    changed = np.diff(starts + stops, axis=1, prepend=-1) != 0
    group_starts = starts[changed]
    counts = (stops - starts)[changed]
    offsets = np.arange(counts.max() + 1)
    groups = np.sort(
        values_by_hour[
            np.where(offsets < counts[:, None], group_starts[:, None] + offsets, -1)
        ],
        axis=1,
    )
    row_starts = np.arange(0, groups.size, len(offsets))
    medians = median(groups.take, row_starts, row_starts + counts)
    return medians[np.cumsum(changed).reshape(changed.shape).T - 1].copy(order="C"), (
        stops - starts
    ).sum(axis=0)


def _outlier_counts(
    residuals: np.ndarray, sizes: np.ndarray, steps: int, test: EsdTest
) -> tuple[np.ndarray, np.ndarray]:
    """Count the low and high outliers in each window. Each ESD step is vectorized across all windows."""
    value_at = partial(np.sort(residuals, axis=1).take, mode="clip")
    lows = [np.arange(0, residuals.size, residuals.shape[1])]
    highs = [lows[0] + sizes]
    for _ in range(steps):
        lo, hi = lows[-1], highs[-1]
        lowest = value_at(lo)
        centre = median(value_at, lo, hi)
        highest = value_at(hi - 1)
        take_low = np.full(len(lo), test.direction == "neg")
        if test.direction == "both":
            take_low = centre - lowest > highest - centre
            if len(tied := np.flatnonzero(centre - lowest == highest - centre)):
                low_idx = _next_removal_index(
                    residuals[tied], lowest[tied], (lo - lows[0])[tied]
                )
                take_low[tied] = low_idx < _next_removal_index(
                    -residuals[tied], -highest[tied], (highs[0] - hi)[tied]
                )
        lows.append(lo + take_low)
        highs.append(hi - ~take_low)
    lo = np.stack(lows, axis=1)
    hi = np.stack(highs, axis=1)
    final_idx = np.arange(len(lo)), count_confirmed_outliers(
        test, value_at, lo[:, :-1], hi[:, :-1]
    )
    return lo[final_idx] - lows[0], highs[0] - hi[final_idx]


def _next_removal_index(
    residuals: np.ndarray, lowest: np.ndarray, num_removed: np.ndarray
) -> np.ndarray:
    """Return the index of the earliest remaining point with the lowest value in each window."""
    num_ties_removed = num_removed - np.count_nonzero(
        residuals < lowest[:, None], axis=1
    )
    return np.argmax(
        np.cumsum(residuals == lowest[:, None], axis=1) > num_ties_removed[:, None],
        axis=1,
    )
