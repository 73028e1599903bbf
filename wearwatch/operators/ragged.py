"""Batch many machines into ragged arrays, so NumPy can vectorize across series when it cannot vectorize over time."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wearwatch.schema import MACHINE_KEY, SENSORS

# A task buffers complete machines up to roughly this many rows: 60 machines with a year of hourly readings.
_ROWS_PER_BATCH = 2**19
# With fewer series than this, a vectorized NumPy step is slower than a scalar step for each series.
_MIN_VECTORIZED_SERIES = 32


def map_machines(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    keys: Sequence[str] = MACHINE_KEY,
    rows_at_once: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete machine series, each sorted by timestamp, without a shuffle.

    ``df`` must already be partitioned by ``keys``, as it is after any ``WholeSeries`` operation.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_rows = [], 0
        for batch in batches:
            if n_buffered_rows >= rows_at_once:
                starts = Ragged.of_keys(
                    pa.Table.from_batches([buffer[-1][-1:], batch]), keys
                ).starts
                if len(starts) > 1:
                    yield from func(
                        pa.Table.from_batches([*buffer, batch[: starts[1] - 1]])
                    ).to_batches()
                    buffer = []
                    n_buffered_rows = 0
                    batch = batch[starts[1] - 1 :]
            buffer.append(batch)
            n_buffered_rows += len(batch)
        if n_buffered_rows:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    return df.sortWithinPartitions(*keys, "ts").mapInArrow(process_partition, schema)


class Ragged:
    """Sizes and offsets of variable-length, possibly empty, series stored contiguously in one flat array."""

    def __init__(self, sizes: Sequence[int] | np.ndarray):
        self.sizes = np.asarray(sizes, np.int64)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes

    @classmethod
    def of_runs(cls, *key_arrays: np.ndarray) -> "Ragged":
        """Build a shape that starts a new series wherever any key array changes value."""
        boundaries = (
            np.flatnonzero(np.any([arr[1:] != arr[:-1] for arr in key_arrays], axis=0))
            + 1
        )
        return cls(
            np.diff(boundaries, prepend=0, append=len(key_arrays[0]))
            if len(key_arrays[0])
            else []
        )

    @classmethod
    def of_keys(cls, table: pa.Table, keys: Sequence[str] = MACHINE_KEY) -> "Ragged":
        """Build a shape with one series per run of consecutive rows with equal keys."""
        return cls.of_runs(*(table[key].to_numpy() for key in keys))

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based index of each value within its series."""
        return np.arange(self.sizes.sum()) - self.spread(self.starts)

    def spread(self, per_series: np.ndarray) -> np.ndarray:
        """Repeat each per-series entry once for every value in that series."""
        return np.repeat(per_series, self.sizes)

    def numbers(self) -> np.ndarray:
        """Return the zero-based series index of each value."""
        return self.spread(np.arange(len(self.sizes)))

    def count_before(self, mask: np.ndarray) -> np.ndarray:
        """Count the true ``mask`` entries before each position within its series."""
        prefix_sums = np.concatenate([[0], np.cumsum(mask)])
        return prefix_sums[:-1] - self.spread(prefix_sums[self.starts])

    def count_onward(self, mask: np.ndarray) -> np.ndarray:
        """Count the true ``mask`` entries from each position (inclusive) to the end of its series."""
        prefix_sums = np.concatenate([[0], np.cumsum(mask)])
        return self.spread(prefix_sums[self.ends]) - prefix_sums[:-1]

    def sort(self, values: np.ndarray) -> np.ndarray:
        """Sort each series in ascending order.

        Series in the same power-of-two size bucket are sorted together as the rows of one padded matrix.
        """
        sorted_values, (_, size_buckets) = np.empty_like(values), np.frexp(self.sizes)
        for bucket in np.unique(size_buckets):
            sizes = self.sizes[size_buckets == bucket]
            in_bucket = self.spread(size_buckets == bucket)
            is_filled = np.arange(sizes.max()) < sizes[:, None]
            matrix = np.full(is_filled.shape, np.nan)
            matrix[is_filled] = values[in_bucket]
            sorted_values[in_bucket] = np.sort(matrix, axis=1)[is_filled]
        return sorted_values

    def lockstep(self) -> tuple[np.ndarray, list[int], np.ndarray]:
        """Plan a vectorized iteration over all series, advancing one position per step from their first values.

        Returns the series indices by descending length, the number of active series at each step, and the indices of
        the few longer series, such as a test rig's, whose remaining values must be processed individually.
        """
        order = np.argsort(-self.sizes, kind="stable")
        n_steps = (
            self.sizes[order[_MIN_VECTORIZED_SERIES - 1]]
            if len(order) >= _MIN_VECTORIZED_SERIES
            else 0
        )
        active_counts = np.searchsorted(-self.sizes[order], -np.arange(n_steps))
        return order, active_counts.tolist(), np.flatnonzero(self.sizes > n_steps)


class SensorSeries:
    """The non-missing values in a table of complete machines, as ragged series ordered by sensor, then machine."""

    def __init__(self, table: pa.Table, keys: Sequence[str] = MACHINE_KEY):
        self.table = table
        self.machines = Ragged.of_keys(table, keys)
        matrix = np.stack([table[sensor].to_numpy() for sensor in SENSORS])
        self.is_present = ~np.isnan(matrix)
        self.values = matrix[self.is_present]
        self.shape = Ragged(
            np.add.reduceat(
                self.is_present, self.machines.starts, axis=1, dtype=np.int64
            ).ravel()
        )
        self.sensor_nos = np.repeat(np.arange(len(SENSORS)), len(self.machines.sizes))

    @cached_property
    def times(self) -> np.ndarray:
        """The timestamp of each value, in microseconds."""
        return np.broadcast_to(
            self.table["ts"].to_numpy().view(np.int64), self.is_present.shape
        )[self.is_present]

    def names(self, keys: Sequence[str] = MACHINE_KEY) -> pa.Table:
        """Return the key columns and ``sensor`` name for each series."""
        series_keys = self.table.select(keys).take(
            np.tile(self.machines.starts, len(SENSORS))
        )
        return series_keys.append_column(
            "sensor", pa.array(SENSORS).take(self.sensor_nos)
        )

    def by_sensor(self, results: np.ndarray, fill_value: object) -> np.ndarray:
        """Scatter per-value results into an ``(n_sensors, n_rows)`` matrix, using ``fill_value`` for missing values."""
        matrix = np.full(self.is_present.shape, fill_value, results.dtype)
        matrix[self.is_present] = results
        return matrix
