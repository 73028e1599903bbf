"""Exponential smoothing with a running-mean warm-up: ``a[r] = a[r-1] + (x[r] - a[r-1]) / d``."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from wearwatch.functions.columns import summarise
from wearwatch.operators.ragged import Ragged, SensorSeries, map_machines
from wearwatch.operators.readings import reading_versions
from wearwatch.operators.series import BLOCK, Layout, SplitSeries, apply_by_series
from wearwatch.schema import MACHINE_KEY, READING_KEY, SENSOR_FIELDS, SENSORS
from wearwatch.sources.scratch import materialize_lookup
from wearwatch.sources.tables import create_small_dataframe

# Smoothing state per series: the number of values processed and the latest average.
STATE_SCHEMA = "machine_id bigint, sensor string, seen bigint, level double"

# Lane size as a multiple of the smoothing length, and the lane count at which NumPy outperforms a plain loop.
_LANE_LENGTHS = 48
_MIN_LANES = 32

_SMOOTHED_SCHEMA = ", ".join(
    [
        "machine_id bigint, ts timestamp_ntz",
        SENSOR_FIELDS,
        *(f"{sensor}_avg double" for sensor in SENSORS),
    ]
)
# One row per machine and block, keyed by its first timestamp, with a summary per sensor and the readings as arrays.
_PACKED = {name: f"{name}_values" for name in ("ts", *SENSORS)}
_BLOCK_SCHEMA = f"machine_id bigint, {BLOCK} bigint, ts_values array<timestamp_ntz>, " + ", ".join(
    f"{sensor} struct<head: array<double>, rest: bigint, last: double>, {sensor}_values array<double>"
    for sensor in SENSORS
)


@dataclass(frozen=True)
class Smoother:
    """Exponential smoother whose divisor ``d`` grows with ``r`` up to ``length`` (a scalar or one value per sensor).

    By default ``d = min(length, r)``, so the second value replaces the first. With ``keep_first``,
    ``d = min(length, r + 1)`` and the warm-up averages are arithmetic means. A length of 1 disables smoothing.
    """

    length: int | tuple[int, ...] = 12
    keep_first: bool = False

    def __post_init__(self) -> None:
        if np.size(self.length) not in (1, len(SENSORS)) or np.min(self.length) < 1:
            raise ValueError(
                f"need one positive length, or one per sensor; got {self.length}"
            )

    def length_of(self, sensor: str) -> int:
        """Return the smoothing length (maximum divisor) for a sensor."""
        return int(np.broadcast_to(self.length, len(SENSORS))[SENSORS.index(sensor)])

    def run(
        self, sensor: str, values: np.ndarray, seen: int = 0, level: float = 0.0
    ) -> np.ndarray:
        """Return the average after each value, resuming from ``level`` if ``seen`` values were already processed."""
        level = float(values[0] if len(values) and not seen else level)
        length = self.length_of(sensor)
        divisors = (max(count, 1) for count in range(seen + self.keep_first, length))
        warmup = [
            level := level + (value - level) / divisor
            for value, divisor in zip(values, divisors)
        ]
        return np.concatenate(
            [warmup, _smooth_in_lanes(values[len(warmup) :], length, float(level))]
        )

    def run_together(
        self, series: SensorSeries, seen: ArrayLike = 0, levels: ArrayLike = 0.0
    ) -> np.ndarray:
        """Smooth many series with vectorized updates. Results are bit-identical to calling ``run`` on each."""
        values, shape = series.values, series.shape
        if not len(values):
            return values
        seen = np.broadcast_to(seen, len(shape.sizes))
        levels = np.where(seen, levels, values.take(shape.starts, mode="clip"))
        order, active_counts, long_series = shape.lockstep()
        lengths = np.broadcast_to(self.length, len(SENSORS))[
            series.sensor_nos[order]
        ].astype(float)
        divisors = np.clip(
            np.arange(np.max(self.length) + 1)[:, None] + seen[order] + self.keep_first,
            1,
            lengths,
        )
        averages = np.empty_like(values)
        starts = shape.starts[order]
        level = levels[order]
        for step, n_active in enumerate(active_counts):
            indices = starts[:n_active] + step
            active_levels = level[:n_active]
            active_levels += (values[indices] - active_levels) / divisors[
                min(step, len(divisors) - 1), :n_active
            ]
            averages[indices] = active_levels
        levels[order] = level
        for index in long_series:
            sensor = SENSORS[series.sensor_nos[index]]
            tail = slice(shape.starts[index] + len(active_counts), shape.ends[index])
            averages[tail] = self.run(
                sensor, values[tail], seen[index] + len(active_counts), levels[index]
            )
        return averages


def _smooth_in_lanes(values: np.ndarray, divisor: int, level: float) -> np.ndarray:
    """Smooth with a constant divisor. Results are bit-identical to a sequential loop, wherever the series is split.

    A long series is split into equal segments (lanes) that are updated as one vector. The first pass is a burn-in that
    removes the effect of each lane's initial value, and the second seeds each lane with the previous lane's final
    average. In the rare case that a seed is still wrong, that lane is recomputed sequentially.
    """
    lane_size = _LANE_LENGTHS * divisor
    n_lanes = len(values) // lane_size
    if n_lanes < _MIN_LANES:
        return _smooth_sequentially(values, divisor, level)
    lanes = values[: n_lanes * lane_size].reshape(n_lanes, lane_size)
    tail = values[n_lanes * lane_size :]
    columns, end_levels = lanes.T.copy(), lanes[:, -1]
    for _ in range(2):
        start_levels = end_levels = np.append(level, end_levels[:-1])
        averages = np.array(
            [
                end_levels := end_levels + (column - end_levels) / divisor
                for column in columns
            ]
        ).T
    for lane, start_level in enumerate(start_levels.tolist()):
        if start_level != level:
            averages[lane] = _smooth_sequentially(lanes[lane], divisor, level)
        level = float(averages[lane, -1])
    return np.concatenate(
        [averages.ravel(), _smooth_sequentially(tail, divisor, level)]
    )


def _smooth_sequentially(
    values: np.ndarray, divisor: float, level: float
) -> np.ndarray:
    return np.array(
        [level := level + (value - level) / divisor for value in values.tolist()]
    )


def smooth_telemetry(telemetry: DataFrame, smoother: Smoother) -> DataFrame:
    """Deduplicate telemetry and add a smoothed ``<sensor>_avg`` column for each sensor."""

    def deduplicate_and_smooth(layout: Layout, versions: DataFrame) -> DataFrame:
        readings = layout.latest(versions, MACHINE_KEY, "ts", "seq").drop("seq")
        if isinstance(layout, SplitSeries):
            return smooth(layout, readings, smoother)
        return map_machines(
            readings, partial(_smooth_machines, smoother), _SMOOTHED_SCHEMA
        )

    return apply_by_series(deduplicate_and_smooth, reading_versions(telemetry))


def smooth(
    layout: Layout,
    readings: DataFrame,
    smoother: Smoother,
    state: DataFrame | None = None,
) -> DataFrame:
    """Add ``<sensor>_avg``, the average after each reading. Null values leave the average unchanged.

    Pass ``state`` (in ``STATE_SCHEMA``) to resume series that started before these readings.
    """
    readings = readings.select(*READING_KEY, *SENSORS)
    state = (
        create_small_dataframe(readings.sparkSession, [], STATE_SCHEMA)
        if state is None
        else state
    )
    if isinstance(layout, SplitSeries):
        return _smooth_blocks(layout, readings, smoother, state)
    entries = layout.gather(
        readings.unionByName(state, allowMissingColumns=True), MACHINE_KEY
    )
    return map_machines(entries, partial(_smooth_machines, smoother), _SMOOTHED_SCHEMA)


def _smooth_blocks(
    layout: SplitSeries, readings: DataFrame, smoother: Smoother, state: DataFrame
) -> DataFrame:
    """Smooth long series with one shuffle. Each block is materialized as a single row to avoid reshuffling it."""

    def unpack_and_smooth(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            block_readings = pa.table(
                {name: block[packed_col].values for name, packed_col in _PACKED.items()}
            )
            initial_state = pa.Table.from_struct_array(block["start"].values)
            entries = pa.concat_tables(
                [initial_state, block_readings], promote_options="default"
            )
            keyed_entries = entries.append_column(
                "machine_id", pa.repeat(block["machine_id"], len(entries))
            )
            yield from _smooth_machines(smoother, keyed_entries).to_batches()

    block_key = [*MACHINE_KEY, BLOCK]
    partitioned = layout.spread(readings, READING_KEY)
    blocks = layout.settle(
        map_machines(partitioned, partial(_pack_blocks, smoother), _BLOCK_SCHEMA)
    )
    states = _compute_block_start_states(
        blocks.drop(*_PACKED.values()), smoother, state
    )
    lookup = materialize_lookup(
        summarise(
            states, block_key, {"start": "collect_list(struct(sensor, seen, level))"}
        )
    )
    return (
        blocks.drop(*SENSORS)
        .join(lookup, block_key)
        .mapInArrow(unpack_and_smooth, _SMOOTHED_SCHEMA)
    )


def _pack_blocks(smoother: Smoother, readings: pa.Table) -> pa.Table:
    """Pack sorted readings into one ``_BLOCK_SCHEMA`` row per machine."""

    def to_list_array(column: pa.ChunkedArray) -> pa.ListArray:
        return pa.ListArray.from_arrays([0, len(column)], column.combine_chunks())

    def pack_block(block: pa.Table) -> pa.Table:
        row = {
            "machine_id": block["machine_id"][:1],
            BLOCK: block["ts"][:1].cast(pa.int64()),
        }
        row[_PACKED["ts"]] = to_list_array(block["ts"])
        for sensor in SENSORS:
            head, tail = np.split(
                block[sensor].drop_null().to_numpy(), [smoother.length_of(sensor)]
            )
            end_level = (
                smoother.run(sensor, tail, len(head), head[-1])[-1]
                if len(tail)
                else np.nan
            )
            fields = [
                pa.array([head], pa.list_(pa.float64())),
                pa.array([len(tail)]),
                pa.array([end_level]),
            ]
            row[sensor] = pa.StructArray.from_arrays(fields, ["head", "rest", "last"])
            row[_PACKED[sensor]] = to_list_array(block[sensor])
        return pa.table(row)

    machines = Ragged.of_keys(readings)
    return pa.concat_tables(
        map(pack_block, map(readings.slice, machines.starts, machines.sizes))
    )


def _smooth_machines(smoother: Smoother, entries: pa.Table) -> pa.Table:
    """Return the readings in ``entries`` with their averages. Rows with a null timestamp hold the initial state."""
    readings = (
        entries.filter(pc.field("ts").is_valid())
        if entries["ts"].null_count
        else entries
    )
    series = SensorSeries(readings)
    seen = np.zeros_like(series.shape.sizes)
    levels = np.full(len(series.shape.sizes), np.nan)
    if entries["ts"].null_count:
        series_index = series.names().append_column(
            "number", pa.array(np.arange(len(seen)))
        )
        state = entries.filter(pc.field("seen") > 0).join(
            series_index, [*MACHINE_KEY, "sensor"], join_type="inner"
        )
        seen[state["number"]], levels[state["number"]] = (
            state["seen"].to_numpy(),
            state["level"].to_numpy(),
        )
    averages = series.by_sensor(smoother.run_together(series, seen, levels), np.nan)
    # Forward-fill the average over null values, falling back to the initial state.
    starts = series.machines.starts
    averages[:, starts] = np.where(
        series.is_present[:, starts],
        averages[:, starts],
        levels.reshape(len(SENSORS), -1),
    )
    fill_indices = np.where(
        series.is_present | (series.machines.places == 0), np.arange(len(readings)), 0
    )
    filled = np.take_along_axis(
        averages, np.maximum.accumulate(fill_indices, axis=1), axis=1
    )
    avg_cols = {
        f"{sensor}_avg": pa.array(column, from_pandas=True)
        for sensor, column in zip(SENSORS, filled)
    }
    return pa.table(
        {name: readings[name] for name in (*READING_KEY, *SENSORS)} | avg_cols
    )


def _state_by_sensor(state: pa.Table) -> dict[str, tuple[int, float]]:
    sensor_states = {
        row["sensor"]: (row["seen"], row["level"])
        for row in state.to_pylist()
        if row["seen"]
    }
    return {sensor: sensor_states.get(sensor, (0, np.nan)) for sensor in SENSORS}


def _compute_block_start_states(
    blocks: DataFrame, smoother: Smoother, state: DataFrame
) -> DataFrame:
    """Compute each block's initial state without processing an entire series in one task.

    After ``length`` values the divisor is constant, so a block's final average is a linear function of its average
    at that point. Blocks are summarized in parallel by those leading values and that function, and only the
    summaries are processed sequentially.
    """

    def propagate_state(summaries: pa.Table, initial_state: pa.Table) -> pa.Table:
        start_states = []
        current_state = _state_by_sensor(initial_state)
        for summary in summaries.sort_by(BLOCK).to_pylist():
            block_key = {name: summary[name] for name in (*MACHINE_KEY, BLOCK)}
            for sensor, (seen, level) in current_state.items():
                start_states.append(
                    {**block_key, "sensor": sensor, "seen": seen, "level": level}
                )
                head, tail_size, end_level = summary[sensor].values()
                if head:
                    level = smoother.run(sensor, np.array(head), seen, level)[-1]
                if tail_size:
                    level = (
                        end_level
                        + (level - head[-1])
                        * (1 - 1 / smoother.length_of(sensor)) ** tail_size
                    )
                current_state[sensor] = (seen + len(head) + tail_size, level)
        return pa.Table.from_pylist(
            start_states, initial_state.schema.append(pa.field(BLOCK, pa.int64()))
        )

    by_machine = blocks.groupBy(*MACHINE_KEY).cogroup(state.groupBy(*MACHINE_KEY))
    return by_machine.applyInArrow(propagate_state, f"{STATE_SCHEMA}, {BLOCK} bigint")
