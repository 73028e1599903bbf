"""Seasonal anomaly detection for every sensor series in a fleet."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    get,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wearwatch.anomaly.esd import MIN_POINTS, EsdTest, outlier_positions
from wearwatch.anomaly.long_series import long_series_outliers
from wearwatch.anomaly.season import PERIOD, median_profile, stl_profile
from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.functions.times import MICROS_PER_HOUR, epoch_hour, epoch_micros
from wearwatch.operators.joins import attach
from wearwatch.operators.medians import exact_median
from wearwatch.operators.ragged import Ragged, SensorSeries, map_machines
from wearwatch.operators.readings import by_sensor, reading_versions
from wearwatch.operators.series import Layout, SplitSeries, apply_by_series
from wearwatch.operators.smoothing import Smoother, smooth
from wearwatch.schema import MACHINE_KEY, READING_KEY, SENSORS
from wearwatch.sources.scratch import (
    get_max_broadcast_bytes,
    materialize_lookup,
    materialize,
)

_SERIES = (*MACHINE_KEY, "sensor_no", "block_no")
_ANOMALIES = pa.schema(
    {
        "machine_id": pa.int64(),
        "sensor": pa.string(),
        "detector_no": pa.int32(),
        "block_no": pa.int32(),
        "series_end": pa.timestamp("us"),
        "ts": pa.timestamp("us"),
        "value": pa.float64(),
        "expected": pa.float64(),
    }
)
_COUNTED = ("machine_id", "sensor", "detector_no")
_COUNTS = pa.schema(
    [
        *map(_ANOMALIES.field, _COUNTED),
        ("n_points", pa.int64()),
        ("n_anomalies", pa.int64()),
    ]
)
_BYTES_PER_SERIES = 100


@dataclass(frozen=True)
class Detector:
    """Configuration for preprocessing a series and testing it for anomalies.

    ``season`` is ``median`` for the median of each hour of the day, or ``stl`` for a robust decomposition of hourly
    means. ``block_hours`` splits a series, starting at its first point, into blocks that are tested independently.
    """

    test: EsdTest = EsdTest()
    smoother: Smoother | None = None
    season: str = "median"
    block_hours: int | None = None

    def __post_init__(self) -> None:
        if self.season not in ("median", "stl"):
            raise ValueError(f"season must be 'median' or 'stl', got {self.season!r}")


def detect(telemetry: DataFrame, *detectors: Detector) -> DataFrame:
    """Return one row per anomalous point and detector, with the detector's zero-based index in ``detector_no``.

    ``value`` is the value that was tested, ``expected`` its seasonal baseline, and ``series_end`` the timestamp of
    the series' last point.
    """

    def transform(layout: Layout, versions: DataFrame) -> DataFrame:
        readings = layout.latest(versions, MACHINE_KEY, "ts", "seq").drop("seq")
        if isinstance(layout, SplitSeries):
            return _detect_distributed(layout, readings, detectors)
        return map_machines(
            readings,
            partial(_list_anomalies, detectors),
            from_arrow_schema(_ANOMALIES, True),
        )

    return apply_by_series(transform, reading_versions(telemetry))


def count_anomalies(telemetry: DataFrame, *detectors: Detector) -> DataFrame:
    """Return ``n_points`` and ``n_anomalies`` per ``detector_no`` for every series that is long enough to test.

    For machines that fit in one task, both counts share a single shuffle and anomalies are counted within the task.
    """

    def transform(layout: Layout, versions: DataFrame) -> DataFrame:
        readings = layout.latest(versions, MACHINE_KEY, "ts", "seq").drop("seq")
        if not isinstance(layout, SplitSeries):
            return map_machines(
                readings,
                partial(_count_anomalies, detectors),
                from_arrow_schema(_COUNTS),
            )
        readings = layout.settle(readings)
        anomaly_counts = summarise(
            _detect_distributed(layout, readings, detectors),
            _COUNTED,
            {"n_anomalies": "count(*)"},
        )
        point_counts = summarise(
            readings, MACHINE_KEY, {name: f"count({name})" for name in SENSORS}
        )
        detector_exprs = {"detector_no": f"explode(sequence(0, {len(detectors) - 1}))"}
        series = with_expressions(
            by_sensor(point_counts, MACHINE_KEY, n_points="{}"), detector_exprs
        )
        return series.join(anomaly_counts, list(_COUNTED), "left").fillna(
            0, "n_anomalies"
        )

    return apply_by_series(transform, reading_versions(telemetry)).where(
        f"n_points >= {MIN_POINTS}"
    )


def annotate_anomalies(telemetry: DataFrame, detector: Detector) -> DataFrame:
    """Return the readings with each sensor's tested value (``_avg``) and anomaly flag (``_an``).

    Machines that fit in one task are shuffled, sorted and smoothed only once to produce both columns.
    """
    smoother = detector.smoother or Smoother(length=1)
    detector_without_smoother = replace(detector, smoother=None)
    fields = (
        f"{sensor} double, {sensor}_avg double, {sensor}_an boolean"
        for sensor in SENSORS
    )
    schema = ", ".join(["machine_id bigint, ts timestamp_ntz", *fields])

    def transform(layout: Layout, versions: DataFrame) -> DataFrame:
        readings = layout.latest(versions, MACHINE_KEY, "ts", "seq").drop("seq")
        if not isinstance(layout, SplitSeries):
            return map_machines(readings, partial(_annotate_machines, detector), schema)
        masked_avg_exprs = {
            f"{name}_avg": f"IF({name} IS NULL, NULL, {name}_avg)" for name in SENSORS
        }
        smoothed = materialize(
            with_expressions(smooth(layout, readings, smoother), masked_avg_exprs)
        )
        detector_input = project(
            smoothed, READING_KEY, {name: f"{name}_avg" for name in SENSORS}
        )
        anomalies = _detect_distributed(
            layout, detector_input, [detector_without_smoother]
        )
        flagged_sensors = summarise(
            anomalies, READING_KEY, {"flagged": "collect_set(sensor)"}
        )
        flag_exprs = {
            f"{name}_an": f"array_contains(flagged, '{name}') IS TRUE"
            for name in SENSORS
        }
        return with_expressions(
            attach(smoothed, flagged_sensors, READING_KEY, "left"), flag_exprs
        ).drop("flagged")

    return apply_by_series(transform, reading_versions(telemetry))


class _DetectionResult(NamedTuple):
    """All values tested by a detector, plus the positions, block numbers and expected values of its outliers."""

    values: np.ndarray
    positions: np.ndarray
    block_nos: np.ndarray
    expected: np.ndarray


def _list_anomalies(detectors: Sequence[Detector], machines: pa.Table) -> pa.Table:
    series, tables = SensorSeries(machines), []
    for detector_no, (values, positions, block_nos, expected) in enumerate(
        _run_detectors(series, detectors)
    ):
        series_nos = np.searchsorted(series.shape.ends, positions, "right")
        key_columns = [
            *series.names().take(series_nos).columns,
            np.full(len(series_nos), detector_no),
            block_nos,
        ]
        time_columns = (
            series.times[series.shape.ends[series_nos] - 1],
            series.times[positions],
        )
        tables.append(
            pa.table(
                [*key_columns, *time_columns, values[positions], expected],
                schema=_ANOMALIES,
            )
        )
    return pa.concat_tables(tables)


def _count_anomalies(detectors: Sequence[Detector], machines: pa.Table) -> pa.Table:
    series, tables = SensorSeries(machines), []
    sizes = series.shape.sizes
    for detector_no, result in enumerate(_run_detectors(series, detectors)):
        counts = np.bincount(
            np.searchsorted(series.shape.ends, result.positions, "right"),
            minlength=len(sizes),
        )
        detector_nos = np.full_like(sizes, detector_no)
        tables.append(
            pa.table(
                [*series.names().columns, detector_nos, sizes, counts], schema=_COUNTS
            )
        )
    return pa.concat_tables(tables)


def _annotate_machines(detector: Detector, machines: pa.Table) -> pa.Table:
    series = SensorSeries(machines)
    (result,) = _run_detectors(series, [detector])
    is_outlier = np.zeros(len(result.values), bool)
    is_outlier[result.positions] = True
    columns = {name: machines[name] for name in READING_KEY}
    for sensor, values, flags in zip(
        SENSORS,
        series.by_sensor(result.values, np.nan),
        series.by_sensor(is_outlier, 0),
    ):
        columns[sensor] = machines[sensor]
        columns |= {
            f"{sensor}_avg": pa.array(values, from_pandas=True),
            f"{sensor}_an": flags,
        }
    return pa.table(columns)


def _run_detectors(
    series: SensorSeries, detectors: Sequence[Detector]
) -> Iterator[_DetectionResult]:
    """Yield each detector's result for a batch of machines. Everything except STL is vectorized across series."""
    get_smoothed = cache(
        lambda smoother: smoother.run_together(series) if smoother else series.values
    )
    hour_nos = series.times // MICROS_PER_HOUR
    for detector in detectors:
        values = get_smoothed(detector.smoother)
        blocks = series.shape
        block_nos = np.zeros(len(hour_nos), np.int32)
        if detector.block_hours:
            elapsed_micros = series.times - series.times[blocks.spread(blocks.starts)]
            block_nos = elapsed_micros // (detector.block_hours * MICROS_PER_HOUR)
            blocks = Ragged.of_runs(blocks.numbers(), block_nos)
        seasonal, level = (
            _compute_baseline(hour_nos, values, blocks, detector.season)
            if len(values)
            else (values, values)
        )
        positions = outlier_positions(detector.test, values - seasonal - level, blocks)
        yield _DetectionResult(
            values, positions, block_nos[positions], (seasonal + level)[positions]
        )


def _compute_baseline(
    hour_nos: np.ndarray, values: np.ndarray, series: Ragged, season: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's daily seasonal component and level, which sum to its expected value."""
    hour_of_day, (seasonal, level) = hour_nos % PERIOD, np.zeros((2, len(values)))
    if season == "median":
        return (
            seasonal,
            median_profile(hour_of_day, values, series)[hour_of_day, series.numbers()],
        )
    is_testable = series.sizes >= MIN_POINTS
    for span in map(slice, series.starts[is_testable], series.ends[is_testable]):
        hours, hour_index = np.unique(hour_nos[span], return_inverse=True)
        seasonal[span] = stl_profile(
            hours, np.bincount(hour_index, values[span]) / np.bincount(hour_index)
        )[hour_of_day[span]]
        level[span] = np.median(values[span] - seasonal[span])
    return seasonal, level


def _detect_distributed(
    layout: SplitSeries, readings: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Compute the same result as ``_list_anomalies``, with every stage distributed across the cluster.

    Detectors that differ only in their test share residuals, which are computed and sorted once.
    """
    get_points = cache(partial(_prepare_points, layout, readings))
    detector_groups = defaultdict(list)
    for detector_no, detector in enumerate(detectors):
        detector_groups[replace(detector, test=EsdTest())].append(detector_no)
    get_residuals = partial(_compute_residuals, layout, n_detectors=len(detectors))
    results = (
        get_residuals(get_points(detector.smoother), detector, indices)
        for detector, indices in detector_groups.items()
    )
    residuals, series = (reduce(DataFrame.union, dfs) for dfs in zip(*results))
    points_layout = replace(
        layout, total_rows=layout.total_rows * len(SENSORS) * len(detector_groups)
    )
    outliers = long_series_outliers(
        points_layout, residuals, series, [detector.test for detector in detectors]
    )
    # Spark eliminates this join when the caller doesn't select series_end.
    with_series_end = _join_series_time(
        layout, outliers, get_points(detectors[0].smoother), series_end="max(ts)"
    )
    return with_series_end.withColumn(
        "sensor", get(lit(list(SENSORS)), "sensor_no")
    ).select(*_ANOMALIES.names)


def _join_series_time(
    layout: SplitSeries, df: DataFrame, points: DataFrame, **time: str
) -> DataFrame:
    """Left-join a timestamp aggregated per machine and sensor, broadcasting it when small enough.

    Each machine in this layout fills at least one block, which bounds the broadcast size without a count.
    """
    join_keys = [*MACHINE_KEY, "sensor_no"]
    max_series = layout.total_rows // layout.block_rows * len(SENSORS)
    series_times = summarise(points, join_keys, time)
    if max_series * _BYTES_PER_SERIES <= get_max_broadcast_bytes(df.sparkSession):
        return df.join(broadcast(series_times), join_keys, "left")
    return attach(df, series_times, join_keys, "left")


def _prepare_points(
    layout: SplitSeries, readings: DataFrame, smoother: Smoother | None
) -> DataFrame:
    """Unpivot optionally smoothed readings to one row per non-null value, with ``sensor_no`` and ``hour_of_day``."""
    wide_df, template = readings, "{0}"
    if smoother:
        wide_df, template = (
            smooth(layout, readings, smoother),
            "IF({0} IS NULL, NULL, {0}_avg)",
        )
    exprs = {
        "time": epoch_micros("ts"),
        "hour_of_day": "hour(ts)",
        **{name: template.format(name) for name in SENSORS},
    }
    detector_input = layout.settle(project(wide_df, READING_KEY, exprs))
    unpivot_expr = f"posexplode(array({', '.join(SENSORS)})) AS (sensor_no, value)"
    return detector_input.selectExpr(
        *READING_KEY, "time", "hour_of_day", unpivot_expr
    ).where("value IS NOT NULL")


def _compute_residuals(
    layout: SplitSeries,
    points: DataFrame,
    detector: Detector,
    detector_nos: Sequence[int],
    n_detectors: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the inputs to ``long_series_outliers``: points with ``expected`` and ``residual``, and series metadata."""
    block_no_expr = "0"
    if detector.block_hours:
        points = _join_series_time(layout, points, points, series_start="min(ts)")
        block_no_expr = (
            f"int((ts - series_start) div INTERVAL {detector.block_hours} HOURS)"
        )
    points = with_expressions(points, {"block_no": block_no_expr})
    hour_keys = [*_SERIES, "hour_of_day"]
    if detector.season == "stl":
        with_seasonal = points.join(_compute_stl_profiles(points), hour_keys)
        level_keys = list(_SERIES)
    else:
        with_seasonal = with_expressions(points, {"cycle": "0D"})
        level_keys = hour_keys
    # Generate IDs after the last shuffle so that a task retry can't assign the same ID to two series.
    medians = exact_median(with_seasonal, level_keys, "(value - cycle)").repartition(
        *_SERIES
    )
    medians = medians.withColumn("id", monotonically_increasing_id())
    series_window = f"OVER (PARTITION BY {', '.join(_SERIES)})"
    series_exprs = {
        "series_id": f"min(id) {series_window} * {n_detectors} + {detector_nos[0]}",
        "n_points": f"sum(n_points) {series_window}",
    }
    levels = materialize_lookup(with_expressions(medians, series_exprs))
    passthrough_columns = [*_SERIES, "series_id", "ts", "time", "value"]
    residual_exprs = {
        "expected": "cycle + median",
        "residual": "value - cycle - median",
    }
    series_metadata = (
        levels.select(*series_exprs)
        .distinct()
        .withColumn("detector_no", explode(lit(list(detector_nos))))
    )
    return (
        project(
            with_seasonal.join(levels, level_keys), passthrough_columns, residual_exprs
        ),
        series_metadata,
    )


def _compute_stl_profiles(points: DataFrame) -> DataFrame:
    """Compute each series' daily STL profile from hourly means, so task size is independent of the sampling rate."""

    def decompose(key: tuple, hourly_pdf: pd.DataFrame) -> pd.DataFrame:
        hourly_pdf = hourly_pdf.sort_values("hour_no")
        profile = stl_profile(
            hourly_pdf["hour_no"].to_numpy(), hourly_pdf["mean"].to_numpy()
        )
        return pd.DataFrame(
            {**dict(zip(_SERIES, key)), "hour_of_day": range(PERIOD), "cycle": profile}
        )

    with_hour = with_expressions(points, {"hour_no": epoch_hour("ts")})
    hourly_means = summarise(with_hour, [*_SERIES, "hour_no"], {"mean": "avg(value)"})
    schema = points.selectExpr(*_SERIES, "hour_of_day", "value AS cycle").schema
    return materialize_lookup(
        hourly_means.groupBy(*_SERIES).applyInPandas(decompose, schema)
    )
