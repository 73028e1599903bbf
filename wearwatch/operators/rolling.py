"""Rolling means and standard deviations over a fixed number of rows.

The statistics are computed from lag columns. A sliding window frame would recompute every aggregate for every row
outside whole-stage codegen, even for rows that stride sampling later drops.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearwatch.functions.columns import project
from wearwatch.functions.values import finite
from wearwatch.operators.series import Layout, apply_by_series, lag_column_name
from wearwatch.schema import MACHINE_KEY, SENSORS, statistic_columns


def rolling_lags(sensors: Sequence[str], window_sizes: Sequence[int]) -> dict[str, int]:
    """Return the number of lag columns that ``rolling_statistics`` needs for each sensor."""
    return {sensor: max(window_sizes) - 1 for sensor in sensors}


def rolling_statistics(
    sensors: Sequence[str], window_sizes: Sequence[int]
) -> dict[str, str]:
    """Build SQL expressions for each sensor's rolling mean and sample standard deviation.

    Results are null unless all values in the window are present. Values are centered on the current value before
    summing, which avoids precision loss at large magnitudes and gives exactly zero deviation for constant values.
    """
    if min(window_sizes) < 2:
        raise ValueError(
            f"a rolling window needs at least two rows, got {tuple(window_sizes)}"
        )
    exprs = {}
    for sensor in sensors:
        for size in window_sizes:
            deltas = [
                f"({lag_column_name(sensor, offset)} - {sensor})"
                for offset in range(1, size)
            ]
            delta_sum = f"({' + '.join(deltas)})"
            sum_of_squares = " + ".join(f"{delta} * {delta}" for delta in deltas)
            exprs[f"{sensor}_ma_{size}"] = f"{sensor} + {delta_sum} / {size}"
            exprs[f"{sensor}_sd_{size}"] = (
                f"sqrt(({sum_of_squares} - {delta_sum} * {delta_sum} / {size}) / {size - 1})"
            )
    return {name: exprs[name] for name in statistic_columns(sensors, window_sizes)}


def statistics_by_arrival(telemetry: DataFrame, window_size: int) -> DataFrame:
    """Compute rolling statistics for every record in arrival (``seq``) order, regardless of event time."""

    def add_lags(layout: Layout, df: DataFrame) -> DataFrame:
        deduplicated = layout.latest(df, MACHINE_KEY, "seq", "seq")
        return layout.numbered(
            deduplicated, MACHINE_KEY, ["seq"], rolling_lags(SENSORS, [window_size])
        )

    df = telemetry.filter("machine_id IS NOT NULL").select(
        "seq", *MACHINE_KEY, *map(finite, SENSORS)
    )
    return project(
        apply_by_series(add_lags, df),
        ["seq", *MACHINE_KEY],
        rolling_statistics(SENSORS, [window_size]),
    )
