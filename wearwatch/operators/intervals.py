"""Aggregate each machine's data over the warning interval before each of its failures.

A range join would pair every failure with every point in its interval. Instead, time is bucketed into periods of
the same length as the interval, so each interval spans the end of one period and the start of the next. Two running
aggregates per period, evaluated at the interval endpoints, then cover all intervals in one pass over the points.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.functions.times import MICROS_PER_HOUR, Horizon, epoch_micros
from wearwatch.operators.series import Layout, Reach, RunningAggregate, apply_by_series
from wearwatch.schema import MACHINE_KEY

# On timestamp ties, interval starts sort before points and interval ends after them, so both bounds are inclusive.
_OPENS, _POINT, _CLOSES = -1, 0, 1


def aggregate_before_failures(
    failures_df: DataFrame,
    points_df: DataFrame,
    measures: Mapping[str, RunningAggregate],
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Compute sums, minima or maxima over the distinct points in the interval before each distinct failure row.

    Both DataFrames must have non-null ``machine_id`` and ``ts`` and share no other column. A measure is null if the
    interval contains no points.
    """
    scans, agg_exprs = {}, {}
    for name, measure in measures.items():
        point_value = f"IF(_role = {_POINT}, {measure.value}, NULL)"
        scans[f"{name}_head"] = replace(measure, value=point_value, reach=Reach.ONWARD)
        scans[f"{name}_tail"] = replace(measure, value=point_value, reach=Reach.UP_TO)
        agg_exprs[name] = measure.aggregate.format(
            f"IF(_role = {_OPENS}, {name}_head, {name}_tail)"
        )
    offset_hours = f"CASE _role WHEN {_OPENS} THEN {horizon.far_hours} WHEN {_CLOSES} THEN {horizon.near_hours} ELSE 0 END"

    def aggregate_intervals(layout: Layout, timeline_df: DataFrame) -> DataFrame:
        deduped_df = layout.distinct(timeline_df, MACHINE_KEY)
        shifted_df = with_expressions(
            deduped_df,
            {"_at": f"{epoch_micros('ts')} - {offset_hours} * {MICROS_PER_HOUR}"},
        )
        bucketed_df = with_expressions(
            shifted_df, {"_period": f"_at - pmod(_at, {horizon.length})"}
        )
        partial_aggs_df = layout.scan(
            bucketed_df, [*MACHINE_KEY, "_period"], ["_at", "_role"], scans
        ).filter(f"_role != {_POINT}")
        return summarise(partial_aggs_df, failures_df.columns, agg_exprs)

    endpoints_df = project(
        failures_df,
        failures_df.columns,
        {"_role": f"explode(array({_OPENS}, {_CLOSES}))"},
    )
    tagged_points_df = with_expressions(points_df, {"_role": str(_POINT)})
    return apply_by_series(
        aggregate_intervals,
        endpoints_df.unionByName(tagged_points_df, allowMissingColumns=True),
    )
