"""Label rows by whether a failure follows within the prediction horizon.

To avoid a range join, each failure is sorted in with the rows as a *failure marker*, shifted back by the minimum
warning lead time. A row is positive if the time to the next marker is at most the horizon length.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.functions.times import MICROS_PER_HOUR, Horizon, epoch_micros
from wearwatch.operators.events import is_usable
from wearwatch.operators.joins import attach
from wearwatch.operators.readings import reading_times
from wearwatch.operators.series import (
    Layout,
    Reach,
    RunningAggregate,
    apply_by_series,
    running_max,
    running_min,
)
from wearwatch.schema import CODES, MACHINE_KEY, READING_KEY

# Sort keys: the timestamp in microseconds, then the marker flag so that data rows precede markers on ties.
EFFECTIVE_TS = "_at"
IS_FAILURE_MARKER = "_is_notice"


def shift_failure_markers(timeline_df: DataFrame, horizon: Horizon) -> DataFrame:
    """Shift each marker back from its failure time by ``horizon.near_hours``."""
    return with_expressions(
        timeline_df,
        {
            EFFECTIVE_TS: f"IF({IS_FAILURE_MARKER}, {EFFECTIVE_TS} - {horizon.near_hours * MICROS_PER_HOUR}, {EFFECTIVE_TS})"
        },
    )


def next_failure_scans(
    failure_conditions: Mapping[int, str],
) -> dict[str, RunningAggregate]:
    """Build running aggregates that find each component's next failure marker, given a SQL predicate per component."""
    return {
        f"y_{code}": running_min(
            f"IF({IS_FAILURE_MARKER} AND {condition}, {EFFECTIVE_TS}, NULL)",
            Reach.ONWARD,
        )
        for code, condition in failure_conditions.items()
    }


def label_exprs(codes: Sequence[int], horizon: Horizon) -> dict[str, str]:
    """Build SQL expressions that convert the results of ``next_failure_scans`` to 0/1 labels."""
    return {
        f"y_{code}": f"IF(y_{code} - {EFFECTIVE_TS} <= {horizon.length}, 1, 0)"
        for code in codes
    }


def label_by_period(
    df: DataFrame, failure_conditions: Mapping[int, str], horizon: Horizon
) -> DataFrame:
    """Add labels to unsorted rows, given a SQL predicate that matches each component's failure rows.

    Time is bucketed into periods of the horizon length. A label then depends only on the last marker in the row's
    period and the first in the next, which come from a lookup join. ``df`` is read twice but not sorted.
    """
    period_start = f"{EFFECTIVE_TS} - pmod({EFFECTIVE_TS}, {horizon.length})"
    period_end = f"_period + {horizon.length}"
    agg_exprs, labels = {}, {}
    for code, condition in failure_conditions.items():
        agg_exprs[f"_last_{code}"] = (
            f"max({EFFECTIVE_TS}) FILTER (WHERE {condition} AND {EFFECTIVE_TS} < {period_end})"
        )
        agg_exprs[f"_next_{code}"] = (
            f"min({EFFECTIVE_TS}) FILTER (WHERE {condition} AND {EFFECTIVE_TS} >= {period_end})"
        )
        labels[f"y_{code}"] = (
            f"IF(_last_{code} >= {EFFECTIVE_TS} OR _next_{code} - {EFFECTIVE_TS} <= {horizon.length}, 1, 0)"
        )
    markers_df = shift_failure_markers(
        with_expressions(
            df.filter(" OR ".join(failure_conditions.values())),
            {IS_FAILURE_MARKER: "true"},
        ),
        horizon,
    )
    bucketed_markers_df = with_expressions(
        markers_df,
        {
            "_period": f"explode(array({period_start}, {period_start} - {horizon.length}))"
        },
    )
    join_keys = [*MACHINE_KEY, "_period"]
    joined_df = attach(
        with_expressions(df, {"_period": period_start}),
        summarise(bucketed_markers_df, join_keys, agg_exprs),
        join_keys,
        "left",
    )
    return project(joined_df, df.columns, labels)


def label_readings(
    telemetry: DataFrame, failures_df: DataFrame, horizon: Horizon = Horizon()
) -> DataFrame:
    """Label each reading from the actual failure times. ``horizon_complete`` is true if readings cover its horizon."""
    scans = next_failure_scans({code: f"code = {code}" for code in CODES})
    scans["_last_reading"] = running_max(
        f"IF({IS_FAILURE_MARKER}, NULL, {EFFECTIVE_TS})", Reach.ONWARD
    )
    valid_failures_df = failures_df.filter(is_usable()).select(*READING_KEY, "code")
    scanned_df = _scan_with_failure_markers(
        reading_times(telemetry), valid_failures_df, horizon, scans
    )
    completeness_expr = {
        "horizon_complete": f"_last_reading - {EFFECTIVE_TS} >= {horizon.far_hours * MICROS_PER_HOUR}"
    }
    return project(
        scanned_df, READING_KEY, label_exprs(CODES, horizon) | completeness_expr
    )


def first_failure_within(
    df: DataFrame, failure_times_df: DataFrame, horizon: Horizon = Horizon()
) -> DataFrame:
    """Deduplicate ``df`` and add ``failed_at``: the machine's earliest failure within each row's horizon, or null."""
    scans = {
        "failed_at": running_min(f"IF({IS_FAILURE_MARKER}, ts, NULL)", Reach.ONWARD)
    }
    scanned_df = _scan_with_failure_markers(
        df, failure_times_df.select(*READING_KEY), horizon, scans
    )
    failed_at_expr = (
        f"IF(failed_at <= ts + INTERVAL {horizon.far_hours} HOURS, failed_at, NULL)"
    )
    return project(scanned_df, df.columns, {"failed_at": failed_at_expr})


def _scan_with_failure_markers(
    df: DataFrame,
    failures_df: DataFrame,
    horizon: Horizon,
    scans: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Use the non-key columns as tie-breakers so that a large group of rows with one timestamp can still be split.
    order_cols = [
        EFFECTIVE_TS,
        IS_FAILURE_MARKER,
        *(name for name in df.columns if name not in READING_KEY),
    ]

    def scan_series(layout: Layout, series_df: DataFrame) -> DataFrame:
        timestamped_df = with_expressions(
            layout.distinct(series_df, MACHINE_KEY), {EFFECTIVE_TS: epoch_micros("ts")}
        )
        return layout.scan(
            shift_failure_markers(timestamped_df, horizon),
            MACHINE_KEY,
            order_cols,
            scans,
        )

    markers_df = with_expressions(failures_df, {IS_FAILURE_MARKER: "true"})
    timeline_df = with_expressions(df, {IS_FAILURE_MARKER: "false"}).unionByName(
        markers_df, allowMissingColumns=True
    )
    return apply_by_series(scan_series, timeline_df).filter(f"NOT {IS_FAILURE_MARKER}")
