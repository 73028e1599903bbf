"""Build rolling statistics, event flags, hours-since-event features and failure labels for every nth reading.

All feature groups are computed as columns on the same rows, so they need no joins between them. Readings from
machines whose series are not split are shuffled only once for all groups.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, element_at, explode, lit, sequence

from wearwatch.functions.columns import project, with_expressions
from wearwatch.functions.times import MICROS_PER_HOUR, Horizon, epoch_micros
from wearwatch.operators.events import counts_by_time
from wearwatch.operators.labels import (
    EFFECTIVE_TS,
    IS_FAILURE_MARKER,
    shift_failure_markers,
    label_by_period,
    label_exprs,
    next_failure_scans,
)
from wearwatch.operators.readings import reading_versions
from wearwatch.operators.rolling import rolling_lags, rolling_statistics
from wearwatch.operators.series import (
    BLOCK,
    ROW_NO,
    Layout,
    SplitSeries,
    apply_by_series,
    lag_column_name,
    backward_fill,
    running_max,
)
from wearwatch.schema import (
    CODES,
    EVENT_LOGS,
    MACHINE_KEY,
    READING_KEY,
    SENSORS,
    WINDOWS,
    code_columns,
    statistic_columns,
)
from wearwatch.sources.scratch import materialize

_COUNTS = "_counts"


@dataclass(frozen=True)
class FeatureSpec:
    """Feature configuration. Empty ``sensors``, empty ``kinds`` or no ``horizon`` omits the corresponding group."""

    sensors: tuple[str, ...] = SENSORS
    windows: tuple[int, ...] = WINDOWS
    stride: int = 3
    kinds: tuple[str, ...] = tuple(EVENT_LOGS)
    codes: tuple[int, ...] = CODES
    event_window: int = 6
    count_repeats: bool = True
    clock_unit: int = MICROS_PER_HOUR
    horizon: Horizon | None = Horizon()

    def __post_init__(self) -> None:
        if self.horizon and "f" not in self.kinds:
            raise ValueError(
                "labels are made from the failure flags, so kinds must include 'f'"
            )
        if min(self.stride, self.event_window) < 1:
            raise ValueError("stride and event_window must be positive")

    @property
    def statistics(self) -> tuple[str, ...]:
        """Rolling statistic column names."""
        return statistic_columns(self.sensors, self.windows)

    @property
    def flags(self) -> tuple[str, ...]:
        """Event flag column names. Each flag's time-since-event column has the same name prefixed with ``d``."""
        return tuple(
            name for kind in self.kinds for name in code_columns(kind, self.codes)
        )

    @property
    def labels(self) -> tuple[str, ...]:
        """Label column names."""
        return code_columns("y", self.codes) if self.horizon else ()

    @property
    def blocks(self) -> dict[str, tuple[str, ...]]:
        """Non-key output column names, by feature group."""
        event_cols = {
            EVENT_LOGS[kind][0]: code_columns(kind, self.codes)
            + code_columns(f"d{kind}", self.codes)
            for kind in self.kinds
        }
        return {"sensors": self.statistics, **event_cols, "labels": self.labels}


def feature_rows(
    telemetry: DataFrame,
    events: DataFrame | None,
    machines: DataFrame | None = None,
    spec: FeatureSpec = FeatureSpec(),
    reading_counts: DataFrame | None = None,
) -> DataFrame:
    """Build one feature row for every ``stride``-th reading of each machine.

    * ``<sensor>_ma_n`` and ``<sensor>_sd_n`` cover the last n readings. Missing values are backward-filled within
      each machine.
    * A flag such as ``e_1`` is the maximum count for its category over the last ``event_window`` readings. Events
      between readings are dropped. Every flag is 1 on a machine's first row, to initialize its time since event.
    * A time-since-event column such as ``de_1`` holds the whole hours since the flag was last exactly 1. An event
      logged twice sets the flag to 2 and does not reset this column, unless ``count_repeats`` is disabled.
    * A label such as ``y_1`` is 1 if ``f_1`` is exactly 1 on a row within the horizon.
    * If ``machines`` is given, ``model`` and ``age`` are added. Both are null for unregistered machines.

    Pass the result of ``validation.count_readings`` as ``reading_counts`` to avoid an extra telemetry scan.
    """

    def build_features(
        layout: Layout,
        versions_df: DataFrame,
        events_df: DataFrame | None,
        machines_df: DataFrame | None,
    ) -> DataFrame:
        features_df = _add_unbounded_features(
            layout, _build_sampled_rows(layout, versions_df, events_df, spec), spec
        )
        if machines_df is None:
            return features_df
        non_label_cols = [
            name for name in features_df.columns if name not in spec.labels
        ]
        return layout.attach(features_df, MACHINE_KEY, machines_df).selectExpr(
            *non_label_cols, "model", "age", *spec.labels
        )

    keyed_events_df = events.filter("machine_id IS NOT NULL") if spec.kinds else None
    return apply_by_series(
        build_features,
        reading_versions(telemetry, spec.sensors),
        keyed_events_df,
        machines,
        counts=reading_counts,
    )


def rows_around_flags(
    features_df: DataFrame, kind: str, rows_before: int = 3, rows_after: int = 4
) -> DataFrame:
    """Return the flag and hours since event for a window of rows around each row where a ``kind`` flag is 1."""

    def add_row_numbers(layout: Layout, df: DataFrame) -> DataFrame:
        return layout.numbered(df, MACHINE_KEY, ["ts"])

    flags, hours_since = (array(*code_columns(prefix)) for prefix in (kind, f"d{kind}"))
    numbered_df = apply_by_series(add_row_numbers, materialize(features_df))
    code, offset = col("code"), col("row_offset")
    neighbours_df = (
        numbered_df.withColumn("code", explode(lit(list(CODES))))
        .filter(element_at(flags, code) == 1)
        .withColumn("row_offset", explode(sequence(lit(-rows_before), lit(rows_after))))
        .select(
            *MACHINE_KEY,
            code,
            col("ts").alias("anchor_ts"),
            offset,
            (col(ROW_NO) + offset).alias(ROW_NO),
        )
    )
    value_cols = element_at(flags, code).alias("flag"), element_at(
        hours_since, code
    ).alias("hours_since")
    return neighbours_df.join(numbered_df, [*MACHINE_KEY, ROW_NO]).select(
        *MACHINE_KEY, code, "anchor_ts", offset, "ts", *value_cols
    )


def packed_counts(events: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Pack the event counts for each machine and timestamp into one struct.

    A single struct is much cheaper to shuffle and lag than many columns.
    """
    struct_expr = {_COUNTS: f"struct({', '.join(spec.flags)})"}
    return project(
        counts_by_time(events, spec.kinds, spec.codes), READING_KEY, struct_expr
    )


def feature_lags(spec: FeatureSpec) -> dict[str, int]:
    """Return the number of lags that ``compute_window_features`` needs for each sensor and for ``packed_counts``."""
    return rolling_lags(spec.sensors, spec.windows) | (
        {_COUNTS: spec.event_window - 1} if spec.kinds else {}
    )


def compute_window_features(readings_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute rolling statistics and event flags for every ``stride``-th reading.

    ``readings_df`` must already have row numbers and the lag columns specified by ``feature_lags``.
    """
    exprs = {
        EFFECTIVE_TS: epoch_micros("ts"),
        **rolling_statistics(spec.sensors, spec.windows),
    }
    if spec.kinds:
        lagged_counts = ", ".join(
            lag_column_name(_COUNTS, offset) for offset in range(spec.event_window)
        )
        exprs[_COUNTS] = (
            f"IF(coalesce({lagged_counts}) IS NULL, NULL, array({lagged_counts}))"
        )
    position_cols = [ROW_NO, BLOCK] if BLOCK in readings_df.columns else [ROW_NO]
    sampled_df = project(
        readings_df.filter(f"{ROW_NO} % {spec.stride} = 0"),
        [*READING_KEY, *position_cols],
        exprs,
    )
    return with_expressions(
        sampled_df, {name: _flag_expr(name, spec) for name in spec.flags}
    ).drop(_COUNTS)


def _build_sampled_rows(
    layout: Layout, versions_df: DataFrame, events: DataFrame | None, spec: FeatureSpec
) -> DataFrame:
    counts_df = None if events is None else packed_counts(events, spec)
    readings_df = layout.latest(versions_df, MACHINE_KEY, "ts", "seq", counts_df).drop(
        "seq"
    )
    numbered_df = layout.numbered(
        readings_df, MACHINE_KEY, ["ts"], feature_lags(spec), keep_blocks=True
    )
    return compute_window_features(numbered_df, spec).drop(ROW_NO)


def _flag_expr(name: str, spec: FeatureSpec) -> str:
    max_count = f"coalesce(array_max({_COUNTS}.{name}), 0)"
    flag = max_count if spec.count_repeats else f"least({max_count}, 1)"
    return f"CASE WHEN {ROW_NO} = {spec.stride} THEN 1 WHEN {ROW_NO} < {spec.event_window} THEN 0 ELSE {flag} END"


def _add_unbounded_features(
    layout: Layout, sampled_df: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Add the columns that need unbounded windows: backward-filled statistics, time since events and labels."""
    scans = {
        f"d{name}": running_max(
            f"IF({name} = 1 AND NOT {IS_FAILURE_MARKER}, {EFFECTIVE_TS}, NULL)"
        )
        for name in spec.flags
    }
    derived_exprs = {
        name: f"({EFFECTIVE_TS} - {name}) div {spec.clock_unit}" for name in scans
    }
    scans |= {
        name: backward_fill(f"IF({IS_FAILURE_MARKER}, NULL, {name})")
        for name in spec.statistics
    }
    failure_conditions = {code: f"f_{code} = 1" for code in spec.codes}
    # A marker can be shifted into an earlier block than its failure, so split series get labels from a lookup join.
    is_split = isinstance(layout, SplitSeries)
    if spec.horizon and not is_split:
        # Duplicate failure rows with explode, since a union with the markers would compute them twice.
        marker_expr = f"explode(IF({' OR '.join(failure_conditions.values())}, array(false, true), array(false)))"
        timeline_df = shift_failure_markers(
            with_expressions(sampled_df, {IS_FAILURE_MARKER: marker_expr}), spec.horizon
        )
        scans |= next_failure_scans(failure_conditions)
        derived_exprs |= label_exprs(spec.codes, spec.horizon)
    else:
        timeline_df = with_expressions(sampled_df, {IS_FAILURE_MARKER: "false"})
    scanned_df = layout.scan(
        timeline_df, MACHINE_KEY, [EFFECTIVE_TS, IS_FAILURE_MARKER], scans
    ).filter(f"NOT {IS_FAILURE_MARKER}")
    if spec.horizon and is_split:
        scanned_df = label_by_period(scanned_df, failure_conditions, spec.horizon)
    output_exprs = {
        name: derived_exprs.get(name, name)
        for group_cols in spec.blocks.values()
        for name in group_cols
    }
    return project(scanned_df, READING_KEY, output_exprs)
