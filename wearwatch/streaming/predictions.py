"""Streaming failure prediction from raw telemetry."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wearwatch.anomaly.sliding import SlidingTest, detect_latest_outliers
from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.ml.registry import ServingModel
from wearwatch.operators.features import (
    FeatureSpec,
    feature_lags,
    compute_window_features,
    packed_counts,
)
from wearwatch.operators.labels import EFFECTIVE_TS
from wearwatch.operators.series import (
    ROW_NO,
    Layout,
    SplitSeries,
    apply_by_series,
    running_max,
)
from wearwatch.schema import FEATURES, MACHINE_KEY, READING_KEY, SENSORS, code_columns
from wearwatch.sources.scratch import materialize
from wearwatch.streaming.admission import Batch, start_admission_stream
from wearwatch.streaming.runner import BatchLog

_SPEC = FeatureSpec(horizon=None)
_KEY_FIELDS = "machine_id bigint, ts timestamp_ntz"
_VERDICT_FIELDS = "model_version bigint, probability double, prediction int"
_FLAG_FIELDS = ", ".join(f"{name} int" for name in code_columns("e"))
_DETECTIONS_SCHEMA = f"{_KEY_FIELDS}, reading_no bigint, code int"
# Maps each elapsed-time feature to the column holding when its flag was last exactly 1, in microseconds.
_CLOCK_STARTS = {f"d{flag}": f"{flag}_raised_at" for flag in _SPEC.flags}
_CLOCKS_SCHEMA = ", ".join(
    f"{name} bigint" for name in (*MACHINE_KEY, *_CLOCK_STARTS.values())
)

RESULTS = BatchLog(
    "results",
    f"{_KEY_FIELDS}, status string, {_FLAG_FIELDS}, {_VERDICT_FIELDS}",
    compact=True,
)
PREDICTIONS = BatchLog(
    "prediction_log", f"{_KEY_FIELDS}, {_VERDICT_FIELDS}", compact=True
)


def start_fleet_predictions(
    telemetry: DataFrame,
    repairs: DataFrame,
    machines: DataFrame,
    model: ServingModel,
    output_dir: str,
    every: str | None = None,
    sliding: SlidingTest = SlidingTest(),
) -> StreamingQuery:
    """Build all features at every third accepted reading, score them, and append to ``RESULTS`` and ``PREDICTIONS``.

    Anomalies detected by the sliding test serve as error events; ``repairs`` holds the encoded replacement and failure
    events. A row's status is ``warmup`` until its machine has a full test window, ``incomplete`` if any feature is
    null, and ``scored`` otherwise. Values are not backfilled from later readings, so emitted rows are never updated.
    """

    def process_batch(batch: Batch) -> None:
        batch.set_rejected_aside()
        readings = batch.with_recent(
            max(sliding.window, *_SPEC.windows, _SPEC.event_window) - 1
        )
        anomalies = with_expressions(
            _detect_anomalies(batch, readings, sliding), {"kind": "'e'"}
        )
        events = anomalies.unionByName(
            batch.machines.select_from(repairs), allowMissingColumns=True
        )
        ages = batch.machines.select_from(machines).select(*MACHINE_KEY, "age")
        scored = _build_features(
            batch,
            readings,
            events,
            ages,
            lambda df: _score_rows(df, model, sliding.window),
        )
        results = batch.append(RESULTS, scored)
        batch.append(PREDICTIONS, results.filter("status = 'scored'"))

    return start_admission_stream(
        telemetry, output_dir, process_batch, every, sliding.window
    )


def _detect_anomalies(
    batch: Batch, readings: DataFrame, sliding: SlidingTest
) -> DataFrame:
    """Return this batch's anomalies plus earlier ones still within the event window, and update the saved state."""
    flags = detect_latest_outliers(
        readings.select(*READING_KEY, "reading_no", *SENSORS), "reading_no", sliding
    )
    explode_expr = f"posexplode(array({', '.join(f'{sensor}_an' for sensor in SENSORS)})) AS (place, found)"
    outliers = flags.selectExpr(*READING_KEY, "reading_no", explode_expr).filter(
        "found"
    )
    new_detections = project(
        outliers, [*READING_KEY, "reading_no"], {"code": "place + 1"}
    )
    detections = materialize(
        new_detections.unionByName(batch.load_state("detections", _DETECTIONS_SCHEMA))
    )
    batch.save_state(
        "detections",
        _DETECTIONS_SCHEMA,
        batch.latest(detections, _SPEC.event_window - 1),
    )
    return detections


def _compute_sampled_reading_features(
    layout: Layout, readings: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute rolling statistics and event flags for the current batch's sampled readings.

    Relies on accepted readings having the same order by ``ts`` as by ``reading_no``.
    """
    counts = packed_counts(events, _SPEC)
    lags = feature_lags(_SPEC)
    if isinstance(layout, SplitSeries):
        lagged = layout.lag_in_blocks(
            readings.join(counts, list(READING_KEY), "left"),
            MACHINE_KEY,
            "reading_no",
            lags,
        )
    else:
        lagged = layout.numbered(
            layout.latest(readings, MACHINE_KEY, "ts", "reading_no", counts),
            MACHINE_KEY,
            ["ts"],
            lags,
        )
    return compute_window_features(
        with_expressions(lagged.filter("is_new"), {ROW_NO: "reading_no"}), _SPEC
    )


def _build_features(
    batch: Batch,
    readings: DataFrame,
    events: DataFrame,
    machines: DataFrame | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build features for the sampled readings, including machine attributes and hours since each flag was last set.

    Elapsed times resume from the saved state. For a non-skewed machine, statistics, flags and elapsed times share one
    shuffle. Only the output of ``transform`` is materialized; it must preserve every row and the ``*_raised_at``
    columns.
    """
    raised_at_exprs = {
        name: running_max(f"IF({feature[1:]} = 1, {EFFECTIVE_TS}, {name})")
        for feature, name in _CLOCK_STARTS.items()
    }
    elapsed_exprs = {
        feature: f"({EFFECTIVE_TS} - {name}) div {_SPEC.clock_unit}"
        for feature, name in _CLOCK_STARTS.items()
    }

    def compute_features(
        layout: Layout,
        readings_df: DataFrame,
        events_df: DataFrame,
        state_df: DataFrame,
        machines_df: DataFrame | None,
    ) -> DataFrame:
        sampled = layout.attach(
            _compute_sampled_reading_features(layout, readings_df, events_df),
            MACHINE_KEY,
            state_df,
        )
        with_elapsed = with_expressions(
            layout.scan(sampled, MACHINE_KEY, ["ts"], raised_at_exprs), elapsed_exprs
        )
        return (
            with_elapsed
            if machines_df is None
            else layout.attach(with_elapsed, MACHINE_KEY, machines_df)
        )

    tagged_readings = project(
        readings, [*READING_KEY, "reading_no", *SENSORS], {"is_new": "seq IS NOT NULL"}
    )
    features = apply_by_series(
        compute_features,
        tagged_readings,
        events,
        batch.load_state("clocks", _CLOCKS_SCHEMA),
        machines,
    )
    result = materialize(transform(features), compact=True)
    batch.save_state(
        "clocks",
        _CLOCKS_SCHEMA,
        summarise(
            result, MACHINE_KEY, {name: f"max({name})" for name in raised_at_exprs}
        ),
    )
    return result


def _score_rows(df: DataFrame, model: ServingModel, warm_up: int) -> DataFrame:
    """Replace each row's features with its status and prediction columns in a single pass."""
    has_null_feature = " OR ".join(f"{name} IS NULL" for name in FEATURES)
    status = f"CASE WHEN {ROW_NO} < {warm_up} THEN 'warmup' WHEN {has_null_feature} THEN 'incomplete' ELSE 'scored' END"
    with_status = with_expressions(
        with_expressions(df, {"status": status}), {"_is_scored": "status = 'scored'"}
    )
    # A saved model rejects nulls, so pass zeros for rows whose prediction will be discarded.
    scored = model.score(
        with_status, [f"IF(_is_scored, {name}, 0)" for name in FEATURES]
    )
    prediction_exprs = {
        "model_version": f"{model.version}L",
        "probability": "probability",
        "prediction": "prediction",
    }
    masked_exprs = {
        name: f"IF(_is_scored, {expr}, NULL)" for name, expr in prediction_exprs.items()
    }
    return project(
        scored,
        [*READING_KEY, "status", *code_columns("e"), *_CLOCK_STARTS.values()],
        masked_exprs,
    )
