"""Streaming implementation of the scoring service."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from wearwatch.anomaly.sliding import SlidingTest, flag_newest
from wearwatch.functions.columns import project, with_expressions
from wearwatch.functions.payloads import error_response, result_response
from wearwatch.ml.matrix import feature_column_exprs
from wearwatch.ml.registry import ServingModel
from wearwatch.ml.requests import INVALID_BODY, with_vectors
from wearwatch.schema import READING_KEY, SENSORS, code_columns
from wearwatch.session import run_in_parallel
from wearwatch.sources.history import append_history, history_columns
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import write_replies
from wearwatch.streaming.admission import Batch, start_admission_stream
from wearwatch.streaming.runner import BatchLog

# Request features used as sensor readings, and those overridden by the anomaly flags.
WATCHED_FEATURES = tuple(f"{sensor}_ma_12" for sensor in SENSORS)
FLAG_FEATURES = code_columns("e")

_REQUEST_FIELDS = "request_id bigint, machine_id bigint, ts timestamp_ntz"
_PREDICTION_FIELDS = "probability double, prediction int"
_FLAG_FIELDS = ", ".join(f"{name} int" for name in FLAG_FEATURES)

RESULTS = BatchLog(
    "results", f"{_REQUEST_FIELDS}, status string, {_FLAG_FIELDS}, {_PREDICTION_FIELDS}"
)
PREDICTIONS = BatchLog(
    "prediction_log", f"{_REQUEST_FIELDS}, model_version bigint, {_PREDICTION_FIELDS}"
)

_REQUEST_FEATURES = feature_column_exprs("vector")


def start_scoring(
    requests: DataFrame,
    model: ServingModel,
    output_dir: str,
    every: str | None = None,
    sliding: SlidingTest = SlidingTest(),
    watched: Sequence[str] = WATCHED_FEATURES,
) -> StreamingQuery:
    """Respond to each request with an error, a warm-up row or a prediction.

    Each request's ``watched`` features are appended to its machine's history. Once the history fills the window, they
    are tested for anomalies, and the resulting flags override the error flags sent by the caller. Writes ``RESULTS``,
    ``PREDICTIONS``, ``replies`` and ``history`` under ``output_dir``.
    """

    def process_batch(batch: Batch) -> None:
        results = materialize(_score_batch(batch, model, sliding))
        predictions = results.filter("status = 'scored'").withColumn(
            "model_version", lit(model.version).cast("bigint")
        )
        writes = [
            lambda: append_history(
                results.filter("fault IS NULL"), f"{output_dir}/history", batch.number
            ),
            lambda: write_replies(
                _with_reply(results), f"{output_dir}/replies/batch={batch.number}"
            ),
            lambda: batch.append(PREDICTIONS, predictions),
            lambda: batch.append(RESULTS, results),
        ]
        run_in_parallel(results.sparkSession, writes)

    stream = requests.withColumnRenamed("request_id", "seq")
    return start_admission_stream(
        stream,
        output_dir,
        process_batch,
        every,
        sliding.window,
        partial(_decode_requests, watched=watched),
    )


def _decode_requests(requests: DataFrame, watched: Sequence[str]) -> DataFrame:
    error_expr = f"CASE WHEN vectors IS NULL THEN '{INVALID_BODY}' WHEN size(vectors) > 1 THEN 'send one vector only' END"
    decoded = project(
        with_vectors(requests.distinct()),
        ["seq", *READING_KEY],
        {"vector": "vectors[0]", "fault": error_expr},
    )
    sensor_exprs = {
        sensor: _REQUEST_FEATURES[name]
        for sensor, name in zip(SENSORS, watched, strict=True)
    }
    return materialize(with_expressions(decoded, sensor_exprs))


def _score_batch(batch: Batch, model: ServingModel, sliding: SlidingTest) -> DataFrame:
    """Return the batch's rows with a ``status`` column, plus anomaly flags and a prediction for ``scored`` rows."""
    flag_exprs = {
        name: f"int({sensor}_an)" for name, sensor in zip(FLAG_FEATURES, SENSORS)
    }
    flagged = flag_newest(batch.with_recent(sliding.window - 1), "reading_no", sliding)
    scored = model.score(
        with_expressions(flagged, flag_exprs), (_REQUEST_FEATURES | flag_exprs).values()
    )
    unscored = batch.rows.filter(f"fault IS NOT NULL OR reading_no < {sliding.window}")
    status = "CASE WHEN fault IS NOT NULL THEN 'error' WHEN prediction IS NULL THEN 'warmup' ELSE 'scored' END"
    results = scored.unionByName(unscored, allowMissingColumns=True).drop("vector")
    return with_expressions(results, {"request_id": "seq", "status": status})


def _with_reply(results: DataFrame) -> DataFrame:
    warm_up_json = to_json(struct(*history_columns(results)))
    reply = (
        when(col("status") == "scored", result_response(array("prediction")))
        .when(col("status") == "warmup", warm_up_json)
        .otherwise(error_response(col("fault")))
    )
    return results.withColumn("reply", reply)
