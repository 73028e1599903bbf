"""Jobs that score feature rows and stored requests with registered models and evaluate the results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.columns import project, with_expressions
from wearwatch.ml.comparison import estimate_versions
from wearwatch.ml.matrix import TimeSplit, complete_rows
from wearwatch.ml.metrics import alarm_counts, class_report
from wearwatch.ml.panel import Panel
from wearwatch.ml.registry import Registry, ServingModel
from wearwatch.ml.requests import (
    predict_requests,
    prediction_rows,
    replies,
    request_features,
)
from wearwatch.ml.scaling import feature_moments
from wearwatch.operators.events import is_usable
from wearwatch.operators.intervals import aggregate_before_failures
from wearwatch.operators.series import (
    ROW_NO,
    latest_rows,
    choose_layout,
    running_max,
    running_min,
    running_sum,
)
from wearwatch.plans.common import resolve_output_dir, read_events
from wearwatch.plans.features import training_rows
from wearwatch.plans.training import LABEL, feature_matrix
from wearwatch.schema import MACHINE_KEY, READING_KEY
from wearwatch.session import run_in_parallel
from wearwatch.sources.change_log import log_changes
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import read_table, write_replies

__all__ = [
    "batch_predict",
    "fleet_risk_ranking",
    "decode_requests",
    "answer_requests",
    "holdout_report",
    "backtest_models",
    "failure_warnings",
    "approx_auc",
    "request_feature_drift",
]

_VERDICT = ("probability", "prediction")


def batch_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Score every complete feature row with the serving or a pinned version, and log new and changed predictions."""
    model = Registry(spark, data_dir).load(version)
    predictions = predict_rows(training_rows(spark, data_dir), model)
    return log_changes(
        predictions,
        READING_KEY,
        model.version,
        resolve_output_dir(spark, output_dir),
        "fleet_predictions",
    )


def predict_rows(training_df: DataFrame, model: ServingModel) -> DataFrame:
    """Return the key, model version, probability and prediction for each training row with no missing features."""
    scored = with_expressions(
        model.score(complete_rows(training_df)), {"model_version": f"{model.version}L"}
    )
    return scored.select(*READING_KEY, "model_version", *_VERDICT)


def fleet_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank machines by their latest predicted risk to give technicians a priority list."""
    scores = project(
        _fleet_scores(spark, data_dir), [*READING_KEY, *_VERDICT], {"safety": "-margin"}
    )
    latest_scores = materialize(latest_rows(scores, MACHINE_KEY, "ts"))
    ranked = choose_layout(spark, latest_scores.count()).numbered(
        latest_scores, [], ["safety", *MACHINE_KEY]
    )
    enriched = ranked.join(read_table(spark, data_dir, "machines"), "machine_id")
    return project(
        enriched, [*READING_KEY, "model", "age", *_VERDICT], {"risk_rank": ROW_NO}
    )


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the JSON scoring requests and explode them into timestamped rows with one column per feature."""
    return request_features(distinct_requests(spark, data_dir))


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Score stored requests with the serving or a pinned version, write responses and log each prediction once."""
    model = Registry(spark, data_dir).load(version)
    scored_requests = materialize(
        predict_requests(distinct_requests(spark, data_dir), model)
    )
    return write_responses_and_log(
        scored_requests, model, resolve_output_dir(spark, output_dir)
    )


def write_responses_and_log(
    scored_requests: DataFrame, model: ServingModel, output_dir: str
) -> DataFrame:
    """Write and return one JSON response per request, and log predictions that are new for this model version."""
    responses = replies(scored_requests)
    payloads = with_expressions(
        responses, {"reply": "coalesce(result_json, error_json)"}
    )
    log_rows = with_expressions(
        prediction_rows(scored_requests), {"model_version": f"{model.version}L"}
    )
    write_tasks = [
        partial(write_replies, payloads, f"{output_dir}/replies"),
        partial(
            log_changes,
            log_rows,
            ["request_id", "vector_no"],
            model.version,
            output_dir,
            "request_predictions",
        ),
    ]
    run_in_parallel(scored_requests.sparkSession, write_tasks)
    return responses


def holdout_report(
    spark: SparkSession, data_dir: str, split: TimeSplit = TimeSplit()
) -> DataFrame:
    """Compute confusion matrix counts, precision and recall for the production model on the test split."""
    model = Registry(spark, data_dir).load()
    return class_report(
        model.score(feature_matrix(spark, data_dir, split).filter("split = 'test'")),
        LABEL,
    )


def backtest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest by scoring each feature row with the model version in production as of its timestamp."""
    panel = Panel.of(Registry(spark, data_dir))
    history = complete_rows(training_rows(spark, data_dir))
    scored = panel.score_as_of(
        materialize(history) if panel.has_saved_models else history
    )
    return alarm_counts(scored, ["model_version"], LABEL)


def failure_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the production model would have predicted each component 1 failure, and with what lead time."""
    scores = materialize(_fleet_scores(spark, data_dir).select(*READING_KEY, *_VERDICT))
    failures = (
        read_events(spark, data_dir, "f").filter(is_usable([1])).select(*READING_KEY)
    )
    aggregations = {
        "scored_rows": running_sum("1"),
        "alarms": running_sum("prediction"),
        "top_probability": running_max("probability"),
        "first_alarm": running_min("IF(prediction = 1, ts, NULL)"),
    }
    warnings = aggregate_before_failures(failures, scores, aggregations).fillna(
        0, ["scored_rows", "alarms"]
    )
    return with_expressions(
        warnings, {"lead_hours": "(ts - first_alarm) div INTERVAL 1 HOUR"}
    ).drop("first_alarm")


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AUC of each usable model version over the full fleet history without ranking the rows."""
    return estimate_versions(
        Panel.of(Registry(spark, data_dir)),
        complete_rows(training_rows(spark, data_dir)),
        LABEL,
    )


def request_feature_drift(
    spark: SparkSession, data_dir: str, split: TimeSplit = TimeSplit()
) -> DataFrame:
    """Compare request feature statistics with the training split to detect drift or swapped inputs."""
    train_df = feature_matrix(spark, data_dir, split).filter("split = 'train'")
    train_stats = feature_moments(train_df).toDF("feature", "train_mean", "train_sd")
    request_stats = feature_moments(decode_requests(spark, data_dir)).toDF(
        "feature", "request_mean", "request_sd"
    )
    return with_expressions(
        train_stats.join(request_stats, "feature"),
        {"shift": "try_divide(request_mean - train_mean, train_sd)"},
    )


def _fleet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Registry(spark, data_dir)
        .load()
        .score(complete_rows(training_rows(spark, data_dir)))
    )


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated scoring requests. Rows that share a ``request_id`` are identical redeliveries."""
    return read_table(spark, data_dir, "score_requests").distinct()
