"""Scoring requests: decoding their bodies and answering them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_size, coalesce, col, explode, lit, when

from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.functions.payloads import (
    error_response,
    request_vectors,
    result_response,
)
from wearwatch.functions.times import format_timestamp
from wearwatch.ml.linear import LinearModel
from wearwatch.ml.matrix import feature_column_exprs
from wearwatch.ml.registry import ServingModel
from wearwatch.schema import FEATURES, READING_KEY
from wearwatch.sources.scratch import materialize

INVALID_BODY = f"the body must be a JSON object whose member data lists vectors of {len(FEATURES)} finite numbers"


def with_vectors(requests: DataFrame) -> DataFrame:
    """Replace ``body`` by its ``vectors``, which are null if the request is invalid."""
    # Behind a generator the body is parsed once. A plain column would be copied into every filter that uses it.
    once = explode(array(request_vectors(col("body"))))
    return requests.withColumn("vectors", once).drop("body")


def request_features(requests: DataFrame) -> DataFrame:
    """One row of named features per vector, numbered from 1; an invalid request gives one empty row numbered 0."""
    stamped = with_vectors(requests).withColumn("stamp", format_timestamp(col("ts")))
    vectors = stamped.selectExpr(
        "request_id",
        "machine_id",
        "stamp",
        "posexplode_outer(vectors) AS (position, vector)",
    )
    head = {
        "vector_no": "coalesce(position + 1, 0)",
        "valid": "vector IS NOT NULL",
        "machine_id": "machine_id",
    }
    return project(
        vectors,
        ["request_id"],
        {**head, "stamp": "stamp", **feature_column_exprs("vector")},
    )


def score_vectors(decoded: DataFrame, model: ServingModel) -> DataFrame:
    """From the result of ``with_vectors``, one row per valid vector with its ``vector_no`` and the model's verdict."""
    each = decoded.selectExpr(
        "request_id", *READING_KEY, "posexplode(vectors) AS (position, vector)"
    )
    scored = model.score(each, feature_column_exprs("vector").values())
    return scored.selectExpr(
        "request_id",
        "position + 1 AS vector_no",
        *READING_KEY,
        "probability",
        "prediction",
    )


def aggregate_predictions(decoded: DataFrame, scored: DataFrame) -> DataFrame:
    """Each request with the ``predictions`` of its scored vectors in order; null if the request is invalid."""
    in_order = {
        "predictions": "array_sort(collect_list(struct(vector_no, prediction))).prediction"
    }
    invalid = decoded.filter("vectors IS NULL").select("request_id", *READING_KEY)
    return summarise(scored, invalid.columns, in_order).unionByName(
        invalid, allowMissingColumns=True
    )


def predict_requests(requests: DataFrame, model: ServingModel) -> DataFrame:
    """Replace the ``body`` of distinct requests by ``predictions``, one per vector as sent; null if it is invalid.

    A logistic model does that within each row. Any other takes a shuffle to bring the predictions back together.
    """
    if not isinstance(model, LinearModel):
        decoded = materialize(with_vectors(requests))
        return aggregate_predictions(decoded, score_vectors(decoded, model))
    predictions = f"transform(vectors, vector -> int({model.margin(feature_column_exprs('vector').values())} > 0))"
    return with_expressions(with_vectors(requests), {"predictions": predictions}).drop(
        "vectors"
    )


def prediction_rows(predicted: DataFrame) -> DataFrame:
    """One row per request and ``vector_no`` from the result of ``predict_requests``."""
    each = predicted.selectExpr(
        "request_id", *READING_KEY, "posexplode(predictions) AS (position, prediction)"
    )
    return each.selectExpr(
        "request_id", "position + 1 AS vector_no", *READING_KEY, "prediction"
    )


def replies(predicted: DataFrame) -> DataFrame:
    """The JSON result or the JSON error for each request in the result of ``predict_requests``."""
    predictions = col("predictions")
    return predicted.select(
        "request_id",
        coalesce(array_size(predictions), lit(0)).alias("n_predictions"),
        result_response(predictions).alias("result_json"),
        error_response(when(predictions.isNull(), INVALID_BODY)).alias("error_json"),
    )
