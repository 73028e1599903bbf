"""Parse and build the JSON payloads of scoring requests and responses."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    forall,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from wearwatch.functions.values import is_finite_vector
from wearwatch.schema import FEATURES

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ONLY_DATA_MEMBER = r'\A[^"]*+"data"[^"]*+\z'
_POSSIBLE_STRINGIFIED_ARRAY = r'"(?=\s*+[\[\\])'


def request_vectors(body: Column) -> Column:
    """Parse feature vectors from ``{"data": [[...], ...]}``. Return null if there are none or any is incomplete.

    A body with multiple members may contain duplicate ``data`` keys. In that case the last value is first extracted
    as a string, because a typed parse would fall back to an earlier value of the right type. Once extracted, a
    stringified array would look like a real array, so such strings are prefixed with a marker beforehand.
    """
    last_value = _parse_data_member(
        regexp_replace(body, _POSSIBLE_STRINGIFIED_ARRAY, '"_'), "string"
    )
    rebuilt = _eval_once(
        last_value,
        lambda text: when(text.startswith("["), format_string('{"data":%s}', text)),
    )
    data_only_body = when(body.rlike(_ONLY_DATA_MEMBER), body).otherwise(rebuilt)
    return _eval_once(
        _parse_data_member(data_only_body, "array<array<double>>"), _null_if_incomplete
    )


def result_response(predictions: Column) -> Column:
    """Serialize an array of predictions, e.g. ``{"result": [0, 1, 0]}``. Return null for null input."""
    return concat(
        lit('{"result": ['),
        array_join(predictions.cast("array<string>"), ", "),
        lit("]}"),
    )


def error_response(message: Column) -> Column:
    """Serialize a message as ``{"error": ...}``. Return null for null input."""
    return when(message.isNotNull(), to_json(struct(message.alias("error"))))


def _parse_data_member(body: Column, data_type: str) -> Column:
    """Parse the ``data`` member, or return null unless the body is exactly one well-formed JSON object.

    ``from_json`` ignores anything after the first value. The body is therefore parsed as the first element of an
    array whose second element must hold the body's own checksum, which trailing text cannot supply.
    """
    checksum = xxhash64(body)
    wrapped_body = concat(
        lit("["), body, lit(',{"seal":'), checksum.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped_body, f"array<struct<data: {data_type}, seal: bigint>>", _STRICT_JSON
    )
    return _eval_once(
        parsed,
        lambda items: when(get(items, 1)["seal"] == checksum, get(items, 0)["data"]),
    )


def _null_if_incomplete(vectors: Column) -> Column:
    all_complete = forall(
        vectors, lambda vector: is_finite_vector(vector, len(FEATURES))
    )
    return when((size(vectors) > 0) & all_complete, vectors)


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it in each branch using it."""
    return get(transform(array(value), func), 0)
