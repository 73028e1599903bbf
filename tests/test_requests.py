"""Test request validation against a strict JSON parser, and prediction logging. Malformed bodies are synthetic."""

import json
import random

import pytest

from tests import brute_force
from tests.support import (
    add_parquet_file,
    make_dataframe,
    hour,
    to_sorted_tuples,
    write_fleet,
)
from wearwatch.ml.registry import NoModelError
from wearwatch.ml.requests import with_vectors
from wearwatch.plans import scoring

REMAINING_FEATURES = ", ".join(["2.5"] * 36)
VALID_VECTORS = f"[[1, {REMAINING_FEATURES}]]"

EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    VALID_VECTORS,
    f'[{{"data": {VALID_VECTORS}}}]',
    f' \n{{"data"\t: {VALID_VECTORS}\r}} ',
    f'{{"d\\u0061ta": {VALID_VECTORS}}}',
    f'{{"Data": {VALID_VECTORS}}}',
    f"{{'data': {VALID_VECTORS}}}",
    f'{{"data": "{VALID_VECTORS}"}}',
    f'{{"data": "\\u005b{VALID_VECTORS[1:]}"}}',
    f'{{"data": "\\n{VALID_VECTORS}"}}',
    f'{{"data": "0, \\"data\\": {VALID_VECTORS}"}}',
    f'{{"data": ["{VALID_VECTORS[1:-1]}"]}}',
    f'{{"data": {VALID_VECTORS[1:-1]}}}',
    f'{{"data": [{VALID_VECTORS}]}}',
    f'{{"data": [{VALID_VECTORS[1:-1]}, null]}}',
    f'{{"outer": {{"data": {VALID_VECTORS}}}}}',
    *(
        f'{{"data": {VALID_VECTORS}}}{suffix}'
        for suffix in (" x", "]", "{}", ",", ', {"seal": 0}]')
    ),
    *(
        f'{{"data": {VALID_VECTORS}, "data": {last}}}'
        for last in ("null", '"x"', "[]", f"[[7, {REMAINING_FEATURES}]]")
    ),
    *(
        f'{{"data": {first}, "data": {VALID_VECTORS}}}'
        for first in ("null", '"x"', '[["a", 1], [2]]', '{"a": 1, "a": 2}')
    ),
    *(
        f'{{"note": {note}, "data": {VALID_VECTORS}}}'
        for note in ('"[a] \\"[b\\\\"', '"\\\\"', "NaN", '"\\q"', "1e999")
    ),
    *(
        f'{{"data": [[{first}, {REMAINING_FEATURES}]]}}'
        for first in (
            '"1"',
            '"NaN"',
            "NaN",
            "1e999",
            "true",
            "null",
            "01",
            "+1",
            ".5",
            "-0",
            "1E-400",
            "1" * 30,
        )
    ),
]


def generate_mutated_bodies(count):
    rng = random.Random(4)
    for _ in range(count):
        body = rng.choice(
            [
                f'{{"data": {VALID_VECTORS}}}',
                f'{{"a": ["b", {{}}], "data": {VALID_VECTORS}, "c": "d"}}',
            ]
        )
        position = rng.choice([*range(30), *range(len(body) - 20, len(body) + 1)])
        yield body[:position] + rng.choice([*'"[]{},:\\ 1e-', ""]) + body[
            position + rng.randint(0, 1) :
        ]


def test_request_decoding_matches_strict_json_parser(spark):
    bodies = [*EDGE_CASE_BODIES, *generate_mutated_bodies(2000)]
    requests_df = make_dataframe(
        spark,
        "score_requests",
        [(request_id, 1, hour(0), body) for request_id, body in enumerate(bodies)],
    )
    decoded = dict(with_vectors(requests_df).select("request_id", "vectors").collect())
    assert [
        body
        for request_id, body in enumerate(bodies)
        if decoded[request_id] != brute_force.parse_request_vectors(body)
    ] == []


def test_answer_requests_is_idempotent(spark, fleet_dir, tmp_path):
    for _ in range(2):
        responses = to_sorted_tuples(
            scoring.answer_requests(spark, fleet_dir, str(tmp_path))
        )
    records = [
        json.loads(line)
        for part_file in (tmp_path / "replies").glob("part-*")
        for line in part_file.open()
    ]
    assert sorted((record["request_id"], record["reply"]) for record in records) == [
        (request_id, json.loads(result or error))
        for request_id, _, result, error in responses
    ]
    assert spark.read.parquet(str(tmp_path / "request_predictions")).count() == sum(
        row[1] for row in responses
    )


def test_batch_predict_is_idempotent(spark, fleet_dir, tmp_path):
    for _ in range(2):
        expected = to_sorted_tuples(
            scoring.batch_predict(spark, fleet_dir, str(tmp_path))
        )
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "fleet_predictions"))
    ) == [(*row, 0) for row in expected]


def test_batch_predict_fails_without_valid_model(spark, tmp_path):
    data_dir = write_fleet(
        tmp_path, model_registry=[(1, hour(0), None, 0.0, [1.0] * 36 + [None])]
    )
    with pytest.raises(NoModelError):
        scoring.batch_predict(spark, data_dir)


def test_corrected_reading_appends_changed_prediction_to_log(spark, tmp_path):
    telemetry = [(step, hour(step), 1, 0.0, 0.0, 0.0, 0.0) for step in range(15)]
    short_window_models = [(1, hour(0), None, -1.0, [1.0] + [0.0] * 36)]
    data_dir = write_fleet(
        tmp_path / "in",
        telemetry=telemetry,
        machines=[(1, "m", 1)],
        model_registry=short_window_models,
    )

    def run_and_read_log():
        scoring.batch_predict(spark, data_dir, str(tmp_path))
        return to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "fleet_predictions")),
            "run",
            "ts",
            "prediction",
        )

    initial_log = [(0, hour(step), 0) for step in (2, 5, 8, 11, 14)]
    assert run_and_read_log() == initial_log
    add_parquet_file(data_dir, "telemetry", [(99, hour(14), 1, 30.0, 0.0, 0.0, 0.0)])
    assert run_and_read_log() == [*initial_log, (1, hour(14), 1)]
    # Simulate that run failing just before it wrote its _SUCCESS marker.
    (tmp_path / "fleet_predictions/run=1/_SUCCESS").unlink()
    assert run_and_read_log() == run_and_read_log() == [*initial_log, (1, hour(14), 1)]


def test_reusing_model_version_logs_only_new_predictions(spark, tmp_path):
    models = [
        (version, hour(version), None, intercept, [0.0] * 37)
        for version, intercept in ((11, -1.0), (12, 1.0))
    ]
    request = hour(0), f'{{"data": {VALID_VECTORS}}}'
    data_dir = write_fleet(
        tmp_path / "in", model_registry=models, score_requests=[(1, 1, *request)]
    )
    for version in (12, 11):
        scoring.answer_requests(spark, data_dir, str(tmp_path), version)
    add_parquet_file(data_dir, "score_requests", [(2, 1, *request)])
    scoring.answer_requests(spark, data_dir, str(tmp_path), 12)
    log_df = spark.read.parquet(str(tmp_path / "request_predictions")).filter(
        "vector_no = 1"
    )
    assert to_sorted_tuples(log_df, "run", "request_id", "model_version") == [
        (0, 1, 12),
        (1, 1, 11),
        (2, 2, 12),
    ]
