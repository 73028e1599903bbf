"""Tests that models learn the drift injected into the small fleet and are evaluated on held-out rows."""

import json
import logging
from datetime import datetime
from functools import partial

import numpy as np
import pytest

from tests import brute_force
from tests.support import to_sorted_tuples, run_jobs_concurrently, run_sql
from wearwatch.ml.linear import has_weights
from wearwatch.ml.matrix import to_matrix
from wearwatch.ml.search import Trial, best_trial
from wearwatch.plans import scoring, training, training_sql
from wearwatch.plans.features_sql import FAILURE_LABELS_UNSAMPLED
from wearwatch.schema import FEATURES, LABELS, TABLES
from wearwatch.sources.model_store import ModelStore, UnknownModelError
from wearwatch.sources.tables import create_small_dataframe

WRITING_JOBS = [
    "model_search",
    "train_failure_model",
    "train_mlp",
    "train_component_models",
    "fit_logistic_model",
    "model_roundtrip",
]


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


@pytest.fixture(scope="module")
def results(spark, fleet_dir, output):
    jobs = {
        name: partial(getattr(training, name), spark, fleet_dir, str(output / name))
        for name in WRITING_JOBS
    }
    for job in (training.cross_validated_scores, scoring.approx_auc):
        jobs[job.__name__] = partial(job, spark, fleet_dir)
    return {
        name: future.result().to_pandas()
        for name, future in run_jobs_concurrently(jobs).items()
    }


@pytest.fixture(scope="module")
def matrix(fleet_dir):
    return dict(
        list(
            run_sql(training_sql.FEATURE_MATRIX, fleet_dir).to_pandas().groupby("split")
        )
    )


def make_labelled_rows(spark, rows):
    """Build a training DataFrame from (machine_id, ts, label) tuples, setting every feature to the label."""
    labels_df = create_small_dataframe(
        spark, rows, "machine_id bigint, ts timestamp_ntz, label int"
    )
    return labels_df.selectExpr(
        "machine_id", "ts", *(f"label AS {name}" for name in FEATURES + LABELS)
    )


def test_best_model_scores_test_split_and_is_published(spark, results, matrix, output):
    scored = results["train_failure_model"]
    assert len(scored) == len(matrix["test"])
    assert brute_force.auc(scored.y_1, scored.probability) > 0.9
    assert (scored.prediction == (scored.probability > 0.5)).all()
    assert scored.prediction[scored.y_1 == 1].mean() > 0.5
    run = json.loads((output / "train_failure_model/run.json").read_text())
    assert run["auc"] == max(trial["auc"] for trial in run["trials"])
    store = ModelStore(spark, str(output / "train_failure_model/models"))
    assert (
        store.tags(run["experiment_name"], run["stored_version"])["run_id"]
        == run["run_id"]
    )


def test_model_search_flags_best_candidate(results, matrix):
    trials = results["model_search"].sort_values("candidate_no")
    assert trials.learner.nunique() == 10 and trials.auc.max() > 0.9
    assert trials.index[trials.is_best].tolist() == [trials.auc.idxmax()]
    assert set(zip(trials.train_rows, trials.positives)) == {
        (len(matrix["train"]), matrix["train"].y_1.sum())
    }


@pytest.mark.parametrize("name", ["train_mlp", "train_component_models"])
def test_each_component_exceeds_auc_threshold(results, name):
    by_component = results[name].groupby("component")
    assert list(by_component.groups) == [1, 2, 3, 4]
    assert all(
        brute_force.auc(group.y, group.probability) > 0.8 for _, group in by_component
    )


def test_component_models_use_label_horizon_ending_before_failure(results, fleet_dir):
    joined = results["train_component_models"].merge(
        run_sql(FAILURE_LABELS_UNSAMPLED, fleet_dir).to_pandas()
    )
    assert joined.horizon_complete.all()
    assert (
        joined.y == np.choose(joined.component - 1, joined[list(LABELS)].to_numpy().T)
    ).all()


def test_every_training_row_is_scored_out_of_fold(results, matrix):
    scored = results["cross_validated_scores"]
    assert len(scored) == len(matrix["train"])
    assert scored.groupby("machine_id").fold.nunique().max() == 1
    assert [
        brute_force.auc(group.y_1, group.probability) > 0.85
        for _, group in scored.groupby("fold")
    ] == [True, True]


def test_logistic_model_converges_and_loads_with_registry_schema(
    spark, results, matrix, output
):
    *weights, intercept = results["fit_logistic_model"].sort_values("term_no").weight
    features = matrix["train"][list(FEATURES)].to_numpy()
    labels = matrix["train"].y_1.to_numpy()
    loss = brute_force.log_loss(labels, features @ weights + intercept)
    assert loss < brute_force.min_log_loss(features, labels) + 0.002
    registry_df = spark.read.schema(TABLES["model_registry"]).parquet(
        str(output / "fit_logistic_model/logistic_model")
    )
    assert registry_df.where(has_weights()).first().weights == weights


def test_model_round_trip_preserves_scores_and_earlier_versions(spark, results, output):
    scored = results["model_roundtrip"]
    assert (
        len(scored) == 402 and (scored.probability == scored.reloaded_probability).all()
    )
    assert brute_force.auc(scored.y_1, scored.probability) > 0.9
    store = ModelStore(spark, str(output / "model_roundtrip/models"))
    assert (
        store.save("golden_set", store.load("golden_set", 1), {"note": "second"}) == 2
    )
    assert [
        store.tags("golden_set", version) for version in store.versions("golden_set")
    ] == [{}, {"note": "second"}]
    for name, version in [("golden_set", 3), ("other", None)]:
        with pytest.raises(UnknownModelError, match=name):
            store.load(name, version)


def test_approx_auc_is_close_to_exact_auc(results, fleet_dir):
    complete_rows = run_sql(training_sql.COMPLETE_ROWS, fleet_dir).to_pandas()
    weights_by_version = {
        row["model_version"]: row["weights"]
        for row in brute_force.read_table_rows(fleet_dir, "model_registry")
    }
    assert sorted(results["approx_auc"].model_version) == [1, 2, 5]
    for estimate in results["approx_auc"].itertuples():
        margins = (
            complete_rows[list(FEATURES)] * weights_by_version[estimate.model_version]
        ).sum(axis=1)
        assert (estimate.n_rows, estimate.positives) == (
            len(complete_rows),
            complete_rows.y_1.sum(),
        )
        assert estimate.auc == pytest.approx(
            brute_force.auc(complete_rows.y_1, margins), abs=0.004
        )


def test_rows_at_cutoffs_are_excluded_from_both_splits(spark):
    timestamps = [
        datetime(2015, 9, 30, 23),
        datetime(2015, 10, 1),
        datetime(2015, 10, 15),
        datetime(2015, 10, 15, 1),
    ]
    labelled_df = make_labelled_rows(spark, [(1, ts, 0) for ts in timestamps])
    assert to_sorted_tuples(to_matrix(labelled_df), "ts", "split") == [
        (timestamps[0], "train"),
        (timestamps[3], "test"),
    ]


def test_best_trial_returns_first_candidate_on_tie():
    trials = [
        Trial(candidate_no, "any", auc)
        for candidate_no, auc in enumerate([None, 0.8, 0.9, 0.9], start=1)
    ]
    assert best_trial(trials).candidate_no == 3
    assert best_trial(trials[:1]) is None
