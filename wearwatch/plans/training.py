"""Training jobs for the failure models. Rows from the test period are never used for fitting."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.columns import project
from wearwatch.ml.candidates import (
    CONVERGED_LOGISTIC,
    NEURAL_NETWORK,
    RELEASE_CANDIDATES,
    RIDGE_LOGISTIC,
    SPARSE_LOGISTIC,
    WIDE_CANDIDATES,
    Candidate,
)
from wearwatch.ml.components import fit_components, score_components
from wearwatch.ml.folds import deal_folds
from wearwatch.ml.linear import LinearModel
from wearwatch.ml.matrix import (
    Examples,
    TimeSplit,
    build_assembler,
    examples_by_label,
    golden_examples,
    union_examples,
    to_matrix,
    to_vectors,
)
from wearwatch.ml.registry import EXPERIMENT, Registry
from wearwatch.ml.scaling import feature_moments, scaler
from wearwatch.ml.search import (
    SEARCH_SECONDS,
    Trial,
    best_trial,
    cross_validate,
    score_held_out,
    with_scores,
    with_null_scores,
)
from wearwatch.plans.common import resolve_output_dir
from wearwatch.plans.features import failure_labels_unsampled, training_rows
from wearwatch.schema import FEATURES, LABELS, MACHINE_KEY, READING_KEY
from wearwatch.sources.folders import write_json
from wearwatch.sources.model_store import ModelStore
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import read_table, replace_table, create_small_dataframe

__all__ = [
    "feature_matrix",
    "standard_scale",
    "train_failure_model",
    "model_search",
    "cross_validated_scores",
    "fit_logistic_model",
    "train_mlp",
    "train_component_models",
    "model_roundtrip",
]

LABEL = "y_1"

_TRIALS_SCHEMA = (
    "candidate_no int, learner string, train_rows bigint, positives bigint, auc double, accuracy double, "
    "is_best boolean"
)


@dataclass(frozen=True)
class SearchResult:
    """Model search result. Run ids are consecutive. ``model`` and ``run`` are None unless both classes are present."""

    train: Examples
    trials: list[Trial]
    first_run_id: int
    model: Model | None = None
    run: dict | None = None


def feature_matrix(
    spark: SparkSession, data_dir: str, split: TimeSplit = TimeSplit()
) -> DataFrame:
    """Split the complete training rows by time into train and test sets of features and labels."""
    return to_matrix(training_rows(spark, data_dir), split)


def standard_scale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = TimeSplit(),
) -> DataFrame:
    """Standardize features with the train split's mean and standard deviation, and save both for scoring."""
    matrix_df = materialize(feature_matrix(spark, data_dir, split).drop(*LABELS))
    moments_df = replace_table(
        feature_moments(_train_split(matrix_df)),
        f"{resolve_output_dir(spark, output_dir)}/feature_moments",
    )
    return scaler(moments_df).transform(matrix_df)


def train_failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = TimeSplit(),
    seconds: float = SEARCH_SECONDS,
) -> DataFrame:
    """Compare two classifiers for failure of component 1, publish the better one and score the test split."""
    vectors_df = materialize(to_vectors(feature_matrix(spark, data_dir, split)))
    result = search_and_publish(
        vectors_df, RELEASE_CANDIDATES, resolve_output_dir(spark, output_dir), seconds
    )
    scored_df = (
        with_scores(result.model, _test_split(vectors_df))
        if result.model
        else with_null_scores(vectors_df).limit(0)
    )
    return scored_df.select(*READING_KEY, LABEL, "probability", "prediction")


def model_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = TimeSplit(),
    seconds: float = SEARCH_SECONDS,
) -> DataFrame:
    """Compare ten classifiers for failure of component 1 by cross-validation, and publish the best."""
    vectors_df = _train_vectors(spark, data_dir, split)
    result = search_and_publish(
        vectors_df, WIDE_CANDIDATES, resolve_output_dir(spark, output_dir), seconds
    )
    train = result.train
    best = best_trial(result.trials)
    records = [
        (
            trial.candidate_no,
            trial.learner,
            train.n_rows,
            train.positives,
            trial.auc,
            trial.accuracy,
            trial == best,
        )
        for trial in result.trials
    ]
    return create_small_dataframe(spark, records, _TRIALS_SCHEMA)


def search_and_publish(
    vectors_df: DataFrame,
    candidates: Sequence[Candidate],
    output_dir: str,
    seconds: float,
) -> SearchResult:
    """Cross-validate on the train split, log the trials as runs, refit the best candidate on that split and save it.

    Falls back to the first candidate if none could be evaluated. ``run.json`` describes the selected model. The output
    directory then contains everything ``promotion_gate`` and ``register_models`` need.
    """
    registry = Registry(vectors_df.sparkSession, output_dir)
    folds = deal_folds(
        _train_split(vectors_df).select(*MACHINE_KEY, "features", LABEL), LABEL
    )
    train = union_examples(folds)
    trials = cross_validate(folds, candidates, seconds)
    first_run_id = registry.new_run_id()
    model = run = None
    if train.has_both_classes:
        best = best_trial(trials) or trials[0]
        model = candidates[best.candidate_no - 1].fit(train)
        run_id = first_run_id + best.candidate_no - 1
        run = {
            "run_id": run_id,
            "stored_version": run_id,
            "experiment_name": EXPERIMENT,
            **asdict(best),
        }
        registry.save_run(run_id, model, run)
        write_json(
            registry.spark,
            f"{output_dir}/run.json",
            run | {"trials": list(map(asdict, trials))},
        )
    # Log the trials last so that the best run cannot be registered before its model is saved.
    registry.log_search(first_run_id, trials)
    return SearchResult(train, trials, first_run_id, model, run)


def cross_validated_scores(
    spark: SparkSession, data_dir: str, split: TimeSplit = TimeSplit()
) -> DataFrame:
    """Return an out-of-fold failure probability for every train row, with folds grouped by machine."""
    scored_df = score_held_out(
        deal_folds(_train_vectors(spark, data_dir, split), LABEL), SPARSE_LOGISTIC
    )
    return scored_df.select(*READING_KEY, LABEL, "fold", "probability")


def fit_logistic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = TimeSplit(),
) -> DataFrame:
    """Fit an unregularized logistic model to convergence, save it with the registry schema and return its weights."""
    (train,) = examples_by_label(_train_vectors(spark, data_dir, split), LABEL)
    terms = []
    if train.has_both_classes:
        model = LinearModel.from_fitted(CONVERGED_LOGISTIC.fit(train), version=1)
        registry = Registry(spark, resolve_output_dir(spark, output_dir))
        replace_table(
            model.registry_row(spark, registry.new_run_id()),
            f"{registry.folder}/logistic_model",
        )
        terms = [*zip(FEATURES, model.weights), ("intercept", model.intercept)]
    records = [(term_no, *term) for term_no, term in enumerate(terms)]
    return create_small_dataframe(
        spark, records, "term_no int, term string, weight double"
    )


def train_mlp(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = TimeSplit(),
) -> DataFrame:
    """Train a neural network per component on scaled features, save them as one model and score the test split."""
    matrix_df = materialize(feature_matrix(spark, data_dir, split))
    preprocessing_stages = [
        scaler(feature_moments(_train_split(matrix_df))),
        build_assembler(),
    ]
    store = _model_store(spark, resolve_output_dir(spark, output_dir))
    version = store.save(
        "neural_networks",
        fit_components(_train_split(matrix_df), preprocessing_stages, NEURAL_NETWORK),
    )
    return score_components(
        store.load("neural_networks", version), _test_split(matrix_df)
    )


def train_component_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = TimeSplit(),
) -> DataFrame:
    """Train a classifier per component. Labels end before the failure to avoid inflating early-warning metrics."""
    labels_df = failure_labels_unsampled(spark, data_dir).filter("horizon_complete")
    matrix_df = materialize(
        feature_matrix(spark, data_dir, split)
        .drop(*LABELS)
        .join(labels_df, list(READING_KEY))
    )
    model = fit_components(
        _train_split(matrix_df), [build_assembler()], SPARSE_LOGISTIC
    )
    _model_store(spark, resolve_output_dir(spark, output_dir)).save(
        "component_models", model
    )
    return score_components(model, _test_split(matrix_df))


def model_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a model on the golden set, save and reload it, and return the original and reloaded scores for comparison."""
    golden_df = materialize(golden_examples(read_table(spark, data_dir, "golden_set")))
    (examples,) = examples_by_label(to_vectors(golden_df), LABEL)
    if not examples.has_both_classes:
        null_scores = {
            "probability": "double(NULL)",
            "reloaded_probability": "double(NULL)",
        }
        return project(golden_df, ["example_id", LABEL], null_scores).limit(0)
    fitted_model = PipelineModel([build_assembler(), RIDGE_LOGISTIC.fit(examples)])
    store = _model_store(spark, resolve_output_dir(spark, output_dir))
    reloaded_model = store.load("golden_set", store.save("golden_set", fitted_model))
    scored_df = (
        with_scores(reloaded_model, golden_df)
        .drop("prediction")
        .withColumnRenamed("probability", "reloaded_probability")
    )
    return with_scores(fitted_model, scored_df).select(
        "example_id", LABEL, "probability", "reloaded_probability"
    )


def _model_store(spark: SparkSession, output_dir: str) -> ModelStore:
    return Registry(spark, output_dir).store


def _train_vectors(spark: SparkSession, data_dir: str, split: TimeSplit) -> DataFrame:
    return materialize(to_vectors(_train_split(feature_matrix(spark, data_dir, split))))


def _train_split(matrix_df: DataFrame) -> DataFrame:
    return matrix_df.filter("split = 'train'")


def _test_split(matrix_df: DataFrame) -> DataFrame:
    return matrix_df.filter("split = 'test'")
