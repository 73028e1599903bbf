"""Model selection for candidate classifiers, using cross-validation grouped by machine."""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wearwatch.functions.columns import project
from wearwatch.ml.candidates import Candidate
from wearwatch.ml.matrix import Examples, union_examples
from wearwatch.ml.metrics import binary_metrics
from wearwatch.session import run_in_parallel

SEARCH_SECONDS = 1200


@dataclass(frozen=True)
class Trial:
    """A candidate's mean metrics across the validation folds. Metrics are None if it could not be evaluated."""

    candidate_no: int
    learner: str
    auc: float | None = None
    accuracy: float | None = None


def score_held_out(folds: Sequence[Examples], candidate: Candidate) -> DataFrame:
    """Return out-of-fold predictions. A fold gets null scores if its training set is missing a class."""

    def score_fold(fold: Examples) -> DataFrame:
        train = union_examples([other for other in folds if other is not fold])
        return (
            with_scores(candidate.fit(train), fold.rows)
            if train.has_both_classes
            else with_null_scores(fold.rows)
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(
            folds[0].table.sparkSession, (partial(score_fold, fold) for fold in folds)
        ),
    )


def cross_validate(
    folds: Sequence[Examples],
    candidates: Sequence[Candidate],
    timeout_seconds: float = SEARCH_SECONDS,
) -> list[Trial]:
    """Evaluate the candidates on the same folds, in parallel if memory allows.

    No new trial starts after ``timeout_seconds``.
    """
    spark = folds[0].table.sparkSession
    label_col = folds[0].label
    deadline = time.monotonic() + timeout_seconds
    can_evaluate = all(fold.has_both_classes for fold in folds)

    def run_trial(candidate_no: int, candidate: Candidate) -> DataFrame | None:
        if not can_evaluate or time.monotonic() >= deadline:
            return None
        columns = ["fold", label_col, "probability", "prediction"]
        return project(
            score_held_out(folds, candidate),
            columns,
            {"candidate_no": str(candidate_no)},
        )

    numbered_candidates = list(enumerate(candidates, start=1))
    parallelism = min(union_examples(folds).fits_at_once, 4)
    results = run_in_parallel(
        spark, (partial(run_trial, *args) for args in numbered_candidates), parallelism
    )
    mean_metrics = {}
    if scored_dfs := [scored_df for scored_df in results if scored_df is not None]:
        metrics_df = binary_metrics(
            reduce(DataFrame.union, scored_dfs),
            ["candidate_no", "fold"],
            label_col,
            "probability",
        )
        mean_rows = (
            metrics_df.groupBy("candidate_no")
            .avg("auc", "accuracy")
            .take(len(candidates))
        )
        mean_metrics = {candidate_no: scores for candidate_no, *scores in mean_rows}
    return [
        Trial(number, candidate.learner, *mean_metrics.get(number, ()))
        for number, candidate in numbered_candidates
    ]


def best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the trial with the highest AUC (the first on ties), or None if no trial has an AUC."""
    return max(
        (trial for trial in trials if trial.auc is not None),
        key=lambda trial: trial.auc,
        default=None,
    )


def with_scores(model: Model, df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` and a ``prediction`` that is 1 where it exceeds 0.5."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    scored_df = model.transform(df).select(*df.columns, probability)
    return project(scored_df, ["*"], {"prediction": "int(probability > 0.5)"})


def with_null_scores(df: DataFrame) -> DataFrame:
    """Add the ``with_scores`` columns as nulls, for use when no model is available."""
    return project(
        df, df.columns, {"probability": "double(NULL)", "prediction": "int(NULL)"}
    )
