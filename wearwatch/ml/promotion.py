"""Decide which runs to promote to model versions based on their logged metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.functions.values import finite
from wearwatch.operators.series import ROW_NO, Layout, Reach, choose_layout, running_max


def best_runs(runs: DataFrame) -> DataFrame:
    """Return each search's candidate count and run with the highest finite AUC; ties go to the earlier candidate.

    The run columns are null if a search has no finite AUC.
    """
    scored = runs.withColumns(
        {name: finite(name) for name in ("auc_weighted", "accuracy")}
    )
    best_run_expr = (
        "min_by(struct(run_id, candidate_no, auc_weighted, accuracy, finished_at), "
        "struct(-auc_weighted, candidate_no, run_id)) FILTER (WHERE auc_weighted IS NOT NULL)"
    )
    searches = summarise(
        scored, ["search_id"], {"n_candidates": "count(*)", "winner": best_run_expr}
    )
    return searches.select("search_id", "n_candidates", "winner.*")


def with_logged_accuracy(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``accuracy`` of each version's run; null if the run is unknown or has no finite accuracy."""
    return versions.join(runs.select("run_id", finite("accuracy")), "run_id", "left")


def evaluate_promotion_gate(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Check whether each search's best run beats the champion, the last version registered before the run finished."""
    challengers = with_expressions(
        best_runs(runs).filter("run_id IS NOT NULL"),
        {"at": "finished_at", "is_version": "false"},
    )
    version_exprs = {
        "at": "created_at",
        "is_version": "true",
        "champion": "struct(created_at, model_version, accuracy)",
    }
    versions = project(with_logged_accuracy(registry, runs), [], version_exprs)
    timeline = challengers.unionByName(versions, allowMissingColumns=True)
    with_champion = _layout(runs, registry).scan(
        timeline, [], ["at", "is_version"], {"champion": running_max("champion")}
    )
    decision_exprs = {
        "champion_version": "champion.model_version",
        "champion_accuracy": "champion.accuracy",
        "decision": (
            "CASE WHEN champion IS NULL OR accuracy > champion.accuracy THEN 'promote' "
            "WHEN accuracy <= champion.accuracy THEN 'keep' ELSE 'error' END"
        ),
    }
    decisions = project(
        with_champion.filter("NOT is_version"),
        ["search_id", "run_id", "accuracy"],
        decision_exprs,
    )
    return with_expressions(
        decisions, {"promoted_run_id": "IF(decision = 'promote', run_id, NULL)"}
    )


def new_versions(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the version, creation time and run id for each pending best run that beats the preceding champion.

    Sequential promotion would register exactly the runs that reach a new best accuracy, so a running maximum is used.
    ``created_at`` is the run's finish time, so the result does not depend on when the job runs.
    """
    champion = (
        with_logged_accuracy(registry, runs)
        .orderBy(desc("created_at"), desc("model_version"))
        .first()
    )
    pending = (
        best_runs(runs)
        .filter("accuracy IS NOT NULL")
        .join(registry, "run_id", "left_anti")
    )
    max_version = 0
    if champion:
        last_created_at, max_version = registry.selectExpr(
            "string(max(created_at))", "max(model_version)"
        ).first()
        is_better = col("accuracy") > lit(champion.accuracy)
        pending = pending.filter(
            f"finished_at > TIMESTAMP_NTZ '{last_created_at}'"
        ).filter(is_better)
    layout = _layout(runs, registry)
    order_by = ["finished_at", "run_id"]
    with_previous_best = layout.scan(
        pending, [], order_by, {"record": running_max("accuracy", Reach.BEFORE)}
    )
    promoted = layout.numbered(
        with_previous_best.filter("record IS NULL OR accuracy > record"), [], order_by
    )
    return project(
        promoted,
        ["run_id"],
        {"model_version": f"{max_version}L + {ROW_NO}", "created_at": "finished_at"},
    )


def _layout(runs: DataFrame, registry: DataFrame) -> Layout:
    return choose_layout(
        runs.sparkSession,
        runs.select("run_id").union(registry.select("run_id")).count(),
    )
