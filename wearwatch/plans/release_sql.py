"""DuckDB SQL equivalents of the jobs in ``release`` that do not train a classifier."""

from wearwatch.plans.common_sql import MODELS, is_full_vector, margin

_RUNS = "SELECT * REPLACE (CASE WHEN isfinite(accuracy) THEN accuracy END AS accuracy) FROM model_runs"

_BEST_RUNS = f"""
SELECT * FROM ({_RUNS}) WHERE isfinite(auc_weighted)
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY auc_weighted DESC, candidate_no, run_id) = 1"""

_VERSIONS = f"SELECT model_version, created_at, run_id, accuracy FROM model_registry LEFT JOIN ({_RUNS}) USING (run_id)"

_SCORED_EXAMPLES = f"""
SELECT model_version, example_id, y_1, {margin("features")} AS margin, (margin > 0) = (y_1 = 1) AS is_right
FROM (SELECT *, unnest((SELECT list(model_version) FROM ({MODELS}))) AS model_version
    FROM golden_set WHERE {is_full_vector("features")} AND y_1 IN (0, 1))
JOIN ({MODELS}) USING (model_version)"""

BEST_MODEL = f"""
SELECT search_id, n_candidates, run_id, candidate_no, auc_weighted, accuracy
FROM (SELECT search_id, count(*) AS n_candidates FROM model_runs GROUP BY search_id)
LEFT JOIN ({_BEST_RUNS}) USING (search_id)"""

PROMOTION_GATE = f"""
SELECT search_id, w.run_id, w.accuracy, model_version AS champion_version, c.accuracy AS champion_accuracy,
    CASE WHEN model_version IS NULL THEN 'promote' WHEN w.accuracy IS NULL OR c.accuracy IS NULL THEN 'error'
        WHEN w.accuracy > c.accuracy THEN 'promote' ELSE 'keep' END AS decision,
    IF(decision = 'promote', w.run_id, NULL) AS promoted_run_id
FROM ({_BEST_RUNS}) w LEFT JOIN ({_VERSIONS}) c ON created_at < finished_at
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY created_at DESC, model_version DESC) = 1"""

REGISTER_MODELS = f"""
WITH champion AS (SELECT * FROM ({_VERSIONS}) ORDER BY created_at DESC, model_version DESC LIMIT 1),
pending AS (
    SELECT * FROM ({_BEST_RUNS}) w ANTI JOIN model_registry USING (run_id)
    WHERE accuracy IS NOT NULL AND NOT EXISTS (FROM champion WHERE w.finished_at <= created_at))
SELECT model_version, run_id, accuracy, false AS is_new FROM ({_VERSIONS})
UNION ALL
SELECT (SELECT coalesce(max(model_version), 0) FROM model_registry) + row_number() OVER (ORDER BY finished_at, run_id),
    run_id, accuracy, true
FROM pending p
WHERE NOT EXISTS (FROM champion c WHERE c.accuracy IS NULL OR c.accuracy >= p.accuracy)
    AND NOT EXISTS (
        FROM pending e WHERE (e.finished_at, e.run_id) < (p.finished_at, p.run_id) AND e.accuracy >= p.accuracy)"""

CLASSIFICATION_METRICS = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version ORDER BY margin)
        + (count(*) OVER (PARTITION BY model_version, margin) - 1) / 2 AS middle_rank
    FROM ({_SCORED_EXAMPLES}))
SELECT model_version, count(y_1) AS n_examples, avg(is_right::INTEGER) AS accuracy,
    (sum(middle_rank * y_1) - sum(y_1) * (sum(y_1) + 1) / 2) / nullif(sum(y_1) * sum(1 - y_1), 0) AS auc
FROM ({MODELS}) LEFT JOIN ranked USING (model_version) GROUP BY model_version"""

CHAMPION_CHALLENGER = f"""
WITH scored AS ({_SCORED_EXAMPLES}),
succession AS (
    SELECT model_version, lag(model_version) OVER (ORDER BY created_at, model_version) AS champion_version
    FROM ({MODELS}))
SELECT s.model_version, champion_version, avg(new.is_right::INTEGER) AS accuracy,
    avg(old.is_right::INTEGER) AS champion_accuracy,
    IF(champion_version IS NULL, NULL, count(*) FILTER (new.is_right AND NOT old.is_right)) AS n_gained,
    IF(champion_version IS NULL, NULL, count(*) FILTER (old.is_right AND NOT new.is_right)) AS n_lost,
    champion_version IS NULL OR n_gained > n_lost AS promote
FROM succession s LEFT JOIN scored new ON new.model_version = s.model_version
    LEFT JOIN scored old ON old.model_version = champion_version AND old.example_id = new.example_id
GROUP BY s.model_version, champion_version"""
