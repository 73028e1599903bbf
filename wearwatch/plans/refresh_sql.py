"""DuckDB SQL equivalents of the jobs in ``refresh``, computed as a full rebuild from the merged inputs."""

from wearwatch.plans.features_sql import TRAINING_TABLE, training_table_sql
from wearwatch.plans.ingest_sql import (
    APPEND_EVENT_FILES,
    UPSERT_MACHINES,
    UPSERT_TELEMETRY,
)
from wearwatch.plans.scoring_sql import fleet_scores_sql

REFRESH_TRAINING_TABLE = training_table_sql(
    UPSERT_TELEMETRY, APPEND_EVENT_FILES, UPSERT_MACHINES
)

SCORE_DELIVERY = f"""
SELECT machine_id, ts, earlier.probability AS old_probability, earlier.prediction AS old_prediction,
    later.probability, later.prediction,
    CASE WHEN earlier.prediction IS NULL THEN 'added' WHEN later.prediction IS NULL THEN 'removed'
        ELSE ['cleared', 'same', 'raised'][later.prediction - earlier.prediction + 2] END AS change
FROM ({fleet_scores_sql(TRAINING_TABLE)}) earlier
FULL JOIN ({fleet_scores_sql(REFRESH_TRAINING_TABLE)}) later USING (machine_id, ts)"""
