"""DuckDB SQL equivalents of the ``training`` jobs that do not fit a classifier."""

from wearwatch.plans.common_sql import format_each
from wearwatch.plans.features_sql import TRAINING_TABLE
from wearwatch.schema import FEATURES, LABELS


def complete_rows_sql(training_sql: str) -> str:
    """Build a query that selects the training rows with no null features."""
    return f"SELECT * FROM ({training_sql}) WHERE {format_each('{0} IS NOT NULL', FEATURES, ' AND ')}"


COMPLETE_ROWS = complete_rows_sql(TRAINING_TABLE)

FEATURE_MATRIX = f"""
SELECT machine_id, ts,
    CASE WHEN ts < TIMESTAMP '2015-10-01' THEN 'train' WHEN ts > TIMESTAMP '2015-10-15' THEN 'test' END AS split,
    {format_each("{0}::DOUBLE AS {0}", FEATURES)}, {", ".join(LABELS)}
FROM ({COMPLETE_ROWS}) WHERE split IS NOT NULL"""

_OVER_TRAIN = "FILTER (split = 'train') OVER ()"
_SCALED = f"({{0}} - avg({{0}}) {_OVER_TRAIN}) / coalesce(nullif(stddev_pop({{0}}) {_OVER_TRAIN}, 0), 1) AS {{0}}"

STANDARD_SCALE = f"""
SELECT machine_id, ts, split, {format_each(_SCALED, FEATURES)} FROM ({FEATURE_MATRIX}) QUALIFY count(*) {_OVER_TRAIN} > 0"""
