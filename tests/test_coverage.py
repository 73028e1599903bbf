"""Tests for approximate distinct key counts per day."""

from datetime import date

import pytest

from tests.support import to_sorted_tuples
from wearwatch.operators.coverage import estimate_daily_keys


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_null_keys(
    spark,
):
    ts_expr = "TIMESTAMP_NTZ '2015-10-04' + id * INTERVAL 0.7 SECONDS AS ts"
    telemetry_df = spark.range(120_001).selectExpr(
        "IF(id = 0, NULL, id % 40000) AS machine_id", ts_expr
    )
    (counts,) = to_sorted_tuples(estimate_daily_keys(telemetry_df))
    (counts_with_duplicates,) = to_sorted_tuples(
        estimate_daily_keys(telemetry_df.union(telemetry_df.repartition(3)))
    )
    assert counts == (
        date(2015, 10, 4),
        120_000,
        pytest.approx(40_000, rel=0.03),
        pytest.approx(120_000, rel=0.03),
    )
    assert counts_with_duplicates == (counts[0], 240_000, *counts[2:])
