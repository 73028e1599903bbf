"""Tests that splitting a series into blocks preserves results and distributes rows evenly."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import assert_same_rows, to_sorted_tuples, session_with_limit
from wearwatch.operators.series import (
    BLOCK,
    Reach,
    SplitSeries,
    WholeSeries,
    apply_by_series,
    backward_fill,
    running_max,
    running_min,
    running_sum,
)
from wearwatch.sources.tables import create_small_dataframe

# Use blocks of about four rows so that lookbacks and lookaheads cross several block boundaries.
TINY_BLOCKS = SplitSeries(total_rows=90, block_rows=4)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    values = [
        None if rng.random() < 0.7 else float(rng.integers(-9, 9)) for _ in range(90)
    ]
    keys = [1] * 70 + [2] * 19 + [3]
    data = zip(keys, rng.permutation(90).tolist(), values)
    return create_small_dataframe(
        session_with_limit(spark, 5), data, "key int, at int, value double"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_blocks(rows, keys):
    columns = {
        f"{agg_func.__name__}_{frame.name}": agg_func("value", frame)
        for agg_func in (running_sum, running_min, running_max)
        for frame in Reach
    }
    columns["value"] = backward_fill("value")
    expected_df = WholeSeries().scan(rows, keys, ["at"], columns)
    assert_same_rows(
        TINY_BLOCKS.scan(rows, keys, ["at"], columns).select(*expected_df.columns),
        expected_df,
    )


def test_row_numbers_and_lags_carry_across_blocks(rows):
    args = (rows, ["key"], ["at"], {"at": 11, "value": 2})
    assert_same_rows(TINY_BLOCKS.numbered(*args), WholeSeries().numbered(*args))


@pytest.mark.parametrize("layout", [WholeSeries(), TINY_BLOCKS])
def test_latest_keeps_entire_latest_row_and_left_joins_extra_columns(spark, layout):
    versions = [
        (1, 1, 5, 1.0),
        (1, 1, 7, None),
        (1, 1, 7, None),
        (1, 2, 3, 2.0),
        (1, 4, 1, 3.0),
    ]
    versions_df = create_small_dataframe(
        spark, versions, "key int, at int, version int, value double"
    )
    notes_df = create_small_dataframe(
        spark,
        [(1, 1, "a"), (1, 3, "no partner"), (2, 1, "no series")],
        "key int, at int, note string",
    )
    latest_df = layout.latest(versions_df, ["key"], "at", "version", notes_df)
    assert to_sorted_tuples(latest_df, "at", "value", "note") == [
        (1, None, "a"),
        (2, 2.0, None),
        (4, 3.0, None),
    ]


def test_only_series_over_the_limit_are_split(rows):
    def tag_with_layout(layout, df):
        return (
            df.select("key", lit(type(layout).__name__))
            .distinct()
            .toDF("key", "layout")
        )

    assert to_sorted_tuples(apply_by_series(tag_with_layout, rows, keys=["key"])) == [
        (1, "SplitSeries"),
        (2, "SplitSeries"),
        (3, "WholeSeries"),
    ]


def test_skewed_series_is_partitioned_evenly(spark):
    skewed_df = spark.range(40_000).selectExpr(
        "1 AS key", "IF(id < 39000, id, id * 1000000) AS at"
    )
    layout = SplitSeries(total_rows=40_000, block_rows=2_000)
    block_counts_df = (
        layout.by_block(layout.blocks(skewed_df, ["key"], ["at"]))
        .groupBy(spark_partition_id(), BLOCK)
        .count()
    )
    sizes = [size for size, in to_sorted_tuples(block_counts_df, "count")]
    assert len(sizes) == 20 and max(sizes) < 3_000
