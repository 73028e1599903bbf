"""Tests that splitting a skewed machine's series keeps its tasks no larger than those of other machines."""

from unittest.mock import patch

from pyspark.sql.functions import spark_partition_id

from tests.support import to_sorted_tuples, session_with_limit
from wearwatch.operators.series import BLOCK, TASK_ROWS, SplitSeries
from wearwatch.plans import features


def assert_block_sizes_bounded(job, spark, fleet_dir):
    """Assert that every block of the test rig's series has fewer than 150 rows, given a target of 100 per task."""
    session = session_with_limit(spark, 1200)
    session.conf.set(TASK_ROWS, 100)
    with patch.object(
        SplitSeries, "by_block", autospec=True, side_effect=SplitSeries.by_block
    ) as by_block_spy:
        job(session, fleet_dir)
    sizes = [
        size
        for size, in to_sorted_tuples(
            by_block_spy.call_args.args[1].groupBy(BLOCK).count(), "count"
        )
    ]
    assert sum(sizes) > 1000 and max(sizes) < 150


def assert_dedup_task_sizes_bounded(job, spark, fleet_dir):
    """Assert that every hash partition of the test rig's series has fewer than 150 rows before the block split."""
    session = session_with_limit(spark, 1200)
    session.conf.set(TASK_ROWS, 100)
    with patch.object(
        SplitSeries, "spread", autospec=True, side_effect=SplitSeries.spread
    ) as spread_spy:
        job(session, fleet_dir)
    sizes = [
        size
        for size, in to_sorted_tuples(
            spread_spy.call_args.args[1].groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(sizes) > 1000 and max(sizes) < 150


def test_warning_intervals_block_sizes_are_bounded(spark, fleet_dir):
    assert_block_sizes_bounded(features.warning_intervals, spark, fleet_dir)


def test_hours_since_event_block_sizes_are_bounded(spark, fleet_dir):
    assert_block_sizes_bounded(features.hours_since_event, spark, fleet_dir)


def test_failure_labels_block_sizes_are_bounded(spark, fleet_dir):
    assert_block_sizes_bounded(features.failure_labels_unsampled, spark, fleet_dir)


def test_hours_since_event_dedup_task_sizes_are_bounded(spark, fleet_dir):
    assert_dedup_task_sizes_bounded(features.hours_since_event, spark, fleet_dir)


def test_failure_labels_dedup_task_sizes_are_bounded(spark, fleet_dir):
    assert_dedup_task_sizes_bounded(features.failure_labels_unsampled, spark, fleet_dir)
