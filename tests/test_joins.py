"""Test that joins distribute a hot key across tasks, even with adaptive execution and broadcast joins disabled."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import make_dataframe, hour, to_sorted_tuples
from wearwatch.operators.joins import KeySet, attach
from wearwatch.operators.readings import sample_by_global_stride
from wearwatch.operators.series import MAX_SERIES_ROWS
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.scratch import BROADCAST_SETTING
from wearwatch.streaming.admission import Batch

SCHEMA = "machine_id bigint, reading_no bigint"


@pytest.fixture(scope="module")
def session(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.enabled", False)
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    new_session.conf.set("spark.sql.shuffle.partitions", 8)
    new_session.conf.set(BROADCAST_SETTING, 0)
    new_session.conf.set(MAX_SERIES_ROWS, 500)
    return new_session


@pytest.fixture(scope="module")
def rows(session):
    """Return a skewed DataFrame where machine 1 has two thirds of the rows and some keys are null."""
    return session.range(3000).selectExpr(
        "IF(id < 2000, 1, nullif(id % 50, 1)) AS machine_id", "id AS reading_no"
    )


def assert_hot_key_distributed(df, partition_col=None):
    """Assert that each partition (or `partition_col` value, such as a file) has under half of machine 1's rows."""
    assignments = df.select(
        "machine_id", spark_partition_id() if partition_col is None else partition_col
    ).collect()
    rows_per_partition = Counter(
        partition for machine_id, partition in assignments if machine_id == 1
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(session, rows, how):
    lookup_df = session.range(40).selectExpr(
        "int(nullif(id div 2, 5)) AS machine_id", "id AS value"
    )
    assert to_sorted_tuples(
        attach(rows, lookup_df, ["machine_id"], how)
    ) == to_sorted_tuples(rows.join(lookup_df, "machine_id", how))


def test_key_set_selects_matching_rows_without_skew(rows):
    filtered_df = KeySet(rows.filter("machine_id IN (1, 7)"), "machine_id").select_from(
        rows
    )
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        rows.filter("machine_id IN (1, 7)")
    )
    assert_hot_key_distributed(filtered_df)
    assert KeySet(rows.limit(0), "machine_id").select_from(rows).count() == 0


def test_global_stride_sampling_avoids_skew(session):
    telemetry = [
        (step, hour(step), 1 if step < 2000 else step % 9, 1.0, 2.0, 3.0, 4.0)
        for step in range(2400)
    ]
    assert_hot_key_distributed(
        sample_by_global_stride(make_dataframe(session, "telemetry", telemetry), 3)
    )


def test_keyed_table_read_avoids_skew(session, rows, tmp_path):
    table = KeyedTable(session, str(tmp_path), SCHEMA, ["machine_id"])
    for predicate in ("machine_id >= 0", "machine_id = 7", "machine_id = 1"):
        table.upsert(rows.filter(predicate).repartition(8))
        assert_hot_key_distributed(table.read())


def test_selecting_latest_batch_rows_avoids_skew(rows, tmp_path):
    assert_hot_key_distributed(Batch(rows, str(tmp_path), 0).latest(rows, 1500))


def test_single_machine_batch_loads_state_with_pushdown_and_no_shuffle(
    spark, tmp_path, capsys
):
    fleet_df = spark.range(300).selectExpr("id % 100 AS machine_id", "id AS reading_no")
    for batch_id in range(2):
        Batch(fleet_df, str(tmp_path), batch_id).save_state("recent", SCHEMA, fleet_df)
    state_df = Batch(fleet_df.filter("machine_id = 7"), str(tmp_path), 2).load_state(
        "recent", SCHEMA
    )
    state_df.explain("formatted")
    plan = capsys.readouterr().out
    assert to_sorted_tuples(state_df) == [(7, 7), (7, 107), (7, 207)]
    assert (
        "hashpartitioning" not in plan
        and plan.count("LessThanOrEqual(machine_id,7)") >= 2
    )
