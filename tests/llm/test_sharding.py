"""Tests that consistent-hash sharding keeps shard loads bounded and reassigns few keys."""

from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit, pmod, xxhash64

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples
from wearwatch.llm.sharding import HashRing, assign_shards, write_shards


def shard_by_key(spark, n_rows, ring):
    return dict(
        assign_shards(spark.range(n_rows), "id", ring).select("id", "shard").collect()
    )


def test_assigns_each_key_to_first_clockwise_shard_with_capacity(spark):
    ring = HashRing(n_shards=5, virtual_nodes=3)
    points, owners = zip(*ring.nodes())
    sharded = assign_shards(spark.range(1003), "id", ring).withColumn(
        "point", pmod(xxhash64("id"), ring.points)
    )
    arc_rows = [
        (bisect_left(points, row.point) % len(points), row) for row in sharded.collect()
    ]
    expected = Counter()
    remaining_capacity = [201, 201, 201, 200, 200]
    for arc in sorted(arc for arc, _ in arc_rows):
        shard = next(
            owner for owner in owners[arc:] + owners[:arc] if remaining_capacity[owner]
        )
        remaining_capacity[shard] -= 1
        expected[arc, owners[arc], shard] += 1
    assert (
        Counter((arc, row.home_shard, row.shard) for arc, row in arc_rows) == expected
    )
    assert to_sorted_tuples(sharded, "shard", "slot") == [
        (shard, slot) for shard in range(5) for slot in range(200 + (shard < 3))
    ]


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.2), (0.25, 0.14)])
def test_adding_a_shard_or_rows_reassigns_few_keys(spark, slack, most_moved):
    baseline = shard_by_key(spark, 20_000, HashRing(8, slack=slack))
    with_extra_shard = shard_by_key(spark, 20_000, HashRing(9, slack=slack))
    with_extra_rows = shard_by_key(spark, 20_200, HashRing(8, slack=slack))
    assert max(Counter(baseline.values()).values()) <= 2500 * (1 + slack)
    assert (
        sum(with_extra_shard[key] != shard for key, shard in baseline.items())
        < most_moved * 20_000
    )
    assert sum(with_extra_rows[key] != shard for key, shard in baseline.items()) < 200


def test_balances_null_and_duplicate_keys_and_preserves_other_columns(spark):
    texts = [*EDGE_CASE_TEXTS * 4, LONG_TEXT]
    docs = with_conflicting_columns(
        documents(spark, texts, [None if i % 2 else 7 for i in range(len(texts))])
    )
    sharded = assign_shards(docs.withColumn("tags", create_map(lit("a"), lit(1))))
    assert sorted(Counter(to_sorted_tuples(sharded, "shard")).values()) == [7] * 7 + [8]
    assert len(set(to_sorted_tuples(sharded, "shard", "slot"))) == len(texts)
    assert to_sorted_tuples(
        sharded, "doc_id", "text", "arc", "row"
    ) == to_sorted_tuples(docs, "doc_id", "text", "arc", "row")


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    assert sorted(shard_by_key(spark, n_rows, HashRing()).values()) == list(
        range(n_rows)
    )


def test_shards_are_written_in_slot_order_without_python_udfs(spark, tmp_path, capsys):
    sharded = assign_shards(spark.range(100), "id", HashRing(2))
    sharded.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD", "SinglePartition")
    )
    write_shards(sharded, str(tmp_path / "shards"), rows_per_file=20)
    part = spark.read.parquet(str(tmp_path / "shards/shard=1/part=1"))
    assert [row.slot for row in part.collect()] == list(range(20, 40))
