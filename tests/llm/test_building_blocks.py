"""Tests for connected components, tiling, row numbering, sampling and the word cache."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from tests.llm.corpus import brute_force_components, strained
from tests.support import to_sorted_tuples
from wearwatch.llm.components import connected_components
from wearwatch.llm.numbering import number_rows_by_group
from wearwatch.llm.sampling import sample_per_class
from wearwatch.llm.tiles import into_tiles
from wearwatch.llm.word_cache import WordCache
from wearwatch.sources.tables import create_small_dataframe


@pytest.mark.parametrize("session", [lambda spark: spark, strained])
def test_connected_components_of_shuffled_chain_and_star_graphs(spark, session):
    chain = random.Random(1).sample(range(-20, 20), 40)
    stars = [(200, leaf) for leaf in range(150, 200)] + [
        (300, leaf) for leaf in range(301, 330)
    ]
    edges = [*pairwise(chain), *stars, (400, 400), (301, 300)]
    nodes = {node: node for edge in edges for node in edge}
    edge_set = set(map(frozenset, edges))
    _, component_ids = brute_force_components(
        nodes, lambda *pair: frozenset(pair) in edge_set
    )
    result_df = connected_components(
        create_small_dataframe(session(spark), edges, "a bigint, b bigint")
    )
    assert to_sorted_tuples(result_df) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_no_partition_holds_the_entire_graph(spark, monkeypatch):
    edges = spark.range(0, 4000, numPartitions=4).selectExpr("id AS a", "id + 1 AS b")
    partition_sizes = []
    map_in_arrow = type(edges).mapInArrow

    def spy_map_in_arrow(df, *args):
        partition_sizes.extend(
            Counter(to_sorted_tuples(df.select(spark_partition_id()))).values()
        )
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(edges), "mapInArrow", spy_map_in_arrow)
    assert to_sorted_tuples(connected_components(edges)) == [
        (node, 0) for node in range(1, 4001)
    ]
    assert max(partition_sizes) <= 2000


def test_tiles_are_bounded_and_cover_each_pair_with_an_active_member_once(spark):
    members = spark.range(150).selectExpr(
        "IF(id < 120, 0, id) AS bucket", "id AS node", "id % 4 = 0 AS active"
    )
    sides = defaultdict(lambda: ([], []))
    for row in into_tiles(members, ["bucket"], lit(1 / 10)).collect():
        sides[row.tile][not row.on_left].append(row.node)
    pair_counts = Counter(
        frozenset(pair)
        for tile, (left, right) in sides.items()
        for pair in (
            combinations(left, 2) if tile.left == tile.right else product(left, right)
        )
    )
    assert pair_counts == {
        frozenset(pair): 1
        for pair in combinations(range(120), 2)
        if 0 in (pair[0] % 4, pair[1] % 4)
    }
    assert max(len(left) + len(right) for left, right in sides.values()) < 40


def test_skewed_group_numbering_is_distributed_and_independent_of_partitioning(spark):
    session = strained(spark)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(3000).selectExpr("id", "IF(id < 2900, 0, id % 3 + 1) AS kind")
    numbered_df = number_rows_by_group(df, "kind", "number")
    assert to_sorted_tuples(numbered_df.filter("kind = 0"), "number") == [
        (number,) for number in range(2900)
    ]
    assert to_sorted_tuples(numbered_df) == to_sorted_tuples(
        number_rows_by_group(df.repartition(7), "kind", "number")
    )
    assert (
        max(
            Counter(to_sorted_tuples(numbered_df.select(spark_partition_id()))).values()
        )
        < 1500
    )


def test_sample_is_bounded_deduplicated_and_order_independent(spark):
    df = spark.range(9000).selectExpr(
        "IF(id < 5000, id, 0) AS value", "CASE WHEN id > 2 THEN id > 9 END AS kind"
    )
    sample = to_sorted_tuples(sample_per_class(df, "kind", 50))
    assert (
        Counter(kind for _, kind in set(sample)) == {True: 50, False: 7}
        and len(sample) == 57
    )
    assert sample == to_sorted_tuples(
        sample_per_class(df.orderBy(desc("value")), "kind", 50)
    )


def test_word_cache_reuses_results_and_recomputes_after_eviction():
    computed = []
    cache = WordCache(
        lambda words: computed.extend(words) or list(map(len, words)),
        pa.int32(),
        max_bytes=40,
    )
    for batch in range(30):
        words = ["the", "x" * batch, "the", f"rare{batch}"]
        assert cache.lookup(pa.array(words)).to_pylist() == list(map(len, words))
    cache.lookup(pa.array(["rare20"]))
    assert (computed.count("the"), computed.count("rare20")) == (1, 2)
