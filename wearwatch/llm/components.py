"""Compute connected components by contracting the graph until it is a forest."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from wearwatch.operators.joins import attach
from wearwatch.sources.scratch import materialize

MAX_EDGES_CONFIG_KEY = "spark.wearwatch.maxLinksPerTask"
_MAX_EDGES_PER_TASK = 500_000


class DisjointSets:
    """Union-find over integers, with the smallest member of each set as its root."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root (smallest member) of the node's set."""
        root = node
        while root in self._parents:
            root = self._parents[root]
        while node != root:
            self._parents[node], node = root, self._parents[node]
        return root

    def unite(self, node_a: int, node_b: int) -> None:
        """Merge the sets containing the two nodes."""
        low, high = sorted((self.find(node_a), self.find(node_b)))
        if low != high:
            self._parents[high] = low

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node ``a`` to its root ``b``."""
        nodes = list(self._parents)
        return pa.record_batch(
            {
                "a": pa.array(nodes, pa.int64()),
                "b": pa.array(map(self.find, nodes), pa.int64()),
            }
        )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root node ``a`` to its root ``b``, the smallest node in its connected component.

    The input holds edges between integer nodes ``a`` and ``b``. Each task first reduces its edges with union-find,
    ``spark.wearwatch.maxLinksPerTask`` edges at a time. Every node then takes its smallest neighbour as its parent, and
    each resulting tree is contracted to one node of the next graph. Two iterations at least halve the node count. They
    use only aggregations and salted joins, so nodes may have any degree.
    """
    reducer = partial(
        _reduce_edges,
        at_once=int(
            edges_df.sparkSession.conf.get(
                MAX_EDGES_CONFIG_KEY, str(_MAX_EDGES_PER_TASK)
            )
        ),
    )
    # Edges often come from a Python UDF. Materializing them first avoids a second Python worker per task.
    edges_df = materialize(
        materialize(edges_df.filter("a != b").select("a", "b")).mapInArrow(
            reducer, "a bigint, b bigint"
        )
    )
    parents_df = materialize(
        edges_df.groupBy("a").agg(F.min("b").alias("b"), F.max("b").alias("largest"))
    )
    roots_df = _compress_paths(parents_df.drop("largest"))
    if parents_df.filter("b != largest").isEmpty():
        return roots_df
    return add_edges(
        roots_df, relabel(materialize(relabel(edges_df, "a", roots_df)), "b", roots_df)
    )


def add_edges(components_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the components after adding edges, which must connect the roots of the existing components."""
    merged_df = connected_components(edges_df)
    return materialize(relabel(components_df, "b", merged_df).unionByName(merged_df))


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the root (smallest node) of its component."""
    joined_df = attach(
        df,
        components_df.select(col("a").alias(column), col("b").alias("_root")),
        [column],
        "left",
    )
    return joined_df.withColumn(column, coalesce("_root", column)).select(*df.columns)


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    """Point every node of a forest at its root using pointer jumping, which doubles the span on each iteration."""
    while (
        not parents_df.select("b")
        .distinct()
        .join(parents_df.selectExpr("a AS b"), "b", "left_semi")
        .isEmpty()
    ):
        parents_df = materialize(relabel(parents_df, "b", parents_df))
    return parents_df


def _reduce_edges(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Yield a reduced set of edges with the same connectivity, each directed from a larger node to a smaller one."""
    union_find, edge_count = DisjointSets(), 0
    for batch in batches:
        for node_a, node_b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            union_find.unite(node_a, node_b)
            if (edge_count := edge_count + 1) >= at_once:
                yield union_find.links()
                union_find, edge_count = DisjointSets(), 0
    yield union_find.links()
