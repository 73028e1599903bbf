"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), without UDFs.

Each shard has many virtual nodes on a hash ring. A key is assigned to the first node clockwise from its hash whose
shard has spare capacity. All keys in an arc (the hash range ending at a node) share the same probe sequence, so
assignments are computed from per-arc row counts and each row only needs its position within its arc.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wearwatch.llm.literals import literal_table
from wearwatch.llm.numbering import number_rows_by_group


@dataclass(frozen=True)
class HashRing:
    """A ring of ``points`` hash values with ``virtual_nodes`` per shard.

    ``slack`` is the fraction by which a shard may exceed the average load. With zero slack, shard sizes differ by at
    most one row. With positive slack, fewer keys overflow, so fewer are reassigned when rows or shards are added.
    """

    n_shards: int = 8
    virtual_nodes: int = 256
    slack: float = 0.0
    points: int = 2**17

    def __post_init__(self) -> None:
        if self.n_shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and no negative slack"
            )
        if not 2 * self.n_shards * self.virtual_nodes <= self.points <= 2**22:
            raise ValueError(
                "a ring needs at least two points per virtual node, and has at most 2**22"
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return each virtual node's ``(point, shard)`` in ring order. Adding a shard does not move existing nodes."""
        shard_by_point: dict[int, int] = {}
        for shard in range(self.n_shards):
            for node in range(self.virtual_nodes):
                point = xxh64_intdigest(f"{shard}/{node}".encode()) % self.points
                while point in shard_by_point:
                    point = (point + 1) % self.points
                shard_by_point[point] = shard
        return sorted(shard_by_point.items())

    def capacities(self, n_rows: int) -> list[int]:
        """Return the maximum row count for each shard."""
        if self.slack:
            return [ceil((1 + self.slack) * n_rows / self.n_shards)] * self.n_shards
        rows_per_shard, remainder = divmod(n_rows, self.n_shards)
        return [rows_per_shard + (shard < remainder) for shard in range(self.n_shards)]


def assign_shards(
    df: DataFrame, key: str = "doc_id", ring: HashRing = HashRing()
) -> DataFrame:
    """Add ``shard``, ``slot`` (consecutive from 0 within each shard) and ``home_shard`` (the shard before overflow).

    The load bound holds for any input. Null keys are treated like any other key. Rows that share a key, including
    duplicates, each get their own slot and may overflow to other shards. Empty input returns no rows. Existing columns
    are preserved unless an added column has the same name. Only one count per virtual node is collected to the driver.
    Rows are assigned by key only, so identical texts with different keys are not necessarily co-located.
    """
    spark = df.sparkSession
    points, node_shards = zip(*ring.nodes())
    arc_ranges = [
        (arc, points[arc - 1] + 1 - (arc == 0) * ring.points, last)
        for arc, last in enumerate(points)
    ]
    arc_ranges_df = literal_table(
        spark, arc_ranges, "arc int, first bigint, last bigint"
    )
    arc_lookup = arc_ranges_df.select(
        "arc", explode(sequence("first", "last")).alias("point")
    )
    hashed = df.select(
        struct("*").alias("row"), pmod(xxhash64(key), ring.points).alias("point")
    )
    with_arcs = hashed.join(
        broadcast(arc_lookup.withColumn("point", pmod("point", ring.points))), "point"
    )
    arc_sizes = dict(with_arcs.groupBy("arc").count().collect())
    assignments = _assign_arcs_to_shards(
        node_shards, arc_sizes, ring.capacities(sum(arc_sizes.values()))
    )
    assignments_df = literal_table(
        spark,
        assignments,
        "arc int, home_shard int, shard int, first long, size long, first_slot long",
    )
    offset = col("place") - col("first")
    joined = number_rows_by_group(with_arcs, "arc", "place").join(
        broadcast(assignments_df), "arc"
    )
    new_columns = {
        "shard": col("shard"),
        "slot": col("first_slot") + offset,
        "home_shard": col("home_shard"),
    }
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return (
        joined.filter((offset >= 0) & (offset < col("size")))
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write Parquet to a new directory partitioned as ``shard=<n>/part=<m>``, with a sorted slot range in each part."""
    with_parts = sharded.withColumn("part", expr(f"slot DIV {rows_per_file}"))
    ordered = with_parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def _assign_arcs_to_shards(
    node_shards: Sequence[int], arc_sizes: Mapping[int, int], capacities: Sequence[int]
) -> Iterator[tuple]:
    """Yield each arc's row ranges with their assigned shards: at most one range per arc plus one per shard."""
    loads = [0] * len(capacities)
    node = 0
    for arc, size in sorted(arc_sizes.items()):
        # Shards that were full for the previous arc are still full, so probing never needs to backtrack.
        node, start = max(node, arc), 0
        while start < size:
            shard = node_shards[node % len(node_shards)]
            if n_assigned := min(size - start, capacities[shard] - loads[shard]):
                yield arc, node_shards[arc], shard, start, n_assigned, loads[shard]
                start += n_assigned
                loads[shard] += n_assigned
            else:
                node += 1
