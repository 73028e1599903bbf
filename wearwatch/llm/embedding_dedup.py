"""Near-duplicate embedding detection using spherical k-means cells and blockwise cosine similarity within each cell.

Assigning each vector to a single cell misses pairs that straddle a cell boundary. In any such pair, one vector is
within half the pair's distance of the boundary. Each vector is therefore also replicated to every cell whose boundary
with its home cell is within that margin, so no edge is missed regardless of clustering quality. If one sample is too
small to fit enough centroids, each cell is split recursively, keeping cell size stable as the dataset grows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    lit,
    size,
    when,
    xxhash64,
)

from wearwatch.functions.columns import summarise, with_expressions
from wearwatch.llm.batches import sizes_to_offsets
from wearwatch.llm.components import connected_components, relabel
from wearwatch.llm.sampling import sample_per_class
from wearwatch.llm.tiles import into_tiles
from wearwatch.operators.joins import attach
from wearwatch.sources.scratch import materialize

_MAX_PRODUCTS_PER_BATCH = 2**21
_ROUNDING_TOLERANCE = 1e-7
_MIN_PER_CENTRE, _MAX_PER_CENTRE = 8, 64
_ASSIGNMENT_ARROW_TYPE = pa.struct({"home": pa.int64(), "cells": pa.list_(pa.int64())})
_ASSIGNMENT_TYPE = "struct<home: bigint, cells: array<bigint>>"


@dataclass(frozen=True)
class CellIndex:
    """Settings for partitioning vectors into cells of about ``cell_rows``, compared in blocks of about ``block_rows``.

    Each set of centroids is fitted for ``iterations`` steps on a sample of up to about ``sample_values`` scalars, with
    8 to 64 vectors per centroid. ``reach`` scales the boundary margin: 1 finds every edge and 0 disables the margin.

    In hundreds of dimensions nearly every boundary is within the margin, although near-duplicates almost always lie in
    the nearest cells. ``max_visits`` caps the number of extra cells a vector is replicated to at each level, regardless
    of the cell count. This may reduce recall, which ``edge_recall`` measures.
    """

    cell_rows: int = 2048
    block_rows: int = 1024
    sample_values: int = 2**23
    iterations: int = 10
    reach: float = 1.0
    max_visits: int | None = None

    def sample_rows(self, dim: int) -> int:
        """Return the maximum sample size for vectors of dimension ``dim``."""
        return max(self.sample_values // dim, 2 * _MIN_PER_CENTRE)

    def n_centres(self, dim: int, n_vectors: float) -> int:
        """Return the number of centroids to fit for one split of ``n_vectors`` vectors."""
        return min(
            math.ceil(n_vectors / self.cell_rows),
            self.sample_rows(dim) // _MIN_PER_CENTRE,
        )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    index: CellIndex = CellIndex(),
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Group near-duplicates and return each vector's integer key, ``n_links``, ``component_id`` and ``kept``.

    Two vectors share an edge if they have the same dimension, match on the ``within`` column (if given), and their
    double-precision cosine similarity is at least ``threshold``. The smallest key in each connected component is its
    ID, and the vector with that key is kept.

    Null, empty and zero vectors have no edges, nor do vectors with null or non-finite elements. The same applies to
    rows with a null ``within`` value or key; rows with a null key are kept with a null component ID. Repeated rows
    count as duplicates of each other, and different vectors with the same key are treated as one node when computing
    components. Empty input returns no rows, and extra columns are ignored.
    """
    rows = _assign_nodes(vectors, key_col, vector_col, within)
    nodes = materialize(_distinct_vectors(rows))
    edges = _count_edges(
        assign_cells(nodes, threshold, index),
        ["group", "size", "cell"],
        threshold,
        index.block_rows,
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("others"))
    duplicate_nodes = (
        nodes.select("node", "n", "id")
        .join(degrees, "node", "left")
        .filter("n > 1 OR others > 0")
    )
    edge_counts = materialize(
        duplicate_nodes.selectExpr(
            "node", "id AS component", "n - 1 + coalesce(others, 0) AS n_links"
        )
    )
    labelled = relabel(edge_counts, "component", connected_components(edges))
    component_id = coalesce("component", "id")
    return attach(rows.select("id", "node"), labelled, ["node"], "left").select(
        col("id").alias(key_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def edge_recall(
    vectors: DataFrame,
    dedup_results: DataFrame,
    is_probe: Column,
    threshold: float = 0.98,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
) -> float:
    """Return the fraction of the probe rows' true edges that ``near_duplicate_vectors`` found in ``dedup_results``.

    Probes are compared with all vectors by blockwise brute force, so keep the probe set small. Recall is 1 if there
    are no true edges.
    """
    rows = _assign_nodes(
        vectors, key_col, vector_col, within, is_probe.alias("is_probe")
    )
    nodes = materialize(_distinct_vectors(rows, count_if("is_probe").alias("n_probes")))
    # Probes have home cell 0. All other vectors have home cell 1 and are replicated to cell 0.
    cell_exprs = {
        "size": "size(vector)",
        "active": "n_probes > 0",
        "home": "int(n_probes = 0)",
        "cells": "array(0, 1)",
    }
    edges = _count_edges(
        with_expressions(nodes, cell_exprs),
        ["group", "size"],
        threshold,
        CellIndex().block_rows,
    )
    ground_truth = nodes.filter("n_probes > 0").join(
        summarise(edges, ["node"], {"others": "sum(n_links)"}), "node", "left"
    )
    comparison = ground_truth.join(
        dedup_results.groupBy(col(key_col).alias("id")).agg(
            F.max("n_links").alias("n_links")
        ),
        "id",
    )
    recall_expr = "try_divide(sum(n_probes * n_links), sum(n_probes * (n - 1 + coalesce(others, 0))))"
    return comparison.selectExpr(f"coalesce({recall_expr}, 1)").first()[0]


def spherical_kmeans(
    unit_vectors: np.ndarray, n_cells: int, iterations: int
) -> np.ndarray:
    """Fit unit-norm centroids, seeded from the first vectors. A centroid is not updated if its vectors sum to zero."""
    centroids = unit_vectors[:n_cells].copy()
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        for batch in _iter_vector_batches(unit_vectors, n_cells):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def assign_cells(nodes: DataFrame, threshold: float, index: CellIndex) -> DataFrame:
    """Return one row per node for each of its assigned ``cells``, with ``active`` true in its ``home`` cell.

    Centroids use the most common vector dimension. Other vectors are truncated or padded for cell assignment only.
    """
    sized_nodes = nodes.withColumn("size", size("vector"))
    dim, n_vectors = sized_nodes.groupBy("size").count().orderBy(
        desc("count"), "size"
    ).first() or (1, 0)
    centroids = (
        _fit_initial_centroids(sized_nodes, dim, n_vectors, index)
        if n_vectors
        else np.zeros((1, dim))
    )
    broadcast_centroids = nodes.sparkSession.sparkContext.broadcast(centroids)
    max_distance = index.reach * math.sqrt(max(2 - 2 * threshold, 0))

    def assign_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _places(
                batch,
                broadcast_centroids.value,
                np.full(len(batch), max_distance / 2),
                index.max_visits,
            )

    assignment = arrow_udf(assign_batches, _ASSIGNMENT_TYPE)("vector").alias("place")
    assigned_nodes = materialize(
        sized_nodes.select("*", assignment).select(*sized_nodes.columns, "place.*")
    )
    rows_per_cell = n_vectors / len(centroids)
    while rows_per_cell > index.cell_rows:
        subcell_assignments = _split_cells(
            _explode_cells(assigned_nodes), dim, max_distance, index
        )
        assigned_nodes = materialize(sized_nodes.join(subcell_assignments, "node"))
        rows_per_cell /= index.n_centres(dim, rows_per_cell)
    return _explode_cells(assigned_nodes)


def _assign_nodes(
    vectors: DataFrame,
    key_col: str,
    vector_col: str,
    within: str | None,
    *extra_cols: Column,
) -> DataFrame:
    """Add a ``node`` hash shared by exact duplicates. It is null for rows that cannot have edges."""
    group = col(within) if within else lit(0)
    base_cols = (
        col(key_col).cast("bigint").alias("id"),
        group.alias("group"),
        col(vector_col).alias("vector"),
    )
    is_valid = expr(
        "id IS NOT NULL AND group IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    )
    digest = concat_ws(
        "-", *(F.hex(xxhash64(lit(seed), "group", "vector")) for seed in (1, 2))
    )
    return vectors.select(*base_cols, *extra_cols).withColumn(
        "node", when(is_valid, digest)
    )


def _distinct_vectors(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    grouped = rows.filter("node IS NOT NULL").groupBy("node", "group")
    return grouped.agg(
        F.min("id").alias("id"),
        first("vector").alias("vector"),
        count("*").alias("n"),
        *extra_aggs,
    )


def _count_edges(
    members: DataFrame, bucket_cols: list[str], threshold: float, block_rows: int
) -> DataFrame:
    tiles = into_tiles(members, bucket_cols, lit(1 / block_rows)).groupBy("tile")
    schema = "node string, n_links bigint, a bigint, b bigint"
    return materialize(
        tiles.applyInArrow(lambda tile: _compare_tile(tile, threshold), schema)
    )


def _explode_cells(assigned_nodes: DataFrame) -> DataFrame:
    return assigned_nodes.withColumn("cell", explode("cells")).withColumn(
        "active", expr("cell = home")
    )


def _fit_initial_centroids(
    sized_nodes: DataFrame, dim: int, n_vectors: int, index: CellIndex
) -> np.ndarray:
    n_cells = index.n_centres(dim, n_vectors)
    vectors = sized_nodes.filter(col("size") == dim).select("size", "vector")
    sample = sample_per_class(
        vectors, "size", min(_MAX_PER_CENTRE * n_cells, index.sample_rows(dim))
    )
    sample_vectors = (
        sample.orderBy(xxhash64("vector")).toArrow()["vector"].combine_chunks()
    )
    return spherical_kmeans(
        _normalize_vectors(sample_vectors, dim), n_cells, index.iterations
    )


def _split_cells(
    members: DataFrame, dim: int, max_distance: float, index: CellIndex
) -> DataFrame:
    """Split every cell and return each node's new ``home`` and ``cells``, without collecting centroids to the driver.

    Each cell is hashed into sample-sized partitions. Centroids are fitted on the first and replicated to all of them.
    """

    def fit_centroids(sample: pa.Table) -> pa.Table:
        n_cells = index.n_centres(dim, sample["n_active"][0].as_py())
        sample_vectors = sample.sort_by("node")["vector"][
            : _MAX_PER_CENTRE * n_cells
        ].combine_chunks()
        centroids = spherical_kmeans(
            _normalize_vectors(sample_vectors, dim), n_cells, index.iterations
        )
        return sample.select(["cell", "n_parts"])[:1].append_column(
            "centres", pa.array([centroids.tobytes()])
        )

    def assign_partition(partition: pa.Table, model: pa.Table) -> pa.Table:
        centroids = (
            np.frombuffer(model["centres"][0].as_py()) if len(model) else np.zeros(dim)
        )
        # Replicas need the full distance as their margin, since they cannot rely on their match being replicated too.
        margins = np.where(
            partition["active"].to_numpy(), max_distance / 2, max_distance
        )
        assignments = _places(
            partition["vector"].combine_chunks(),
            centroids.reshape(-1, dim),
            margins,
            index.max_visits,
        )
        return partition.select(["node", "cell", "active"]).append_column(
            "place", pa.chunked_array(assignments, _ASSIGNMENT_ARROW_TYPE)
        )

    count_aggs = ceil(count("*") / index.sample_rows(dim)).alias("n_parts"), count_if(
        "active"
    ).alias("n_active")
    active_cells = members.groupBy("cell").agg(*count_aggs).filter("n_active > 0")
    members_with_counts = attach(
        members.select("cell", "node", "active", "vector"), active_cells, ["cell"]
    )
    partitioned = members_with_counts.withColumn(
        "part", expr("pmod(xxhash64(node, cell), n_parts)")
    )
    samples = partitioned.filter("part = 0").groupBy("cell")
    models = materialize(
        samples.applyInArrow(
            fit_centroids, "cell bigint, n_parts bigint, centres binary"
        )
    )
    replicated_models = models.selectExpr(
        "cell", "explode(sequence(0, n_parts - 1)) AS part", "centres"
    )
    cogrouped = partitioned.groupBy("cell", "part").cogroup(
        replicated_models.groupBy("cell", "part")
    )
    assigned_nodes = cogrouped.applyInArrow(
        assign_partition,
        f"node string, cell bigint, active boolean, place {_ASSIGNMENT_TYPE}",
    )
    subcells_by_node = assigned_nodes.withColumn(
        "inner", explode("place.cells")
    ).groupBy("node")
    home = F.max(when(col("active"), xxhash64("cell", "place.home")))
    return subcells_by_node.agg(
        home.alias("home"), collect_set(xxhash64("cell", "inner")).alias("cells")
    )


def _places(
    vectors: pa.ListArray,
    centroids: np.ndarray,
    margins: np.ndarray,
    max_visits: int | None,
) -> Iterator[pa.StructArray]:
    """Yield each vector's nearest cell (``home``) and all ``cells`` whose boundary with it is within the margin."""
    n_cells, dim = centroids.shape
    for unit_vectors, margin in zip(
        _iter_vector_batches(_normalize_vectors(vectors, dim), n_cells),
        _iter_vector_batches(margins[:, None], n_cells),
    ):
        similarities = unit_vectors @ centroids.T
        home = similarities.argmax(axis=1)
        # Distance to a boundary is the similarity gap between the home and other centroid, divided by their distance.
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[home] @ centroids.T, 0)
        )
        similarity_gaps = similarities.max(axis=1, keepdims=True) - similarities
        is_near = similarity_gaps <= margin * centroid_distances + _ROUNDING_TOLERANCE
        if max_visits is not None and max_visits + 1 < n_cells:
            boundary_distances = similarity_gaps / (
                centroid_distances + _ROUNDING_TOLERANCE
            ) - (np.arange(n_cells) == home[:, None])
            np.put_along_axis(
                is_near,
                np.argpartition(boundary_distances, max_visits, axis=1)[
                    :, max_visits + 1 :
                ],
                False,
                axis=1,
            )
        cells = pa.ListArray.from_arrays(
            sizes_to_offsets(is_near.sum(axis=1)), np.nonzero(is_near)[1]
        )
        yield pa.StructArray.from_arrays(
            [home, cells], fields=list(_ASSIGNMENT_ARROW_TYPE)
        )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched node's degree in the tile, counting exact duplicates, and an edge to its component root."""
    on_left, active, home, row_counts, ids = (
        tile[name].to_numpy() for name in ("on_left", "active", "home", "n", "id")
    )
    tile_key = tile["tile"][0].as_py()
    left = np.flatnonzero(on_left)
    right = left if tile_key["left"] == tile_key["right"] else np.flatnonzero(~on_left)
    values = _rescale_rows(
        tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    squared_norms = np.einsum("ij,ij->i", values, values)
    is_match = (
        values[left]
        @ values[right].T
        / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        >= threshold
    )
    rows, columns = np.nonzero(np.triu(is_match, 1) if right is left else is_match)
    left_idx, right_idx = left[rows], right[columns]
    # Two nodes replicated to each other's home cells are compared in both. Count the pair only in the lower cell ID.
    cells = tile["cells"].combine_chunks()
    cell_ids, cell_codes = np.unique(cells.flatten().to_numpy(), return_inverse=True)
    memberships = cells.value_parent_indices().to_numpy() << 32 | cell_codes
    home = np.searchsorted(cell_ids, home)
    should_count = (
        active[right_idx]
        | (home[left_idx] < home[right_idx])
        | ~np.isin(left_idx << 32 | home[right_idx], memberships)
    )
    left_idx = left_idx[should_count]
    right_idx = right_idx[should_count]
    dst = np.append(left_idx, right_idx)
    src = np.append(right_idx, left_idx)
    degrees = np.bincount(dst, row_counts[src], len(tile)).astype(np.int64)
    edges = pa.table(
        {
            "node": tile["node"],
            "n_links": degrees,
            "a": ids,
            "b": ids[_component_roots(dst, src, len(tile))],
        }
    )
    return edges.filter(degrees > 0)


def _component_roots(dst: np.ndarray, src: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component. Edges must be listed in both directions."""
    roots = np.arange(n_nodes)
    while (roots[dst] != roots[src]).any():
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots


def _normalize_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad to ``dim``, which never increases pairwise distances."""
    unit_vectors = np.zeros((len(vectors), dim))
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        values = _rescale_rows(
            vectors.filter(lengths == length).flatten().to_numpy().reshape(-1, length)
        )
        unit_vectors[lengths == length, :length] = (
            values / np.linalg.norm(values, axis=1, keepdims=True)
        )[:, :dim]
    return unit_vectors


def _rescale_rows(values: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to avoid overflow and underflow when squaring."""
    values = values.astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _iter_vector_batches(vectors: np.ndarray, n_cells: int) -> Iterator[np.ndarray]:
    batch_size = max(_MAX_PRODUCTS_PER_BATCH // n_cells, 1)
    return (
        vectors[start : start + batch_size]
        for start in range(0, len(vectors), batch_size)
    )
