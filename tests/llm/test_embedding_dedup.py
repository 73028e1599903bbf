"""Tests for embedding near-deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import brute_force_components, strained, with_conflicting_columns
from tests.support import to_sorted_tuples
from wearwatch.llm.embedding_dedup import (
    CellIndex,
    assign_cells,
    edge_recall,
    near_duplicate_vectors,
    spherical_kmeans,
)
from wearwatch.sources.tables import create_small_dataframe

SCHEMA = "vec_id bigint, embedding array<double>, label int"
TINY_CELLS = CellIndex(cell_rows=20, block_rows=16)


def generate_dense_vectors():
    """Generate points dense enough that many edges cross cell boundaries, including near and exact duplicates."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(450, 4))
    points[:150] = points[0] + rng.normal(size=(150, 4)) * 0.25
    points[150:170] = points[7]
    labels = np.where(np.arange(450) < 170, 0, rng.integers(0, 2, 450))
    return list(zip(rng.permutation(450).tolist(), points.tolist(), labels.tolist()))


@pytest.fixture(scope="module")
def expected():
    def is_near_duplicate(left, right):
        return left[1] == right[1] and left[0] @ right[0] >= 0.98

    degrees, component_ids = brute_force_components(
        {
            key: (v / np.linalg.norm(v), label)
            for key, v, label in generate_dense_vectors()
        },
        is_near_duplicate,
    )
    return sorted(
        (key, degrees[key], component_ids[key], key == component_ids[key])
        for key in degrees
    )


def test_single_cell_finds_all_edges(spark, expected):
    assert (
        to_sorted_tuples(
            near_duplicate_vectors(
                create_small_dataframe(spark, generate_dense_vectors(), SCHEMA),
                within="label",
            )
        )
        == expected
    )


def test_multiple_cells_and_blocks_find_each_edge_exactly_once(spark, expected):
    vectors = create_small_dataframe(strained(spark), generate_dense_vectors(), SCHEMA)
    assert (
        to_sorted_tuples(
            near_duplicate_vectors(vectors, index=TINY_CELLS, within="label")
        )
        == expected
    )


def test_recursively_split_cells_find_each_edge_exactly_once(spark, expected):
    four_way_index = CellIndex(cell_rows=10, block_rows=16, sample_values=128)
    vectors = create_small_dataframe(spark, generate_dense_vectors(), SCHEMA)
    assert (
        to_sorted_tuples(
            near_duplicate_vectors(vectors, index=four_way_index, within="label")
        )
        == expected
    )


def test_cell_sizes_stay_bounded_when_sample_supports_too_few_centroids(spark):
    points = np.random.default_rng(5).normal(size=(4000, 4)).tolist()
    nodes = create_small_dataframe(
        strained(spark),
        zip(map(str, range(4000)), points),
        "node string, vector array<double>",
    )
    members = assign_cells(nodes, 0.9999, CellIndex(cell_rows=50, sample_values=320))
    cell_sizes = [
        count
        for (count,) in to_sorted_tuples(
            members.filter("active").groupBy("cell").count(), "count"
        )
    ]
    assert sum(cell_sizes) == 4000 and len(cell_sizes) >= 70 and max(cell_sizes) < 200
    assert members.count() < 1.5 * 4000


def test_non_overlapping_cells_miss_edges_without_false_positives(spark, expected):
    no_overlap_index = CellIndex(cell_rows=20, reach=0)
    vectors = create_small_dataframe(spark, generate_dense_vectors(), SCHEMA)
    actual = to_sorted_tuples(
        result_df := near_duplicate_vectors(
            vectors, index=no_overlap_index, within="label"
        )
    )
    assert actual != expected and all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    recall = sum(row[1] for row in actual[::5]) / sum(row[1] for row in expected[::5])
    assert edge_recall(
        vectors, result_df, vectors.vec_id % 5 == 0, within="label"
    ) == pytest.approx(recall)


def test_few_probes_achieve_high_recall_in_high_dimensions(spark, tmp_path):
    rng = np.random.default_rng(0)
    index = CellIndex(cell_rows=8, max_visits=3)
    points = (
        np.tile(rng.normal(size=(1024, 768)), (2, 1))
        + rng.normal(size=(2048, 768)) * 0.135
    )
    pq.write_table(
        pa.table({"vec_id": range(len(points)), "embedding": list(points)}),
        tmp_path / "vectors.parquet",
    )
    vectors = spark.read.parquet(str(tmp_path))
    members = assign_cells(
        vectors.selectExpr("string(vec_id) AS node", "embedding AS vector"), 0.98, index
    )
    assert members.select(
        "cell"
    ).distinct().count() == 256 and members.count() <= 4 * len(points)
    assert (
        edge_recall(
            vectors,
            near_duplicate_vectors(vectors, index=index),
            vectors.vec_id % 10 == 0,
        )
        >= 0.99
    )


def test_invalid_vectors_have_no_edges_and_matching_is_scale_invariant(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(key, vector, 0) for key, vector in enumerate(invalid)] + [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
    ]
    rows += [
        (20, [1.0, 1.0], 0),
        (21, [1e300, 1e300], 0),
        (22, [1e-320, 1e-320], 0),
        (20, [1.0, 1.0], 0),
    ]
    rows += [
        (30, [1.0, 1.0], 1),
        (31, [-1.0, -1.0], 0),
        (32, [1.0, 1.0, 0.0], 0),
        (None, [1.0, 1.0], 0),
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA)),
        within="label",
    )
    assert to_sorted_tuples(result_df) == [
        *((key, 0, key, True) for key in range(14)),
        *((key, 3, 20, key == 20) for key in (20, 20, 21, 22)),
        *((key, 0, key, True) for key in (30, 31, 32, None)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(create_small_dataframe(spark, [], SCHEMA)).count() == 0
    )


def test_centroids_have_unit_norm_even_when_vectors_sum_to_zero():
    assert spherical_kmeans(np.array([[1.0, 0.0], [-1.0, 0.0]]), 1, 3).tolist() == [
        [1.0, 0.0]
    ]
    centroids = spherical_kmeans(
        np.array([[0.8, 0.6], [-0.8, 0.6], [0.8, -0.6], [-0.8, -0.6]]), 2, 3
    )
    np.testing.assert_allclose(centroids, [[1, 0], [-1, 0]])
