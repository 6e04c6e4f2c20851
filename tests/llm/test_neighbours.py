"""Test that dual-tree search matches brute force and prunes comparisons on clustered data."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millwright.llm import neighbours, queries
from millwright.llm.cover_tree import CoverTree, DualTreeSearch
from tests.llm.corpus import assert_rows_equal

VECTOR_SCHEMA = "vec_id long, vector array<long>, score string"


def brute_force_neighbours(
    query_vectors: dict, candidates: dict, k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        neg_scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in candidates.items()
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return results


def clustered(rng, n_points: int, dim: int) -> np.ndarray:
    centres = rng.integers(-500, 500, (30, dim))
    return centres[rng.integers(30, size=n_points)] + rng.integers(
        -4, 5, (n_points, dim)
    )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [int(64 * x // 1) for x in row["embedding"]] for row in rows
    }
    query_vectors = {n: vector for n, vector in vectors.items() if n % 20 == 0}
    assert_rows_equal(
        queries.nearest_embeddings(spark, sample_dir),
        brute_force_neighbours(query_vectors, vectors, 20),
    )


@pytest.mark.parametrize("kind", ["clustered", "tied"])
def test_matches_brute_force_with_multiple_blocks_and_deep_trees(spark, kind):
    rng = np.random.default_rng(0)
    points = (
        clustered(rng, 3000, 6)
        if kind == "clustered"
        else rng.integers(-1, 2, (3000, 3))
    )
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(
        [(n, vector, "extra") for n, vector in vectors.items()], VECTOR_SCHEMA
    )
    query_df = df.filter("vec_id % 25 = 0")
    actual = neighbours.top_inner_products(
        query_df, df, 7, block_rows=1200, leaf_size=4
    )
    assert_rows_equal(
        actual,
        brute_force_neighbours({n: vectors[n] for n in range(0, 3000, 25)}, vectors, 7),
    )


def test_most_pairs_of_clustered_vectors_are_pruned():
    points = clustered(np.random.default_rng(1), 20_000, 16)
    ids = np.arange(20_000)
    search = DualTreeSearch(
        CoverTree(points[:500], 16), ids[:500], CoverTree(points, 16), ids, 10
    )
    scores = points[:500] @ points.T
    np.fill_diagonal(scores, -(10**12))
    assert (search.best_ids == np.argsort(-scores, kind="stable")[:, :10]).all()
    assert search.products_computed < scores.size / 5


@pytest.mark.parametrize("rows, width, most_visits", [(8192, 64, 1), (80_000, 16, 2.5)])
def test_defaults_prune_most_products_and_blocks_for_clustered_vectors(
    spark, rows, width, most_visits
):
    points = clustered(np.random.default_rng(3), rows, width)
    metrics = neighbours.SearchMetrics(spark)
    vectors = spark.createDataFrame(
        pa.table({"vec_id": np.arange(rows), "vector": list(points)})
    )
    results = neighbours.top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, effort=metrics
    )
    scores = points[:1000:20] @ points.T
    scores[range(50), range(0, 1000, 20)] = -(10**12)
    neighbour_ids = (
        results.filter("query_id < 1000")
        .orderBy("query_id", "rank")
        .toArrow()["vec_id"]
    )
    assert (
        neighbour_ids.to_pylist()
        == np.argsort(-scores, kind="stable")[:, :20].ravel().tolist()
    )
    n_queries = len(points[::20])
    assert (
        metrics.products.value < n_queries * rows / 5
        and metrics.visits.value <= most_visits * n_queries
    )


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = CoverTree(clustered(np.random.default_rng(2), 500, 4), 1)
    for node, children in enumerate(tree.children):
        point_distances = np.linalg.norm(
            tree.points[tree.members(np.array([node]))] - tree.centre[node], axis=1
        )
        assert point_distances.max() == pytest.approx(tree.radius[node])
        if len(children) and tree.radius[node]:
            sibling_distances = np.linalg.norm(
                tree.centre[children, None] - tree.centre[children], axis=2
            )
            assert (tree.centre[children[0]] == tree.centre[node]).all()
            assert (
                sibling_distances[np.triu_indices(len(children), 1)].min()
                > tree.radius[children].max()
            )


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    valid = {0: [2**31 + 1, 3], 1: [2**30 + 1], 2: [], -3: [-1, 5, 9], 4: [1, 1]}
    invalid = [(4, [1, 1]), (4, [2, 0]), (5, None), (6, [1, None]), (None, [9, 9])]
    df = spark.createDataFrame(
        [(*row, None) for row in [*valid.items(), *invalid]], VECTOR_SCHEMA
    )
    assert_rows_equal(
        neighbours.top_inner_products(df, df, block_rows=2),
        brute_force_neighbours(valid, valid, 20),
    )
    assert_rows_equal(neighbours.top_inner_products(df.limit(0), df), [])
    assert_rows_equal(neighbours.top_inner_products(df, df.limit(0)), [])


def test_only_finite_embeddings_are_quantised(spark):
    edge_cases = [
        None,
        [None],
        [float("nan")],
        [1.0, float("-inf")],
        [-0.001, 0.5, 0.0156],
        [],
    ]
    embeddings = spark.createDataFrame(
        list(enumerate(edge_cases)), "vec_id long, embedding array<float>"
    )
    assert_rows_equal(neighbours.quantize(embeddings), [(4, [-1, 32, 0]), (5, [])])
