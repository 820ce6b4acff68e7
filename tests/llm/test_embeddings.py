"""Tests comparing the spill forest and pivot search with brute-force results."""

import duckdb
import numpy as np
import pytest

from exosift.llm import queries, queries_sql
from exosift.llm.embedding_dedup import SpillForest, cluster_embeddings
from exosift.llm.pivot_search import (
    PivotTable,
    select_farthest_first_pivots,
    pivot_distances,
    quantise_embeddings,
    top_inner_products,
)
from tests.llm.support import (
    find_connected_components,
    to_sorted_tuples,
    with_clashing_columns,
)

NAN, INFINITY = float("nan"), float("inf")


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<float>, label int"
    )
    return with_clashing_columns(df.coalesce(3)).selectExpr(
        "*", "0 AS point", "0 AS vector"
    )


@pytest.mark.parametrize("branch_size", [200, 8192])
def test_forest_recall_against_brute_force(spark, branch_size):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((150, 32))
    # Loose clusters put many pairs near the threshold; a third of the rows form one dense cluster.
    loose_vectors = centres[rng.integers(150, size=800)] + 0.26 * rng.standard_normal(
        (800, 32)
    )
    dense_cluster = centres[0] + 0.05 * rng.standard_normal((400, 32))
    vectors = np.concatenate([loose_vectors, dense_cluster, loose_vectors[:30]]).astype(
        np.float32
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    expected_components = find_connected_components(
        range(len(unit_vectors)), lambda a, b: adjacency[a, b]
    )

    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    forest = SpillForest(leaf_size=32, branch_size=branch_size)
    actual = sorted(
        cluster_embeddings(make_embeddings_df(spark, rows), forest).collect()
    )
    degrees = np.array([row.n_links for row in actual])
    assert (degrees <= adjacency.sum(axis=1)).all()
    is_low_degree = adjacency.sum(axis=1) < 50
    for mask in (is_low_degree, ~is_low_degree):
        assert degrees[mask].sum() >= 0.998 * adjacency[mask].sum()
    assert (
        np.mean([row.component_id == expected_components[row.vec_id] for row in actual])
        >= 0.998
    )
    assert all(
        expected_components[row.component_id] == expected_components[row.vec_id]
        for row in actual
    )


def test_forest_finds_pairs_just_above_threshold_across_tree_splits(spark):
    planes = np.linalg.qr(np.random.default_rng(4).standard_normal((2000, 32, 2))).Q
    angle = np.arccos(0.9301)
    vectors = np.concatenate([planes @ [1, 0], planes @ [np.cos(angle), np.sin(angle)]])
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    forest = SpillForest(leaf_size=16, branch_size=500)
    actual = cluster_embeddings(make_embeddings_df(spark, rows), forest).collect()
    assert {row.n_links for row in actual} <= {0, 1}
    assert np.mean([row.n_links for row in actual]) >= 0.998
    assert all(row.component_id == row.vec_id % 2000 for row in actual if row.n_links)


def test_clustering_handles_edge_cases(spark):
    cases = [
        ((1, [1.0, 0.0], 7), (3, 1, True)),
        ((2, [3e38, 1e37], 7), (3, 1, False)),
        ((2, [3e38, 1e37], 7), (3, 1, False)),
        ((None, [1.0, -0.0], 7), (3, 1, False)),
        ((3, [1.0, 0.0], 8), (0, 3, True)),
        ((4, [1.0, 0.0, 0.0], 7), (0, 4, True)),
    ]
    invalid_rows = [
        ([1.0, 0.0], None),
        (None, 7),
        ([], 7),
        ([0.0, 0.0], 7),
        ([1.0, None], 7),
    ]
    invalid_rows += [([NAN, 0.0], 7), ([INFINITY, 0.0], 7)]
    cases += [((n, *row), (0, n, True)) for n, row in enumerate(invalid_rows * 2, 10)]
    actual = cluster_embeddings(
        make_embeddings_df(spark, [row for row, _ in cases])
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (row[0], *expected) for row, expected in cases
    )


@pytest.mark.parametrize("block_rows", [None, 17])
def test_search_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    # Use few distinct values to produce many ties, and widely varying vector norms.
    vectors = rng.integers(-2, 3, (400, 4)) * rng.choice([0, 1, 1, 50], (400, 1))
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    expected = []
    for query_id in range(0, 400, 10):
        ranked = sorted(
            (-int(v @ vectors[query_id]), n)
            for n, v in enumerate(vectors)
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:3], 1)
        ]
    actual = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 3, block_rows
    ).collect()
    assert sorted(map(tuple, actual)) == expected


def test_pivots_prune_most_candidates_on_clustered_data():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-1000, 1000, (40, 16))[rng.integers(40, size=4000)]
    vectors += rng.integers(-30, 30, vectors.shape)
    distances = pivot_distances(vectors, select_farthest_first_pivots(vectors, 32))
    table = PivotTable(
        np.arange(4000), vectors, np.linalg.norm(vectors, axis=1), distances
    )
    for query_id in range(20):
        _, scores, num_scored = table.search(
            vectors[query_id], distances[:, query_id], query_id, 10
        )
        assert (
            scores.tolist()
            == sorted(np.delete(vectors, query_id, 0) @ vectors[query_id])[:-11:-1]
        )
        assert num_scored < 1000


def test_search_handles_edge_cases(spark):
    rows = [(0, [1.0, -0.0001]), (1, [0.5]), (1, [0.5]), (2, []), (3, [3e38, 0.0])]
    rows += [(4, [0.0, 1.0, 9.0]), (None, [1.0, 1.0]), (5, None), (6, [1.0, None])]
    rows += [(100, [NAN, 1.0]), (7, [INFINITY, 0.0])]
    vectors_df = quantise_embeddings(
        make_embeddings_df(spark, [(*row, None) for row in rows])
    )
    actual = top_inner_products(
        vectors_df.where("vec_id % 100 = 0"), vectors_df
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 1, 1024 * 512),
        (0, 3, 1, 1024 * 512),
        (0, 4, 2, 0),
        (0, 5, 4, -1024),
    ]


def test_empty_table(spark):
    empty_df = make_embeddings_df(spark, [])
    assert cluster_embeddings(empty_df).collect() == []
    assert (
        top_inner_products(
            quantise_embeddings(empty_df), quantise_embeddings(empty_df)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_embeddings, queries_sql.EMBEDDING_COMPONENTS),
        (queries.nearest_embeddings, queries_sql.HIGHEST_INNER_PRODUCTS),
    ],
    ids=["components", "search"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(statement).fetchall()
    assert to_sorted_tuples(query(spark, sample_dir).collect()) == to_sorted_tuples(
        expected
    )
