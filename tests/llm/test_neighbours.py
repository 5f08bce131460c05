"""Tests for the inverted multi-index against brute-force nearest neighbour search."""

from collections import defaultdict
from math import inf, nan

import numpy as np

from ordermill.llm.multi_index import Codebooks
from ordermill.llm.neighbours import build_index, calibrate_search_budget, search
from ordermill.llm.queries import nearest_neighbours, read_table
from ordermill.sources.small_tables import create_small_dataframe


def create_vectors_df(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id long, embedding array<float>")
    return df.selectExpr("*", "'x' AS cell", "'x' AS block", "'x' AS score")


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    neighbours = {}
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[ids == query_id], axis=1)[:, -1]
        neighbours[query_id] = [
            (ids[i], scores[i])
            for i in np.lexsort([ids, -scores])
            if ids[i] != query_id
        ][:k]
    return neighbours


def collect_neighbours(result_df):
    neighbours = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row["rank"] == len(neighbours[row.query_id])
    return neighbours


def mean_recall(actual, expected):
    assert actual.keys() == expected.keys()
    return np.mean(
        [
            len(set(actual[query_id]) & set(top_k)) / len(top_k)
            for query_id, top_k in expected.items()
        ]
    )


def test_traverses_cells_by_descending_inner_product_until_budget_is_met():
    rng = np.random.default_rng(21)
    codebooks = Codebooks(rng.normal(size=(5, 3)), rng.normal(size=(7, 2)))
    query = rng.normal(size=5)
    inner_products = np.add.outer(
        codebooks.first @ query[:3], codebooks.second @ query[3:]
    ).ravel()
    cell_sizes = [2 * (cell % 4 > 0) for cell in range(35)]
    expected = [cell for cell in np.argsort(-inner_products) if cell_sizes[cell]]
    assert codebooks.traverse(query, cell_sizes, inf) == expected
    assert codebooks.traverse(query, cell_sizes, 5) == expected[:3]


def test_recall_on_sample_vectors(spark, data_dir):
    vectors = dict(
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        mean_recall(collect_neighbours(nearest_neighbours(spark, data_dir)), expected)
        >= 0.9
    )


def test_small_budget_reaches_target_recall_on_clustered_vectors_with_varying_norms(
    spark,
):
    rng = np.random.default_rng(22)
    points = rng.normal(size=(30, 32))[rng.integers(0, 30, 8000)] + rng.normal(
        0, 0.2, (8000, 32)
    )
    vectors = dict(enumerate((points * rng.uniform(0.8, 1.2, (8000, 1))).tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    index = build_index(vectors_df, max_sample=2000)
    budget = calibrate_search_budget(index, vectors_df.filter("vec_id % 50 = 1"), 10)
    actual = collect_neighbours(
        search(
            index, vectors_df.filter("vec_id % 50 = 0"), 10, budget, block_entries=1000
        )
    )
    assert (
        budget < 2000
        and mean_recall(actual, brute_force_knn(vectors, range(0, 8000, 50), 10)) >= 0.9
    )


def test_exhaustive_search_is_exact_when_a_third_of_vectors_are_identical(spark):
    rng = np.random.default_rng(23)
    vectors = {
        vec_id: rng.normal(size=7).tolist() if vec_id % 3 else [0.7] * 7
        for vec_id in range(-30, 300)
    }
    vectors_df = create_vectors_df(spark, vectors.items())
    result_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        330,
        block_entries=40,
        block_queries=12,
    )
    assert collect_neighbours(result_df) == brute_force_knn(
        vectors, range(-30, 300, 10), 5
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [-2.0, 1.0], 3: [-2.0, 5.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [-inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = create_vectors_df(
        spark,
        [
            *valid_vectors.items(),
            (3, valid_vectors[3]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, start=4),
        ],
    )
    for df, expected in (
        (vectors_df, brute_force_knn(valid_vectors, valid_vectors, 20)),
        (vectors_df.limit(1), {}),
        (vectors_df.limit(0), {}),
    ):
        index = build_index(df)
        assert (
            collect_neighbours(
                search(index, df, 20, calibrate_search_budget(index, df, 20))
            )
            == expected
        )
