"""Tests for exact and approximate vector search."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from starmart.llm.kmeans_tree import (
    KMeansTree,
    build_index,
    nearest_neighbours,
    l2_normalize,
)
from starmart.llm.mtree import MTree, exact_top_k
from starmart.llm.vectors import search_all
from tests.llm import plain
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.support import assert_rows_equal

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    (-10, None),
    (-20, []),
    (-30, [None] * 4),
    (-40, [math.nan] * 4),
    (-50, [-math.inf] * 4),
    (None, [1.0] * 4),
]


def generate_clustered_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(20, dim))[rng.integers(20, size=count)] + rng.normal(
        0, 0.1, (count, dim)
    )


def test_exact_search_matches_brute_force_with_ties_and_varying_norms(spark):
    scaled_vectors = generate_clustered_vectors(400, 4) * np.random.default_rng(
        1
    ).uniform(0.1, 3, (400, 1))
    vectors = dict(
        enumerate(
            [
                *scaled_vectors.tolist(),
                *[scaled_vectors[0].tolist()] * 200,
                [0.0] * 4,
                [4e6, 0.1, 0.0, 0.0],
            ]
        )
    )
    edge_case_rows = [
        *INVALID_EMBEDDINGS,
        (-60, [1e30] * 4),
        (-70, [1.0]),
        (10, vectors[10]),
    ]
    df = with_conflicting_columns(
        create_df(spark, EMBEDDINGS_SCHEMA, [*vectors.items(), *edge_case_rows])
    )
    result_df = exact_top_k(
        df, df.filter("vec_id % 10 = 0"), rows_per_tree=150, page_size=4
    )
    assert_rows_equal(
        result_df,
        plain.brute_force_top_k(
            vectors, range(0, len(vectors), 10), 5, plain.integer_product
        ),
    )


@pytest.mark.parametrize(
    ("count", "length", "trees"), [(15, 4, 2), (200, 4, 3), (200, 40, 8)]
)
def test_tree_count_respects_parallelism_and_memory_limit(spark, count, length, trees):
    vectors = dict(enumerate(generate_clustered_vectors(count, length).tolist()))
    df = create_df(spark, EMBEDDINGS_SCHEMA, vectors.items())
    with patch("starmart.llm.mtree.search_all", wraps=search_all) as search_spy:
        result_df = exact_top_k(
            df, df.filter("vec_id % 10 = 0"), rows_per_tree=10, values_per_tree=1_000
        )
    assert search_spy.call_args.args[-1] == trees
    assert_rows_equal(
        result_df,
        plain.brute_force_top_k(vectors, range(0, count, 10), 5, plain.integer_product),
    )


def test_mtree_prunes_most_vectors_in_clustered_data():
    vectors = np.floor(
        256 * l2_normalize(generate_clustered_vectors(5_000, 16))
    ).astype(np.int64)
    tree = MTree(np.arange(5_000), vectors, k=5, page_size=16)
    _, ids, _ = tree.search(np.array([-1]), vectors[:1])
    assert ids.tolist() == np.argsort(-vectors @ vectors[0], kind="stable")[:5].tolist()
    assert tree.comparisons < 1_000


@pytest.mark.parametrize(
    "vectors",
    [
        generate_clustered_vectors(1_500, 12),
        np.random.default_rng(0).normal(size=(1_500, 12)),
    ],
)
def test_recall_generalizes_beyond_calibration_queries(spark, vectors):
    df = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    results = nearest_neighbours(
        df, df.filter("vec_id % 5 = 0"), sample_queries=60, sample_rows=800
    ).collect()
    similarities = l2_normalize(vectors) @ l2_normalize(vectors).T - 3 * np.eye(
        len(vectors)
    )
    ground_truth = np.argsort(-similarities)[:, :5]
    assert (
        len(results) == 1_500
        and np.mean([row.vec_id in ground_truth[row.query_id] for row in results])
        >= 0.9
    )
    assert [row.score for row in results] == pytest.approx(
        [similarities[row.query_id, row.vec_id] for row in results]
    )


def test_calibration_selects_few_probes_for_clustered_data(spark):
    df = create_df(
        spark,
        "id long, vector array<double>",
        enumerate(generate_clustered_vectors(2_000, 12).tolist()),
    )
    index = build_index(df)
    assert (
        index.calibrate(df, k=5, recall=0.9, sample_queries=50)
        < np.count_nonzero(index.cells) / 5
    )


def test_best_bin_first_starts_at_query_leaf_and_visits_each_leaf_once():
    points = l2_normalize(generate_clustered_vectors(500, 6))
    tree = KMeansTree(points, branching=3, leaf_size=10)
    visited = list(tree.best_bins(points[0]))
    assert visited[0] == tree.leaves_of(points[:1])[0]
    assert sorted(visited) == [
        node for node in range(tree.size) if node not in tree.branches
    ]


def test_splits_oversized_leaf_and_breaks_ties_by_lowest_id(spark):
    vectors = dict(
        enumerate(
            [
                *[[0.3, 0.1, -0.7, 2.0]] * 300,
                *generate_clustered_vectors(20, 4).tolist(),
            ]
        )
    )
    edge_case_rows = [
        *INVALID_EMBEDDINGS,
        (-60, [0.0] * 4),
        (-70, [1.0]),
        (0, vectors[0]),
    ]
    df = with_conflicting_columns(
        create_df(spark, EMBEDDINGS_SCHEMA, [*vectors.items(), *edge_case_rows])
    )
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), recall=1, rows_per_cell=40
    )
    assert_rows_equal(
        result_df, plain.brute_force_top_k(vectors, range(0, 320, 10), 5, plain.cosine)
    )


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_other_vectors_when_fewer_than_k(spark, search, count):
    df = create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        enumerate(generate_clustered_vectors(count, 4).tolist()),
    )
    expected = [
        (query_id, vec_id)
        for query_id in range(count)
        for vec_id in range(count)
        if vec_id != query_id
    ]
    assert_rows_equal(search(df, df).select("query_id", "vec_id"), expected)
