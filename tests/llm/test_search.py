"""Tests comparing top-k inner product search with brute force."""

import numpy as np
import pytest

from holdfast.llm.search import SortedLists, quantize, top_inner_products
from holdfast.operators.frames import create_small_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.support.plans import assert_distributed

VECTOR_SCHEMA = "vec_id long, vector array<long>"


@pytest.mark.parametrize(
    ("spread", "k"), [(1, 5), (3, 1), (50, 20), (50, 500), (1 << 28, 3)]
)
def test_sorted_lists_return_top_k_with_ties_broken_by_lowest_index(spread, k):
    rng = np.random.default_rng(k)
    vectors = rng.integers(-spread, spread + 1, (300, 12)) * (
        rng.random((300, 12)) < 0.6
    )
    for queries in np.split(rng.integers(-spread, spread + 1, (12, 12)), [1, 2, 3]):
        scores = queries @ vectors.T
        expected = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        top_indices, top_scores = SortedLists(vectors).top(queries, k)
        assert (top_indices == expected).all() and (
            top_scores == np.take_along_axis(scores, expected, 1)
        ).all()


def test_multi_block_search_with_hot_vector_matches_brute_force(spark):
    vectors = np.random.default_rng(0).integers(-4, 5, (400, 8))
    vectors[::3] = vectors[0]
    vectors_df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, k=7, block_values=300
    )
    expected = []
    for query_id in range(0, 400, 4):
        scores = vectors @ vectors[query_id]
        top_ids = [i for i in np.argsort(-scores, kind="stable") if i != query_id][:7]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
        ]
    assert_distributed(result_df)
    assert sorted(map(tuple, result_df.collect())) == expected


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.01]),
        (1, None),
        (2, [1.0, None]),
        (3, [float("nan"), 1.0]),
        (4, [float("-inf"), 1.0]),
        (5, []),
        (6, [0.5]),
        (6, [0.5]),
        (7, [0.0, 1.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    vectors_df = with_conflicting_columns(
        quantize(with_conflicting_columns(embeddings_df))
    )
    actual = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 6, 2048), (0, 2, 5, 0), (0, 3, 7, -64)]
    assert top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()
    assert top_inner_products(vectors_df.limit(0), vectors_df).isEmpty()


def test_scores_are_exact_beyond_double_precision(spark):
    large_value = (1 << 30) + 1
    df = create_small_dataframe(
        spark, [(0, [large_value, 1]), (1, [large_value, 2])], VECTOR_SCHEMA
    )
    assert {row.score for row in top_inner_products(df, df).collect()} == {
        large_value * large_value + 2
    }
