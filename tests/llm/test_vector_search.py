"""Test bit-sliced vector search against brute-force pairwise inner products."""

from math import floor, inf, nan

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import table
from tests.support import assert_rows_equal
from tripgrid.llm.bit_slices import (
    filter_at_least,
    kth_largest,
    bitmap_to_indices,
    to_bitmap,
    weighted_sum,
)
from tripgrid.llm.settings import BLOCK_QUERIES, BLOCK_VECTORS
from tripgrid.llm.vector_search import build_index, quantize_vectors, search_top_k

INVALID_VECTOR_ROWS = [
    (900, None),
    (901, [nan]),
    (902, [1.0, None]),
    (903, [-inf]),
    (None, [1.0]),
]


def run_top_k_search(spark, rows, query_filter="true"):
    vectors_df = quantize_vectors(
        table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    )
    return search_top_k(build_index(vectors_df), vectors_df.where(query_filter))


def expected_neighbours(rows):
    vectors = {vec_id: [floor(1024 * x) for x in vector] for vec_id, vector in rows}
    for query_id, query in vectors.items():
        negated_scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(negated_scores)[:10], 1):
            yield query_id, rank, vec_id, -negated_score


@settings(deadline=None)
@given(
    st.lists(st.integers(-3000, 3000), max_size=12),
    st.integers(1, 150),
    st.integers(1, 12),
)
def test_bitmap_arithmetic_selects_top_k_sums(weights, n_rows, k):
    values = np.random.default_rng(n_rows).integers(0, 8, (len(weights), n_rows))
    weights = np.array(weights, np.int64)
    sum_slices = weighted_sum(
        np.stack([to_bitmap(values >> bit & 1 == 1) for bit in range(3)]), weights
    )
    all_rows_bitmap = to_bitmap(np.ones(n_rows, bool))
    sums = weights @ values
    top_k_indices = bitmap_to_indices(
        filter_at_least(
            sum_slices, all_rows_bitmap, kth_largest(sum_slices, all_rows_bitmap, k)
        )
    )
    assert (
        top_k_indices.tolist() == np.flatnonzero(sums >= np.sort(sums)[-k:][0]).tolist()
    )


def test_neighbours_are_exact_across_blocks_and_ties(spark, configure):
    configure({BLOCK_VECTORS: 90, BLOCK_QUERIES: 150})
    vectors = np.random.default_rng(1).normal(0, 0.2, (200, 9)).tolist()
    rows = list(
        enumerate(
            [*vectors, *[vectors[0]] * 80, [0.0] * 9, [], [0.5], [0.1] * 12, [1e5] * 9],
            -20,
        )
    )
    assert_rows_equal(
        run_top_k_search(spark, [*rows, rows[5], *INVALID_VECTOR_ROWS]),
        expected_neighbours(rows),
    )


@pytest.mark.parametrize("rows", [[], [(1, [0.5]), (2, [-0.0001]), (3, [0.25])]])
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    assert_rows_equal(run_top_k_search(spark, rows), expected_neighbours(rows))


def test_oversized_vectors_are_scored_exactly_as_candidates_and_as_queries(
    spark, configure
):
    configure({BLOCK_VECTORS: 6})
    queries = [(-1, [1.0, 0.0, 0.0, 1.0, 1.0]), (-2, [0.5, 0.0, 1e30])]
    oversized = [(50, [2.0, 5e15]), (51, [1.5, 0.0, 0.0, 1e300, -1e300]), (52, [-1e30])]
    rows = [
        *queries,
        *oversized,
        *((vec_id, [vec_id / 20, 0.25]) for vec_id in range(20)),
    ]
    expected = [row for row in expected_neighbours(rows) if row[0] < 0]
    assert expected[:2] == [(-1, 1, 50, 2_097_152), (-1, 2, 51, 1_572_864)]
    assert_rows_equal(run_top_k_search(spark, rows, "vec_id < 0"), expected)


def test_top_score_int64_overflow_raises_error_with_vector_ids(spark):
    with pytest.raises(
        Exception, match="the score of vector 2 for query 1 is beyond 64 bits"
    ):
        run_top_k_search(
            spark, [(1, [1e7, 0.0]), (2, [1e7, 0.0])], "vec_id = 1"
        ).collect()
