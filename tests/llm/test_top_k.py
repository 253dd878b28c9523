import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from plaudit.llm.top_k import SortedLists, search_top_k
from tests.helpers import assert_rows
from tests.llm.helpers import VECTOR_SCHEMA, make_df_with_extra_columns


def brute_force_top_k(rows, query_ids, k):
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in {
        vec_id: vector for vec_id, vector in quantized_rows if vec_id in query_ids
    }.items():
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), i)
            for i, candidate in quantized_rows
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 7, 50, 301])
def test_score_bounds_yield_exact_top_k_with_ties(size):
    rng = np.random.default_rng(size)
    matrix, queries = (
        rng.integers(-2, 3, (num_rows, 4)).astype(float) for num_rows in (size, 40)
    )
    eligible = rng.random((40, size)) < 0.9
    top_k_masks, _ = SortedLists(matrix).winners(queries, eligible, 3)
    for scores, eligible_mask, top_k_mask in zip(
        queries @ matrix.T, eligible, top_k_masks
    ):
        assert set(top_k_mask.nonzero()[0]) == set(
            sorted(eligible_mask.nonzero()[0], key=lambda row: -scores[row])[:3]
        )


def test_scan_stops_early_when_remaining_candidates_cannot_reach_top_k():
    matrix = np.random.default_rng(0).integers(-10, 10, (1000, 8)).astype(float)
    matrix[:5] += 1000
    top_k_masks, depth = SortedLists(matrix).winners(
        np.ones((1, 8)), np.ones((1, 1000), bool), 5
    )
    assert top_k_masks.nonzero()[1].tolist() == [0, 1, 2, 3, 4]
    assert depth == 250


def test_blockwise_search_matches_brute_force_on_edge_cases(spark):
    rng = np.random.default_rng(0)
    rows = list(enumerate((rng.integers(-3, 4, (150, 3)) / 7).tolist(), start=20))
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [-math.inf] * 3,
        [1.0],
    ]
    edge_cases += [[900_001.3] * 2, [800_001.7] * 2]
    rows += [*enumerate(edge_cases), rows[0], rows[0], (None, [9.0] * 3)]
    vectors = make_df_with_extra_columns(spark, rows, VECTOR_SCHEMA)
    actual = search_top_k(vectors.filter("vec_id < 70"), vectors, k=5, block_rows=40)
    assert_rows(actual, brute_force_top_k(rows, range(70), 5))


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors = make_df_with_extra_columns(
        spark, [(1, [1.0]), (2, [-0.5])], VECTOR_SCHEMA
    )
    assert_rows(
        search_top_k(vectors, vectors), [(1, 1, 2, -524_288), (2, 1, 1, -524_288)]
    )


@pytest.mark.parametrize(
    "query, candidate", [(1e9, 1e9), (1 / 1024, 3e38), (1 / 1024, -3e38)]
)
def test_int64_score_overflow_raises_error_with_row_ids(spark, query, candidate):
    vectors = make_df_with_extra_columns(
        spark, [(1, [query]), (2, [candidate])], VECTOR_SCHEMA
    )
    with pytest.raises(
        PythonException, match="the score of query 1 and row 2 does not fit"
    ):
        search_top_k(vectors.filter("vec_id = 1"), vectors).collect()
