from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries, queries_sql
from skyledger.llm.top_k import SearchLayout, find_bucket_candidates, top_inner_products
from tests.comparing import assert_tables_equal, to_sorted_records
from tests.llm.corpus import run_sql, add_conflicting_columns


def embeddings(spark, vectors, ids=None):
    ids = pa.array(ids or range(len(vectors)), pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )
    return add_conflicting_columns(spark.createDataFrame(table))


@pytest.mark.parametrize(
    ("dimensions", "longest", "k"), [(3, 1, 5), (8, 300, 5), (2, 3, 450)]
)
def test_matches_brute_force_with_ties_skewed_norms_and_negative_scores(
    spark, dimensions, longest, k
):
    rng = np.random.default_rng(dimensions)
    matrix = (
        rng.integers(-9, 10, (600, dimensions))
        * (longest ** rng.random((600, 1))).round()
    )
    matrix[::3], matrix[20] = matrix[0], 0
    vectors = embeddings(spark, matrix.tolist())
    actual = top_inner_products(
        vectors.filter("vec_id % 10 = 0"), vectors, k, layout=SearchLayout(64, 16, 8)
    )
    inner_products = matrix @ matrix.T
    ranked_ids = np.argsort(-inner_products, kind="stable")
    assert to_sorted_records(actual) == [
        (query_id, rank, neighbor_id, inner_products[query_id, neighbor_id])
        for query_id in range(0, 600, 10)
        for rank, neighbor_id in enumerate(
            [vec_id for vec_id in ranked_ids[query_id] if vec_id != query_id][:k], 1
        )
    ]


def test_coordinate_pruning_filters_equal_norm_vectors_without_false_negatives():
    bucket = np.random.default_rng(0).normal(size=(2000, 5))
    bucket /= np.linalg.norm(bucket, axis=1, keepdims=True)
    candidates = find_bucket_candidates(3 * bucket[:50], np.full(50, 0.95), bucket)
    assert candidates[bucket[:50] @ bucket.T >= 0.95].all()
    assert candidates.mean() < 0.05
    assert find_bucket_candidates(bucket[:50], np.full(50, 0.01), bucket).all()


def test_handles_edge_case_rows(spark):
    rows = [
        [1, 1],
        None,
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [9, 9],
        [2],
        [],
        [3, 3, 3],
        [3, 3, 3],
        [4, 4],
    ]
    vectors = embeddings(spark, rows, [0, 1, 2, 3, 4, None, 5, 6, 7, 7, 7])
    query_vectors = vectors.filter("vec_id < 5")
    assert to_sorted_records(top_inner_products(query_vectors, vectors, 9)) == [
        (0, 1, 7, 6),
        (0, 2, 5, 2),
        (0, 3, 6, 0),
    ]
    assert to_sorted_records(
        top_inner_products(query_vectors, vectors, 2, exclude_own=False),
        "rank",
        "vec_id",
    ) == [(1, 7), (2, 0)]
    assert top_inner_products(query_vectors, vectors.limit(0), 3).isEmpty()
    assert top_inner_products(vectors.limit(0), vectors, 3).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    assert_tables_equal(
        queries.nearest_embeddings(spark, sample),
        run_sql(queries_sql.NEAREST_EMBEDDINGS, sample),
    )


def test_query_rounds_down_and_excludes_non_finite_vectors(spark, tmp_path):
    vectors = embeddings(
        spark, [[1, 1], [-0.001, 0.02], [math.nan, 1], [-math.inf, 1], [None, 1]]
    )
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert to_sorted_records(queries.nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, 0)
    ]
