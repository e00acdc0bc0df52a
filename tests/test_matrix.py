"""Test matrix operators against dense NumPy arithmetic."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from linkloom.operators import matrix
from linkloom.operators.cached_matrix import CachedMatrix
from linkloom.operators.dense import dense_adjacency_rows, dense_product
from linkloom.operators.skew import NO_HOT_KEYS, find_hot_keys
from linkloom.sources import schemas
from linkloom.sources.scratch import create_literal_df
from tests.comparison import assert_same_rows


def to_sparse_entries(dense) -> list[tuple]:
    return [(str(i), str(j), float(dense[i, j])) for i, j in zip(*np.nonzero(dense))]


def make_sparse_matrix_df(spark, dense):
    return create_literal_df(spark, to_sparse_entries(dense), schemas.MATRIX)


def generate_dense_matrix(seed: int, size: int = 12, fill: float = 0.3):
    rng = np.random.default_rng(seed)
    return rng.random((size, size)) * (rng.random((size, size)) < fill)


def test_algebra_matches_numpy(strained):
    a = generate_dense_matrix(1)
    b = generate_dense_matrix(2)
    v = np.arange(1.0, 13.0)
    left_df = make_sparse_matrix_df(strained, a)
    right_df = make_sparse_matrix_df(strained, b)
    vector_df = create_literal_df(
        strained, [(str(i), x) for i, x in enumerate(v)], schemas.VECTOR
    )
    assert_same_rows(matrix.add(left_df, right_df), to_sparse_entries(a + b))
    assert_same_rows(matrix.subtract(left_df, right_df), to_sparse_entries(a - b))
    assert_same_rows(
        matrix.multiply(left_df, matrix.transpose(right_df)), to_sparse_entries(a @ b.T)
    )
    assert_same_rows(
        matrix.multiply_vector(left_df, vector_df),
        [(str(i), float(x)) for i, x in enumerate(a @ v) if x],
    )


def test_multiplication_avoids_join_explosion_on_duplicate_entries(spark):
    duplicates_df = spark.range(300_000).selectExpr(
        "'a' AS row_id", "'a' AS col_id", "if(id % 3 = 0, -1D, 1D) AS val"
    )
    matrix_df = duplicates_df.union(
        create_literal_df(
            spark, [("a", "b", math.inf), ("a", "c", None)], schemas.MATRIX
        )
    )
    assert_same_rows(
        matrix.square(matrix_df),
        [("a", "a", 1e10), ("a", "b", math.nan), ("a", "c", None)],
    )


def test_division_by_zero_returns_null(spark):
    matrix_df = create_literal_df(
        spark, [("a", "x", 1.0), ("b", "x", -1.0)], schemas.MATRIX
    )
    for quotient_df in (
        matrix.divide(matrix_df, 0),
        matrix.divide(matrix_df, None),
        matrix.normalize(matrix_df, "col"),
    ):
        assert_same_rows(quotient_df, [("a", "x", None), ("b", "x", None)])


@pytest.mark.parametrize("root, divisor", [(False, 25), (True, 5)])
def test_normalize_by_squares(spark, root, divisor):
    row = np.array([[3.0, 4.0]])
    assert_same_rows(
        matrix.normalize_by_squares(make_sparse_matrix_df(spark, row), "row", root),
        to_sparse_entries(row / divisor),
    )


def test_normalize_rejects_unknown_axis(spark):
    with pytest.raises(ValueError):
        matrix.normalize(make_sparse_matrix_df(spark, np.eye(2)), "column")


def test_dense_rows_without_self_links(spark):
    edges_df = create_literal_df(
        spark, [("10", "9"), ("10", "9"), ("2", "10"), (None, "0")], schemas.EDGES
    )
    result_df = dense_adjacency_rows(
        edges_df,
        create_literal_df(spark, [("10",), ("0",)], "asin string"),
        self_links=False,
    )
    assert_same_rows(result_df, [(1, 1, 0.0), (1, 2, 0.0), (1, 3, 1.0)])


def test_dense_products_pair_elements_by_position(spark):
    rows_df = create_literal_df(
        spark, [(1, [1.0, 2.0]), (2, [0.0, 0.0])], "row_no int, values array<double>"
    )
    columns_df = create_literal_df(
        spark,
        [(1, [3.0, 4.0]), (2, [1.0, 1.0, 99.0])],
        "col_no int, values array<double>",
    )
    assert_same_rows(
        dense_product(rows_df, columns_df),
        [(1, 1, 11.0), (1, 2, 3.0), (2, 1, 0.0), (2, 2, 0.0)],
    )


def test_cached_matrix_is_not_reshuffled(strained):
    matrix_df = make_sparse_matrix_df(strained, generate_dense_matrix(3, fill=0.9))
    vector_df = create_literal_df(strained, [("1", 1.0), ("2", 1.0)], schemas.VECTOR)
    with CachedMatrix(matrix_df, 10**6, find_hot_keys(matrix_df, "col_id")) as cached:
        product_df = cached.times(vector_df)
        product_df.collect()
    plan = product_df._jdf.queryExecution().executedPlan().toString()
    between_join_and_cache = plan[
        plan.index("ShuffledHashJoin") : plan.index("InMemoryTableScan")
    ]
    assert (
        "Exchange" not in between_join_and_cache
        and "Sort " not in between_join_and_cache
    )


def test_chained_products_shuffle_once_each_and_preserve_extra_columns(spark):
    a = generate_dense_matrix(8)
    v = np.arange(1.0, 13.0)
    vector_df = create_literal_df(
        spark, [(str(i), x, i) for i, x in enumerate(v)], f"{schemas.VECTOR}, kept int"
    )
    with CachedMatrix(
        make_sparse_matrix_df(spark, a), 100, NO_HOT_KEYS, ids=vector_df
    ) as cached:
        for _ in range(3):
            vector_df = cached.times(vector_df)
        plan = vector_df._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(
            vector_df,
            [(str(i), float(x) or None, i) for i, x in enumerate(a @ a @ a @ v)],
        )
    # Expect one shuffle to partition the matrix, one for the initial vector, and one to aggregate each product.
    assert len(set(re.findall(r"Exchange .*plan_id=(\d+)", plan))) == 1 + 1 + 3
