"""Queries that apply the matrix operators to the stored matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.operators import crawl, dense, matrix
from linkloom.sources import schemas
from linkloom.sources.readers import load_table, read_delimited
from linkloom.sources.scratch import scratch_path
from linkloom.sources.writers import write_delimited


def matrix_scalar_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the weight matrix by 0.85."""
    return matrix.scale(_weights(spark, data_dir), 0.85)


def matrix_scalar_quotient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the weight matrix by its maximum absolute value."""
    weights = _weights(spark, data_dir)
    return matrix.divide(weights, matrix.largest_magnitude(weights))


def matrix_elementwise_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise each entry of the weight matrix to the power 1.5."""
    return matrix.power(_weights(spark, data_dir), 1.5)


def matrix_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the weight and flow matrices."""
    return matrix.add(_weights(spark, data_dir), _load_flow_matrix(spark, data_dir))


def matrix_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the flow matrix from the weight matrix."""
    return matrix.subtract(
        _weights(spark, data_dir), _load_flow_matrix(spark, data_dir)
    )


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matrix product of the weight and flow matrices."""
    return matrix.multiply(
        _weights(spark, data_dir), _load_flow_matrix(spark, data_dir)
    )


def matrix_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square the weight matrix to get the two-hop path weights."""
    return matrix.square(_weights(spark, data_dir))


def matrix_vector_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the weight matrix by the stored score vector."""
    scores = load_table(spark, data_dir, "score_vector")
    return matrix.multiply_vector(_weights(spark, data_dir), scores).withColumnRenamed(
        "asin", "row_id"
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each column of the weight matrix to sum to 1."""
    return matrix.normalize(_weights(spark, data_dir), "col")


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each row of the weight matrix to sum to 1."""
    return matrix.normalize(_weights(spark, data_dir), "row")


def normalize_sum_of_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each row of the weight matrix by its sum of squares."""
    return matrix.normalize_by_squares(_weights(spark, data_dir), "row")


def matrix_adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an adjacency list for each row and each column of the flow matrix."""
    return _union_both_axes(matrix.adjacency_lists, _load_flow_matrix(spark, data_dir))


def matrix_adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the flow matrix's adjacency lists at 100 entries per page to support rows of any length."""
    return _union_both_axes(matrix.adjacency_pages, _load_flow_matrix(spark, data_dir))


def matrix_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weight matrix as TSV and read it back."""
    path = scratch_path(spark, "matrix")
    write_delimited(_weights(spark, data_dir), path)
    return read_delimited(spark, path, schemas.MATRIX)


def dense_adjacency_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each seed product's dense adjacency row over all indexed vertices, including zeros and self-loops."""
    seed_ids = crawl.start_ids(load_table(spark, data_dir, "start_urls"))
    return dense.dense_adjacency_rows(
        load_table(spark, data_dir, "graph_edges"), seed_ids
    )


def dense_dot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix of dot products between all pairs of embedding dimensions."""
    return dense.gram_matrix(load_table(spark, data_dir, "embeddings"), "embedding")


def dense_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dense matrix product of the embeddings and the per-label centroids."""
    vectors = load_table(spark, data_dir, "embeddings").dropna(subset="embedding")
    centroids = dense.mean_vectors(vectors, "embedding", "label").toDF(
        "col_no", "values"
    )
    product = dense.dense_product(
        vectors.selectExpr("vec_id AS row_no", "embedding AS values"), centroids
    )
    return product.toDF("vec_id", "label", "val")


def _union_both_axes(transform, matrix_df: DataFrame) -> DataFrame:
    rows, columns = (
        transform(matrix_df, axis).select(lit(axis).alias("axis"), "*")
        for axis in ("row", "col")
    )
    return rows.union(columns)


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "weight_matrix")


def _load_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flow_matrix")
