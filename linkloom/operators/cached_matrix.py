"""A sparse matrix that is partitioned once and cached for repeated matrix-vector multiplication.

Each multiplication reads its input once and leaves the result co-partitioned with the matrix. Several
multiplications therefore chain into a single query plan that grows linearly, with one shuffle each.
"""

from __future__ import annotations

from collections.abc import Collection
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.operators.skew import HotKeys
from linkloom.session import (
    CODEGEN_ID_IN_CLASS_NAME,
    aligned_partitions,
    use_session_default,
)


class CachedMatrix:
    """Context manager that caches a sparse matrix. Materialize results before exiting the context.

    Each of ``ids`` gets an extra diagonal cell with a null weight. It does not contribute to a product,
    but preserves the id's row, including any pass-through columns.
    The cache retains its lineage, so Spark can recompute partitions after an executor loss.
    """

    def __init__(
        self,
        matrix: DataFrame,
        num_cells: int,
        hot_columns: HotKeys,
        ids: DataFrame | None = None,
    ):
        self._hot = hot_columns
        self._keys = hot_columns.join_keys("asin")
        self._tasks = aligned_partitions(matrix.sparkSession, num_cells)
        by_source = matrix.selectExpr("col_id AS asin", "row_id", "val AS weight")
        if ids is not None:
            by_source = by_source.union(ids.selectExpr("asin", "asin", "NULL"))
        self._cells = hot_columns.salt_left(by_source, "asin").repartition(
            self._tasks, *self._keys
        )

    def __enter__(self) -> CachedMatrix:
        with ExitStack() as cleanup:
            cleanup.enter_context(
                use_session_default(self._cells.sparkSession, CODEGEN_ID_IN_CLASS_NAME)
            )
            cleanup.callback(self._cells.unpersist)
            # Populate the cache eagerly, or each multiplication in the first plan would trigger a job to do so.
            self._cells.persist().write.format("noop").mode("append").save()
            self._cleanup = cleanup.pop_all()
        return self

    def __exit__(self, *error) -> None:
        self._cleanup.close()

    def carry(self, df: DataFrame) -> DataFrame:
        """Propagate each row to every target in the matrix column of its ``asin``, adding the cell's ``weight``."""
        df = self._hot.salt_right(df, "asin").repartition(self._tasks, *self._keys)
        joined = self._cells.join(df.hint("shuffle_hash"), self._keys)
        return joined.drop(*self._keys).withColumnRenamed("row_id", "asin")

    def times(
        self, vectors: DataFrame, columns: Collection[str] = ("val",)
    ) -> DataFrame:
        """Return ``vectors`` with each of ``columns`` replaced by its product with the matrix."""
        agg_exprs = (
            (
                f"sum(weight * {name}) AS {name}"
                if name in columns
                else f"max(if(weight IS NULL, {name}, NULL)) AS {name}"
            )
            for name in vectors.columns
            if name != "asin"
        )
        return self.carry(vectors).groupBy("asin").agg(*map(expr, agg_exprs))
