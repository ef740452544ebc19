"""Whitening of vectors with Spark's distributed block matrices.

The vectors, minus their mean, become the rows of a matrix kept in blocks. Its
transpose times itself is the scatter matrix, small enough for one machine to
find its eigenvectors. The rows times the whitening matrix have unit variance
and no correlation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators.ranking import numbered

ROWS_PER_BLOCK = 1024
# Blocks that one task multiplies and adds up.
BLOCKS_PER_TASK = 32
# Directions whose variance is below this part of the largest are rounding errors.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What was learned from the vectors; the components go by falling variance."""
    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def matrix(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def _centred_rows(rows: DataFrame, count: int, sums: list[int], per_block: int | None = None) -> BlockMatrix:
    """Rows of ``row`` (numbers from 0) and ``x`` as a matrix, less the mean."""
    mean = F.lit([float(s / count) for s in sums])
    centred = F.zip_with(F.col("x").cast("array<double>"), mean, lambda x, m: x - m)
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(centred).alias("vector")), "vector")
    # Every product reads the blocks several times.
    return IndexedRowMatrix(vectors, 0, len(sums)).toBlockMatrix(per_block or ROWS_PER_BLOCK, len(sums)).persist(StorageLevel.MEMORY_AND_DISK)


def _product(left: BlockMatrix, right: BlockMatrix) -> BlockMatrix:
    """``left`` times ``right``. What lies between them is cut, so that no task
    gets all blocks of a long inner dimension; Spark offers that on the JVM only."""
    splits = math.ceil(left.numColBlocks / BLOCKS_PER_TASK)
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _small_matrix(spark: SparkSession, values: np.ndarray) -> BlockMatrix:
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(values)], "row long, x array<double>")
    return _centred_rows(rows, 1, [0] * values.shape[1], len(values))


def _scatter(rows: BlockMatrix) -> np.ndarray:
    return _product(rows.transpose(), rows).toLocalMatrix().toArray()


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn from ``x``, arrays of whole numbers of one length without nulls.

    Equal vectors count as often as they occur. Directions without variance
    are left out, so there may be fewer than ``components``; None if there
    are no vectors.
    """
    rows = numbered(vectors.select("x"), "row")
    sums = [r[1] for r in rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()]
    if not sums:
        return None
    count = rows.count()
    matrix = _centred_rows(rows, count, sums)
    values, directions = np.linalg.eigh(_scatter(matrix) / count)
    falling = np.argsort(-values)[:components]
    kept = falling[values[falling] > LEAST_VARIANCE * values.max()] if values.max() > 0 else falling[:0]
    found = Whitening(count, sums, directions[:, kept], values[kept], float(values.clip(0).sum()), 0.0)
    if not len(kept):
        return found
    whitened = _scatter(_product(matrix, _small_matrix(rows.sparkSession, found.matrix))) / count
    error = float(np.abs(whitened - np.eye(len(kept))).max())
    return Whitening(count, sums, found.components, found.variances, found.total_variance, error)


def whiten(vectors: DataFrame, learned: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``: their ``x``, less the mean, along each
    component in units of its standard deviation."""
    rows = numbered(vectors, "row")
    if not len(learned.variances):
        return rows.withColumn("whitened", F.array().cast("array<double>")).drop("row")
    product = _product(_centred_rows(rows, learned.count, learned.sums), _small_matrix(rows.sparkSession, learned.matrix))
    projected = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = projected.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))
    return rows.join(projected, "row").drop("row")


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and holds only finite numbers."""
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def squared_deviation(x: str, learned: Whitening):
    """The sum of ``(count * x - sums)`` squared, exactly; null if no long can hold it."""
    gaps = F.zip_with(x, F.lit(learned.sums), lambda v, s: F.try_subtract(F.try_multiply(v, F.lit(learned.count)), s))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: F.try_add(total, F.try_multiply(gap, gap)))
