"""Whitening of embeddings: principal components scaled to unit variance, with distributed block matrices.

Vectors are put on a fixed-point grid, so equal ones are found exactly and sums have no rounding. The
covariance counts each distinct vector once, so copies do not bend the axes. Centred rows form a
``BlockMatrix``; its transpose times itself is the scatter, whose eigenvectors are small enough to find
locally, and another block product projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import table
from strata.operators.dimensional import assign_surrogate_key

BLOCK_VALUES = 2**18  # numbers in a block of rows: 2 MB
BLOCKS_PER_TASK = 16
# Components are held exactly by a double up to here; larger ones count as this.
LARGEST = 2**53
# Shares of the variance below this are rounding: such a component is constant.
NO_VARIANCE = 1e-12

RESULT = ("component int, n long, deviation long, whitened double, explained double, identity_error double")


def _product(left: BlockMatrix, right: BlockMatrix, inner_blocks: int) -> BlockMatrix:
    """``left`` times ``right``, the sum over inner blocks spread over tasks that hold a few each."""
    tasks = -(-inner_blocks // BLOCKS_PER_TASK)
    java = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(java, left.rowsPerBlock, right.colsPerBlock)


def _as_array(matrix: BlockMatrix) -> np.ndarray:
    return matrix.toLocalMatrix().toArray()


def whiten_vectors(
    vectors: DataFrame,
    components: int = 16,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 64,
    shift: int = 1_000_000,
) -> DataFrame:
    """One row per vector and leading component: ``<id_col>, component, n, deviation, whitened, explained,
    identity_error``.

    A vector component c becomes the integer x = floor(scale * c) + shift. ``n`` counts the distinct x
    vectors, over which mean and covariance are taken. ``deviation`` is the squared distance of n * x
    from the sum of those vectors, null where it exceeds a long. ``whitened`` is the centred vector along
    the unit eigenvector, over the square root of its eigenvalue; ``explained`` the eigenvalue's
    share of the variance; ``identity_error`` how far the covariance of the whitened vectors is from
    the identity. Eigenvectors are numbered from 1 by falling eigenvalue.

    Vectors that are null, or hold null or non-finite components, are left out. Repeated ids and
    vectors keep their rows. Shorter vectors, empty ones too, count as padded with zeros. Along a component without
    variance ``whitened`` is null. Without any vector the result is empty.
    """
    spark, sc = vectors.sparkSession, vectors.sparkSession.sparkContext
    id_type = vectors.schema[id_col].dataType.simpleString()
    sound = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))

    def on_grid(c: Column) -> Column:
        value = F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), c.cast("double") * scale)))
        return value.cast("long") + shift

    kept = vectors.where(sound).select(F.col(id_col).alias("id"), F.transform(vector_col, on_grid).alias("x"))
    size = kept.agg(F.max(F.size("x"))).first()[0]
    if not size:
        return spark.createDataFrame([], f"{id_col} {id_type}, {RESULT}")
    padding = F.array_repeat(F.lit(shift).cast("long"), size - F.size("x"))
    kept = kept.select("id", F.when(F.size("x") < size, F.concat("x", padding)).otherwise(F.col("x")).alias("x"))
    placed = assign_surrogate_key(kept, "row", [F.xxhash64("id", "x")])
    fit = assign_surrogate_key(placed.select("x").distinct(), "row", [F.xxhash64("x")])
    n, *sums = fit.agg(F.count("*"), *[F.sum(F.get("x", F.lit(i)).cast("decimal(20,0)")) for i in range(size)]).first()
    sums = [int(s) for s in sums]

    # The mean as a whole number and a rest, so that centring loses no digits.
    whole, rest = F.lit([s // n for s in sums]).cast("array<long>"), F.lit([s % n / n for s in sums])
    centred = F.zip_with(F.zip_with("x", whole, lambda x, m: x - m), rest, lambda x, r: x - r)
    rows_per_block = max(1, BLOCK_VALUES // size)

    def blocks(rows: DataFrame, count: int) -> BlockMatrix:
        indexed = rows.select((F.col("row") - 1).alias("index"), array_to_vector(centred).alias("vector"))
        indexed = MLUtils.convertVectorColumnsFromML(indexed, "vector")
        return IndexedRowMatrix(indexed, count, size).toBlockMatrix(rows_per_block, size)

    fit_blocks = -(-n // rows_per_block)
    fit_matrix = blocks(fit, n)
    covariance = _as_array(_product(fit_matrix.transpose(), fit_matrix, fit_blocks)) / n
    values, axes = np.linalg.eigh(covariance)
    leading = np.argsort(-values, kind="stable")[:components]
    values, axes = np.maximum(values[leading], 0), axes[:, leading]
    trace = np.trace(covariance)
    varies = values > NO_VARIANCE * trace
    whitening = np.where(varies, axes / np.sqrt(np.where(varies, values, 1)), 0)
    k = len(leading)
    axes_block = Matrices.dense(size, k, whitening.ravel(order="F"))
    whitening_matrix = BlockMatrix(sc.parallelize([((0, 0), axes_block)], 1), size, k, size, k)

    projected = _product(fit_matrix, whitening_matrix, 1)
    spread = _as_array(_product(projected.transpose(), projected, fit_blocks)) / n
    error = float(np.abs(spread - np.eye(k))[np.ix_(varies, varies)].max()) if varies.any() else None

    total = placed.count()
    all_projected = _product(blocks(placed, total), whitening_matrix, 1).toIndexedRowMatrix()
    whitened = callMLlibFunc("getIndexedRows", all_projected._java_matrix_wrapper._java_model).select(
        (F.col("index") + 1).alias("row"), vector_to_array("vector").alias("y"))

    apart = F.zip_with("x", F.lit(sums).cast("array<decimal(38,0)>"), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s.try_cast("long")))
    squares = F.transform(apart, lambda v: F.try_multiply(v, v))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda a, v: F.try_add(a, v))
    explained = F.lit([float(v / trace) if trace else None for v in values]).cast("array<double>")
    has_variance = F.get(F.lit([bool(v) for v in varies]), F.col("i"))
    return placed.select("row", "id", deviation.alias("deviation")).join(whitened, "row").select(
        "id", "deviation", F.posexplode("y").alias("i", "value")
    ).select(
        F.col("id").alias(id_col), (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.when(has_variance, F.col("value")).alias("whitened"), F.get(explained, F.col("i")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whiten_vectors(table(spark, tables_dir, "embeddings"))
