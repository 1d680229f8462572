"""Whitened embeddings: the leading principal components, each scaled to unit variance and free of correlation.

Vectors are kept as fixed-point numbers, so sums over any number of rows are exact and do not
depend on how the rows are spread. The centred rows form a distributed block matrix. Its
transpose times itself gives the scatter matrix, added up over many tasks; that small matrix
is decomposed on the driver; and the block matrix times the whitening matrix gives the
projected rows. Driver memory depends on the vectors' length alone.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import saved

#: A vector entry c is kept as floor(SCALE * c) + OFFSET, at most LARGEST in size.
SCALE, OFFSET, LARGEST = 1024, 100_000, 1 << 40
#: Most bytes in one block of the matrix, and most columns.
BLOCK_BYTES, BLOCK_COLUMNS = 16 << 20, 1024
#: Components with less than this share of the largest variance are rounding noise.
NOISE = 1e-11

SCHEMA = "id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


def fixed_point(vector: Column) -> Column:
    """The vector's entries as whole numbers; null if it is null, empty, or has a null, infinite or NaN entry."""
    entry = lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(F.greatest(F.lit(-1e15), F.least(F.lit(1e15), SCALE * c))) + OFFSET))
    known = lambda c: F.coalesce(F.abs(c) < F.lit(math.inf), F.lit(False))  # NaN counts as the largest number
    return F.when(F.forall(vector, known) & (F.size(vector) > 0), F.transform(vector, entry))


def _numbered(vectors: DataFrame) -> DataFrame:
    """``vectors`` stored with a ``row`` number, 0 to n - 1 without gaps."""
    table = saved(vectors.withColumn("at", F.monotonically_increasing_id()), "whitening-rows")
    part = F.shiftright("at", 33)
    sizes = {r["part"]: r["count"] for r in table.groupBy(part.alias("part")).count().collect()}  # one number per task
    before = np.cumsum([0] + [sizes.get(i, 0) for i in range(max(sizes) + 1)]).tolist()
    base = F.element_at(F.lit(before).cast("array<long>"), (part + 1).cast("int"))
    return table.withColumn("row", base + F.col("at").bitwiseAND((1 << 33) - 1)).drop("at")


def _block_matrix(rows: DataFrame, n: int, length: int) -> BlockMatrix:
    """(row, centred array) rows as a block matrix with some blocks for every core, or larger ones of bounded size."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector("centred").alias("v")), "v")
    columns = min(length, BLOCK_COLUMNS)
    for_cores = math.ceil(n / (4 * rows.sparkSession.sparkContext.defaultParallelism))
    height = max(1, min(max(for_cores, 256), BLOCK_BYTES // (8 * columns)))
    return IndexedRowMatrix(vectors, n, length).toBlockMatrix(height, columns)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself. Row blocks are dealt over many tasks, which add up their own products first."""
    tasks = 2 * matrix.blocks.context.defaultParallelism
    splits = max(1, min(tasks, math.ceil(matrix.numRows() / matrix.rowsPerBlock)))
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _projected(matrix: BlockMatrix, whitening: np.ndarray) -> DataFrame:
    """(row, whitened) of the matrix times a small local one."""
    height, width = matrix.colsPerBlock, whitening.shape[1]
    parts = [whitening[i : i + height] for i in range(0, len(whitening), height)]
    blocks = [((i, 0), Matrices.dense(*p.shape, p.ravel(order="F").tolist())) for i, p in enumerate(parts)]
    small = BlockMatrix(matrix.blocks.context.parallelize(blocks, 1), height, width, *whitening.shape)
    rows = matrix.multiply(small).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", rows._java_matrix_wrapper._java_model)
    return found.toDF("row", "v").select("row", vector_to_array("v").alias("whitened"))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """(id, n, deviation, whitened, explained, identity_error) for every row with a usable vector.

    With x the fixed-point vector, n the number of rows and S their sum: ``deviation`` is the
    sum of (n * x - S)^2, null if that exceeds a long; ``whitened`` the centred vector on the
    components of largest variance, each divided by its standard deviation; ``explained``
    these components' shares of the whole variance; ``identity_error`` the largest difference
    between the covariance of ``whitened`` and the identity matrix.

    Left out are rows whose vector is null, empty or holds null, infinite or NaN entries, and
    those whose vector is not of the commonest length (the longer one of equally common
    ones). Repeated rows count each time. Directions without variance are no components, so
    equal vectors, or a single one, get empty arrays and a null ``identity_error``.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), fixed_point(F.col(vector_col)).alias("x")).where("x IS NOT NULL")
    shape = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if shape is None:
        return spark.createDataFrame([], SCHEMA)
    length, n = shape
    table = _numbered(usable.where(F.size("x") == length))
    sums = table.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum")).collect()
    total = F.lit([r["sum"] for r in sorted(sums)]).cast("array<long>")

    off = F.zip_with("x", total, lambda x, s: n * x - s)
    matrix = _block_matrix(table.select("row", F.transform(off, lambda d: d / n).alias("centred")), n, length)
    covariance = _scatter(matrix) / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    real = variances > NOISE * max(variances[0], 0)
    variances, directions = variances[real], directions[:, real]

    squares = F.aggregate(off, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    rows = table.select("row", "id", squares.alias("deviation"))
    if not len(variances):
        empty = F.array().cast("array<double>")
        return rows.select("id", F.lit(n).cast("long").alias("n"), "deviation", empty.alias("whitened"), empty.alias("explained"), F.lit(None).cast("double").alias("identity_error"))
    rows = saved(rows.join(_projected(matrix, directions / np.sqrt(variances)), "row").drop("row"), "whitened")
    pairs = list(combinations_with_replacement(range(len(variances)), 2))
    spread = rows.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(spread, pairs))
    explained = F.lit((variances / np.trace(covariance)).tolist())
    return rows.select("id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(float(error)).alias("identity_error"))
