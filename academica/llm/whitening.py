"""Whitening of embedding vectors: uncorrelated directions of unit variance.

Each partition reduces its centred vectors, block by block, to the triangle of their
QR factorisation; triangles are stacked and reduced again until one is left.  Its
singular values and right vectors (see ``bidiagonal``) give the directions, without
ever forming the covariance, which would lose half the digits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.llm.bidiagonal import principal_directions
from academica.llm.tables import partitions_of, read
from academica.llm.vectors import matrix, summed, whole_vectors
from academica.session import checkpoint_root

BLOCK = 4096


def _column_sums(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(length + 1, np.int64)
        for batch in batches:
            sums += np.r_[batch.num_rows, matrix(batch["x"], length).sum(0, dtype=np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array([sums])], names=["sums"])
    return run


def _triangles(length: int, mean: np.ndarray | None):
    """Rows of a partition to one triangle; with no ``mean``, triangles to one triangle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((length, length))
        for batch in batches:
            rows = (matrix(batch["triangle"], length) if mean is None
                    else matrix(batch["x"], length) - mean)
            for i in range(0, len(rows), BLOCK):
                triangle = np.linalg.qr(np.vstack([triangle, rows[i:i + BLOCK]]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([triangle.ravel()])], names=["triangle"])
    return run


def triangle_of(vectors: DataFrame, length: int, mean: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all centred vectors ``x``."""
    schema = "triangle array<double>"
    triangles = vectors.select("x").mapInArrow(_triangles(length, mean), schema)
    for parts in (math.isqrt(partitions_of(vectors.sparkSession)) + 1, 1):
        triangles = triangles.repartition(parts).mapInArrow(_triangles(length, None), schema)
    rows = triangles.collect()                       # one triangle, whatever the number of vectors
    return np.array(rows[0][0]).reshape(length, length) if rows else np.zeros((length, length))


def _projected(length: int, n: int, sums: list[int], weights: np.ndarray):
    """Whitened coordinates of each vector, and its exact squared distance from the mean times n squared."""
    mean = np.array(sums, float) / n
    whole = np.array(sums, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], length)
            largest = n * int(np.abs(x).max(initial=0)) + max(abs(s) for s in sums)
            if largest ** 2 * length < 1 << 63:
                away = ((n * x.astype(np.int64) - whole.astype(np.int64)) ** 2).sum(1).tolist()
            else:
                away = ((n * x.astype(object) - whole) ** 2).sum(1).tolist()
            white = (x - mean) @ weights
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in batch.schema.names if c != "x"),
                 pa.array([Decimal(a) for a in away], pa.decimal128(38, 0)), pa.array(list(white), pa.list_(pa.float64()))],
                names=[*(c for c in batch.schema.names if c != "x"), "deviation", "whitened"])
    return run


def _moments(count: int):
    """Sums of the whitened coordinates and of their products."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(count * (count + 1))
        for batch in batches:
            white = matrix(batch["whitened"], count)
            sums += np.r_[white.sum(0), (white.T @ white).ravel()]
        yield pa.RecordBatch.from_arrays([pa.array([sums])], names=["sums"])
    return run


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error), one row per usable vector.

    Components become x = floor(256 * component).  Mean and covariance are those of the
    distinct x vectors, ``n`` of them, so repeated vectors weigh once.  ``whitened`` and
    ``explained`` are lists, one entry for each of the first ``components`` directions by
    falling variance: the centred vector's coordinate in units of its standard
    deviation, and the direction's share of the variance.  ``deviation`` DECIMAL is the squared
    distance from the mean, times n squared, exact.  ``identity_error`` is the largest
    difference between the covariance of the whitened vectors and the identity.

    Unusable vectors are dropped (see ``whole_vectors``).  Directions without variance
    are left out, so lists are empty where all vectors are equal.  Rows that repeat a
    vec_id stay as they are.  An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    rows, length = whole_vectors(embeddings.select("vec_id", "embedding"))
    # Read three times below: written once to the shared folder.
    checkpoint_root(spark)
    distinct = rows.select("x").distinct().checkpoint()
    n, *sums = summed(distinct.mapInArrow(_column_sums(length), "sums array<long>"), "sums", length + 1)
    if not n:
        return spark.createDataFrame([], f"vec_id {dict(rows.dtypes)['vec_id']}, n long, deviation decimal(38,0), "
                                         "whitened array<double>, explained array<double>, identity_error double")
    squares, directions, total = principal_directions(
        triangle_of(distinct, length, np.array(sums, float) / n), components)
    project = _projected(length, n, sums, directions / np.sqrt(squares / n))
    added = "deviation decimal(38,0), whitened array<double>"
    error, count = 0.0, len(squares)
    if count:
        moments = np.array(summed(distinct.mapInArrow(project, added).mapInArrow(_moments(count), "sums array<double>"),
                                  "sums", count * (count + 1))) / n
        covariance = moments[count:].reshape(count, count) - np.outer(moments[:count], moments[:count])
        error = float(np.abs(covariance - np.eye(count)).max())
    explained = F.array(*[F.lit(float(s / total)) for s in squares]).cast("array<double>")
    return (rows.mapInArrow(project, f"vec_id {dict(rows.dtypes)['vec_id']}, {added}")
            .select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
                    F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of all embeddings of a table folder, one row per vector and direction.

    ``deviation`` is NULL where it exceeds a BIGINT.
    """
    white = whiten(read(spark, folder, "embeddings"))
    return (white.select("*", F.posexplode("whitened").alias("at", "coordinate"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), "n",
                    F.col("deviation").try_cast("long").alias("deviation"), F.col("coordinate").alias("whitened"),
                    F.col("explained")[F.col("at")].alias("explained"), "identity_error"))
