"""Whitening of embeddings by shifted CholeskyQR.

The centred rows are orthogonalised in several passes over the data.  Each
pass adds up a Gram matrix on the executors, and the inverse of its Cholesky
factor is applied in the next by triangular solves.  The product of all
factors is the R of a QR decomposition, as exact as one made in a single
place; its singular vectors are the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .tables import read_table

COMPONENTS = 8
#: Passes end once the orthogonalised rows are this close to orthonormal.
CLOSE = 1e-13
MOST_PASSES = 6
ROUNDING = np.finfo(float).eps / 2
#: Components with a smaller share of the largest variance are rounding errors.
SMALLEST = 1e-20


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors had these ``sums``; components are columns of ``axes``, by falling variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return centred(rows, self.n, self.sums) @ (self.axes / np.sqrt(self.variances))


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; its whole part goes first, so that large equal values cancel without loss."""
    whole = sums // n
    return (rows - whole) - (sums - whole * n) / n


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` without those that are null, empty, hold a null or non-finite entry, or have another length than most."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    good = vectors.where(finite & (F.size(column) > 0))
    length = good.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return good.where(F.size(column) == (length["length"] if length else 0))


def added(vectors: DataFrame, column: str, amounts: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``amounts`` (an array whose shape depends on the dimensions only) over blocks of vectors; None without vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = amounts(matrix(batch, column)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "amount"])

    parts = vectors.select(column).mapInArrow(run, f"place long, amount {kind}")
    sums = parts.groupBy("place").agg(F.sum("amount").alias("amount")).orderBy("place").collect()
    return np.array([row["amount"] for row in sums]) if sums else None


def gram(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows


def shifted_factor(g: np.ndarray, n: int, always: bool) -> np.ndarray:
    """Upper Cholesky factor of a Gram matrix, moved away from singular ones by a shift where needed."""
    d = len(g)
    shift = 11 * (n * d + d * (d + 1)) * ROUNDING * np.linalg.norm(g, 2)
    if not always:
        try:
            return np.linalg.cholesky(g).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(g + max(shift, np.finfo(float).tiny) * np.eye(d)).T


def fit(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of all ``vectors`` (see ``usable``); None without any variance."""
    kind = "long" if vectors.schema[column].dataType.elementType.typeName() in ("long", "integer") else "double"
    counted = added(vectors, column, lambda rows: np.append(rows.sum(axis=0), len(rows)), kind)
    if counted is None:
        return None
    n, sums = int(counted[-1]), counted[:-1]
    factor = np.eye(len(sums))
    for turn in range(MOST_PASSES):
        before = factor
        g = added(vectors, column, lambda rows: gram(np.linalg.solve(before.T, centred(rows, n, sums).T).T), "double")
        g = g.reshape(len(sums), -1)
        if not g.any():
            return None
        factor = shifted_factor(g, n, always=turn == 0) @ before
        if turn and np.abs(g - np.eye(len(g))).max() < CLOSE * len(g):
            break
    _, stretch, axes = np.linalg.svd(factor)
    variances = stretch**2 / n
    k = min(components, int(np.sum(variances > SMALLEST * variances[0])))
    return Whitening(n, sums, axes[:k].T, variances[:k], float(variances.sum()))


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """Largest difference between the covariance of all whitened vectors and the identity."""
    k = len(model.variances)
    covariance = added(vectors, column, lambda rows: gram(model(rows)), "double").reshape(k, k) / model.n
    return float(np.abs(covariance - np.eye(k)).max())


def whitened(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, an array with one value for each component, instead of ``column``."""
    names = [c for c in vectors.columns if c not in (column, "whitened")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = model(matrix(batch, column))
                lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())
                yield pa.RecordBatch.from_arrays([*map(batch.column, names), lists], [*names, "whitened"])

    return vectors.select(*names, column).mapInArrow(run, vectors.select(*names).schema.add("whitened", ArrayType(DoubleType())))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each usable vector of ``embeddings`` and each of its first components.

    Entries are put on a grid of 1/1024 first, so that sums and ``deviation``,
    the squared distance from the mean times the squared number of vectors,
    are exact; a deviation beyond 64 bits is null.  Components without variance
    are left out, and so is everything if no vector differs from another.
    """
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("long") + 100000)
    points = usable(vectors, "embedding").select("vec_id", grid.alias("point"))
    model = fit(points, "point")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    apart = F.zip_with("point", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    error = identity_error(points, "point", model)
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    rows = whitened(points.withColumn("deviation", deviation), "point", model)
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
