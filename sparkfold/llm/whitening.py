"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix X that stays in Spark. Each pass adds up the
Gram matrix of its rows, takes the Cholesky factor, and solves the rows against it, which
turns the columns orthogonal. The first factor alone is inexact when X is close to losing
rank, so the passes repeat on the solved rows; a small shift keeps every factor defined. The
product of all factors is R of X = QR, and its singular values and vectors are those of X.
Squaring X itself would lose half of the digits.

Vectors are taken in fixed point: their sums are exact, so the centre is the same however
Spark deals out the rows, and the rows are centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.llm.columns import boxed, unboxed
from sparkfold.llm.saved import saved
from sparkfold.llm.vectors import is_usable, matrix, summed, usual_length
from sparkfold.tables import read_table

LARGEST = 2**45  # of a fixed-point entry, so that a batch's sums fit in 64 bits
MAX_PASSES = 6
NO_VARIANCE = 1e-9  # a component's deviation as a share of the largest one's, under which it is rounding


class Whitener(NamedTuple):
    """Rows and their exact sums; a column of ``directions`` and an ``explained`` share per component."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def fixed_point(vectors: DataFrame, vector: str, scale: int, offset: int = 0) -> DataFrame:
    """Rows with usable vectors, every entry c as the integer floor(scale * c) + offset.

    Null and empty vectors, those with null or non-finite entries, and those with entries too
    large for the fixed point are left out.
    """
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset)
    return (vectors.where(is_usable(F.col(vector), (LARGEST - abs(offset)) / scale))
                   .withColumn(vector, whole))


def _exact_sums(vectors: DataFrame, vector: str, length: int) -> tuple[int, np.ndarray]:
    def batch_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = matrix(batch.column(0), length).sum(0)
            yield pa.RecordBatch.from_pydict({"entry": np.arange(length), "total": sums,
                                              "n": np.full(length, batch.num_rows)})

    totals = (vectors.select(vector).mapInArrow(batch_sums, "entry long, total long, n long").groupBy("entry")
                     .agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)"))).orderBy("entry").collect())
    return totals[0][1], np.array([int(t[2]) for t in totals], object)


def numerators(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * rows - sums``, exact: n times the centred rows. Python integers where 64 bits do not suffice."""
    largest = max(int(np.abs(rows).max(initial=0)) * n, max(map(abs, sums.tolist())))
    kind = np.int64 if largest < 2**62 else object
    return rows.astype(kind) * n - sums.astype(kind)


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (numerators(rows, n, sums) / n).astype(float)


def solved(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The solution Q of Q @ upper = rows for a triangular factor, column by column."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def fit_whitener(vectors: DataFrame, vector: str = "embedding", components: int = 32) -> Whitener | None:
    """Fit on integer vectors (see ``fixed_point``); those of another length than most have no part.

    Components are numbered by falling variance; directions without variance are no components,
    so there may be fewer than asked for. None without rows.
    """
    length = usual_length(vectors, vector)
    if not length:
        return None
    vectors = vectors.where(F.size(vector) == length)
    n, sums = _exact_sums(vectors, vector, length)

    factors = []
    for _ in range(MAX_PASSES):
        def gram(rows: np.ndarray, factors: tuple[np.ndarray, ...] = tuple(factors)) -> np.ndarray:
            rows = centred(rows, n, sums)
            for upper in factors:
                rows = solved(rows, upper)
            return rows.T @ rows

        product = summed(vectors, vector, length, (length, length), gram)
        values, axes = np.linalg.eigh(product)
        # The columns are orthogonal once each direction has about full length, or none at all.
        if factors and ((values > 0.5) | (values < 1e-12)).all() or not product.any():
            break
        shift = 11 * (n * length + length * (length + 1)) * np.finfo(float).eps * values[-1]
        factors.append(np.linalg.cholesky(product + shift * np.eye(length)).T)
    r = (axes * np.sqrt(np.maximum(values, 0))) @ axes.T  # what the last pass left of the rows' own lengths
    for upper in reversed(factors):
        r = r @ upper
    _, deviations, directions = np.linalg.svd(r)
    kept = deviations[:components]
    kept = kept[kept > NO_VARIANCE * deviations[0]]
    directions = directions[:len(kept)].T
    signs = np.sign(directions[np.abs(directions).argmax(0), np.arange(len(kept))])
    directions = directions * signs / kept * np.sqrt(n)
    explained = kept**2 / max((deviations**2).sum(), np.finfo(float).tiny)

    def whitened_gram(rows: np.ndarray) -> np.ndarray:
        rows = centred(rows, n, sums) @ directions
        return rows.T @ rows / n

    covariance = summed(vectors, vector, length, (len(kept), len(kept)), whitened_gram) if len(kept) else np.zeros((0, 0))
    return Whitener(n, sums, directions, explained,
                    float(np.abs(covariance - np.eye(len(kept))).max(initial=0)))


def _whitened_column(whitener: Whitener):
    """Per vector its whitened components, and the exact sum of its squared numerators."""
    n, sums, directions = whitener.n, whitener.sums, whitener.directions
    length, width = directions.shape

    @F.arrow_udf("whitened array<double>, deviation long")
    def whitened(column: pa.Array) -> pa.Array:
        exact = numerators(matrix(column, length), n, sums)
        if length * int(np.abs(exact).max(initial=0)) ** 2 >= 2**63:
            exact = exact.astype(object)
        deviation = [d if d < 2**63 else None for d in (exact**2).sum(1).tolist()]
        parts = (exact / n).astype(float) @ directions
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * width, pa.int32()), parts.ravel())
        return pa.StructArray.from_arrays([lists, pa.array(deviation, pa.int64())], ["whitened", "deviation"])
    return whitened


def whiten(vectors: DataFrame, whitener: Whitener, vector: str = "embedding") -> DataFrame:
    """Rows with ``whitened``, one number per component, and ``deviation``.

    ``deviation`` is the exact squared distance from the centre, times the squared number of
    rows; null where that passes 64 bits. Vectors of another length than the fitted ones are
    left out. Input columns with the names of results are replaced.
    """
    rows = boxed(vectors.where(F.size(vector) == len(whitener.sums)), v=F.col(vector))
    rows = rows.withColumn("w", _whitened_column(whitener)("v"))
    return unboxed(rows, vectors.columns, {"whitened": F.col("w.whitened"), "deviation": F.col("w.deviation")})


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """One row per embedding and component, with the component's share of the variance."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    vectors = saved(fixed_point(vectors, "embedding", scale=64, offset=1_000_000), "fixed_point")
    whitener = fit_whitener(vectors)
    if whitener is None or not len(whitener.explained):
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                "identity_error double")
    rows = whiten(vectors, whitener).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*map(F.lit, whitener.explained.tolist()))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(whitener.n).cast("long").alias("n"),
                       "deviation", "whitened", F.get(shares, "at").alias("explained"),
                       F.lit(whitener.identity_error).alias("identity_error"))
