"""Columns of vectors: which rows can be used, and their entries as numpy matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def is_usable(vector: Column, below: float = float("inf")) -> Column:
    """Whether a vector is not null, not empty, and all its entries are numbers under ``below`` in size."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < below)), F.lit(False))


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The most frequent length of the vectors, the least one in a tie; 0 without rows."""
    found = (vectors.groupBy(F.size(vector).alias("length")).count()
                    .orderBy(F.desc("count"), "length").first())
    return found.length if found else 0


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """One row per vector of a column without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def summed(vectors: DataFrame, vector: str, length: int, shape: tuple[int, ...],
           of_batch: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of_batch`` over all batches of the vectors.

    Every task sends one row per cell of its own sum, and Spark adds these up cell by cell, so
    the driver gets ``shape`` cells whatever the number of tasks.
    """
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += of_batch(matrix(batch.column(0), length))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    out = np.zeros(int(np.prod(shape)))
    rows = vectors.select(vector).mapInArrow(cells, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    for cell, value in rows.collect():
        out[cell] = value
    return out.reshape(shape)
