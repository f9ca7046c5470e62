"""Hash-grid (shares) star join for dimensions too large to broadcast.

The fact table is cut into a grid with one axis per dimension. A fact row goes to the
single cell given by the hashes of its dimension keys; a dimension row is copied to
every cell of its slice, i.e. once per combination of the other axes. Each cell then
joins locally. Every table is shuffled exactly once (on the cell), instead of the fact
being re-shuffled for every dimension as a chain of sort-merge joins would do, and a
hot key of one dimension is spread over the cells of the other axes.

The grid shape never changes the result: it is the same set of rows as the plain
chain of inner joins. Cost: dimension ``i`` is copied ``prod(shares) / shares[i]`` times,
so give larger axes to larger dimensions. Co-partitioned cell joins need
``spark.sql.requireAllClusterKeysForCoPartition=false`` (set by ``build_session``) and
at least ``spark.sql.shuffle.partitions`` partitions (the planner re-shuffles a smaller
partitioning); without either the result is the same but each join shuffles again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

_CELL = "_cell"


def _coordinate(key: Column, share: int, axis: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(axis), key), F.lit(share)).cast("int")


def _strides(shares: Sequence[int]) -> list[int]:
    strides, acc = [], 1
    for s in reversed(shares):
        strides.append(acc)
        acc *= s
    return list(reversed(strides))


def grid_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]], shares: Sequence[int]) -> DataFrame:
    """Inner-join ``fact`` to each ``(dimension, key)`` through a grid of ``shares`` cells per axis.

    Each dimension must hold one row per key; its non-key columns are appended.
    """
    if len(dims) != len(shares) or any(int(s) < 1 for s in shares):
        raise ValueError("one positive share per dimension is required")
    shares = [int(s) for s in shares]
    strides = _strides(shares)
    n_cells = 1
    for s in shares:
        n_cells *= s

    cell = F.lit(0)
    for axis, ((_, key), share) in enumerate(zip(dims, shares)):
        cell = cell + _coordinate(F.col(key), share, axis) * F.lit(strides[axis])
    n_parts = max(n_cells, int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    out = fact.withColumn(_CELL, cell.cast("int")).repartition(n_parts, _CELL)

    for axis, (dim, key) in enumerate(dims):
        others = [m for m in range(len(shares)) if m != axis]
        copies = n_cells // shares[axis]
        j = F.col("_copy")
        offset = F.lit(0)
        rest = copies
        for m in others:
            rest //= shares[m]
            digit = F.floor(j / F.lit(rest)) % F.lit(shares[m]) if rest > 1 else j % F.lit(shares[m])
            offset = offset + digit * F.lit(strides[m])
        placed = (dim.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
                     .withColumn(_CELL, (_coordinate(F.col(key), shares[axis], axis) * F.lit(strides[axis])
                                         + offset).cast("int"))
                     .drop("_copy")
                     .repartition(n_parts, _CELL))
        # Spark's size estimate leaves the copies out, so it might broadcast a dimension that outgrows the driver.
        out = out.join(placed.hint("merge"), [_CELL, key], "inner")
    return out.drop(_CELL)


def square_shares(n_cells: int) -> tuple[int, int]:
    """A two-axis grid with at least ``n_cells`` cells, as square as possible."""
    rows = max(int(math.ceil(math.sqrt(max(n_cells, 1)))), 1)
    return rows, max(int(math.ceil(n_cells / rows)), 1)
