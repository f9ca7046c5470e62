"""Dimension de-duplication, dimension lookups, top-k and ordered reports.

Everything here is a plain composition of DataFrame operators: aggregates get a
partial (map-side) phase, top-k plans as ``TakeOrderedAndProject`` and per-group
top-k as a window with a group limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     carry: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the one whose ``order`` columns are greatest.

    Columns compare left to right, strings in code-point order, nulls lowest; ``carry``
    columns come from the same row and break remaining ties. One aggregate with a
    partial phase, so a key repeated many times never gathers its rows in one place.
    """
    fields = list(order) + [c for c in carry if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields]))


def lookup(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
           bounded: bool = False, how: str = "inner") -> DataFrame:
    """Join a fact to a dimension with one row per key.

    ``bounded`` marks dimensions whose size is fixed by design (a handful of offers,
    territories or segments); those are broadcast. Any other dimension is left to the
    planner, which broadcasts it only when AQE measures it under the threshold and
    otherwise uses a sort-merge join with skew splitting.
    """
    return fact.join(F.broadcast(dim) if bounded else dim, on, how)


def spread_lookup(fact: DataFrame, dim: DataFrame, key: str, matches: Column | None = None,
                  parts: int = 16) -> DataFrame:
    """Left join to a dimension, with the rows of a frequent key dealt over ``parts`` tasks.

    The dimension is repeated once per part, so it should be much smaller than the fact. Spark's
    size estimate leaves the copies out, so the join is a sort-merge join by hint: a broadcast could
    outgrow the driver.
    ``matches`` narrows the match further, such as to a period; at most one row may match, and the
    other columns of both sides must have different names.
    """
    rows = fact.withColumn("_part", F.pmod(F.xxhash64(*fact.columns), F.lit(parts)).cast("int"))
    # Dealt by both columns, or Spark may keep a partitioning by the key alone.
    copies = (dim.withColumnRenamed(key, "_key")
                 .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).repartition("_key", "_copy")
                 .hint("merge"))
    same = (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_copy"))
    return rows.join(copies, same if matches is None else same & matches, "left").drop("_part", "_key", "_copy")


def drop_unknown(df: DataFrame, cols: Sequence[str], sentinel: str) -> DataFrame:
    """Drop rows whose attribute equals the 'unknown' label exactly."""
    cond = None
    for c in cols:
        keep = ~F.col(c).eqNullSafe(F.lit(sentinel))
        cond = keep if cond is None else cond & keep
    return df.where(cond) if cond is not None else df


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` (which must be total), numbered from 1.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every partition keeps its
    own best k and only those are merged, so no task sees more than k rows per input
    partition. The rank is numbered over those k rows.
    """
    k = max(int(k), 1)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    The rank filter lets Spark insert a ``WindowGroupLimit`` before the shuffle, so each
    partition sends at most k rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= max(int(k), 1)))


def argmax_per_group(df: DataFrame, groups: Sequence[str], score: str, label: str,
                     smaller_label_wins: bool = True) -> DataFrame:
    """Per group, the label with the largest score; ties go to the smaller label.

    Written as an aggregate of ``max(struct(score, -label))`` so it runs with a partial
    phase instead of a window over each group's rows.
    """
    tie = -F.col(label) if smaller_label_wins else F.col(label)
    best = F.max(F.struct(F.col(score).alias("s"), tie.alias("t"), F.col(label).alias("l")))
    return (df.groupBy(*groups).agg(best.alias("_b"))
              .select(*groups, F.col("_b.l").alias(label), F.col("_b.s").alias(score)))


def merge_single_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Fold one-row results with disjoint columns into one row, without a join.

    The rows are stacked (missing columns null) and folded with ``max``, which ignores
    the nulls; each input is a one-row aggregate, so this is a tiny final aggregate.
    """
    columns: list[str] = []
    for f in frames:
        columns.extend(c for c in f.columns if c not in columns)
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def group_totals(df: DataFrame, keys: Sequence[str], count: str | None = None,
                 sums: Sequence[str] = (), means: Sequence[str] = ()) -> DataFrame:
    """Per group: optional row count, sums and means (each mean is sum over non-null count)."""
    aggs = []
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    aggs += [F.sum(c).alias(c) for c in sums]
    aggs += [F.avg(c).alias(f"avg_{c}") for c in means]
    return df.groupBy(*keys).agg(*aggs)


def group_distinct(df: DataFrame, keys: Sequence[str], distinct: str, sums: Sequence[str] = (),
                   distinct_name: str | None = None) -> DataFrame:
    """Exact distinct count of one column with plain sums, per group.

    Grouped by (keys, distinct) first and then by keys, so both steps combine map-side
    and no expand of the input is needed.
    """
    inner = df.groupBy(*keys, distinct).agg(*[F.sum(c).alias(c) for c in sums])
    return inner.groupBy(*keys).agg(F.count(F.col(distinct)).alias(distinct_name or f"n_{distinct}"),
                                    *[F.sum(c).alias(c) for c in sums])


def sort_by(df: DataFrame, keys: Sequence[str], descending: bool = False) -> DataFrame:
    """Rows in ascending or descending order of ``keys`` (strings in code-point order), nulls last."""
    order = [F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order)
