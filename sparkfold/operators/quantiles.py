"""Exact and approximate quantiles without gathering a column in one place.

``F.median`` and ``F.percentile`` keep every value of the group in one aggregation
buffer, which a global median over a very large table cannot afford. The exact median
here counts each distinct value first, orders these counts over partitions by range, and
ranks only the partition that holds the middle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from sparkfold.session import ensure_checkpoint_dir


def approx_quantiles(df: DataFrame, col: str, quantiles: Sequence[float], names: Sequence[str],
                     accuracy: int = 10000) -> DataFrame:
    """One row of approximate quantiles; each value is one of the input values."""
    q = F.percentile_approx(F.col(col), list(quantiles), accuracy).alias("_q")
    return df.agg(q).select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def exact_median(df: DataFrame, col: str, out: str = "median") -> DataFrame:
    """One-row DataFrame holding the exact median of ``col`` (mean of the two middle values).

    The distinct values with their counts are range-partitioned and written once. The driver
    sees one total per partition; only the partitions that hold the middle are ranked.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    counts = (df.select(F.col(col).alias("v")).where(F.col("v").isNotNull()).groupBy("v")
                .agg(F.count(F.lit(1)).alias("c")).repartitionByRange("v")
                .withColumn("part", F.spark_partition_id()).checkpoint())
    totals = counts.groupBy("part").agg(F.sum("c").alias("n"), F.min("v").alias("lo")).orderBy("lo").collect()
    n, below, starts = sum(t.n for t in totals), 0, []
    ranks = ((n + 1) // 2, n // 2 + 1)  # 1-based ranks of the two middle values
    for t in totals:
        if any(below < rank <= below + t.n for rank in ranks):
            starts.append((t.part, below))
        below += t.n
    middle = spark.createDataFrame(starts, "part int, below long")
    w = Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.join(F.broadcast(middle), "part").withColumn("last", F.col("below") + F.sum("c").over(w))
                    .withColumn("first", F.col("last") - F.col("c") + 1))

    def at(rank: int):
        return F.min(F.when((F.col("first") <= rank) & (F.col("last") >= rank), F.col("v")))

    return ranked.agg(((at(ranks[0]) + at(ranks[1])) / 2).cast("double").alias(out))
