"""Replaying a stored table as a stream: period by period, in order of arrival."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.session import list_subfolders, path_exists

PERIOD_DAYS = 28


def arrivals(rows: DataFrame, arrived_at: str, path: str, days: int = PERIOD_DAYS) -> Iterator[DataFrame]:
    """A stream over ``rows``, yielded once for every period of ``days`` that has just arrived.

    Rows are first written in a folder per period, with as many files as they fill. Each period's
    folder then moves to where the stream looks, so one run of the stream takes in one whole
    period. Periods depend on the clock only, never on the number of rows. A replay that was
    stopped goes on with the stream's checkpoint: the first yield is for what has arrived already.
    """
    spark = rows.sparkSession
    waiting, arrived = f"{path}/waiting", f"{path}/arrived"
    if not path_exists(spark, f"{waiting}/_SUCCESS"):
        seconds = F.coalesce(F.unix_seconds(F.col(arrived_at).cast("timestamp")), F.lit(0))
        number = F.lpad(F.floor(seconds / (days * 86400)).cast("string"), 6, "0")
        (rows.withColumn("period", number).repartition("period", F.pmod(F.xxhash64(*rows.columns), F.lit(16)))
             .write.partitionBy("period").mode("errorifexists").parquet(waiting))
    stream = (spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").parquet(_made(spark, arrived)))
    if list_subfolders(spark, arrived):
        yield stream
    for name in list_subfolders(spark, waiting):
        _move(spark, f"{waiting}/{name}", f"{arrived}/{name.replace('=', '-')}")
        yield stream


def _made(spark: SparkSession, folder: str) -> str:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return folder


def _move(spark: SparkSession, old: str, new: str) -> None:
    here, there = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (old, new))
    if not here.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(here, there):
        raise OSError(f"could not move {old} to {new}")
