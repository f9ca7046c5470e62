"""Intermediate tables written once to the cluster's shared folder and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkfold.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table under the shared working folder; a lost executor costs no recomputation."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
