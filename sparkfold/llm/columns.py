"""Adding result columns to tables whose own column names may clash with them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

ROW = "_row"


def boxed(df: DataFrame, **columns: Column) -> DataFrame:
    """The whole input row in one struct column, next to the named working columns."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(ROW),
                     *[c.alias(name) for name, c in columns.items()])


def unboxed(df: DataFrame, columns: list[str], results: Mapping[str, Column]) -> DataFrame:
    """The input's ``columns`` and the results; a result replaces an input column of its name."""
    taken = {name.lower() for name in results}
    kept = [F.col(f"{ROW}.`{c}`").alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *[c.alias(name) for name, c in results.items()])
