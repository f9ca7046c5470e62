"""Readers for folders of plain text files: lines, delimited rows and positional fields.

These let every report run over raw files as well as over the Parquet exports: a
folder of text becomes (file_name, line) rows, and delimited lines become named
columns by position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

BAD_LINE = "_bad_line"
CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": BAD_LINE}


def read_lines(spark: SparkSession, paths: str | Sequence[str], pattern: str | None = None) -> DataFrame:
    """One row per line of every file under ``paths``: (file_name, line).

    ``pattern`` (a glob such as ``*.csv``) keeps only matching file names, so a mixed
    folder can be routed table by table; other files are ignored.
    """
    reader = spark.read.option("lineSep", "\n")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = reader.text(paths)
    return df.select(F.col("_metadata.file_name").alias("file_name"),
                     F.regexp_replace("value", r"\r\z", "").alias("line"))


def read_csv(spark: SparkSession, path: str, columns: Sequence[str], marker: str | None = None,
             title: str | None = None, pattern: str | None = None) -> DataFrame:
    """Comma-separated files with a header, every column read as text.

    Quoted fields may hold commas. Any line whose field ``marker`` (default: the first
    column) equals ``title`` (default: the column's name) is dropped wherever it occurs,
    which removes the header of every file of a folder and header lines repeated inside
    a file. Measures stay text so that cleaning
    can tell an empty value from an unparsable one. Lines with more or fewer fields than
    ``columns``, such as those split by an unquoted decimal comma, are left out;
    ``read_csv_rejects`` returns them.
    """
    reader = spark.read.schema(_csv_schema(columns)).options(**CSV_OPTIONS)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    rows = reader.csv(path).where(F.col(BAD_LINE).isNull()).drop(BAD_LINE)
    key = marker or columns[0]
    return rows.where(~F.col(key).eqNullSafe(F.lit(title or key)))


def read_csv_rejects(spark: SparkSession, path: str, columns: Sequence[str], pattern: str | None = None) -> DataFrame:
    """The lines that ``read_csv`` leaves out for their number of fields: (file_name, line)."""
    lines = read_lines(spark, path, pattern).where(F.trim("line") != "")
    parsed = F.from_csv("line", F.lit(_csv_schema(columns).toDDL()), CSV_OPTIONS)
    return lines.where(parsed[BAD_LINE].isNotNull())


def _csv_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in [*columns, BAD_LINE]])


def split_fields(line: Column, sep: str = "|") -> Column:
    """Split a line at every ``sep`` (taken literally), keeping empty trailing pieces."""
    import re
    return F.split(line, re.escape(sep), -1)


def project_fields(df: DataFrame, line: str, sep: str, fields: Mapping[str, int]) -> DataFrame:
    """Name fields of a delimited line by 0-based position; a negative position counts from the end.

    A position beyond the line gives null instead of failing.
    """
    pieces = split_fields(F.col(line), sep)
    cols = []
    for name, pos in fields.items():
        index = pos + 1 if pos >= 0 else pos
        cols.append(F.try_element_at(pieces, F.lit(index)).alias(name))
    return df.select(*[c for c in df.columns], *cols)


def read_tbl(spark: SparkSession, path: str, columns: Sequence[str], pattern: str | None = "*.tbl") -> DataFrame:
    """Pipe-delimited files without header and with a trailing pipe, every field as text.

    Lines whose field count differs from ``columns`` (plus the empty trailing piece) are
    left out; ``read_tbl_rejects`` returns them.
    """
    lines = read_lines(spark, path, pattern)
    pieces = split_fields(F.col("line"), "|")
    ok = (F.size(pieces) == len(columns) + 1) & (F.element_at(pieces, -1) == "")
    return (lines.where(ok).select("file_name", *[pieces[i].alias(c) for i, c in enumerate(columns)]))


def read_tbl_rejects(spark: SparkSession, path: str, n_columns: int, pattern: str | None = "*.tbl") -> DataFrame:
    lines = read_lines(spark, path, pattern)
    pieces = split_fields(F.col("line"), "|")
    ok = (F.size(pieces) == n_columns + 1) & (F.element_at(pieces, -1) == "")
    return lines.where(~ok)
