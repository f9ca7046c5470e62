"""Writers for report results.

Reports are written as text lines (``key<TAB>value``) or as Parquet tables, always to
a folder that does not exist yet, so a run never overwrites an earlier one. Each write
goes to a hidden ``_<name>.inprogress-<id>`` folder beside the target and is renamed
into place only when the whole job has succeeded; a failed job removes that folder
(which this run created), so a failed stage leaves no final output behind.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F


# Characters that would break a line of fields, and how they are written; the backslash comes first.
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def run_folder(out_root: str, job_name: str, stamp: int | None = None) -> str:
    """A new output folder for ``job_name`` named by the run time in epoch seconds."""
    stamp = int(time.time()) if stamp is None else stamp
    return f"{out_root.rstrip('/')}/{job_name}-{stamp}"


def as_text(col: Column) -> Column:
    """Text of a value as the reports print it; null prints as an empty field.

    Tabs, line ends and backslashes inside a value are written as backslash escapes, so each
    row stays one line of its own fields (``fields_of`` undoes this).
    """
    text = F.coalesce(col.cast("string"), F.lit(""))
    for char, escape in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(escape))
    return text


def fields_of(line: Column | str, sep: str = "\t") -> Column:
    """The values of a written line, escapes undone."""
    def value(field: Column) -> Column:
        # Between two escaped backslashes, every other backslash begins an escape.
        def plain(piece: Column) -> Column:
            for char, escape in list(ESCAPES.items())[1:]:
                piece = F.replace(piece, F.lit(escape), F.lit(char))
            return piece
        return F.array_join(F.transform(F.split(field, r"\\\\", -1), plain), "\\")
    return F.transform(F.split(line, sep, -1), value)


def publish(spark, path: str, write: Callable[[str], None]) -> str:
    """Run ``write(staging)`` into a hidden folder beside ``path``, then rename it to ``path``.

    Fails before writing anything if ``path`` exists. On failure the staging folder,
    created by this call, is removed and the error is raised again.
    """
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(path)
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(final):
        raise FileExistsError(f"{path} already exists; outputs are never overwritten")
    staging = jvm.org.apache.hadoop.fs.Path(final.getParent(),
                                            f"_{final.getName()}.inprogress-{uuid.uuid4().hex[:12]}")
    try:
        write(staging.toString())
    except BaseException:
        if fs.exists(staging):
            fs.delete(staging, True)
        raise
    if not fs.rename(staging, final):
        raise OSError(f"could not move finished output to {path}")
    return path


def write_lines(df: DataFrame, cols: Sequence[str | Column], path: str, sep: str = "\t") -> str:
    """Write one unquoted text line per row, fields joined by ``sep``; fails if ``path`` exists."""
    fields = [as_text(F.col(c) if isinstance(c, str) else c) for c in cols]
    lines = df.select(F.concat_ws(sep, *fields).alias("value"))
    return publish(df.sparkSession, path, lambda p: lines.write.mode("errorifexists").text(p))


def write_sorted_lines(df: DataFrame, cols: Sequence[str], order: Sequence[Column], path: str,
                       sep: str = "\t") -> str:
    """Like ``write_lines`` but the files hold the rows in ``order`` (part files in sequence)."""
    fields = [as_text(F.col(c)) for c in cols]
    lines = df.orderBy(*order).select(F.concat_ws(sep, *fields).alias("value"))
    return publish(df.sparkSession, path, lambda p: lines.write.mode("errorifexists").text(p))


def write_table(df: DataFrame, path: str) -> str:
    """Write a Parquet table; fails if ``path`` exists."""
    return publish(df.sparkSession, path, lambda p: df.write.mode("errorifexists").parquet(p))


def read_lines(spark, path: str) -> DataFrame:
    """Read back ``key<TAB>value`` lines, keeping lines with exactly two fields."""
    return (spark.read.text(path).select(fields_of("value").alias("p")).where(F.size("p") == 2)
                 .select(F.col("p")[0].alias("key"), F.col("p")[1].alias("value")))
