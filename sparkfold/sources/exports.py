"""Line-level access to exported text files and a CSV field splitter.

The exports arrive as one row per line (file name, 1-based line number, text). A
reader picks its files with filters on the file name, which reach the Parquet scan,
and parses each line with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sparkfold.functions.clean import trim_controls

# A comma outside double quotes: one followed by an even number of quotes up to the end.
CSV_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'


def export_file(exports: DataFrame, name: str) -> DataFrame:
    """Lines of one exported file."""
    return exports.where(F.col("file_name") == name).select("file_name", "line_no", "line")


def export_files(exports: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """Lines of every file whose name starts with ``prefix`` and ends with ``suffix``."""
    return (exports.where(F.col("file_name").startswith(prefix) & F.col("file_name").endswith(suffix))
                   .select("file_name", "line_no", "line"))


def csv_fields(line: Column, trim: bool = True) -> Column:
    """Split a CSV line at commas outside double quotes, then remove the quotes.

    With ``trim`` each field also loses leading and trailing U+0000..U+0020.
    """
    pieces = F.split(F.coalesce(line, F.lit("")), CSV_SEPARATOR, -1)

    def tidy(x: Column) -> Column:
        x = F.replace(x, F.lit('"'), F.lit(""))
        return trim_controls(x) if trim else x

    return F.transform(pieces, tidy)
