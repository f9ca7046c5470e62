"""Readers for pipe-delimited TPC-H style customer and order files.

A line is split at every ``|``; a valid line has one piece more than the table has
fields, the last one empty (the trailing pipe). Text fields are kept exactly as
written. Lines that fail any check go to a quarantine with their file and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sparkfold.functions.clean import integer_text, money_text
from sparkfold.sources.exports import export_files

CUSTOMER_FILES = ("tpch/customers/", ".tbl")
ORDER_FILES = ("tpch/orders/", ".tbl")


def _pieces(lines: DataFrame) -> DataFrame:
    return lines.withColumn("p", F.split(F.col("line"), r"\|", -1))


def _customer_parse(exports: DataFrame) -> DataFrame:
    p = F.col("p")
    lines = _pieces(export_files(exports, *CUSTOMER_FILES))
    return lines.select(
        "file_name", "line_no", "line",
        ((F.size(p) == 9) & (p[8] == "")).alias("_shape"),
        integer_text(p[0], "long").alias("custkey"), p[1].alias("name"), p[2].alias("address"),
        integer_text(p[3], "int").alias("nationkey"), p[4].alias("phone"),
        money_text(p[5], 12, 2).alias("acctbal"), p[6].alias("mktsegment"), p[7].alias("comment"))


def _customer_valid():
    return (F.col("_shape") & F.col("custkey").isNotNull() & F.col("nationkey").isNotNull()
            & F.col("acctbal").isNotNull())


def customers(exports: DataFrame) -> DataFrame:
    """Typed customer rows keyed by (file_name, line_no)."""
    return (_customer_parse(exports).where(_customer_valid())
            .drop("line", "_shape"))


def customers_rejects(exports: DataFrame) -> DataFrame:
    """Customer lines that are blank, short, long or unparsable."""
    return (_customer_parse(exports).where(~_customer_valid())
            .select("file_name", "line_no", "line"))


def _order_parse(exports: DataFrame) -> DataFrame:
    p = F.col("p")
    lines = _pieces(export_files(exports, *ORDER_FILES))
    orderdate = F.when(p[4].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(p[4], "yyyy-MM-dd"))
    return lines.select(
        "file_name", "line_no", "line",
        ((F.size(p) == 10) & (p[9] == "")).alias("_shape"),
        integer_text(p[0], "long").alias("orderkey"), integer_text(p[1], "long").alias("custkey"),
        p[2].alias("orderstatus"), money_text(p[3], 12, 2).alias("totalprice"),
        orderdate.alias("orderdate"), p[5].alias("orderpriority"), p[6].alias("clerk"),
        integer_text(p[7], "int").alias("shippriority"), p[8].alias("comment"))


def _order_valid():
    return (F.col("_shape") & F.col("orderkey").isNotNull() & F.col("custkey").isNotNull()
            & F.col("totalprice").isNotNull() & F.col("orderdate").isNotNull()
            & F.col("shippriority").isNotNull())


def orders(exports: DataFrame) -> DataFrame:
    """Typed order rows keyed by (file_name, line_no)."""
    return _order_parse(exports).where(_order_valid()).drop("line", "_shape")


def orders_rejects(exports: DataFrame) -> DataFrame:
    """Order lines that fail the layout or a field check."""
    return _order_parse(exports).where(~_order_valid()).select("file_name", "line_no", "line")
