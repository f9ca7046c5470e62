"""Customer and order reports over the pipe-delimited TPC-H style exports.

Both inputs grow with the data. Orders are aggregated per customer before the join
where the report allows it, so the join itself is dimension-sized; the customer side
is reduced to one name per key first, so an order is never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.operators.relational import greatest_per_key
from sparkfold.sources import tbl
from sparkfold.tables import read_table


def customer_names(customers: DataFrame) -> DataFrame:
    """One name per custkey: the greatest in code-point order."""
    return greatest_per_key(customers.select("custkey", "name"), ["custkey"], ["name"])


def customer_order_comments_of(exports: DataFrame) -> DataFrame:
    """(custkey, name, comment) for every valid order line whose customer exists."""
    orders = tbl.orders(exports).select("custkey", "comment")
    return orders.join(customer_names(tbl.customers(exports)), "custkey").select("custkey", "name", "comment")


def spend_by_customer_of(exports: DataFrame) -> DataFrame:
    """Exact decimal total of order prices per customer that has orders."""
    spend = tbl.orders(exports).groupBy("custkey").agg(F.sum("totalprice").alias("total"))
    return (spend.join(customer_names(tbl.customers(exports)), "custkey")
                 .select("custkey", "name", F.col("total").cast("decimal(22,2)").alias("total")))


def load_customers_tbl(spark: SparkSession, folder: str) -> DataFrame:
    return tbl.customers(read_table(spark, folder, "exports"))


def load_orders_tbl(spark: SparkSession, folder: str) -> DataFrame:
    return tbl.orders(read_table(spark, folder, "exports"))


def customer_order_comments(spark: SparkSession, folder: str) -> DataFrame:
    return customer_order_comments_of(read_table(spark, folder, "exports"))


def spend_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return spend_by_customer_of(read_table(spark, folder, "exports"))


# DuckDB statements of the same results.

LOAD_CUSTOMERS_TBL_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, string_split(line, '|') AS p FROM exports
  WHERE starts_with(file_name, 'tpch/customers/') AND ends_with(file_name, '.tbl')
)
SELECT file_name, line_no, CAST(p[1] AS BIGINT) AS custkey, p[2] AS name, p[3] AS address,
       CAST(p[4] AS INTEGER) AS nationkey, p[5] AS phone, CAST(p[6] AS DECIMAL(12,2)) AS acctbal,
       p[7] AS mktsegment, p[8] AS comment
FROM l
WHERE len(p) = 9 AND p[9] = ''
  AND regexp_full_match(p[1], '-?[0-9]+') AND regexp_full_match(p[4], '-?[0-9]+')
  AND regexp_full_match(p[6], '-?[0-9]+(\.[0-9]{1,2})?')
"""

LOAD_ORDERS_TBL_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, string_split(line, '|') AS p FROM exports
  WHERE starts_with(file_name, 'tpch/orders/') AND ends_with(file_name, '.tbl')
)
SELECT file_name, line_no, CAST(p[1] AS BIGINT) AS orderkey, CAST(p[2] AS BIGINT) AS custkey,
       p[3] AS orderstatus, CAST(p[4] AS DECIMAL(12,2)) AS totalprice, CAST(p[5] AS DATE) AS orderdate,
       p[6] AS orderpriority, p[7] AS clerk, CAST(p[8] AS INTEGER) AS shippriority, p[9] AS comment
FROM l
WHERE len(p) = 10 AND p[10] = ''
  AND regexp_full_match(p[1], '-?[0-9]+') AND regexp_full_match(p[2], '-?[0-9]+')
  AND regexp_full_match(p[4], '-?[0-9]+(\.[0-9]{1,2})?')
  AND regexp_full_match(p[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(p[5] AS DATE) IS NOT NULL
  AND regexp_full_match(p[8], '-?[0-9]+')
"""

_VALID_TBL_CTES = r"""
WITH cl AS (
  SELECT string_split(line, '|') AS p FROM exports
  WHERE starts_with(file_name, 'tpch/customers/') AND ends_with(file_name, '.tbl')
), c AS (
  SELECT CAST(p[1] AS BIGINT) AS custkey, max(p[2]) AS name FROM cl
  WHERE len(p) = 9 AND p[9] = '' AND regexp_full_match(p[1], '-?[0-9]+')
    AND regexp_full_match(p[4], '-?[0-9]+') AND regexp_full_match(p[6], '-?[0-9]+(\.[0-9]{1,2})?')
  GROUP BY 1
), ol AS (
  SELECT string_split(line, '|') AS p FROM exports
  WHERE starts_with(file_name, 'tpch/orders/') AND ends_with(file_name, '.tbl')
), o AS (
  SELECT CAST(p[2] AS BIGINT) AS custkey, CAST(p[4] AS DECIMAL(12,2)) AS totalprice, p[9] AS comment FROM ol
  WHERE len(p) = 10 AND p[10] = ''
    AND regexp_full_match(p[1], '-?[0-9]+') AND regexp_full_match(p[2], '-?[0-9]+')
    AND regexp_full_match(p[4], '-?[0-9]+(\.[0-9]{1,2})?')
    AND regexp_full_match(p[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(p[5] AS DATE) IS NOT NULL
    AND regexp_full_match(p[8], '-?[0-9]+')
)
"""

CUSTOMER_ORDER_COMMENTS_SQL = _VALID_TBL_CTES + r"""
SELECT o.custkey, c.name, o.comment FROM o JOIN c ON o.custkey = c.custkey
"""

SPEND_BY_CUSTOMER_SQL = _VALID_TBL_CTES + r"""
SELECT o.custkey, c.name, CAST(sum(o.totalprice) AS DECIMAL(22,2)) AS total
FROM o JOIN c ON o.custkey = c.custkey GROUP BY o.custkey, c.name
"""
