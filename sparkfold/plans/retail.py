"""Retail order-line reports over the superstore extract.

Totals are plain grouped aggregates with a map-side partial phase. Ordered reports
use Spark's range-partitioned sort; top-k reports keep only k rows per partition
before merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.functions.clean import DECIMAL_TEXT, integer_text, us_date
from sparkfold.operators.relational import top_k
from sparkfold.sources.text_files import read_csv
from sparkfold.tables import read_table

COLUMNS = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
           "customer_name", "segment", "country", "city", "state", "postal_code", "region",
           "product_id", "category", "sub_category", "product_name", "sales", "quantity",
           "discount", "profit"]


def superstore_table(lines: DataFrame) -> DataFrame:
    """Typed order lines: dates parsed, one row per row_id, unparsable order dates left out.

    Rows sharing a row_id are exact copies, so keeping any one of them is deterministic.
    """
    typed = lines.withColumn("order_date", us_date("order_date")).withColumn("ship_date", us_date("ship_date"))
    return typed.where(F.col("order_date").isNotNull()).dropDuplicates(["row_id"]).select(*COLUMNS)


def superstore_rejects(lines: DataFrame) -> DataFrame:
    """Raw lines whose order date is missing or not a real M/d/yyyy date."""
    return lines.where(us_date("order_date").isNull())


def superstore_from_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Order lines of a folder of CSV files with typed numbers, and the rows whose numbers cannot be read."""
    rows = read_csv(spark, path, COLUMNS, title="Row ID")
    typed = {c: integer_text(c) for c in ("row_id", "quantity")} | {
        c: F.when(F.col(c).rlike(DECIMAL_TEXT), F.col(c).try_cast("double")) for c in ("sales", "discount", "profit")}
    readable = F.lit(True)
    for value in typed.values():
        readable &= value.isNotNull()
    return rows.where(readable).withColumns(typed), rows.where(~readable)


def profit_by_customer_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(F.sum("profit").alias("profit"))


def sales_by_date_state_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_date", "state").agg(F.sum("sales").alias("sales"))


def sales_by_date_category_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_date", "category").agg(F.sum("sales").alias("sales"))


def order_basket_of(lines: DataFrame) -> DataFrame:
    """Distinct products and total units per order.

    Grouped per (order, product) first and then per order, so the distinct count needs
    no separate expand step and both aggregates combine map-side.
    """
    per_product = lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("q"))
    return per_product.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_products"),
                                               F.sum("q").cast("long").alias("quantity"))


def distinct_customers_of(lines: DataFrame) -> DataFrame:
    return lines.select("customer_id", "customer_name").distinct()


def _ship_dates(lines: DataFrame) -> DataFrame:
    return lines.select("row_id", "order_id", us_date("ship_date").alias("ship_date"))


def orders_by_ship_date_of(lines: DataFrame) -> DataFrame:
    """Every line by ship date (real dates), then row id; missing dates last."""
    return _ship_dates(lines).orderBy(F.col("ship_date").asc_nulls_last(), F.col("row_id").asc())


def orders_by_ship_date_desc_of(lines: DataFrame) -> DataFrame:
    """Every line by ship date descending, then row id; missing dates last."""
    return _ship_dates(lines).orderBy(F.col("ship_date").desc_nulls_last(), F.col("row_id").asc())


def customers_by_profit_of(lines: DataFrame) -> DataFrame:
    """Customers by total profit, highest first, with the greatest name written for them."""
    totals = lines.groupBy("customer_id").agg(F.max("customer_name").alias("customer_name"),
                                              F.sum("profit").alias("profit"))
    return totals.orderBy(F.col("profit").desc(), F.col("customer_id").asc())


def top_lines_by_profit_of(lines: DataFrame, k: int = 10) -> DataFrame:
    best = top_k(lines.select("row_id", "order_id", "product_id", "profit"),
                 [F.col("profit").desc(), F.col("row_id").asc()], k)
    return best.select("rank", "row_id", "order_id", "product_id", "profit")


def top_customers_by_profit_of(lines: DataFrame, k: int = 10) -> DataFrame:
    best = top_k(profit_by_customer_of(lines), [F.col("profit").desc(), F.col("customer_id").asc()], k)
    return best.select("rank", "customer_id", "profit")


def products_bought_together_of(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance they do.

    Pairs are made within orders only, which have a few lines each. The lift compares the
    orders with both products to what independent purchases would give.
    """
    bought = lines.select("order_id", "product_id").distinct()
    counts = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (bought.withColumnRenamed("product_id", "product_a")
                   .join(bought.withColumnRenamed("product_id", "product_b"), "order_id")
                   .where(F.col("product_a") < F.col("product_b"))
                   .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    total = lines.agg(F.count_distinct("order_id")).scalar()
    return (pairs.join(counts.toDF("product_a", "orders_a"), "product_a")
                 .join(counts.toDF("product_b", "orders_b"), "product_b")
                 .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                         (F.col("orders_together").cast("double") * total
                          / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together_of(read_table(spark, folder, "superstore"))


def _superstore(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "superstore")


def load_superstore(spark: SparkSession, folder: str) -> DataFrame:
    return superstore_table(_superstore(spark, folder))


def profit_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return profit_by_customer_of(_superstore(spark, folder))


def sales_by_date_state(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_date_state_of(_superstore(spark, folder))


def sales_by_date_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_date_category_of(_superstore(spark, folder))


def order_basket(spark: SparkSession, folder: str) -> DataFrame:
    return order_basket_of(_superstore(spark, folder))


def distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_customers_of(_superstore(spark, folder))


def orders_by_ship_date(spark: SparkSession, folder: str) -> DataFrame:
    return orders_by_ship_date_of(_superstore(spark, folder))


def orders_by_ship_date_desc(spark: SparkSession, folder: str) -> DataFrame:
    return orders_by_ship_date_desc_of(_superstore(spark, folder))


def customers_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    return customers_by_profit_of(_superstore(spark, folder))


def top_lines_by_profit(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_lines_by_profit_of(_superstore(spark, folder), k)


def top_customers_by_profit(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_customers_by_profit_of(_superstore(spark, folder), k)


# DuckDB statements of the same results.

_US_DATE = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"""

LOAD_SUPERSTORE_SQL = r"""
WITH t AS (
  SELECT * REPLACE (""" + _US_DATE.format(c="order_date") + r""" AS order_date,
                    """ + _US_DATE.format(c="ship_date") + r""" AS ship_date)
  FROM superstore
)
SELECT DISTINCT * FROM t WHERE order_date IS NOT NULL
"""

PROFIT_BY_CUSTOMER_SQL = "SELECT customer_id, sum(profit) AS profit FROM superstore GROUP BY 1"

SALES_BY_DATE_STATE_SQL = "SELECT order_date, state, sum(sales) AS sales FROM superstore GROUP BY 1, 2"

SALES_BY_DATE_CATEGORY_SQL = "SELECT order_date, category, sum(sales) AS sales FROM superstore GROUP BY 1, 2"

ORDER_BASKET_SQL = """
SELECT order_id, count(DISTINCT product_id) AS n_products, CAST(sum(quantity) AS BIGINT) AS quantity
FROM superstore GROUP BY 1
"""

DISTINCT_CUSTOMERS_SQL = "SELECT DISTINCT customer_id, customer_name FROM superstore"

ORDERS_BY_SHIP_DATE_SQL = ("SELECT row_id, order_id, " + _US_DATE.format(c="ship_date")
                           + " AS ship_date FROM superstore ORDER BY ship_date ASC NULLS LAST, row_id ASC")

ORDERS_BY_SHIP_DATE_DESC_SQL = ("SELECT row_id, order_id, " + _US_DATE.format(c="ship_date")
                                + " AS ship_date FROM superstore ORDER BY ship_date DESC NULLS LAST, row_id ASC")

CUSTOMERS_BY_PROFIT_SQL = """
SELECT customer_id, max(customer_name) AS customer_name, sum(profit) AS profit
FROM superstore GROUP BY 1 ORDER BY profit DESC, customer_id ASC
"""

TOP_LINES_BY_PROFIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY profit DESC, row_id ASC) AS INTEGER) AS rank,
       row_id, order_id, product_id, profit
FROM superstore ORDER BY profit DESC, row_id ASC LIMIT 10
"""

TOP_CUSTOMERS_BY_PROFIT_SQL = """
WITH t AS (SELECT customer_id, sum(profit) AS profit FROM superstore GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY profit DESC, customer_id ASC) AS INTEGER) AS rank, customer_id, profit
FROM t ORDER BY profit DESC, customer_id ASC LIMIT 10
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM superstore),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       max(nx.orders) AS orders_a, max(ny.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (max(nx.orders) * max(ny.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY 1, 2
"""
