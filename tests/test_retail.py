"""Retail reports against DuckDB, with row order checked where it is part of the result."""

import pytest

from sparkfold.plans import retail
from tests.conftest import assert_rows_equal, duckdb_rows, folder, spark_rows

UNORDERED = [
    (retail.load_superstore, retail.LOAD_SUPERSTORE_SQL),
    (retail.profit_by_customer, retail.PROFIT_BY_CUSTOMER_SQL),
    (retail.sales_by_date_state, retail.SALES_BY_DATE_STATE_SQL),
    (retail.sales_by_date_category, retail.SALES_BY_DATE_CATEGORY_SQL),
    (retail.order_basket, retail.ORDER_BASKET_SQL),
    (retail.distinct_customers, retail.DISTINCT_CUSTOMERS_SQL),
]
ORDERED = [
    (retail.orders_by_ship_date, retail.ORDERS_BY_SHIP_DATE_SQL),
    (retail.orders_by_ship_date_desc, retail.ORDERS_BY_SHIP_DATE_DESC_SQL),
    (retail.customers_by_profit, retail.CUSTOMERS_BY_PROFIT_SQL),
    (retail.top_lines_by_profit, retail.TOP_LINES_BY_PROFIT_SQL),
    (retail.top_customers_by_profit, retail.TOP_CUSTOMERS_BY_PROFIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", UNORDERED, ids=[c[0].__name__ for c in UNORDERED])
def test_matches_duckdb(spark, query, sql, scale):
    tables = folder(scale)
    assert_rows_equal(spark_rows(query(spark, tables)), duckdb_rows(sql, tables))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_order_matches_duckdb(spark, query, sql, scale):
    tables = folder(scale)
    got = spark_rows(query(spark, tables))
    want = duckdb_rows(sql, tables)
    assert_rows_equal(got, want, ordered=query is not retail.customers_by_profit)


def test_customers_come_by_falling_profit(spark):
    rows = [("b", "B", 2.0), ("a", "A", 1.0), ("c", "C", -4.0), ("a", "A2", 1.0), ("d", "D", 8.5), ("d", "D", -1.5)]
    lines = spark.createDataFrame(rows, "customer_id string, customer_name string, profit double")
    assert spark_rows(retail.customers_by_profit_of(lines)) == [("d", "D", 7.0), ("a", "A2", 2.0), ("b", "B", 2.0), ("c", "C", -4.0)]


def test_dates_compare_as_dates(spark):
    lines = spark.createDataFrame(
        [(1, "A", "1/2/2024", "10/1/2024"), (2, "B", "1/2/2024", "9/30/2024"),
         (3, "C", "1/2/2024", None), (4, "D", "1/2/2024", "2/30/2024"), (5, "E", "x", "01/05/2024")],
        "row_id long, order_id string, order_date string, ship_date string")
    asc = [r.row_id for r in retail.orders_by_ship_date_of(lines).collect()]
    desc = [r.row_id for r in retail.orders_by_ship_date_desc_of(lines).collect()]
    assert asc == [5, 2, 1, 3, 4]
    assert desc == [1, 2, 5, 3, 4]


def test_repeated_lines_count_but_load_dedupes(spark):
    rows = [(1, "O1", "1/2/2024", None, "C1", "P:1", 2, 5.0), (1, "O1", "1/2/2024", None, "C1", "P:1", 2, 5.0),
            (2, "O1", "1/2/2024", None, "C1", "P2", 1, -1.5), (3, "O2", "13/2/2024", None, "C2", "P2", 4, 1.0)]
    df = spark.createDataFrame(rows, "row_id long, order_id string, order_date string, ship_date string, "
                                     "customer_id string, product_id string, quantity long, profit double")
    basket = sorted(spark_rows(retail.order_basket_of(df)))
    assert basket == [("O1", 2, 5), ("O2", 1, 4)]
    assert sorted(spark_rows(retail.profit_by_customer_of(df))) == [("C1", 8.5), ("C2", 1.0)]
