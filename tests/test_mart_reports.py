"""Monthly, pairing and integrity reports on small tables with hand-written results."""

import datetime as dt

import pytest

from sparkfold.plans import integrity, plays, retail, transit
from tests.conftest import assert_rows_equal, duckdb_rows, folder, spark_rows

PLAY = ("id_date string, id_time string, user_id string, location_id string, source_id string, content_id string, "
        "device_id string, duration_sec string, n_streams int, revenue_usd string, n_valid_streams int, "
        "logged_at timestamp_ntz")


def play(spark, *rows):
    """Plays from (date, user, content, revenue); the other columns are alike."""
    logged = dt.datetime(2025, 3, 1)
    return spark.createDataFrame([(d, "3010", u, "l", "s", c, "d", "10", 1, r, 1, logged) for d, u, c, r in rows], PLAY)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("report, sql", [(transit.longest_waits, transit.LONGEST_WAITS_SQL),
                                         (retail.products_bought_together, retail.PRODUCTS_BOUGHT_TOGETHER_SQL)])
def test_reports_match_sql(spark, report, sql, tables):
    assert_rows_equal(spark_rows(report(spark, folder(tables))), duckdb_rows(sql, folder(tables)))


def test_longest_wait_ends_with_the_service_day(spark):
    rows = [("A ", "T1", 1, "2025-01-06 22:00:00"), ("a", "T1", 1, "2025-01-07 00:30:00"),
            ("A", "T1", 1, "2025-01-07 03:00:00.5"), ("A", "T1", 1, "2025-01-07 05:00:00"),
            ("A", "T1", 1, "2025-01-07 05:00:00"), ("B", "T1", 1, "2025-01-07 05:00:00")]
    df = (spark.createDataFrame(rows, "station string, line string, direction_id int, t string")
               .selectExpr("station", "line", "direction_id", "CAST(t AS TIMESTAMP_NTZ) AS departs_at"))
    assert sorted(spark_rows(transit.longest_waits_of(df))) == [
        ("A", "T1", 1, dt.date(2025, 1, 6), 3, 9000, dt.datetime(2025, 1, 7, 0, 30)),
        ("A", "T1", 1, dt.date(2025, 1, 7), 2, 0, dt.datetime(2025, 1, 7, 5, 0))]


def test_products_count_once_per_order(spark):
    lines = spark.createDataFrame([("o1", "p"), ("o1", "p"), ("o1", "q"), ("o2", "p"), ("o3", "r")],
                                  "order_id string, product_id string")
    assert spark_rows(retail.products_bought_together_of(lines)) == [("p", "q", 1, 2, 1, 1.5)]


def test_retention_follows_the_first_month(spark):
    p = play(spark, ("20250131", "a", "x", "1"), ("2025-03-01", '"a" ', "x", "1"), ("20250105", "b", "x", "1"),
             ("20250105", "b", "x", "1"), ("20250301", "c", "x", "1"), (None, "a", "x", "1"), ("20250101", "", "x", "1"))
    jan, mar = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
    assert sorted(spark_rows(plays.listener_retention_of(p))) == [
        (jan, 0, 2, 2, 1.0), (jan, 2, 2, 1, 0.5), (mar, 0, 1, 1, 1.0)]


def test_royalties_pay_repeats_once_and_lose_nothing(spark):
    p = play(spark, ("20250131", "a", "x", "3"), ("20250131", "a", "x", "3"), ("20250131", "b", "y", "1"),
             (None, "a", "x", "0"), ("20250131", "", "x", "9"))
    tracks = spark.createDataFrame([("x", "t", "Ann", "al", "music", "pop", 1, 2000, False)],
                                   "content_id string, title string, artist string, album string, content_type string, "
                                   "genre string, duration_sec int, release_year int, explicit boolean")
    jan = dt.date(2025, 1, 1)
    got = {r[:2]: r[2:] for r in spark_rows(plays.artist_royalties_by_month_of(p, tracks))}
    assert got == {(jan, "Ann"): (1, 3.0, 0.75), (jan, None): (1, 1.0, 0.25), (None, "Ann"): (1, 0.0, None)}


def test_unmatched_keys_compare_as_text(spark):
    fact = spark.createDataFrame([("1", "a"), ("01", "a"), ("01 ", "b"), (None, "a")], "x string, y string")
    xs = spark.createDataFrame([('"1"',), (None,)], "x string")
    ys = spark.createDataFrame([("a",), ("a",)], "y string")
    got = spark_rows(integrity.unmatched_keys_of(fact, "f", {"xs": (xs, "x"), "ys": (ys, "y")}))
    assert sorted(got) == [("f", "xs", "", 1), ("f", "xs", "01", 2), ("f", "ys", "b", 1)]


def test_unmatched_keys_of_the_marts(spark):
    got = spark_rows(integrity.unmatched_fact_keys(spark, folder("sf0.001")))
    assert len({r[:3] for r in got}) == len(got) and {r[0] for r in got} == {"plays", "sub_facts"}
