"""Hand-built rows for the dirty-data rules of the mart and retail reports."""

from sparkfold.plans import dimensions, plays, tpch
from tests.conftest import spark_rows

PLAY_SCHEMA = ("id_date string, id_time string, user_id string, location_id string, source_id string, "
               "content_id string, device_id string, duration_sec string, n_streams int, "
               "revenue_usd string, n_valid_streams int, logged_at timestamp")


def _plays(spark, rows):
    full = [(r.get("date", "20250101"), "3010", r.get("user"), "1", "1", r.get("content"), "1",
             r.get("duration", "10"), 1, r.get("revenue", "0.01"), r.get("valid", 1), None) for r in rows]
    return spark.createDataFrame(full, PLAY_SCHEMA)


def test_duplicate_dimension_keys_take_greatest_and_never_multiply(spark):
    p = _plays(spark, [{"user": "1", "content": "c"}, {"user": " 1\t", "content": '"c"'}])
    listeners = spark.createDataFrame([("1", "a", "FR", None), ("1", "b", "US", None)],
                                      "user_id string, username string, signup_country string, signup_date date")
    profiles = spark.createDataFrame([("1", "18-24"), ("1", "25-34")], "user_id string, age_band string")
    got = spark_rows(plays.avg_revenue_by_country_age_of(p, listeners, profiles))
    assert got == [("US", "25-34", 0.01)]


def test_text_keys_and_delimiters_inside_values(spark):
    p = _plays(spark, [{"user": "01", "content": "A:1"}, {"user": "1", "content": "A:1"},
                       {"user": "1", "content": "x"}])
    tracks = spark.createDataFrame([("A:1", "Rock|Pop"), ("x", "Inconnu")], "content_id string, genre string")
    assert sorted(spark_rows(plays.plays_by_genre_of(p, tracks))) == [("Inconnu", 1), ("Rock|Pop", 2)]
    listeners = spark.createDataFrame([("1", "u", "FR", None)],
                                      "user_id string, username string, signup_country string, signup_date date")
    profiles = spark.createDataFrame([("1", "18-24")], "user_id string, age_band string")
    got = spark_rows(plays.avg_duration_by_country_age_genre_of(p, tracks, listeners, profiles))
    assert got == [("FR", "18-24", "Rock|Pop", 10.0)]  # '01' matches no listener; 'Inconnu' genre dropped


def test_empty_measure_counts_as_zero_and_bad_one_drops_the_play(spark):
    p = _plays(spark, [{"user": "1", "content": "c", "revenue": "3"}, {"user": "1", "content": "c", "revenue": ""},
                       {"user": "1", "content": "c", "revenue": "x"}, {"user": "2", "content": "c", "revenue": "x"}])
    listeners = spark.createDataFrame([("1", "u", "FR", None), ("2", "v", "DE", None)],
                                      "user_id string, username string, signup_country string, signup_date date")
    profiles = spark.createDataFrame([("1", "18-24"), ("2", "18-24")], "user_id string, age_band string")
    assert spark_rows(plays.avg_revenue_by_country_age_of(p, listeners, profiles)) == [("FR", "18-24", 1.5)]


def test_unknown_country_dropped_empty_country_kept(spark):
    p = _plays(spark, [{"user": "1", "content": "c"}, {"user": "2", "content": "c"}, {"user": "3", "content": "c"}])
    listeners = spark.createDataFrame([("1", "u", "Inconnu", None), ("2", "v", None, None), ("3", "w", "FR", None)],
                                      "user_id string, username string, signup_country string, signup_date date")
    profiles = spark.createDataFrame([("1", "18-24"), ("2", "18-24")], "user_id string, age_band string")
    assert spark_rows(plays.avg_revenue_by_country_age_of(p, listeners, profiles)) == [("", "18-24", 0.01)]


def test_orders_without_customers_and_customers_without_orders(spark):
    # Made-up order and customer lines for the test.
    lines = [("tpch/customers/a.tbl", 1, "1|Ann|addr|3|11-111|10.50|AUTO|c1|"),
             ("tpch/customers/a.tbl", 2, "1|Bob|addr|3|11-111|1.00|AUTO|c2|"),
             ("tpch/customers/a.tbl", 3, "2|Cy|addr|3|11-111|-2.5|AUTO||"),
             ("tpch/customers/a.tbl", 4, ""),
             ("tpch/customers/a.tbl", 5, "4|Short|addr|"),
             ("tpch/orders/b.tbl", 1, "10|1|O|100.25|2024-01-31|1-URGENT|Clerk#1|0|first|"),
             ("tpch/orders/b.tbl", 2, "11|1|O|0.75|2024-02-01|1-URGENT|Clerk#1|0||"),
             ("tpch/orders/b.tbl", 3, "12|9|O|5.00|2024-02-01|1-URGENT|Clerk#1|0|nobody|"),
             ("tpch/orders/b.tbl", 4, "13|1|O|5.00|2024-02-30|1-URGENT|Clerk#1|0|bad date|")]
    exports = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    assert sorted(spark_rows(tpch.customer_order_comments_of(exports))) == [(1, "Bob", ""), (1, "Bob", "first")]
    (row,) = spark_rows(tpch.spend_by_customer_of(exports))
    assert (row[0], row[1], str(row[2])) == (1, "Bob", "101.00")


def test_dimension_conflicts_report(spark):
    listeners = spark.createDataFrame([("1", "FR"), (" 1", "US"), ("2", "FR"), ("2", '"FR"'), ("", "X"), ("", "Y")],
                                      "user_id string, signup_country string")
    tracks = spark.createDataFrame([("c", "pop"), ("c", "Pop")], "content_id string, genre string")
    got = sorted(spark_rows(dimensions.dimension_key_conflicts_of(listeners, tracks)))
    assert got == [("listeners", "1", 2, 2), ("tracks", "c", 2, 2)]
