"""Play and dimension reports against DuckDB statements of the same results."""

import pytest

from sparkfold.plans import charts, dimensions, enriched, plays, search, tpch
from sparkfold.plans import plays_sql as sql
from tests.conftest import assert_rows_equal, duckdb_rows, folder, spark_rows

CASES = [
    (plays.load_plays, sql.LOAD_PLAYS_SQL),
    (plays.plays_quarantine, sql.PLAYS_QUARANTINE_SQL),
    (plays.plays_rejects_by_reason, sql.PLAYS_REJECTS_BY_REASON_SQL),
    (plays.plays_by_content, sql.PLAYS_BY_CONTENT_SQL),
    (plays.plays_by_genre, sql.PLAYS_BY_GENRE_SQL),
    (plays.valid_play_share_by_genre, sql.VALID_PLAY_SHARE_BY_GENRE_SQL),
    (plays.top_tracks, sql.TOP_TRACKS_SQL),
    (plays.top_artists, sql.TOP_ARTISTS_SQL),
    (plays.plays_per_day, sql.PLAYS_PER_DAY_SQL),
    (plays.plays_by_hour_of_day, sql.PLAYS_BY_HOUR_OF_DAY_SQL),
    (plays.late_play_share_by_day, sql.LATE_PLAY_SHARE_BY_DAY_SQL),
    (plays.avg_revenue_by_country_age, sql.AVG_REVENUE_BY_COUNTRY_AGE_SQL),
    (plays.avg_duration_by_country_age_genre, sql.AVG_DURATION_BY_COUNTRY_AGE_GENRE_SQL),
    (plays.grid_star_join, sql.GRID_STAR_JOIN_SQL),
    (dimensions.unique_listeners, sql.UNIQUE_LISTENERS_SQL),
    (dimensions.unique_tracks, sql.UNIQUE_TRACKS_SQL),
    (dimensions.listener_profile_latest, sql.LISTENER_PROFILE_LATEST_SQL),
    (dimensions.dimension_key_conflicts, sql.DIMENSION_KEY_CONFLICTS_SQL),
    (dimensions.listener_profile_history, sql.LISTENER_PROFILE_HISTORY_SQL),
    (enriched.enriched_plays, sql.ENRICHED_PLAYS_SQL),
    (charts.weekly_track_chart, sql.WEEKLY_TRACK_CHART_SQL),
    (search.search_index, search.SEARCH_INDEX_SQL),
    (dimensions.listening_hours_by_tier, sql.LISTENING_HOURS_BY_TIER_SQL),
    (tpch.load_customers_tbl, tpch.LOAD_CUSTOMERS_TBL_SQL),
    (tpch.load_orders_tbl, tpch.LOAD_ORDERS_TBL_SQL),
    (tpch.customer_order_comments, tpch.CUSTOMER_ORDER_COMMENTS_SQL),
    (tpch.spend_by_customer, tpch.SPEND_BY_CUSTOMER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, query, statement, scale):
    tables = folder(scale)
    assert_rows_equal(spark_rows(query(spark, tables)), duckdb_rows(statement, tables), rel=1e-9)


def test_quarantine_reason_order(spark):
    rows = [(None, "3010", " ", "1", "1", "c", "1", "x", 1, "n/a", 1, None),
            (None, "3010", "u", "1", "1", '""', "1", "x", 1, "n/a", 1, None),
            (None, "3010", "u", "1", "1", "c", "1", "x", 1, "n/a", 1, None),
            (None, "3010", "u", "1", "1", "c", "1", "1,5", 1, "n/a", 1, None),
            (None, "3010", "u", "1", "1", "c", "1", "1", 1, ".", 1, None),
            (None, "3010", "v", "1", "1", "c", "1", "5.", 1, ",5", 1, None),
            (None, "3010", '"u"', "1", "1", "c", "1", "", 1, "0,015", 1, None)]
    schema = ("id_date string, id_time string, user_id string, location_id string, source_id string, "
              "content_id string, device_id string, duration_sec string, n_streams int, revenue_usd string, "
              "n_valid_streams int, logged_at timestamp")
    df = spark.createDataFrame(rows, schema)
    reasons = [r.reason for r in plays.plays_quarantine_of(df).collect()]
    assert reasons == ["empty_user", "empty_content", "bad_duration", "bad_revenue", "bad_revenue"]
    kept = [(r.user_id, r.duration_sec, r.revenue_usd) for r in plays.load_plays_of(df).collect()]
    assert kept == [("v", 5.0, 0.5), ("u", 0.0, 0.015)]


def test_daily_listeners_estimate_within_five_percent(spark):
    tables = folder("sf0.01")
    exact = dict(spark_rows(plays.plays_per_day(spark, tables).select("play_date", "listeners")))
    est = dict(spark_rows(plays.daily_active_listeners_approx(spark, tables)))
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n
