"""Plan shape: the grid join, pushdown, top-k operators and no Python evaluation."""

import pytest

from sparkfold.plans import plays, retail, taxi, transit, words
from tests.conftest import assert_rows_equal, folder, spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("shares", [(1, 1), (2, 3), (4, 4), (7, 1)])
def test_grid_join_same_rows_for_any_grid(spark, shares):
    tables = folder("odd")
    p, t, l = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("plays", "tracks", "listeners"))
    assert_rows_equal(spark_rows(plays.grid_star_join_of(p, t, l, shares)),
                      spark_rows(plays.star_join_of(p, t, l)))


def test_grid_join_shuffles_each_table_once(spark):
    tables = folder("sf0.01")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p, t, l = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("plays", "tracks", "listeners"))
        plan = _plan(plays.grid_star_join_of(p, t, l, (3, 2)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Two dimension de-duplications plus one exchange per table on the grid cell.
    assert plan.count("Exchange hashpartitioning(_cell") == 3
    assert "CartesianProduct" not in plan


def test_grid_join_broadcasts_no_copied_dimension(spark):
    """Small files hold many rows, and the grid copies each one: too much for a broadcast."""
    tables = folder("sf0.001")
    p, t, l = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("plays", "tracks", "listeners"))
    assert "Broadcast" not in _plan(plays.grid_star_join_of(p, t, l, (3, 2)))


@pytest.mark.parametrize("report", [words.top_words, retail.top_lines_by_profit,
                                    retail.top_customers_by_profit, taxi.trip_busiest_days])
def test_top_k_plans_take_ordered(spark, report):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(report(spark, folder("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan


def test_export_readers_push_file_filters(spark):
    from sparkfold.plans import mart_exports, tpch
    plan = _plan(mart_exports.load_devices_spool(spark, folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,mart/devices.csv)]" in plan
    plan = _plan(tpch.load_orders_tbl(spark, folder("sf0.001")))
    assert "StringStartsWith(file_name,tpch/orders/)" in plan


ALL_BATCH = [plays.avg_revenue_by_country_age, plays.avg_duration_by_country_age_genre,
             plays.plays_by_location_country, plays.plays_per_day, retail.order_basket,
             words.word_count_filtered, words.word_count_profile, taxi.trip_top_zones,
             transit.top_stations, taxi.trip_top_payment_by_day]


@pytest.mark.parametrize("report", ALL_BATCH)
def test_no_python_evaluation_or_cartesian(spark, report):
    plan = _plan(report(spark, folder("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_results_do_not_depend_on_partitioning(spark):
    tables = folder("odd")
    base = spark_rows(plays.avg_duration_by_country_age_genre(spark, tables))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = spark_rows(plays.avg_duration_by_country_age_genre(spark, tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_rows_equal(base, again, rel=1e-9)


def test_plays_by_genre_is_content_counts_summed(spark):
    tables = folder("odd")
    by_content = plays.plays_by_content(spark, tables).groupBy("genre").sum("plays")
    assert_rows_equal(spark_rows(by_content), spark_rows(plays.plays_by_genre(spark, tables)))


def test_top_words_prefix_of_sorted_word_count(spark):
    tables = folder("sf0.001")
    counts = sorted(spark_rows(words.word_count(spark, tables)), key=lambda r: (-r[1], r[0]))[:10]
    assert [(w, n) for _, w, n in spark_rows(words.top_words(spark, tables))] == counts


def test_per_group_top_k_limits_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(transit.top_stations(spark, folder("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_tracks_reads_plays_once(spark):
    # The k winners are checkpointed while the plan is built; the final plan only looks
    # up their titles and never rescans plays.
    plan = _plan(plays.top_tracks(spark, folder("sf0.001")))
    assert "plays.parquet" not in plan and "tracks.parquet" in plan
