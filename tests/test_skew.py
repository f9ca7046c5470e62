"""A listener holding a third of all plays: results stay exact and the hot key is
collapsed map-side before any shuffle."""

import collections

from sparkfold.plans import plays
from tests.conftest import assert_rows_equal, spark_rows

PLAY_SCHEMA = ("id_date string, id_time string, user_id string, location_id string, source_id string, "
               "content_id string, device_id string, duration_sec string, n_streams int, "
               "revenue_usd string, n_valid_streams int, logged_at timestamp")


def _skewed(spark, n=3000):
    rows = []
    for i in range(n):
        user = "100" if i % 3 == 0 else str(1000 + i % 97)
        rows.append(("20250101", "3010", user, "1", "1", f"c{i % 13}", "1", str(i % 300), 1,
                     f"0.{i % 50:04d}", i % 2, None))
    return spark.createDataFrame(rows, PLAY_SCHEMA), rows


def test_hot_listener_exact_and_partial_before_shuffle(spark):
    df, rows = _skewed(spark)
    listeners = spark.createDataFrame([(u, f"n{u}", "FR" if u == "100" else "DE", None)
                                       for u in {r[2] for r in rows}],
                                      "user_id string, username string, signup_country string, signup_date date")
    profiles = spark.createDataFrame([(u, "25-34") for u in {r[2] for r in rows}], "user_id string, age_band string")
    report = plays.avg_revenue_by_country_age_of(df, listeners, profiles)
    sums = collections.defaultdict(lambda: [0.0, 0])
    for r in rows:
        key = ("FR" if r[2] == "100" else "DE", "25-34")
        sums[key][0] += float(r[9])
        sums[key][1] += 1
    assert_rows_equal(spark_rows(report), [(k[0], k[1], s / n) for k, (s, n) in sums.items()], rel=1e-9)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = report._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Below the partial aggregate of plays only the scan (and at most a round-robin
    # spread) remains: no hash shuffle moves raw plays by user.
    below_partial = plan[plan.rindex("partial_sum(revenue"):].split("Scan")[0]
    assert "hashpartitioning" not in below_partial
    assert "Exchange hashpartitioning(user_id" in plan


def test_hot_content_counts(spark):
    df, rows = _skewed(spark)
    tracks = spark.createDataFrame([(f"c{i}", "Rock" if i else "Pop") for i in range(13)],
                                   "content_id string, genre string")
    want = collections.Counter("Pop" if r[5] == "c0" else "Rock" for r in rows)
    assert sorted(spark_rows(plays.plays_by_genre_of(df, tracks))) == sorted(want.items())
