"""Enriched plays, charts, the search index, deliveries and recommendations over small made-up tables."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from sparkfold import jobs
from sparkfold.plans import charts, cube, deliveries, enriched, search
from tests.conftest import assert_rows_equal, folder, spark_rows

PLAYS = ("id_date string, id_time string, user_id string, location_id string, source_id string, content_id string, "
         "device_id string, duration_sec string, n_streams int, revenue_usd string, n_valid_streams int, logged_at timestamp")


def play(user, track, date="2024-01-02"):
    return (date, "3010", user, "1", "1", track, "1", "60", 1, "0.01", 1, None)


def test_plays_get_the_profile_of_their_day(spark):
    day = datetime.date
    plays = spark.createDataFrame([play("u", "c", d) for d in ("20240101", "2024-02-01", "2024-02-28", "2024-03-05", None)]
                                  + [play("x", "c")], PLAYS)
    listeners = spark.createDataFrame([('"u"', "n", " FR", day(2023, 1, 1))],
                                      "user_id string, username string, signup_country string, signup_date date")
    profiles = spark.createDataFrame(
        [("u", day(2024, 2, 1), 30, "25-34", "free", 1.0), ("u ", day(2024, 3, 1), 30, None, "paid", 1.0),
         ("x", day(2024, 3, 1), 30, "25-34", "paid", 1.0)],
        "user_id string, snapshot_date date, age int, age_band string, tier string, listening_hours double")
    tracks = spark.createDataFrame([("d", "t", "a", "music", "pop")],
                                   "content_id string, title string, artist string, content_type string, genre string")
    exports = spark.createDataFrame([], "file_name string, line_no long, line string")
    rows = enriched.enriched_plays_of(plays, listeners, profiles, tracks, exports)
    assert rows.columns == enriched.COLUMNS
    found = [(str(r.play_date), r.user_id, r.signup_country, r.age_band, r.tier) for r in rows.collect()]
    assert sorted(found) == [
        ("2024-01-01", "u", "FR", None, None), ("2024-01-02", "x", None, None, None),
        ("2024-02-01", "u", "FR", "25-34", "free"), ("2024-02-28", "u", "FR", "25-34", "free"),
        ("2024-03-05", "u", "FR", None, "paid"), ("None", "u", "FR", None, None)]


def test_busiest_listener_is_dealt_over_tasks(spark):
    """With a third of all plays by one listener, no task gets more than a small part of them."""
    fact = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"), "id")
    dim = fact.select("k").distinct().withColumn("v", F.upper("k"))
    old = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled",
                                          "spark.sql.shuffle.partitions")}
    for key, value in zip(old, ("-1", "false", "64")):
        spark.conf.set(key, value)
    try:
        joined = enriched.spread_lookup(fact, dim, "k")
        tasks = joined.groupBy(F.spark_partition_id()).agg(F.count_if(F.col("k") == "hot").alias("n")).collect()
        assert joined.where("v = upper(k)").count() == 30_000
        assert max(r.n for r in tasks) < 4000
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def test_track_that_returns_to_the_chart(spark, scratch_dir):
    weeks = ["2024-01-01", "2024-01-07", "2024-01-08", "2024-01-22", "2024-01-29"]
    rows = [play("u", "a", d) for d in weeks for _ in range(2)] + [play("u", "b", "2024-01-15"), play("u", "b", "2024-01-22")]
    plays = spark.createDataFrame(rows + [play("u", "a", "2024-02-30"), play("u", " ", weeks[0])], PLAYS)
    tracks = spark.createDataFrame([("a", "first"), ("a", "title")], "content_id string, title string")
    chart = charts.weekly_chart_of(charts.weekly_plays_of(plays), tracks)
    found = {(str(r.week_start), r.content_id): tuple(r)[3:] + (r.position,) for r in chart.collect()}
    assert found == {
        ("2024-01-01", "a"): ("title", 4, None, 1, 1, 1), ("2024-01-08", "a"): ("title", 2, 1, 1, 2, 1),
        ("2024-01-15", "b"): (None, 1, None, 1, 1, 1), ("2024-01-22", "a"): ("title", 2, None, 1, 3, 1),
        ("2024-01-22", "b"): (None, 1, 1, 1, 2, 2), ("2024-01-29", "a"): ("title", 2, 1, 1, 4, 1)}
    path = jobs.run_job(spark, "weekly_track_chart", folder("odd"), scratch_dir, k="3")
    assert_rows_equal(spark_rows(spark.read.parquet(path)), spark_rows(charts.weekly_track_chart(spark, folder("odd"), 3)))


def test_search_reads_only_the_words_folders(spark, scratch_dir):
    rows = [(1, "Apple apple pie"), (2, "apple tarts"), (3, None), (4, "Straße 1234!")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    path = search.write_index(search.index_of(documents), os.path.join(scratch_dir, "index"))
    found = search.entries_of(spark, path, ["APPLE", "tarts"])
    assert sorted((r.word, r.doc_id, r.n, r.n_docs) for r in found.collect()) == [("apple", 1, 2, 2), ("apple", 2, 1, 2), ("tarts", 2, 1, 1)]
    assert [r.doc_id for r in search.search(spark, path, ["apple", "tarts"]).collect()] == [2, 1]
    opened = {r[0].rsplit("/", 2)[1] for r in found.select("_metadata.file_path").distinct().collect()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(opened) == 2 and "PartitionFilters: [bucket" in plan and "PushedFilters: [In(word" in plan


def test_delivery_with_an_unknown_and_an_incomplete_file(spark, scratch_dir):
    devices = ["SQL> SELECT", '"ID_APPAREIL"', ",".join(["d1"] * 10), "", " 2 lignes selectionnees. ", "SQL> SPOOL OFF"]
    lines = [("mart/devices.csv", i, t) for i, t in enumerate(devices, 1)] + [("mart/new.txt", 1, "7 lignes selectionnees.")]
    exports = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    assert sorted(map(tuple, deliveries.delivery_report_of(exports).collect())) == [
        ("mart/devices.csv", "devices", 6, 1, 2, False), ("mart/new.txt", None, 1, 0, 7, False)]
    path = jobs.run_job(spark, "mart_delivery_load", folder("sf0.001"), scratch_dir)
    report = {r.kind: r.loaded for r in spark.read.parquet(f"{path}/report").groupBy("kind").agg(F.sum("loaded").alias("loaded")).collect()}
    assert {k: spark.read.parquet(f"{path}/{k}").count() for k in deliveries.KINDS} == {k: report[k] for k in deliveries.KINDS}
    assert spark.read.parquet(f"{path}/quarantine/customers").count() > 0
