"""Streaming jobs: final state equals the batch result, across batches and restarts."""

import os

from pyspark.sql import functions as F

from sparkfold.plans import plays, words
from sparkfold.streaming import counts
from sparkfold.streaming.state_table import read_current, run_update_query, stream_files
from tests.conftest import assert_rows_equal, folder, spark_rows


def test_stream_word_count_equals_batch(spark):
    tables = folder("sf0.001")
    got = spark_rows(counts.stream_word_count(spark, tables))
    assert_rows_equal(got, spark_rows(words.word_count(spark, tables)))


def test_stream_plays_by_genre_equals_batch(spark):
    tables = folder("odd")
    got = spark_rows(counts.stream_plays_by_genre(spark, tables))
    assert_rows_equal(got, spark_rows(plays.plays_by_genre(spark, tables)))


def test_stream_trips_by_hour_equals_batch(spark):
    tables = folder("sf0.01")
    got = spark_rows(counts.stream_trips_by_hour(spark, tables))
    trips = spark.read.parquet(f"{tables}/taxi_trips.parquet")
    want = spark_rows(trips.groupBy(F.date_trunc("hour", "pickup_at").cast("timestamp_ntz").alias("w")).count())
    assert_rows_equal(got, want)


_LANDED = {"n": 0}


def _land(spark, rows, path, schema):
    """Append one file to a landing folder, stamped later than every earlier file."""
    before = set(os.listdir(path)) if os.path.exists(path) else set()
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    _LANDED["n"] += 1
    stamp = 1_700_000_000 + 10 * _LANDED["n"]
    for name in set(os.listdir(path)) - before:
        if name.endswith(".parquet"):
            os.utime(os.path.join(path, name), (stamp, stamp))


def test_many_batches_out_of_order_and_restart(spark, scratch_dir):
    schema = "pickup_at timestamp_ntz"
    landing = os.path.join(scratch_dir, "landing")
    location = os.path.join(scratch_dir, "job")
    import datetime as dt
    t = lambda h: dt.datetime(2025, 1, 1 + h // 24, h % 24, 15)
    _land(spark, [(t(5),), (t(5),), (t(40),)], landing, schema)
    _land(spark, [(t(1),)], landing, schema)  # far out of time order
    src = lambda: stream_files(spark, landing, spark.read.parquet(landing).schema, max_files_per_trigger=1)
    run_update_query(counts.hourly_trip_counts_stream(src()), location)
    # A restart after more files land only processes the new ones.
    _land(spark, [(t(5),), (t(2),)], landing, schema)
    run_update_query(counts.hourly_trip_counts_stream(src()), location)
    run_update_query(counts.hourly_trip_counts_stream(src()), location)
    got = sorted((r[0].hour + 24 * (r[0].day - 1), r[1]) for r in spark_rows(read_current(spark, location, ["window_start"])))
    assert got == [(1, 1), (2, 1), (5, 3), (40, 1)]


def test_watermark_drops_plays_of_closed_windows(spark, scratch_dir):
    schema = "id_date string, id_time string"
    landing = os.path.join(scratch_dir, "plays")
    _land(spark, [("20250101", "3010"), ("20250101", "3011")], landing, schema)
    _land(spark, [("20250105", "3008")], landing, schema)
    _land(spark, [("2025-01-05", "3009")], landing, schema)
    _land(spark, [("20250101", "3010")], landing, schema)  # its window was already emitted
    _land(spark, [("20250110", "3000")], landing, schema)
    src = stream_files(spark, landing, spark.read.parquet(landing).schema, max_files_per_trigger=1)
    out = counts.run_late_plays_by_hour(spark, src, os.path.join(scratch_dir, "job"), lateness="1 day")
    got = sorted((r.window_start.day, r.window_start.hour, r.plays) for r in out.collect())
    # The Jan 10 window is still open when the input ends and counts as well.
    assert got == [(1, 10, 1), (1, 11, 1), (5, 8, 1), (5, 9, 1), (10, 0, 1)]


def test_stored_plays_are_replayed_in_order_of_arrival(spark, scratch_dir):
    # One play a day, logged at once, then one for the first hour that arrives at the very end.
    days = [(f"202501{d:02d}", "3010", f"2025-01-{d:02d} 11:00:00") for d in range(1, 29)]
    rows = [("20250101", "3010", "2025-01-29 11:00:00"), *days]
    stored = (spark.createDataFrame(rows, "id_date string, id_time string, t string")
                   .selectExpr("id_date", "id_time", "CAST(t AS TIMESTAMP_NTZ) AS logged_at"))
    out = counts.replay_late_plays_by_hour(spark, stored, os.path.join(scratch_dir, "replay")).collect()
    assert sorted((r.window_start.day, r.plays) for r in out) == [(d, 1) for d in range(1, 29)]


def test_replay_does_not_depend_on_the_number_of_rows(spark, scratch_dir):
    plays = spark.read.parquet(folder("sf0.001") + "/plays.parquet").where("logged_at < '2024-05-01'")
    once, tenfold = (
        {r.window_start: r.plays for r in counts.replay_late_plays_by_hour(spark, rows, os.path.join(scratch_dir, name)).collect()}
        for name, rows in (("once", plays), ("tenfold", plays.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(10)))))))
    assert tenfold == {hour: 10 * n for hour, n in once.items()}
    assert 0 < sum(once.values()) < plays.count()


def test_new_tracks_count_for_earlier_plays(spark, scratch_dir):
    landing, location = os.path.join(scratch_dir, "plays"), os.path.join(scratch_dir, "job")
    _land(spark, [("x",), ("y",), ("x",)], landing, "content_id string")
    tracks = [("x", "pop")]
    run = lambda: sorted(spark_rows(counts.run_stream_plays_by_genre(
        spark, stream_files(spark, landing, spark.read.parquet(landing).schema),
        spark.createDataFrame(tracks, "content_id string, genre string"), location)))
    assert run() == [("pop", 2)]
    tracks.append(("y", "jazz"))
    _land(spark, [("y",)], landing, "content_id string")
    assert run() == [("jazz", 2), ("pop", 2)]


def test_replayed_batch_never_double_counts(spark, scratch_dir):
    from sparkfold.streaming.state_table import update_writer
    location = os.path.join(scratch_dir, "replay")
    write = update_writer(os.path.join(location, "table"))
    first = spark.createDataFrame([("a", 2), ("b", 1)], "word string, n long")
    write(first, 0)
    write(first, 0)  # the same batch replayed after a failure
    write(spark.createDataFrame([("a", 5)], "word string, n long"), 1)
    got = sorted(spark_rows(read_current(spark, location, ["word"])))
    assert got == [("a", 5), ("b", 1)]


def test_streams_read_tables_written_as_folders_and_empty_sources(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    docs = spark.createDataFrame([(1, "a b a"), (2, None)], "doc_id long, text string")
    docs.repartition(2).write.parquet(os.path.join(tables, "documents.parquet"))
    got = sorted(spark_rows(counts.stream_word_count(spark, tables)))
    assert got == [("a", 2), ("b", 1)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    empty.write.parquet(os.path.join(scratch_dir, "empty", "documents.parquet"))
    assert spark_rows(counts.stream_word_count(spark, os.path.join(scratch_dir, "empty"))) == []
