"""Streaming counts: word counts, plays per genre, trips per hour, and watermarked play hours.

Each job reads its source incrementally, keeps its progress in a checkpoint, and keeps
its results in a table under a caller-chosen location, so it can run continuously or
be restarted. Run to completion, the running jobs equal their batch counterparts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.functions.clean import clean, play_date, time_key_hour
from sparkfold.functions.text import raw_tokens
from sparkfold.plans.dimensions import track_genres
from sparkfold.session import new_run_dir
from sparkfold.streaming.replay import arrivals
from sparkfold.streaming.state_table import read_current, run_update_query, stream_table
from sparkfold.tables import read_table


def word_counts_stream(documents: DataFrame) -> DataFrame:
    """Running count of raw tokens over a stream of documents."""
    return raw_tokens(documents).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def content_counts_stream(plays: DataFrame) -> DataFrame:
    """Running count of plays per content id."""
    keyed = plays.select(clean("content_id").alias("content_id")).where(F.col("content_id") != "")
    return keyed.groupBy("content_id").agg(F.count(F.lit(1)).alias("plays"))


def hourly_trip_counts_stream(trips: DataFrame) -> DataFrame:
    """Running count of trips per pickup hour. No watermark: late trips still count."""
    # The wall-clock text is cut, so the session's time zone and its clock changes play no part.
    clock = F.substring(F.col("pickup_at").cast("timestamp_ntz").cast("string"), 1, 13)
    start = F.to_timestamp_ntz(F.concat(clock, F.lit(":00:00")))
    return (trips.groupBy(start.alias("window_start"))
                 .agg(F.count(F.lit(1)).alias("n")))


def play_event_time(id_date, id_time):
    """Event time of a play: its date plus the hour of its ``30HH`` time key (null if invalid)."""
    hour = time_key_hour(id_time)
    day = play_date(id_date)
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + hour.cast("long") * 3600)


def watermarked_hourly_plays_stream(plays: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Hourly play counts by event time (play date and hour), with a lateness limit.

    The watermark trails the latest play time seen by ``lateness``. Once it passes a window's
    end, the window is closed: its state is discarded, so state stays bounded however long the
    stream runs, and later plays for it are dropped (Spark counts them in
    ``numRowsDroppedByWatermark``).
    """
    timed = (plays.select(play_event_time(F.col("id_date"), F.col("id_time")).alias("played_at"))
                  .where(F.col("played_at").isNotNull()))
    return (timed.withWatermark("played_at", lateness)
                 .groupBy(F.window("played_at", "1 hour"))
                 .agg(F.count(F.lit(1)).alias("plays"))
                 .select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "plays"))


def run_stream_word_count(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    counts = word_counts_stream(documents)
    run_update_query(counts, location)
    return read_current(spark, location, ["word"], counts.schema)


def run_stream_plays_by_genre(spark: SparkSession, plays: DataFrame, tracks: DataFrame,
                              location: str) -> DataFrame:
    """Plays are counted per content id; genres join when the result is read.

    So tracks added or changed between two runs count for all plays, earlier ones included.
    """
    counts = content_counts_stream(plays)
    run_update_query(counts, location)
    current = read_current(spark, location, ["content_id"], counts.schema)
    return (current.join(track_genres(tracks), "content_id")
                   .groupBy("genre").agg(F.sum("plays").cast("long").alias("plays")))


def run_stream_trips_by_hour(spark: SparkSession, trips: DataFrame, location: str) -> DataFrame:
    counts = hourly_trip_counts_stream(trips)
    run_update_query(counts, location, small_state=True)
    return read_current(spark, location, ["window_start"], counts.schema)


def run_late_plays_by_hour(spark: SparkSession, plays: DataFrame, location: str,
                           lateness: str = "1 day") -> DataFrame:
    """Keep the counts of all windows, closed and open, in a running table."""
    windows = watermarked_hourly_plays_stream(plays, lateness)
    run_update_query(windows, location, small_state=True)
    return read_current(spark, location, ["window_start", "window_end"], windows.schema)


def replay_late_plays_by_hour(spark: SparkSession, plays: DataFrame, location: str,
                              lateness: str = "1 day") -> DataFrame:
    """The report over a stored table of plays, replayed in the periods in which they were logged."""
    rows = plays.select("id_date", "id_time", "logged_at")
    for source in arrivals(rows, "logged_at", f"{location}/arrivals"):
        windows = watermarked_hourly_plays_stream(source, lateness)
        run_update_query(windows, location, small_state=True)
    return read_current(spark, location, ["window_start", "window_end"], watermarked_hourly_plays_stream(rows, lateness).schema)


# Jobs over a folder of tables: each run keeps its state in a new folder under the
# session's shared working folder (spark.checkpoint.dir).

def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream_word_count(spark, stream_table(spark, folder, "documents").select("text"),
                                 new_run_dir(spark, "stream_word_count"))


def stream_plays_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream_plays_by_genre(spark, stream_table(spark, folder, "plays"),
                                     read_table(spark, folder, "tracks"),
                                     new_run_dir(spark, "stream_plays_by_genre"))


def stream_trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream_trips_by_hour(spark, stream_table(spark, folder, "taxi_trips"),
                                    new_run_dir(spark, "stream_trips_by_hour"))


def late_plays_by_hour_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    return replay_late_plays_by_hour(spark, read_table(spark, folder, "plays"),
                                     new_run_dir(spark, "late_plays_by_hour_watermarked"))


# DuckDB statement of the batch result the trip stream must reach.
STREAM_TRIPS_BY_HOUR_SQL = """
SELECT CAST(date_trunc('hour', pickup_at) AS TIMESTAMP) AS window_start, count(*) AS n
FROM taxi_trips GROUP BY 1
"""
