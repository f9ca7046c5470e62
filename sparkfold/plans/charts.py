"""Weekly charts of the most played tracks.

The weekly plays of every track are saved as text lines, and the chart is built from those
lines, so a new chart size needs no second pass over the plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkfold.functions.clean import clean, play_date
from sparkfold.operators.relational import top_k_per_group
from sparkfold.sources import sinks
from sparkfold.tables import read_table

WEEKLY_COLUMNS = ["week_start", "content_id", "plays"]


def weekly_plays_of(plays: DataFrame) -> DataFrame:
    """Plays of each content id per week from Monday to Sunday; undated plays are left out."""
    day = play_date("id_date")
    rows = plays.select(F.trunc(day, "week").alias("week_start"), clean("content_id").alias("content_id"))
    return (rows.where(F.col("week_start").isNotNull() & (F.col("content_id") != ""))
                .groupBy("week_start", "content_id").agg(F.count("*").alias("plays")))


def weekly_plays_from_lines(spark: SparkSession, path: str) -> DataFrame:
    """Weekly plays that were written as lines."""
    rows = spark.read.text(path).select(sinks.fields_of("value").alias("p"))
    return rows.select(F.col("p")[0].cast("date").alias("week_start"), F.col("p")[1].alias("content_id"),
                       F.col("p")[2].cast("long").alias("plays"))


def weekly_chart_of(weekly: DataFrame, tracks: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most played tracks of every week, with their way through the charts so far.

    ``previous_position`` is that of the calendar week before, so it is null for a track that
    returns after a break, while ``peak_position`` and ``weeks_on_chart`` count all its weeks.
    """
    chart = top_k_per_group(weekly, ["week_start"], [F.desc("plays"), F.asc("content_id")], k, "position")
    by_week = Window.partitionBy("content_id").orderBy("week_start")
    week_before = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    chart = chart.select("*", F.when(week_before, F.lag("position").over(by_week)).alias("previous_position"),
                         F.min("position").over(by_week).alias("peak_position"),
                         F.count("*").over(by_week).alias("weeks_on_chart"))
    titles = (tracks.select(clean("content_id").alias("content_id"), "title")
                    .groupBy("content_id").agg(F.max("title").alias("title")))
    return chart.join(titles, "content_id", "left").select(
        "week_start", "position", "content_id", "title", "plays", "previous_position", "peak_position", "weeks_on_chart")


def weekly_track_chart(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    return weekly_chart_of(weekly_plays_of(read_table(spark, folder, "plays")), read_table(spark, folder, "tracks"), k)
