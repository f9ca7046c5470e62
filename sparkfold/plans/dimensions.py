"""Music-mart dimensions reduced to one row per key, and their validation report.

The listener and track dimensions repeat a few keys with other attribute values. Each
is reduced with one aggregate per key (``max`` over a struct of the ranking columns)
so that joins never multiply plays and results repeat from run to run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkfold.functions.clean import clean
from sparkfold.operators.relational import greatest_per_key
from sparkfold.session import list_subfolders
from sparkfold.sources.sinks import write_table
from sparkfold.tables import read_table


def unique_listeners_of(listeners: DataFrame) -> DataFrame:
    """One row per cleaned user id: greatest country, then username, then latest signup."""
    rows = listeners.select(clean("user_id").alias("user_id"), "username",
                            clean("signup_country").alias("signup_country"), "signup_date")
    best = greatest_per_key(rows.where(F.col("user_id") != ""), ["user_id"],
                            ["signup_country", "username", "signup_date"])
    return best.select("user_id", "username", "signup_country", "signup_date")


def unique_tracks_of(tracks: DataFrame) -> DataFrame:
    """One row per cleaned content id: greatest genre, then title, then artist."""
    rows = tracks.select(clean("content_id").alias("content_id"), "title", "artist",
                         "content_type", clean("genre").alias("genre"))
    best = greatest_per_key(rows.where(F.col("content_id") != ""), ["content_id"],
                            ["genre", "title", "artist", "content_type"])
    return best.select("content_id", "title", "artist", "content_type", "genre")


def track_genres(tracks: DataFrame) -> DataFrame:
    """(content_id, genre) with the greatest cleaned genre per cleaned content id."""
    rows = tracks.select(clean("content_id").alias("content_id"), clean("genre").alias("genre"))
    return greatest_per_key(rows.where(F.col("content_id") != ""), ["content_id"], ["genre"])


def listener_countries(listeners: DataFrame) -> DataFrame:
    """(user_id, country) with the greatest cleaned signup country per cleaned user id."""
    rows = listeners.select(clean("user_id").alias("user_id"), clean("signup_country").alias("country"))
    return greatest_per_key(rows.where(F.col("user_id") != ""), ["user_id"], ["country"])


def listener_age_bands(profiles: DataFrame) -> DataFrame:
    """(user_id, age_band) with the greatest cleaned band over all of a listener's snapshots."""
    rows = profiles.select(clean("user_id").alias("user_id"), clean("age_band").alias("age_band"))
    return greatest_per_key(rows.where(F.col("user_id") != ""), ["user_id"], ["age_band"])


PROFILE_COLUMNS = ["user_id", "snapshot_date", "age", "age_band", "tier", "listening_hours"]
TIE_ORDER = ["age_band", "age", "tier", "listening_hours"]


def _listener_snapshots(snapshots: DataFrame) -> DataFrame:
    rows = snapshots.select(clean("user_id").alias("user_id"), *PROFILE_COLUMNS[1:])
    return rows.where(F.col("user_id") != "")


def latest_profiles_of(snapshots: DataFrame) -> DataFrame:
    """Each listener's latest snapshot; ties go to the greatest band, age, tier, hours."""
    best = greatest_per_key(_listener_snapshots(snapshots), ["user_id"], ["snapshot_date", *TIE_ORDER])
    return best.select(*PROFILE_COLUMNS)


def daily_profiles_of(snapshots: DataFrame) -> DataFrame:
    """One snapshot per listener and date, chosen by the same ties."""
    best = greatest_per_key(_listener_snapshots(snapshots), ["user_id", "snapshot_date"], TIE_ORDER)
    return best.select(*PROFILE_COLUMNS)


def profile_history_of(snapshots: DataFrame) -> DataFrame:
    """Periods in which a listener kept one age band and tier, from their first snapshot on.

    A period ends the day before the next one begins; the last one is open. Returning to an
    earlier tier begins a new period.
    """
    in_order = Window.partitionBy("user_id").orderBy("snapshot_date")
    state = F.struct("age_band", "tier")
    changed = F.lag(state).over(in_order).isNull() | ~F.lag(state).over(in_order).eqNullSafe(state)
    periods = (daily_profiles_of(snapshots).withColumn("changed", changed)
               .withColumn("period", F.count_if("changed").over(in_order))
               .groupBy("user_id", "period")
               .agg(F.min("snapshot_date").alias("valid_from"), F.first("age_band").alias("age_band"),
                    F.first("tier").alias("tier"), F.count("*").alias("snapshots")))
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("period"))
    return periods.select("user_id", "valid_from", F.date_sub(following, 1).alias("valid_to"),
                          "age_band", "tier", "snapshots")


def _merge(spark: SparkSession, snapshots: DataFrame, table: str,
           reduce: Callable[[DataFrame], DataFrame]) -> str:
    """Write the stored and the new snapshots, reduced together, as the next state of ``table``.

    Reducing keeps a greatest row per key, so the order of arrival does not matter and merging
    the same rows twice changes nothing. The new state appears under its name only when it is
    complete, so a rerun after a stop begins from the last complete one.
    """
    states = _states(spark, table)
    rows = snapshots.select(*PROFILE_COLUMNS)
    if states:
        rows = rows.unionByName(spark.read.parquet(states[-1]))
    number = int(states[-1].rsplit("-", 1)[1]) + 1 if states else 1
    return write_table(reduce(rows), f"{table.rstrip('/')}/state-{number:06d}")


def _states(spark: SparkSession, table: str) -> list[str]:
    return [f"{table.rstrip('/')}/{name}" for name in list_subfolders(spark, table) if name.startswith("state-")]


def merge_latest_profiles(spark: SparkSession, snapshots: DataFrame, table: str) -> str:
    """Upsert snapshots into the table of each listener's latest one; returns the new state's folder."""
    return _merge(spark, snapshots, table, latest_profiles_of)


def merge_profile_history(spark: SparkSession, snapshots: DataFrame, table: str) -> str:
    """Add snapshots to the stored history; one that arrives late corrects the periods around it."""
    return _merge(spark, snapshots, table, daily_profiles_of)


def read_profiles_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest state that a merge has written."""
    states = _states(spark, table)
    if not states:
        raise FileNotFoundError(f"no merge has written {table} yet")
    return spark.read.parquet(states[-1])


def read_profile_history(spark: SparkSession, table: str) -> DataFrame:
    """The periods of all snapshots merged so far."""
    return profile_history_of(read_profiles_table(spark, table))


def listening_hours_by_tier_of(snapshots: DataFrame) -> DataFrame:
    """Listeners, total and mean listening hours per tier, from each listener's latest snapshot."""
    latest = latest_profiles_of(snapshots)
    return latest.groupBy("tier").agg(F.count(F.lit(1)).alias("listeners"),
                                      F.sum("listening_hours").alias("total_hours"),
                                      F.avg("listening_hours").alias("avg_hours"))


def dimension_key_conflicts_of(listeners: DataFrame, tracks: DataFrame) -> DataFrame:
    """Keys whose repeated rows carry more than one distinct cleaned attribute value.

    Counted in two aggregates (per key and value, then per key) rather than with a
    distinct aggregate, so both have a map-side partial phase.
    """
    rows = (listeners.select(F.lit("listeners").alias("dimension"), clean("user_id").alias("dim_key"),
                             clean("signup_country").alias("value"))
            .unionByName(tracks.select(F.lit("tracks").alias("dimension"),
                                       clean("content_id").alias("dim_key"),
                                       clean("genre").alias("value"))))
    per_value = (rows.where(F.col("dim_key") != "")
                 .groupBy("dimension", "dim_key", "value").agg(F.count(F.lit(1)).alias("n")))
    per_key = per_value.groupBy("dimension", "dim_key").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_values"))
    return per_key.where(F.col("n_values") > 1)


def unique_listeners(spark: SparkSession, folder: str) -> DataFrame:
    return unique_listeners_of(read_table(spark, folder, "listeners"))


def unique_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return unique_tracks_of(read_table(spark, folder, "tracks"))


def listener_profile_latest(spark: SparkSession, folder: str) -> DataFrame:
    return latest_profiles_of(read_table(spark, folder, "listener_profiles"))


def listener_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    return profile_history_of(read_table(spark, folder, "listener_profiles"))


def listening_hours_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    return listening_hours_by_tier_of(read_table(spark, folder, "listener_profiles"))


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_key_conflicts_of(read_table(spark, folder, "listeners"),
                                      read_table(spark, folder, "tracks"))
