"""The mart's reporting table: every clean play with what was known of its listener, track and place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkfold.functions.clean import clean
from sparkfold.operators.relational import lookup, spread_lookup
from sparkfold.plans.dimensions import daily_profiles_of, unique_listeners_of, unique_tracks_of
from sparkfold.plans.plays import load_plays_of
from sparkfold.sources import spool
from sparkfold.tables import read_table

BEGINNING = "date'0001-01-01'"
COLUMNS = ["play_date", "user_id", "content_id", "duration_sec", "revenue_usd", "logged_at", "signup_country",
           "age_band", "tier", "artist", "genre", "device_type", "source_type", "location_country"]


def listener_periods_of(listeners: DataFrame, profiles: DataFrame) -> DataFrame:
    """What holds for a listener from ``valid_from`` until before ``valid_before``.

    Each snapshot begins a period. The first period of every listener begins before all
    plays and has no age band and tier, so any play of a known listener falls in exactly one.
    """
    countries = unique_listeners_of(listeners).select("user_id", "signup_country")
    snapshots = daily_profiles_of(profiles).select("user_id", "snapshot_date", "age_band", "tier")
    nobody = F.lit(None).cast("string")
    firsts = (countries.select("user_id").union(snapshots.select("user_id")).distinct()
              .select("user_id", F.expr(BEGINNING).alias("snapshot_date"), nobody.alias("age_band"), nobody.alias("tier")))
    following = F.lead("snapshot_date").over(Window.partitionBy("user_id").orderBy("snapshot_date"))
    periods = snapshots.union(firsts).select("user_id", F.col("snapshot_date").alias("valid_from"),
                                             following.alias("valid_before"), "age_band", "tier")
    return periods.join(countries, "user_id", "left")


def _greatest(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """The greatest value per cleaned key of a spool's dimension, which has a fixed size."""
    return (rows.select(clean(key).alias(key), value).where(F.col(key) != "")
                .groupBy(key).agg(F.max(value).alias(name)))


def enriched_plays_of(plays: DataFrame, listeners: DataFrame, profiles: DataFrame, tracks: DataFrame,
                      exports: DataFrame) -> DataFrame:
    """One row per clean play; lookups neither drop nor multiply plays.

    ``age_band`` and ``tier`` are those of the listener's latest snapshot on or before the play's
    date, so later snapshots never change past plays. The busiest listener and the most played
    tracks are dealt over several tasks.
    """
    rows = load_plays_of(plays).select(*COLUMNS[:6], "device_id", "source_id", "location_id")
    for key, dimension in (("device_id", _greatest(spool.devices(exports), "device_id", "device_type", "device_type")),
                           ("source_id", _greatest(spool.sources(exports), "source_id", "source_type", "source_type")),
                           ("location_id", _greatest(spool.locations(exports), "location_id", "country",
                                                     "location_country"))):
        rows = lookup(rows, dimension, key, bounded=True, how="left").drop(key)
    rows = spread_lookup(rows, unique_tracks_of(tracks).select("content_id", "artist", "genre"), "content_id")
    day = F.coalesce("play_date", F.expr(BEGINNING))
    then = (F.col("valid_from") <= day) & (F.col("valid_before").isNull() | (day < F.col("valid_before")))
    return spread_lookup(rows, listener_periods_of(listeners, profiles), "user_id", then).select(*COLUMNS)


def enriched_plays(spark: SparkSession, folder: str) -> DataFrame:
    tables = ("plays", "listeners", "listener_profiles", "tracks", "exports")
    return enriched_plays_of(*(read_table(spark, folder, t) for t in tables))
