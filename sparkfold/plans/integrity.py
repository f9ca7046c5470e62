"""Integrity of the marts: fact keys that no dimension row has."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.functions.clean import clean
from sparkfold.sources import spool
from sparkfold.tables import read_table


def unmatched_keys_of(fact: DataFrame, name: str, dimensions: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys of ``fact`` missing from its dimensions, with the fact rows that have them.

    ``dimensions`` maps each dimension's name to its table and key column, which the fact shares.
    Keys compare cleaned, as text; an empty key never matches. The fact is read once for all
    dimensions and counted per key before the comparison.
    """
    keys = F.array(*[F.struct(F.lit(d).alias("dimension"), clean(key).alias("dim_key"))
                     for d, (_, key) in dimensions.items()])
    used = fact.select(F.inline(keys)).groupBy("dimension", "dim_key").agg(F.count(F.lit(1)).alias("n_rows"))
    known = None
    for d, (table, key) in dimensions.items():
        own = table.select(F.lit(d).alias("dimension"), clean(key).alias("dim_key")).where(F.col("dim_key") != "")
        known = own if known is None else known.union(own)
    return (used.join(known, ["dimension", "dim_key"], "left_anti")
                .select(F.lit(name).alias("fact"), "dimension", "dim_key", "n_rows"))


def unmatched_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched keys of plays and subscription facts: the rows that joined reports lose."""
    plays, listeners, tracks, exports, facts, offers, territories, segments, dates = (
        read_table(spark, folder, t) for t in ("plays", "listeners", "tracks", "exports", "sub_facts", "offers",
                                               "territories", "age_segments", "sub_dates"))
    return unmatched_keys_of(plays, "plays", {
        "listeners": (listeners, "user_id"), "tracks": (tracks, "content_id"),
        "locations": (spool.locations(exports), "location_id"), "sources": (spool.sources(exports), "source_id"),
        "devices": (spool.devices(exports), "device_id"),
    }).union(unmatched_keys_of(facts, "sub_facts", {
        "offers": (offers, "offer_id"), "territories": (territories, "region_id"),
        "age_segments": (segments, "segment_id"), "sub_dates": (dates, "date_id")}))
