"""The mart's reporting cube: plays, listeners and revenue for every combination of four labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkfold.functions.clean import UNKNOWN
from sparkfold.operators.relational import greatest_per_key, lookup, spread_lookup
from sparkfold.plans.dimensions import listener_countries, track_genres
from sparkfold.plans.plays import load_plays_of
from sparkfold.sources import spool
from sparkfold.tables import read_table

PLAY_LABELS = ["month", "genre", "device_type"]  # these differ between a listener's plays; the country doesn't


def with_first_rows(rows: DataFrame) -> DataFrame:
    """Adds, for each subset of the play labels, 1 on one row of each listener and combination, else 0.

    Their sums count distinct listeners without repeating a row per subset. Column ``first_<n>`` has a
    bit for each label left out, as ``grouping_id`` has. Three orders of a listener's rows serve all.
    """
    for i in range(len(PLAY_LABELS)):
        order, firsts = PLAY_LABELS[i:] + PLAY_LABELS[:i], {}
        in_order = Window.partitionBy("user_id").orderBy(*order)
        for size in range(min(i, 1), len(order)):
            combination = F.struct("user_id", *order[:size])
            left_out = int("".join(str(int(c not in order[:size])) for c in PLAY_LABELS), 2)
            firsts[f"first_{left_out}"] = (~F.lag(combination).over(in_order).eqNullSafe(combination)).cast("int")
        rows = rows.withColumns(firsts)
    return rows.withColumn("first_0", F.lit(1))


def mart_cube_of(plays: DataFrame, listeners: DataFrame, tracks: DataFrame, exports: DataFrame) -> DataFrame:
    """Totals per month, listener's country, genre and device type, with all subtotals.

    A null label stands for all its values; plays without a date or a dimension row count under the
    label for unknown ones, so no total loses any. Plays are summed per listener, track and device
    before the lookups, and per labels before the cube, which repeats its rows 16 times.
    """
    keys = ["month", "user_id", "content_id", "device_id"]
    sums = [F.sum("plays").alias("plays"), F.sum("revenue_usd").alias("revenue_usd")]
    rows = (load_plays_of(plays).withColumn("month", F.date_format("play_date", "yyyy-MM")).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("plays"), F.sum("revenue_usd").alias("revenue_usd")))
    devices = greatest_per_key(spool.devices(exports).select("device_id", "device_type").where("device_id != ''"),
                               ["device_id"], ["device_type"])
    rows = lookup(rows, devices, "device_id", bounded=True, how="left")
    rows = spread_lookup(rows, track_genres(tracks), "content_id")
    per_listener = (rows.withColumns({c: F.coalesce(c, F.lit(UNKNOWN)) for c in PLAY_LABELS})
                        .groupBy(*PLAY_LABELS, "user_id").agg(*sums))
    # Even the busiest listener has few rows now, so the merge join leaves each one's rows in one task.
    per_listener = (lookup(per_listener, listener_countries(listeners).hint("merge"), "user_id", how="left")
                    .withColumn("country", F.coalesce("country", F.lit(UNKNOWN))))
    firsts = [f"first_{n}" for n in range(2 ** len(PLAY_LABELS))]
    labels = [*PLAY_LABELS, "country"]
    totals = with_first_rows(per_listener).groupBy(*labels).agg(*sums, *[F.sum(c).alias(c) for c in firsts])
    # A listener has one country, so listeners add up over countries.
    return (totals.cube(*labels)
            .agg(*sums, F.array(*[F.sum(c) for c in firsts]).alias("firsts"), F.grouping_id().alias("left_out"))
            .select("month", "country", "genre", "device_type", "plays",
                    F.get("firsts", F.shiftright("left_out", 1).cast("int")).alias("listeners"), "revenue_usd"))


def mart_cube(spark: SparkSession, folder: str) -> DataFrame:
    return mart_cube_of(*(read_table(spark, folder, t) for t in ("plays", "listeners", "tracks", "exports")))
