"""Play fact reports of the music-streaming mart.

The play fact is by far the largest table and is skewed: one account makes about a
tenth of all plays and track popularity is steep. Reports therefore aggregate plays
by their join key first (a map-side partial aggregate collapses a hot key to one row
per task) and only then join the much smaller result to the dimensions. Dimensions
whose size is fixed by design (the spool exports) are broadcast; the listener and
track dimensions grow with the data and are left to AQE, which broadcasts them only
when their measured size allows and otherwise sort-merge joins with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkfold.functions.clean import LOOSE_DECIMAL_TEXT, UNKNOWN, clean, measure, play_date, time_key_hour
from sparkfold.operators.grid import grid_join, square_shares
from sparkfold.operators.relational import drop_unknown, greatest_per_key, lookup, top_k
from sparkfold.plans.dimensions import (listener_age_bands, listener_countries, track_genres,
                                        unique_tracks_of)
from sparkfold.session import ensure_checkpoint_dir
from sparkfold.sources import spool
from sparkfold.tables import read_table

PLAY_KEYS = ["user_id", "location_id", "source_id", "content_id", "device_id"]
RAW_COLUMNS = ["id_date", "id_time", "user_id", "location_id", "source_id", "content_id",
               "device_id", "duration_sec", "n_streams", "revenue_usd", "n_valid_streams",
               "logged_at"]


def typed_plays(plays: DataFrame) -> DataFrame:
    """Cleaned keys, parsed play date and measures for every play row."""
    return plays.select(
        play_date("id_date").alias("play_date"), clean("id_time").alias("time_id"),
        *[clean(k).alias(k) for k in PLAY_KEYS],
        measure("duration_sec", LOOSE_DECIMAL_TEXT).alias("duration_sec"), "n_streams",
        measure("revenue_usd", LOOSE_DECIMAL_TEXT).alias("revenue_usd"), "n_valid_streams", "logged_at")


def load_plays_of(plays: DataFrame) -> DataFrame:
    """Typed plays: rows with a user, a content item and two parsable measures."""
    typed = typed_plays(plays)
    return typed.where((F.col("user_id") != "") & (F.col("content_id") != "")
                       & F.col("duration_sec").isNotNull() & F.col("revenue_usd").isNotNull())


def rejection_reason() -> F.Column:
    """The first check a raw play row fails, or null when it passes them all."""
    return (F.when(clean("user_id") == "", F.lit("empty_user"))
             .when(clean("content_id") == "", F.lit("empty_content"))
             .when(measure("duration_sec", LOOSE_DECIMAL_TEXT).isNull(), F.lit("bad_duration"))
             .when(measure("revenue_usd", LOOSE_DECIMAL_TEXT).isNull(), F.lit("bad_revenue")))


def plays_quarantine_of(plays: DataFrame) -> DataFrame:
    """Raw play rows that the load rejects, unchanged, with the first failing check."""
    return (plays.select(*RAW_COLUMNS, rejection_reason().alias("reason"))
                 .where(F.col("reason").isNotNull()))


def plays_rejects_by_reason_of(plays: DataFrame) -> DataFrame:
    """Rejected play rows per first failing check: a data-quality summary of the load."""
    return (plays.select(rejection_reason().alias("reason")).where(F.col("reason").isNotNull())
                 .groupBy("reason").agg(F.count(F.lit(1)).alias("n")))


def plays_by_hour_of_day_of(plays: DataFrame) -> DataFrame:
    """Play rows and distinct listeners per hour of the day, to find the listening peaks."""
    p = (plays.select(time_key_hour("id_time").alias("hour"), clean("user_id").alias("user_id"))
              .where(F.col("hour").isNotNull()))
    per_user = p.groupBy("hour", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("hour").agg(F.sum("n").cast("long").alias("plays"),
                                        F.count_if(F.col("user_id") != "").alias("listeners"))


def late_play_share_by_day_of(plays: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per play date: plays with a valid date and hour, those logged more than
    ``late_after_hours`` after the start of their play hour, and the late share."""
    day = play_date("id_date")
    hour = time_key_hour("id_time")
    # Wall-clock arithmetic (timestamp without time zone), like logged_at itself.
    played = day.cast("timestamp_ntz") + F.make_interval(hours=hour)
    late = F.col("logged_at") > played + F.make_interval(hours=F.lit(late_after_hours))
    p = plays.select(day.alias("play_date"), late.alias("late")).where(F.col("late").isNotNull())
    out = p.groupBy("play_date").agg(F.count(F.lit(1)).alias("plays"), F.count_if("late").alias("late_plays"))
    return out.withColumn("late_share", F.col("late_plays") / F.col("plays"))


def _content_counts(plays: DataFrame) -> DataFrame:
    cid = clean("content_id").alias("content_id")
    return (plays.select(cid, "n_valid_streams").where(F.col("content_id") != "")
                 .groupBy("content_id")
                 .agg(F.count(F.lit(1)).alias("plays"),
                      F.sum("n_valid_streams").cast("long").alias("valid")))


def plays_by_content_of(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Play rows per matched content id, with its genre."""
    counts = _content_counts(plays)
    return lookup(counts, track_genres(tracks), "content_id").select("content_id", "genre", "plays")


def plays_by_genre_of(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per-content play counts summed per genre."""
    return (plays_by_content_of(plays, tracks).groupBy("genre")
            .agg(F.sum("plays").cast("long").alias("plays")))


def valid_play_share_by_genre_of(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays, valid plays and their ratio per genre."""
    joined = lookup(_content_counts(plays), track_genres(tracks), "content_id")
    out = joined.groupBy("genre").agg(F.sum("plays").cast("long").alias("plays"),
                                      F.sum("valid").cast("long").alias("valid"))
    return out.withColumn("share", F.col("valid").cast("double") / F.col("plays"))


def top_tracks_of(plays: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """The k most played content ids (ties by id), with the greatest title when known."""
    counts = _content_counts(plays).select("content_id", "plays")
    best = top_k(counts, [F.col("plays").desc(), F.col("content_id").asc()], k)
    # The k winners are used twice; checkpointing those k rows keeps plays to one scan.
    ensure_checkpoint_dir(plays.sparkSession)
    best = best.checkpoint(eager=True)
    ids = best.select("content_id")
    # Only the k winning ids are looked up, so the broadcast side is bounded by k.
    titles = (tracks.select(clean("content_id").alias("content_id"), "title")
                    .join(F.broadcast(ids), "content_id")
                    .groupBy("content_id").agg(F.max("title").alias("title")))
    return (best.join(F.broadcast(titles), "content_id", "left")
                .select("rank", "content_id", "title", "plays"))


def top_artists_of(plays: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """The k most played artists: plays counted per content item, matched to the one
    tracks row kept per content id (see ``unique_tracks_of``), summed per artist."""
    counts = _content_counts(plays).select("content_id", "plays")
    artists = unique_tracks_of(tracks).select("content_id", "artist")
    per_artist = (lookup(counts, artists, "content_id").groupBy("artist")
                  .agg(F.sum("plays").cast("long").alias("plays")))
    best = top_k(per_artist, [F.col("plays").desc(), F.col("artist").asc_nulls_last()], k)
    return best.select("rank", "artist", "plays")


def _dated_users(plays: DataFrame) -> DataFrame:
    return (plays.select(play_date("id_date").alias("play_date"), clean("user_id").alias("user_id"))
                 .where(F.col("play_date").isNotNull()))


def plays_per_day_of(plays: DataFrame) -> DataFrame:
    """Play rows and distinct listeners per play date.

    Counted per (date, user) first, so the hot account is one row per task before the
    shuffle, then per date.
    """
    per_user = _dated_users(plays).groupBy("play_date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("play_date").agg(
        F.sum("n").cast("long").alias("plays"),
        F.count_if(F.col("user_id") != "").alias("listeners"))


def daily_active_listeners_approx_of(plays: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct listeners per play date, in bounded memory.

    Uses Spark's DataSketches HLL sketch with 2^lg_k buckets (relative standard error
    about 1.04 / sqrt(2^lg_k), 0.8 % for the default): a day's sketch stays sparse and
    near exact while it is small and never exceeds a few kilobytes. The sketches merge,
    so per-day results can be rolled up without rereading plays.
    """
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    return (_dated_users(plays).groupBy("play_date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(user, lg_k)).cast("double").alias("listeners_est")))


def avg_revenue_by_country_age_of(plays: DataFrame, listeners: DataFrame,
                                  profiles: DataFrame) -> DataFrame:
    """Mean revenue per play for each listener country and age band."""
    p = (plays.select(clean("user_id").alias("user_id"), measure("revenue_usd").alias("revenue"))
              .where((F.col("user_id") != "") & F.col("revenue").isNotNull()))
    per_user = p.groupBy("user_id").agg(F.sum("revenue").alias("s"), F.count(F.lit(1)).alias("n"))
    joined = lookup(lookup(per_user, listener_countries(listeners), "user_id"),
                    listener_age_bands(profiles), "user_id")
    joined = drop_unknown(joined, ["country", "age_band"], UNKNOWN)
    return (joined.groupBy("country", "age_band")
            .agg((F.sum("s") / F.sum("n")).alias("avg_revenue")))


def avg_duration_by_country_age_genre_of(plays: DataFrame, tracks: DataFrame, listeners: DataFrame,
                                         profiles: DataFrame) -> DataFrame:
    """Mean play duration per listener country, age band and genre."""
    p = (plays.select(clean("user_id").alias("user_id"), clean("content_id").alias("content_id"),
                      measure("duration_sec").alias("duration"))
              .where((F.col("user_id") != "") & (F.col("content_id") != "")
                     & F.col("duration").isNotNull()))
    per_pair = p.groupBy("user_id", "content_id").agg(F.sum("duration").alias("s"),
                                                      F.count(F.lit(1)).alias("n"))
    genres = drop_unknown(lookup(per_pair, track_genres(tracks), "content_id"), ["genre"], UNKNOWN)
    per_user = genres.groupBy("user_id", "genre").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    joined = lookup(lookup(per_user, listener_countries(listeners), "user_id"),
                    listener_age_bands(profiles), "user_id")
    joined = drop_unknown(joined, ["country", "age_band"], UNKNOWN)
    return (joined.groupBy("country", "age_band", "genre")
            .agg((F.sum("s") / F.sum("n")).alias("avg_duration")))


def _star_inputs(plays: DataFrame, tracks: DataFrame, listeners: DataFrame):
    fact = (plays.select(clean("user_id").alias("user_id"), clean("content_id").alias("content_id"),
                         "id_date", "logged_at")
                 .where((F.col("user_id") != "") & (F.col("content_id") != "")))
    countries = listener_countries(listeners).withColumnRenamed("country", "signup_country")
    return fact, track_genres(tracks), countries


STAR_COLUMNS = ["user_id", "content_id", "id_date", "logged_at", "genre", "signup_country"]


def grid_star_join_of(plays: DataFrame, tracks: DataFrame, listeners: DataFrame,
                      shares: tuple[int, int] | None = None) -> DataFrame:
    """Plays with their genre and signup country through a hash-grid join.

    Without ``shares`` the grid is square with one cell per shuffle partition.
    """
    fact, genres, countries = _star_inputs(plays, tracks, listeners)
    if shares is None:
        shares = square_shares(int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return grid_join(fact, [(genres, "content_id"), (countries, "user_id")], shares).select(*STAR_COLUMNS)


def star_join_of(plays: DataFrame, tracks: DataFrame, listeners: DataFrame) -> DataFrame:
    """The same rows as ``grid_star_join_of`` through a plain chain of joins."""
    fact, genres, countries = _star_inputs(plays, tracks, listeners)
    return fact.join(genres, "content_id").join(countries, "user_id").select(*STAR_COLUMNS)


def plays_by_location_country_of(plays: DataFrame, exports: DataFrame) -> DataFrame:
    """Plays and distinct listeners per country and continent of the play location."""
    locs = greatest_per_key(spool.locations(exports).select("location_id", "country", "continent"),
                            ["location_id"], ["country", "continent"])
    p = plays.select(clean("location_id").alias("location_id"), clean("user_id").alias("user_id"))
    joined = lookup(p, locs, "location_id", bounded=True)
    per_user = joined.groupBy("country", "continent", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("country", "continent").agg(
        F.sum("n").cast("long").alias("plays"),
        F.count_if(F.col("user_id") != "").alias("listeners"))


def revenue_by_device_type_of(plays: DataFrame, exports: DataFrame) -> DataFrame:
    """Plays and revenue per device type of the device dimension."""
    devs = greatest_per_key(spool.devices(exports).select("device_id", "device_type"),
                            ["device_id"], ["device_type"])
    p = (plays.select(clean("device_id").alias("device_id"), measure("revenue_usd").alias("revenue"))
              .where(F.col("revenue").isNotNull()))
    joined = lookup(p, devs, "device_id", bounded=True)
    return joined.groupBy("device_type").agg(F.count(F.lit(1)).alias("plays"),
                                             F.sum("revenue").alias("revenue"))


def plays_by_source_category_of(plays: DataFrame, exports: DataFrame) -> DataFrame:
    """Plays per source type and category of the source dimension."""
    srcs = greatest_per_key(spool.sources(exports).select("source_id", "source_type", "source_category"),
                            ["source_id"], ["source_type", "source_category"])
    p = plays.select(clean("source_id").alias("source_id"))
    joined = lookup(p, srcs, "source_id", bounded=True)
    return joined.groupBy("source_type", "source_category").agg(F.count(F.lit(1)).alias("plays"))


# Reports over a folder of tables.

def listener_retention_of(plays: DataFrame) -> DataFrame:
    """Share of the listeners who started in a month that still listen in each later month.

    Plays are reduced to each listener's set of months first, so repeated rows and the hot
    account cost one small row per task.
    """
    month = F.trunc("play_date", "month")
    months = (_dated_users(plays).where(F.col("user_id") != "")
              .groupBy("user_id").agg(F.collect_set(month).alias("months")))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("listeners"))
    # All of a cohort listen in its first month. The window sees one row per month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
                  .select("cohort_month", "months_since", "cohort_size", "listeners",
                          (F.col("listeners") / F.col("cohort_size")).alias("retention")))


def artist_royalties_by_month_of(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays, revenue and share of the month's revenue per artist; a play sent twice is paid once.

    Plays of unknown tracks and dates keep their revenue, under a null artist or month.
    """
    per_track = (load_plays_of(plays.select(*RAW_COLUMNS).distinct())
                 .groupBy(F.trunc("play_date", "month").alias("month"), "content_id")
                 .agg(F.count(F.lit(1)).alias("plays"), F.sum("revenue_usd").alias("revenue_usd")))
    artists = unique_tracks_of(tracks).select("content_id", "artist")
    per_artist = (per_track.join(artists, "content_id", "left").groupBy("month", "artist")
                  .agg(F.sum("plays").cast("long").alias("plays"), F.sum("revenue_usd").alias("revenue_usd")))
    totals = per_track.groupBy(F.col("month").alias("m")).agg(F.sum("revenue_usd").alias("total"))
    return (per_artist.join(F.broadcast(totals), F.col("month").eqNullSafe(F.col("m")))  # one row per month
                      .select("month", "artist", "plays", "revenue_usd",
                              F.try_divide("revenue_usd", "total").alias("share")))


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    return listener_retention_of(read_table(spark, folder, "plays"))


def artist_royalties_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return artist_royalties_by_month_of(read_table(spark, folder, "plays"), read_table(spark, folder, "tracks"))


def load_plays(spark: SparkSession, folder: str) -> DataFrame:
    return load_plays_of(read_table(spark, folder, "plays"))


def plays_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return plays_quarantine_of(read_table(spark, folder, "plays"))


def plays_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return plays_rejects_by_reason_of(read_table(spark, folder, "plays"))


def plays_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return plays_by_hour_of_day_of(read_table(spark, folder, "plays"))


def late_play_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return late_play_share_by_day_of(read_table(spark, folder, "plays"))


def plays_by_content(spark: SparkSession, folder: str) -> DataFrame:
    return plays_by_content_of(read_table(spark, folder, "plays"), read_table(spark, folder, "tracks"))


def plays_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return plays_by_genre_of(read_table(spark, folder, "plays"), read_table(spark, folder, "tracks"))


def valid_play_share_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return valid_play_share_by_genre_of(read_table(spark, folder, "plays"),
                                        read_table(spark, folder, "tracks"))


def top_tracks(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_tracks_of(read_table(spark, folder, "plays"), read_table(spark, folder, "tracks"), k)


def top_artists(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_artists_of(read_table(spark, folder, "plays"), read_table(spark, folder, "tracks"), k)


def plays_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return plays_per_day_of(read_table(spark, folder, "plays"))


def daily_active_listeners_approx(spark: SparkSession, folder: str) -> DataFrame:
    return daily_active_listeners_approx_of(read_table(spark, folder, "plays"))


def avg_revenue_by_country_age(spark: SparkSession, folder: str) -> DataFrame:
    return avg_revenue_by_country_age_of(read_table(spark, folder, "plays"),
                                         read_table(spark, folder, "listeners"),
                                         read_table(spark, folder, "listener_profiles"))


def avg_duration_by_country_age_genre(spark: SparkSession, folder: str) -> DataFrame:
    return avg_duration_by_country_age_genre_of(read_table(spark, folder, "plays"),
                                                read_table(spark, folder, "tracks"),
                                                read_table(spark, folder, "listeners"),
                                                read_table(spark, folder, "listener_profiles"))


def grid_star_join(spark: SparkSession, folder: str) -> DataFrame:
    return grid_star_join_of(read_table(spark, folder, "plays"), read_table(spark, folder, "tracks"),
                             read_table(spark, folder, "listeners"))


def plays_by_location_country(spark: SparkSession, folder: str) -> DataFrame:
    return plays_by_location_country_of(read_table(spark, folder, "plays"),
                                        read_table(spark, folder, "exports"))


def revenue_by_device_type(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_device_type_of(read_table(spark, folder, "plays"),
                                     read_table(spark, folder, "exports"))


def plays_by_source_category(spark: SparkSession, folder: str) -> DataFrame:
    return plays_by_source_category_of(read_table(spark, folder, "plays"),
                                       read_table(spark, folder, "exports"))
