"""Command-line jobs: run a report over a folder of tables and write its output.

    python -m sparkfold.jobs word_count --tables /data/tables --out /data/out
    python -m sparkfold.jobs top_words --tables /data/tables --out /data/out --k 10

Text reports write ``key<TAB>value`` lines to a new folder ``<out>/<job>-<epoch>`` and
fail rather than overwrite. Loads write their typed table and their rejected lines to
``<out>/<job>-<epoch>/table`` and ``.../quarantine``. Word and retail jobs can read a folder of
raw text or CSV files instead of tables (``--raw``). Jobs of two stages save the first one's
lines beside their output, and ``--resume`` goes on from there after a stop. Streaming jobs keep their
checkpoint and running table under ``<out>/<job>`` so a rerun resumes where the last
run stopped. Each job is one Spark plan from the raw tables to its folder; Spark's
commit protocol publishes files only when the whole write succeeds.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.plans import (charts, cube, deliveries, dimensions, enriched, integrity, mart_exports, plays, recommendations,
                             retail, search, subscriptions, taxi, tpch, transit, words)
from sparkfold.session import path_exists
from sparkfold.sources import sinks, spool, tbl, text_files
from sparkfold.streaming import counts
from sparkfold.streaming.state_table import stream_table
from sparkfold.tables import read_table

# Label of an order line in the basket report: distinct products, then total units.
BASKET_LABEL = "Produits Uniques: %d, Total Exemplaires: %d"


def parse_k(text: str | int | None, default: int = 10) -> int:
    """A top-k size from a job argument: a non-positive k means 1; text must be an integer."""
    if text is None:
        return default
    try:
        k = int(str(text).strip())
    except ValueError as err:
        raise SystemExit(f"k must be an integer, got {text!r}") from err
    return max(k, 1)


def _lines(df: DataFrame, cols, out: str, name: str) -> str:
    return sinks.write_lines(df, cols, sinks.run_folder(out, name))


def _sorted_lines(df: DataFrame, cols, order, out: str, name: str) -> str:
    return sinks.write_sorted_lines(df, cols, order, sinks.run_folder(out, name))


def _load(table: DataFrame, rejects: DataFrame | None, out: str, name: str) -> str:
    """Write the typed table and its quarantine; the run folder appears only with both."""
    def write(staging: str) -> None:
        table.write.parquet(f"{staging}/table")
        if rejects is not None:
            rejects.write.parquet(f"{staging}/quarantine")
    return sinks.publish(table.sparkSession, sinks.run_folder(out, name), write)


def _text_report(report: Callable, keys, value) -> Callable:
    def job(spark, tables, out, name, k=None):
        return _lines(report(spark, tables), [*keys, value], out, name)
    return job


def _job_top_words(spark, tables, out, name, k=None):
    best = words.top_words_of(read_table(spark, tables, "documents").select("text"), parse_k(k))
    return _sorted_lines(best, ["word", "n"], [F.col("rank")], out, name)


def _job_words_sorted_desc(spark, tables, out, name, k=None):
    counted = words.word_count(spark, tables)
    return _sorted_lines(counted, ["word", "n"], [F.col("word").desc()], out, name)


def _job_order_basket(spark, tables, out, name, k=None):
    basket = retail.order_basket(spark, tables)
    label = F.format_string(BASKET_LABEL, F.col("n_products"), F.col("quantity"))
    return _lines(basket, [F.col("order_id"), label], out, name)


def _staged(spark: SparkSession, run: str, first: Callable[[str], str], second: Callable[[str], DataFrame]) -> DataFrame:
    """The second stage's rows, read from the lines that the first one wrote beside ``run``.

    The lines appear only when complete; a run that finds them does not repeat the first stage.
    """
    lines = f"{run}.lines"
    if not path_exists(spark, lines):
        first(lines)
    return second(lines)


def _job_plays_by_genre(spark, tables, out, name, k=None, resume=None):
    run = resume or sinks.run_folder(out, name)
    counted = _staged(spark, run, lambda lines: sinks.write_lines(
        plays.plays_by_content(spark, tables), ["content_id", "genre", "plays"], lines),
        lambda lines: plays_by_genre_from_lines(spark, lines))
    return sinks.write_lines(counted, ["genre", "plays"], run)


def _job_weekly_chart(spark, tables, out, name, k=None, resume=None):
    size, run = parse_k(k, 50), resume or sinks.run_folder(out, name)
    weekly = _staged(spark, run, lambda lines: sinks.write_lines(
        charts.weekly_plays_of(read_table(spark, tables, "plays")), charts.WEEKLY_COLUMNS, lines),
        lambda lines: charts.weekly_plays_from_lines(spark, lines))
    return sinks.write_table(charts.weekly_chart_of(weekly, read_table(spark, tables, "tracks"), size), run)


def _job_delivery(spark, tables, out, name, k=None):
    exports = read_table(spark, tables, "exports")
    return sinks.publish(spark, sinks.run_folder(out, name), lambda p: deliveries.write_delivery(exports, p))


def _job_search_index(spark, tables, out, name, k=None):
    return search.write_index(search.search_index(spark, tables), sinks.run_folder(out, name))


def _from_text(report: Callable[[DataFrame], DataFrame]) -> Callable:
    """A word report over the lines of all files of a folder."""
    def job(spark, raw, out, name, k=None):
        texts = text_files.read_lines(spark, raw).select(F.col("line").alias("text"))
        rows = report(texts, parse_k(k)) if "k" in inspect.signature(report).parameters else report(texts)
        return _lines(rows, ["word", "n"], out, name)
    return job


def _from_csv(report: Callable[[DataFrame], DataFrame], keys: list[str], value: str) -> Callable:
    """A retail report over CSV files; lines that cannot be order lines are set aside."""
    def job(spark, raw, out, name, k=None):
        lines, unreadable = retail.superstore_from_csv(spark, raw)

        def write(staging: str) -> None:
            sinks.write_lines(report(retail.superstore_table(lines)), [*keys, value], f"{staging}/report")
            text_files.read_csv_rejects(spark, raw, retail.COLUMNS).write.parquet(f"{staging}/quarantine/lines")
            unreadable.write.parquet(f"{staging}/quarantine/numbers")
            retail.superstore_rejects(lines).write.parquet(f"{staging}/quarantine/dates")
        return sinks.publish(spark, sinks.run_folder(out, name), write)
    return job


def _job_plays_by_content(spark, tables, out, name, k=None):
    return _lines(plays.plays_by_content(spark, tables), ["content_id", "genre", "plays"], out, name)


def plays_by_genre_from_lines(spark: SparkSession, path: str) -> DataFrame:
    """Sum the per-content lines written by the plays_by_content job per genre."""
    rows = spark.read.text(path).select(sinks.fields_of("value").alias("p")).where(F.size("p") == 3)
    return (rows.groupBy(F.col("p")[1].alias("genre"))
                .agg(F.sum(F.col("p")[2].cast("long")).alias("plays")))


def _job_loads(table_fn, rejects_fn, source):
    def job(spark, tables, out, name, k=None):
        raw = read_table(spark, tables, source)
        return _load(table_fn(raw), rejects_fn(raw) if rejects_fn else None, out, name)
    return job


def _merge_job(merge: Callable[[SparkSession, DataFrame, str], str]) -> Callable:
    def job(spark, tables, out, name, k=None):
        return merge(spark, read_table(spark, tables, "listener_profiles"), f"{out.rstrip('/')}/{name}")
    return job


def _stream_job(run):
    def job(spark, tables, out, name, k=None):
        location = f"{out.rstrip('/')}/{name}"
        run(spark, tables, location)
        return location
    return job


JOBS: dict[str, Callable] = {
    "word_count": _text_report(words.word_count, ["word"], "n"),
    "word_count_filtered": _text_report(words.word_count_filtered, ["word"], "n"),
    "top_words": _job_top_words,
    "words_sorted_desc": _job_words_sorted_desc,
    "profit_by_customer": _text_report(retail.profit_by_customer, ["customer_id"], "profit"),
    "sales_by_date_state": _text_report(retail.sales_by_date_state, ["order_date", "state"], "sales"),
    "sales_by_date_category": _text_report(retail.sales_by_date_category, ["order_date", "category"], "sales"),
    "order_basket": _job_order_basket,
    "customer_order_comments": _text_report(tpch.customer_order_comments, ["custkey", "name"], "comment"),
    "avg_revenue_by_country_age": _text_report(plays.avg_revenue_by_country_age,
                                               ["country", "age_band"], "avg_revenue"),
    "avg_duration_by_country_age_genre": _text_report(plays.avg_duration_by_country_age_genre,
                                                      ["country", "age_band", "genre"], "avg_duration"),
    "churn_by_offer_continent": _text_report(subscriptions.churn_by_offer_continent,
                                             ["offer_type", "continent"], "cancellations"),
    "plays_by_content": _job_plays_by_content,
    "load_plays": _job_loads(plays.load_plays_of, plays.plays_quarantine_of, "plays"),
    "load_superstore": _job_loads(retail.superstore_table, retail.superstore_rejects, "superstore"),
    "load_sub_facts": _job_loads(subscriptions.sub_facts_table, subscriptions.sub_facts_rejects, "sub_facts"),
    "load_customers_tbl": _job_loads(tbl.customers, tbl.customers_rejects, "exports"),
    "load_orders_tbl": _job_loads(tbl.orders, tbl.orders_rejects, "exports"),
    "load_devices_spool": _job_loads(spool.devices, None, "exports"),
    "load_sources_spool": _job_loads(spool.sources, None, "exports"),
    "load_locations_spool": _job_loads(spool.locations, spool.locations_rejects, "exports"),
    "load_taxi_zones": _job_loads(spool.taxi_zones, None, "exports"),
    "unique_listeners": _job_loads(dimensions.unique_listeners_of, None, "listeners"),
    "unique_tracks": _job_loads(dimensions.unique_tracks_of, None, "tracks"),
    "listener_profile_latest": _merge_job(dimensions.merge_latest_profiles),
    "listener_profile_history": _merge_job(dimensions.merge_profile_history),
    "mart_delivery_load": _job_delivery,
    "search_index": _job_search_index,
    "stream_word_count": _stream_job(lambda s, t, loc: counts.run_stream_word_count(
        s, stream_table(s, t, "documents").select("text"), loc)),
    "stream_plays_by_genre": _stream_job(lambda s, t, loc: counts.run_stream_plays_by_genre(
        s, stream_table(s, t, "plays"), read_table(s, t, "tracks"), loc)),
    "stream_trips_by_hour": _stream_job(lambda s, t, loc: counts.run_stream_trips_by_hour(
        s, stream_table(s, t, "taxi_trips"), loc)),
    "late_plays_by_hour_watermarked": _stream_job(lambda s, t, loc: counts.replay_late_plays_by_hour(
        s, read_table(s, t, "plays"), loc)),
}

STAGED_JOBS: dict[str, Callable] = {
    "plays_by_genre": _job_plays_by_genre,
    "weekly_track_chart": _job_weekly_chart,
}

# Jobs that can read raw files in place of tables.
RAW_JOBS: dict[str, Callable] = {
    "word_count": _from_text(words.word_count_of),
    "word_count_filtered": _from_text(words.word_count_filtered_of),
    "top_words": _from_text(words.top_words_of),
    "repeated_words": _from_text(words.repeated_words_of),
    "profit_by_customer": _from_csv(retail.profit_by_customer_of, ["customer_id"], "profit"),
    "sales_by_date_state": _from_csv(retail.sales_by_date_state_of, ["order_date", "state"], "sales"),
    "sales_by_date_category": _from_csv(retail.sales_by_date_category_of, ["order_date", "category"], "sales"),
}

# Every other report writes its rows as a Parquet table.
TABLE_REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "spend_by_customer": tpch.spend_by_customer,
    "plays_quarantine": plays.plays_quarantine,
    "plays_rejects_by_reason": plays.plays_rejects_by_reason,
    "spool_rejects": mart_exports.spool_rejects,
    "dimension_key_conflicts": dimensions.dimension_key_conflicts,
    "listening_hours_by_tier": dimensions.listening_hours_by_tier,
    "daily_active_listeners_approx": plays.daily_active_listeners_approx,
    "plays_by_location_country": plays.plays_by_location_country,
    "enriched_plays": enriched.enriched_plays,
    "mart_cube": cube.mart_cube,
    "recommended_tracks": recommendations.recommended_tracks,
    "grid_star_join": plays.grid_star_join,
    "plays_per_day": plays.plays_per_day,
    "plays_by_hour_of_day": plays.plays_by_hour_of_day,
    "late_play_share_by_day": plays.late_play_share_by_day,
    "revenue_by_device_type": plays.revenue_by_device_type,
    "plays_by_source_category": plays.plays_by_source_category,
    "valid_play_share_by_genre": plays.valid_play_share_by_genre,
    "top_tracks": plays.top_tracks,
    "top_artists": plays.top_artists,
    "listener_retention": plays.listener_retention,
    "artist_royalties_by_month": plays.artist_royalties_by_month,
    "unmatched_fact_keys": integrity.unmatched_fact_keys,
    "products_bought_together": retail.products_bought_together,
    "churn_by_month": subscriptions.churn_by_month,
    "longest_waits": transit.longest_waits,
    "distinct_customers": retail.distinct_customers,
    "orders_by_ship_date": retail.orders_by_ship_date,
    "orders_by_ship_date_desc": retail.orders_by_ship_date_desc,
    "customers_by_profit": retail.customers_by_profit,
    "top_lines_by_profit": retail.top_lines_by_profit,
    "top_customers_by_profit": retail.top_customers_by_profit,
    "subscription_rows_by_age_band": subscriptions.subscription_rows_by_age_band,
    "subscriber_flow_by_offer": subscriptions.subscriber_flow_by_offer,
    "churn_rate_by_offer": subscriptions.churn_rate_by_offer,
    "cancellations_by_age_band": subscriptions.cancellations_by_age_band,
    "station_hourly_service": transit.station_hourly_service,
    "station_daily_service": transit.station_daily_service,
    "station_traffic_level": transit.station_traffic_level,
    "top_stations": transit.top_stations,
    "trip_peak_hours": taxi.trip_peak_hours,
    "trip_busiest_days": taxi.trip_busiest_days,
    "trip_top_payment_by_day": taxi.trip_top_payment_by_day,
    "trip_top_zones": taxi.trip_top_zones,
    "trip_passenger_share": taxi.trip_passenger_share,
    "trip_tip_percent": taxi.trip_tip_percent,
    "trip_summary": taxi.trip_summary,
    "trip_fare_quantiles_approx": taxi.trip_fare_quantiles_approx,
    "trip_disputes_by_day": taxi.trip_disputes_by_day,
    "most_frequent_word": words.most_frequent_word,
    "repeated_words": words.repeated_words,
    "word_count_profile": words.word_count_profile,
    "distinct_words_approx": words.distinct_words_approx,
    "top_words_approx": words.top_words_approx,
}


def run_job(spark: SparkSession, name: str, tables: str | None, out: str, k: str | None = None,
            raw: str | None = None, resume: str | None = None) -> str:
    """Run job ``name`` and return the folder it wrote.

    ``raw`` is a folder of files to read in place of tables; ``resume`` is the output folder that a
    stopped job of two stages was to write.
    """
    if raw is not None:
        if name not in RAW_JOBS:
            raise SystemExit(f"{name} reads tables only; raw files can be given to {', '.join(sorted(RAW_JOBS))}")
        return RAW_JOBS[name](spark, raw, out, name, k)
    if tables is None:
        raise SystemExit("give the job a folder of tables or of raw files")
    if name in STAGED_JOBS:
        return STAGED_JOBS[name](spark, tables, out, name, k, resume)
    if name in JOBS:
        return JOBS[name](spark, tables, out, name, k)
    if name in TABLE_REPORTS:
        report = TABLE_REPORTS[name]
        sized = k is not None and "k" in inspect.signature(report).parameters
        rows = report(spark, tables, k=parse_k(k)) if sized else report(spark, tables)
        return sinks.write_table(rows, sinks.run_folder(out, name))
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    from sparkfold.session import build_session
    parser = argparse.ArgumentParser(prog="python -m sparkfold.jobs", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted({*JOBS, *STAGED_JOBS, *TABLE_REPORTS}))
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--raw", help="folder of raw text or CSV files, in place of --tables")
    parser.add_argument("--out", required=True, help="folder receiving the job's output")
    parser.add_argument("--k", default=None, help="size of top-k reports")
    parser.add_argument("--resume", default=None, help="output folder of a stopped job of two stages")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(f"sparkfold-{args.job}", master=args.master)
    print(run_job(spark, args.job, args.tables, args.out, args.k, args.raw, args.resume))


if __name__ == "__main__":
    main()
