"""Taxi trip reports over one month of trips.

Counts per hour, day, payment type and zone are grouped aggregates; per-day and
per-side winners use aggregate or window-limit forms that never gather a group's
rows. The median is exact without collecting the column (see ``exact_median``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.operators.quantiles import approx_quantiles, exact_median
from sparkfold.operators.relational import (argmax_per_group, greatest_per_key, merge_single_rows,
                                            top_k, top_k_per_group)
from sparkfold.sources import spool
from sparkfold.tables import read_table


def trip_peak_hours_of(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.hour("pickup_at").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def trips_per_day(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.to_date("pickup_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def trip_busiest_days_of(trips: DataFrame, k: int = 3) -> DataFrame:
    best = top_k(trips_per_day(trips), [F.col("n").desc(), F.col("day").asc()], k)
    return best.select("rank", "day", "n")


def trip_top_payment_by_day_of(trips: DataFrame) -> DataFrame:
    """Per day, the most used payment type (ties to the smaller code) and its count."""
    counts = (trips.where(F.col("payment_type").isNotNull())
                   .groupBy(F.to_date("pickup_at").alias("day"), "payment_type")
                   .agg(F.count(F.lit(1)).alias("n")))
    return argmax_per_group(counts, ["day"], "n", "payment_type").select("day", "payment_type", "n")


def zone_names(exports: DataFrame) -> DataFrame:
    """One (borough, zone_name) per zone id, the greatest pair when repeated."""
    return greatest_per_key(spool.taxi_zones(exports).select("zone_id", "borough", "zone_name"),
                            ["zone_id"], ["borough", "zone_name"])


def trip_top_zones_of(trips: DataFrame, exports: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested pick-up and drop-off zones, with borough and zone name."""
    sides = F.array(F.struct(F.lit("pickup").alias("side"), F.col("pickup_zone").alias("zone_id")),
                    F.struct(F.lit("dropoff").alias("side"), F.col("dropoff_zone").alias("zone_id")))
    rows = trips.select(F.explode(sides).alias("s")).select("s.side", "s.zone_id")
    counts = rows.groupBy("side", "zone_id").agg(F.count(F.lit(1)).alias("n"))
    best = top_k_per_group(counts, ["side"], [F.col("n").desc(), F.col("zone_id").asc()], k)
    # At most 2k rows look up a fixed-size zone table.
    named = best.join(F.broadcast(zone_names(exports)), "zone_id", "left")
    return named.select("side", "rank", "zone_id", "borough", "zone_name", "n")


def trip_passenger_share_of(trips: DataFrame) -> DataFrame:
    """Trips and their share of all trips per passenger count (null is its own row)."""
    counts = trips.groupBy(F.col("passenger_count").alias("passengers")).agg(F.count(F.lit(1)).alias("n"))
    # The total is a one-row scalar subquery, so no step gathers the groups in one task.
    total = trips.agg(F.count(F.lit(1)).alias("total")).scalar()
    return counts.withColumn("share", F.col("n") / total)


def trip_tip_percent_of(trips: DataFrame) -> DataFrame:
    """100 x total tips / total fares; null when fares sum to zero."""
    tips, fares = F.sum("tip_amount"), F.sum("fare_amount")
    return trips.agg(F.when(fares != 0, F.lit(100.0) * tips / fares).alias("tip_pct"))


def trip_summary_of(trips: DataFrame) -> DataFrame:
    """Mean distance, mean fare and exact median fare in one row."""
    means = trips.agg(F.avg("trip_distance").alias("avg_distance"), F.avg("fare_amount").alias("avg_fare"))
    median = exact_median(trips, "fare_amount", out="median_fare")
    return merge_single_rows([means, median]).select("avg_distance", "avg_fare", "median_fare")


def trip_fare_quantiles_approx_of(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    return approx_quantiles(trips, "fare_amount", [0.25, 0.5, 0.75, 0.99], ["p25", "p50", "p75", "p99"],
                            accuracy)


def trip_disputes_by_day_of(trips: DataFrame) -> DataFrame:
    return (trips.groupBy(F.to_date("pickup_at").alias("day"))
                 .agg(F.count_if(F.col("payment_type") == 4).alias("disputes")))


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_trips")


def trip_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    return trip_peak_hours_of(_trips(spark, folder))


def trip_busiest_days(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return trip_busiest_days_of(_trips(spark, folder), k)


def trip_top_payment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return trip_top_payment_by_day_of(_trips(spark, folder))


def trip_top_zones(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return trip_top_zones_of(_trips(spark, folder), read_table(spark, folder, "exports"), k)


def trip_passenger_share(spark: SparkSession, folder: str) -> DataFrame:
    return trip_passenger_share_of(_trips(spark, folder))


def trip_tip_percent(spark: SparkSession, folder: str) -> DataFrame:
    return trip_tip_percent_of(_trips(spark, folder))


def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trip_summary_of(_trips(spark, folder))


def trip_fare_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return trip_fare_quantiles_approx_of(_trips(spark, folder))


def trip_disputes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return trip_disputes_by_day_of(_trips(spark, folder))


# DuckDB statements of the same results.

TRIP_PEAK_HOURS_SQL = "SELECT CAST(hour(pickup_at) AS INTEGER) AS hour, count(*) AS n FROM taxi_trips GROUP BY 1"

TRIP_BUSIEST_DAYS_SQL = """
WITH c AS (SELECT CAST(pickup_at AS DATE) AS day, count(*) AS n FROM taxi_trips GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, day ASC) AS INTEGER) AS rank, day, n
FROM c ORDER BY n DESC, day ASC LIMIT 3
"""

TRIP_TOP_PAYMENT_BY_DAY_SQL = """
WITH c AS (SELECT CAST(pickup_at AS DATE) AS day, payment_type, count(*) AS n FROM taxi_trips
           WHERE payment_type IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, payment_type ASC) AS rn FROM c)
SELECT day, payment_type, n FROM r WHERE rn = 1
"""

TRIP_TOP_ZONES_SQL = r"""
WITH s AS (SELECT 'pickup' AS side, pickup_zone AS zone_id FROM taxi_trips
           UNION ALL SELECT 'dropoff', dropoff_zone FROM taxi_trips),
c AS (SELECT side, zone_id, count(*) AS n FROM s GROUP BY 1, 2),
r AS (SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY n DESC, zone_id ASC) AS INTEGER) AS rank,
             zone_id, n FROM c),
zl AS (
  SELECT list_transform(regexp_extract_all(line, '(?:^|,)("[^"]*"|[^,"]*)', 1), lambda x: replace(x, '"', '')) AS f
  FROM exports WHERE file_name = 'taxi/zones.csv' AND line_no > 1
),
z AS (SELECT CAST(f[1] AS INTEGER) AS zone_id, max(struct_pack(b := f[2], z := f[3])) AS bz FROM zl
      WHERE len(f) = 4 AND regexp_full_match(f[1], '-?[0-9]+') GROUP BY 1)
SELECT r.side, r.rank, r.zone_id, z.bz.b AS borough, z.bz.z AS zone_name, r.n
FROM r LEFT JOIN z ON r.zone_id = z.zone_id WHERE r.rank <= 10
"""

TRIP_PASSENGER_SHARE_SQL = """
SELECT passenger_count AS passengers, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM taxi_trips GROUP BY 1
"""

TRIP_TIP_PERCENT_SQL = """
SELECT CASE WHEN sum(fare_amount) <> 0 THEN 100.0 * sum(tip_amount) / sum(fare_amount) END AS tip_pct
FROM taxi_trips
"""

TRIP_SUMMARY_SQL = """
SELECT avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare,
       CAST(quantile_cont(fare_amount, 0.5) AS DOUBLE) AS median_fare
FROM taxi_trips
"""

TRIP_DISPUTES_BY_DAY_SQL = """
SELECT CAST(pickup_at AS DATE) AS day, count(*) FILTER (WHERE payment_type = 4) AS disputes
FROM taxi_trips GROUP BY 1
"""
