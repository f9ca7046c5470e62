"""Public-transport service reports over one week of scheduled departures.

Station names compare trimmed and upper-cased, modes trimmed and lower-cased. One
station is far busier than the rest; every report is a grouped count whose partial
phase collapses it before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkfold.functions.clean import station_name, transport_mode
from sparkfold.operators.relational import top_k_per_group
from sparkfold.tables import read_table

BUSIEST_STATION = "CARREFOUR DES ARTS"


def station_hourly_service_of(departures: DataFrame, station: str = BUSIEST_STATION) -> DataFrame:
    """Departures per line and hour of day at one station, every mode included."""
    at = departures.where(station_name("station") == F.upper(F.trim(F.lit(station))))
    return (at.groupBy("line", F.hour("departs_at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n")))


def _mode_counts(departures: DataFrame, *extra):
    mode = transport_mode("mode")
    return (departures.groupBy(station_name("station").alias("station"),
                               F.to_date("departs_at").alias("day"), *extra)
            .agg(F.count_if(mode == "tram").alias("trams"), F.count_if(mode == "bus").alias("buses")))


def station_daily_service_of(departures: DataFrame) -> DataFrame:
    """Tram and bus departures per station and calendar day."""
    return _mode_counts(departures)


def traffic_level(count, low: int, high: int):
    return (F.when(count < low, F.lit("faible")).when(count < high, F.lit("moyen"))
             .otherwise(F.lit("fort")))


def station_traffic_level_of(departures: DataFrame, low: int = 4, high: int = 10) -> DataFrame:
    """Per station, day and hour: counts per mode and their traffic level."""
    counts = _mode_counts(departures, F.hour("departs_at").alias("hour"))
    return counts.select("station", "day", "hour", "trams", "buses",
                         traffic_level(F.col("trams"), low, high).alias("tram_level"),
                         traffic_level(F.col("buses"), low, high).alias("bus_level"))


def top_stations_of(departures: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest stations by tram, by bus and over all modes."""
    mode = transport_mode("mode")
    scopes = F.array(F.lit("all"), F.when(mode.isin("tram", "bus"), mode))
    rows = (departures.select(station_name("station").alias("station"), F.explode(scopes).alias("scope"))
                      .where(F.col("scope").isNotNull()))
    counts = rows.groupBy("scope", "station").agg(F.count(F.lit(1)).alias("n"))
    best = top_k_per_group(counts, ["scope"], [F.col("n").desc(), F.col("station").asc()], k)
    return best.select("scope", "rank", "station", "n")


def longest_waits_of(departures: DataFrame) -> DataFrame:
    """The longest time between two departures of a line at each station and service day.

    A service day runs from 04:00 to 04:00, so runs after midnight belong to the evening
    before and the night is no wait. A group is one day's departures of one line at one stop.
    """
    group = ["station", "line", "direction_id", "service_day"]
    rows = departures.select(station_name("station").alias("station"), "line", "direction_id",
                             F.to_date(F.col("departs_at") - F.expr("INTERVAL '4' HOUR")).alias("service_day"),
                             F.col("departs_at").alias("wait_from"))
    following = F.lead("wait_from").over(Window.partitionBy(*group).orderBy("wait_from"))
    waits = rows.withColumn("wait", following - F.col("wait_from")).where(F.col("wait").isNotNull())
    longest = waits.groupBy(*group).agg((F.count(F.lit(1)) + 1).alias("departures"),
                                        F.min(F.struct((-F.col("wait")).alias("minus"), "wait_from", "wait")).alias("w"))
    seconds = sum(F.extract(F.lit(unit), F.col("w.wait")).cast("long") * size
                  for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    return longest.select(*group, "departures", seconds.alias("longest_wait_sec"), F.col("w.wait_from"))


def longest_waits(spark: SparkSession, folder: str) -> DataFrame:
    return longest_waits_of(read_table(spark, folder, "departures"))


def _departures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "departures")


def station_hourly_service(spark: SparkSession, folder: str) -> DataFrame:
    return station_hourly_service_of(_departures(spark, folder))


def station_daily_service(spark: SparkSession, folder: str) -> DataFrame:
    return station_daily_service_of(_departures(spark, folder))


def station_traffic_level(spark: SparkSession, folder: str) -> DataFrame:
    return station_traffic_level_of(_departures(spark, folder))


def top_stations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_stations_of(_departures(spark, folder), k)


# DuckDB statements of the same results.

STATION_HOURLY_SERVICE_SQL = """
SELECT line, CAST(hour(departs_at) AS INTEGER) AS hour, count(*) AS n FROM departures
WHERE upper(trim(station, ' ')) = 'CARREFOUR DES ARTS' GROUP BY 1, 2
"""

STATION_DAILY_SERVICE_SQL = """
SELECT upper(trim(station, ' ')) AS station, CAST(departs_at AS DATE) AS day,
       count(*) FILTER (WHERE lower(trim(mode, ' ')) = 'tram') AS trams,
       count(*) FILTER (WHERE lower(trim(mode, ' ')) = 'bus') AS buses
FROM departures GROUP BY 1, 2
"""

STATION_TRAFFIC_LEVEL_SQL = """
WITH c AS (
  SELECT upper(trim(station, ' ')) AS station, CAST(departs_at AS DATE) AS day,
         CAST(hour(departs_at) AS INTEGER) AS hour,
         count(*) FILTER (WHERE lower(trim(mode, ' ')) = 'tram') AS trams,
         count(*) FILTER (WHERE lower(trim(mode, ' ')) = 'bus') AS buses
  FROM departures GROUP BY 1, 2, 3
)
SELECT station, day, hour, trams, buses,
       CASE WHEN trams < 4 THEN 'faible' WHEN trams < 10 THEN 'moyen' ELSE 'fort' END AS tram_level,
       CASE WHEN buses < 4 THEN 'faible' WHEN buses < 10 THEN 'moyen' ELSE 'fort' END AS bus_level
FROM c
"""

TOP_STATIONS_SQL = """
WITH d AS (SELECT upper(trim(station, ' ')) AS station, lower(trim(mode, ' ')) AS mode FROM departures),
s AS (
  SELECT 'all' AS scope, station FROM d
  UNION ALL SELECT mode, station FROM d WHERE mode IN ('tram', 'bus')
), c AS (SELECT scope, station, count(*) AS n FROM s GROUP BY 1, 2),
r AS (SELECT scope, CAST(row_number() OVER (PARTITION BY scope ORDER BY n DESC, station ASC) AS INTEGER) AS rank,
             station, n FROM c)
SELECT scope, rank, station, n FROM r WHERE rank <= 10
"""

LONGEST_WAITS_SQL = """
WITH d AS (
  SELECT upper(trim(station)) AS station, line, direction_id, departs_at,
         CAST(departs_at - INTERVAL 4 HOUR AS DATE) AS service_day
  FROM departures
), w AS (
  SELECT *, lead(departs_at) OVER (PARTITION BY station, line, direction_id, service_day ORDER BY departs_at) AS following
  FROM d
), r AS (
  SELECT *, count(*) OVER (PARTITION BY station, line, direction_id, service_day) AS departures,
         row_number() OVER (PARTITION BY station, line, direction_id, service_day
                            ORDER BY following - departs_at DESC NULLS LAST, departs_at) AS place
  FROM w
)
SELECT station, line, direction_id, service_day, departures,
       CAST(floor(date_diff('microsecond', departs_at, following) / 1e6) AS BIGINT) AS longest_wait_sec,
       departs_at AS wait_from
FROM r WHERE place = 1 AND departures > 1
"""
