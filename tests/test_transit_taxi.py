"""Transit and taxi reports against DuckDB, plus the exact median and quantile bounds."""

import math

import pytest

from sparkfold.operators.quantiles import exact_median
from sparkfold.plans import taxi, transit
from tests.conftest import assert_rows_equal, duckdb_rows, folder, spark_rows

CASES = [
    (transit.station_hourly_service, transit.STATION_HOURLY_SERVICE_SQL),
    (transit.station_daily_service, transit.STATION_DAILY_SERVICE_SQL),
    (transit.station_traffic_level, transit.STATION_TRAFFIC_LEVEL_SQL),
    (transit.top_stations, transit.TOP_STATIONS_SQL),
    (taxi.trip_peak_hours, taxi.TRIP_PEAK_HOURS_SQL),
    (taxi.trip_busiest_days, taxi.TRIP_BUSIEST_DAYS_SQL),
    (taxi.trip_top_payment_by_day, taxi.TRIP_TOP_PAYMENT_BY_DAY_SQL),
    (taxi.trip_top_zones, taxi.TRIP_TOP_ZONES_SQL),
    (taxi.trip_passenger_share, taxi.TRIP_PASSENGER_SHARE_SQL),
    (taxi.trip_tip_percent, taxi.TRIP_TIP_PERCENT_SQL),
    (taxi.trip_summary, taxi.TRIP_SUMMARY_SQL),
    (taxi.trip_disputes_by_day, taxi.TRIP_DISPUTES_BY_DAY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, query, sql, scale):
    tables = folder(scale)
    assert_rows_equal(spark_rows(query(spark, tables)), duckdb_rows(sql, tables))


def test_station_names_fold_case_and_blanks(spark):
    rows = [("CARREFOUR DES ARTS", "T1", "tram", "2025-01-06 08:10:00"),
            ("Carrefour des Arts ", "T1", None, "2025-01-06 08:40:00"),
            ("AUTRE", "T1", "tram", "2025-01-06 08:40:00")]
    df = spark.createDataFrame(rows, "station string, line string, mode string, departs_at string") \
        .selectExpr("station", "line", "mode", "CAST(departs_at AS TIMESTAMP_NTZ) AS departs_at")
    assert spark_rows(transit.station_hourly_service_of(df)) == [("T1", 8, 2)]


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [5.0, -1.0, 2.0, 2.0, 9.0, 7.0],
                                    [float(i % 17) for i in range(1001)]])
def test_exact_median_small(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    (row,) = spark_rows(exact_median(df, "x"))
    s = sorted(values)
    n = len(s)
    want = (s[(n - 1) // 2] + s[n // 2]) / 2
    assert row[0] == want


def test_exact_median_of_tied_values(spark):
    rows = [(5.0,)] * 4000 + [(float(i),) for i in range(4001)] + [(None,)]
    df = spark.createDataFrame(rows, "x double").repartition(7)
    values = sorted(v for v, in rows if v is not None)
    assert spark_rows(exact_median(df, "x")) == [(values[len(values) // 2],)]


def test_fare_quantiles_within_rank_bounds(spark):
    tables = folder("sf0.01")
    fares = sorted(r[0] for r in spark.read.parquet(f"{tables}/taxi_trips.parquet")
                   .select("fare_amount").collect())
    n = len(fares)
    (row,) = spark_rows(taxi.trip_fare_quantiles_approx(spark, tables))
    for q, v in zip([0.25, 0.5, 0.75, 0.99], row):
        lo = min(max(math.floor((q - 0.01) * n), 1), n)
        hi = min(max(math.ceil((q + 0.01) * n), 1), n)
        assert fares[lo - 1] <= v <= fares[hi - 1]
        assert v in fares
