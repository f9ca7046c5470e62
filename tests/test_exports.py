"""Readers of the spool and CSV exports: DuckDB statements and a Python csv brute force."""

import csv

import pytest

from sparkfold.plans import mart_exports, plays, taxi
from sparkfold.plans import plays_sql as sql
from sparkfold.sources import spool
from tests.conftest import assert_rows_equal, duckdb_rows, folder, spark_rows

CASES = [
    (mart_exports.load_devices_spool, mart_exports.LOAD_DEVICES_SPOOL_SQL),
    (mart_exports.load_sources_spool, mart_exports.LOAD_SOURCES_SPOOL_SQL),
    (mart_exports.load_locations_spool, mart_exports.LOAD_LOCATIONS_SPOOL_SQL),
    (mart_exports.load_taxi_zones, mart_exports.LOAD_TAXI_ZONES_SQL),
    (mart_exports.load_taxi_zones, mart_exports.LOAD_TAXI_ZONES_SQL),
    (mart_exports.spool_rejects, mart_exports.SPOOL_REJECTS_SQL),
    (plays.plays_by_location_country, sql.PLAYS_BY_LOCATION_COUNTRY_SQL),
    (plays.revenue_by_device_type, sql.REVENUE_BY_DEVICE_TYPE_SQL),
    (plays.plays_by_source_category, sql.PLAYS_BY_SOURCE_CATEGORY_SQL),
]

TRIM = "".join(chr(c) for c in range(0x21))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, query, statement, scale):
    tables = folder(scale)
    assert_rows_equal(spark_rows(query(spark, tables)), duckdb_rows(statement, tables))


def _python_spool(lines, n, first_title):
    out = []
    for line_no, line in lines:
        fields = [f.replace('"', "").strip(TRIM) for f in next(csv.reader([line]))] if line else [""]
        if len(fields) == n and fields[0] not in ("", first_title):
            out.append((line_no, fields))
    return out


def test_spools_match_python_csv(spark):
    exports = spark.read.parquet(folder("sf0.01") + "/exports.parquet")
    for file_name, cols, title, reader in [(spool.DEVICES_FILE, spool.DEVICE_COLUMNS, "ID_APPAREIL", spool.devices),
                                           (spool.SOURCES_FILE, spool.SOURCE_COLUMNS, "ID_SOURCE", spool.sources)]:
        lines = [(r.line_no, r.line) for r in exports.where(exports.file_name == file_name).collect()]
        want = sorted((no, f[0], f[1]) for no, f in _python_spool(lines, len(cols), title))
        got = sorted((r[0], r[1], r[2]) for r in spark_rows(reader(exports)))
        assert got == want


def test_locations_reject_unquoted_decimal_commas(spark):
    # Made-up spool lines for the test.
    lines = ['SQL> SELECT * FROM LOCATION_DIM;', '',
             '"ID_LOCALISATION","VILLE","REGION","PAYS","CODE_PAYS_ISO","CONTINENT","FUSEAU_HORAIRE","LONGITUDE","LATITUDE","LANGUE_OFFICIELLE"',
             '"1","A","R","P","PP","Europe","UTC+1","-9,7082","59,6376","L"',
             '"2","B","R","P","PP","Europe","UTC+1",-9,7082,59,6376,"L"',
             '" 3\t","C","R","P","PP","Asie","UTC+1",1.5,x,"L"',
             '2 lignes selectionnees.', 'SQL> SPOOL OFF']
    exports = spark.createDataFrame([("mart/locations.csv", i + 1, l) for i, l in enumerate(lines)],
                                    "file_name string, line_no long, line string")
    rows = spark_rows(spool.locations(exports).select("location_id", "longitude", "latitude"))
    assert sorted(rows) == [("1", -9.7082, 59.6376), ("3", 1.5, None)]
    assert [r.line_no for r in spool.locations_rejects(exports).collect()] == [5]


def test_zone_names_with_commas(spark):
    exports = spark.createDataFrame(
        [("taxi/zones.csv", 1, "LocationID,Borough,Zone,service_zone"),
         ("taxi/zones.csv", 2, '4,"Haut-Quai","Bermi, Nord",Zone jaune'),
         ("taxi/zones.csv", 3, 'x,"A",B,C'), ("taxi/zones.csv", 4, '5,A,B')],
        "file_name string, line_no long, line string")
    assert spark_rows(spool.taxi_zones(exports)) == [(2, 4, "Haut-Quai", "Bermi, Nord", "Zone jaune")]


def test_top_zones_names(spark):
    tables = folder("sf0.01")
    rows = spark_rows(taxi.trip_top_zones(spark, tables))
    assert len(rows) == 20 and all(r[3] is not None for r in rows)
