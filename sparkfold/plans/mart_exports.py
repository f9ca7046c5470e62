"""Dimensions parsed from the mart's SQL*Plus spools and the taxi zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.sources import spool
from sparkfold.sources.exports import csv_fields
from sparkfold.tables import read_table


SPOOLS = [(spool.DEVICES_FILE, "ID_APPAREIL", len(spool.DEVICE_COLUMNS)),
          (spool.SOURCES_FILE, "ID_SOURCE", len(spool.SOURCE_COLUMNS)),
          (spool.LOCATIONS_FILE, "ID_LOCALISATION", len(spool.LOCATION_COLUMNS))]


def spool_rejects_of(exports: DataFrame) -> DataFrame:
    """Spool lines that look like data (a first field that is not empty and not the
    header title) but have the wrong number of fields, with that number, per file."""
    out = None
    for file_name, title, n in SPOOLS:
        lines = (exports.where(F.col("file_name") == file_name)
                 .select("file_name", "line_no", "line", csv_fields(F.col("line")).alias("f")))
        bad = (lines.where((F.col("f")[0] != "") & (F.col("f")[0] != title) & (F.size("f") != n)
                           & (F.size("f") > 1))
                    .select("file_name", "line_no", "line", F.size("f").alias("n_fields")))
        out = bad if out is None else out.unionByName(bad)
    return out


def spool_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return spool_rejects_of(read_table(spark, folder, "exports"))


def load_devices_spool(spark: SparkSession, folder: str) -> DataFrame:
    return spool.devices(read_table(spark, folder, "exports"))


def load_sources_spool(spark: SparkSession, folder: str) -> DataFrame:
    return spool.sources(read_table(spark, folder, "exports"))


def load_locations_spool(spark: SparkSession, folder: str) -> DataFrame:
    return spool.locations(read_table(spark, folder, "exports"))


def load_taxi_zones(spark: SparkSession, folder: str) -> DataFrame:
    return spool.taxi_zones(read_table(spark, folder, "exports"))


# DuckDB statements of the same results. A CSV field is a quoted run or a run without
# commas and quotes; quotes are then removed and U+0000..U+0020 trimmed.

def _spool_sql(file_name: str, first_title: str, columns: list[str], ints=(), doubles=()) -> str:
    cols = []
    for i, c in enumerate(columns, start=1):
        if c in ints:
            cols.append(f"CASE WHEN regexp_full_match(f[{i}], '-?[0-9]+') THEN TRY_CAST(f[{i}] AS INTEGER) END AS {c}")
        elif c in doubles:
            cols.append(f"CASE WHEN regexp_full_match(replace(f[{i}], ',', '.'), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
                        f"THEN TRY_CAST(replace(f[{i}], ',', '.') AS DOUBLE) END AS {c}")
        else:
            cols.append(f"f[{i}] AS {c}")
    return (r"""WITH l AS (
  SELECT line_no, list_transform(regexp_extract_all(line, '(?:^|,)("[^"]*"|[^,"]*)', 1),
           lambda x: regexp_replace(replace(x, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM exports WHERE file_name = '""" + file_name + r"""'
)
SELECT line_no, """ + ", ".join(cols) + f"""
FROM l WHERE len(f) = {len(columns)} AND f[1] <> '' AND f[1] <> '{first_title}'""")


LOAD_DEVICES_SPOOL_SQL = _spool_sql(spool.DEVICES_FILE, "ID_APPAREIL", spool.DEVICE_COLUMNS,
                                    ints=("flag_jam", "flag_connect"))
LOAD_SOURCES_SPOOL_SQL = _spool_sql(spool.SOURCES_FILE, "ID_SOURCE", spool.SOURCE_COLUMNS,
                                    ints=("flag_algorithmic", "flag_autoplay"))
LOAD_LOCATIONS_SPOOL_SQL = _spool_sql(spool.LOCATIONS_FILE, "ID_LOCALISATION", spool.LOCATION_COLUMNS,
                                      doubles=("longitude", "latitude"))

SPOOL_REJECTS_SQL = " UNION ALL ".join(
    r"""SELECT file_name, line_no, line, len(f) AS n_fields FROM (
  SELECT file_name, line_no, line, list_transform(regexp_extract_all(line, '(?:^|,)("[^"]*"|[^,"]*)', 1),
           lambda x: regexp_replace(replace(x, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM exports WHERE file_name = '""" + file_name + f"""') s
WHERE f[1] <> '' AND f[1] <> '{title}' AND len(f) <> {n} AND len(f) > 1""" for file_name, title, n in SPOOLS)

LOAD_TAXI_ZONES_SQL = r"""
WITH l AS (
  SELECT line_no, list_transform(regexp_extract_all(line, '(?:^|,)("[^"]*"|[^,"]*)', 1),
                                 lambda x: replace(x, '"', '')) AS f
  FROM exports WHERE file_name = 'taxi/zones.csv' AND line_no > 1
)
SELECT line_no, CAST(f[1] AS INTEGER) AS zone_id, f[2] AS borough, f[3] AS zone_name, f[4] AS service_zone
FROM l WHERE len(f) = 4 AND regexp_full_match(f[1], '-?[0-9]+')
"""
