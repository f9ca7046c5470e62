"""Readers for SQL*Plus CSV spools and for the taxi zone lookup.

A spool holds a ``SQL> SELECT`` banner, a blank line, a quoted header, the data rows,
a row count and a ``SQL> SPOOL OFF`` trailer. A data row is a line with exactly the
expected number of fields whose first field is neither empty nor the header's first
title. A line with more fields (an unquoted decimal comma splits a number in two) is
rejected rather than repaired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from sparkfold.functions.clean import DECIMAL_TEXT, integer_text
from sparkfold.sources.exports import csv_fields, export_file


def _decimal_with_comma(col):
    text = F.replace(col, F.lit(","), F.lit("."))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def spool_rows(exports: DataFrame, file_name: str, columns: Sequence[str], first_title: str,
               int_cols: Sequence[str] = (), double_cols: Sequence[str] = ()) -> DataFrame:
    """Data rows of a spool file as typed columns, with the line number."""
    lines = export_file(exports, file_name).select("line_no", csv_fields(F.col("line")).alias("f"))
    n = len(columns)
    data = lines.where((F.size("f") == n) & (F.col("f")[0] != "") & (F.col("f")[0] != first_title))
    out = []
    for i, name in enumerate(columns):
        value = F.col("f")[i]
        if name in int_cols:
            value = integer_text(value, "int")
        elif name in double_cols:
            value = _decimal_with_comma(value)
        out.append(value.alias(name))
    return data.select("line_no", *out)


def spool_overlong_lines(exports: DataFrame, file_name: str, n_columns: int) -> DataFrame:
    """Lines of a spool file with more fields than the table has columns."""
    lines = export_file(exports, file_name)
    return (lines.withColumn("n_fields", F.size(csv_fields(F.col("line"))))
                 .where(F.col("n_fields") > n_columns))


DEVICE_COLUMNS = ["device_id", "device_type", "brand", "model", "os", "client_app",
                  "client_version", "connection_type", "flag_jam", "flag_connect"]
SOURCE_COLUMNS = ["source_id", "source_type", "source_category", "playlist_owner",
                  "playlist_name", "search_terms", "flag_algorithmic", "page_context",
                  "initial_action", "flag_autoplay"]
LOCATION_COLUMNS = ["location_id", "city", "region", "country", "country_code", "continent",
                    "timezone", "longitude", "latitude", "language"]

DEVICES_FILE = "mart/devices.csv"
SOURCES_FILE = "mart/sources.csv"
LOCATIONS_FILE = "mart/locations.csv"
ZONES_FILE = "taxi/zones.csv"


def devices(exports: DataFrame) -> DataFrame:
    return spool_rows(exports, DEVICES_FILE, DEVICE_COLUMNS, "ID_APPAREIL",
                      int_cols=["flag_jam", "flag_connect"])


def sources(exports: DataFrame) -> DataFrame:
    return spool_rows(exports, SOURCES_FILE, SOURCE_COLUMNS, "ID_SOURCE",
                      int_cols=["flag_algorithmic", "flag_autoplay"])


def locations(exports: DataFrame) -> DataFrame:
    return spool_rows(exports, LOCATIONS_FILE, LOCATION_COLUMNS, "ID_LOCALISATION",
                      double_cols=["longitude", "latitude"])


def locations_rejects(exports: DataFrame) -> DataFrame:
    return spool_overlong_lines(exports, LOCATIONS_FILE, len(LOCATION_COLUMNS))


def taxi_zones(exports: DataFrame) -> DataFrame:
    """Zone lookup rows: header skipped, four fields, integer zone id, text kept as written."""
    lines = (export_file(exports, ZONES_FILE).where(F.col("line_no") > 1)
             .select("line_no", csv_fields(F.col("line"), trim=False).alias("f")))
    zone_id = integer_text(F.col("f")[0], "int")
    return (lines.where((F.size("f") == 4) & zone_id.isNotNull())
                 .select("line_no", zone_id.alias("zone_id"), F.col("f")[1].alias("borough"),
                         F.col("f")[2].alias("zone_name"), F.col("f")[3].alias("service_zone")))
