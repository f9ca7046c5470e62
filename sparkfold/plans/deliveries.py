"""Loading a whole delivery of raw export files, with a report of what each file gave."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sparkfold.functions.clean import trim_controls
from sparkfold.sources import spool, tbl
from sparkfold.tables import read_table


class Kind(NamedTuple):
    """Files of one layout: their names, the load of their rows, and that of lines set aside."""
    files: tuple[str, str]  # how names begin and end
    load: Callable[[DataFrame], DataFrame]
    rejects: Callable[[DataFrame], DataFrame] | None = None


KINDS = {
    "devices": Kind((spool.DEVICES_FILE, spool.DEVICES_FILE), spool.devices),
    "sources": Kind((spool.SOURCES_FILE, spool.SOURCES_FILE), spool.sources),
    "locations": Kind((spool.LOCATIONS_FILE, spool.LOCATIONS_FILE), spool.locations, spool.locations_rejects),
    "zones": Kind((spool.ZONES_FILE, spool.ZONES_FILE), spool.taxi_zones),
    "customers": Kind(tbl.CUSTOMER_FILES, tbl.customers, tbl.customers_rejects),
    "orders": Kind(tbl.ORDER_FILES, tbl.orders, tbl.orders_rejects),
}

# The row count that closes a spool, such as "12 lignes selectionnees."
DECLARED = r"^([0-9]+) lignes selectionnees\.\z"


def kind_of(file_name: Column) -> Column:
    """The kind of a file by its name; null if none fits."""
    kind = F.lit(None).cast("string")
    for name, (files, _, _) in KINDS.items():
        whole = files[0] == files[1]
        fits = file_name == files[0] if whole else file_name.startswith(files[0]) & file_name.endswith(files[1])
        kind = F.when(fits, F.lit(name)).otherwise(kind)
    return kind


def delivery_report_of(exports: DataFrame) -> DataFrame:
    """Per file: its kind, lines, rows loaded, rows that it declares, and whether both agree.

    Files of unknown kind are reported too, with nothing loaded. Without a declared count,
    ``declared`` and ``complete`` are null.
    """
    number = F.regexp_extract(trim_controls("line"), DECLARED, 1)
    declared = F.when(number != "", F.struct("line_no", number.try_cast("long").alias("n")))
    files = exports.groupBy("file_name").agg(F.count("*").alias("lines"), F.max(declared)["n"].alias("declared"))
    loaded = None
    for kind in KINDS.values():
        rows = kind.load(exports)
        if "file_name" not in rows.columns:  # the load of a single file
            rows = rows.withColumn("file_name", F.lit(kind.files[0]))
        counted = rows.groupBy("file_name").agg(F.count("*").alias("loaded"))
        loaded = counted if loaded is None else loaded.union(counted)
    rows = F.coalesce("loaded", F.lit(0))
    return (files.join(loaded, "file_name", "left")
                 .select("file_name", kind_of(F.col("file_name")).alias("kind"), "lines", rows.alias("loaded"),
                         "declared", (rows == F.col("declared")).alias("complete")))


def write_delivery(exports: DataFrame, staging: str) -> None:
    """Write one typed table per kind, the lines set aside per kind, and the report."""
    for name, kind in KINDS.items():
        kind.load(exports).write.parquet(f"{staging}/{name}")
        if kind.rejects:
            kind.rejects(exports).write.parquet(f"{staging}/quarantine/{name}")
    delivery_report_of(exports).write.parquet(f"{staging}/report")


def mart_delivery_load(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_report_of(read_table(spark, folder, "exports"))
