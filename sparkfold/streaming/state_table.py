"""A running-counts table fed by a streaming aggregate, with exactly-once updates.

A streaming aggregate in update mode emits, per micro-batch, the new totals of the
keys that batch touched. Each batch is written as its own Parquet folder stamped with
the batch id; the table's current state is the row of each key from its highest batch.
A batch replayed after a failure recomputes the same totals (the checkpoint restores
the state store to the previous batch), so duplicates agree and nothing is ever
deleted or overwritten. Progress (offsets and state) lives in the checkpoint folder,
so a restarted query neither loses nor double-counts input rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from sparkfold.operators.relational import greatest_per_key
from sparkfold.session import is_folder, path_exists

BATCH = "_batch"


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` (its ``name.parquet`` entry) as a file stream."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_folder(spark, path):
        stream = reader.parquet(path)  # a table written as a folder of part files
    else:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return stream


def stream_files(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def update_writer(table: str):
    """``foreachBatch`` function appending each batch's updated totals to ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{table.rstrip('/')}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(target)
    return write


# Spark's default state store: state in executor memory, deltas checkpointed to files.
MEMORY_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def start_query(writer, spark: SparkSession, state_partitions: int | None = None,
                small_state: bool = False):
    """Start a streaming query, optionally set up for a small state.

    A query's state is split into ``spark.sql.shuffle.partitions`` stores when it first
    starts, and the number and the store kind are kept in its checkpoint. An aggregate
    with few keys (hours, genres) needs few stores, since every micro-batch commits each
    one, and is cheaper in memory than in RocksDB, which pays off for large state. The
    session settings are restored once the query has started.
    """
    overrides = {}
    if state_partitions is not None:
        overrides["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    if small_state:
        overrides["spark.sql.streaming.stateStore.providerClass"] = MEMORY_STATE_STORE
    before = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_update_query(aggregate: DataFrame, location: str, query_name: str | None = None,
                     once: bool = True, state_partitions: int | None = None,
                     small_state: bool = False):
    """Run a streaming aggregate into the running table at ``location``/table.

    With ``once`` the query processes everything available and stops (``availableNow``);
    otherwise it keeps running and the caller owns the returned query handle.
    """
    writer = (aggregate.writeStream.outputMode("update")
              .foreachBatch(update_writer(f"{location.rstrip('/')}/table"))
              .option("checkpointLocation", f"{location.rstrip('/')}/checkpoint"))
    if query_name:
        writer = writer.queryName(query_name)
    if once:
        writer = writer.trigger(availableNow=True)
    query = start_query(writer, aggregate.sparkSession, state_partitions, small_state)
    if once:
        query.awaitTermination()
    return query


def read_current(spark: SparkSession, location: str, keys: Sequence[str],
                 schema: StructType | None = None) -> DataFrame:
    """Current state of the running table at ``location``: the latest row per key.

    Before any batch has produced a row the table is empty; ``schema`` then gives its columns.
    """
    table = f"{location.rstrip('/')}/table"
    if not path_exists(spark, table):
        if schema is None:
            raise FileNotFoundError(f"no running table under {location}")
        return spark.createDataFrame([], schema)
    updates = spark.read.option("recursiveFileLookup", "true").parquet(table)
    values = [c for c in updates.columns if c not in keys and c != BATCH]
    return greatest_per_key(updates, list(keys), [BATCH, *values]).select(*keys, *values)
