"""Exactly-once appends from a file stream into one growing table.

The stream remembers which files it has read and, in Spark's state store, which
keys it has passed on.  Both lie in a checkpoint folder that belongs to the input's
path, so a later run reads new files only and drops copies of rows that any earlier
run took in.  The table itself is a streaming file sink: a batch that breaks off
leaves no rows in it, and a replayed one adds none twice.  Rows are never dropped
for lateness.

Logs grow by new files.  A file that is rewritten under its old name counts as read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from donorlake.plans.store import lasting_path
from donorlake.sources.tables import is_folder, path_exists, table_path

# Keeps keys on local disk and in the checkpoint folder instead of executor memory.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def file_stream(spark: SparkSession, data_dir: str, table: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """One input table as a stream with the declared schema: a file, or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, table_path(data_dir, table)):
        return reader.parquet(table_path(data_dir, table))
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)  # streams read folders only


def drain(stream: DataFrame, sink: str, checkpoint: str) -> int:
    """Append everything available now to the table at ``sink``; returns how many rows were read."""
    return finish(stream.sparkSession, stream.writeStream.format("parquet").option("path", sink), checkpoint)


def finish(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> int:
    """Run a stream over everything available now; returns how many rows were read."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    return sum(p.numInputRows for p in query.recentProgress)


def stream_locations(spark: SparkSession, name: str, data_dir: str, table: str) -> tuple[str, str]:
    """The table and the checkpoint of a stream, the same for as long as its input stays in place."""
    base = lasting_path(spark, "streams", name, table_path(data_dir, table))
    return f"{base}/table", f"{base}/checkpoint"


def appended(stream: DataFrame, name: str, data_dir: str, table: str) -> DataFrame:
    """Drain a stream into its table and return the whole table."""
    spark = stream.sparkSession
    sink, checkpoint = stream_locations(spark, name, data_dir, table)
    drain(stream, sink, checkpoint)
    if not path_exists(spark, f"{sink}/_spark_metadata"):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(sink)


def intake_stream(spark: SparkSession, data_dir: str, name: str, table: str, schema: StructType, key: str,
                  normalize: Callable[[DataFrame], DataFrame], columns: list[str]) -> DataFrame:
    """Take in what is new in a log, one row for each key, and return the table it appends to."""
    rows = normalize(file_stream(spark, data_dir, table, schema)).dropDuplicates([key]).select(*columns)
    return appended(rows, name, data_dir, table)
