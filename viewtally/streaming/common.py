"""Shared pieces of the streaming jobs: the line stream, state store choice, batch sinks.

Dump lines arrive as Parquet files of ``view_lines`` rows in a landing
folder; each landed file holds whole dump files. Every job keeps its progress
and state in a checkpoint folder, so it can be stopped anywhere and restarted.
Sinks written from ``foreachBatch`` replace the partition ``batch_id=<id>``
of their table (dynamic partition overwrite), so a batch replayed after a
stop writes the same rows again instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.sources.storage import partition_values

LINES_SCHEMA = "line_id bigint, file_path string, line_no bigint, value string"

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed by changelog).

    Page-level state grows with the number of distinct pages, which outgrows
    the default in-memory provider at scale. Takes effect for queries whose
    checkpoint is new.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if "RocksDB" not in (spark.conf.get(key, "") or ""):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # A first run that was cut short can leave state but no progress; the next one starts from nothing and replaces it.
    spark.conf.set("spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart", "false")


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``view_lines`` rows from Parquet files landing under ``landing``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def write_batch_partition(df: DataFrame, batch_id: int, table: str) -> None:
    """Replace partition ``batch_id`` of ``table`` with ``df``: idempotent under replay."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(table)
    )


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batch partitions of a ``foreachBatch`` table, with ``batch_id``; empty if none yet."""
    full = schema + ", batch_id bigint"
    # A folder without partitions would be read as if batch_id lay in its files, and fail once a batch is written.
    if not partition_values(spark, table, "batch_id"):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table)


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value columns of each key from its latest batch."""
    latest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def start(writer, checkpoint: str, trigger: dict | None):
    """Start a stream writer with its checkpoint and trigger (``availableNow`` by default)."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
