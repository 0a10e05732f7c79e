"""Hourly hits per language that are published once, when an hour closes.

The stream brings dump files in the order of their arrival: one row that announces
the file, then its lines. A file counts if it arrives within ``LATENESS`` of the
start of its hour, and an hour closes as soon as any file, even an empty or late
one, arrives after that. The newest arrival is thus the only clock, and neither the
size of batches nor restarts change what is published.

Each batch is summed per hour and language, added to the sums of the hours that the
batch before left open, and what is still open is handed on. So a batch reads one
row per language and open hour, however long the stream has run. A batch that is
run again after a stop replaces what it wrote before.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators.parse import main_projects, parse_page_views
from viewtally.streaming.common import read_batches, start, write_batch_partition

#: How long after its start an hour stays open for files.
LATENESS = timedelta(hours=24)
ARRIVALS_SCHEMA = "file_path string, hour_start timestamp, arrived_at timestamp, value string"
HOURS_SCHEMA = "hour_start timestamp, lang string, lines bigint, hits bigint"


def arrivals(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """The rows that the stream expects: every arrived file's announcement (``value`` is null) and its lines.

    ``manifest`` has one row per file: ``file_path, hour_start, arrived_at``.
    """
    arrived = manifest.where("arrived_at IS NOT NULL").select("file_path", "hour_start", "arrived_at")
    announced = arrived.withColumn("value", F.lit(None).cast("string"))
    return announced.unionByName(arrived.join(lines.select("file_path", "value"), "file_path"))


def arrival_stream(spark: SparkSession, landing: str) -> DataFrame:
    """A stream of ``arrivals`` rows landing under ``landing``.

    Files that land together must appear together: land them in one step, or between two runs. Otherwise a batch can
    bring the newest arrivals first, and their hours close on files still to come.
    """
    return spark.readStream.schema(ARRIVALS_SCHEMA).parquet(landing)


def _closing(newest: int) -> Column:
    """Hours that start before this are closed once a file has arrived at ``newest`` (in microseconds)."""
    return F.timestamp_micros(F.lit(newest)) - F.lit(LATENESS)


def start_closing_hours(arriving: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Append each hour's lines and hits per language to ``table`` when it closes; sums of open hours go to ``<table>_open``."""
    spark = arriving.sparkSession
    open_sums, clocks = f"{table.rstrip('/')}_open", f"{table.rstrip('/')}_clock"

    def publish(batch: DataFrame, batch_id: int) -> None:
        in_time = batch.where(F.col("value").isNotNull() & (F.col("arrived_at") <= F.col("hour_start") + F.lit(LATENESS)))
        views = main_projects(parse_page_views(in_time.select("hour_start", "value"), on_malformed="drop"))
        new = views.select("hour_start", F.col("project").alias("lang"), F.lit(1).cast("bigint").alias("lines"), "hits")
        write_batch_partition(batch.agg(F.max("arrived_at").alias("newest")), batch_id, clocks)
        # One row per batch.
        seen = read_batches(spark, clocks, "newest timestamp").where(F.col("batch_id") <= batch_id).withColumn("newest", F.unix_micros("newest"))
        before, now = seen.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("newest"))), F.max("newest")).first()
        # A file that comes out of order can count an hour that was published already.
        new = new if before is None else new.where(F.col("hour_start") >= _closing(before))
        handed_on = read_batches(spark, open_sums, HOURS_SCHEMA).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        sums = handed_on.unionByName(new).groupBy("hour_start", "lang").agg(F.sum("lines").alias("lines"), F.sum("hits").alias("hits")).persist()
        closed = F.lit(False) if now is None else F.col("hour_start") < _closing(now)
        write_batch_partition(sums.where(~closed), batch_id, open_sums)
        write_batch_partition(sums.where(closed), batch_id, table)
        sums.unpersist()

    return start(arriving.writeStream.foreachBatch(publish), checkpoint, trigger)


def read_closed_hours(spark: SparkSession, table: str) -> DataFrame:
    """``hour_start, lang, lines, hits`` of every hour that has closed."""
    return read_batches(spark, table, HOURS_SCHEMA).drop("batch_id")
