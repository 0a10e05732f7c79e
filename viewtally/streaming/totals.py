"""Streaming page totals and the streaming language report.

Page totals are a stateful streaming aggregation keyed by (lang, title):
partial sums per batch, merged with the state store, emitted in update mode
(only pages that received lines). Each batch's changed totals go to
partition ``batch_id`` of a changelog table; the current total of a page is
its row from the latest batch that touched it.

The language report needs distinct pages per language and hits per
language. One query unions two branches of the same stream, a streaming
deduplication on (lang, title) that emits each page once, ever, and the
plain lines, and aggregates them per language: new pages count one, lines
add their hits. Its state is the set of pages seen plus one row per language.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.lines import avg_hits
from viewtally.operators.parse import main_projects, parse_page_views
from viewtally.sources.storage import partition_values
from viewtally.streaming.common import (
    latest_per_key,
    read_batches,
    start,
    use_rocksdb_state,
    write_batch_partition,
)

PAGE_SCHEMA = "lang string, title string, hits bigint"
LANG_SCHEMA = "lang string, page_count bigint, hits bigint"


def main_views(lines: DataFrame) -> DataFrame:
    """Well-formed undotted views of a line stream; malformed lines are skipped, never fatal."""
    return main_projects(parse_page_views(lines.select("value"), on_malformed="drop"))


def running_page_totals(lines: DataFrame) -> DataFrame:
    return main_views(lines).groupBy(F.col("project").alias("lang"), "title").agg(
        F.sum("hits").alias("hits")
    )


def start_page_totals(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int = 50,
):
    """Keep page totals current in ``table``, updated after every batch.

    Every ``compact_every`` batches the current totals are also written as a
    snapshot, so readers never go back further than the last snapshot.
    """
    use_rocksdb_state(lines.sparkSession)
    spark = lines.sparkSession

    def publish(changed: DataFrame, batch_id: int) -> None:
        write_batch_partition(changed, batch_id, table)
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact_page_totals(spark, table, batch_id)

    writer = running_page_totals(lines).writeStream.outputMode("update").foreachBatch(publish)
    return start(writer, checkpoint, trigger)


def _snapshots(table: str) -> str:
    return f"{table.rstrip('/')}_snapshots"


def compact_page_totals(spark: SparkSession, table: str, upto: int) -> None:
    """Write the totals as of batch ``upto`` as a snapshot (idempotent for the same batch)."""
    write_batch_partition(read_page_totals(spark, table, upto), upto, _snapshots(table))


def read_page_totals(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """``lang, title, hits``: each page's total as of the latest batch (up to ``upto``) that changed it.

    Starts from the newest snapshot at or before ``upto`` and reads only the
    batch partitions after it.
    """
    snapshot_ids = [int(v) for v in partition_values(spark, _snapshots(table), "batch_id")]
    base_id = max((i for i in snapshot_ids if upto is None or i <= upto), default=None)
    changes = read_batches(spark, table, PAGE_SCHEMA)
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= F.lit(upto))
    if base_id is not None:
        base = read_batches(spark, _snapshots(table), PAGE_SCHEMA).where(F.col("batch_id") == F.lit(base_id))
        changes = base.unionByName(changes.where(F.col("batch_id") > F.lit(base_id)))
    return latest_per_key(changes, ["lang", "title"], ["hits"])


def running_language_totals(lines: DataFrame) -> DataFrame:
    views = main_views(lines).select(F.col("project").alias("lang"), "title", "hits")

    def once(batches):
        for batch in batches:
            distinct = pa.Table.from_batches([batch]).group_by(["lang", "title"]).aggregate([])
            yield from distinct.select(["lang", "title"]).to_batches()

    # A hot page shrinks to a row per batch before its rows meet in one task.
    pages = views.select("lang", "title").mapInArrow(once, "lang string, title string")
    first_seen = pages.dropDuplicates(["lang", "title"]).select(
        "lang", F.lit(1).cast("bigint").alias("new_page"), F.lit(0).cast("bigint").alias("hits")
    )
    every_line = views.select("lang", F.lit(0).cast("bigint").alias("new_page"), "hits")
    return first_seen.unionByName(every_line).groupBy("lang").agg(
        F.sum("new_page").alias("page_count"), F.sum("hits").alias("hits")
    )


def start_language_report(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Publish the full language report after every batch to ``table`` (partition per batch).

    The report of batch N is the report of the previous batch with the
    languages that batch N changed replaced by their new totals, so each
    batch reads one small report (one row per language), whatever the age of
    the stream. The per-language changes also go to ``<table>_changes``.
    """
    spark = lines.sparkSession
    use_rocksdb_state(spark)
    changes = f"{table.rstrip('/')}_changes"
    report_schema = LANG_SCHEMA + ", avg_hits double"
    # The batch of the last published report in this run; read back after a restart.
    last: dict = {}

    def previous_batch(batch_id: int):
        if last.get("batch_id") == batch_id - 1:
            return last["batch_id"]
        before = read_batches(spark, table, report_schema).where(F.col("batch_id") < batch_id)
        return before.agg(F.max("batch_id")).collect()[0][0]

    def publish(changed: DataFrame, batch_id: int) -> None:
        write_batch_partition(changed, batch_id, changes)
        # Read the batch's changes back rather than evaluate the stateful plan twice.
        current = (
            read_batches(spark, changes, LANG_SCHEMA)
            .where(F.col("batch_id") == F.lit(batch_id))
            .select("lang", "page_count", "hits")
        )
        prev = previous_batch(batch_id)
        if prev is not None:
            base = read_batches(spark, table, report_schema).where(F.col("batch_id") == F.lit(prev))
            kept = base.select("lang", "page_count", "hits").join(current.select("lang"), "lang", "left_anti")
            current = kept.unionByName(current)
        report = current.select("lang", "page_count", "hits", avg_hits("hits", "page_count").alias("avg_hits"))
        write_batch_partition(report, batch_id, table)
        last["batch_id"] = batch_id

    writer = running_language_totals(lines).writeStream.outputMode("update").foreachBatch(publish)
    return start(writer, checkpoint, trigger)


def read_language_report(spark: SparkSession, table: str) -> DataFrame:
    """The most recently published language report: ``lang, page_count, hits, avg_hits``."""
    published = read_batches(spark, table, LANG_SCHEMA + ", avg_hits double")
    last = published.agg(F.max("batch_id")).collect()[0][0]
    return published.where(F.col("batch_id") == F.lit(last)).select("lang", "page_count", "hits", "avg_hits")
