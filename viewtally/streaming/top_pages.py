"""Live most-viewed pages: the pages among the N highest distinct running totals.

The state is the full running page totals (a streaming aggregation), not
just the current top, because a page outside the top can climb into it and,
with negative hits, a top page can fall out. After each batch the new top
is found among a small candidate set, the previous top and the pages the
batch changed. That is exact whenever the candidates' N-th distinct value is
at least the previous cut, since every other page is unchanged and below the
previous cut. Otherwise (a top page fell, or values merged) the top is
recomputed from all page totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.lines import page_key
from viewtally.operators.ranking import nth_distinct_value, with_position
from viewtally.streaming.common import read_batches, start, use_rocksdb_state, write_batch_partition
from viewtally.streaming.totals import compact_page_totals, read_page_totals, running_page_totals

#: Batches between snapshots of all page totals.
COMPACT_EVERY = 50
TOP_SCHEMA = "page string, hits bigint, complete boolean"


def _top_of(pages: DataFrame, n: int) -> tuple[DataFrame, int | None, bool]:
    """The top-N distinct rows of ``page, hits``; also their cut value and whether they are all pages."""
    cut = nth_distinct_value(pages, "hits", n, descending=True)
    complete = cut is None
    kept = pages if complete else pages.where(F.col("hits") >= F.lit(cut))
    return kept.select("page", "hits", F.lit(complete).alias("complete")), cut, complete


def start_top_pages(
    lines: DataFrame, table: str, checkpoint: str, n: int = 10, trigger: dict | None = None
):
    """Publish the top pages after every batch to ``table``; totals go to ``<table>_totals``."""
    spark = lines.sparkSession
    use_rocksdb_state(spark)
    totals_table = f"{table.rstrip('/')}_totals"
    # The previous top's batch, cut value and completeness, kept between batches of
    # this run; after a restart they are read back from the published table.
    last: dict = {}

    def previous_top(batch_id: int):
        if last.get("batch_id") == batch_id - 1:
            return last["batch_id"], last["cut"], last["complete"]
        before = read_batches(spark, table, TOP_SCHEMA).where(F.col("batch_id") < batch_id)
        stats = before.groupBy("batch_id").agg(
            F.min("hits").alias("cut"), F.bool_and("complete").alias("complete")
        ).orderBy(F.col("batch_id").desc()).limit(1).collect()
        if not stats:
            return None, None, None
        return stats[0]["batch_id"], stats[0]["cut"], stats[0]["complete"]

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        write_batch_partition(changed, batch_id, totals_table)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact_page_totals(spark, totals_table, batch_id)
        changed_pages = changed.select(page_key("lang", "title").alias("page"), "hits")
        prev_batch, prev_cut, prev_complete = previous_top(batch_id)
        result = None
        if prev_batch is not None:
            previous = read_batches(spark, table, TOP_SCHEMA).where(F.col("batch_id") == F.lit(prev_batch))
            carried = previous.select("page", "hits").join(changed_pages.select("page"), "page", "left_anti")
            candidates = carried.unionByName(changed_pages).checkpoint(eager=True)
            top, cut, complete = _top_of(candidates, n)
            # Exact when the previous top held every page, or when the candidates'
            # cut is at least the previous cut (all other pages lie below it).
            if prev_complete or (cut is not None and prev_cut is not None and cut >= prev_cut):
                result = (top, cut, complete and prev_complete)
        if result is None:
            # From the newest snapshot on, so that the age of the stream does not matter.
            everything = read_page_totals(spark, totals_table, batch_id)
            pages = everything.select(page_key("lang", "title").alias("page"), "hits").checkpoint(eager=True)
            result = _top_of(pages, n)
        top, cut, complete = result
        write_batch_partition(top.select("page", "hits", F.lit(complete).alias("complete")), batch_id, table)
        last.update(batch_id=batch_id, cut=cut, complete=complete)
        changed.unpersist()

    writer = running_page_totals(lines).writeStream.outputMode("update").foreachBatch(publish)
    return start(writer, checkpoint, trigger)


def read_top_pages(spark: SparkSession, table: str) -> DataFrame:
    """``page, hits, pos`` of the most recently published top."""
    published = read_batches(spark, table, TOP_SCHEMA)
    last = published.agg(F.max("batch_id")).collect()[0][0]
    latest = published.where(F.col("batch_id") == F.lit(last)).select("page", "hits")
    return with_position(latest, [F.col("hits").desc(), F.col("page").asc()])


def read_top_totals(spark: SparkSession, table: str) -> DataFrame:
    """The full running page totals kept beside the top."""
    return read_page_totals(spark, f"{table.rstrip('/')}_totals")
