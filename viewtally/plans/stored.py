"""Stored page totals: compute once, report many times, merge new logs in.

Page totals are the expensive part of every report, so they are kept as a
reusable Parquet table. Reports read the table instead of the logs. New log
lines are merged into it as a new version, committed in one step together
with a ledger of how far each file was merged, so rerunning a merge adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.lines import language_of
from viewtally.operators.parse import main_projects, parse_page_views
from viewtally.operators.ranking import rank_languages, rank_pages
from viewtally.operators.totals import language_totals, page_totals, with_avg_hits
from viewtally.sources import commits
from viewtally.sources.storage import fresh_dir
from viewtally.sources.tables import saved_totals, view_lines

STORE_SCHEMA = "page string, hits bigint, batches bigint, in_logs boolean"
LEDGER_SCHEMA = "file_path string, last_line bigint"


def save_totals(totals: DataFrame, path: str) -> None:
    """Write ``lang, title, hits`` page totals as a Parquet table at ``path``."""
    totals.select("lang", "title", "hits").write.parquet(path)


def load_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read page totals written by ``save_totals``, with the ``page`` key."""
    stored = spark.read.schema("lang string, title string, hits bigint").parquet(path)
    return stored.select("lang", "title", F.concat("lang", F.lit("."), "title").alias("page"), "hits")


def combine_saved_totals(saved: DataFrame) -> DataFrame:
    """``page, hits, batches``: stored batches combined per page key.

    A (batch_id, page) row repeated by a retried write counts once. Rows are
    hash-partitioned by page once, and both aggregations run on that
    partitioning; a page has at most one row per batch, so no group is large.
    """
    by_page = saved.select("page", "batch_id", "hits").repartition("page")
    per_batch = by_page.groupBy("page", "batch_id").agg(F.first("hits").alias("hits"))
    return per_batch.groupBy("page").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("batches")
    )


def save_page_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute page totals from the lines once, store them, and return the stored table."""
    views = main_projects(
        parse_page_views(view_lines(spark, tables_dir, ["value"]), on_malformed="drop")
    )
    path = fresh_dir(spark, "page-totals")
    save_totals(page_totals(views), path)
    return load_totals(spark, path).select("lang", "title", "hits")


def language_report_from_totals(keyed: DataFrame, descending: bool = True, top_n: int | None = None) -> DataFrame:
    """The language report from ``page, hits`` totals; lang is the key's part before its first dot."""
    langs = language_totals(keyed.select(language_of("page").alias("lang"), "hits"))
    return rank_languages(with_avg_hits(langs), descending, top_n)


def reports_from_saved_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language report (descending) from stored totals only, without reading logs."""
    return language_report_from_totals(combine_saved_totals(saved_totals(spark, tables_dir)))


def saved_top_pages(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """``page, hits, pos``: stored pages among the ``n`` highest distinct combined totals."""
    combined = combine_saved_totals(saved_totals(spark, tables_dir)).checkpoint(eager=True)
    return rank_pages(combined, descending=True, top_n=n)


def seed_store(spark: SparkSession, store: str, saved: DataFrame) -> None:
    """Create version 0 of a totals store from previously saved batches."""
    if commits.latest_version(spark, store) is not None:
        return
    attempt = commits.new_attempt()
    combine_saved_totals(saved).select(
        "page", "hits", "batches", F.lit(False).alias("in_logs")
    ).write.parquet(commits.part_path(store, "totals", 0, attempt))
    commits.commit(spark, store, 0, attempt, "seeded from saved batches")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current totals of a store: ``page, hits, batches, in_logs``."""
    latest = commits.latest_version(spark, store)
    if latest is None:
        return spark.createDataFrame([], STORE_SCHEMA)
    version, attempt = latest
    return commits.read_part(spark, store, "totals", version, attempt, STORE_SCHEMA)


def merge_lines(spark: SparkSession, store: str, lines: DataFrame) -> int | None:
    """Upsert log lines not merged before into the store; returns the new version, or None.

    ``lines`` has ``file_path, line_no, value``. Files only grow, so the ledger
    keeps one row per file: the last line merged. New hits are added to each
    page's stored total and new pages are inserted. The merged table and the
    ledger's new rows are written under a fresh attempt and become visible
    together with one commit row.
    """
    latest = commits.latest_version(spark, store)
    next_version = 0 if latest is None else latest[0] + 1
    attempt = commits.new_attempt()
    history = commits.read_part_history(spark, store, "ledger", LEDGER_SCHEMA)
    done = history.groupBy("file_path").agg(F.max("last_line").alias("done"))
    ledger = commits.part_path(store, "ledger", next_version, attempt)
    seen = lines.groupBy("file_path").agg(F.max("line_no").alias("last_line"))
    grown = seen.join(done, "file_path", "left").where("done IS NULL OR last_line > done")
    grown.write.parquet(ledger)
    grown = spark.read.schema(LEDGER_SCHEMA + ", done bigint").parquet(ledger)
    if grown.isEmpty():
        return None
    # Lines that arrive meanwhile lie past the ledger and wait for the next merge.
    fresh = lines.join(grown, "file_path").where("line_no <= last_line AND (done IS NULL OR line_no > done)")
    new = page_totals(main_projects(parse_page_views(fresh.select("value"), on_malformed="drop")))
    new = new.select("page", F.col("hits").alias("new_hits"))
    merged = read_store(spark, store).join(new, "page", "full_outer").select(
        "page",
        (F.coalesce("hits", F.lit(0)) + F.coalesce("new_hits", F.lit(0))).alias("hits"),
        F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
        (F.coalesce("in_logs", F.lit(False)) | F.col("new_hits").isNotNull()).alias("in_logs"),
    )
    merged.write.parquet(commits.part_path(store, "totals", next_version, attempt))
    commits.commit(spark, store, next_version, attempt, "merged log lines")
    return next_version


def merge_saved_and_new_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed a store from the saved batches, merge the logged lines into it, and return it."""
    store = fresh_dir(spark, "totals-store")
    seed_store(spark, store, saved_totals(spark, tables_dir))
    merge_lines(spark, store, view_lines(spark, tables_dir, ["file_path", "line_no", "value"]))
    return read_store(spark, store)


def saved_page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page, lang``: the language of every stored page key (its part before the first dot)."""
    return saved_totals(spark, tables_dir).select("page").distinct().select("page", language_of("page").alias("lang"))
