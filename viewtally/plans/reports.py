"""Report jobs over the ``view_lines`` table.

Each function takes a session and the folder holding the project's Parquet
tables, and returns a DataFrame. They compose the operators in the same way
as the whole-tree run (``viewtally.plans.analyze``), reading lines from the
table instead of from dump files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.lines import page_key, title_namespace
from viewtally.operators.parse import main_projects, parse_page_views
from viewtally.operators.ranking import (
    keep_top_distinct_per_group,
    order_pages,
    rank_languages,
    rank_pages,
)
from viewtally.operators.totals import language_totals, page_totals, with_avg_hits
from viewtally.sinks.reports import write_language_report, write_page_report
from viewtally.sources.report_lines import read_report_lines
from viewtally.sources.storage import checkpoint_root, fresh_dir
from viewtally.sources.tables import view_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return view_lines(spark, tables_dir, ["line_id", "value"])


def parsed_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, project, title, hits`` for every well-formed line, dotted or not; malformed lines skipped."""
    return parse_page_views(_lines(spark, tables_dir), on_malformed="drop")


def parsed_views_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``parsed_views``, but a malformed line with an undotted project fails the job."""
    return parse_page_views(_lines(spark, tables_dir), on_malformed="fail")


def main_project_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed views of undotted (language) projects."""
    return main_projects(parsed_views(spark, tables_dir))


def page_totals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lang, title, page, hits``: total hits per page."""
    return page_totals(main_project_views(spark, tables_dir))


def _stored_page_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page totals computed once and checkpointed, for jobs that read them several times."""
    return page_totals_table(spark, tables_dir).checkpoint(eager=True)


def language_totals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lang, page_count, hits``: distinct pages and their hits per language."""
    return language_totals(page_totals_table(spark, tables_dir))


def language_report(
    spark: SparkSession, tables_dir: str, descending: bool = True, top_n: int | None = None
) -> DataFrame:
    """``lang, page_count, hits, avg_hits, pos``: languages ranked by page count."""
    report = with_avg_hits(language_totals_table(spark, tables_dir))
    if top_n is not None:
        # Finding the cut and applying it read the totals twice.
        checkpoint_root(spark)
        report = report.checkpoint()
    return rank_languages(report, descending, top_n)


def languages_sorted_asc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every language, fewest pages first."""
    return language_report(spark, tables_dir, descending=False)


def top_languages(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Languages whose page count is among the ``n`` highest distinct counts, ties kept."""
    return language_report(spark, tables_dir, descending=True, top_n=n)


def bottom_languages(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Languages whose page count is among the ``n`` lowest distinct counts, ties kept."""
    return language_report(spark, tables_dir, descending=False, top_n=n)


def page_report(
    spark: SparkSession, tables_dir: str, descending: bool = True, top_n: int | None = None
) -> DataFrame:
    """``page, hits, pos``: pages ranked by total hits, ties by page ascending."""
    return rank_pages(_stored_page_totals(spark, tables_dir), descending, top_n)


def pages_sorted_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page, highest total first."""
    return rank_pages(page_totals_table(spark, tables_dir), descending=True)


def pages_sorted_asc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page, lowest total first."""
    return rank_pages(page_totals_table(spark, tables_dir), descending=False)


def top_pages(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Pages whose total is among the ``n`` highest distinct totals, ties kept."""
    return page_report(spark, tables_dir, descending=True, top_n=n)


def top_pages_n5000(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top pages with a large limit: the 5000 highest distinct totals."""
    return page_report(spark, tables_dir, descending=True, top_n=5000)


def bottom_pages(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Pages whose total is among the ``n`` lowest distinct totals; with n = 1, every page at the minimum."""
    return page_report(spark, tables_dir, descending=False, top_n=n)


def top_pages_per_language(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """``lang, title, hits, pos``: per language, pages among its ``n`` highest distinct totals."""
    totals = page_totals_table(spark, tables_dir).select("lang", "title", "hits")
    kept = keep_top_distinct_per_group(totals, "lang", "hits", n, descending=True)
    w = Window.partitionBy("lang").orderBy(F.col("hits").desc(), F.col("title").asc())
    return kept.withColumn("pos", F.row_number().over(w).cast("bigint"))


def report_limit_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, report, rows``: row counts of both reports with N = 0 and N = -1, descending."""
    totals = _stored_page_totals(spark, tables_dir)
    langs = language_totals(totals).checkpoint(eager=True)
    counts = []
    for n in (0, -1):
        counts.append((n, "sites", rank_pages(totals, True, n).count()))
        counts.append((n, "langs", rank_languages(langs, True, n).count()))
    return spark.createDataFrame(counts, "n int, report string, rows bigint")



def page_report_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the descending page report as TSV and return its lines read back: ``pos, line``."""
    path = f"{fresh_dir(spark, 'reports')}/views_sites"
    write_page_report(order_pages(page_totals_table(spark, tables_dir), descending=True), path)
    return read_report_lines(spark, path)


def language_report_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the descending language report as one TSV file and return its lines: ``pos, line``."""
    path = f"{fresh_dir(spark, 'reports')}/views_langs"
    write_language_report(language_report(spark, tables_dir), path)
    return read_report_lines(spark, path)


def page_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, lang, title, page``: the page key of every main-project view."""
    views = main_project_views(spark, tables_dir)
    return views.select("line_id", F.col("project").alias("lang"), "title", page_key("project", "title").alias("page"))


def language_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lang, page_count, hits, avg_hits``: hits per distinct page of each language."""
    return with_avg_hits(language_totals_table(spark, tables_dir))


def namespace_traffic(totals: DataFrame) -> DataFrame:
    """``lang, namespace, pages, hits`` from page totals: traffic by title namespace per language."""
    return totals.groupBy("lang", title_namespace("title").alias("namespace")).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("hits").alias("hits")
    )


def namespace_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return namespace_traffic(page_totals_table(spark, tables_dir))
