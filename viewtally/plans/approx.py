"""Sketch-based companions to the exact reports.

Each runs in one pass with fixed-size state: a HyperLogLog++ sketch per
language for distinct pages, a quantile summary per language for the median
(both merged partially before the shuffle), and Misra-Gries summaries per
task for heavy pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.lines import page_key
from viewtally.operators.heavy import heavy_hitters
from viewtally.operators.totals import page_totals
from viewtally.plans.reports import main_project_views

# Relative standard deviation of the distinct-page sketch (about 1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the median summary: rank error at most n / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000
# A heavy page holds at least this share of all hits.
HEAVY_SHARE = 0.001
# Counters per heavy-hitter summary: error about total hits / SUMMARY_COUNTERS.
SUMMARY_COUNTERS = 10_000


def estimated_pages_per_language(views: DataFrame) -> DataFrame:
    """``lang, page_count_est, hits``: estimated distinct titles (HLL++) and exact hits per language."""
    return views.groupBy(F.col("project").alias("lang")).agg(
        F.approx_count_distinct("title", DISTINCT_RSD).cast("bigint").alias("page_count_est"),
        F.sum("hits").alias("hits"),
    )


def median_hits_per_language(totals: DataFrame) -> DataFrame:
    """``lang, page_count, median_hits_est``: exact page count and an approximate median page total."""
    return totals.groupBy("lang").agg(
        F.count(F.lit(1)).alias("page_count"),
        F.percentile_approx("hits", 0.5, MEDIAN_ACCURACY).alias("median_hits_est"),
    )


def heavy_pages(views: DataFrame, share: float = HEAVY_SHARE, k: int = SUMMARY_COUNTERS) -> DataFrame:
    """``page, hits_est``: pages whose total reaches ``share`` of all hits, from one bounded pass.

    Mergeable Misra-Gries summaries of at most ``k`` counters per task
    (``viewtally.operators.heavy``); estimates are within about total/k of
    the exact totals.
    """
    pages = views.select(page_key("project", "title").alias("page"), "hits")
    return heavy_hitters(pages, share, k)


def approx_distinct_pages_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimated_pages_per_language(main_project_views(spark, tables_dir))


def approx_median_hits_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return median_hits_per_language(page_totals(main_project_views(spark, tables_dir)))


def approx_heavy_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_pages(main_project_views(spark, tables_dir))
