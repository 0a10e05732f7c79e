"""The two aggregations every report rests on.

Page totals sum hits per (lang, title); language totals count pages and sum
their hits per lang. Both are hash aggregations with a partial stage before
the shuffle, so a hot page or a language holding a third of all pages is
combined map-side and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.lines import avg_hits, page_key


def page_totals(views: DataFrame) -> DataFrame:
    """``lang, title, page, hits``: one row per distinct (project, title) of main-project views.

    Keys compare exactly (case, Unicode form and percent-encoding are kept).
    Zero and negative totals are kept; sums are 64-bit.
    """
    totals = views.groupBy(F.col("project").alias("lang"), "title").agg(
        F.sum("hits").alias("hits")
    )
    return totals.select("lang", "title", page_key("lang", "title").alias("page"), "hits")


def language_totals(totals: DataFrame) -> DataFrame:
    """``lang, page_count, hits`` from page totals: distinct pages and their summed hits."""
    return totals.groupBy("lang").agg(
        F.count(F.lit(1)).alias("page_count"), F.sum("hits").alias("hits")
    )


def with_avg_hits(lang_totals: DataFrame) -> DataFrame:
    """Add ``avg_hits = hits / page_count`` as an unrounded double (per page, not per line)."""
    return lang_totals.select(
        "lang", "page_count", "hits", avg_hits("hits", "page_count").alias("avg_hits")
    )

