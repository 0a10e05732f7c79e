"""How many different pages were viewed over any range of days, from stored sketches.

One sketch (HyperLogLog) of fixed size is stored per language and day. Sketches of
several days unite without counting a page twice, so any range is answered from
them, without the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.plans.calendar import page_totals_per_day
from viewtally.sources.storage import materialize

#: 2**SKETCH_BITS registers of a byte: a standard error of about 0.8 percent.
SKETCH_BITS = 14


def daily_sketches(daily: DataFrame) -> DataFrame:
    """``lang, day, pages``: a sketch of the titles of each language and day of ``day, lang, title``."""
    return daily.groupBy("lang", "day").agg(F.hll_sketch_agg("title", SKETCH_BITS).alias("pages"))


def distinct_pages(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``lang, page_count_est``: distinct pages per language from one day to another, both included."""
    inside = sketches.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return inside.groupBy("lang").agg(F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("page_count_est"))


def distinct_pages_of_all_ranges(sketches: DataFrame) -> DataFrame:
    """``lang, first_day, last_day, page_count_est`` for every two days on which the language has pages.

    A range is its predecessor united with one more day, so each sketch is read once per first day.
    """
    firsts = sketches.select("lang", F.col("day").alias("first_day"))
    ranges = sketches.join(firsts, "lang").where("first_day <= day")
    so_far = Window.partitionBy("lang", "first_day").orderBy("day")
    united = F.hll_sketch_estimate(F.hll_union_agg("pages").over(so_far))
    return ranges.select("lang", "first_day", F.col("day").alias("last_day"), united.alias("page_count_est"))


def distinct_pages_any_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the sketches of all languages and days, then answer every range from them."""
    return distinct_pages_of_all_ranges(materialize(daily_sketches(page_totals_per_day(spark, tables_dir)), "page-sketches"))
