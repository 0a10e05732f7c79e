"""Each page's traffic hour by hour: looking one page up, and finding its unusual hours.

The history table holds one row per page and hour with lines. It is written in the
order of its pages, with Bloom filters on the titles, so a lookup reads the few row
groups that can hold the page. Hours come from the manifest: an hour that any listed
file counts has data, and a page without lines there had no hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.lines import page_key
from viewtally.plans.calendar import dated_totals
from viewtally.sources.storage import fresh_dir
from viewtally.sources.tables import dump_files, file_manifest, view_lines

HISTORY_SCHEMA = "lang string, title string, hour_start timestamp, lines bigint, hits bigint"
#: An hour stands out by this factor, and where the larger side has at least so many hits.
FACTOR, LEAST_HITS = 10, 100
SECONDS_A_DAY = 86_400


def hours_with_data(manifest: DataFrame) -> DataFrame:
    """``hour_start`` of every hour that a listed file counts."""
    return file_manifest(manifest).select("hour_start").distinct()


def hourly_page_totals(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``lang, title, hour_start, lines, hits``: each page's traffic in every hour with lines of it."""
    totals = dated_totals(lines, manifest, "lang", "title").groupBy("lang", "title", "hour_start")
    return totals.agg(F.sum("lines").alias("lines"), F.sum("hits").alias("hits"))


def write_history(hourly: DataFrame, path: str, **options: str) -> None:
    """Store hourly page totals so that one page's rows lie together and can be found without a scan."""
    order = ["lang", "title", "hour_start"]
    blooms = {"parquet.bloom.filter.enabled#title": "true", "parquet.bloom.filter.expected.ndv#title": "100000"}
    hourly.repartitionByRange(*order).sortWithinPartitions(*order).write.options(**blooms, **options).parquet(path)


def look_up_page(history: DataFrame, hours: DataFrame, lang: str, title: str) -> DataFrame:
    """``hour_start, lines, hits`` of one page for every hour with data; 0 where it has no lines."""
    page = history.where((F.col("lang") == lang) & (F.col("title") == title)).select("hour_start", "lines", "hits")
    figures = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("lines", "hits")]
    return hours.join(page, "hour_start", "left").select("hour_start", *figures)


def page_history_lookup(spark: SparkSession, tables_dir: str, lang: str = "en", title: str = "Front_Gate") -> DataFrame:
    """Store every page's history and look one page up in it."""
    path, manifest = fresh_dir(spark, "page-history"), dump_files(spark, tables_dir)
    write_history(hourly_page_totals(view_lines(spark, tables_dir, ["file_path", "value"]), manifest), path)
    return look_up_page(spark.read.schema(HISTORY_SCHEMA).parquet(path), hours_with_data(manifest), lang, title)


def _middle_of_others(in_order: Column, own: Column) -> Column:
    """The median of all values but one that equals ``own``; of two middle values, the lower."""
    middle = F.floor((F.size(in_order) - 2) / 2).cast("int")
    taken = F.array_position(in_order, own) - 1
    return F.get(in_order, middle + F.when(taken <= middle, 1).otherwise(0))


def find_unusual_hours(hourly: DataFrame, hours: DataFrame) -> DataFrame:
    """``page, hour_start, hits, usual, kind``: hours far above or below what the page normally gets at that time of day.

    ``usual`` is the median over all other days with data at the same UTC time of day, at least two. Only pages that
    once had ``LEAST_HITS`` at that time can stand out, so the others are dropped before their quiet days are filled in.
    """
    time = (F.unix_seconds("hour_start") % SECONDS_A_DAY).alias("time")
    # One row per time of day.
    days = hours.groupBy(time).agg(F.collect_list("hour_start").alias("days")).where(F.size("days") > 2)
    pages = hourly.groupBy("lang", "title", time).agg(
        F.map_from_entries(F.collect_list(F.struct("hour_start", "hits"))).alias("seen"), F.max("hits").alias("most")
    )
    loud = pages.where(F.col("most") >= LEAST_HITS).join(days, "time")
    filled = loud.withColumn("all", F.transform("days", lambda day: F.coalesce(F.try_element_at("seen", day), F.lit(0).cast("bigint"))))
    filled = filled.withColumn("in_order", F.array_sort("all"))
    each = filled.select(page_key("lang", "title").alias("page"), "in_order", F.inline(F.arrays_zip(F.col("days").alias("hour_start"), F.col("all").alias("hits"))))
    judged = each.select("page", "hour_start", "hits", _middle_of_others(F.col("in_order"), F.col("hits")).alias("usual"))
    # Factors as decimals: a total can be near the end of 64 bits.
    wide = {name: F.col(name).cast("decimal(20,0)") for name in ("hits", "usual")}
    high = (F.col("hits") >= LEAST_HITS) & (wide["hits"] >= wide["usual"] * FACTOR)
    low = (F.col("usual") >= LEAST_HITS) & (wide["usual"] >= wide["hits"] * FACTOR)
    return judged.withColumn("kind", F.when(high, "high").when(low, "low")).where("kind IS NOT NULL")


def unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest = dump_files(spark, tables_dir)
    hourly = hourly_page_totals(view_lines(spark, tables_dir, ["file_path", "value"]), manifest)
    return find_unusual_hours(hourly, hours_with_data(manifest))
