"""Traffic over time: page totals per UTC day and language traffic per hour.

Time comes from the manifest: every line counts in the hour its dump file
covers. Hits are first summed per file, and only these sums are joined to the
manifest (one row per file, copies collapsed); unlisted files are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.lines import utc_day
from viewtally.operators.parse import main_projects, parse_page_views
from viewtally.sources.tables import dump_files, file_manifest, view_lines


def dated_totals(lines: DataFrame, manifest: DataFrame, *keys: str) -> DataFrame:
    """Lines and hits per file and ``keys``, with the ``hour_start`` of the file; unlisted files dropped."""
    views = main_projects(parse_page_views(lines.select("file_path", "value"), on_malformed="drop"))
    per_file = views.withColumnRenamed("project", "lang").groupBy("file_path", *keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("hits").alias("hits")
    )
    return per_file.join(file_manifest(manifest).select("file_path", "hour_start"), "file_path")


def daily_page_totals(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``day, lang, title, hits``: page totals per UTC day of the hour each file counts."""
    return (
        dated_totals(lines, manifest, "lang", "title")
        .groupBy(utc_day("hour_start").alias("day"), "lang", "title")
        .agg(F.sum("hits").alias("hits"))
    )


def hourly_language_hits(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``hour_start, lang, lines, hits``: per hour counted by the files, lines and hits per language."""
    return (
        dated_totals(lines, manifest, "lang")
        .groupBy("hour_start", "lang")
        .agg(F.sum("lines").alias("lines"), F.sum("hits").alias("hits"))
    )


def page_totals_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_page_totals(view_lines(spark, tables_dir, ["file_path", "value"]), dump_files(spark, tables_dir))


def language_hits_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_language_hits(view_lines(spark, tables_dir, ["file_path", "value"]), dump_files(spark, tables_dir))


def daily_language_share(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``day, lang, hits, share``: each language's hits per UTC day and its share of the day's hits (null on a day without hits).

    Hits are summed per (day, lang) with a partial aggregate; the day totals
    are a window over those rows, one per language and day.
    """
    per_lang = (
        dated_totals(lines, manifest, "lang")
        .groupBy(utc_day("hour_start").alias("day"), "lang")
        .agg(F.sum("hits").alias("hits"))
    )
    day_total = F.sum("hits").over(Window.partitionBy("day"))
    share = F.try_divide(F.col("hits").cast("double"), day_total.cast("double"))
    return per_lang.select("day", "lang", "hits", share.alias("share"))


def language_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_language_share(view_lines(spark, tables_dir, ["file_path", "value"]), dump_files(spark, tables_dir))


def arrived_shares(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``day, delay_hours, files, hits, share``: how much of each day's traffic had arrived after each delay.

    A file's delay runs from the start of its hour, in whole hours. Files that never arrived are left out, files
    without lines count with 0 hits, and the share is null where the whole day has 0 hits.
    """
    views = main_projects(parse_page_views(lines.select("file_path", "value"), on_malformed="drop"))
    per_file = views.groupBy("file_path").agg(F.sum("hits").alias("hits"))
    waited = F.floor((F.unix_micros("arrived_at") - F.unix_micros("hour_start")) / F.lit(3_600_000_000))
    files = file_manifest(manifest).where("arrived_at IS NOT NULL").join(per_file, "file_path", "left")
    delays = files.groupBy(utc_day("hour_start").alias("day"), F.greatest(waited, F.lit(0)).cast("bigint").alias("delay_hours"))
    # One row per day and delay from here on.
    each = delays.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"))
    so_far, day = Window.partitionBy("day").orderBy("delay_hours"), Window.partitionBy("day")
    hits = F.sum("hits").over(so_far)
    share = F.try_divide(hits.cast("double"), F.sum("hits").over(day).cast("double"))
    return each.select("day", "delay_hours", F.sum("files").over(so_far).alias("files"), hits.alias("hits"), share.alias("share"))


def arrival_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrived_shares(view_lines(spark, tables_dir, ["file_path", "value"]), dump_files(spark, tables_dir))
