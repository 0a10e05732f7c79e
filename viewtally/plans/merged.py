"""Hourly dump files merged into compact daily ones, with every page on one line.

A line reads ``project title hits hours``: the day's total, then each UTC hour with
lines of the page as a letter (``A`` for 0 to ``X`` for 23) and that hour's hits, such as
``A5C0X-1``. Each day has a folder of compressed text, ordered by project and title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.lines import utc_day
from viewtally.operators.parse import parse_page_views
from viewtally.sources.storage import fresh_dir
from viewtally.sources.tables import dump_files, file_manifest, view_lines


def merged_days(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``day, project, title, hits, hours`` of all projects, dotted ones included; unlisted files are left out."""
    views = parse_page_views(lines.select("file_path", "value"), on_malformed="drop")
    per_file = views.groupBy("file_path", "project", "title").agg(F.sum("hits").alias("hits"))
    hour = (F.floor(F.unix_seconds("hour_start") / 3600) % 24).cast("int")
    hourly = per_file.join(file_manifest(manifest).select("file_path", "hour_start"), "file_path").groupBy(
        utc_day("hour_start").alias("day"), "project", "title", hour.alias("hour")
    ).agg(F.sum("hits").alias("hits"))
    # At most 24 rows per group.
    days = hourly.groupBy("day", "project", "title").agg(F.sum("hits").alias("hits"), F.sort_array(F.collect_list(F.struct("hour", "hits"))).alias("hours"))
    lettered = F.transform("hours", lambda h: F.concat(F.char(h.hour + ord("A")), h.hits.cast("string")))
    return days.withColumn("hours", F.array_join(lettered, ""))


def write_merged_days(days: DataFrame, path: str) -> None:
    order = ["day", "project", "title"]
    ordered = days.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("day", F.concat_ws(" ", "project", "title", "hits", "hours").alias("value")).write.partitionBy("day").option("compression", "gzip").text(path)


def read_merged_days(spark: SparkSession, path: str) -> DataFrame:
    """``day, project, title, hits, hours`` of merged files."""
    fields = F.split("value", " ")
    texts = [F.get(fields, i).alias(name) for i, name in enumerate(("project", "title", "hits", "hours"))]
    lines = spark.read.schema("value string, day date").option("lineSep", "\n").format("text").load(path)
    return lines.select("day", *texts).withColumn("hits", F.col("hits").cast("bigint"))


def daily_merged_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged files of all days and read them back."""
    path = fresh_dir(spark, "merged-days")
    write_merged_days(merged_days(view_lines(spark, tables_dir, ["file_path", "value"]), dump_files(spark, tables_dir)), path)
    return read_merged_days(spark, path)
