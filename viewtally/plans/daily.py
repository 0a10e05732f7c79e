"""A per-day page totals table kept current as dump files land.

When files land, only the UTC days they count can change. The job finds
those days, recomputes each of them from every line of the files landed so
far for that day, and overwrites just those day partitions (dynamic
partition overwrite); other days stay as they are. Late files thus rewrite
the day they belong to, however late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.lines import utc_day
from viewtally.plans.calendar import daily_page_totals
from viewtally.sources.storage import Workspace, fresh_dir, path_exists
from viewtally.sources.tables import dump_files, file_manifest, view_lines

DAY_TABLE_SCHEMA = "lang string, title string, hits bigint, day date"


def refresh_days(lines: DataFrame, landed: DataFrame, new: DataFrame, table: str) -> list:
    """Recompute the days touched by ``new`` and overwrite those partitions of ``table``.

    ``landed`` holds the manifest rows of every file landed so far, and
    ``new`` those of the files that just did. Where ``lines`` are filed by a
    ``day`` column, only the touched days are read. Returns the days rewritten; only
    they reach the driver.
    """
    day = utc_day("hour_start")
    days = sorted(r[0] for r in new.where("hour_start IS NOT NULL").select(day).distinct().collect())
    if not days:
        return []
    files = landed.where(day.isin(days))
    if "day" in lines.columns:
        lines = lines.where(F.col("day").isin(days))
    totals = daily_page_totals(lines.join(files.select("file_path"), "file_path", "left_semi"), files)
    (
        totals.select("lang", "title", "hits", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )
    return days


def replay_arrivals(spark: SparkSession, lines: DataFrame, manifest: DataFrame, table: str) -> int:
    """Land the manifest's files as they arrived, a day of arrivals at a time; returns the number of steps."""
    arrived = manifest.where(F.col("arrived_at").isNotNull())
    arrival = utc_day("arrived_at")
    steps = sorted(r[0] for r in arrived.select(arrival).distinct().collect())
    for today in steps:
        refresh_days(lines, arrived.where(arrival <= F.lit(today)), arrived.where(arrival == F.lit(today)), table)
    return len(steps)


def read_day_table(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], "day date, lang string, title string, hits bigint")
    return spark.read.schema(DAY_TABLE_SCHEMA).parquet(table).select("day", "lang", "title", "hits")


def late_file_day_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the manifest's arrivals into a fresh per-day table and return its final rows."""
    table = fresh_dir(spark, "daily-page-totals")
    manifest = dump_files(spark, tables_dir)
    filed = file_manifest(manifest).select("file_path", utc_day("hour_start").alias("day"))
    lines = view_lines(spark, tables_dir, ["file_path", "value"]).join(filed, "file_path")
    with Workspace(spark, "lines-by-day") as work:
        replay_arrivals(spark, work.table(lines, "lines", ["day"]), manifest, table)
    return read_day_table(spark, table)
