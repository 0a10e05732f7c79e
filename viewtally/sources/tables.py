"""The Parquet tables a log-analysis deployment keeps beside its dump tree.

``view_lines``: one row per line of a dump file (line_id, file_path, line_no, value).
``dump_files``: the arrival manifest (file_id, file_path, hour_start, arrived_at);
a file may be listed twice as an exact copy.
``saved_totals``: page totals stored by earlier runs (page, hits, batch_id, saved_at);
a retried write may repeat a (batch_id, page) row exactly.
``run_requests``: report runs with their options as typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def view_lines(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The lines table, pruned to ``columns``."""
    lines = read_table(spark, tables_dir, "view_lines")
    return lines.select(*columns) if columns else lines


def dump_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_files")


def saved_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_totals")


def run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_requests")


def file_manifest(manifest: DataFrame) -> DataFrame:
    """One row per listed file_path: when its hour starts and when it arrived.

    Of several listings, that with the least ``file_id`` holds; the
    aggregation is partial, and its output is one row per file.
    """
    return manifest.groupBy("file_path").agg(
        F.min_by("hour_start", "file_id").alias("hour_start"),
        F.min_by("arrived_at", "file_id").alias("arrived_at"),
    )
