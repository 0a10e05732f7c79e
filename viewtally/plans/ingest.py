"""Loading raw dump files into a typed, day-partitioned page-view table.

One scan classifies every line. Well-formed lines (dotted projects included)
become typed rows with their file and the hour that file counts; malformed
lines of undotted projects go to the quarantine with their file path; other
malformed lines are dropped. Both outputs come from a single write,
partitioned by ``status`` and UTC ``day``, so the logs are read once:
``<table>/status=ok`` is the typed table and ``<table>/status=quarantined``
the quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.lines import utc_day
from viewtally.operators.parse import classify_lines
from viewtally.sources.logs import read_logs
from viewtally.sources.storage import path_exists
from viewtally.sources.tables import file_manifest

TYPED_SCHEMA = "file_path string, hour_start timestamp, project string, title string, hits bigint"
QUARANTINE_SCHEMA = "file_path string, hour_start timestamp, value string"


@dataclass
class Ingested:
    typed: DataFrame
    quarantined: DataFrame


def ingest_dumps(spark: SparkSession, root: str, manifest: DataFrame, table: str) -> Ingested:
    """Ingest the dump tree under ``root`` into ``table``; returns both parts read back."""
    lines = read_logs(spark, root, with_file=True)
    classified = classify_lines(lines)
    files = file_manifest(manifest).select("file_path", "hour_start")
    status = (
        F.when(F.col("well_formed"), F.lit("ok"))
        .when(~F.col("dotted"), F.lit("quarantined"))
    )
    rows = (
        classified.select(
            "file_path",
            "project",
            "title",
            "hits",
            F.when(~F.col("well_formed"), F.col("value")).alias("value"),
            status.alias("status"),
        )
        .where(F.col("status").isNotNull())
        .join(files, "file_path", "left")
        .withColumn("day", utc_day("hour_start"))
    )
    rows.write.partitionBy("status", "day").parquet(table)
    typed = _read_part(spark, table, "ok", TYPED_SCHEMA).select("file_path", "hour_start", "project", "title", "hits")
    quarantined = _read_part(spark, table, "quarantined", QUARANTINE_SCHEMA)
    return Ingested(typed, quarantined)


def _read_part(spark: SparkSession, table: str, status: str, schema: str) -> DataFrame:
    """One status part of the ingested table, with its ``day`` partition column."""
    base = table.rstrip("/")
    path = f"{base}/status={status}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema + ", day date")
    return spark.read.schema(schema + ", day date").option("basePath", base).parquet(path)
