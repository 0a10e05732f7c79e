"""Running the whole job once per request, with options parsed as typed.

A request names a subtree of the dump tree, an output prefix, a direction
and a top N, the last two as raw text. All requests are validated before any
log is read; rejected ones are reported and skipped. The accepted ones share one
scan: every requested subtree is read once and summed per page and folder of
its files. Only these sums are copied to the requested folders that contain
them, summed again, and written as a Parquet table partitioned by requested
folder. Each request then reads its own partition to rank and write its two
reports, and the table is deleted when the last is written.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.lines import page_key
from viewtally.functions.options import option_error, parse_descending, parse_top_n
from viewtally.operators.parse import main_projects, parse_page_views
from viewtally.plans.analyze import analyze_totals, report_paths
from viewtally.sources.logs import read_logs
from viewtally.sources.storage import Workspace, path_exists

LOG = logging.getLogger("viewtally.requests")

REPORT_SCHEMA = "run_id bigint, lang string, page_count bigint, hits bigint, avg_hits double, pos bigint"


@dataclass
class RequestRuns:
    """Language reports of the accepted requests, and the rejected requests with reasons."""

    reports: DataFrame
    rejected: DataFrame


def validate_requests(requests: DataFrame) -> DataFrame:
    """Requests with parsed ``descending`` and ``top_n``, and ``error`` (null when accepted)."""
    return requests.select(
        "run_id",
        F.coalesce(F.col("in_dir"), F.lit("")).alias("in_dir"),
        "out_prefix",
        parse_descending("order_desc").alias("descending"),
        parse_top_n("records_num").alias("top_n"),
        F.nullif(option_error("order_desc", "records_num"), F.lit("")).alias("error"),
    )


def _normal_dir(in_dir: str) -> str:
    return in_dir.strip("/")


def _read_roots(spark: SparkSession, root: str, dirs: list[str]) -> list[str]:
    """Requested folders that exist, leaving out hidden ones and any inside another requested one."""
    chosen = []
    for d in sorted(set(dirs), key=lambda x: (x.count("/"), x)):
        if any(name.startswith(("_", ".")) for name in d.split("/")):
            continue
        if any(d == c or c == "" or d.startswith(c + "/") for c in chosen):
            continue
        chosen.append(d)
    base = root.rstrip("/")
    return [d for d in chosen if path_exists(spark, f"{base}/{d}" if d else base)]


def totals_per_folder(spark: SparkSession, root: str, dirs: list[str]) -> DataFrame:
    """``folder, lang, title, page, hits``: page totals of each requested folder, from one scan.

    ``folder`` is the folder's place in ``dirs``. Hidden folders have no totals.
    """
    base = root.rstrip("/")
    roots = _read_roots(spark, root, dirs)
    if not roots:
        return spark.createDataFrame([], "folder int, lang string, title string, page string, hits bigint")
    lines = None
    for d in roots:
        part = read_logs(spark, f"{base}/{d}" if d else base, with_file=True)
        if d:
            part = part.select(F.concat(F.lit(d + "/"), "file_path").alias("file_path"), "value")
        lines = part if lines is None else lines.unionByName(part)
    views = main_projects(parse_page_views(lines, on_malformed="drop"))
    inside = F.regexp_replace("file_path", "[^/]*$", "").alias("inside")
    summed = views.groupBy(inside, F.col("project").alias("lang"), "title").agg(F.sum("hits").alias("hits"))
    wanted = F.array(*[
        F.struct(F.lit(i).alias("folder"), F.lit(f"{d}/" if d else "").alias("start")) for i, d in enumerate(dirs)
    ])
    containing = F.filter(wanted, lambda d: F.col("inside").startswith(d.start))
    copied = summed.select(F.explode(containing).alias("to"), "lang", "title", "hits")
    totals = copied.groupBy("to.folder", "lang", "title").agg(F.sum("hits").alias("hits"))
    return totals.select("folder", "lang", "title", page_key("lang", "title").alias("page"), "hits")


def run_requests(spark: SparkSession, root: str, requests: DataFrame, out_root: str) -> RequestRuns:
    """Run every accepted request over its subtree of ``root``, writing under ``out_root``.

    Rejected requests are logged and appended to ``<out_root>/rejected_requests``.
    """
    checked = validate_requests(requests)
    # The request list is a small control table, one row per run asked for.
    rows = checked.orderBy("run_id").collect()
    accepted = [r for r in rows if r["error"] is None]
    rejected = spark.createDataFrame(
        [(r["run_id"], r["error"]) for r in rows if r["error"] is not None], "run_id bigint, error string"
    )
    base = out_root.rstrip("/")
    for r in rows:
        if r["error"] is not None:
            LOG.warning("request %s rejected: %s", r["run_id"], r["error"])
    rejected.write.mode("append").parquet(f"{base}/rejected_requests")
    for r in accepted:
        for target in report_paths(f"{base}/{r['out_prefix']}"):
            if path_exists(spark, target):
                raise FileExistsError(f"output path already exists: {target}")
    folders = [_normal_dir(r["in_dir"]) for r in accepted]
    dirs = sorted(set(folders))
    result = spark.createDataFrame([], REPORT_SCHEMA)
    with Workspace(spark, "folder-page-totals") as work:
        totals = work.table(totals_per_folder(spark, root, dirs), "totals", partition_by=["folder"])
        for r, folder in zip(accepted, folders, strict=True):
            mine = totals.where(F.col("folder") == dirs.index(folder))
            out = analyze_totals(mine, f"{base}/{r['out_prefix']}", r["descending"], r["top_n"])
            result = result.unionByName(out.languages.select(F.lit(r["run_id"]).cast("bigint").alias("run_id"), "*"))
    return RequestRuns(result, rejected)
