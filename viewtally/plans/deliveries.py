"""Dump files that are delivered more than once: corrected versions, and copies on a second mirror.

Corrections: a store keeps what each file adds to each page. A new version of a file
is turned into the difference to what the file has added so far, and only
differences are written. Totals are their sum, so unchanged files are never
counted again, and delivering a version twice changes nothing.

Mirrors: two copies of a log tree are compared by digests of small groups of lines
first, and line by line only where the digests differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators.parse import main_projects, parse_page_views
from viewtally.sources.commits import commit, latest_version, new_attempt, part_path, read_part_history
from viewtally.sources.storage import checkpoint_root

FILE_SCHEMA = "file_path string, lang string, title string, hits bigint, lines bigint"
TOTALS_SCHEMA = "lang string, title string, hits bigint, lines bigint"
#: Groups that the lines of one file are dealt into for the comparison of mirrors.
GROUPS = 4_096


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    sums = rows.groupBy(*keys).agg(F.sum("hits").alias("hits"), F.sum("lines").alias("lines"))
    return sums.where("hits <> 0 OR lines <> 0")


def apply_delivery(spark: SparkSession, store: str, files: DataFrame, lines: DataFrame) -> int:
    """Replace what the delivered ``files`` (``file_path``) have added to the totals by their ``lines``; returns the version.

    A delivered file without lines takes back all it had added. Lines of files that are not in ``files`` are ignored.
    """
    files = files.select("file_path").distinct()
    views = main_projects(parse_page_views(lines.select("file_path", "value"), on_malformed="drop"))
    new = views.select("file_path", F.col("project").alias("lang"), "title", "hits", F.lit(1).cast("bigint").alias("lines"))
    before = read_part_history(spark, store, "files", FILE_SCHEMA).drop("version")
    taken_back = before.select("file_path", "lang", "title", (-F.col("hits")).alias("hits"), (-F.col("lines")).alias("lines"))
    changes = _summed(new.unionByName(taken_back).join(files, "file_path", "left_semi"), "file_path", "lang", "title")
    last = latest_version(spark, store)
    version, attempt = last[0] + 1 if last else 0, new_attempt()
    path = part_path(store, "files", version, attempt)
    changes.write.parquet(path)
    _summed(spark.read.schema(FILE_SCHEMA).parquet(path), "lang", "title").write.parquet(part_path(store, "totals", version, attempt))
    commit(spark, store, version, attempt)
    return version


def delivered_totals(spark: SparkSession, store: str) -> DataFrame:
    """``lang, title, hits``: page totals over the newest version of every file; pages without lines in any have no row."""
    changes = read_part_history(spark, store, "totals", TOTALS_SCHEMA)
    return _summed(changes, "lang", "title").where("lines > 0").select("lang", "title", "hits")


def differing_lines(first: DataFrame, second: DataFrame) -> DataFrame:
    """``file_path, value, first_count, second_count``: lines that two mirrors do not hold equally often in a file.

    Both have ``file_path, value``. Groups of lines with equal counts and digests on both sides are not looked at further.
    """
    checkpoint_root(first.sparkSession)
    hashed = F.xxhash64("value")
    group = ["file_path", "part"]

    def grouped(mirror: DataFrame) -> DataFrame:
        return mirror.select("file_path", "value", F.pmod(hashed, F.lit(GROUPS)).alias("part"))

    def digests(mirror: DataFrame, sign: int) -> DataFrame:
        # Sums, unlike exclusive ors, also tell how often a line occurs.
        digest = F.xxhash64(F.lit(1), "value").cast("decimal(20,0)") * sign
        return grouped(mirror).select(*group, F.lit(sign).alias("n"), digest.alias("digest"))

    both = digests(first, 1).unionAll(digests(second, -1)).groupBy(*group).agg(F.sum("n").alias("n"), F.sum("digest").alias("digest"))
    differ = both.where("n <> 0 OR digest <> 0").select(*group).checkpoint()
    sides = [
        grouped(mirror).join(differ, group, "left_semi").select("file_path", "value", *[F.lit(int(side == i)).cast("bigint").alias(name) for i, name in enumerate(("first", "second"))])
        for side, mirror in enumerate((first, second))
    ]
    counts = sides[0].unionAll(sides[1]).groupBy("file_path", "value").agg(F.sum("first").alias("first_count"), F.sum("second").alias("second_count"))
    return counts.where("first_count <> second_count")
