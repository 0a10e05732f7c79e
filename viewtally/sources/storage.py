"""Where jobs keep intermediate tables, and small file-system checks.

Intermediate results (checkpoints, stored totals, ledgers) must live in a
folder every executor can reach. The cluster names it in
``spark.checkpoint.dir``; jobs read it from the session. Only a local-mode
session without that setting gets a fresh temporary folder, which is what
tests and single-machine runs want.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, as a URI."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewtally-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/viewtally/{label}-{uuid.uuid4().hex}"


def _filesystem(spark: SparkSession, uri: str):
    """The Hadoop file system that Spark itself uses for ``uri``, and the path on it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a file or folder exists at ``uri``, on any file system Spark can reach."""
    filesystem, path = _filesystem(spark, uri)
    return filesystem.exists(path)


def partition_values(spark: SparkSession, uri: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly inside ``uri`` (none if it is missing)."""
    filesystem, path = _filesystem(spark, uri)
    if not filesystem.exists(path):
        return []
    prefix = f"{column}="
    names = [s.getPath().getName() for s in filesystem.listStatus(path) if s.isDirectory()]
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))


def read_range(spark: SparkSession, uri: str, offset: int, length: int) -> bytes:
    """``length`` bytes of one file from ``offset`` on, without reading the rest."""
    filesystem, path = _filesystem(spark, uri)
    stream = filesystem.open(path)
    try:
        stream.seek(offset)
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
    finally:
        stream.close()


class Workspace:
    """Intermediate tables of one run, in a folder of their own that goes when the run ends.

    Use it as a context manager, and take results out with ``checkpoint()`` or
    by writing them before it closes::

        with Workspace(spark, "totals") as work:
            totals = work.table(expensive, "pages")
            result = totals.groupBy("lang").count().checkpoint()
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.path = spark, fresh_dir(spark, label)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *failure) -> None:
        filesystem, path = _filesystem(self.spark, self.path)
        filesystem.delete(path, True)

    def table(self, df: DataFrame, name: str, partition_by: list[str] | None = None, **options) -> DataFrame:
        """Write ``df`` as a Parquet table of this run and read it back."""
        df.write.options(**options).partitionBy(*partition_by or []).parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but stores the rows compressed and
    columnar, so later readers prune columns (a language total reads only
    ``lang`` and ``hits`` of the page totals).
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
