"""Ordering, 1-based positions and top-N cuts that keep ties.

A top N keeps the rows whose value is among the N highest (or lowest)
*distinct* values, with every tie: a dense-rank cut, not a row limit. It is
computed as a single cut value, the N-th distinct value, found from the
distinct values alone (a partial aggregation, so hot values are combined
before the shuffle); the rows are then filtered against that one literal.
Nothing but the cut value reaches the driver, and no page rows meet in one
task, however many pages share a value.

Positions over a global order use range partitioning: the sorted rows are
checkpointed, each partition counts its rows, and a running sum over the
partition counts (one row per partition) gives every partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.sources.storage import checkpoint_root

# Part files are numbered with five digits, so more of them would not sort by name.
MOST_PART_FILES = 99_999

# Up to this N the cut is found with a top-N heap per task, whose final merge
# sees at most partitions x N values; beyond it, from positions over the
# sorted distinct values, which no single task has to hold.
HEAP_CUT_LIMIT = 1_000

# Spark limits each group before the shuffle only for ranks up to this N
# (spark.sql.optimizer.windowGroupLimitThreshold).
GROUP_LIMIT_THRESHOLD = 1_000


def value_order(column: str, descending: bool) -> Column:
    return F.col(column).desc() if descending else F.col(column).asc()


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order``; rows come out in that order.

    The order must be total (end with a unique key) for positions to be
    deterministic.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    numbered = ordered.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")
    )
    # One row per partition: a size bounded by the partition count.
    parts = numbered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        (F.col("_before") + F.col("_id") - F.col("_first") + F.lit(1)).alias(name),
    )


def nth_distinct_value(df: DataFrame, column: str, n: int, descending: bool = True):
    """The n-th highest (or lowest) distinct non-null value of ``column``, or None if there are fewer."""
    if n <= 0:
        raise ValueError("n must be positive")
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    if n <= HEAP_CUT_LIMIT:
        rows = distinct.orderBy(value_order(column, descending)).offset(n - 1).limit(1).collect()
    else:
        ranked = with_position(distinct, [value_order(column, descending)], "_rank")
        rows = ranked.where(F.col("_rank") == F.lit(n)).select(column).collect()
    return rows[0][0] if rows else None


def keep_top_distinct(df: DataFrame, column: str, n: int | None, descending: bool = True) -> DataFrame:
    """Rows whose ``column`` is among the ``n`` highest (``descending``) or lowest distinct values.

    ``None`` or a negative ``n`` keeps everything and ``0`` keeps nothing.
    """
    if n is not None and not isinstance(n, int):
        raise TypeError(f"top N must be an integer or None, not {type(n).__name__}")
    if n is None or n < 0:
        return df
    if n == 0:
        return df.where(F.lit(False))
    cut = nth_distinct_value(df, column, n, descending)
    if cut is None:
        return df
    return df.where(F.col(column) >= F.lit(cut) if descending else F.col(column) <= F.lit(cut))


def keep_top_distinct_per_group(
    df: DataFrame, group: str, column: str, n: int, descending: bool = True
) -> DataFrame:
    """Per ``group``, rows whose ``column`` is among the group's ``n`` top distinct values, ties kept.

    For small ``n``, Spark plans ``dense_rank() <= n`` with a partial group
    limit before the shuffle, so a large group sends only its candidate
    rows. For larger ``n`` the cut of each group is found among the distinct
    (group, value) pairs and joined back, so no group's rows meet in one task.
    """
    if n <= 0:
        return df.where(F.lit(False))
    if n <= GROUP_LIMIT_THRESHOLD:
        w = Window.partitionBy(group).orderBy(value_order(column, descending))
        return df.withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") <= F.lit(n)).drop("_dr")
    pairs = df.select(group, column).where(F.col(column).isNotNull()).distinct()
    placed = with_position(pairs, [F.col(group).asc(), value_order(column, descending)], "_place")
    first = placed.groupBy(group).agg(F.min("_place").alias("_first"))
    cuts = placed.join(first, group).where(F.col("_place") == F.col("_first") + n - 1)
    cuts = cuts.select(group, F.col(column).alias("_cut"))
    joined = df.join(cuts, group, "left")
    kept = F.col(column) >= F.col("_cut") if descending else F.col(column) <= F.col("_cut")
    return joined.where(F.col("_cut").isNull() | kept).select(*df.columns)


def page_order(descending: bool) -> list[Column]:
    """Report order of pages: by hits, ties by page ascending in either direction."""
    return [value_order("hits", descending), F.col("page").asc()]


def order_pages(totals: DataFrame, descending: bool = True, top_n: int | None = None) -> DataFrame:
    """``page, hits`` after the top-N cut, globally sorted (range-partitioned) in report order.

    There are at most ``MOST_PART_FILES`` partitions, so that written files sort by name.
    """
    kept = keep_top_distinct(totals.select("page", "hits"), "hits", top_n, descending)
    order = page_order(descending)
    if int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions")) <= MOST_PART_FILES:
        return kept.orderBy(*order)
    return kept.repartitionByRange(MOST_PART_FILES, *order).sortWithinPartitions(*order)


def rank_pages(totals: DataFrame, descending: bool = True, top_n: int | None = None) -> DataFrame:
    """The page report: ``page, hits, pos`` by hits, ties by page ascending, with a top-N cut."""
    kept = keep_top_distinct(totals.select("page", "hits"), "hits", top_n, descending)
    return with_position(kept, page_order(descending))


def rank_languages(report: DataFrame, descending: bool = True, top_n: int | None = None) -> DataFrame:
    """The language report with ``pos``: by page count (never hits), ties by lang ascending.

    Languages are a small domain (one row per project code), so the final
    numbering is a single window.
    """
    kept = keep_top_distinct(report, "page_count", top_n, descending)
    w = Window.orderBy(value_order("page_count", descending), F.col("lang").asc())
    return kept.withColumn("pos", F.row_number().over(w).cast("bigint"))
