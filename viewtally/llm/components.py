"""Connected components of a large graph of links, by alternating stars.

Each round first links every node's larger neighbours, then its smaller ones,
to the least node known around it. Links only ever move to smaller nodes, so
the graph turns into one star per component around its least node, in a number
of rounds that grows with the logarithm of its size. The least neighbour is an
aggregation with partial sums, so a node with very many links is no burden on
one task; its links are then rewritten by a join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.sources.storage import Workspace


def _relink(near: DataFrame, links: Column) -> DataFrame:
    """Link the neighbours (``other``) of each ``node`` that pass ``links`` to the least node around it."""
    least = near.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    moved = near.where(links).join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.where("node <> other")


def connected_components(links: DataFrame, work: Workspace, name: str = "links") -> DataFrame:
    """``node, component`` for every node of ``links`` (bigint columns ``node, other``) but each component's least.

    ``component`` is the least node that links reach. Repeated links, links in
    both directions and links of a node to itself are allowed.
    """
    size = F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
    links = links.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    links, before, turn = work.table(links.distinct(), f"{name}-0"), None, 0
    while (now := tuple(links.agg(*size).first())) != before:
        both = links.unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _relink(both, F.col("other") > F.col("node")).distinct()
        # After the first step every link leads from a larger to a smaller node.
        least = large.groupBy("node").agg(F.min("other").alias("other"))
        small = _relink(large, F.lit(True))
        turn, before = turn + 1, now
        links = work.table(small.unionAll(least).distinct(), f"{name}-{turn}")
    return links.select("node", F.col("other").alias("component"))
