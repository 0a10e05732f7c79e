"""Heavy hitters in one pass with bounded memory: mergeable Misra-Gries summaries.

Each task folds its rows, batch by batch, into a summary of at most ``k``
counters: per-batch sums per page are added in, and when the summary grows
past ``k`` every counter is lowered by the (k+1)-th largest and the
non-positive ones are dropped. Positive and negative hits are summarised
separately, because the summary needs non-negative weights. The summaries
of all tasks are merged by a distributed sum per page, then lowered once
more by their (k+1)-th largest counter.

Guarantee (mergeable summaries): a page's estimate of its positive hits is
below the truth by at most W+/(k+1), and likewise for negative hits with
W-, where W+ and W- are the total positive and negative hits. Memory per
task is O(k + batch size), whatever the number of pages or the skew.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.ranking import with_position

# The summary functions run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = "page string, kind string, weight long"


def _lower_to(counters, k: int):
    """Misra-Gries reduction of a pandas Series of positive counters to at most k entries."""
    import numpy as np

    if len(counters) <= k:
        return counters
    values = counters.to_numpy()
    cut = np.partition(values, len(values) - k - 1)[len(values) - k - 1]
    lowered = counters - cut
    return lowered[lowered > 0]


def _summarise(k: int):
    def run(batches):
        import pandas as pd

        positive = pd.Series(dtype="int64")
        negative = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            sums = pdf.groupby("page", sort=False)["hits"].sum()
            total += int(pdf["hits"].abs().sum())
            positive = _lower_to(positive.add(sums[sums > 0], fill_value=0).astype("int64"), k)
            negative = _lower_to(negative.add(-sums[sums < 0], fill_value=0).astype("int64"), k)
        frames = [
            pd.DataFrame({"page": positive.index.astype(object), "kind": "positive", "weight": positive.to_numpy()}),
            pd.DataFrame({"page": negative.index.astype(object), "kind": "negative", "weight": negative.to_numpy()}),
            pd.DataFrame({"page": [None], "kind": ["total"], "weight": [total]}),
        ]
        yield pd.concat(frames, ignore_index=True).astype({"weight": "int64"})

    return run


def misra_gries(pages: DataFrame, k: int) -> tuple[DataFrame, int]:
    """Merged summary ``page, positive, negative`` (lower bounds) and the exact sum of the absolute hits of all rows.

    ``pages`` has ``page string, hits bigint`` rows, one per view.
    """
    summaries = pages.select("page", "hits").mapInPandas(_summarise(k), SUMMARY_SCHEMA).checkpoint(eager=True)
    total = summaries.where(F.col("kind") == "total").agg(F.sum("weight")).collect()[0][0] or 0
    merged = (
        summaries.where(F.col("kind") != "total")
        .groupBy("page", "kind")
        .agg(F.sum("weight").alias("weight"))
        .checkpoint(eager=True)
    )
    lowered = None
    for kind in ("positive", "negative"):
        mine = merged.where(F.col("kind") == kind)
        # The (k+1)-th largest merged counter, by position in the sorted counters.
        placed = with_position(mine.select("weight"), [F.col("weight").desc()])
        cut = placed.where(F.col("pos") == k + 1).agg(F.coalesce(F.max("weight"), F.lit(0))).first()[0]
        part = mine.select("page", "kind", (F.col("weight") - F.lit(cut)).alias("weight")).where(F.col("weight") > 0)
        lowered = part if lowered is None else lowered.unionByName(part)
    summary = lowered.groupBy("page").agg(
        F.sum(F.when(F.col("kind") == "positive", F.col("weight")).otherwise(0)).alias("positive"),
        F.sum(F.when(F.col("kind") == "negative", F.col("weight")).otherwise(0)).alias("negative"),
    )
    return summary, int(total)


def heavy_hitters(pages: DataFrame, share: float, k: int) -> DataFrame:
    """``page, hits_est``: pages whose estimated total reaches ``share`` of the absolute hits of all rows.

    The reporting threshold is three quarters of ``share`` times that sum,
    which keeps every page at ``share`` or above and no page below half of
    it, as long as the summary error (about the sum / k) stays small against
    the threshold.
    """
    summary, total = misra_gries(pages, k)
    estimates = summary.select("page", (F.col("positive") - F.col("negative")).alias("hits_est"))
    return estimates.where((F.col("hits_est") >= F.lit(0.75 * share * total)) & (F.lit(total) > 0))
