"""Top-N cuts and positions against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from viewtally.operators import ranking
from viewtally.operators.ranking import (
    keep_top_distinct,
    keep_top_distinct_per_group,
    rank_pages,
    with_position,
)


def brute_top(values, n, descending):
    if n is None or n < 0:
        return sorted(values)
    if n == 0:
        return []
    distinct = sorted(set(v for _, v in values), reverse=descending)[:n]
    return sorted((p, v) for p, v in values if v in distinct)


@pytest.fixture(scope="module")
def pages(spark):
    rng = random.Random(7)
    # Made-up totals with many ties, zeros and negatives, spread over many partitions.
    rows = [(f"p{i:05d}", rng.choice([0, 1, 1, 1, 2, 3, 5, 8, -4, rng.randint(-50, 5000)])) for i in range(3000)]
    return rows, spark.createDataFrame(rows, "page string, hits long").repartition(13)


@pytest.mark.parametrize("n", [None, -1, 0, 1, 2, 3, 10, 57, 1500, 100000])
@pytest.mark.parametrize("descending", [True, False])
def test_keep_top_distinct(pages, n, descending):
    rows, df = pages
    got = sorted(tuple(r) for r in keep_top_distinct(df, "hits", n, descending).collect())
    assert got == brute_top(rows, n, descending)


def test_large_n_uses_positions_and_agrees(pages, monkeypatch):
    rows, df = pages
    monkeypatch.setattr(ranking, "HEAP_CUT_LIMIT", 5)
    got = sorted(tuple(r) for r in keep_top_distinct(df, "hits", 40, True).collect())
    assert got == brute_top(rows, 40, True)


@pytest.mark.parametrize("descending", [True, False])
def test_positions_follow_the_report_order(pages, descending):
    rows, df = pages
    ranked = rank_pages(df, descending).collect()
    want = sorted(rows, key=lambda r: ((-r[1] if descending else r[1]), r[0]))
    assert [(r.page, r.hits) for r in ranked] == want
    assert [r.pos for r in ranked] == list(range(1, len(rows) + 1))


def test_position_of_empty_frame(spark):
    df = spark.createDataFrame([], "page string, hits long")
    assert with_position(df, [F.col("hits").desc()]).collect() == []


@pytest.mark.parametrize("n", [1, 3, 40])
@pytest.mark.parametrize("threshold", [1000, 2])
def test_per_group_top_matches_brute_force(spark, pages, monkeypatch, n, threshold):
    rows, df = pages
    monkeypatch.setattr(ranking, "GROUP_LIMIT_THRESHOLD", threshold)
    grouped = df.withColumn("lang", F.substring("page", 5, 1))
    got = sorted(tuple(r) for r in keep_top_distinct_per_group(grouped, "lang", "hits", n).collect())
    want = []
    for lang in {p[4] for p, _ in rows}:
        mine = [(p, v) for p, v in rows if p[4] == lang]
        want += [(p, v, lang) for p, v in brute_top(mine, n, True)]
    assert got == sorted(want)
