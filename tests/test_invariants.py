"""Laws that hold between the aggregation steps, whatever the data or its partitioning."""

import contextlib
import io
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from viewtally.operators.parse import main_projects, parse_page_views
from viewtally.operators.ranking import keep_top_distinct, rank_pages
from viewtally.operators.totals import language_totals, page_totals
from viewtally.sources.tables import view_lines


def test_partitioning_changes_nothing(spark, data_root):
    lines = view_lines(spark, os.path.join(data_root, "sf0.01"), ["value"])

    def totals(df):
        pages = page_totals(main_projects(parse_page_views(df, "drop")))
        return sorted(tuple(r) for r in pages.collect()), sorted(tuple(r) for r in language_totals(pages).collect())

    assert totals(lines.repartition(1)) == totals(lines.repartition(17)) == totals(lines.coalesce(3))


@pytest.mark.parametrize("n,descending", [(1, True), (20, True), (3, False), (1, False)])
def test_cut_agrees_with_window_dense_rank(spark, data_root, n, descending):
    lines = view_lines(spark, os.path.join(data_root, "sf0.01"), ["value"])
    pages = page_totals(main_projects(parse_page_views(lines, "drop"))).select("page", "hits")
    order = F.col("hits").desc() if descending else F.col("hits").asc()
    by_window = pages.withColumn("r", F.dense_rank().over(Window.orderBy(order))).where(F.col("r") <= n).drop("r")
    by_cut = keep_top_distinct(pages, "hits", n, descending)
    assert sorted(tuple(r) for r in by_cut.collect()) == sorted(tuple(r) for r in by_window.collect())


def test_ranked_pages_never_meet_in_one_partition(spark, data_root):
    lines = view_lines(spark, os.path.join(data_root, "sf0.01"), ["value"])
    pages = page_totals(main_projects(parse_page_views(lines, "drop")))
    ranked = rank_pages(pages, descending=True)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        ranked.explain()
    plan = out.getvalue()
    # The only single-partition exchange numbers partitions, not pages.
    assert plan.count("SinglePartition") <= 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
