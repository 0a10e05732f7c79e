"""Physical plan shape: pruned scans, no Python in the report path, partial aggregation."""

import contextlib
import io
import os

from viewtally.plans import calendar, reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_page_totals_scan_reads_only_the_line_text(spark, data_root):
    plan = plan_of(reports.page_totals_table(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<value:string>" in plan, plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("HashAggregate") >= 2


def test_per_language_top_limits_before_the_shuffle(spark, data_root):
    plan = plan_of(reports.top_pages_per_language(spark, os.path.join(data_root, "sf0.01")))
    assert "WindowGroupLimit" in plan


def test_lines_are_summed_before_they_meet_the_manifest(spark, data_root):
    plan = plan_of(calendar.page_totals_per_day(spark, os.path.join(data_root, "sf0.01")))
    tree = plan.split("\n\n")[0]
    join = tree.index("Join")
    scan = tree.index("view_lines") if "view_lines" in tree else tree.index("Scan", join)
    assert "HashAggregate" in tree[join:scan]
