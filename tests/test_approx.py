"""Sketch-based jobs checked against exact answers and their stated error bounds."""

import math
import os
import random

import pytest

from viewtally.operators.heavy import heavy_hitters
from viewtally.plans import approx, calendar, reach, reports


def exact_totals(spark, tables):
    return {r.page: r.hits for r in reports.page_totals_table(spark, tables).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_pages_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = exact_totals(spark, tables)
    t = sum(abs(r.hits) for r in reports.main_project_views(spark, tables).select("hits").collect())
    got = {r.page: r.hits_est for r in approx.approx_heavy_pages(spark, tables).collect()}
    for page, hits in exact.items():
        if hits >= 0.001 * t:
            assert page in got, page
    for page, est in got.items():
        assert exact[page] >= 0.0005 * t, page
        assert abs(est - exact[page]) <= 0.0005 * t, page


def test_heavy_hitters_with_few_counters_and_a_hot_page(spark):
    rng = random.Random(11)
    # Made-up views: one page holds a third of all rows, a long tail of rare pages.
    rows = [("en.Hot", rng.randint(1, 3)) for _ in range(4000)]
    rows += [(f"en.P{rng.randint(0, 5000)}", rng.randint(1, 3)) for _ in range(8000)]
    rows += [("de.Warm", 2) for _ in range(300)] + [("en.P1", -1) for _ in range(20)]
    df = spark.createDataFrame(rows, "page string, hits long").repartition(6)
    total = sum(h for _, h in rows)
    exact = {}
    for p, h in rows:
        exact[p] = exact.get(p, 0) + h
    k = 200
    got = {r.page: r.hits_est for r in heavy_hitters(df, 0.02, k).collect()}
    bound = sum(abs(h) for _, h in rows) / (k + 1)
    assert "en.Hot" in got and "de.Warm" in got
    for page, est in got.items():
        assert abs(est - exact[page]) <= bound


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_and_median_estimates(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact_langs = {r.lang: (r.page_count, r.hits) for r in reports.language_totals_table(spark, tables).collect()}
    est = {r.lang: (r.page_count_est, r.hits) for r in approx.approx_distinct_pages_per_language(spark, tables).collect()}
    assert set(est) == set(exact_langs)
    for lang, (count, hits) in exact_langs.items():
        assert est[lang][1] == hits
        assert abs(est[lang][0] - count) <= max(3, 0.05 * count)
    per_lang = {}
    for r in reports.page_totals_table(spark, tables).collect():
        per_lang.setdefault(r.lang, []).append(r.hits)
    medians = {r.lang: (r.page_count, r.median_hits_est) for r in approx.approx_median_hits_per_page(spark, tables).collect()}
    assert set(medians) == set(per_lang)
    for lang, values in per_lang.items():
        values.sort()
        n = len(values)
        count, m = medians[lang]
        assert count == n and m in values
        target = math.ceil(n / 2)
        positions = [i + 1 for i, v in enumerate(values) if v == m]
        assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_a_large_negative_page_hides_the_small_ones(spark):
    # Made-up views: many small pages beside one with a large negative total.
    rows = [(f"en.P{i}", 334) for i in range(3000)] + [("en.Undone", -900_000)]
    df = spark.createDataFrame(rows, "page string, hits long").repartition(4)
    assert heavy_hitters(df, 0.001, 10_000).count() == 0


def test_a_page_whose_lines_cancel_out_hides_no_small_pages(spark):
    # Made-up views: all hits but a few belong to a page whose total is 0.
    rows = [("en", "Undone", 1_000_000), ("en", "Undone", -1_000_000)] + [("en", f"P{i}", 3) for i in range(100)]
    views = spark.createDataFrame(rows, "project string, title string, hits long")
    assert approx.heavy_pages(views).count() == 0
    assert approx.heavy_pages(views.where("title = 'Undone' AND hits > 0")).count() == 1
    assert approx.heavy_pages(views.where("false")).count() == 0


def test_ranges_of_days_count_each_page_once(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    seen = {}
    for r in calendar.page_totals_per_day(spark, tables).collect():
        seen.setdefault(r.lang, {}).setdefault(r.day, set()).add(r.title)
    got = reach.distinct_pages_any_range(spark, tables).collect()
    assert len(got) == len({(r.lang, r.first_day, r.last_day) for r in got}) == sum(len(d) * (len(d) + 1) // 2 for d in seen.values())
    for r in got:
        pages = len(set().union(*[titles for day, titles in seen[r.lang].items() if r.first_day <= day <= r.last_day]))
        assert abs(r.page_count_est - pages) <= max(3, 0.05 * pages)
    sketches = reach.daily_sketches(calendar.page_totals_per_day(spark, tables))
    whole = {r.lang: r.page_count_est for r in reach.distinct_pages(sketches, "2026-09-28", "2026-10-11").collect()}
    assert whole == {lang: max(r.page_count_est for r in got if r.lang == lang and r.first_day == min(days) and r.last_day == max(days)) for lang, days in seen.items()}
