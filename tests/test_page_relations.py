"""Misspelt titles, pages viewed alike, repeated deliveries, mirrors and stored histories against plain versions."""

import datetime as dt
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from viewtally.plans import alike, deliveries, history, spelling


def one_error(meant, title):
    """Every text that one typing error turns ``meant`` into is tried at the place where the two first differ."""
    at = next((i for i, (a, b) in enumerate(zip(meant, title)) if a != b), min(len(meant), len(title)))
    swapped = meant[:at] + meant[at + 1 : at + 2] + meant[at : at + 1] + meant[at + 2 :]
    return meant != title and (
        meant[at + 1 :] == title[at + 1 :] and len(meant) == len(title) or meant[at + 1 :] == title[at:] or meant[at:] == title[at + 1 :] or swapped == title
    )


def test_misspelt_titles_match_pairwise_comparison(spark):
    rng = random.Random(6)
    # Made-up titles: short ones over few letters, so that many are one error apart, and a very long one.
    titles = {"".join(rng.choice("abé日1") for _ in range(rng.randrange(4, 8))) for _ in range(700)} | {"x" * 3000, "x" * 2999, "Ebbe_2026", "Ebbe_2025"}
    rows = [(lang, t, rng.choice([-5, 0, 1, 2, 9, 10, 30, 100, 2**62])) for t in sorted(titles) for lang in ("en", "de")]
    want = {}
    for lang in ("en", "de"):
        usable = [(t, h) for own, t, h in rows if own == lang and h > 0 and len(t) >= 5]
        for title, hits in usable:
            digits = [c for c in title if c in "0123456789"]
            meant = [(-h, m) for m, h in usable if h >= 10 * hits and abs(len(m) - len(title)) < 2 and one_error(m, title) and [c for c in m if c in "0123456789"] == digits]
            if meant:
                want[lang, title] = (hits, min(meant)[1], -min(meant)[0])
    got = spelling.likely_misspellings(spark.createDataFrame(rows, "lang string, title string, hits bigint")).collect()
    assert {(r.lang, r.title): (r.hits, r.meant, r.meant_hits) for r in got} == want and len(got) == len(want) > 50


def test_only_titles_like_another_are_compared_closely(spark):
    rng = random.Random(8)
    # Made-up titles: random ones, and one with a letter missing.
    rows = [("en", "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20)), rng.choice([1, 500])) for _ in range(1000)]
    rows += [("en", "Cathedral_of_Ebbe", 500), ("en", "Cathedrl_of_Ebbe", 2)]
    pages = spark.createDataFrame(rows, "lang string, title string, hits bigint").withColumn("digits", F.lit(""))
    asking, popular = spelling.pages_that_may_meet(pages)
    assert [r.title for r in asking.collect()] == ["Cathedrl_of_Ebbe"] and [r.title for r in popular.collect()] == ["Cathedral_of_Ebbe"]


def test_correlated_pages_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    # Made-up curves over 60 hours: families that move together, a flat page, and one seen too rarely.
    shapes = rng.integers(0, 50, (12, 60))
    curves = {f"en.P{i:03}": shapes[i % 12] * int(rng.integers(1, 9)) + rng.integers(0, 4 + i % 30, 60) for i in range(240)}
    curves |= {"en.Flat": np.full(60, 7), "en.Rare": np.eye(60, dtype=int)[3]}
    hours = [dt.datetime(2026, 10, 1) + dt.timedelta(hours=i) for i in range(60)]
    rows = [("en", page[3:], hours[i], 1, int(n)) for page, curve in curves.items() for i, n in enumerate(curve) if n]
    hourly = spark.createDataFrame(rows, history.HISTORY_SCHEMA)
    found = alike.correlated_pages(alike.page_curves(hourly, spark.createDataFrame([(h,) for h in hours], "hour_start timestamp")), 60).collect()
    pages = sorted(p for p, c in curves.items() if p not in ("en.Flat", "en.Rare"))
    r = np.corrcoef([curves[p] for p in pages])
    want = {(pages[i], pages[j]): r[i, j] for i, j in zip(*np.nonzero(np.triu(r, 1) >= 0.9))}
    got = {(x.page_a, x.page_b): x.r for x in found}
    assert len(got) == len(found) and set(got) <= set(want) and len(got) >= 0.95 * len(want) > 500
    assert all(abs(got[pair] - want[pair]) < 1e-9 for pair in got)


def test_sketches_part_unrelated_pages():
    # Unrelated pages lie on different sides of half of the planes, with a standard deviation of 8.
    assert alike.most_parted(0.9) < alike.SKETCH / 2 - 5 * 8
    assert alike.most_parted(0.9) > alike.SKETCH * np.arccos(0.9) / np.pi + 25


def test_new_versions_replace_old_ones(spark, scratch):
    def lines(**files):
        rows = [(path, value) for path, values in files.items() for value in values]
        return spark.createDataFrame(rows, "file_path string, value string")

    def totals():
        return {(r.lang, r.title): r.hits for r in deliveries.delivered_totals(spark, scratch).collect()}

    # Made-up dump files and their corrected versions.
    first = lines(a=["en X 1", "en X 1", "en Gone 5", "en.m X 9"], b=["en X 4", "de Zero 0"], c=["fr Only 2"])
    assert totals() == {}
    deliveries.apply_delivery(spark, scratch, first, first)
    assert totals() == {("en", "X"): 6, ("en", "Gone"): 5, ("de", "Zero"): 0, ("fr", "Only"): 2}
    second, files = lines(a=["en X 1", "en New 3"], b=["ignored X 1"]), spark.createDataFrame([("a",), ("c",)], "file_path string")
    for _ in range(2):
        deliveries.apply_delivery(spark, scratch, files, second)
        assert totals() == {("en", "X"): 5, ("en", "New"): 3, ("de", "Zero"): 0}
    deliveries.apply_delivery(spark, scratch, first, first)
    assert totals() == {("en", "X"): 6, ("en", "Gone"): 5, ("de", "Zero"): 0, ("fr", "Only"): 2}


def test_mirrors_differ_where_counts_do(spark):
    rng = random.Random(9)
    rows = [(f"f{rng.randrange(3)}", rng.choice(["", " ", "en X 1", "EN X 1", "é", "é", *map(str, range(50))])) for _ in range(600)]
    others = rows[7:] + rows[20:23] + [("new", "x")]
    one, other = (Counter(side) for side in (rows, others))
    want = {key: (one[key], other[key]) for key in one | other if one[key] != other[key]}
    first, second = (spark.createDataFrame(side, "file_path string, value string") for side in (rows, others))
    assert {(r.file_path, r.value): (r.first_count, r.second_count) for r in deliveries.differing_lines(first, second).collect()} == want
    assert {(r.file_path, r.value): (r.second_count, r.first_count) for r in deliveries.differing_lines(second, first).collect()} == want
    assert deliveries.differing_lines(first, first).count() == 0


def test_a_page_lies_in_few_files(spark, scratch):
    hour = dt.datetime(2026, 10, 1)
    rows = [("en", f"P{i}", hour + dt.timedelta(hours=h), 1, i) for i in range(2000) for h in range(3)]
    path = os.path.join(scratch, "history")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        history.write_history(spark.createDataFrame(rows, history.HISTORY_SCHEMA), path)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    stored = spark.read.parquet(path)
    hours = spark.createDataFrame([(hour + dt.timedelta(hours=h),) for h in range(4)], "hour_start timestamp")
    found = sorted(history.look_up_page(stored, hours, "en", "P77").collect())
    assert [(r.lines, r.hits) for r in found] == [(1, 77)] * 3 + [(0, 0)]
    assert {(r.lines, r.hits) for r in history.look_up_page(stored, hours, "en", "None").collect()} == {(0, 0)}
    files = stored.selectExpr("_metadata.file_name AS name", "lang", "title")
    assert files.select("name").distinct().count() > 4 and files.where("lang = 'en' AND title = 'P77'").select("name").distinct().count() == 1
