"""Stored totals: merges that never count a line twice, batch ingestion across stops."""

import gzip
import os

import pytest
from viewtally.plans.stored import load_totals, merge_lines, read_store, save_totals, seed_store
from viewtally.operators.totals import page_totals
from viewtally.operators.parse import main_projects, parse_page_views


def test_save_and_load_round_trip(spark, scratch):
    # Made-up lines for the test.
    lines = spark.createDataFrame([("en A 1",), ("en A 2",), ("de B.c 0",)], "value string")
    totals = page_totals(main_projects(parse_page_views(lines, "drop")))
    save_totals(totals, os.path.join(scratch, "t"))
    back = sorted(tuple(r) for r in load_totals(spark, os.path.join(scratch, "t")).collect())
    assert back == [("de", "B.c", "de.B.c", 0), ("en", "A", "en.A", 3)]


def test_merge_is_idempotent(spark, scratch):
    store = os.path.join(scratch, "store")
    saved = spark.createDataFrame(
        [("en.A", 5, 1), ("en.A", 5, 1), ("en.A", 2, 2), ("de.B", 1, 2)], "page string, hits long, batch_id long"
    )
    seed_store(spark, store, saved)
    lines = spark.createDataFrame(
        [("f", 1, "en A 10"), ("f", 2, "fr C 1"), ("g", 1, "bad")], "file_path string, line_no long, value string"
    )
    assert merge_lines(spark, store, lines) == 1
    first = sorted(tuple(r) for r in read_store(spark, store).collect())
    assert first == [("de.B", 1, 1, False), ("en.A", 17, 2, True), ("fr.C", 1, 0, True)]
    assert merge_lines(spark, store, lines) is None
    assert sorted(tuple(r) for r in read_store(spark, store).collect()) == first
    grown = lines.unionAll(spark.createDataFrame([("f", 3, "en A 1")], lines.schema))
    assert merge_lines(spark, store, grown) == 2
    assert ("en.A", 18, 2, True) in [tuple(r) for r in read_store(spark, store).collect()]
