"""Streaming jobs on small made-up line files landed in steps."""

import datetime as dt
import os

from pyspark.sql import functions as F

from viewtally.streaming.common import LINES_SCHEMA, line_stream
from viewtally.streaming.hours import arrival_stream, arrivals, read_closed_hours, start_closing_hours
from viewtally.streaming.top_pages import read_top_pages, start_top_pages
from viewtally.streaming.totals import (
    read_language_report,
    read_page_totals,
    start_language_report,
    start_page_totals,
)
from viewtally.streaming.validation import start_quarantine

# Made-up dump lines, landed in three steps.
STEPS = [
    ["en A 5", "en B 3", "de A 2", "en.m A 100", "en C 1.5"],
    ["en A 1", "fr X 9", "de A 2", "", "en B -3"],
    ["en A -10", "ja Y 4", "ja Z 4", "fr X 0"],
]


def land(spark, landing, step, first_id):
    rows = [(first_id + i, f"f{step}", i + 1, v) for i, v in enumerate(STEPS[step])]
    spark.createDataFrame(rows, LINES_SCHEMA).write.mode("append").parquet(landing)


def run_all(spark, scratch, starter):
    landing = os.path.join(scratch, "landing")
    ckpt = os.path.join(scratch, "ckpt")
    first = 0
    for step in range(len(STEPS)):
        land(spark, landing, step, first)
        first += len(STEPS[step])
        starter(line_stream(spark, landing), ckpt).awaitTermination()


def test_running_totals_end_equal_to_batch_totals(spark, scratch):
    table = os.path.join(scratch, "totals")
    run_all(spark, scratch, lambda s, c: start_page_totals(s, table, c))
    got = {(r.lang, r.title): r.hits for r in read_page_totals(spark, table).collect()}
    assert got == {("en", "A"): -4, ("en", "B"): 0, ("de", "A"): 4, ("fr", "X"): 9, ("ja", "Y"): 4, ("ja", "Z"): 4}


def test_language_report_counts_each_page_once(spark, scratch):
    table = os.path.join(scratch, "langs")
    run_all(spark, scratch, lambda s, c: start_language_report(s, table, c))
    got = {r.lang: (r.page_count, r.hits, r.avg_hits) for r in read_language_report(spark, table).collect()}
    assert got == {"en": (2, -4, -2.0), "de": (1, 4, 4.0), "fr": (1, 9, 9.0), "ja": (2, 8, 4.0)}


def test_top_pages_follow_falling_totals(spark, scratch):
    table = os.path.join(scratch, "top")
    run_all(spark, scratch, lambda s, c: start_top_pages(s, table, c, n=2))
    got = [(r.page, r.hits, r.pos) for r in read_top_pages(spark, table).collect()]
    assert got == [("fr.X", 9, 1), ("de.A", 4, 2), ("ja.Y", 4, 3), ("ja.Z", 4, 4)]


def test_quarantine_keeps_malformed_undotted_lines(spark, scratch):
    table = os.path.join(scratch, "quarantine")
    run_all(spark, scratch, lambda s, c: start_quarantine(s, table, c))
    got = sorted(r.value for r in spark.read.parquet(table).collect())
    assert got == ["", "en C 1.5"]


def test_hours_close_once_and_drop_late_files(spark, scratch):
    start, hour = dt.datetime(2026, 10, 1, 10), dt.timedelta(hours=1)
    # Made-up files: path, the hour it counts, hours from then to its arrival, lines.
    files = [
        ("a", start, 1, ["en X 1", "en Y 2", "en.m X 9", "en bad"]),
        ("b", start + 2 * hour, 1, ["en X 5", "en X 5"]),
        ("c", start, 24, ["en Z 7"]),
        ("d", start, 25, ["en Late 100"]),
        ("empty", start + 2 * hour, 25, []),
        ("e", start + 90 * hour, 2, ["de Q 1"]),
        ("f", start + 91 * hour, 2, ["de Q 1"]),
    ]
    files += [(f"day{i}", start + (100 + 24 * i) * hour, 1, ["ja T 1"]) for i in range(4)]
    rows = [(path, counted, counted + late * hour) for path, counted, late, _ in files]
    manifest = spark.createDataFrame([*rows, ("never", start, None)], "file_path string, hour_start timestamp, arrived_at timestamp")
    values = [(path, value) for path, _, _, lines in files for value in lines] + [("never", "en X 1"), ("unlisted", "en X 1")]
    staged = arrivals(spark.createDataFrame(values, "file_path string, value string"), manifest).cache()
    want = {(start, "en"): (3, 10), (start + 2 * hour, "en"): (2, 10), (start + 90 * hour, "de"): (1, 1), (start + 91 * hour, "de"): (1, 1)}
    want |= {(start + (100 + 24 * i) * hour, "ja"): (1, 1) for i in range(3)}
    order = [path for path, counted, late, _ in sorted(files, key=lambda f: f[1] + f[2] * hour)]
    for together in (1, 4):
        landing, table, ckpt = (os.path.join(scratch, f"{name}{together}") for name in ("landing", "hours", "ckpt"))
        for first in range(0, len(order), together):
            staged.where(F.col("file_path").isin(order[first : first + together])).coalesce(1).write.mode("append").parquet(landing)
            # Each run resumes where the one before was stopped.
            start_closing_hours(arrival_stream(spark, landing), table, ckpt).awaitTermination()
        rows = read_closed_hours(spark, table).collect()
        assert {(r.hour_start, r.lang): (r.lines, r.hits) for r in rows} == want and len(rows) == len(want)
        # What is handed on does not grow with the days.
        handed_on = spark.read.parquet(f"{table}_open").groupBy("batch_id").count()
        assert handed_on.agg(F.max("count")).first()[0] <= 3


def test_hours_close_after_a_batch_without_rows(spark, scratch):
    start = dt.datetime(2026, 10, 1, 10)
    # Made-up files: the second closes the hour of the first.
    rows = [("a", start, start, "en X 1"), ("b", start, start + dt.timedelta(hours=25), None)]
    files = spark.createDataFrame(rows, "file_path string, hour_start timestamp, arrived_at timestamp, value string")
    landing, table, ckpt = (os.path.join(scratch, name) for name in ("landing", "hours", "ckpt"))
    for path in ("none", "a", "b"):
        files.where(F.col("file_path") == path).coalesce(1).write.mode("append").parquet(landing)
        start_closing_hours(arrival_stream(spark, landing), table, ckpt).awaitTermination()
    assert [tuple(r) for r in read_closed_hours(spark, table).collect()] == [(start, "en", 1, 1)]


def test_totals_start_again_where_a_first_run_left_only_state(spark, scratch):
    table, landing, ckpt = (os.path.join(scratch, name) for name in ("totals", "landing", "ckpt"))
    os.makedirs(os.path.join(ckpt, "state", "0", "0"))
    land(spark, landing, 0, 0)
    start_page_totals(line_stream(spark, landing), table, ckpt).awaitTermination()
    assert {(r.lang, r.title): r.hits for r in read_page_totals(spark, table).collect()} == {("en", "A"): 5, ("en", "B"): 3, ("de", "A"): 2}


def test_compacted_totals_read_the_same(spark, scratch):
    from viewtally.streaming.totals import compact_page_totals

    table = os.path.join(scratch, "totals")
    run_all(spark, scratch, lambda s, c: start_page_totals(s, table, c, compact_every=2))
    assert os.path.isdir(table + "_snapshots")
    want = {("en", "A"): -4, ("en", "B"): 0, ("de", "A"): 4, ("fr", "X"): 9, ("ja", "Y"): 4, ("ja", "Z"): 4}
    assert {(r.lang, r.title): r.hits for r in read_page_totals(spark, table).collect()} == want
    as_of_first = {(r.lang, r.title): r.hits for r in read_page_totals(spark, table, upto=0).collect()}
    assert as_of_first == {("en", "A"): 5, ("en", "B"): 3, ("de", "A"): 2}
    as_of_second = {(r.lang, r.title): r.hits for r in read_page_totals(spark, table, upto=1).collect()}
    assert as_of_second == {("en", "A"): 6, ("en", "B"): 0, ("de", "A"): 4, ("fr", "X"): 9}
    compact_page_totals(spark, table, 1)
    assert {(r.lang, r.title): r.hits for r in read_page_totals(spark, table).collect()} == want
