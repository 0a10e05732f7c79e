"""Run requests, typed ingestion and the per-day rewrite on a small made-up tree."""

import datetime as dt
import gzip
import os


from viewtally.plans.daily import read_day_table, refresh_days
from viewtally.plans.ingest import ingest_dumps
from viewtally.plans.requests import run_requests

# Made-up dump files: path -> lines.
FILES = {
    "2026/10-01/a-n0001.gz": ["en A 3 1", "en B 1 1", "de C 2 1", "en.m A 9 1"],
    "2026/10-01/b-n0002": ["en A 2 1", "fr D 5 1", "en Bad x 1", "  "],
    "2026/10-02/c-n0001.gz": ["ja E 7 1", "ja F 7 1", "en A 1 1"],
    "_staging/2026/10-02/d-n0001": ["en Hidden 100 1"],
}
HOURS = {
    "2026/10-01/a-n0001.gz": dt.datetime(2026, 10, 1, 5),
    "2026/10-01/b-n0002": dt.datetime(2026, 10, 1, 5),
    "2026/10-02/c-n0001.gz": dt.datetime(2026, 10, 2, 23),
    "_staging/2026/10-02/d-n0001": dt.datetime(2026, 10, 2, 1),
}


def make_tree(root):
    for path, lines in FILES.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        opener = gzip.open if path.endswith(".gz") else open
        with opener(full, "wt") as f:
            f.write("\n".join(lines) + "\n")
    return root


def manifest(spark, paths=None):
    rows = [(i, p, HOURS[p], HOURS[p] + dt.timedelta(hours=1)) for i, p in enumerate(paths or FILES)]
    return spark.createDataFrame(rows, "file_id long, file_path string, hour_start timestamp, arrived_at timestamp")


def test_requests_validate_options_and_read_subtrees(spark, scratch):
    root = make_tree(os.path.join(scratch, "tree"))
    requests = spark.createDataFrame(
        [
            (1, "", "r/all", None, None),
            (2, "2026/10-02", "r/day2", " FALSE", "1"),
            (3, "2026", "r/bad", "yes", "2"),
            (4, "2026/10-01", "r/n", "true", "ten"),
            (5, "2027", "r/none", "true", "-1"),
        ],
        "run_id long, in_dir string, out_prefix string, order_desc string, records_num string",
    )
    out = os.path.join(scratch, "out")
    runs = run_requests(spark, root, requests, out)
    assert sorted(r.run_id for r in runs.rejected.collect()) == [3, 4]
    rows = {(r.run_id, r.lang): (r.page_count, r.hits, r.pos) for r in runs.reports.collect()}
    assert rows == {
        (1, "en"): (2, 7, 1), (1, "ja"): (2, 14, 2), (1, "de"): (1, 2, 3), (1, "fr"): (1, 5, 4),
        (2, "en"): (1, 1, 1),
    }
    for prefix in ("all", "day2", "none"):
        assert os.path.isdir(os.path.join(out, "r", f"{prefix}_sites"))
        assert os.path.isdir(os.path.join(out, "r", f"{prefix}_langs"))
    assert not os.path.exists(os.path.join(out, "r", "bad_sites"))
    stored = sorted(r.run_id for r in spark.read.parquet(os.path.join(out, "rejected_requests")).collect())
    assert stored == [3, 4]


def test_typed_ingest_partitions_by_day_and_quarantines(spark, scratch):
    root = make_tree(os.path.join(scratch, "tree"))
    table = os.path.join(scratch, "typed")
    listed = [p for p in FILES if not p.startswith("2026/10-02")]
    got = ingest_dumps(spark, root, manifest(spark, listed), table)
    typed = sorted((r.file_path, r.project, r.title, r.hits, r.hour_start is None) for r in got.typed.collect())
    assert ("2026/10-01/a-n0001.gz", "en.m", "A", 9, False) in typed
    assert ("2026/10-02/c-n0001.gz", "ja", "E", 7, True) in typed
    assert len(typed) == 9
    assert sorted(r.value for r in got.quarantined.collect()) == ["  ", "en Bad x 1"]
    days = sorted(os.listdir(os.path.join(table, "status=ok")))
    assert "day=2026-10-01" in days


def test_day_rewrite_touches_only_landed_days(spark, scratch):
    lines = spark.createDataFrame(
        [(p, v) for p, vs in FILES.items() for v in vs], "file_path string, value string"
    )
    table = os.path.join(scratch, "daily")
    first = ["2026/10-02/c-n0001.gz"]
    refresh_days(lines, manifest(spark, first), manifest(spark, first), table)
    day2 = os.path.join(table, "day=2026-10-02")
    before = {n: os.path.getmtime(os.path.join(day2, n)) for n in os.listdir(day2)}
    landed = first + ["2026/10-01/a-n0001.gz"]
    assert refresh_days(lines, manifest(spark, landed), manifest(spark, landed[1:]), table) == [dt.date(2026, 10, 1)]
    after = {n: os.path.getmtime(os.path.join(day2, n)) for n in os.listdir(day2)}
    assert before == after
    landed = landed + ["2026/10-01/b-n0002"]
    refresh_days(lines, manifest(spark, landed), manifest(spark, landed[2:]), table)
    rows = {(str(r.day), r.lang, r.title): r.hits for r in read_day_table(spark, table).collect()}
    assert rows[("2026-10-01", "en", "A")] == 5
    assert rows[("2026-10-02", "en", "A")] == 1
    assert ("2026-10-01", "fr", "D") in rows
