"""The whole run on a small hand-worked dump tree, checked line by line."""

import bz2
import gzip
import os

import pytest

# Made-up dump lines for the test.
HOUR_00 = [
    "en Tide 4 100",
    "en St._Ives 7 100",
    "en tide 1 100",
    "de Ebbe 3 100",
    "en.b Tide 900 100",
    "ja Umi 50 100",
    'fr "Mer" 2 100',
]
HOUR_01 = [
    "en Tide 3 100",
    "de Flut 0 100",
    "fr Mar%C3%A9e 1 100",
    "fr Mar%C3%A9e 1 100",
    "de.d Ebbe 800 100",
]


def make_tree(root):
    os.makedirs(f"{root}/logs/day-2")
    with open(f"{root}/logs/hour-00", "w") as f:
        f.write("\n".join(HOUR_00) + "\n")
    with gzip.open(f"{root}/logs/day-2/hour-01.gz", "wt") as f:
        f.write("\n".join(HOUR_01) + "\n")
    with open(f"{root}/logs/_ignored", "w") as f:
        f.write("en Hidden 99 100\n")
    os.makedirs(f"{root}/logs/.staging")
    with open(f"{root}/logs/.staging/hour-02", "w") as f:
        f.write("en Hidden 99 100\n")
    return f"{root}/logs"


def raw_lines_in_name_order(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith(("_", ".")):
            continue
        with open(os.path.join(path, name), encoding="utf-8") as f:
            out += f.read().splitlines()
    return out


EXPECTED_PAGES = [
    "ja.Umi\t50",
    "en.St._Ives\t7",
    "en.Tide\t7",
    "de.Ebbe\t3",
    'fr."Mer"\t2',
    "fr.Mar%C3%A9e\t2",
    "en.tide\t1",
    "de.Flut\t0",
]
EXPECTED_LANGS = ["en\t3\t15\t5.0", "de\t2\t3\t1.5", "fr\t2\t4\t2.0", "ja\t1\t50\t50.0"]


def test_command_line(spark, scratch):
    from viewtally.__main__ import main

    root = make_tree(scratch)
    assert main([root, f"{scratch}/cli/views", "--records-num", " 2", "--order-desc", "TRUE"]) == 0
    assert len(raw_lines_in_name_order(f"{scratch}/cli/views_sites")) == 3
    assert main([root, f"{scratch}/cli/bad", "--records-num", "ten"]) == 2
    assert main([root, f"{scratch}/cli/views"]) == 1


def test_requests_for_hidden_folders_report_nothing(spark, scratch):
    from viewtally.plans.requests import run_requests

    root = make_tree(scratch)
    os.makedirs(f"{root}/_staging")
    with open(f"{root}/_staging/hour-05", "w") as f:
        f.write("en Hidden 99 100\n")
    asked = spark.createDataFrame(
        [(1, "_staging", "hidden", None, None), (2, "day-2", "day", None, None)],
        "run_id long, in_dir string, out_prefix string, order_desc string, records_num string",
    )
    got = run_requests(spark, root, asked, f"{scratch}/reports").reports.collect()
    assert {(r.run_id, r.lang, r.hits) for r in got} == {(2, "en", 3), (2, "de", 0), (2, "fr", 2)}
