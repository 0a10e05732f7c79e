"""Parsing of individual log lines and of typed options."""

import pytest

from viewtally.functions.options import parse_descending, parse_top_n
from viewtally.operators.parse import classify_lines, malformed_undotted_lines, parse_page_views

# (line, expected (project, title, hits) or "dotted" or "malformed"); made-up lines.
CASES = [
    ("en\tA   3 9", ("en", "A", 3)),
    ("en A 3", ("en", "A", 3)),
    ("en A 3 x y ", ("en", "A", 3)),
    ("en A +5 9", ("en", "A", 5)),
    ("en A -3 9", ("en", "A", -3)),
    ("en A 007 9", ("en", "A", 7)),
    ("EN A 1 9", ("EN", "A", 1)),
    ("en A 2147483648 9", ("en", "A", 2147483648)),
    ("en A 9223372036854775807", ("en", "A", 9223372036854775807)),
    ("en St._X 2 9", ("en", "St._X", 2)),
    ("en A B 2 9", ("en", "A B", 2)),
    ("en.b A 3 9", "dotted"),
    ("en.b", "dotted"),
    ("en.m A n/a", "dotted"),
    ("", "malformed"),
    ("   ", "malformed"),
    ("en A ", "malformed"),
    ("en A", "malformed"),
    ("en A 1.5 9", "malformed"),
    ("en A n/a 9", "malformed"),
    ("en A ٣ 9", "malformed"),
    ("en A 9223372036854775808 9", "malformed"),
    ("en Two words 3 9", "malformed"),
    (" en 1984 5 9", "malformed"),
    (" en.m A 5 9", "malformed"),
    ("en A 3  9", "malformed"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "line_id long, value string")


def test_lenient_parse(lines):
    got = {r.line_id: (r.project, r.title, r.hits) for r in parse_page_views(lines, "drop").collect()}
    for i, (value, want) in enumerate(CASES):
        if isinstance(want, tuple):
            assert got.get(i) == want, value
        elif want == "malformed":
            assert i not in got, value
    dotted_well_formed = [i for i, (v, w) in enumerate(CASES) if w == "dotted" and i in got]
    assert [CASES[i][0] for i in dotted_well_formed] == ["en.b A 3 9"]


def test_malformed_undotted_lines_are_exactly_the_failures(lines):
    bad = {r.line_id for r in malformed_undotted_lines(lines).collect()}
    assert bad == {i for i, (_, w) in enumerate(CASES) if w == "malformed"}


def test_strict_parse_raises_naming_the_line(spark):
    df = spark.createDataFrame([(1, "en A 1"), (2, "en.m broken"), (3, "de B x")], "line_id long, value string")
    with pytest.raises(Exception, match="line_id 3"):
        parse_page_views(df, "fail").collect()
    ok = spark.createDataFrame([(1, "en A 1"), (2, "en.m broken")], "line_id long, value string")
    assert [tuple(r) for r in parse_page_views(ok, "fail").collect()] == [(1, "en", "A", 1)]


def test_flags(lines):
    rows = {r.line_id: (r.dotted, r.well_formed) for r in classify_lines(lines).collect()}
    for i, (value, want) in enumerate(CASES):
        dotted, ok = rows[i]
        assert dotted == (want == "dotted"), value
        assert ok == (isinstance(want, tuple) or value == "en.b A 3 9"), value


@pytest.mark.parametrize(
    "text,expected",
    [(None, True), ("true", True), ("FALSE", False), (" true", True), ("False\t", False),
     ("yes", None), ("0", None), ("", None)],
)
def test_direction_option(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_descending("t").alias("d")).first()
    assert row.d == expected


@pytest.mark.parametrize(
    "text,expected",
    [(None, -1), ("10", 10), ("-1", -1), ("+2", 2), (" 4", 4), ("0", 0), ("-7", -7),
     ("2147483647", 2147483647), ("ten", None), ("2.5", None), ("", None), ("3000000000", None)],
)
def test_top_n_option(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_top_n("t").alias("n")).first()
    assert row.n == expected
