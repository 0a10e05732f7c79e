"""The line classifier against a plain-Python statement of the rules, on random lines."""

import random
import re

from viewtally.operators.parse import classify_lines

SEPARATORS = re.compile(r"[ \t\n\x0b\x0c\r]+")
HITS = re.compile(r"[+-]?[0-9]+")
# Characters drawn for made-up lines: separators, a no-break space, dots, signs,
# ASCII and non-ASCII digits, letters and a few symbols.
ALPHABET = [" ", " ", "\t", "\x0b", "\x0c", "\r", "\n", " ", ".", "+", "-", "0", "1", "7", "9",
            "٣", "５", "e", "n", "A", "z", "%", '"', "_", "é", "日"]


def expected(line):
    fields = SEPARATORS.split(line)
    project = fields[0]
    dotted = "." in project
    hits = None
    if len(fields) >= 3 and HITS.fullmatch(fields[2]):
        value = int(fields[2])
        if -(2**63) <= value < 2**63:
            hits = value
    well_formed = project != "" and len(fields) >= 3 and hits is not None
    title = fields[1] if len(fields) >= 2 else None
    return project, title if well_formed else None, hits if well_formed else None, dotted, well_formed


def random_line(rng):
    if rng.random() < 0.5:
        parts = [
            rng.choice(["en", "de.m", "EN", "", "a.b.c", "zh-min-nan"]),
            rng.choice(["Title", "St._X", "A B", "", "日本"]),
            rng.choice(["5", "+5", "-12", "007", "1.5", "n/a", "٣", "9223372036854775807",
                        "9223372036854775808", "-9223372036854775808", "", "+", "0"]),
        ]
        line = rng.choice([" ", "\t", "  ", "\x0b"]).join(parts)
        if rng.random() < 0.3:
            line += rng.choice([" 100", " 1 2 3", " ", "\t\r"])
        if rng.random() < 0.1:
            line = rng.choice([" ", "\t"]) + line
        return line
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 14)))


def test_classifier_matches_the_rules(spark):
    rng = random.Random(2027)
    lines = [random_line(rng) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string").repartition(8)
    got = {r.line_id: r for r in classify_lines(df).collect()}
    for i, line in enumerate(lines):
        project, title, hits, dotted, well_formed = expected(line)
        row = got[i]
        assert (row.dotted, row.well_formed) == (dotted, well_formed), repr(line)
        assert row.project == project, repr(line)
        if well_formed:
            assert (row.title, row.hits) == (title, hits), repr(line)
