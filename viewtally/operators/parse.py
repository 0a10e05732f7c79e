"""From raw log lines to typed page views.

``classify_lines`` adds the parsed fields and two flags to every line;
``parse_page_views`` keeps the well-formed ones and, in strict mode, fails
the job on a malformed line whose project has no dot. A malformed dotted
line is always dropped silently, because dotted projects never reach a
report. All of it is one narrow projection and filter: no shuffle, no
Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.lines import field, hits_number, is_dotted, is_well_formed, line_fields

ON_MALFORMED = ("drop", "fail")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``project, title, hits, dotted, well_formed`` to a table with a ``value`` column.

    ``project``, ``title`` and ``hits`` are null when the line is too short;
    ``hits`` is null unless the third field is a signed 64-bit integer. A line
    starting with whitespace has an empty first field, so it is malformed and
    undotted.
    """
    keep = [c for c in lines.columns]
    # The fields are produced by a one-row generator: every later expression
    # reads them as a column, so the split runs once per line, and no filter
    # on them is pushed below the generator (where it would repeat the split,
    # and run before any spreading of a narrow scan).
    split = lines.select(*keep, F.explode(F.array(line_fields("value"))).alias("_fields"))
    typed = split.select(
        *keep,
        "_fields",
        field("_fields", 0).alias("project"),
        field("_fields", 1).alias("title"),
        hits_number(field("_fields", 2)).alias("hits"),
    )
    return typed.select(
        *keep,
        "project",
        "title",
        "hits",
        is_dotted("project").alias("dotted"),
        is_well_formed("_fields", "hits").alias("well_formed"),
    )


def _malformed_message(lines: DataFrame) -> F.Column:
    parts = [F.lit("malformed log line with an undotted project")]
    if "line_id" in lines.columns:
        parts += [F.lit(" (line_id "), F.col("line_id").cast("string"), F.lit(")")]
    if "file_path" in lines.columns:
        parts += [F.lit(" in "), F.col("file_path")]
    parts += [F.lit(": '"), F.col("value"), F.lit("'")]
    return F.concat(*parts)


def parse_page_views(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Typed page views: the input's other columns, then ``project, title, hits``.

    ``on_malformed="fail"`` (the default) raises on the first malformed line
    whose project has no dot; ``"drop"`` skips every malformed line.
    """
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, not {on_malformed!r}")
    classified = classify_lines(lines)
    if on_malformed == "fail":
        # One predicate both raises and filters, so no optimizer rewrite can
        # drop a malformed line before it is checked.
        keep = F.when(
            ~F.col("well_formed") & ~F.col("dotted"), F.raise_error(_malformed_message(lines))
        ).otherwise(F.col("well_formed"))
    else:
        keep = F.col("well_formed")
    return classified.where(keep).select(*lines.columns, "project", "title", "hits").drop("value")


def main_projects(views: DataFrame) -> DataFrame:
    """Page views of language projects: the project holds no dot.

    Only the project is tested; titles may contain dots. ``EN``, hyphenated
    codes and special codes without a dot stay, each as its own project.
    """
    return views.where(~F.col("project").contains("."))


def malformed_undotted_lines(lines: DataFrame) -> DataFrame:
    """The lines that make a strict run fail, with all their input columns."""
    classified = classify_lines(lines)
    return classified.where(~F.col("well_formed") & ~F.col("dotted")).select(*lines.columns)


def dotted_projects_dropped(views: DataFrame) -> DataFrame:
    """Audit of the project filter: per dotted project, its well-formed lines and hits."""
    return (
        views.where(F.col("project").contains("."))
        .groupBy("project")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("hits").alias("hits"))
    )
