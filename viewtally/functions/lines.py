"""Column expressions over page-view log lines and page keys.

A log line reads ``project title hits [bytes ...]``. Fields are maximal runs
of characters other than the six ASCII whitespace characters below; any other
space (a no-break space, say) belongs to a field. Everything here is a plain
``Column`` expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators: space, tab, line feed, vertical tab, form feed, carriage return.
FIELD_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]+"

# The hits field: an optional sign followed by ASCII digits.
HITS_PATTERN = "^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_fields(value: Column | str) -> Column:
    """Split a line into its fields.

    A line that starts with whitespace yields an empty first field, and a
    trailing separator yields an empty last field, so neither can pass as a
    complete record.
    """
    return F.split(_col(value), FIELD_SEPARATORS)


def field(fields: Column | str, index: int) -> Column:
    """The 0-based ``index``-th field, or null when the line is shorter."""
    return F.get(_col(fields), index)


def hits_number(hits_text: Column | str) -> Column:
    """Hits as a 64-bit integer; null unless the text is a signed ASCII integer that fits."""
    text = _col(hits_text)
    return F.when(text.rlike(HITS_PATTERN), text.try_cast("bigint"))


def is_dotted(project: Column | str) -> Column:
    """True for sister projects such as ``en.m``; the report keeps undotted ones only."""
    return F.coalesce(_col(project).contains("."), F.lit(False))


def is_well_formed(fields: Column | str, hits: Column | str) -> Column:
    """A line is well formed when it has a non-empty first field, at least three
    fields and a hits field that parsed as a 64-bit integer."""
    f = _col(fields)
    return F.coalesce(
        (field(f, 0) != F.lit("")) & (F.size(f) >= 3) & _col(hits).isNotNull(),
        F.lit(False),
    )


def page_key(lang: Column | str, title: Column | str) -> Column:
    """The page identifier ``lang.title``."""
    return F.concat(_col(lang), F.lit("."), _col(title))


def language_of(page: Column | str) -> Column:
    """The part of a page key before its first dot (possibly empty)."""
    return F.substring_index(_col(page), ".", 1)


def avg_hits(hits: Column | str, page_count: Column | str) -> Column:
    """Hits per page as an unrounded double."""
    return _col(hits).cast("double") / _col(page_count).cast("double")


def is_hidden_path(path: Column | str) -> Column:
    """True when a ``/``-separated path has a component starting with ``_`` or ``.``.

    Such files are staging copies and partial uploads; a scan of the log tree
    never reads them.
    """
    return _col(path).rlike("(^|/)[_.]")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


# English names of MediaWiki's namespaces, as they stand before the first colon of a title.
NAMESPACES = [
    "Media", "Special", "Talk", "User", "User_talk", "Project",
    "Project_talk", "Wikipedia", "Wikipedia_talk", "File", "File_talk", "Image",
    "Image_talk", "MediaWiki", "MediaWiki_talk", "Template", "Template_talk", "Help",
    "Help_talk", "Category", "Category_talk", "Portal", "Portal_talk", "Draft",
    "Draft_talk", "Module", "Module_talk",
]
NAMESPACE_PATTERN = f"^({'|'.join(NAMESPACES)}):"


def title_namespace(title: Column | str) -> Column:
    """The namespace of a title (``Talk`` for ``Talk:X``), or ``""`` for the main namespace."""
    return F.regexp_extract(_col(title), NAMESPACE_PATTERN, 1)
