"""Parsing of report options typed as text, as Column expressions.

A run request gives its sort direction and top N as strings exactly as a
user typed them. Both parsers return null for text they reject, so a request
table can be validated in one projection before any log is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Highest and lowest values of a signed 32-bit integer: the range of a top N.
INT32_MAX = 2147483647
INT32_MIN = -2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(text: Column | str) -> Column:
    """The text without leading or trailing ASCII white space (space, tab, LF, VT, FF, CR)."""
    return F.regexp_replace(_col(text), "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$", "")


def parse_descending(text: Column | str) -> Column:
    """``true``/``false`` in any case, surrounding white space ignored.

    Unset (null) means descending. Anything else gives null, which rejects the
    request; ``option_error`` tells the two nulls apart.
    """
    t = F.lower(_trimmed(text))
    return (
        F.when(_col(text).isNull(), F.lit(True))
        .when(t == F.lit("true"), F.lit(True))
        .when(t == F.lit("false"), F.lit(False))
    )


def parse_top_n(text: Column | str) -> Column:
    """An optional sign and ASCII digits within the signed 32-bit range.

    Unset (null) means unlimited and is returned as -1. Anything else gives
    null, which rejects the request.
    """
    t = _trimmed(text)
    number = F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("bigint"))
    in_range = number.between(F.lit(INT32_MIN), F.lit(INT32_MAX))
    return (
        F.when(_col(text).isNull(), F.lit(-1))
        .when(in_range, number.cast("int"))
    )


def option_error(descending_text: Column | str, top_n_text: Column | str) -> Column:
    """Why a request is rejected, or null when both options parse."""
    bad_order = _col(descending_text).isNotNull() & parse_descending(descending_text).isNull()
    bad_n = _col(top_n_text).isNotNull() & parse_top_n(top_n_text).isNull()
    return F.concat_ws(
        "; ",
        F.when(bad_order, F.concat(F.lit("order_desc is not true or false: '"), _col(descending_text), F.lit("'"))),
        F.when(bad_n, F.concat(F.lit("records_num is not a 32-bit integer: '"), _col(top_n_text), F.lit("'"))),
    ).alias("error")
