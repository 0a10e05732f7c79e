"""Column expressions: line fields, page keys, averages and option parsing."""

from viewtally.functions.lines import (
    FIELD_SEPARATORS,
    HITS_PATTERN,
    avg_hits,
    field,
    hits_number,
    is_dotted,
    is_hidden_path,
    is_well_formed,
    language_of,
    line_fields,
    page_key,
    utc_day,
)
from viewtally.functions.options import option_error, parse_descending, parse_top_n

__all__ = [
    "FIELD_SEPARATORS",
    "HITS_PATTERN",
    "avg_hits",
    "field",
    "hits_number",
    "is_dotted",
    "is_hidden_path",
    "is_well_formed",
    "language_of",
    "line_fields",
    "option_error",
    "page_key",
    "parse_descending",
    "parse_top_n",
    "utc_day",
]
