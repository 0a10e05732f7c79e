"""viewtally: page-view log analytics on Spark.

Reads trees of hourly page-view dump files (plain, gzip or bzip2), parses
``project title hits bytes`` lines, totals hits per page, and reports the
most (or least) viewed pages and each language's page count, hits and
average hits per page, with top-N cuts that keep ties. Around that core:
stored and merged totals, batch ingestion that survives restarts, per-day
and per-hour rollups, validation reports, sketches, and streaming versions
of the totals and reports.

Modules:

- ``viewtally.functions``: Column expressions (line fields, page keys, option parsing).
- ``viewtally.sources``: the dump-tree scan, the project's tables, stored state.
- ``viewtally.operators``: parsing, aggregations, ranking and top-N cuts.
- ``viewtally.sinks``: the tab-separated report writers.
- ``viewtally.plans``: whole jobs (the two-report run, run requests, audits, ingestion).
- ``viewtally.streaming``: Structured Streaming jobs.
"""

from viewtally.operators.parse import main_projects, parse_page_views
from viewtally.operators.ranking import keep_top_distinct, rank_languages, rank_pages
from viewtally.operators.totals import language_totals, page_totals, with_avg_hits

__all__ = [
    "keep_top_distinct",
    "language_totals",
    "main_projects",
    "page_totals",
    "parse_page_views",
    "rank_languages",
    "rank_pages",
    "with_avg_hits",
]
