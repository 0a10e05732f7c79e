"""Whole jobs built from the operators.

- ``analyze``: the two-report run over a dump tree; ``requests``: one run per request row.
- ``reports``, ``audits``, ``calendar``, ``approx``: jobs over the lines table.
- ``stored``: saved and merged page totals; ``incremental``: batch ingestion of arrived files.
- ``daily``: per-day totals rewritten as files land; ``ingest``: typed, day-partitioned ingest.
- ``sql``: DuckDB SQL stating what the table-level jobs return, for tests.
"""
