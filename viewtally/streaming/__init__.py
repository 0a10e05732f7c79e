"""Structured Streaming jobs over landing files of lines.

- ``common``: the line stream, RocksDB state, idempotent per-batch partitions.
- ``totals``: running page totals (with snapshots) and the language report.
- ``top_pages``: live top pages with full totals as state.
- ``validation``: the quarantine of malformed lines and the hourly rollup with lateness.
"""
