"""Where data comes from and where state is kept.

- ``logs``: the dump tree as lines (``read_logs``, ``read_log_files``).
- ``tables``: the lines table, the arrival manifest, stored totals and run requests.
- ``report_lines``: written reports read back in global line order.
- ``storage``: the checkpoint folder, fresh output folders, Parquet materialisation.
- ``commits``: versioned parts made visible by an append-only commit log.
"""
