"""Streaming validation.

Quarantine: malformed lines of undotted projects are appended, unchanged, to
a Parquet table through the file sink, whose commit log makes every line
land exactly once across restarts. The stream never stops for a bad line;
valid lines flow on to the totals job (``start_page_totals``) reading the
same landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.parse import classify_lines
from viewtally.streaming.common import start


def start_quarantine(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Append every malformed undotted line (line_id, file_path, line_no, value) to ``table``."""
    classified = classify_lines(lines)
    bad = classified.where(~F.col("well_formed") & ~F.col("dotted")).select(
        "line_id", "file_path", "line_no", "value"
    )
    writer = bad.writeStream.format("parquet").option("path", table).outputMode("append")
    return start(writer, checkpoint, trigger)
