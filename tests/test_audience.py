"""Jobs on what people read: merged spellings, cache sizes, rising pages and quiet days."""

import datetime as dt
from viewtally.plans.calendar import daily_language_share


def test_a_day_without_hits_has_no_shares(spark):
    hour = dt.datetime(2026, 10, 1)
    manifest = spark.createDataFrame([(1, "f", hour, hour)], "file_id long, file_path string, hour_start timestamp, arrived_at timestamp")
    lines = spark.createDataFrame([("f", "en A 0 1"), ("f", "de B 0 1")], "file_path string, value string")
    assert {(r.lang, r.share) for r in daily_language_share(lines, manifest).collect()} == {("en", None), ("de", None)}
