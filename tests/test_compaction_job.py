"""The hourly load and compaction job against the log itself."""

from __future__ import annotations

from collections import Counter, defaultdict

from tessera.plans import stored_tables
from tessera.sources import warehouse


def test_each_day_gets_one_file_and_keeps_its_rows(spark, odd):
    rows, hours = Counter(), defaultdict(set)
    for r in warehouse.impressions(spark, odd).select("dt", "hour").collect():
        rows[r.dt] += 1
        hours[r.dt].add(r.hour)
    report = stored_tables.compact_day_partitions(spark, odd)
    assert report.schema["dt"].dataType.simpleString() == "string"
    found = {r.dt: r for r in report.collect()}
    assert {d: r.rows for d, r in found.items()} == rows
    for day, r in found.items():
        assert r.files_before >= len(hours[day]) and r.files_after == 1
