"""Erasing accounts from stored tables."""

from __future__ import annotations

from collections import Counter

import pytest

from tessera.plans import erasure
from tessera.session import job_database, settings
from tessera.tables import versions
from tests.oracle import assert_same_rows

# Made-up account names.
ROWS = [
    (1, "Anna", "d1"), (1, "Anna", "d1"), (2, " anna ", "d2"), (3, "ben", "d1"), (4, None, "d2"), (5, "", "d3"),
    (6, "nobody", "d3"), (7, "annabel", "d3"), (8, "ANNA", "d4"),
]


@pytest.mark.parametrize("parts", [("dt",), ()])
def test_erasure_rewrites_only_what_holds_the_accounts(spark, parts):
    name = f"{job_database(spark, 'erasure')}.t"
    rows = spark.createDataFrame(ROWS, "n int, who string, dt string")
    versions.create_versioned_table(spark, name, rows.schema, parts)
    versions.replace_partitions(spark, name, rows)
    files = set(spark.table(name).inputFiles())
    lines = [("/landing/account_list/a", line) for line in ("\ufeffanna\t9\r", "\\N", "", "nobody", "x")] + [("/other", "ben")]
    listed = erasure.listed_accounts(spark.createDataFrame(lines, "file_path string, line string"))
    assert {r.account for r in listed.collect()} == {"anna", "x"}

    erasure.erase_accounts(spark, name, "who", listed)
    left = Counter(r for r in ROWS if (r[1] or "").strip().lower() != "anna")
    assert Counter(map(tuple, spark.table(name).collect())) == left
    after = set(spark.table(name).inputFiles())
    if parts:
        assert {f for f in files if "dt=d3" in f} == {f for f in after if "dt=d3" in f}
        kept = spark.sql(f"SHOW PARTITIONS {versions.current_version(spark, name)}").collect()
        assert {r.partition for r in kept} == {"dt=d1", "dt=d2", "dt=d3", "dt=d4"}
    version = versions.current_version(spark, name)
    erasure.erase_accounts(spark, name, "who", listed)
    assert versions.current_version(spark, name) == version


@pytest.mark.parametrize("longest", [10, 1])
def test_a_short_list_is_erased_without_moving_rows(spark, monkeypatch, longest):
    name = f"{job_database(spark, 'erasure')}.t"
    rows = spark.createDataFrame(ROWS, "n int, who string, dt string")
    versions.create_versioned_table(spark, name, rows.schema, ("dt",))
    versions.replace_partitions(spark, name, rows)
    plans, replace = [], versions.replace_partitions

    def noting(spark, name, rows, *args, **options):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace(spark, name, rows, *args, **options)

    monkeypatch.setattr(versions, "replace_partitions", noting)
    monkeypatch.setattr(erasure, "BROADCAST_ACCOUNTS", longest)
    listed = spark.createDataFrame([("anna",), ("ben",)], "account string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        erasure.erase_accounts(spark, name, "who", listed)
    assert ("Exchange hashpartitioning" in plans[0]) == (longest == 1)
    assert sorted(r.n for r in spark.table(name).collect()) == [4, 5, 6, 7]


def test_erasure_report_matches_its_sql(spark, sf001, odd, duck001, duck_odd):
    assert_same_rows(erasure.account_erasure(spark, sf001), duck001, erasure.ACCOUNT_ERASURE_SQL)
    assert_same_rows(erasure.account_erasure(spark, odd), duck_odd, erasure.ACCOUNT_ERASURE_SQL)
