import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.session import job_database, settings
from tessera.sinks.tables import create_table, store_bucketed
from tessera.tables import compaction, inspection, maintenance, versions
from tessera.tables.merge import merge_latest

# Made-up click versions for the tests.
ROWS = [
    ("c1", "2021-09-01 10:00:00", "a", "2021-09-01"),
    ("c2", "2021-09-01 11:00:00", "b", "2021-09-01"),
    ("c1", "2021-09-02 09:00:00", "a2", "2021-09-02"),
    ("c3", "2021-09-02 12:00:00", "c", "2021-09-02"),
    ("c2", "2021-08-31 23:00:00", "old", "2021-09-03"),
]
SCHEMA = "click_id string, update_time string, payload string, dt string"


def _table(spark):
    table = f"{job_database(spark, 'merge_test')}.clicks"
    versions.create_versioned_table(spark, table, spark.createDataFrame([], SCHEMA).schema, ["dt"])
    return table


def _state(spark, table):
    return sorted(tuple(r) for r in spark.table(table).collect())


def test_merge_keeps_latest_and_is_idempotent(spark):
    clicks = spark.createDataFrame(ROWS, SCHEMA)
    table = _table(spark)
    for day in ("2021-09-01", "2021-09-02", "2021-09-03"):
        merge_latest(spark, table, clicks.where(F.col("dt") == day), "click_id", "update_time")
    want = [
        ("c1", "2021-09-02 09:00:00", "a2", "2021-09-02"),
        ("c2", "2021-09-01 11:00:00", "b", "2021-09-01"),
        ("c3", "2021-09-02 12:00:00", "c", "2021-09-02"),
    ]
    assert _state(spark, table) == want
    merge_latest(spark, table, clicks.where(F.col("dt") == "2021-09-02"), "click_id", "update_time")
    assert _state(spark, table) == want


def test_merge_looks_the_table_up_where_it_lies(spark, monkeypatch):
    """Of the table, only rows that the increment names may be shuffled."""
    clicks = spark.createDataFrame(ROWS, SCHEMA)
    table, plans, parquet = _table(spark), [], DataFrameWriter.parquet

    def noting(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        parquet(writer, *args, **options)

    merge_latest(spark, table, clicks.where("dt = '2021-09-01'"), "click_id", "update_time")
    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge_latest(spark, table, clicks.where("dt = '2021-09-02'"), "click_id", "update_time")
    assert "BroadcastHashJoin" in plans[0] and "LeftSemi" in plans[0]
    assert [r[2] for r in _state(spark, table)] == ["a2", "b", "c"]


def test_merge_that_fails_leaves_table_as_it_was(spark):
    clicks = spark.createDataFrame(ROWS, SCHEMA)
    table = _table(spark)
    merge_latest(spark, table, clicks.where(F.col("dt") == "2021-09-01"), "click_id", "update_time")
    before = _state(spark, table)
    broken = clicks.where(F.col("dt") == "2021-09-02").withColumn(
        "payload", F.when(F.col("click_id") == "c3", F.raise_error(F.lit("disk went away"))).otherwise(F.col("payload"))
    )
    with pytest.raises(Exception):
        merge_latest(spark, table, broken, "click_id", "update_time")
    assert _state(spark, table) == before


def test_rewrite_that_fails_leaves_table_as_it_was(spark):
    table = f"{job_database(spark, 'rewrite_test')}.t"
    spark.createDataFrame([("1", "a"), ("2", "b")], "f string, g string").write.saveAsTable(table)
    with pytest.raises(Exception):
        maintenance.rewrite_table(
            spark, table, lambda rows: rows.withColumn("g", F.raise_error(F.lit("stop")).cast("string"))
        )
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("1", "a"), ("2", "b")]


def test_merge_stopped_at_any_step_shows_the_old_table_or_the_new_one(spark, monkeypatch):
    clicks = spark.createDataFrame(ROWS, SCHEMA)
    table = _table(spark)
    merge_latest(spark, table, clicks.where(F.col("dt") == "2021-09-01"), "click_id", "update_time")
    # The second day takes a click from the first day's partition and brings one of its own.
    second = clicks.where(F.col("dt") == "2021-09-02")
    old = _state(spark, table)
    new = [ROWS[2], ROWS[1], ROWS[3]]
    plain_sql, plain_write = type(spark).sql, type(clicks.write).save
    seen, stop_at = [], 0
    while new not in seen or seen[-1] != "done":
        left = [stop_at]

        def step(run):
            def stopping(*args, **kwargs):
                if not left[0]:
                    raise InterruptedError("stopped for the test")
                left[0] -= 1
                return run(*args, **kwargs)

            return stopping

        with monkeypatch.context() as patched:
            patched.setattr(type(spark), "sql", step(plain_sql))
            patched.setattr(type(clicks.write), "save", step(plain_write))
            try:
                merge_latest(spark, table, second, "click_id", "update_time")
                done = True
            except InterruptedError:
                done = False
        seen.append(_state(spark, table))
        assert seen[-1] in (old, new)
        if done:
            seen.append("done")
        stop_at += 1
    assert stop_at > 5 and old in seen


def test_replaced_partitions_go_and_others_stay(spark):
    table = _table(spark)
    rows = spark.createDataFrame(ROWS, SCHEMA)
    versions.replace_partitions(spark, table, rows)
    versions.replace_partitions(spark, table, rows.where("click_id = 'c3'"), {("2021-09-03",)})
    assert _state(spark, table) == sorted([ROWS[0], ROWS[1], ROWS[3]])
    scan = spark.table(table).where("dt = '2021-09-01'")
    assert len(scan.inputFiles()) < len(spark.table(table).inputFiles())


def _small_files(spark):
    table = f"{job_database(spark, 'compaction_test')}.t"
    rows = spark.range(400).selectExpr("id", "nullif(id % 3, 0) AS n", "if(id % 7 = 0, '', 'x') AS s", "concat('d', id % 2) AS dt")
    create_table(spark, table, rows.schema, partition_by=["dt"])
    for part in range(5):
        rows.where(F.col("id") % 5 == part).coalesce(1).write.insertInto(table)
    rows.where("id < 9").selectExpr("id", "n", "s", "'single' AS dt").coalesce(1).write.insertInto(table)
    return table


def test_compaction_changes_files_and_no_rows(spark):
    table = _small_files(spark)
    before, single = _state(spark, table), [f for f in spark.table(table).inputFiles() if "single" in f]
    assert {p["dt"] for p in compaction.compact_partitions(spark, table)} == {"d0", "d1"}
    after = sorted(spark.table(table).inputFiles())
    assert _state(spark, table) == before and len(after) == 3 and single[0] in after
    assert compaction.compact_partitions(spark, table) == [] and sorted(spark.table(table).inputFiles()) == after


def test_compaction_fills_files_up_to_the_target(spark):
    table = _small_files(spark)
    size = max(r.size for r in compaction.files_of(spark, table).collect())
    before = _state(spark, table)
    compaction.compact_partitions(spark, table, 2 * size)
    counts = {r.dt: r["count"] for r in compaction.files_of(spark, table).groupBy("dt").count().collect()}
    assert _state(spark, table) == before and counts["single"] == 1 and 1 <= counts["d0"] <= 4


def test_compaction_stopped_between_days_keeps_every_day_whole(spark, monkeypatch):
    table = _small_files(spark)
    before, plain = _state(spark, table), type(spark).sql
    moved = []

    def stopping(self, text, *args, **kwargs):
        if "SET LOCATION" in text:
            moved.append(text)
            if len(moved) == 2:
                raise InterruptedError("stopped for the test")
        return plain(self, text, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", stopping)
        with pytest.raises(InterruptedError):
            compaction.compact_partitions(spark, table)
    spark.catalog.refreshTable(table)
    assert _state(spark, table) == before


def test_bucketed_tables_join_without_a_shuffle(spark):
    db = job_database(spark, "bucket_test")
    for name in ("a", "b"):
        store_bucketed(spark.range(1000).selectExpr("id % 300 AS k", f"id AS {name}"), f"{db}.{name}", ["k"], 4)
    joined = spark.table(f"{db}.a").hint("merge").join(spark.table(f"{db}.b"), "k")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == sum((1000 // 300 + (k < 100)) ** 2 for k in range(300))
    assert len(spark.table(f"{db}.a").inputFiles()) == 4


def test_a_changed_column_keeps_its_comment(spark):
    table = f"{job_database(spark, 'comment_test')}.t"
    spark.sql(f"CREATE TABLE {table} (a STRING COMMENT 'first', b STRING COMMENT 'second') USING parquet")
    maintenance.change_column(spark, table, "a", "n", LongType())
    assert [(f.name, f.metadata.get("comment")) for f in spark.table(table).schema] == [("n", "first"), ("b", "second")]


def test_a_partition_without_rows_is_listed(spark):
    table = f"{job_database(spark, 'census_test')}.t"
    spark.createDataFrame([(1, "x+y", "1"), (2, "x+y", "1")], "id int, p string, q string").write.partitionBy("p", "q").saveAsTable(table)
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (p = 'a b', q = '2')")
    assert set(map(tuple, inspection.partition_census(spark, table, {}).collect())) == {("x+y", "1", 2), ("a b", "2", 0)}
    assert [tuple(r) for r in inspection.partition_census(spark, table, {"q": "2"}).collect()] == [("a b", "2", 0)]
