"""Small hand-made cases for ties, NULLs, malformed text and overwrites.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tessera.functions.time import epoch_to_text, text_to_epoch
from tessera.operators.joins import identity_backfill
from tessera.operators.relational import UnboundedScanError, any_keyword, partition_range, select_except
from tessera.plans import accounts, cookie_windows, impression_log
from tessera.session import job_database, job_folder
from tessera.sinks.export import UnsafeValueError, export_delimited
from tessera.sinks.tables import create_table, overwrite_dynamic_partitions, overwrite_static_partition
from tessera.sources.delimited import parse_lines
from tessera.tables import maintenance


def _folder_with(spark, **tables):
    folder = job_folder(spark, "golden")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_identity_backfill_drops_and_multiplies(spark):
    facts = spark.createDataFrame(
        [("i1", "u1", "p1"), ("i1", "u1", "p1"), ("i2", "u1", ""), ("i3", "u2", "nobody"),
         ("i4", "u3", ""), ("i5", "u1", None)],
        "imp_id string, user_id string, user_pin string",
    )
    mapping = spark.createDataFrame(
        [("u1", "p1"), ("u1", "p1"), ("u2", "p2"), ("u2", "p3")], "uuid string, pin string"
    )
    out = identity_backfill(facts, mapping, out_col="pin")
    counts = {r.pin: r.n for r in out.groupBy("pin").agg(F.count_distinct("imp_id").alias("n")).collect()}
    assert counts == {"p1": 2, "p2": 1, "p3": 1}


def test_cookie_frames_on_ties(spark):
    days = ["2021-09-01", "2021-09-02", "2021-09-03", "2021-09-04"]
    pv = spark.createDataFrame([("c", d, v) for d, v in zip(days, [5, 3, 3, 1])], "cookieid string, createtime string, pv bigint")
    folder = _folder_with(spark, cookie_daily_pv=pv)

    def by_day(job, col):
        return [r[col] for r in job(spark, folder).orderBy("createtime").collect()]

    assert by_day(cookie_windows.cookie_trailing_pv, "pv4") == [5, 8, 11, 12]
    assert by_day(cookie_windows.cookie_sliding_pv, "pv5") == [8, 11, 12, 12]
    assert by_day(cookie_windows.cookie_remaining_pv, "pv6") == [12, 7, 4, 1]
    assert by_day(cookie_windows.named_window_three_day_pv, "pv3") == [5, 8, 11, 7]
    tiles = {r.createtime: r.tile for r in cookie_windows.cookie_pv_ntile(spark, folder).collect()}
    assert [tiles[d] for d in days] == [1, 1, 2, 3]
    last = {r.createtime: r.last_createtime for r in cookie_windows.cookie_last_value(spark, folder).collect()}
    assert last["2021-09-02"] == last["2021-09-03"] == "2021-09-03"


def test_cookie_nulls(spark):
    pv = spark.createDataFrame(
        [("c", "2021-09-01", None), ("c", "2021-09-02", 4), ("d", "2021-09-01", None)],
        "cookieid string, createtime string, pv bigint",
    )
    folder = _folder_with(spark, cookie_daily_pv=pv)
    first = {r.cookieid: r.first_createtime for r in cookie_windows.cookie_first_createtime(spark, folder).collect()}
    assert first == {"c": "2021-09-01", "d": "2021-09-01"}
    stats = {(r.cookieid, r.createtime): r for r in cookie_windows.cookie_window_stats(spark, folder).collect()}
    assert stats[("d", "2021-09-01")].cnt_pv == 0 and stats[("d", "2021-09-01")].avg_pv is None
    assert stats[("c", "2021-09-02")].avg_pv == 4.0


def test_delimited_lines(spark):
    lines = spark.createDataFrame([("1\t\\N",), ("2\t",), ("zz\t\"q",), ("4",), ("5\ta\textra",), (" 7\tx",)], "line string")
    out = [tuple(r) for r in parse_lines(lines, spark.createDataFrame([], "a int, b string").schema).collect()]
    assert out == [(1, None), (2, ""), (None, '"q'), (4, None), (5, "a"), (None, "x")]


def test_epochs_in_zones(spark):
    df = spark.createDataFrame([("2009-03-20 11:30:01",), ("2009/03/20 11:30:01",), ("2021-02-30 00:00:00",)], "t string")
    got = df.select(
        text_to_epoch("t", "America/Los_Angeles").alias("la"), text_to_epoch("t", "UTC").alias("utc"),
        text_to_epoch("t", "Asia/Shanghai").alias("sh"),
    ).collect()
    assert tuple(got[0]) == (1237573801, 1237548601, 1237519801)
    assert tuple(got[1]) == (None, None, None) and tuple(got[2]) == (None, None, None)
    back = spark.createDataFrame([(1237519801,)], "s long").select(epoch_to_text("s", "Asia/Shanghai").alias("x"))
    assert back.first().x == "2009-03-20 11:30:01"
    custom = spark.createDataFrame([(1237519801,)], "s long").select(epoch_to_text("s", "Asia/Shanghai", "yyyyMMdd HH").alias("x"))
    assert custom.first().x == "20090320 11"


def test_epoch_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(1630680135,)], "s long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        answers = set()
        for zone in ("UTC", "America/Los_Angeles", "Asia/Shanghai"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            answers.add(df.select(epoch_to_text("s")).first()[0])
        assert answers == {"2021-09-03 22:42:15"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_column_exclusion_regex(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "aa int, bb int, aax int, c int")
    assert select_except(df, ["aa", "bb"]).columns == ["aax", "c"]
    assert select_except(df, ["AA"]).columns == ["bb", "aax", "c"]


def test_keywords_are_literal(spark):
    df = spark.createDataFrame([("a|b",), ("ab",), (None,), ("",), ("LUMORA",)], "k string")
    hits = [r.k for r in df.where(any_keyword("k", ["a|b", "Lumora"])).collect()]
    assert hits == ["a|b"]


def test_grouping_ids(spark):
    imps = spark.createDataFrame(
        [("rtb", "1", "u1"), ("rtb", None, "u2"), ("site", "0", "")],
        "pt string, is_bill string, user_id string",
    )
    folder = _folder_with(spark, ad_impressions=imps)
    assert sorted({r.gid for r in impression_log.dimension_rollup(spark, folder).collect()}) == [0, 1, 3]
    cube = [r.gid for r in impression_log.dimension_cube(spark, folder).collect()]
    assert cube == sorted(cube) and set(cube) == {0, 1, 2, 3}
    real_null = [r for r in impression_log.dimension_rollup(spark, folder).collect() if r.gid == 0 and r.is_bill is None]
    assert len(real_null) == 1 and real_null[0].visitors == 1


def test_long_to_wide(spark):
    tags = spark.createDataFrame(
        [("x", "b", 1, dt.datetime(2021, 1, 1)), ("x", "a", 1, dt.datetime(2021, 1, 1)),
         ("x", "b", 0, dt.datetime(2021, 1, 2)), ("x", None, 1, dt.datetime(2021, 1, 1)),
         ("y", "a", 1, dt.datetime(2021, 1, 1))],
        "user_log_acct string, tag_name string, tag_value smallint, update_time timestamp_ntz",
    )
    folder = _folder_with(spark, pin_tags=tags)
    wide = {r.user_log_acct: (r.tag_0, r.tag_1) for r in accounts.long_to_wide_tags(spark, folder).collect()}
    assert wide == {"x": ("a", "b"), "y": ("a", None)}


def test_overwrites_keep_other_partitions(spark):
    db = job_database(spark, "golden_overwrite")
    table = f"{db}.t"
    seed = spark.createDataFrame([(1, "x", "d1"), (2, "", "d2"), (3, None, "d3")], "a int, b string, d string")
    create_table(spark, table, seed.schema, partition_by=["d"])
    seed.write.insertInto(table)
    overwrite_dynamic_partitions(spark.createDataFrame([(9, "n", "d1")], seed.schema), table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(2, "", "d2"), (3, None, "d3"), (9, "n", "d1")]
    overwrite_static_partition(spark.createDataFrame([], "a int, b string"), table, {"d": "d2"})
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(3, None, "d3"), (9, "n", "d1")]
    maintenance.delete_by_rewrite(spark, table, F.col("b") != "")
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(9, "n", "d1")]


def test_change_column_refuses_lossy_cast(spark):
    table = f"{job_database(spark, 'golden_change')}.t"
    spark.createDataFrame([("1", "a"), ("x", "b"), (None, "c")], "f string, g string").write.saveAsTable(table)
    with pytest.raises(maintenance.CastFailuresError):
        maintenance.change_column(spark, table, "f", "f_int", IntegerType())
    assert spark.table(table).columns == ["f", "g"]


def test_export_rejects_delimiters(spark):
    df = spark.createDataFrame([("a,b", "c")], "x string, y string")
    with pytest.raises(UnsafeValueError):
        export_delimited(df, job_folder(spark, "golden_export"))


def test_strict_partition_scan(spark):
    df = spark.createDataFrame([("2021-09-01",)], "dt string")
    with pytest.raises(UnboundedScanError):
        partition_range(df, "dt", None, None)
    assert partition_range(df, "dt", None, None, strict=False).count() == 1
