"""Per-cookie window analytics over daily page views.

Every job keeps the input's rows (repeats included) and adds one windowed
value. A cookie's partition holds at most one row per day and its repeats, so
each window group is small and bounded by the calendar, whatever the table
size; the rows of all cookies spread over the cluster by cookie.

Orderings that leave ties open get a tiebreaker only where the answer would
otherwise depend on it (tiles, first values, ROWS frames); RANGE frames and
ranks are left without one, because a tiebreaker changes their answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources import warehouse

COLUMNS = ("cookieid", "createtime", "pv")


def _by_day() -> Window:
    """Days in order within a cookie; repeated rows are identical, so their order is moot."""
    return Window.partitionBy("cookieid").orderBy("createtime")


def _pv(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.cookie_pv(spark, folder).select(*COLUMNS)


def cookie_pv_ntile(spark: SparkSession, folder: str, tiles: int = 3) -> DataFrame:
    """Split each cookie's rows into near-equal tiles by descending page views."""
    order = Window.partitionBy("cookieid").orderBy(
        F.col("pv").desc_nulls_last(), F.col("createtime").asc()
    )
    return _pv(spark, folder).withColumn("tile", F.ntile(tiles).over(order))


def cookie_top_tile(spark: SparkSession, folder: str, tile: int = 1) -> DataFrame:
    """The rows of one tile (the top third by default) of each cookie."""
    return cookie_pv_ntile(spark, folder).where(F.col("tile") == tile).select(*COLUMNS)


def cookie_first_value(spark: SparkSession, folder: str) -> DataFrame:
    """The day of the cookie's lowest page-view count (NULL first) on every row."""
    order = Window.partitionBy("cookieid").orderBy(
        F.col("pv").asc_nulls_first(), F.col("createtime").asc()
    )
    return _pv(spark, folder).withColumn(
        "first_createtime", F.first_value(F.col("createtime")).over(order)
    )


def cookie_first_createtime(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cookie with the day of its lowest page-view count.

    The first row in (pv NULL first, day) order is the minimum of that struct,
    so a grouped ``min_by`` replaces the window-then-distinct of SQL and is
    computed partially before the shuffle.
    """
    key = F.struct(
        F.col("pv").isNotNull().alias("has_pv"), F.col("pv").alias("pv"), F.col("createtime").alias("day")
    )
    return (
        _pv(spark, folder)
        .groupBy("cookieid")
        .agg(F.min_by(F.col("createtime"), key).alias("first_createtime"))
    )


def cookie_last_value(spark: SparkSession, folder: str) -> DataFrame:
    """The last day so far in ascending page-view order; tied rows share it.

    The default frame (RANGE up to the current row) takes in every row tied on
    pv, so the value is the latest day among the row's ties.
    """
    peers = Window.partitionBy("cookieid", "pv")
    return _pv(spark, folder).withColumn("last_createtime", F.max("createtime").over(peers))


def cookie_trailing_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Sum over the current row and the three before it, by day."""
    return _pv(spark, folder).withColumn("pv4", F.sum("pv").over(_by_day().rowsBetween(-3, 0)))


def cookie_sliding_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Sum from three rows before to one row after, by day."""
    return _pv(spark, folder).withColumn("pv5", F.sum("pv").over(_by_day().rowsBetween(-3, 1)))


def cookie_remaining_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Sum over the current row and every later row of the cookie.

    Computed as a running sum in reversed order, which Spark evaluates in one
    pass instead of re-scanning the rest of the group for each row.
    """
    reversed_days = Window.partitionBy("cookieid").orderBy(F.col("createtime").desc())
    frame = reversed_days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _pv(spark, folder).withColumn("pv6", F.sum("pv").over(frame))


def cookie_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running mean, count, minimum and maximum of pv up to the current row."""
    frame = _by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _pv(spark, folder).select(
        *COLUMNS,
        F.avg("pv").over(frame).alias("avg_pv"),
        F.count("pv").over(frame).alias("cnt_pv"),
        F.min("pv").over(frame).alias("min_pv"),
        F.max("pv").over(frame).alias("max_pv"),
    )


NAMED_WINDOW_SQL = """
SELECT cookieid, createtime, pv, sum(pv) OVER w AS pv3
FROM {pv}
WINDOW w AS (PARTITION BY cookieid ORDER BY createtime ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def named_window_three_day_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Sum over the current row and the two before it, through a SQL ``WINDOW`` clause."""
    return spark.sql(NAMED_WINDOW_SQL, pv=_pv(spark, folder))


COOKIE_PV_NTILE_SQL = """
SELECT cookieid, createtime, pv,
       CAST(ntile(3) OVER (PARTITION BY cookieid ORDER BY pv DESC NULLS LAST, createtime) AS INTEGER) AS tile
FROM cookie_daily_pv
"""

COOKIE_TOP_TILE_SQL = f"""
SELECT cookieid, createtime, pv FROM ({COOKIE_PV_NTILE_SQL}) WHERE tile = 1
"""

COOKIE_FIRST_VALUE_SQL = """
SELECT cookieid, createtime, pv,
       first_value(createtime) OVER (PARTITION BY cookieid ORDER BY pv ASC NULLS FIRST, createtime) AS first_createtime
FROM cookie_daily_pv
"""

COOKIE_FIRST_CREATETIME_SQL = f"""
SELECT DISTINCT cookieid, first_createtime FROM ({COOKIE_FIRST_VALUE_SQL})
"""

COOKIE_LAST_VALUE_SQL = """
SELECT a.cookieid, a.createtime, a.pv,
       (SELECT max(b.createtime) FROM cookie_daily_pv b
        WHERE b.cookieid = a.cookieid AND b.pv IS NOT DISTINCT FROM a.pv) AS last_createtime
FROM cookie_daily_pv a
"""

COOKIE_TRAILING_PV_SQL = """
SELECT cookieid, createtime, pv,
       CAST(sum(pv) OVER (PARTITION BY cookieid ORDER BY createtime ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS BIGINT) AS pv4
FROM cookie_daily_pv
"""

COOKIE_SLIDING_PV_SQL = """
SELECT cookieid, createtime, pv,
       CAST(sum(pv) OVER (PARTITION BY cookieid ORDER BY createtime ROWS BETWEEN 3 PRECEDING AND 1 FOLLOWING) AS BIGINT) AS pv5
FROM cookie_daily_pv
"""

COOKIE_REMAINING_PV_SQL = """
SELECT cookieid, createtime, pv,
       CAST(sum(pv) OVER (PARTITION BY cookieid ORDER BY createtime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS BIGINT) AS pv6
FROM cookie_daily_pv
"""

COOKIE_WINDOW_STATS_SQL = """
SELECT cookieid, createtime, pv,
       avg(pv) OVER w AS avg_pv, count(pv) OVER w AS cnt_pv, min(pv) OVER w AS min_pv, max(pv) OVER w AS max_pv
FROM cookie_daily_pv
WINDOW w AS (PARTITION BY cookieid ORDER BY createtime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

NAMED_WINDOW_THREE_DAY_PV_SQL = """
SELECT cookieid, createtime, pv, CAST(sum(pv) OVER w AS BIGINT) AS pv3
FROM cookie_daily_pv
WINDOW w AS (PARTITION BY cookieid ORDER BY createtime ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
