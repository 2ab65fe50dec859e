"""Click log jobs: de-duplication of re-sent clicks, click-through, layout.

Re-sent clicks share a ``click_id`` with a later ``update_time``. Picking
the latest version is a grouped ``max_by``, which Spark aggregates partially
on each task before the shuffle, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import DEFAULT_PATTERN, LOCAL_ZONE, text_to_epoch as _text_epoch
from tessera.operators.relational import distribute_sort
from tessera.sources import warehouse
from tessera.tables.maintenance import latest_per_key

CLICK_COLUMNS = (
    "click_id", "ad_plan_id", "advertise_pin", "advertiser_id", "advertiser_type",
    "ad_spread_type", "merchant_id", "k", "p", "user_id", "pin", "device_id",
    "device_type", "mobile_type", "media_name", "trade_type", "click_time",
    "update_time", "dt",
)


def latest_click_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every click (rows equal in id and update time are copies)."""
    return latest_per_key(warehouse.clicks(spark, folder).select(*CLICK_COLUMNS), "click_id", "update_time")


LATEST_CLICK_PER_ID_SQL = f"""
SELECT {", ".join(CLICK_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY update_time DESC) AS rn FROM ad_click_log
) WHERE rn = 1
"""


def click_through_by_plan_day(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks and click-through rate per ad plan and load day.

    Each side is reduced to one row per (plan, day) before the full outer
    join, so the join is between two small aggregates.
    """
    imps = warehouse.impressions(spark, folder).groupBy("ad_plan_id", "dt").agg(
        F.count_distinct("imp_id").alias("imps")
    )
    clicks = warehouse.clicks(spark, folder).groupBy("ad_plan_id", "dt").agg(
        F.count_distinct("click_id").alias("clicks")
    )
    joined = imps.join(clicks, ["ad_plan_id", "dt"], "full_outer")
    imp_n = F.coalesce(F.col("imps"), F.lit(0))
    click_n = F.coalesce(F.col("clicks"), F.lit(0))
    return joined.select(
        "ad_plan_id", "dt", imp_n.alias("imps"), click_n.alias("clicks"),
        F.try_divide(click_n.cast("double"), F.nullif(imp_n, F.lit(0))).alias("ctr"),
    )


CLICK_THROUGH_BY_PLAN_DAY_SQL = """
WITH i AS (SELECT ad_plan_id, dt, count(DISTINCT imp_id) AS imps FROM ad_impressions GROUP BY ALL),
     c AS (SELECT ad_plan_id, dt, count(DISTINCT click_id) AS clicks FROM ad_click_log GROUP BY ALL)
SELECT coalesce(i.ad_plan_id, c.ad_plan_id) AS ad_plan_id, coalesce(i.dt, c.dt) AS dt,
       coalesce(imps, 0) AS imps, coalesce(clicks, 0) AS clicks,
       CASE WHEN coalesce(imps, 0) = 0 THEN NULL ELSE coalesce(clicks, 0)::DOUBLE / imps END AS ctr
FROM i FULL OUTER JOIN c ON i.ad_plan_id = c.ad_plan_id AND i.dt = c.dt
"""


def latest_device_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per (account, device type): the most recently updated click, ties by click id."""
    clicks = warehouse.clicks(spark, folder).where(F.length("pin") > 0)
    order = F.struct(F.col("update_time"), F.col("click_id"))
    row = F.struct("device_id", "click_id", "update_time")
    latest = clicks.groupBy("pin", "device_type").agg(F.max_by(row, order).alias("__row"))
    return latest.select(
        "pin", "device_type", "__row.device_id", "__row.click_id", "__row.update_time"
    )


LATEST_DEVICE_PER_ACCOUNT_SQL = """
SELECT pin, device_type, device_id, click_id, update_time FROM (
  SELECT *, row_number() OVER (PARTITION BY pin, device_type ORDER BY update_time DESC, click_id DESC) AS rn
  FROM ad_click_log WHERE length(pin) > 0
) WHERE rn = 1
"""


def reach_by_device_type(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated visitors who clicked and exact click rows per ad plan and device type.

    Device types are compared without outer spaces and case; blank ones are
    NULL. The estimate's relative standard deviation is ``rsd``; its sketches
    are merged across tasks, so visitor ids are not shuffled.
    """
    device = F.nullif(F.lower(F.trim("device_type")), F.lit(""))
    visitor = F.when(F.col("user_id") != "", F.col("user_id"))
    return warehouse.clicks(spark, folder).groupBy("ad_plan_id", device.alias("device_type")).agg(
        F.approx_count_distinct(visitor, rsd).alias("reach_est"), F.count(F.lit(1)).alias("rows")
    )


def text_to_epoch(
    spark: SparkSession, folder: str, zone: str = LOCAL_ZONE, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Click update-time text read as wall-clock time in ``zone``, to epoch seconds."""
    return warehouse.clicks(spark, folder).select(
        "click_id", "update_time", _text_epoch("update_time", zone, pattern).alias("update_epoch")
    )


TEXT_TO_EPOCH_SQL = """
SELECT click_id, update_time,
       CAST(epoch(timezone('Asia/Shanghai', try_strptime(update_time, '%Y-%m-%d %H:%M:%S'))) AS BIGINT) AS update_epoch
FROM ad_click_log
"""


def distribute_sort_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks hash-distributed by (advertiser, plan), each partition sorted locally."""
    clicks = warehouse.clicks(spark, folder).select("advertiser_id", "ad_plan_id", "click_id", "click_time")
    return distribute_sort(
        clicks, ["advertiser_id", "ad_plan_id"], ["advertiser_id", "ad_plan_id", "click_time"],
        part_col="part_id", pos_col="pos",
    )
