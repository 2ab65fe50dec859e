"""What leads to purchases: paths of touches before an order, and what a campaign adds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.joins import ANONYMOUS_PINS, has_at_most
from tessera.plans.campaigns import DEFAULT_SNAPSHOT, IMPRESSION_FREQUENCY_SQL, impression_frequency
from tessera.sources import warehouse

DAY = 86_400
# Touches at the same second stand in this order.
TOUCHES = ("view", "click", "search")


def touch_runs(touches: DataFrame, window: int) -> DataFrame:
    """Neighbouring touches of one kind as one row, cut where a new slot of ``window`` seconds begins.

    Takes ``account``, ``at`` and ``kind``. A span of ``window`` seconds always
    ends in the slot after the one it starts in. So it holds a touch of a run in
    the first slot if the run ends late enough, and of one in the second slot if
    the run starts early enough: single touches needn't be kept.
    """
    in_order = Window.partitionBy("account", "slot").orderBy("at", "kind")
    return (
        touches.distinct().withColumn("slot", F.floor(F.col("at") / window))
        .withColumn("turns", F.coalesce(F.col("kind") != F.lag("kind").over(in_order), F.lit(True)).cast("long"))
        .withColumn("run", F.sum("turns").over(in_order))
        .groupBy("account", "slot", "run", "kind").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )


def conversion_paths(spark: SparkSession, folder: str, window_days: int = 7) -> DataFrame:
    """Which sequences of ad views, clicks and searches lead up to paid orders, with their number and amount.

    A path holds what the order's account did in the days before, repeated
    touches of one kind as one. Orders without any have the path ''.
    """
    window = window_days * DAY
    orders = (
        warehouse.sku_orders(spark, folder)
        .where((F.col("ord_status") == "paid") & ~F.col("user_log_acct").isin(*ANONYMOUS_PINS))
        .groupBy("sale_ord_id", F.col("user_log_acct").alias("account"), F.col("sale_ord_time").alias("ordered"))
        .agg(F.coalesce(F.sum("sale_amount_cents"), F.lit(0)).alias("cents"))
    )
    moments = orders.select("account", "ordered").distinct()

    def touched(rows: DataFrame, account: str, at: str, kind: str) -> DataFrame:
        return rows.select(F.col(account).alias("account"), F.col(at).alias("at"), F.lit(TOUCHES.index(kind)).alias("kind"))

    touches = (
        touched(warehouse.impressions(spark, folder), "user_pin", "impress_time", "view")
        .unionByName(touched(warehouse.clicks(spark, folder), "pin", "click_time", "click"))
        .unionByName(touched(warehouse.searches(spark, folder), "user_pin", "search_time", "search"))
        .join(moments.select("account").distinct(), "account", "left_semi")
    )
    slot = F.floor(F.col("ordered") / window)
    near = moments.withColumn("slot", F.explode(F.array(slot - 1, slot))).join(touch_runs(touches, window), ["account", "slot"])
    held = (F.col("first") <= F.col("ordered")) & (F.col("last") >= F.col("ordered") - window)
    steps = near.where(held).groupBy("account", "ordered").agg(
        F.sort_array(F.collect_list(F.struct("slot", "run", "kind"))).kind.alias("kinds")
    )
    turns = F.filter("kinds", lambda kind, i: (i == 0) | (kind != F.get("kinds", i - 1)))
    names = F.array(*map(F.lit, TOUCHES))
    paths = steps.select("account", "ordered", F.array_join(F.transform(turns, lambda k: F.get(names, k)), " > ").alias("path"))
    return orders.join(paths, ["account", "ordered"], "left").groupBy(F.coalesce("path", F.lit("")).alias("path")).agg(
        F.count("*").alias("orders"), F.count_distinct("account").alias("accounts"), F.sum("cents").alias("paid_cents")
    )


CONVERSION_PATHS_SQL = f"""
WITH orders AS (
  SELECT sale_ord_id, user_log_acct AS account, sale_ord_time AS t, coalesce(sum(sale_amount_cents), 0) AS cents
  FROM sku_orders WHERE ord_status = 'paid' AND user_log_acct NOT IN ('', 'nobody') GROUP BY ALL
), touches AS (
  SELECT user_pin AS account, impress_time AS moment, 0 AS k, 'view' AS kind FROM ad_impressions
  UNION SELECT pin, click_time, 1, 'click' FROM ad_click_log
  UNION SELECT user_pin, search_time, 2, 'search' FROM search_log
), steps AS (
  SELECT o.sale_ord_id, o.account, o.t, x.moment, x.k, x.kind,
         lag(x.k) OVER (PARTITION BY o.sale_ord_id, o.account, o.t ORDER BY x.moment, x.k) AS before
  FROM orders o JOIN touches x ON x.account = o.account AND x.moment BETWEEN o.t - {7 * DAY} AND o.t
), paths AS (
  SELECT sale_ord_id, account, t, string_agg(kind, ' > ' ORDER BY moment, k) AS path
  FROM steps WHERE before IS DISTINCT FROM k GROUP BY ALL
)
SELECT coalesce(path, '') AS path, count(*) AS orders, count(DISTINCT account) AS accounts,
       CAST(sum(cents) AS BIGINT) AS paid_cents
FROM orders LEFT JOIN paths USING (sale_ord_id, account, t) GROUP BY 1
"""


def campaign_purchase_lift(spark: SparkSession, folder: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """How much more often accounts that saw a campaign bought during it than those that didn't.

    Earlier buyers are compared among themselves, because they buy more often
    anyway. Only accounts with a purchase or a view are looked at one by one;
    the others, all alike, are counted as what is left of the population.
    """
    accounts = (
        warehouse.id_map(spark, folder).where((F.col("dt") == snapshot) & ~F.col("pin").isin(*ANONYMOUS_PINS))
        .select(F.col("pin").alias("account")).distinct()
    )
    campaigns = warehouse.campaign_routes(spark, folder).groupBy("campaign").agg(
        F.min("dt_from").alias("begins"), F.max("dt_to").alias("ends")
    )
    days = (
        warehouse.sku_orders(spark, folder).where(F.col("ord_status") == "paid")
        .select(F.col("user_log_acct").alias("account"), F.col("sale_ord_dt").alias("day")).distinct()
        .join(accounts, "account", "left_semi")
    )
    runs = F.broadcast(campaigns) if has_at_most(campaigns, 10_000) else campaigns
    bought = days.join(runs, F.col("day") <= F.col("ends")).groupBy("campaign", "account").agg(
        F.bool_or(F.col("day") < F.col("begins")).alias("prior_buyer"),
        F.bool_or(F.col("day") >= F.col("begins")).alias("buys"),
    )
    saw = impression_frequency(spark, folder, snapshot).select(
        "campaign", F.col("user_pin").alias("account"), F.lit(True).alias("saw")
    ).join(accounts, "account", "left_semi")

    def is_true(name: str):
        return F.coalesce(name, F.lit(False))

    active = bought.join(saw, ["campaign", "account"], "full").groupBy("campaign", is_true("prior_buyer").alias("prior_buyer")).agg(
        F.count_if(is_true("saw")).alias("exposed"), F.count_if(is_true("saw") & is_true("buys")).alias("exposed_buyers"),
        F.count_if(~is_true("saw")).alias("control"), F.count_if(~is_true("saw") & is_true("buys")).alias("control_buyers"),
    )
    listed = active.groupBy("campaign").agg(F.sum(F.col("exposed") + F.col("control")).alias("listed"))
    passive = campaigns.join(listed, "campaign", "left").select(
        "campaign", F.lit(False).alias("prior_buyer"),
        (F.lit(accounts.count()) - F.coalesce("listed", F.lit(0))).alias("control"),
    )
    counts = ("exposed", "exposed_buyers", "control", "control_buyers")
    rates = F.try_divide("exposed_buyers", "exposed"), F.try_divide("control_buyers", "control")
    return (
        active.unionByName(passive, allowMissingColumns=True).groupBy("campaign", "prior_buyer")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
        .where(F.col("exposed") + F.col("control") > 0)
        .select("campaign", "prior_buyer", *counts, (F.try_divide(*rates) - 1).alias("lift"))
    )


CAMPAIGN_PURCHASE_LIFT_SQL = f"""
WITH people AS (
  SELECT DISTINCT pin FROM uuid_pin_map WHERE dt = '{DEFAULT_SNAPSHOT}' AND pin NOT IN ('', 'nobody')
), runs AS (
  SELECT campaign, min(dt_from) AS begins, max(dt_to) AS ends FROM campaign_routes GROUP BY campaign
), seen AS ({IMPRESSION_FREQUENCY_SQL}), paid AS (
  SELECT DISTINCT user_log_acct AS pin, sale_ord_dt AS day FROM sku_orders WHERE ord_status = 'paid'
), each AS (
  SELECT r.campaign, p.pin, coalesce(bool_or(d.day < r.begins), false) AS prior_buyer,
         coalesce(bool_or(d.day BETWEEN r.begins AND r.ends), false) AS buys
  FROM runs r CROSS JOIN people p LEFT JOIN paid d ON d.pin = p.pin GROUP BY r.campaign, p.pin
), flagged AS (
  SELECT e.*, s.user_pin IS NOT NULL AS saw FROM each e LEFT JOIN seen s ON s.campaign = e.campaign AND s.user_pin = e.pin
), counted AS (
  SELECT campaign, prior_buyer, count(*) FILTER (saw) AS exposed, count(*) FILTER (saw AND buys) AS exposed_buyers,
         count(*) FILTER (NOT saw) AS control, count(*) FILTER (NOT saw AND buys) AS control_buyers
  FROM flagged GROUP BY campaign, prior_buyer
)
SELECT *, (exposed_buyers / nullif(exposed, 0)) / nullif(control_buyers / nullif(control, 0), 0) - 1 AS lift FROM counted
"""
