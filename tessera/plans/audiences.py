"""Who to credit and who to reach: attribution, overlap, account history, retargeting, lookalikes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.asof import asof_join
from tessera.operators.intervals import snapshot_runs
from tessera.operators.joins import ANONYMOUS_PINS, identity_backfill
from tessera.operators.lookalike import resemblance
from tessera.operators.overlap import shared_members
from tessera.operators.relational import matched_keywords
from tessera.plans.campaigns import DEFAULT_SNAPSHOT
from tessera.plans.click_log import latest_click_per_id
from tessera.sources import warehouse

DAY = 86_400


def order_click_attribution(
    spark: SparkSession, folder: str, snapshot: str = DEFAULT_SNAPSHOT, window_days: int = 7
) -> DataFrame:
    """Orders and paid amount per ad plan, each paid line credited to its account's last click in the week before.

    Clicks of anonymous visitors belong to the accounts that the mapping
    snapshot gives them. Lines without such a click, guests' included, are
    counted under a NULL plan.
    """
    mapping = warehouse.id_map(spark, folder).where(F.col("dt") == snapshot).select("uuid", "pin").distinct()
    clicks = identity_backfill(
        latest_click_per_id(spark, folder).select("click_id", "ad_plan_id", "click_time", "pin", "user_id"),
        mapping, pin_col="pin", out_col="account",
    ).where(F.col("account") != "")
    paid = warehouse.sku_orders(spark, folder).where(F.col("ord_status") == "paid").select(
        "sale_ord_id", "sale_amount_cents", "sale_ord_time", F.nullif("user_log_acct", F.lit("")).alias("buyer")
    )
    credited = asof_join(
        paid, clicks, event_key="buyer", event_time="sale_ord_time", state_key="account", state_time="click_time",
        within=window_days * DAY, tie="click_id", carry="ad_plan_id",
    )
    return credited.groupBy("ad_plan_id").agg(
        F.count_distinct("sale_ord_id").alias("orders"),
        F.count("*").alias("lines"),
        F.coalesce(F.sum("sale_amount_cents"), F.lit(0)).cast("bigint").alias("paid_cents"),
    )


ORDER_CLICK_ATTRIBUTION_SQL = f"""
WITH latest AS (
  SELECT DISTINCT ON (click_id) * FROM ad_click_log ORDER BY click_id, update_time DESC
), clicks AS (
  SELECT click_id, ad_plan_id, click_time, pin AS account FROM latest WHERE pin NOT IN ('', 'nobody')
  UNION ALL
  SELECT c.click_id, c.ad_plan_id, c.click_time, m.pin
  FROM latest c JOIN uuid_pin_map m ON m.uuid = c.user_id AND m.dt = '{DEFAULT_SNAPSHOT}'
  WHERE c.pin IN ('', 'nobody') AND m.pin != ''
), sales AS (
  SELECT row_number() OVER () AS line, * FROM sku_orders WHERE ord_status = 'paid'
), credited AS (
  SELECT s.line, arg_max(c.ad_plan_id, (c.click_time, c.click_id)) AS ad_plan_id
  FROM sales s JOIN clicks c ON c.account = s.user_log_acct
   AND c.click_time BETWEEN s.sale_ord_time - {7 * DAY} AND s.sale_ord_time
  GROUP BY s.line
)
SELECT c.ad_plan_id, count(DISTINCT s.sale_ord_id) AS orders, count(*) AS lines,
       CAST(coalesce(sum(s.sale_amount_cents), 0) AS BIGINT) AS paid_cents
FROM sales s LEFT JOIN credited c USING (line) GROUP BY c.ad_plan_id
"""


def plan_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every two ad plans with a common visitor: visitors of each and of both, and the shared part of all."""
    seen = warehouse.impressions(spark, folder).where(F.col("user_id") != "")
    pairs = shared_members(seen, "ad_plan_id", "user_id")
    return pairs.select(
        F.col("a").alias("plan_a"), F.col("b").alias("plan_b"), F.col("members_a").alias("visitors_a"),
        F.col("members_b").alias("visitors_b"), "shared",
        (F.col("shared") / (F.col("members_a") + F.col("members_b") - F.col("shared"))).alias("overlap"),
    )


PLAN_AUDIENCE_OVERLAP_SQL = """
WITH seen AS (
  SELECT DISTINCT ad_plan_id AS plan, user_id FROM ad_impressions WHERE user_id != ''
), sizes AS (
  SELECT plan, count(*) AS visitors FROM seen GROUP BY plan
), pairs AS (
  SELECT a.plan AS plan_a, b.plan AS plan_b, count(*) AS shared
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.plan < b.plan GROUP BY a.plan, b.plan
)
SELECT plan_a, plan_b, a.visitors AS visitors_a, b.visitors AS visitors_b, shared,
       shared / (a.visitors + b.visitors - shared) AS overlap
FROM pairs JOIN sizes a ON a.plan = plan_a JOIN sizes b ON b.plan = plan_b
"""


def visitor_account_history(spark: SparkSession, folder: str) -> DataFrame:
    """From which to which snapshot each visitor had each account, a row for each unbroken run."""
    runs = snapshot_runs(warehouse.id_map(spark, folder).select("uuid", "pin", "dt"), "dt")
    return runs.select("uuid", "pin", F.col("first").alias("from_dt"), F.col("last").alias("to_dt"), "is_current")


VISITOR_ACCOUNT_HISTORY_SQL = """
WITH days AS (
  SELECT dt, row_number() OVER (ORDER BY dt) AS n FROM (SELECT DISTINCT dt FROM uuid_pin_map)
), runs AS (
  SELECT uuid, pin, dt, n - row_number() OVER (PARTITION BY uuid, pin ORDER BY dt) AS run
  FROM (SELECT DISTINCT uuid, pin, dt FROM uuid_pin_map) JOIN days USING (dt)
)
SELECT uuid, pin, min(dt) AS from_dt, max(dt) AS to_dt, max(dt) = (SELECT max(dt) FROM days) AS is_current
FROM runs GROUP BY uuid, pin, run
"""

# Bluetooth earphones, mechanical keyboard, cat food, a brand.
RETARGET_KEYWORDS = ("蓝牙耳机", "机械键盘", "猫粮", "Lumora")


def search_retarget_audience(
    spark: SparkSession, folder: str, keywords: Sequence[str] = RETARGET_KEYWORDS
) -> DataFrame:
    """Accounts that searched for a keyword and have not bought an item named so since their last search.

    Only the latest purchase of each account and keyword can tell, so both sides
    are reduced to one row for each before they are joined.
    """
    searched = (
        warehouse.searches(spark, folder).where(~F.col("user_pin").isin(*ANONYMOUS_PINS))
        .select("user_pin", "search_time", F.explode(matched_keywords("key_word", list(keywords))).alias("keyword"))
        .groupBy("keyword", "user_pin").agg(F.count("*").alias("searches"), F.max("search_time").alias("last_search"))
    )
    items = warehouse.sku_catalog(spark, folder).select(
        "item_sku_id", F.explode(matched_keywords("sku_name", list(keywords))).alias("keyword")
    )
    bought = (
        warehouse.sku_orders(spark, folder).where(F.col("ord_status") == "paid").join(items, "item_sku_id")
        .groupBy("keyword", F.col("user_log_acct").alias("user_pin")).agg(F.max("sale_ord_time").alias("last_bought"))
    )
    since = F.coalesce(F.col("last_bought") >= F.col("last_search"), F.lit(False))
    return searched.join(bought, ["keyword", "user_pin"], "left").where(~since).drop("last_bought")


SEARCH_RETARGET_AUDIENCE_SQL = f"""
WITH k AS (SELECT unnest([{", ".join(f"'{k}'" for k in RETARGET_KEYWORDS)}]) AS keyword),
searched AS (
  SELECT keyword, user_pin, count(*) AS searches, max(search_time) AS last_search
  FROM search_log JOIN k ON contains(key_word, keyword) WHERE user_pin NOT IN ('', 'nobody') GROUP BY keyword, user_pin
)
SELECT * FROM searched s WHERE NOT EXISTS (
  SELECT 1 FROM sku_orders o JOIN sku_catalog c USING (item_sku_id)
  WHERE o.user_log_acct = s.user_pin AND o.ord_status = 'paid' AND o.sale_ord_time >= s.last_search
    AND contains(c.sku_name, s.keyword)
)
"""


def account_traits(spark: SparkSession, folder: str, advertiser: str) -> DataFrame:
    """What is known of each account, one row for each ``trait``: tags, searches and clicks on other advertisers' ads.

    Clicks on the advertiser's own ads are left out. Its buyers have them by
    definition, so they would hide everything else.
    """
    tag = F.lower(F.trim("tag_name"))
    tags = (
        warehouse.pin_tags(spark, folder).groupBy(F.col("user_log_acct").alias("account"), tag.alias("trait"))
        .agg(F.max_by("tag_value", "update_time").alias("value")).where(F.col("value") == 1)
    )
    searched = warehouse.searches(spark, folder).select(
        F.col("user_pin").alias("account"), F.explode(F.split(F.lower("key_word"), r"\s+")).alias("trait")
    )
    clicked = warehouse.clicks(spark, folder).select(F.col("pin").alias("account"), F.trim("advertise_pin").alias("trait"))
    kinds = {"tag": tags, "search": searched, "click": clicked.where(F.col("trait") != advertiser)}
    traits = [
        rows.where(F.col("trait") != "").select("account", F.concat(F.lit(f"{kind}:"), "trait").alias("trait"))
        for kind, rows in kinds.items()
    ]
    return traits[0].union(traits[1]).union(traits[2]).where(~F.col("account").isin(*ANONYMOUS_PINS))


def lookalike_audience(
    spark: SparkSession, folder: str, advertiser: str = "agency-north-00", size: int = 10_000, window_days: int = 7
) -> DataFrame:
    """The ``size`` accounts that most resemble an advertiser's buyers without being among them, best first.

    A buyer has a paid order within ``window_days`` after a click on one of the
    advertiser's ads. Accounts that share nothing with the buyers are left out.
    """
    own = warehouse.clicks(spark, folder).where(F.trim("advertise_pin") == advertiser)
    paid = warehouse.sku_orders(spark, folder).where(F.col("ord_status") == "paid").select(
        F.col("user_log_acct").alias("account"), "sale_ord_time"
    ).distinct()
    buyers = asof_join(
        paid, own, event_key="account", event_time="sale_ord_time", state_key="pin", state_time="click_time",
        within=window_days * DAY, tie="click_id", carry="ad_plan_id",
    ).where(F.col("ad_plan_id").isNotNull())
    alike = resemblance(account_traits(spark, folder, advertiser), buyers, "account", "trait")
    return alike.where(F.col("score") > 0).orderBy(F.desc("score"), "account").limit(size)
