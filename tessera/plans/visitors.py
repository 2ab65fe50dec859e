"""Who a visitor is and how they behave: identity groups, peaks of activity, visits, response to repeated views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.groups import linked_groups
from tessera.operators.joins import ANONYMOUS_PINS
from tessera.operators.sessions import sessions
from tessera.operators.spans import busiest_span
from tessera.plans.click_log import latest_click_per_id
from tessera.session import job_database, settings
from tessera.sinks.tables import store_bucketed
from tessera.sources import warehouse

# Strangers share the all-zero visitor id.
NO_VISITOR = ("", "0" * 32)


def identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors and accounts that any chain of mappings ties together, so that a person is counted once.

    A visitor without an account is a group by itself.
    """
    mapped = warehouse.id_map(spark, folder).where(~F.col("uuid").isin(*NO_VISITOR)).select("uuid", "pin").distinct()
    # The leading digit keeps visitors and accounts apart and puts visitors first.
    visitor, account = F.concat(F.lit("0"), "uuid"), F.concat(F.lit("1"), "pin")
    links = mapped.where(~F.col("pin").isin(*ANONYMOUS_PINS)).select(visitor.alias("visitor"), account.alias("account"))
    linked = linked_groups(links, "visitor", "account")
    members = (
        mapped.select(visitor.alias("member")).distinct().join(linked, "member", "full")
        .withColumn("group", F.coalesce("group", "member"))
    )
    is_visitor = F.col("member").startswith("0")
    sizes = members.groupBy("group").agg(
        F.count_if(is_visitor).alias("visitors"), F.count_if(~is_visitor).alias("accounts")
    )
    return members.join(sizes, "group").select(
        F.when(is_visitor, "visitor").otherwise("account").alias("kind"),
        F.expr("substr(member, 2)").alias("id"), F.expr("substr(`group`, 2)").alias("group_id"), "visitors", "accounts",
    )


def visitor_peak_activity(spark: SparkSession, folder: str, span: int = 600) -> DataFrame:
    """Each visitor's most ad views and most clicks within ``span`` seconds, to tell robots from people."""
    views = warehouse.impressions(spark, folder).select("imp_id", "user_id", F.col("impress_time").alias("at")).distinct()
    clicks = latest_click_per_id(spark, folder).select("user_id", F.col("click_time").alias("at"))
    events = views.select("user_id", "at", F.lit("view").alias("kind")).unionByName(
        clicks.withColumn("kind", F.lit("click"))
    )
    peaks = busiest_span(events.where(F.col("user_id") != ""), ["user_id", "kind"], "at", span)

    def peak(kind: str):
        return F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("peak"))), F.lit(0))

    return peaks.groupBy("user_id").agg(peak("view").alias("peak_views"), peak("click").alias("peak_clicks"))


VISITOR_PEAK_ACTIVITY_SQL = """
WITH views AS (
  SELECT DISTINCT imp_id AS id, user_id, impress_time AS t FROM ad_impressions WHERE user_id != ''
), clicks AS (
  SELECT click_id AS id, user_id, click_time AS t
  FROM (SELECT DISTINCT ON (click_id) * FROM ad_click_log ORDER BY click_id, update_time DESC) WHERE user_id != ''
), v AS (
  SELECT user_id, max(n) AS peak FROM (
    SELECT user_id, count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN CURRENT ROW AND 599 FOLLOWING) AS n
    FROM views) GROUP BY user_id
), c AS (
  SELECT user_id, max(n) AS peak FROM (
    SELECT user_id, count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN CURRENT ROW AND 599 FOLLOWING) AS n
    FROM clicks) GROUP BY user_id
)
SELECT user_id, coalesce(v.peak, 0) AS peak_views, coalesce(c.peak, 0) AS peak_clicks FROM v FULL JOIN c USING (user_id)
"""


def store_by_visitor(spark: SparkSession, folder: str, database: str, buckets: int) -> tuple[str, str]:
    """Store distinct views and clicks of known visitors in tables bucketed by visitor; returns their names."""
    known = ~F.col("user_id").isin(*NO_VISITOR)
    views = warehouse.impressions(spark, folder).where(known).select("user_id", "ad_plan_id", "imp_id", "impress_time")
    clicks = warehouse.clicks(spark, folder).where(known).select("user_id", "ad_plan_id", "click_time")
    names = f"{database}.views_by_visitor", f"{database}.clicks_by_visitor"
    for rows, name in zip((views, clicks), names):
        store_bucketed(rows.distinct(), name, ["user_id"], buckets)
    return names


def first_responses(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """For each visitor and ad plan the views up to the first click, as ``exposure``, and whether there is one.

    Without a click since the first view, ``exposure`` is the number of all views.
    """
    key = ["user_id", "ad_plan_id"]
    start = views.groupBy(*key).agg(F.min("impress_time").alias("first_view"))
    answer = (
        clicks.join(start, key).where(F.col("click_time") >= F.col("first_view"))
        .groupBy(*key).agg(F.min("click_time").alias("first_click"))
    )
    before = F.coalesce(F.col("impress_time") <= F.col("first_click"), F.lit(True))
    return views.join(answer, key, "left").groupBy(*key).agg(
        F.count_if(before).alias("exposure"), F.max("first_click").isNotNull().alias("clicked")
    )


def exposure_click_response(spark: SparkSession, folder: str, buckets: int = 64) -> DataFrame:
    """How many visitors had a first, second, third ... view of a plan, and how many of them then clicked first.

    Both logs are stored by visitor, in ``buckets`` parts that should grow with
    them; joins and counts by visitor then need no shuffle.
    """
    database = job_database(spark, "exposure_click_response")
    views, clicks = map(spark.table, store_by_visitor(spark, folder, database, buckets))
    ends = f"{database}.last_exposures"
    # Tables bucketed by visitor can be joined by visitor and plan where they lie.
    with settings(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}):
        first_responses(views, clicks).groupBy("ad_plan_id", "exposure").agg(
            F.count("*").alias("ended"), F.count_if("clicked").alias("clicked")
        ).write.saveAsTable(ends)

    exposures = spark.table(ends).groupBy("ad_plan_id").agg(F.max("exposure").alias("most")).select(
        "ad_plan_id", F.explode(F.sequence(F.lit(1).cast("bigint"), "most")).alias("exposure")
    )
    # One row for each exposure of a plan: small, whatever the log's size.
    onward = Window.partitionBy("ad_plan_id").orderBy("exposure").rowsBetween(0, Window.unboundedFollowing)
    counted = exposures.join(spark.table(ends), ["ad_plan_id", "exposure"], "left").select(
        "ad_plan_id", "exposure", F.sum("ended").over(onward).alias("reached"),
        F.coalesce("clicked", F.lit(0)).alias("clicked"),
    )
    return counted.withColumn("click_rate", F.col("clicked") / F.col("reached"))


EXPOSURE_CLICK_RESPONSE_SQL = """
WITH views AS (
  SELECT DISTINCT user_id, ad_plan_id, imp_id, impress_time AS t FROM ad_impressions WHERE user_id NOT IN ('', repeat('0', 32))
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_plan_id ORDER BY t, imp_id) AS exposure FROM views
), firsts AS (
  SELECT n.user_id, n.ad_plan_id, min(c.click_time) AS clicked_at
  FROM numbered n JOIN ad_click_log c ON n.exposure = 1 AND c.user_id = n.user_id AND c.ad_plan_id = n.ad_plan_id AND c.click_time >= n.t
  GROUP BY ALL
), answered AS (
  SELECT user_id, ad_plan_id, max(exposure) AS at_exposure
  FROM numbered JOIN firsts USING (user_id, ad_plan_id) WHERE t <= clicked_at GROUP BY ALL
)
SELECT ad_plan_id, exposure, count(*) AS reached, count(*) FILTER (exposure = at_exposure) AS clicked,
       count(*) FILTER (exposure = at_exposure) / count(*) AS click_rate
FROM numbered LEFT JOIN answered USING (user_id, ad_plan_id)
WHERE at_exposure IS NULL OR exposure <= at_exposure GROUP BY ad_plan_id, exposure
"""


# What an account does in a visit, and the columns that tell it: table, account, time, id.
DEEDS = {
    "views": ("ad_impressions", "user_pin", "impress_time", "imp_id"),
    "clicks": ("ad_click_log", "pin", "click_time", "click_id"),
    "searches": ("search_log", "user_pin", "search_time", "search_id"),
    "orders": ("sku_orders", "user_log_acct", "sale_ord_time", "sale_ord_id"),
}


def account_visits(spark: SparkSession, folder: str, pause: int = 1800) -> DataFrame:
    """Each account's visits with their ad views, ad clicks, searches and paid orders.

    Shows what people do in the visit in which they buy. A visit ends with a
    pause of more than ``pause`` seconds. Repeated deliveries count once, and
    anonymous rows, whose visits can't be told apart, are left out.
    """

    def deeds(kind: str) -> DataFrame:
        table, account, at, key = DEEDS[kind]
        rows = warehouse.table(spark, folder, table)
        if kind == "orders":
            rows = rows.where(F.col("ord_status") == "paid")
        return rows.where(~F.col(account).isin(*ANONYMOUS_PINS)).select(
            F.col(account).alias("account"), F.col(at).alias("at"), F.col(key).cast("string").alias("id"), F.lit(kind).alias("kind")
        )

    events = reduce(DataFrame.unionByName, map(deeds, DEEDS)).distinct()
    return sessions(events, ["account"], "at", pause, {kind: (F.col("kind") == kind).cast("int") for kind in DEEDS})


ACCOUNT_VISITS_SQL = f"""
WITH events AS (
  {" UNION ".join(
      f"SELECT {account} AS account, {at} AS t, CAST({key} AS VARCHAR) AS id, '{kind}' AS kind FROM {table} "
      f"WHERE {account} NOT IN ('', 'nobody')" + (" AND ord_status = 'paid'" if kind == "orders" else "")
      for kind, (table, account, at, key) in DEEDS.items())}
), told AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY account ORDER BY t) > 1800, true) AS opens
  FROM events WHERE t IS NOT NULL
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY account ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM told
)
SELECT account, min(t) AS started, max(t) AS ended,
       {", ".join(f"count(*) FILTER (kind = '{kind}') AS {kind}" for kind in DEEDS)}
FROM numbered GROUP BY account, visit
"""
