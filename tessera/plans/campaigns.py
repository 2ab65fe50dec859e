"""Campaign jobs: routing impressions to campaigns and counting exposure.

A campaign is a set of routing rules (advertiser account, ad plan, day range).
An impression belongs to every campaign with a matching rule, so one
impression can be counted in two campaigns. The rule table is a small
dimension: it is size-checked, broadcast to the scan tasks and its day range
and plan list are pushed into the impression scan, so only the days and plans
that some campaign needs are read.

Anonymous impressions (account '' or 'nobody') take their accounts from one
snapshot of the visitor-to-account mapping; that join is a shuffle join left
to adaptive execution, which broadcasts the snapshot when it proves small at
run time and splits the partitions of a hot visitor otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import epoch_to_day
from tessera.operators.joins import has_at_most, identity_backfill
from tessera.session import job_database
from tessera.sinks.multi_insert import Route, multi_insert
from tessera.sinks.tables import create_table, overwrite_dynamic_partitions
from tessera.sources import warehouse
from tessera.tables.maintenance import drop_partition

DEFAULT_SNAPSHOT = "2021-12-31"
# Up to this many routing rules are shipped to every task and prune the scan.
BROADCAST_ROUTES = 10_000

CAMPAIGN_IMPRESSION_COLUMNS = (
    "user_pin", "user_id", "device_id", "device_type", "mobile_type",
    "imp_id", "impress_time", "ad_plan_id", "dt",
)


def prune_to_rules(impressions: DataFrame, rules: DataFrame) -> tuple[DataFrame, bool]:
    """Limit the scan to the days and plans of the rules, if there are few; also tells whether there are."""
    if not has_at_most(rules, BROADCAST_ROUTES):
        return impressions, False
    usable = [r for r in rules.collect() if None not in r]
    if not usable:
        return impressions.limit(0), True
    lo, hi = min(r["dt_from"] for r in usable), max(r["dt_to"] for r in usable)
    plans = sorted({r["ad_plan_id"] for r in usable})
    return impressions.where(F.col("dt").between(lo, hi) & F.col("ad_plan_id").isin(plans)), True


def route_impressions(impressions: DataFrame, routes: DataFrame) -> DataFrame:
    """Every (impression, campaign) pair the routing rules assign, repeats kept.

    A row is routed when a rule of the campaign has the same advertiser account
    and plan, the row's day lies in the rule's inclusive range, the row is not
    billed (``is_bill != '1'``, so NULL fails) and it names a visitor or an
    account. Comparisons are SQL's: an unknown test does not route.
    """
    rules = routes.select("campaign", "advertise_pin", "ad_plan_id", "dt_from", "dt_to")
    pruned = impressions.where(
        (F.col("is_bill") != "1") & ((F.col("user_id") != "") | (F.col("user_pin") != ""))
    )
    pruned, few = prune_to_rules(pruned, rules)
    if few:
        rules = F.broadcast(rules)
    r = rules.alias("r")
    i = pruned.alias("i")
    joined = i.join(
        r,
        (F.col("i.advertise_pin") == F.col("r.advertise_pin"))
        & (F.col("i.ad_plan_id") == F.col("r.ad_plan_id"))
        & (F.col("i.dt") >= F.col("r.dt_from"))
        & (F.col("i.dt") <= F.col("r.dt_to")),
        "inner",
    )
    return joined.select("i.*", F.col("r.campaign").alias("campaign"))


def campaign_rows(routed: DataFrame) -> DataFrame:
    """The campaign impression table's columns: epoch as int, plan id as text."""
    return routed.select(
        "user_pin", "user_id", "device_id", "device_type", "mobile_type", "imp_id",
        F.col("impress_time").cast("int").alias("impress_time"),
        F.col("ad_plan_id").cast("string").alias("ad_plan_id"),
        "dt", "campaign",
    )


def resolved_exposures(spark: SparkSession, folder: str, snapshot: str) -> DataFrame:
    """Distinct routed impressions with accounts, anonymous ones filled from one snapshot."""
    routed = route_impressions(warehouse.impressions(spark, folder), warehouse.campaign_routes(spark, folder))
    # Repeated map rows would multiply join work; repeated impressions change no count downstream.
    snap = warehouse.id_map(spark, folder).where(F.col("dt") == snapshot).select("uuid", "pin").distinct()
    rows = routed.select("campaign", "imp_id", "user_id", "user_pin", "impress_time")
    return identity_backfill(rows, snap, out_col="account")


def impression_frequency(spark: SparkSession, folder: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Distinct impressions per campaign and account (NULL account is its own group).

    Count-distinct is staged by Spark: rows are first de-duplicated on
    (campaign, account, impression) map-side, so a hot account is spread over
    many tasks by impression id before the final count.
    """
    resolved = resolved_exposures(spark, folder, snapshot)
    return resolved.groupBy("campaign", F.col("account").alias("user_pin")).agg(
        F.count_distinct("imp_id").alias("imp_cnt")
    )


IMPRESSION_FREQUENCY_SQL = """
WITH routed AS (
  SELECT i.*, r.campaign
  FROM ad_impressions i JOIN campaign_routes r
    ON i.advertise_pin = r.advertise_pin AND i.ad_plan_id = r.ad_plan_id
   AND i.dt BETWEEN r.dt_from AND r.dt_to
  WHERE i.is_bill != '1' AND (i.user_id != '' OR i.user_pin != '')
),
accounts AS (
  SELECT t.campaign, t.imp_id, CASE WHEN m.hit = 1 THEN m.pin ELSE t.user_pin END AS user_pin
  FROM routed t
  LEFT JOIN (SELECT uuid, pin, 1 AS hit FROM uuid_pin_map WHERE dt = '2021-12-31') m
    ON t.user_id = m.uuid AND t.user_pin IN ('', 'nobody')
  WHERE (t.user_pin IN ('', 'nobody') AND m.hit = 1) OR t.user_pin NOT IN ('', 'nobody')
)
SELECT campaign, user_pin, count(DISTINCT imp_id) AS imp_cnt
FROM accounts GROUP BY campaign, user_pin
"""


def frequency_distribution(spark: SparkSession, folder: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """How many accounts saw each campaign once, twice, and so on."""
    freq = impression_frequency(spark, folder, snapshot).where(F.length("user_pin") > 0)
    return (
        freq.groupBy("campaign", "imp_cnt")
        .agg(F.count(F.lit(1)).alias("accounts"))
        .withColumn("impressions", F.col("accounts") * F.col("imp_cnt"))
    )


FREQUENCY_DISTRIBUTION_SQL = f"""
WITH freq AS ({IMPRESSION_FREQUENCY_SQL})
SELECT campaign, imp_cnt, count(*) AS accounts, count(*) * imp_cnt AS impressions
FROM freq WHERE length(user_pin) > 0
GROUP BY campaign, imp_cnt
"""


def identity_backfill_impressions(
    spark: SparkSession, folder: str, day_from: str = "2021-09-01", day_to: str = "2021-12-31",
    snapshot: str = DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Impressions of a day range with their resolved accounts and where each came from."""
    imps = warehouse.impressions(spark, folder).where(F.col("dt").between(day_from, day_to))
    snap = warehouse.id_map(spark, folder).where(F.col("dt") == snapshot).select("uuid", "pin")
    rows = imps.select("imp_id", "user_id", "user_pin", "dt")
    out = identity_backfill(rows, snap, out_col="resolved_pin", source_col="source")
    return out.select("imp_id", "user_id", "resolved_pin", "dt", "source")


IDENTITY_BACKFILL_IMPRESSIONS_SQL = """
SELECT imp_id, user_id, user_pin AS resolved_pin, dt, 'log' AS source
FROM ad_impressions
WHERE dt BETWEEN '2021-09-01' AND '2021-12-31' AND user_pin NOT IN ('', 'nobody')
UNION ALL
SELECT i.imp_id, i.user_id, m.pin AS resolved_pin, i.dt, 'map' AS source
FROM ad_impressions i JOIN uuid_pin_map m ON m.uuid = i.user_id AND m.dt = '2021-12-31'
WHERE i.dt BETWEEN '2021-09-01' AND '2021-12-31' AND i.user_pin IN ('', 'nobody')
"""


def campaign_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions and visitors per (campaign, day), per campaign and overall.

    One rollup pass: Spark expands each routed row into its three levels and
    de-duplicates impression and visitor ids per level before counting, so an
    impression routed to two campaigns counts once at the grand total.
    """
    routed = route_impressions(warehouse.impressions(spark, folder), warehouse.campaign_routes(spark, folder))
    return routed.rollup("campaign", "dt").agg(
        F.count_distinct("imp_id").alias("imps"),
        F.count_distinct(F.when(F.col("user_id") != "", F.col("user_id"))).alias("visitors"),
        F.grouping_id().alias("gid"),
    )


_ROUTED_SQL = """
  SELECT i.*, r.campaign
  FROM ad_impressions i JOIN campaign_routes r
    ON i.advertise_pin = r.advertise_pin AND i.ad_plan_id = r.ad_plan_id
   AND i.dt BETWEEN r.dt_from AND r.dt_to
  WHERE i.is_bill != '1' AND (i.user_id != '' OR i.user_pin != '')
"""

CAMPAIGN_DAILY_ROLLUP_SQL = f"""
WITH routed AS ({_ROUTED_SQL})
SELECT campaign, dt, count(DISTINCT imp_id) AS imps,
       count(DISTINCT CASE WHEN user_id != '' THEN user_id END) AS visitors,
       CAST(grouping(campaign, dt) AS BIGINT) AS gid
FROM routed GROUP BY ROLLUP (campaign, dt)
"""


def campaign_multi_insert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Route one pass over the impression log into per-campaign partitions.

    Hive's multi-insert scans the source once and feeds one insert per
    campaign. Here the routing join attaches the campaign to each row, so a
    single dynamic-partition insert replaces exactly the routed campaigns'
    partitions from one scan; other campaigns' partitions stay. A routed
    campaign without rows now loses the partition it had.
    """
    if table is None:
        table = f"{job_database(spark, 'campaign_multi_insert')}.campaign_impressions"
    routed = campaign_rows(
        route_impressions(warehouse.impressions(spark, folder), warehouse.campaign_routes(spark, folder))
    )
    create_table(spark, table, routed.schema, partition_by=["campaign"])
    written = Observation()
    overwrite_dynamic_partitions(routed.observe(written, F.collect_set("campaign").alias("campaigns")), table)
    filled = set(written.get["campaigns"])
    for r in warehouse.campaign_routes(spark, folder).select("campaign").distinct().collect():
        if r.campaign is not None and r.campaign not in filled:
            drop_partition(spark, table, {"campaign": r.campaign})
    return spark.table(table)


CAMPAIGN_MULTI_INSERT_SQL = f"""
WITH routed AS ({_ROUTED_SQL})
SELECT user_pin, user_id, device_id, device_type, mobile_type, imp_id,
       CAST(impress_time AS INTEGER) AS impress_time, CAST(ad_plan_id AS VARCHAR) AS ad_plan_id,
       dt, campaign
FROM routed
"""


def multi_table_insert(
    spark: SparkSession, folder: str, campaigns: tuple[str, str] = ("autumn_launch", "singles_day"),
    database: str | None = None,
) -> DataFrame:
    """Feed two campaign partitions and a table of billed impressions from one read of the log.

    Unbilled impressions go to the partition of each campaign they match, billed
    ones to their own table, once each. Both partitions and the billed table are
    replaced, also when nothing matches; other partitions stay.
    """
    database = database or job_database(spark, "multi_table_insert")
    rules = warehouse.campaign_routes(spark, folder).where(F.col("campaign").isin(*campaigns)).select(
        "campaign", "advertise_pin", "ad_plan_id", "dt_from", "dt_to"
    )
    named = warehouse.impressions(spark, folder).where((F.col("user_id") != "") | (F.col("user_pin") != ""))
    log, few = prune_to_rules(named, rules)
    # All rules of a plan in one row, so that no impression is doubled by the join.
    by_plan = rules.groupBy("advertise_pin", "ad_plan_id").agg(
        F.collect_set(F.struct("campaign", "dt_from", "dt_to")).alias("rules")
    )

    def matches(campaign: str) -> Column:
        holds = lambda r: (r.campaign == campaign) & F.col("dt").between(r.dt_from, r.dt_to)
        return F.coalesce(F.exists("rules", holds), F.lit(False))

    converted = {"impress_time": F.col("impress_time").try_cast("int"), "ad_plan_id": F.col("ad_plan_id").cast("string")}
    source = (
        log.join(F.broadcast(by_plan) if few else by_plan, ["advertise_pin", "ad_plan_id"])
        .where(matches(campaigns[0]) | matches(campaigns[1]))
        .select(
            *[converted.get(c, F.col(c)).alias(c) for c in CAMPAIGN_IMPRESSION_COLUMNS],
            "is_bill", matches(campaigns[0]).alias("in_first"), matches(campaigns[1]).alias("in_second"),
        )
    )
    columns = source.select(*CAMPAIGN_IMPRESSION_COLUMNS)
    by_campaign, billed = f"{database}.campaign_imp", f"{database}.billed_imp"
    create_table(spark, by_campaign, columns.withColumn("campaign", F.lit("")).schema, partition_by=["campaign"])
    create_table(spark, billed, columns.schema)
    unbilled = F.col("is_bill") != "1"
    multi_insert(spark, source, [
        Route(F.col("in_first") & unbilled, by_campaign, CAMPAIGN_IMPRESSION_COLUMNS, {"campaign": campaigns[0]}),
        Route(F.col("in_second") & unbilled, by_campaign, CAMPAIGN_IMPRESSION_COLUMNS, {"campaign": campaigns[1]}),
        Route(F.col("is_bill") == "1", billed, CAMPAIGN_IMPRESSION_COLUMNS),
    ])
    filled = spark.table(by_campaign).where(F.col("campaign").isin(*campaigns))
    return filled.select(F.lit("campaign_imp").alias("target"), "*").unionByName(
        spark.table(billed).select(F.lit("billed_imp").alias("target"), "*", F.lit(None).cast("string").alias("campaign"))
    )


_INSERTED_SQL = """user_pin, user_id, device_id, device_type, mobile_type, imp_id,
       TRY_CAST(impress_time AS INTEGER) AS impress_time, CAST(ad_plan_id AS VARCHAR) AS ad_plan_id, dt"""

MULTI_TABLE_INSERT_SQL = f"""
WITH log AS (
  SELECT *, row_number() OVER () AS line FROM ad_impressions WHERE user_id != '' OR user_pin != ''
), hits AS (
  SELECT DISTINCT l.*, r.campaign FROM log l JOIN campaign_routes r
    ON l.advertise_pin = r.advertise_pin AND l.ad_plan_id = r.ad_plan_id AND l.dt BETWEEN r.dt_from AND r.dt_to
  WHERE r.campaign IN ('autumn_launch', 'singles_day')
)
SELECT 'campaign_imp' AS target, {_INSERTED_SQL}, campaign FROM hits WHERE is_bill != '1'
UNION ALL
SELECT 'billed_imp' AS target, {_INSERTED_SQL}, NULL AS campaign
FROM (SELECT DISTINCT * EXCLUDE (campaign) FROM hits) WHERE is_bill = '1'
"""


def account_order_conversion(
    spark: SparkSession, folder: str, snapshot: str = DEFAULT_SNAPSHOT, window_days: int = 7
) -> DataFrame:
    """Per campaign: exposed accounts, those with a paid order within a week, and the amount.

    Orders are pre-aggregated per (account, day) before they meet the
    exposures, so the join carries one row per account-day, not per line.
    """
    exposures = (
        resolved_exposures(spark, folder, snapshot)
        .where(F.length("account") > 0)
        .groupBy("campaign", "account")
        .agg(F.min(epoch_to_day("impress_time")).alias("first_dt"))
    )
    paid = (
        warehouse.sku_orders(spark, folder)
        .where((F.col("ord_status") == "paid") & F.col("user_log_acct").isNotNull())
        .groupBy("user_log_acct", "sale_ord_dt")
        .agg(F.sum("sale_amount_cents").alias("cents"))
    )
    e = exposures.alias("e")
    p = paid.alias("p")
    first = F.to_date(F.col("e.first_dt"))
    qualifying = e.join(
        p,
        (F.col("e.account") == F.col("p.user_log_acct"))
        & (F.col("p.sale_ord_dt") >= F.col("e.first_dt"))
        & (F.col("p.sale_ord_dt") <= F.date_add(first, window_days).cast("string")),
        "left",
    )
    per_account = qualifying.groupBy("e.campaign", "e.account").agg(
        F.max(F.col("p.user_log_acct").isNotNull().cast("int")).alias("hit"),
        F.sum("p.cents").alias("cents"),
    )
    return per_account.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("exposed"),
        F.sum("hit").cast("bigint").alias("converted"),
        F.coalesce(F.sum("cents"), F.lit(0)).cast("bigint").alias("paid_cents"),
    )


ACCOUNT_ORDER_CONVERSION_SQL = f"""
WITH routed AS ({_ROUTED_SQL}),
resolved AS (
  SELECT campaign, imp_id, user_pin AS account, impress_time FROM routed
  WHERE user_pin NOT IN ('', 'nobody')
  UNION ALL
  SELECT t.campaign, t.imp_id, m.pin, t.impress_time
  FROM routed t JOIN uuid_pin_map m ON m.uuid = t.user_id AND m.dt = '2021-12-31'
  WHERE t.user_pin IN ('', 'nobody')
),
exposed AS (
  SELECT campaign, account,
         min(CAST(CAST(to_timestamp(impress_time) AT TIME ZONE 'Asia/Shanghai' AS DATE) AS VARCHAR)) AS first_dt
  FROM resolved WHERE length(account) > 0 GROUP BY campaign, account
),
lines AS (
  SELECT e.campaign, e.account, o.sale_amount_cents
  FROM exposed e JOIN sku_orders o
    ON o.user_log_acct = e.account AND o.ord_status = 'paid'
   AND o.sale_ord_dt >= e.first_dt
   AND o.sale_ord_dt <= CAST(CAST(e.first_dt AS DATE) + INTERVAL 7 DAY AS DATE)::VARCHAR
)
SELECT e.campaign, count(*) AS exposed,
       count(*) FILTER (WHERE l.n > 0) AS converted,
       CAST(coalesce(sum(l.cents), 0) AS BIGINT) AS paid_cents
FROM exposed e
LEFT JOIN (SELECT campaign, account, count(*) AS n, sum(sale_amount_cents) AS cents
           FROM lines GROUP BY campaign, account) l
  ON l.campaign = e.campaign AND l.account = e.account
GROUP BY e.campaign
"""


def campaign_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each campaign's impression rows that its heaviest plan and its heaviest visitor hold.

    Repeated deliveries count, because they weigh on a job too. Rows are counted
    by plan and by visitor first, so that a heavy one never meets in one task.
    """
    routed = route_impressions(
        warehouse.impressions(spark, folder), warehouse.campaign_routes(spark, folder).distinct()
    )

    def heaviest(key: str, name: str) -> DataFrame:
        counted = routed.groupBy("campaign", key).agg(F.count("*").alias("n"))
        # The greatest count comes first, then the smallest value, then NULL.
        first = F.min(F.struct(-F.col("n"), F.col(key).isNull(), key))[key]
        return counted.groupBy("campaign").agg(
            F.sum("n").alias("imps"), first.alias(name), (F.max("n") / F.sum("n")).alias(f"{name}_share")
        )

    visitors = heaviest("user_id", "top_visitor").drop("imps")
    return heaviest("ad_plan_id", "top_plan").join(visitors, "campaign")


CAMPAIGN_SKEW_REPORT_SQL = f"""
WITH routed AS ({_ROUTED_SQL.replace("JOIN campaign_routes r", "JOIN (SELECT DISTINCT * FROM campaign_routes) r")}),
imps AS (SELECT campaign, count(*) AS imps FROM routed GROUP BY campaign),
plans AS (
  SELECT DISTINCT ON (campaign) campaign, ad_plan_id, count(*) AS n FROM routed
  GROUP BY campaign, ad_plan_id ORDER BY campaign, n DESC, ad_plan_id NULLS LAST
), visitors AS (
  SELECT DISTINCT ON (campaign) campaign, user_id, count(*) AS n FROM routed
  GROUP BY campaign, user_id ORDER BY campaign, n DESC, user_id NULLS LAST
)
SELECT campaign, imps, p.ad_plan_id AS top_plan, p.n / imps AS top_plan_share,
       v.user_id AS top_visitor, v.n / imps AS top_visitor_share
FROM imps JOIN plans p USING (campaign) JOIN visitors v USING (campaign)
"""
