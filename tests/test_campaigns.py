import pytest
from pyspark.sql import functions as F

from tessera.plans import campaigns
from tessera.session import job_database, job_folder
from tessera.sources.delimited import is_integer_text
from tests.oracle import assert_same_rows


def test_impression_frequency_matches_sql(spark, sf001, duck001):
    assert_same_rows(campaigns.impression_frequency(spark, sf001), duck001, campaigns.IMPRESSION_FREQUENCY_SQL)


def test_impression_frequency_on_odd_rows(spark, odd, duck_odd):
    assert_same_rows(campaigns.impression_frequency(spark, odd), duck_odd, campaigns.IMPRESSION_FREQUENCY_SQL)


def test_frequency_distribution(spark, odd, duck_odd):
    assert_same_rows(campaigns.frequency_distribution(spark, odd), duck_odd, campaigns.FREQUENCY_DISTRIBUTION_SQL)


def test_identity_backfill(spark, odd, duck_odd):
    assert_same_rows(
        campaigns.identity_backfill_impressions(spark, odd), duck_odd, campaigns.IDENTITY_BACKFILL_IMPRESSIONS_SQL
    )


def test_campaign_daily_rollup(spark, odd, duck_odd):
    assert_same_rows(campaigns.campaign_daily_rollup(spark, odd), duck_odd, campaigns.CAMPAIGN_DAILY_ROLLUP_SQL)


def test_account_order_conversion(spark, odd, duck_odd):
    assert_same_rows(
        campaigns.account_order_conversion(spark, odd), duck_odd, campaigns.ACCOUNT_ORDER_CONVERSION_SQL
    )


def test_multi_insert_keeps_other_partitions(spark, odd, duck_odd):
    db = campaigns.job_database(spark, "campaign_test")
    table = f"{db}.campaign_impressions"
    routed = campaigns.campaign_rows(
        campaigns.route_impressions(
            spark.read.parquet(f"{odd}/ad_impressions.parquet"), spark.read.parquet(f"{odd}/campaign_routes.parquet")
        )
    )
    campaigns.create_table(spark, table, routed.schema, partition_by=["campaign"])
    legacy = routed.limit(3).withColumn("campaign", F.lit("legacy"))
    legacy.write.insertInto(table)
    out = campaigns.campaign_multi_insert(spark, odd, table)
    assert out.where("campaign = 'legacy'").count() == 3
    assert_same_rows(out.where("campaign != 'legacy'"), duck_odd, campaigns.CAMPAIGN_MULTI_INSERT_SQL)


@pytest.mark.parametrize("few_rules", [10_000, 0])
def test_one_read_feeds_two_partitions_and_a_table(spark, odd, duck_odd, monkeypatch, few_rules):
    monkeypatch.setattr(campaigns, "BROADCAST_ROUTES", few_rules)
    db = job_database(spark, "multi_table_test")
    assert_same_rows(campaigns.multi_table_insert(spark, odd, database=db), duck_odd, campaigns.MULTI_TABLE_INSERT_SQL)
    before = spark.table(f"{db}.campaign_imp").count()
    # Campaigns without rules match nothing: the billed table is emptied, other partitions stay.
    assert campaigns.multi_table_insert(spark, odd, ("no such", "nor this"), db).count() == 0
    assert spark.table(f"{db}.campaign_imp").count() == before > 0


def test_campaign_without_rows_loses_its_partition(spark, odd):
    table = f"{job_database(spark, 'lost_campaign')}.campaign_impressions"
    first = campaigns.campaign_multi_insert(spark, odd, table)
    routes = spark.read.parquet(f"{odd}/campaign_routes.parquet")
    lost = first.select("campaign").first().campaign
    folder = job_folder(spark, "lost_campaign_input")
    spark.read.parquet(f"{odd}/ad_impressions.parquet").write.parquet(f"{folder}/ad_impressions.parquet")
    unmatched = F.when(F.col("campaign") == lost, F.lit(-1)).otherwise(F.col("ad_plan_id"))
    routes.withColumn("ad_plan_id", unmatched.cast("long")).write.parquet(f"{folder}/campaign_routes.parquet")
    before = {r.campaign: r["count"] for r in first.groupBy("campaign").count().collect()}
    after = campaigns.campaign_multi_insert(spark, folder, table).groupBy("campaign").count().collect()
    assert {r.campaign: r["count"] for r in after} == {c: n for c, n in before.items() if c != lost}


def test_integer_fields_take_digits_only(spark):
    rows = spark.createDataFrame([("5",), ("-5",), ("5\r",), ("5\n",), ("+5",), (" 5",)], "v string")
    got = [r[0] for r in rows.select(is_integer_text(F.col("v"))).collect()]
    assert got == [True, True, False, False, False, False]
