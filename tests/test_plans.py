"""Physical plan checks: pruning, pushdown, broadcasts and no whole-table single task."""

from tessera.plans import campaigns, impression_log, sku_sales, stored_tables
from tessera.session import settings


def plan_of(df) -> str:
    # Long lists of filters and columns are cut short unless this is raised.
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_prunes_partitions(spark, odd):
    out = stored_tables.partition_range_scan(spark, odd, "2021-10-01", "2021-10-03")
    plan = plan_of(out)
    assert "PartitionFilters: [isnotnull(dt" in plan and "2021-10-01" in plan
    days = {r.dt for r in out.select("dt").distinct().collect()}
    assert days <= {"2021-10-01", "2021-10-02", "2021-10-03"}


def test_routing_broadcasts_rules_and_pushes_filters(spark, sf001):
    routed = campaigns.route_impressions(
        spark.read.parquet(f"{sf001}/ad_impressions.parquet"), spark.read.parquet(f"{sf001}/campaign_routes.parquet")
    )
    plan = plan_of(routed)
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
    assert "PushedFilters" in plan and "In(ad_plan_id" in plan and "GreaterThanOrEqual(dt" in plan


def test_frequency_reads_only_needed_columns(spark, sf001):
    plan = plan_of(campaigns.impression_frequency(spark, sf001))
    scan_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan_schemas and not any("user_ip" in s or "device_id" in s for s in scan_schemas)


def test_global_rank_windows_are_per_bucket(spark, sf001):
    plan = plan_of(sku_sales.global_sales_rank(spark, sf001))
    assert "hashpartitioning(__b" in plan


def test_grand_total_is_a_scalar_subquery(spark, sf001):
    plan = sku_sales.grand_total_share(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" in plan and "Join" not in plan.split("scalar-subquery")[0]


def test_row_number_does_not_move_fact_rows(spark, sf001):
    plan = plan_of(impression_log.global_row_number(spark, sf001))
    # The only window runs over per-partition counts; fact rows are numbered in place.
    assert plan.count("Window [") == 1
