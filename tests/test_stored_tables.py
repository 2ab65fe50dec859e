import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators.relational import UnboundedScanError
from tessera.plans import stored_tables as st
from tessera.session import job_database
from tests.oracle import assert_same_rows

JOBS = [
    ("click_log_columnar_table", st.click_log_columnar_table, st.CLICK_LOG_COLUMNAR_TABLE_SQL),
    ("clone_table_schema", st.clone_table_schema, st.CLONE_TABLE_SCHEMA_SQL),
    ("partition_range_scan", st.partition_range_scan, st.PARTITION_RANGE_SCAN_SQL),
    ("drop_day_partition", st.drop_day_partition, st.DROP_DAY_PARTITION_SQL),
    ("partition_census", st.partition_census, st.PARTITION_CENSUS_SQL),
    ("impression_partitioned_load", st.impression_partitioned_load, st.IMPRESSION_PARTITIONED_LOAD_SQL),
    ("change_column_retype", st.change_column_retype, st.CHANGE_COLUMN_RETYPE_SQL),
    ("add_profile_flag_columns", st.add_profile_flag_columns, st.ADD_PROFILE_FLAG_COLUMNS_SQL),
    ("clustered_device_overwrite", st.clustered_device_overwrite, st.CLUSTERED_DEVICE_OVERWRITE_SQL),
    ("cte_insert_cloned", st.cte_insert_cloned, st.CTE_INSERT_CLONED_SQL),
    ("click_upsert_merge", st.click_upsert_merge, st.CLICK_UPSERT_MERGE_SQL),
    ("cte_create_table", st.cte_create_table, st.CTE_CREATE_TABLE_SQL),
    ("cte_view", st.cte_view, st.CTE_VIEW_SQL),
    ("export_comma_directory", st.export_comma_directory, st.EXPORT_COMMA_DIRECTORY_SQL),
    ("campaign_audience_extract", st.campaign_audience_extract, st.CAMPAIGN_AUDIENCE_EXTRACT_SQL),
    ("impression_order_daily_partitions", st.impression_order_daily_partitions,
     st.IMPRESSION_ORDER_DAILY_PARTITIONS_SQL),
    ("table_census", st.table_census, st.TABLE_CENSUS_SQL),
    ("table_profile", st.table_profile, st.TABLE_PROFILE_SQL),
    ("delete_empty_pins_rewrite", st.delete_empty_pins_rewrite, st.DELETE_EMPTY_PINS_REWRITE_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[n for n, _, _ in JOBS])
def test_stored_job_matches_sql(spark, odd, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_file_inventory_sums_to_disk_usage(spark, odd):
    files = st.file_inventory(spark, odd).collect()
    assert files
    root = os.path.commonpath([f.path.removeprefix("file:") for f in files])
    on_disk = {}
    for base, _, names in os.walk(root):
        for n in names:
            if not n.startswith((".", "_")):
                on_disk[os.path.join(base, n)] = os.path.getsize(os.path.join(base, n))
    assert sum(f.bytes for f in files) == sum(on_disk.values())
    assert all(os.path.exists(f.path.removeprefix("file:")) for f in files)


def test_storage_usage_counts_every_row(spark, odd):
    usage = st.storage_usage(spark, odd).collect()
    clicks = spark.read.parquet(f"{odd}/ad_click_log.parquet")
    assert sum(r.rows for r in usage) == clicks.count()
    assert all(r.files >= 1 and r.bytes > 0 for r in usage)
    assert {r.dt for r in usage} == {r.dt for r in clicks.select("dt").distinct().collect()}


def test_drop_table_keeps_external_files(spark, odd):
    rows = {r.table_name: (r.existed, r.files_left) for r in st.drop_table_if_exists(spark, odd).collect()}
    assert rows["clicks_managed"] == (True, 0)
    assert rows["clicks_orc"][0] is True and rows["clicks_orc"][1] > 0
    assert rows["no_such_table"] == (False, 0)


def test_sample_is_within_bounds_and_from_eligible_rows(spark, odd):
    day, percent = "2021-10-18", 20.0
    out = st.sample_rtb_impressions(spark, odd, day=day, percent=percent, seed=11)
    eligible = spark.read.parquet(f"{odd}/ad_impressions.parquet").where(
        (F.col("business_type") == 64) & (F.col("dt") == day) & (F.col("pt") == "rtb")
    )
    n, q = eligible.count(), percent / 100
    got = out.count()
    assert abs(got - n * q) <= 4 * math.sqrt(n * q * (1 - q)) + 1
    projected = eligible.select(
        "pos_id", "ad_plan_id", "advertise_pin", "advertiser_id", "advertiser_type", "user_pin", "user_ip",
        st.epoch_to_wallclock("impress_time").alias("impress_time"), "mobile_type", "device_id", "device_type",
    )
    assert out.exceptAll(projected).count() == 0


def test_columnar_files_are_smaller_than_text(spark, odd):
    rows = {(r.table_name, r.format): r for r in st.storage_format_comparison(spark, odd).collect()}
    for table in ("ad_impressions", "ad_click_log"):
        assert rows[(table, "orc_zstd")].bytes < rows[(table, "text")].bytes
        assert rows[(table, "text")].fraction_of_text == 1.0


def test_unbounded_scan_is_refused(spark, odd):
    with pytest.raises(UnboundedScanError):
        st.partition_range_scan(spark, odd, None, None)


def test_moved_columns_keep_their_values(spark, odd):
    got = st.move_comment_columns(spark, odd).orderBy("position").collect()
    assert [r.col_name for r in got[:4]] == ["click_time", "click_id", "device_type", "ad_plan_id"]
    assert {r.col_name: r.comment for r in got if r.comment} == {"click_time": "点击时间", "device_type": "设备类型"}
    clicks = spark.read.parquet(f"{odd}/ad_click_log.parquet")
    counts = clicks.agg(*[F.count(c).alias(c) for c in clicks.columns]).first().asDict()
    assert {r.col_name: r.filled for r in got} == counts


def test_clustered_files_hold_whole_groups_in_order(spark, odd):
    table = st.clustered_device_overwrite(spark, odd)
    home, rows = {}, 0
    for path in table.inputFiles():
        held = pq.read_table(path.removeprefix("file:"), columns=["pin", "device_type", "update_time"]).to_pylist()
        rows += len(held)
        assert all(home.setdefault((r["pin"], r["device_type"]), path) == path for r in held)
        # Later times first among equal devices; a missing device comes before all others.
        held_order = [(r["device_type"] is not None, r["device_type"] or "", r["update_time"]) for r in held]
        assert held_order == sorted(sorted(held_order, key=lambda r: r[2], reverse=True), key=lambda r: r[:2])
    assert rows == spark.read.parquet(f"{odd}/ad_click_log.parquet").count()


def test_view_is_stored_and_shows_later_rows(spark, odd):
    known = {r[0] for r in spark.sql("SHOW DATABASES").collect()}
    n = st.cte_view(spark, odd).count()
    (database,) = {r[0] for r in spark.sql("SHOW DATABASES").collect()} - known
    view = f"{database}.searches_of_day"
    more = spark.newSession().table(view)
    assert more.count() == n > 0
    spark.read.parquet(f"{odd}/search_log.parquet").where("dt = '2021-11-11'").write.insertInto(f"{database}.search_log")
    assert spark.newSession().table(view).count() == 2 * n


def test_extract_leaves_an_existing_table_alone(spark, odd):
    table = f"{job_database(spark, 'extract')}.audience"
    first = st.campaign_audience_extract(spark, odd, day_to="2021-10-01", table=table).count()
    assert st.campaign_audience_extract(spark, odd, table=table).count() == first < st.campaign_audience_extract(spark, odd).count()


def test_rebuilt_days_leave_others_alone(spark, odd):
    table = f"{job_database(spark, 'rebuild')}.impression_orders"
    before = st.impression_order_daily_partitions(spark, odd, table=table).collect()
    after = st.impression_order_daily_partitions(
        spark, odd, "2021-11-10", "2021-11-20", window_days=0, table=table
    ).collect()
    outside = lambda rows: sorted(r for r in rows if not "2021-11-10" <= r.dt <= "2021-11-20")
    assert outside(after) == outside(before) != []
    assert len(after) < len(before)
