import math

import pytest
from pyspark.sql import functions as F

from tessera.plans import accounts, click_log, impression_log, searches
from tessera.session import job_database
from tests.oracle import assert_same_rows

JOBS = [
    ("dimension_rollup", impression_log.dimension_rollup, impression_log.DIMENSION_ROLLUP_SQL),
    ("dimension_grouping_sets", impression_log.dimension_grouping_sets, impression_log.DIMENSION_GROUPING_SETS_SQL),
    ("dimension_cube", impression_log.dimension_cube, impression_log.DIMENSION_CUBE_SQL),
    ("plan_daily_reach", impression_log.plan_daily_reach, impression_log.PLAN_DAILY_REACH_SQL),
    ("distinct_impression_rows", impression_log.distinct_impression_rows, impression_log.DISTINCT_IMPRESSION_ROWS_SQL),
    ("epoch_to_text", impression_log.epoch_to_text, impression_log.EPOCH_TO_TEXT_SQL),
    ("select_columns_except", impression_log.select_columns_except, impression_log.SELECT_COLUMNS_EXCEPT_SQL),
    ("cte_union_filters", impression_log.cte_union_filters, impression_log.CTE_UNION_FILTERS_SQL),
    ("session_day_offset_function", impression_log.session_day_offset_function,
     impression_log.SESSION_DAY_OFFSET_FUNCTION_SQL),
    ("impression_log_validation", impression_log.impression_log_validation,
     impression_log.IMPRESSION_LOG_VALIDATION_SQL),
    ("late_impression_restatement", impression_log.late_impression_restatement,
     impression_log.LATE_IMPRESSION_RESTATEMENT_SQL),
    ("latest_click_per_id", click_log.latest_click_per_id, click_log.LATEST_CLICK_PER_ID_SQL),
    ("click_through_by_plan_day", click_log.click_through_by_plan_day, click_log.CLICK_THROUGH_BY_PLAN_DAY_SQL),
    ("latest_device_per_account", click_log.latest_device_per_account, click_log.LATEST_DEVICE_PER_ACCOUNT_SQL),
    ("text_to_epoch", click_log.text_to_epoch, click_log.TEXT_TO_EPOCH_SQL),
    ("keyword_search_filter", searches.keyword_search_filter, searches.KEYWORD_SEARCH_FILTER_SQL),
    ("keyword_hits_by_day", searches.keyword_hits_by_day, searches.KEYWORD_HITS_BY_DAY_SQL),
    ("array_index_lookup", searches.array_index_lookup, searches.ARRAY_INDEX_LOOKUP_SQL),
    ("ordered_top_k", searches.ordered_top_k, searches.ORDERED_TOP_K_SQL),
    ("collect_distinct_values", accounts.collect_distinct_values, accounts.COLLECT_DISTINCT_VALUES_SQL),
    ("long_to_wide_tags", accounts.long_to_wide_tags, accounts.LONG_TO_WIDE_TAGS_SQL),
    ("account_tag_flags", accounts.account_tag_flags, accounts.ACCOUNT_TAG_FLAGS_SQL),
    ("nonempty_account_filter", accounts.nonempty_account_filter, accounts.NONEMPTY_ACCOUNT_FILTER_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[n for n, _, _ in JOBS])
def test_job_matches_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("name,job,sql", JOBS[:6], ids=[n for n, _, _ in JOBS[:6]])
def test_job_matches_sql_at_sf001(spark, sf001, duck001, name, job, sql):
    assert_same_rows(job(spark, sf001), duck001, sql)


def test_quarantine_holds_late_rows_and_copies_after_the_first(spark, odd, duck_odd):
    table = f"{job_database(spark, 'quarantine')}.bad_impressions"
    impression_log.impression_log_validation(spark, odd, quarantine=table)
    assert_same_rows(spark.table(table).select("dt", "imp_id", "user_pin", "reason"), duck_odd, """
        SELECT dt, imp_id, user_pin, 'late' AS reason FROM ad_impressions
        WHERE strftime(to_timestamp(impress_time) AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d') < dt
        UNION ALL
        SELECT dt, imp_id, user_pin, 'repeated' FROM (
          SELECT *, row_number() OVER (PARTITION BY dt, imp_id) AS copy FROM ad_impressions) WHERE copy > 1""")


def test_reach_estimate_within_error(spark, odd, duck_odd):
    est = {r.ad_plan_id: (r.reach_est, r.imps) for r in impression_log.campaign_reach_approx(spark, odd).collect()}
    exact = duck_odd.execute(
        "SELECT ad_plan_id, count(DISTINCT CASE WHEN user_id != '' THEN user_id END), count(*) "
        "FROM ad_impressions GROUP BY 1"
    ).fetchall()
    assert len(est) == len(exact)
    for plan, reach, rows in exact:
        got, imps = est[plan]
        assert imps == rows
        assert abs(got - reach) <= max(0.05 * reach, 3), (plan, got, reach)


def test_random_band_is_disjoint_repeatable_and_sized(spark, odd):
    a = impression_log.random_band_sample(spark, odd, seed=7, lo=0.1, hi=0.2)
    b = impression_log.random_band_sample(spark, odd, seed=7, lo=0.3, hi=0.4)
    rows_a = a.collect()
    assert sorted(rows_a) == sorted(a.collect())
    assert all(0.1 <= r.rd <= 0.2 for r in rows_a)
    n = spark.read.parquet(f"{odd}/ad_impressions.parquet").count()
    q = 0.1
    assert abs(len(rows_a) - n * q) <= 4 * math.sqrt(n * q * (1 - q)) + 1
    ids_a = {(r.imp_id, r.rd) for r in rows_a}
    assert not ids_a & {(r.imp_id, r.rd) for r in b.collect()}


def test_global_row_number_is_a_permutation(spark, odd):
    out = impression_log.global_row_number(spark, odd)
    n = spark.read.parquet(f"{odd}/ad_impressions.parquet").count()
    rns = sorted(r.rn for r in out.select("rn").collect())
    assert rns == list(range(1, n + 1))
    src = spark.read.parquet(f"{odd}/ad_impressions.parquet").select("imp_id", "dt")
    assert out.drop("rn").exceptAll(src).count() == 0 and src.exceptAll(out.drop("rn")).count() == 0


def test_distribute_sort_layout(spark, odd):
    rows = click_log.distribute_sort_keys(spark, odd).collect()
    n = spark.read.parquet(f"{odd}/ad_click_log.parquet").count()
    assert len(rows) == n
    home = {}
    by_part = {}
    for r in rows:
        key = (r.advertiser_id, r.ad_plan_id)
        assert home.setdefault(key, r.part_id) == r.part_id
        by_part.setdefault(r.part_id, []).append(r)
    for part in by_part.values():
        part.sort(key=lambda r: r.pos)
        assert [r.pos for r in part] == list(range(1, len(part) + 1))
        keys = [(r.advertiser_id, r.ad_plan_id, r.click_time) for r in part]
        assert keys == sorted(keys)


def test_reach_by_device_type_is_close(spark, odd, duck_odd):
    exact = duck_odd.execute("""
        SELECT ad_plan_id, nullif(lower(trim(device_type, ' ')), '') AS device, count(DISTINCT nullif(user_id, '')), count(*)
        FROM ad_click_log GROUP BY ALL""").fetchall()
    got = {(r[0], r[1]): (r[2], r[3]) for r in click_log.reach_by_device_type(spark, odd).collect()}
    assert len(got) == len(exact)
    for plan, device, visitors, rows in exact:
        estimate, counted = got[plan, device]
        assert counted == rows and abs(estimate - visitors) <= max(0.05 * visitors, 3)
