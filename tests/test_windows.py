import pytest

from tessera.plans import cookie_windows as cw
from tessera.plans import sku_sales as ss
from tests.oracle import assert_same_rows

SKU = [
    ("category_row_number", ss.category_row_number, ss.CATEGORY_ROW_NUMBER_SQL),
    ("top_skus_per_category", ss.top_skus_per_category, ss.TOP_SKUS_PER_CATEGORY_SQL),
    ("category_rank", ss.category_rank, ss.CATEGORY_RANK_SQL),
    ("category_dense_rank", ss.category_dense_rank, ss.CATEGORY_DENSE_RANK_SQL),
    ("category_running_sum_range", ss.category_running_sum_range, ss.CATEGORY_RUNNING_SUM_RANGE_SQL),
    ("category_running_sum_rows", ss.category_running_sum_rows, ss.CATEGORY_RUNNING_SUM_ROWS_SQL),
    ("category_share", ss.category_share, ss.CATEGORY_SHARE_SQL),
    ("global_sales_rank", ss.global_sales_rank, ss.GLOBAL_SALES_RANK_SQL),
    ("grand_total_share", ss.grand_total_share, ss.GRAND_TOTAL_SHARE_SQL),
]

COOKIE = [
    ("cookie_pv_ntile", cw.cookie_pv_ntile, cw.COOKIE_PV_NTILE_SQL),
    ("cookie_top_tile", cw.cookie_top_tile, cw.COOKIE_TOP_TILE_SQL),
    ("cookie_first_value", cw.cookie_first_value, cw.COOKIE_FIRST_VALUE_SQL),
    ("cookie_first_createtime", cw.cookie_first_createtime, cw.COOKIE_FIRST_CREATETIME_SQL),
    ("cookie_last_value", cw.cookie_last_value, cw.COOKIE_LAST_VALUE_SQL),
    ("cookie_trailing_pv", cw.cookie_trailing_pv, cw.COOKIE_TRAILING_PV_SQL),
    ("cookie_sliding_pv", cw.cookie_sliding_pv, cw.COOKIE_SLIDING_PV_SQL),
    ("cookie_remaining_pv", cw.cookie_remaining_pv, cw.COOKIE_REMAINING_PV_SQL),
    ("cookie_window_stats", cw.cookie_window_stats, cw.COOKIE_WINDOW_STATS_SQL),
    ("named_window_three_day_pv", cw.named_window_three_day_pv, cw.NAMED_WINDOW_THREE_DAY_PV_SQL),
]


@pytest.mark.parametrize("name,job,sql", SKU + COOKIE, ids=[n for n, _, _ in SKU + COOKIE])
def test_window_job_matches_sql(spark, odd, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("name,job,sql", SKU[:3] + COOKIE[:3], ids=[n for n, _, _ in SKU[:3] + COOKIE[:3]])
def test_window_job_at_sf001(spark, sf001, duck001, name, job, sql):
    assert_same_rows(job(spark, sf001), duck001, sql)
