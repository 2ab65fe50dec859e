"""Paths to orders and campaign lift."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from tessera.plans import purchases
from tests.oracle import assert_same_rows

JOBS = {
    "conversion_paths": purchases.CONVERSION_PATHS_SQL,
    "campaign_purchase_lift": purchases.CAMPAIGN_PURCHASE_LIFT_SQL,
}


@pytest.mark.parametrize("job", JOBS)
def test_jobs_match_their_sql(spark, sf001, odd, duck001, duck_odd, job):
    assert_same_rows(getattr(purchases, job)(spark, sf001), duck001, JOBS[job])
    assert_same_rows(getattr(purchases, job)(spark, odd), duck_odd, JOBS[job])


def test_runs_tell_every_path_of_a_busy_account(spark, tmp_path):
    rng = random.Random(8)
    week = 7 * purchases.DAY
    touches = {(rng.randrange(0, 4 * week, 3600), rng.choices(range(3), (8, 1, 1))[0]) for _ in range(150)}
    orders = [(i, rng.randrange(0, 5 * week, 3600)) for i in range(120)] + [(500, 9 * week)]

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    for kind, (name, account, at) in enumerate((
        ("ad_impressions", "user_pin", "impress_time"), ("ad_click_log", "pin", "click_time"), ("search_log", "user_pin", "search_time"),
    )):
        write(name, [("busy", t) for t, k in touches if k == kind] + [(None, 5)], f"{account} string, {at} long")
    write(
        "sku_orders", [(i, "busy", "paid", t, 1 << (i % 40)) for i, t in orders],
        "sale_ord_id long, user_log_acct string, ord_status string, sale_ord_time long, sale_amount_cents long",
    )
    want: dict[str, list] = {}
    for i, t in orders:
        kinds = [k for at, k in sorted(touches) if t - week <= at <= t]
        path = " > ".join(purchases.TOUCHES[k] for k, _ in groupby(kinds))
        want.setdefault(path, []).append(1 << (i % 40))
    found = purchases.conversion_paths(spark, str(tmp_path)).collect()
    assert {r.path: (r.orders, r.accounts, r.paid_cents) for r in found} == {p: (len(c), 1, sum(c)) for p, c in want.items()}
    assert "" in want and len(want) > 20
