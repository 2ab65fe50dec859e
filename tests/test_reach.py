"""Stored reach summaries against exact counts."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tessera.plans import reach
from tessera.session import job_database
from tessera.sources import warehouse


def near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 3)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rolling_reach_is_close_to_the_exact_count(spark, request, tables):
    folder = request.getfixturevalue(tables)
    seen, imps = defaultdict(set), defaultdict(set)
    for r in warehouse.impressions(spark, folder).select("ad_plan_id", "dt", "user_id", "imp_id").collect():
        seen[r.ad_plan_id, r.dt].add(r.user_id)
        imps[r.ad_plan_id, r.dt].add(r.imp_id)
    rows = reach.rolling_plan_reach(spark, folder).collect()
    assert sorted((r.ad_plan_id, r.dt) for r in rows) == sorted(seen)
    for r in rows:
        days = [(r.ad_plan_id, str(date.fromisoformat(r.dt) - timedelta(n))) for n in range(30)]
        for n in reach.RANGES:
            exact = set().union(*(seen.get(d, ()) for d in days[:n])) - {None, ""}
            assert near(r[f"reach_{n}d"], len(exact)), (r, n)
        assert r.imps_30d == len(set().union(*(imps.get(d, ()) for d in days)))


def test_a_new_day_leaves_earlier_ones_alone(spark):
    rng = random.Random(1)
    rows = [(1, f"2021-10-0{d}", f"v{rng.randint(0, 30_000)}", f"{d}-{i}") for d in (1, 2, 3) for i in range(9_000)]
    log = spark.createDataFrame(rows, "ad_plan_id long, dt string, user_id string, imp_id string")
    table = f"{job_database(spark, 'reach_days')}.plan_days"
    reach.add_days(log.where("dt < '2021-10-03'"), table)
    before = {f for f in spark.table(table).inputFiles()}
    reach.add_days(log.where("dt = '2021-10-03'"), table)
    assert before < set(spark.table(table).inputFiles())
    found = reach.reach_between(spark.table(table), "2021-10-02", "2021-10-03").first()
    assert near(found.reach, len({v for _, d, v, _ in rows if d > "2021-10-01"})) and found.imps == 18_000
