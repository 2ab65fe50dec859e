"""As-of joins, shared members, snapshot runs and the jobs built on them."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tessera.operators.asof import asof_join
from tessera.operators.intervals import snapshot_runs
from tessera.operators.lookalike import ORDINARY_MEMBERS, resemblance
from tessera.operators.overlap import shared_members
from tessera.plans import audiences
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("slot", [7, 50, 10_000])
def test_asof_join_takes_the_last_state_in_reach(spark, slot):
    rng = random.Random(slot)
    # One busy key, ties at the same second, and rows without key or time.
    keys = ["hot"] * 6 + ["a", "b", None]
    states = [(rng.choice(keys), rng.choice([rng.randint(-60, 400), None, 100]), rng.randint(0, 5), rng.randint(0, 99)) for _ in range(300)]
    events = [(rng.choice(keys), rng.choice([rng.randint(-60, 500), None, 100, 130]), i // 2) for i in range(400)]
    joined = asof_join(
        spark.createDataFrame(events + events[:20], "who string, at long, n int"),
        spark.createDataFrame(states + states[:50], "name string, since long, rank int, value int"),
        event_key="who", event_time="at", state_key="name", state_time="since", within=30, tie="rank", carry="value", slot=slot,
    )

    def last(who, at):
        near = [(s, t, v) for k, s, t, v in states if None not in (who, at, k, s) and k == who and at - 30 <= s <= at]
        return max(near)[2] if near else None

    assert joined.columns == ["who", "at", "n", "value"]
    assert Counter(map(tuple, joined.collect())) == Counter((*e, last(*e[:2])) for e in events + events[:20])


def test_shared_members_count_every_pair(spark):
    rng = random.Random(4)
    rows = [(rng.choice([*range(12), None]), rng.choice([*"abcdefghijklmnop", None])) for _ in range(120)]
    rows += [(g, "everywhere") for g in range(12)] + [(99, "alone")]
    held = {g: {m for h, m in rows if h == g and m} for g in {g for g, _ in rows if g is not None}}
    want = {(a, b, len(held[a]), len(held[b]), len(held[a] & held[b])) for a, b in combinations(sorted(held), 2) if held[a] & held[b]}
    got = shared_members(spark.createDataFrame(rows * 2, "g int, m string"), "g", "m").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_listing_the_runs_gives_back_the_snapshots(spark):
    rng = random.Random(9)
    days = ["2021-01-31", "2021-02-28", "2021-03-31", "2021-04-30"]
    rows = [(rng.choice("uv"), rng.choice(["p", "q", "", None]), rng.choice(days)) for _ in range(25)]
    runs = snapshot_runs(spark.createDataFrame(rows * 2, "u string, p string, dt string"), "dt").collect()
    listed = [(r.u, r.p, d) for r in runs for d in days if r["first"] <= d <= r["last"]]
    assert len(listed) == len(set(listed)) and set(listed) == set(rows)
    assert all(r.is_current == (r["last"] == max(d for *_, d in rows)) for r in runs)
    # Runs of the same row never touch.
    for a, b in combinations(runs, 2):
        if (a.u, a.p) == (b.u, b.p):
            assert abs(days.index(max(a["first"], b["first"])) - days.index(min(a["last"], b["last"]))) > 1
    assert snapshot_runs(spark.createDataFrame([], "u string, dt string"), "dt").collect() == []


JOBS = {
    "order_click_attribution": audiences.ORDER_CLICK_ATTRIBUTION_SQL,
    "plan_audience_overlap": audiences.PLAN_AUDIENCE_OVERLAP_SQL,
    "visitor_account_history": audiences.VISITOR_ACCOUNT_HISTORY_SQL,
    "search_retarget_audience": audiences.SEARCH_RETARGET_AUDIENCE_SQL,
}


@pytest.mark.parametrize("job", JOBS)
def test_jobs_match_their_sql(spark, sf001, odd, duck001, duck_odd, job):
    assert_same_rows(getattr(audiences, job)(spark, sf001), duck001, JOBS[job])
    assert_same_rows(getattr(audiences, job)(spark, odd), duck_odd, JOBS[job])


def test_a_purchase_at_the_second_of_the_search_counts(spark, tmp_path):
    tables = {
        "search_log": ([("a", "Lumora x", 10), ("b", "Lumora", 10), ("c", "Lumora", 10)], "user_pin string, key_word string, search_time long"),
        "sku_catalog": ([("1", "new Lumora"), ("2", "other")], "item_sku_id string, sku_name string"),
        "sku_orders": (
            [("1", "a", "paid", 10), ("1", "b", "paid", 9), ("2", "b", "paid", 20), ("1", "c", "returned", 11)],
            "item_sku_id string, user_log_acct string, ord_status string, sale_ord_time long",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert {r.user_pin for r in audiences.search_retarget_audience(spark, str(tmp_path)).collect()} == {"b", "c"}


def test_resemblance_equals_a_plain_count(spark):
    rng = random.Random(6)
    rows = [(rng.choice([*range(40), None]), rng.choice([*"abcdefgh", None])) for _ in range(200)]
    group = [(n,) for n in (*range(9), 3, 777, None)]
    held, holders = defaultdict(set), defaultdict(set)
    for n, t in rows:
        if None not in (n, t):
            held[n].add(t)
            holders[t].add(n)
    usual = sum(n < 9 for n in held) / len(held)
    weight = {
        t: math.log((sum(n < 9 for n in ns) + ORDINARY_MEMBERS * usual) / (len(ns) + ORDINARY_MEMBERS) / usual)
        for t, ns in holders.items()
    }
    traits = spark.createDataFrame(rows + rows[:30], "n int, t string")
    found = {r.n: (r.score, r.traits) for r in resemblance(traits, spark.createDataFrame(group, "n int"), "n", "t").collect()}
    assert found.keys() == {n for n in held if n >= 9}
    for n, (score, count) in found.items():
        assert score == pytest.approx(sum(weight[t] for t in held[n]), abs=1e-8) and count == len(held[n])
    nobody = resemblance(traits, spark.createDataFrame([], "n int"), "n", "t").collect()
    assert len(nobody) == len(held) and {r.score for r in nobody} == {0.0}


def test_hidden_buyers_are_found_by_their_traits(spark):
    rng = random.Random(7)
    # One account in ten buys; buyers like the first traits, and every second buyer is hidden.
    likes = lambda buys: {f"t{int(rng.triangular(0, 60, 0 if buys else 60))}" for _ in range(12)}
    traits = [(n, t) for n in range(2000) for t in likes(n % 10 == 0)]
    known = spark.createDataFrame([(n,) for n in range(0, 2000, 20)], "n int")
    best = resemblance(spark.createDataFrame(traits, "n int, t string"), known, "n", "t").orderBy("score", ascending=False)
    assert sum(r.n % 10 == 0 for r in best.limit(100).collect()) >= 80


def test_lookalikes_are_no_buyers_and_come_best_first(spark, sf001, odd):
    found = audiences.lookalike_audience(spark, sf001, size=50).collect()
    assert len(found) == 50 and [r.score for r in found] == sorted((r.score for r in found), reverse=True)
    every = audiences.lookalike_audience(spark, sf001).collect()
    assert every[:50] == found and len({r.account for r in every}) == len(every)
    assert not {r.account for r in every} & {"", "nobody", None}
    assert len(audiences.lookalike_audience(spark, odd, advertiser="unknown").collect()) == 0
