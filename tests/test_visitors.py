"""Linked groups, busiest spans, and the jobs on visitors built on them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators.groups import linked_groups
from tessera.operators.sessions import sessions
from tessera.operators.spans import busiest_span
from tessera.plans import visitors
from tessera.session import job_database, settings
from tests.oracle import assert_same_rows


def groups_of(links) -> dict:
    """The smallest id of each id's group, found by walking the links."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    group = {}
    for start in sorted(near):
        todo = [] if start in group else [start]
        while todo:
            here = todo.pop()
            if here not in group:
                group[here] = start
                todo += near[here]
    return group


def test_linked_groups_follow_chains_of_any_length(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 2000), 200)
    links = list(zip(chain, chain[1:])) + list(zip(range(300, 340), range(301, 341)))
    links += [(5000, n) for n in range(5001, 5200)] + [(7, 7), (300, 300)]
    links += [(rng.randint(6000, 6400), rng.randint(6000, 6400)) for _ in range(150)]
    rows = links + links[:50] + [(None, 1), (2, None)]
    rng.shuffle(rows)
    found = linked_groups(spark.createDataFrame(rows, "a long, b long"), "a", "b").collect()
    assert Counter(map(tuple, found)) == Counter(groups_of(links).items())
    assert linked_groups(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identity_groups_equal_a_walk_over_all_links(spark, request, folder):
    path = request.getfixturevalue(folder)
    pairs = {tuple(r) for r in spark.read.parquet(f"{path}/uuid_pin_map.parquet").select("uuid", "pin").collect()}
    pairs = {(u, p) for u, p in pairs if u and u != "0" * 32}
    group = {("visitor", u): ("visitor", u) for u, _ in pairs}
    # "visitor" sorts behind "account", so the walk starts from ids marked 0 and 1.
    walked = groups_of({((0, u), (1, p)) for u, p in pairs if p not in (None, "", "nobody")})
    group |= {(("visitor", "account")[k], i): ("visitor", head[1]) for (k, i), head in walked.items()}
    sizes = Counter((head, kind) for (kind, _), head in group.items())
    want = Counter((k, i, head[1], sizes[head, "visitor"], sizes[head, "account"]) for (k, i), head in group.items())
    assert Counter(map(tuple, visitors.identity_groups(spark, path).collect())) == want


@pytest.mark.parametrize("span", [1, 10, 600, 100_000])
def test_busiest_span_may_start_anywhere(spark, span):
    rng = random.Random(span)
    rows = [("hot", rng.randint(-30_000, 90_000)) for _ in range(300)]
    rows += [("edge", 21_595), ("edge", 21_604), ("edge", 21_605), (None, 5), ("late", None)]
    rows += rows[:40]
    times = defaultdict(list)
    for key, at in rows:
        if at is not None:
            times[key].append(at)
    want = {k: max(sum(start <= t < start + span for t in ts) for start in ts) for k, ts in times.items()}
    found = busiest_span(spark.createDataFrame(rows, "who string, at long"), ["who"], "at", span).collect()
    assert {r.who: r.peak for r in found} == want and len(found) == len(want)


JOBS = {
    "account_visits": visitors.ACCOUNT_VISITS_SQL,
    "visitor_peak_activity": visitors.VISITOR_PEAK_ACTIVITY_SQL,
    "exposure_click_response": visitors.EXPOSURE_CLICK_RESPONSE_SQL,
}


@pytest.mark.parametrize("job", JOBS)
def test_jobs_match_their_sql(spark, sf001, odd, duck001, duck_odd, job):
    assert_same_rows(getattr(visitors, job)(spark, sf001), duck001, JOBS[job])
    assert_same_rows(getattr(visitors, job)(spark, odd), duck_odd, JOBS[job])


def test_views_and_clicks_stored_by_visitor_meet_without_a_shuffle(spark, sf001):
    database = job_database(spark, "stored_by_visitor")
    views, clicks = map(spark.table, visitors.store_by_visitor(spark, sf001, database, 8))
    with settings(spark, {
        "spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
    }):
        plan = visitors.first_responses(views, clicks)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_sessions_end_with_a_pause_longer_than_allowed(spark):
    rng = random.Random(4)
    # One busy key, one whose events lie exactly at and just beyond the pause, and rows without a key or a time.
    events = [("busy", rng.randrange(40_000) ** 2 // 10_000, rng.randrange(5)) for _ in range(3000)]
    events += [("edge", t, 1) for t in (-150, -50, 50, 150, 251, 351, 351, 452)] + [(None, 7, 2), (None, 9, 3), ("edge", None, 9)]
    want = []
    for key in {k for k, _, _ in events}:
        last = None
        for at, n in sorted((t, n) for k, t, n in events if k == key and t is not None):
            if last is None or at - last > 100:
                want.append([key, at, at, 0])
            want[-1][2:] = [at, want[-1][3] + n]
            last = at
    rows = spark.createDataFrame(events, "who string, t long, n long")
    found = sessions(rows, ["who"], "t", 100, {"total": F.col("n")})
    assert found.columns == ["who", "started", "ended", "total"]
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, want))
    assert len(want) > 50 and sum(w[0] == "edge" for w in want) == 3
    assert sessions(rows.limit(0), ["who"], "t", 100, {"total": F.col("n")}).collect() == []
