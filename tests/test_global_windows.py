"""Whole-table rank, running total and row number against brute force on skewed, tied input."""

import random

from pyspark.sql import functions as F

from tessera.operators.global_windows import global_row_number, grouped_running_total, ordered_totals


def _skewed_values(n=3000, seed=5):
    # Made-up sales: a third of the rows share one value, the rest have ties and negatives.
    rng = random.Random(seed)
    return [(f"s{i}", 0 if i % 3 == 0 else rng.randint(-20, 400)) for i in range(n)]


def test_ordered_totals_match_brute_force(spark):
    rows = _skewed_values()
    df = spark.createDataFrame(rows, "item string, sales long").repartition(7)
    got = {
        r.item: (r.global_rank, r.dense, r.running_total)
        for r in ordered_totals(df, "sales", "sales", dense_rank_col="dense", buckets=16).collect()
    }
    values = sorted({v for _, v in rows}, reverse=True)
    for item, v in rows:
        rank = 1 + sum(1 for _, w in rows if w > v)
        dense = 1 + values.index(v)
        running = sum(w for _, w in rows if w >= v)
        assert got[item] == (rank, dense, running), item


def test_ordered_totals_ascending(spark):
    rows = [("a", 3), ("b", 1), ("c", 1), ("d", 2)]
    df = spark.createDataFrame(rows, "item string, v long")
    got = {r.item: (r.global_rank, r.running_total) for r in ordered_totals(df, "v", "v", descending=False).collect()}
    assert got == {"b": (1, 2), "c": (1, 2), "d": (3, 4), "a": (4, 7)}


def test_running_total_of_a_group_that_holds_most_rows(spark):
    # Made-up sales of a hot, a small and an unnamed group.
    rows = [("hot" if i % 10 else None if i % 20 else "small", item, v) for i, (item, v) in enumerate(_skewed_values())]
    df = spark.createDataFrame(rows, "grp string, item string, v long").repartition(5)
    order = [F.col("v").desc(), F.col("item").asc()]
    totals = grouped_running_total(df, "grp", order, F.col("v"), "total")
    got = {r.item: (r.rn, r.total) for r in grouped_running_total(totals, "grp", order, F.lit(1), "rn").collect()}
    want, seen = {}, {}
    for grp, item, v in sorted(rows, key=lambda r: (-r[2], r[1])):
        n, total = seen.get(grp, (0, 0))
        want[item] = seen[grp] = (n + 1, total + v)
    assert got == want


def test_row_number_over_many_partitions(spark):
    df = spark.range(0, 5000).withColumn("k", F.col("id") % 11).repartition(13, "k")
    numbered = global_row_number(df)
    rns = sorted(r.rn for r in numbered.select("rn").collect())
    assert rns == list(range(1, 5001))
    assert numbered.select("id").distinct().count() == 5000
