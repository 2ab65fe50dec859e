"""Importance resampling against a plain version on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tessera.llm import resampling


def buckets_of(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", small)
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_draw(rows, target):
    all_docs = Counter(b for _, t in rows for b in buckets_of(t)[1])
    wanted = Counter(b for t in target for b in buckets_of(t)[1])
    s_all, t_all = sum(all_docs.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((all_docs[b] + 1) * t_all)))
    out = []
    for i, t in rows:
        words, found = buckets_of(t)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    drawn = {r: n for n, r in enumerate(able[: 25 * len(able) // 100], 1)}
    return Counter((*r, drawn.get(r)) for r in out)


def test_draws_what_a_plain_version_draws(spark):
    rng = random.Random(11)
    words = ["Éa", "éa", "X1", "x1", "人人", " b", "on", "In", "k-9", "a_b", "ß"] + [f"w{i}" for i in range(300)]
    say = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choices(words, k=n))
    rows = [(i, say(rng.randint(0, 60))) for i in range(900)] + [(None, say(40)), (2000, None), (2001, ""), (2002, "W1 " * 40_000)]
    target = [say(30) for _ in range(20)] + [None, "w1 w2 w3 " * 50]
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id long, text string, rank int, segment string")
    drawn = resampling.draw_towards(docs.repartition(7), spark.createDataFrame([(t,) for t in target], "text string"))
    assert Counter(map(tuple, drawn.collect())) == plain_draw(rows, target)


def test_ranks_are_exact_with_ties_and_a_hot_score(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([0, 0, 0, rng.randint(-50, 50)])) for i in range(5000)]
    table = spark.createDataFrame(rows, "id long, score long").repartition(6, "id")
    got = {r.id: r["rank"] for r in resampling.rank_highest(table, "score", "id", 3000).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {i: n if n <= 3000 else None for n, (i, _) in enumerate(order, 1)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resampling.draw_towards(none, one).collect() == []
    assert [(r.n_features, r.weight, r["rank"]) for r in resampling.draw_towards(one, none).collect()] == [(3, -693, None)]
