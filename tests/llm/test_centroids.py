"""K-means over subvector dictionaries against a plain loop over made-up vectors."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tessera.llm import centroids


def plain_kmeans(rows, k, rounds):
    """Every vector against every centroid, with Python's whole numbers."""
    scaled = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    digest = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    middles = [v for _, v in sorted(scaled, key=lambda r: (digest(r[0]), r[1]))[:k]]
    squared = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for turn in range(rounds + 1):
        near = [min((squared(v, c), n) for n, c in enumerate(middles)) for _, v in scaled]
        if turn < rounds:
            for n in range(len(middles)):
                own = [v for (_, v), (_, m) in zip(scaled, near) if m == n]
                if own:
                    middles[n] = [sum(xs) // len(own) for xs in zip(*own)]
    return Counter((i, n, d) for (i, _), (d, n) in zip(scaled, near)), middles


def test_clusters_are_those_of_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    kinds = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in kinds[i % 6] + rng.normal(scale=0.4, size=8)]) for i in range(500)]
    # A hot vector, two equal ids and a null one.
    rows += [(1000 + i, rows[0][1]) for i in range(250)] + [(7, rows[7][1]), (None, rows[8][1])]
    odd = [
        (2001, None), (2002, [1.0] * 7), (2003, [1.0] * 7 + [None]), (2004, [math.nan] * 8),
        (2005, [math.inf] * 8), (2006, []), (2007, [1e300] * 8),
    ]
    table = spark.createDataFrame([(*r, "x", 5) for r in rows + odd], "vec_id long, embedding array<double>, cluster string, id int")
    assigned, middles = centroids.cluster_vectors(table.repartition(5), clusters=9, dimensions=8)
    want, want_middles = plain_kmeans(rows, 9, 3)
    assert Counter(map(tuple, assigned.collect())) == want
    assert middles == want_middles


@pytest.mark.parametrize("spread", [2, 2000])
def test_dictionaries_lose_nothing(spread):
    matrix = np.random.default_rng(1).integers(-spread, spread, (300, 7))
    blocks = centroids.subvector_blocks(matrix)
    assert (np.hstack([entries[codes] for entries, codes in blocks]) == matrix).all()
    # Few different values share blocks, many don't.
    assert (len(blocks) < 7) == (spread == 2)


def test_fewer_vectors_than_clusters_and_none(spark):
    few = spark.createDataFrame([("a", [0.5, 1.0]), ("b", [9.0, 9.0])], "vec_id string, embedding array<float>")
    assigned, middles = centroids.cluster_vectors(few, dimensions=2)
    assert sorted(middles) == [[32, 64], [576, 576]] and {r.distance for r in assigned.collect()} == {0}
    assigned, middles = centroids.cluster_vectors(few.limit(0), dimensions=2)
    assert assigned.collect() == [] and middles == []
