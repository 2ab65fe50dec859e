"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length decides how they fit together, and a
sequence of ``capacity`` tokens has at most ``capacity`` different lengths. So
the packing is planned on that small table, whatever the size of the corpus:

1. Linear grouping: the large lengths are dealt, in order, into groups of equal
   cardinality, and each group counts as pieces of its largest length.
2. With so few sizes, the configurations (which sizes share a sequence) are
   optimised by column generation over a linear program.
3. The actual pieces take the places of the rounded ones.
4. What is left, and every small piece, goes where it leaves the least room.

The plan says, for a range of ranks among the pieces of one length, which
sequences and offsets they take. Spark ranks the pieces and looks them up.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.numbering import number_within
from tessera.llm.wordcache import WordEncoder
from tessera.session import job_folder, settings
from tessera.sources import warehouse

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUPS = 48
# Lengths above this share of a sequence are planned by configurations.
LARGE_SHARE = 1 / 3
TEXTS_AT_ONCE = 1_000

PLAN_SCHEMA = "length long, rank_from long, rank_to long, first_sequence long, first_offset long, per_sequence long"


def configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """How often to use which combination of sizes, by column generation over the linear program.

    ``sizes`` are distinct. Returns (pieces of each size, number of sequences) pairs.
    """
    k = len(sizes)
    columns = np.diag(np.maximum(1, capacity // sizes)).astype(float)
    amount = counts / np.diag(columns)
    for _ in range(20 * k):
        worth = np.linalg.solve(columns.T, np.ones(k))
        # The most valuable combination that fits: an unbounded knapsack over the capacity.
        best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = np.flatnonzero(sizes <= room)
            value = best[room - sizes[fits]] + worth[fits]
            i = int(value.argmax())
            if value[i] > best[room - 1] + 1e-12:
                best[room], choice[room] = value[i], fits[i]
            else:
                best[room], choice[room] = best[room - 1], -1
        if best[capacity] <= 1 + 1e-7:
            break
        entering, room = np.zeros(k), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                entering[choice[room]] += 1
                room -= int(sizes[choice[room]])
        change = np.linalg.solve(columns, entering)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratio.argmin())
        amount = amount - ratio[leaving] * change
        amount[leaving] = ratio[leaving]
        columns[:, leaving] = entering
    return [(columns[:, i].astype(int), float(amount[i])) for i in range(k)]


class _Queue:
    """Pieces of some lengths in order, taken by number; knows each one's rank among its length."""

    def __init__(self, runs: list[list[int]]):
        self.runs = runs[::-1]  # [length, first rank, number]

    def take(self, n: int) -> list[tuple[int, int, int]]:
        out = []
        while n and self.runs:
            run = self.runs[-1]
            m = min(n, run[2])
            out.append((run[0], run[1], m))
            run[1] += m
            run[2] -= m
            n -= m
            if not run[2]:
                self.runs.pop()
        return out


def plan_packing(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple[int, ...]]:
    """Place ``counts[length]`` pieces of each length; rows as in ``PLAN_SCHEMA``.

    The plan has a few rows for each length at most, however many pieces there are.
    """
    plan: list[tuple[int, ...]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, number of sequences)
    opened = 0
    lengths = sorted((n for n in counts if counts[n]), reverse=True)
    large = [n for n in lengths if LARGE_SHARE * capacity < n < capacity]
    n_large = sum(counts[n] for n in large)
    ranked = {n: 0 for n in lengths}
    left: dict[int, list[tuple[int, int]]] = {n: [] for n in lengths}  # (first rank, number)

    if n_large:
        size = math.ceil(n_large / groups)
        feed = _Queue([[n, 0, counts[n]] for n in large])
        members = [g for _ in range(groups) if (g := feed.take(size))]
        # Groups with the same largest length are one size.
        merged: dict[int, list[list[int]]] = {}
        for g in members:
            merged.setdefault(g[0][0], []).extend([list(x) for x in g])
        sizes = np.array(sorted(merged, reverse=True))
        queues = [_Queue(merged[s]) for s in sizes]
        total = np.array([sum(x[2] for x in merged[s]) for s in sizes], float)
        for combination, amount in configurations(sizes, total, capacity):
            n = int(amount + 1e-9)
            if not n:
                continue
            # Each slot takes n actual pieces; runs of equal lengths cut the sequences into segments.
            slots = [queues[i].take(n) for i, m in enumerate(combination) for _ in range(m)]
            cuts = sorted({0, n} | {int(c) for s in slots for c in np.cumsum([x[2] for x in s])})
            used = dict.fromkeys(cuts[:-1], 0)
            for s in slots:
                at = 0
                for length, rank, m in s:
                    for a in (c for c in cuts[:-1] if at <= c < at + m):
                        b = min(cuts[cuts.index(a) + 1], at + m)
                        plan.append((length, rank + a - at, rank + b - at, opened + a, used[a], 1))
                        used[a] += length
                    at += m
            for a, b in zip(cuts, cuts[1:]):
                room.setdefault(capacity - used[a], []).append((opened + a, b - a))
            opened += n
        for q in queues:
            for length, rank, m in q.runs:
                left[length].append((rank, m))
    for n in lengths:
        if n not in large:
            left[n].append((0, counts[n]))
        del ranked[n]

    for length in lengths:
        for rank, n in left[length]:
            while n:
                fitting = [f for f in room if f >= length]
                if fitting:
                    free = min(fitting)
                    first, many = room[free].pop()
                    if not room[free]:
                        del room[free]
                else:
                    free, first = capacity, opened
                    many = max(1, n // (capacity // length))
                    opened += many
                each = min(free // length, n)
                full = min(many, n // each)
                plan.append((length, rank, rank + full * each, first, capacity - free, each))
                if free > each * length:
                    room.setdefault(free - each * length, []).append((first, full))
                if many > full:
                    room.setdefault(free, []).append((first + full, many - full))
                rank += full * each
                n -= full * each
    return plan


def token_pieces(
    docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut what exceeds ``capacity``.

    Returns per piece the document's id, ``piece``, ``start``, ``length`` and
    ``ids_crc32``, the CRC-32 of its ids as little-endian 32-bit numbers. A
    null text counts as empty and gives one piece that holds the end id alone.
    """
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                data, edges = encoder.encode(some["text"])
                rows = []
                for i, (first, last) in enumerate(pairwise(edges.tolist())):
                    ids = data[first:last] + end
                    rows += [
                        (i, at // step, at // 4, min(step, len(ids) - at) // 4, zlib.crc32(ids[at : at + step]))
                        for at in range(0, len(ids), step)
                    ]
                row, *columns = map(pa.array, zip(*rows))
                yield pa.record_batch(
                    [some["id"].take(row), columns[0].cast(pa.int32()), *columns[1:]],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).mapInArrow(encode, "id long, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece (``id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` must read the same on every pass, as a stored table does.
    Repeated rows are separate pieces. An empty input gives no rows.
    """
    spark = pieces.sparkSession
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(plan_packing(counts, capacity), PLAN_SCHEMA)
    ranked = number_within(pieces, "length", ["id", "piece", "ids_crc32"], "rank")
    # A few plan rows for each of at most ``capacity`` lengths.
    placed = ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "planned")),
        (F.col("length") == F.col("planned")) & (F.col("rank") >= F.col("rank_from")) & (F.col("rank") < F.col("rank_to")),
    )
    nth = F.col("rank") - F.col("rank_from")
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + F.pmod(nth, F.col("per_sequence")) * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, **options) -> DataFrame:
    """Tokenize, cut and pack ``docs``; the pieces are stored once in the cluster's shared folder."""
    spark = docs.sparkSession
    stored = job_folder(spark, "pieces")
    # Texts can be long; fewer at once bound what a task holds outside the heap.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(TEXTS_AT_ONCE)}):
        token_pieces(docs, tokenizer, **options).write.parquet(stored)
    packed = pack_pieces(spark.read.parquet(stored), options.get("capacity", SEQUENCE_TOKENS))
    return packed.withColumnRenamed("id", options.get("id_col", "doc_id"))


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The tokenizer that ends words in its vocabulary, from ``tokenizer_dir`` or the folder in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    return pack_documents(warehouse.table(spark, folder, "documents"), read_tokenizer(tokenizer_dir))
