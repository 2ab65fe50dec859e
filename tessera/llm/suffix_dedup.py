"""Remove passages that an earlier document already holds, by a distributed merge sort of suffixes.

A byte goes if a string of ``length`` bytes that covers it also starts in a
document with a smaller id. Sorting every suffix of a corpus would multiply it
by the string length, so only suffixes at content-chosen anchors are sorted:

1. The texts are dealt into chunks of a few megabytes. In each chunk, every
   window of ``length`` bytes marks the short substring with the least hash in
   it as an anchor. Equal windows mark the same anchors, wherever they stand.
2. Anchors whose substring occurs in one document only can't lie in a repeated
   window. Their hashes are counted over the corpus and those anchors dropped.
3. The suffixes at the remaining anchors are sorted within each chunk, equal
   contexts collapse to their first document, and the sorted runs are sent,
   front-coded (each suffix without the words it shares with the one before),
   to the task that owns their first bytes.
4. That task merges the runs with a loser tree that carries the length of the
   common prefix with the last winner, so a known prefix is never compared
   again. In merged order, equal strings are neighbours: ranges with a common
   prefix, split by the bytes before the anchor, show which windows also start
   in an earlier document.
5. The covered ranges return to their chunk, which cuts them out of its texts.

Chunks and buckets grow in number, not in size, with the corpus. A passage held
by many documents reaches a bucket once per chunk where its surroundings are the
same. Near its edges, where each document goes on in its own way, it does so once
per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textbytes import binary_column, joined_bytes, sliding, substring_hashes
from tessera.sources import warehouse

ANCHOR_BYTES = 20
CHUNK_BYTES = 8 << 20
# Bytes hashed at a time, so that the temporary arrays stay in the processor's cache.
SLICE = 1 << 17
# Anchors whose surroundings are gathered at a time: each takes a kilobyte until they are packed into words.
GATHERED = 1 << 13
NO_ID = np.iinfo(np.int64).max
WORD = 8


def _chunk_layout(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The chunk's rows in an order that any rerun repeats, their joined bytes and offsets."""
    order = pc.sort_indices(table, sort_keys=[("id", "ascending"), ("text", "ascending")])
    table = table.take(order)
    return table, *joined_bytes(table["text"])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows of ``length`` bytes within one text."""
    width = length - ANCHOR_BYTES + 1
    ends, starts = offsets[1:], offsets[:-1]
    found, hashed = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    top = np.iinfo(np.uint64).max
    for low in range(0, len(data), SLICE):
        a, b = max(0, low - width), min(len(data), low + SLICE + 2 * length)
        if b - a < length:
            continue
        h = substring_hashes(data[a:b], ANCHOR_BYTES)
        near = slice(*np.searchsorted(ends, [a, b + length]))

        def crossing(size: int, near=near, a=a) -> np.ndarray:
            """Positions whose string of ``size`` bytes would run past the end of its text."""
            at = ends[near, None] - np.arange(1, size)
            return at[at >= starts[near, None]] - a

        out = crossing(ANCHOR_BYTES)
        h[out[(out >= 0) & (out < len(h))]] = top
        least = sliding(np.minimum, h, width)
        out = crossing(length)
        least[out[(out >= 0) & (out < len(least))]] = 0
        # A position is an anchor if the least hash of some window that holds it is its own.
        padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
        at = np.flatnonzero((sliding(np.maximum, padded, width) == h) & (h != top))
        at = at[(at + a >= low) & (at + a < low + SLICE)]
        found.append(at + a)
        hashed.append(h[at])
    return np.concatenate(found), np.concatenate(hashed)


def _split(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of equal neighbours."""
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    return first, np.diff(np.r_[first, len(key)])


def _ids(table: pa.Table) -> np.ndarray:
    return table["id"].fill_null(NO_ID).to_numpy()


def _context(data: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, span: int, step: int) -> np.ndarray:
    """``span`` bytes after (step 1) or before (step -1) each position as big-endian words; 0xFF outside the text."""
    pos = at[:, None] + np.arange(span) * step - (step < 0)
    inside = (pos >= low[:, None]) & (pos < high[:, None])
    out = np.full((len(at), -(-span // WORD) * WORD), 0xFF, np.uint8)
    out[:, :span] = np.where(inside, data[np.clip(pos, 0, max(0, len(data) - 1))], 0xFF)
    return out.view(">u8")


def _contexts(data: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """Of each anchor, the words of the ``length`` bytes from it on and of those before it that a window can hold."""
    back = length - ANCHOR_BYTES
    words = np.empty((len(at), -(-length // WORD) - (-back // WORD)), ">u8")
    for a in range(0, len(at), GATHERED):
        near = [x[a : a + GATHERED] for x in (at, low, high)]
        words[a : a + GATHERED] = np.hstack([_context(data, *near, length, 1), _context(data, *near, back, -1)])
    return words


def _common(rows: np.ndarray) -> np.ndarray:
    """Bytes that each row of words shares with the row before; 0 for the first."""
    out = np.zeros(len(rows), np.int64)
    for a in range(1, len(rows), SLICE):
        text = np.ascontiguousarray(rows[a - 1 : a + SLICE], ">u8").view(np.uint8)
        differs = text[1:] != text[:-1]
        out[a : a + SLICE] = np.where(differs.any(1), differs.argmax(1), text.shape[1])
    return out


def hash_runs(length: int, buckets: int) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Per bucket, the chunk's anchor hashes; twice where two of its own documents hold one."""
        table, data, offsets = _chunk_layout(table)
        at, h = anchors(data, offsets, length)
        ids = _ids(table)[np.searchsorted(offsets, at, side="right") - 1]
        order = np.lexsort((ids, h))
        h, ids = h[order], ids[order]
        first, count = _split(h)
        last = first + count - 1
        h = np.repeat(h[first], 1 + (ids[first] != ids[last]))
        bucket, short = h % np.uint64(buckets), (h >> np.uint64(32)).astype(np.uint32)
        order = np.argsort(bucket, kind="stable")
        bucket, short = bucket[order], short[order]
        first, count = _split(bucket)
        return pa.table({
            "bucket": bucket[first].astype(np.int64),
            "chunk": np.full(len(first), key[0].as_py(), np.int64),
            "hashes": binary_column(short.view(np.uint8), np.r_[first, len(short)] * 4),
        })

    return run


def repeated_hashes(key: tuple, table: pa.Table) -> pa.Table:
    """Of each chunk's hashes, those that two documents of the corpus hold."""
    runs = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["hashes"]]
    # All runs are looked up at once: their number grows with the corpus, and so does that of the buckets.
    hashes, cuts = np.concatenate(runs), np.r_[0, np.cumsum([len(x) for x in runs])]
    value, count = np.unique(hashes, return_counts=True)
    keep = np.isin(hashes, value[count > 1])
    # A chunk sends a hash twice if two of its own documents hold it; it gets it back once.
    second = np.r_[False, hashes[1:] == hashes[:-1]]
    second[cuts[:-1][cuts[:-1] < len(hashes)]] = False
    keep &= ~second
    cuts = np.r_[0, np.cumsum(keep)][cuts]
    return pa.table({
        "chunk": table["chunk"],
        "bucket": table["bucket"],
        "hashes": binary_column(hashes[keep].view(np.uint8), cuts * 4),
    }).filter(pa.array(np.diff(cuts) > 0))


def suffix_runs(length: int, buckets: int) -> Callable:
    def run(key: tuple, texts: pa.Table, marks: pa.Table) -> pa.Table:
        """Per bucket, the sorted front-coded suffixes at the chunk's repeated anchors."""
        empty = pa.table({n: pa.array([], t) for n, t in RUN_ARROW})
        if not len(texts) or not len(marks):
            return empty
        chunk = key[0].as_py()
        table, data, offsets = _chunk_layout(texts)
        at, h = anchors(data, offsets, length)
        bucket = (h % np.uint64(buckets)).astype(np.int64)
        tag = (bucket.astype(np.uint64) << np.uint64(32)) | (h >> np.uint64(32))
        wanted = np.concatenate([
            np.frombuffer(x.as_buffer(), np.uint32).astype(np.uint64) | np.uint64(b << 32)
            for b, x in zip(marks["bucket"].to_pylist(), marks["hashes"])
        ])
        keep = np.isin(tag, wanted)
        at, bucket = at[keep], bucket[keep]
        text = np.searchsorted(offsets, at, side="right") - 1
        low, high, ids = offsets[text], offsets[text + 1], _ids(table)[text]
        back = length - ANCHOR_BYTES
        words, width = _contexts(data, at, low, high, length), -(-length // WORD)
        order = np.lexsort((ids, *words.T[::-1], bucket))
        at, bucket, ids, words, low, high = (x[order] for x in (at, bucket, ids, words, low, high))
        # Equal contexts: later documents are covered by the first one here and need no further look.
        same = np.r_[False, (words[1:] == words[:-1]).all(1) & (bucket[1:] == bucket[:-1])]
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(at))))
        left, right = np.minimum(at - low, back), np.minimum(high - at, length)
        repeat = ids > ids[first]
        known = repeat & (left + right >= length)
        spans = np.stack([at - left, at + right], 1)[known].astype(np.int64)
        at, bucket, ids, words, left, right = (x[~repeat] for x in (at, bucket, ids, words, left, right))
        after, before = words[:, :width], words[:, width:].astype(">u8")
        first, count = _split(bucket)
        shared = _common(after) // WORD
        shared[first] = 0
        fresh = np.arange(after.shape[1]) >= shared[:, None]
        ends = np.r_[0, np.cumsum(fresh.sum(1))]
        cuts = np.r_[first, len(at)]
        place = np.stack([ids, at, left, right], 1).astype(np.int64)
        covered = [spans.tobytes()] + [b""] * (len(first) - 1)
        return pa.table({
            "bucket": bucket[first],
            "chunk": np.full(len(first), chunk, np.int64),
            "shared": binary_column(shared.astype(np.uint8), cuts),
            "suffixes": binary_column(after[fresh].astype(">u8").view(np.uint8), ends[cuts] * WORD),
            "before": binary_column(before.view(np.uint8).ravel(), cuts * before.shape[1] * WORD),
            "place": binary_column(place.view(np.uint8).ravel(), cuts * 32),
            "spans": pa.array(covered, pa.binary()),
        }) if len(first) else empty

    return run


RUN_ARROW = [("bucket", pa.int64()), ("chunk", pa.int64())] + [
    (n, pa.binary()) for n in ("shared", "suffixes", "before", "place", "spans")
]
RUN_SCHEMA = "bucket long, chunk long, shared binary, suffixes binary, before binary, place binary, spans binary"


def decode_run(shared: np.ndarray, fresh: np.ndarray, width: int) -> np.ndarray:
    """Rows of words from a front-coded run: each word comes from the last row that brought its own."""
    own = np.arange(width) >= shared[:, None]
    rows = np.zeros(own.shape, ">u8")
    rows[own] = fresh
    source = np.maximum.accumulate(np.where(own, np.arange(len(shared))[:, None], 0), axis=0)
    return np.take_along_axis(rows, source, axis=0)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree; yields (run, index) in order.

    A run is (words shared with the row before, rows of words). Only the heads
    of the runs are Python numbers, which take several times the room. Each head
    carries the number of words it shares with the last winner. The head that
    shares more is smaller; only heads that share equally many are compared,
    from the first word not known to be equal.
    """
    k = len(runs)
    shared, index = [0] * k, [0] * k
    heads = [rows[0].tolist() for _, rows in runs]
    width = len(heads[0])

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two heads; the loser learns what it shares with the winner."""
        h, other = shared[a], shared[b]
        if h != other:
            return (a, b) if h > other else (b, a)
        if h < 0:
            return a, b
        x, y = heads[a], heads[b]
        while h < width and x[h] == y[h]:
            h += 1
        if h == width or x[h] < y[h]:
            shared[b] = h
            return a, b
        shared[a] = h
        return b, a

    # The tree's inner nodes hold losers; leaf i stands below node (i + k) // 2.
    losers = [0] * k
    level = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        level[node], losers[node] = play(level[2 * node], level[2 * node + 1])
    winner = level[1] if k > 1 else 0
    while shared[winner] >= 0:
        i = index[winner]
        yield winner, i
        known, rows = runs[winner]
        index[winner] = i = i + 1
        if i < len(rows):
            heads[winner], shared[winner] = rows[i].tolist(), known.item(i)
        else:
            shared[winner] = -1
        node = (winner + k) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def covered_spans(rows: np.ndarray, before: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """For suffixes in sorted order, the span of each that an earlier document also holds; else (0, 0)."""
    ids, at, left, right = place.T
    n, back = len(ids), length - ANCHOR_BYTES
    after = np.minimum(_common(rows), length)
    order = np.lexsort(before.T[::-1])
    shared_left = np.empty(n, np.int64)
    sorted_left = np.minimum(_common(before[order]), back)
    least, most = np.full(n, back + 1), np.full(n, -1)
    for j in range(back + 1):
        # Windows that begin j bytes before the anchor: equal if these bytes and the rest are.
        shared_left[order] = np.cumsum(sorted_left < j) if j else 0
        use = np.flatnonzero((left >= j) & (right >= length - j))
        key = (np.cumsum(after < length - j) * (n + 1) + shared_left)[use]
        by_key = np.argsort(key, kind="stable")
        first, count = _split(key[by_key])
        if not len(first):
            continue
        owner = ids[use][by_key]
        hit = use[by_key[owner > np.repeat(np.minimum.reduceat(owner, first), count)]]
        least[hit] = np.minimum(least[hit], j)
        most[hit] = j
    found = most >= 0
    return np.where(found[:, None], np.stack([at - most, at - least + length], 1), 0)


def merge_bucket(length: int) -> Callable:
    width = -(-length // WORD)
    back = -(-(length - ANCHOR_BYTES) // WORD)

    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Merge the runs of one bucket and send each chunk its covered spans."""
        get = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table[name]]
        shared = get("shared", np.uint8)
        start = np.r_[0, np.cumsum([len(s) for s in shared])]
        # Every run begins with a whole row, so all of them decode as one.
        shared = np.concatenate(shared)
        decoded = decode_run(shared, np.concatenate(get("suffixes", ">u8")), width)
        merged = merge_runs([(shared[a:b], decoded[a:b]) for a, b in zip(start, start[1:])])
        order = np.fromiter((start[r] + i for r, i in merged), np.int64, start[-1])
        before = np.concatenate(get("before", ">u8")).reshape(-1, back)
        place = np.concatenate(get("place", np.int64)).reshape(-1, 4)
        spans = np.zeros((len(order), 2), np.int64)
        spans[order] = covered_spans(decoded[order], before[order], place[order], length)
        out = []
        for i, known in enumerate(get("spans", np.int64)):
            own = spans[start[i] : start[i + 1]]
            out.append(known.tobytes() + own[own[:, 1] > 0].tobytes())
        return pa.table({"chunk": table["chunk"], "spans": pa.array(out, pa.binary())})

    return run


def whole_characters(kept: Column) -> Column:
    """The text of UTF-8 bytes without the pieces of characters that a cut left behind."""
    # Latin-1 maps every byte to one character, so a pattern can tell sound sequences from torn ones.
    as_bytes = F.decode(kept, "ISO-8859-1")
    sound = r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}"
    torn = rf"((?:{sound})++)|[\x80-\xFF]"
    repaired = F.encode(F.regexp_replace(as_bytes, torn, "$1"), "ISO-8859-1")
    return F.when(F.is_valid_utf8(kept.cast("string")), kept.cast("string")).otherwise(repaired.cast("string"))


def removed_runs(spans: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each maximal run of bytes that spans cover; each span lies in one text."""
    start, end = spans[np.argsort(spans[:, 0], kind="stable")].T
    text = np.searchsorted(offsets, start, side="right") - 1
    reach = np.maximum.accumulate(end)
    first = np.flatnonzero(np.r_[True, (start[1:] > reach[:-1]) | (text[1:] != text[:-1])][: len(start)])
    last = first + np.diff(np.r_[first, len(start)]) - 1
    return start[first], reach[last], text[first]


def cut_spans(key: tuple, texts: pa.Table, spans: pa.Table) -> pa.Table:
    """The chunk's rows with what is left of each text and counts of what went."""
    table, data, offsets = _chunk_layout(texts)
    found = [np.frombuffer(x.as_buffer(), np.int64) for x in spans["spans"]]
    start, end, text = removed_runs(np.concatenate([np.zeros(0, np.int64), *found]).reshape(-1, 2), offsets)
    # Runs don't overlap, so one byte for each byte of text holds the sum of their edges.
    gone = np.zeros(len(data) + 1, np.int8)
    gone[start] += 1
    gone[end] -= 1
    kept = np.cumsum(gone[:-1], dtype=np.int8) == 0
    sizes = np.diff(offsets)
    removed = np.zeros(len(sizes), np.int64)
    np.add.at(removed, text, end - start)
    return pa.table({
        "row": table["row"],
        "kept": binary_column(data[kept], np.r_[0, np.cumsum(sizes - removed)]),
        "n_bytes": sizes.astype(np.int64),
        "n_removed": removed,
        "n_spans": np.bincount(text, minlength=len(sizes)).astype(np.int64),
    })


def remove_repeated_passages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Cut out every byte covered by a ``length``-byte string that also starts in an earlier document.

    Returns one row per input row: ``row`` (a struct of all input columns but
    the text), ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed runs). Strings are judged on the input, never
    cross texts, and may begin inside a character. A null text counts as empty.
    Rows that share an id don't remove each other's text; a null id comes after
    all others. Texts shorter than ``length`` stay whole.
    """
    if length <= ANCHOR_BYTES:
        raise ValueError(f"length must exceed {ANCHOR_BYTES}")
    spark = docs.sparkSession
    body = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(math.ceil(total / chunk_bytes), int(spark.conf.get("spark.sql.shuffle.partitions")))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    chunked = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(parts)).alias("chunk"),
        F.col(id_col).cast("long").alias("id"), body.alias("text"), F.struct(*others).alias("row"),
    )
    row = chunked.schema["row"].dataType.simpleString()
    hashes = chunked.groupBy("chunk").applyInArrow(
        hash_runs(length, parts), "bucket long, chunk long, hashes binary"
    )
    marks = hashes.groupBy("bucket").applyInArrow(
        repeated_hashes, "chunk long, bucket long, hashes binary"
    )
    by_chunk = chunked.groupBy("chunk")
    runs = by_chunk.cogroup(marks.groupBy("chunk")).applyInArrow(suffix_runs(length, parts), RUN_SCHEMA)
    spans = runs.groupBy("bucket").applyInArrow(merge_bucket(length), "chunk long, spans binary")
    return by_chunk.cogroup(spans.groupBy("chunk")).applyInArrow(
        cut_spans, f"row {row}, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def cut_documents(docs: DataFrame, *, text_col: str = "text", **options) -> DataFrame:
    """The documents without repeated passages, their other columns unchanged.

    A character of which only some bytes were cut goes as a whole. A document
    whose whole text was cut goes; one that had no text stays.
    """
    left = remove_repeated_passages(docs, text_col=text_col, **options)
    columns = [F.col("text") if c == text_col else F.col(f"row.`{c}`") for c in docs.columns]
    whole = left.where("n_removed = 0 or n_removed < n_bytes").withColumn("text", whole_characters(F.col("kept")))
    return whole.select(*[c.alias(name) for c, name in zip(columns, docs.columns)])


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What passage removal leaves of each document: sizes, removed runs and a digest of the rest."""
    docs = warehouse.table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
