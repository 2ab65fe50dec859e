"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Every distinct text gets MinHash values of its five-word shingles. Texts
   that agree in a whole band of values share a bucket.
2. Each text is compared with the first one of its bucket, a few MinHash values
   at a time. After each few, the posterior probability that the similarity
   reaches the threshold follows from the matches so far; a pair goes when it
   falls below a tolerance. Texts that don't pass with the first one are
   compared with the rest of their bucket.
3. Surviving pairs join texts into candidate clusters. Within a cluster, the
   similarity of every pair is computed exactly from the shingles.

Buckets and clusters of any size are cut into blocks, and a task sees two
blocks at a time. Pairs never become rows: a task returns one row per text,
with its number of links and one text it hangs together with.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.textbytes import MULTIPLIER, joined_bytes, mix
from tessera.session import job_folder
from tessera.sources import warehouse

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 24, 5
VALUES = BANDS * BAND_VALUES
COMPARED_AT_ONCE = 20
TOLERANCE = 1e-6
BLOCK = 512
ROWS_PER_TASK = 2000
SLICE = 1 << 17

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``size`` words and the text each belongs to.

    Words are parted by ASCII white space. A text of fewer words is one shingle.
    """
    word = ~BLANK[data]
    begin, end = word.copy(), word.copy()
    begin[1:] &= ~word[:-1]
    end[:-1] &= ~word[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begin[edges] = word[edges]
    end[edges - 1] = word[edges - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(MULTIPLIER, len(data)), out=total[1:])
    words = mix((total[ends] - total[starts]) * _powers(INVERSE, len(data))[starts])
    text = np.searchsorted(offsets, starts, side="right") - 1
    count = np.bincount(text, minlength=len(offsets) - 1)
    # Words past the end of a text don't count, which also serves texts of fewer words.
    first = np.r_[0, np.cumsum(count)]
    place = np.arange(len(words)) - first[text]
    hashes = np.zeros(len(words), np.uint64)
    for k in range(size):
        inside = place + k < count[text]
        moved = np.r_[words[k:], np.zeros(k, np.uint64)]
        hashes = hashes * np.uint64(MULTIPLIER) + np.where(inside, moved, np.uint64(k + 1))
    keep = (place + size <= count[text]) | (place == 0)
    return mix(hashes[keep]), text[keep]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """MinHash bands and a byte of each MinHash value; null for texts without words."""
    for batch in batches:
        data, offsets = joined_bytes(batch["text"])
        least = np.full((len(offsets) - 1, VALUES), np.iinfo(np.uint64).max)
        # Slices of whole texts, small enough for the processor's cache.
        cuts = [0]
        while cuts[-1] < len(offsets) - 1:
            reach = np.searchsorted(offsets, offsets[cuts[-1]] + SLICE, side="right") - 1
            cuts.append(max(cuts[-1] + 1, int(reach)))
        for a, b in zip(cuts, cuts[1:]):
            hashes, text = shingle_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            if len(hashes):
                first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
                for k in range(VALUES):
                    least[a + text[first], k] = np.minimum.reduceat(hashes * FACTORS[k], first)
        spoken = (least != np.iinfo(np.uint64).max).any(1)
        bands = np.zeros((len(least), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_VALUES):
            bands = bands * np.uint64(MULTIPLIER) + least[:, k::BAND_VALUES]
        bands, codes = mix(bands).view(np.int64), (least >> np.uint64(32)).astype(np.uint8)
        yield pa.record_batch({
            "id": batch["id"], "node": batch["node"],
            "bands": pa.array([x if ok else None for x, ok in zip(bands, spoken)], pa.list_(pa.int64())),
            "codes": pa.array([x.tobytes() if ok else None for x, ok in zip(codes, spoken)], pa.binary()),
        })


def matches_needed(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """After n compared values, how many must match for a pair to stay.

    With an even prior, the similarity's posterior after m matches of n is a
    beta distribution; its part above the threshold is the chance of at most m
    successes in n + 1 trials at the threshold.
    """
    out = []
    for n in range(COMPARED_AT_ONCE, VALUES + 1, COMPARED_AT_ONCE):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def may_be_near(left: np.ndarray, right: np.ndarray, needed: list[tuple[int, int]]) -> np.ndarray:
    """For each pair of code rows, whether it survives every comparison."""
    alive = np.arange(max(len(left), len(right)))
    matches, done = np.zeros(len(alive), np.int64), 0
    row = lambda codes, at: codes[at] if len(codes) > 1 else codes
    for n, least in needed:
        matches = matches + (row(left[:, done:n], alive) == row(right[:, done:n], alive)).sum(1)
        keep = matches >= least
        alive, matches, done = alive[keep], matches[keep], n
    out = np.zeros(max(len(left), len(right)), bool)
    out[alive] = True
    return out


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    return joined_bytes(column)[0].reshape(-1, VALUES)


def _roots(near: np.ndarray) -> np.ndarray:
    """The first member of each one's component, from a symmetric matrix of links."""
    root = np.full(len(near), -1)
    for i in range(len(near)):
        if root[i] < 0:
            root[i], front = i, [i]
            while front:
                found = np.flatnonzero(near[front].any(0) & (root < 0))
                root[found] = i
                front = found.tolist()
    return root


def _compare_pairs(needed: list[tuple[int, int]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = may_be_near(_codes(batch["codes"]), _codes(batch["leader_codes"]), needed)
            yield pa.record_batch({"node": batch["node"], "leader": batch["leader"], "near": pa.array(near)})

    return run


def _groups(*keys: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of each group of equal keys."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    yield from np.split(order, np.flatnonzero(new)[1:])


def _compare_rest(needed: list[tuple[int, int]]) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Compare the texts that ask with all others of their bucket's block."""
        codes, node = _codes(table["codes"]), table["node"].to_numpy()
        asks = table["asks"].to_numpy()
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for rows in _groups(table["block"].to_numpy(), table["bucket"].to_numpy()):
            root = np.arange(len(rows))
            for i in np.flatnonzero(asks[rows]):
                near = may_be_near(codes[rows[i]][None], codes[rows], needed)
                joined = np.unique(root[near])
                root[np.isin(root, joined)] = joined[0]
            # One row per text that hangs together with another one is enough.
            moved = np.flatnonzero(root != np.arange(len(rows)))
            a.append(node[rows[moved]])
            b.append(node[rows[root[moved]]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, from the shingles that more than one set holds."""
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingle, place, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(held > 1) - 1
    use = held[place] > 1
    member, column = member[use], number[place[use]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, (16 << 20) // (4 * len(sets)))
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        some = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((len(sets), int(column[some][-1]) - low + 1), np.float32)
        has[member[some], column[some] - low] = 1
        out += has @ has.T
    return out


def _verify(threshold: float) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Exact links between the texts of each pair of blocks of a cluster."""
        data, offsets = joined_bytes(table["text"])
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        names = ("cluster", "low", "high", "block")
        cluster, low, high, block = (table[c].to_numpy() for c in names)
        out = {"node": [], "links": [], "root": []}
        for rows in _groups(high, low, cluster):
            rows = rows[np.unique(node[rows], return_index=True)[1]]
            sets = [np.unique(shingle_hashes(data[offsets[i] : offsets[i + 1]], np.array([0, offsets[i + 1] - offsets[i]]))[0]) for i in rows]
            shared, size = shared_counts(sets), np.array([len(s) for s in sets], float)
            # Rounded up so that a similarity equal to the threshold counts.
            near = shared + 1e-6 * size >= threshold * (size[:, None] + size - shared)
            np.fill_diagonal(near, False)
            near &= near.T
            counted = near
            if low[rows[0]] != high[rows[0]]:
                # Pairs within one block are counted where that block meets itself.
                counted = near & (block[rows][:, None] != block[rows])
            out["node"].append(node[rows])
            out["links"].append(counted @ copies[rows])
            out["root"].append(node[rows][_roots(near)])
        return pa.table({k: np.concatenate(v).astype(np.int64) for k, v in out.items()})

    return run


def link_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``id_col``, ``text_key`` (equal for equal
    texts), ``label`` (equal within a class and nowhere else, whatever the
    ids), ``class_id`` (the smallest id in its class) and ``n_links`` (other
    rows at least that similar, copies included). Texts without words, and null
    texts, have no links and no label and are each a class of their own. A similar pair
    escapes the search with a probability below 0.0001.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "near_duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("node"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
    )
    signed = stored(texts.mapInArrow(_signatures, "id long, node long, bands array<long>, codes binary"), "signed")
    distinct = stored(
        signed.where(F.col("codes").isNotNull()).groupBy("node").agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("codes").alias("codes")
        ), "distinct",
    )
    codes = distinct.select("node", "codes")
    needed = matches_needed(threshold, TOLERANCE)

    placed = distinct.select("node", F.explode("bands").alias("bucket"))
    leaders = placed.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = stored(placed.join(leaders, "bucket"), "members")
    pairs = members.where("node <> leader").select("node", "leader").distinct()
    compared = stored(
        pairs.join(codes, "node")
        .join(codes.select(F.col("node").alias("leader"), F.col("codes").alias("leader_codes")), "leader")
        .mapInArrow(_compare_pairs(needed), "node long, leader long, near boolean"), "compared",
    )

    # Texts unlike the first of their bucket may still be like another one in it.
    crowd = members.where("n > 2")
    asking = crowd.join(compared.where("not near"), ["node", "leader"]).select("bucket", "node", "n")
    blocks = F.ceil(F.col("n") / BLOCK)
    every = F.explode(F.sequence(F.lit(0), blocks.cast("int") - 1))
    asked = asking.select("bucket", "node", every.alias("block"), F.lit(True).alias("asks"))
    held = crowd.join(asking.select("bucket").distinct(), "bucket", "left_semi").select(
        "bucket", "node", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"), F.lit(False).alias("asks")
    )
    tasks = lambda rows: max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_TASK)
    rest = asked.union(held).join(codes, "node").withColumn(
        "task", F.pmod(F.xxhash64("bucket", "block"), F.lit(tasks(crowd.count())))
    )
    more = rest.groupBy("task").applyInArrow(_compare_rest(needed), "a long, b long")
    near = compared.where("near").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    clusters = stored(connected_components(near.union(more)), "clusters")

    sizes = clusters.groupBy("label").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    chosen = clusters.join(sizes, "label").join(distinct.select("node", "id", "copies"), "node").select(
        "node", "id", "copies", F.col("label").alias("cluster"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"),
    )
    bodies = texts.select(F.col("node").alias("of"), F.col("id").alias("held_by"), "text")
    one_copy = (F.col("node") == F.col("of")) & F.col("id").eqNullSafe(F.col("held_by"))
    cells = chosen.join(bodies, one_copy).select(
        "node", "copies", "cluster", "block", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"), "text",
    )
    cells = cells.withColumn("task", F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(tasks(clusters.count()))))
    linked = stored(cells.groupBy("task").applyInArrow(_verify(threshold), "node long, links long, root long"), "linked")
    labels = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))

    known = distinct.select("node", "id", "copies").join(links, "node", "left").join(labels, "node", "left").select(
        "node", "id", F.coalesce("label", "node").alias("label"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    firsts = known.groupBy("label").agg(F.min("id").alias("class_id"))
    classes = known.join(firsts, "label").select("node", "label", "class_id", "n_links")
    spoken = F.when(F.col("codes").isNotNull(), F.col("node"))
    return signed.select("id", F.col("node").alias("text_key"), spoken.alias("node")).join(classes, "node", "left").select(
        F.col("id").alias(id_col), "text_key", "label", F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def keep_one_per_class(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id; columns unchanged.

    Rows that share an id are told apart by their text, and of exact repeats
    one stays. Documents without words all stay.
    """
    classes = link_near_duplicates(docs, id_col=id_col, text_col=text_col, **options).select(
        F.col(id_col).cast("long").alias("of"), F.col("text_key").alias("key"), "label", "n_links"
    )
    # Null ids come last.
    place = F.struct(F.col("of").isNull().alias("unknown"), "of", "key")
    first = classes.where("n_links > 0").groupBy("label").agg(F.min(place).alias("first")).select(
        "first.of", "first.key", F.lit(False).alias("lone")
    )
    lone = classes.where("n_links = 0").select("of", "key", F.lit(True).alias("lone")).distinct()
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).cast("long").alias("id"),
        F.xxhash64(text_col).alias("text_key"),
    )
    chosen = rows.join(first.union(lone), F.col("id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key")))
    copy = F.row_number().over(Window.partitionBy("id", "text_key").orderBy("text_key"))
    return chosen.withColumn("copy", copy).where("copy = 1 or lone").select("row.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near-duplicates and its number of links."""
    return link_near_duplicates(warehouse.table(spark, folder, "documents")).drop("text_key", "label")
