"""Draw the documents that look most like a target collection.

Runs of one and two words are hashed into buckets. How much more common a
bucket is in the target than in the corpus is its gain, kept in one array, and a
document's weight is the mean gain of its runs. Adding a random number that
follows the Gumbel distribution and taking the highest sums draws documents
without replacement, with chances in proportion to their importance.

The exact order of the sums comes from parallel sorting by regular sampling:

1. Each task sorts its rows and picks some at regular distances.
2. The picked rows, sorted, give splitters that cut the order into segments.
3. Rows move to their segment's task, which sorts them.
4. The sizes of the segments before tell where each segment's ranks start.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import job_folder
from tessera.sources import warehouse

BUCKETS = 10_000
LONGEST_RUN = 2
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
ROWS_PER_SEGMENT = 1_000_000
SAMPLES_PER_SEGMENT = 16

# Letters and digits of ASCII in lower case and all other bytes of UTF-8; anything else parts words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def feature_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words in a text, and the bucket of each run of up to ``LONGEST_RUN`` words."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs = [list(map(crc32, words))]
    spaced = [b" " + word for word in words]
    for n in range(1, LONGEST_RUN):
        # A checksum goes on where that of the shorter run ended.
        runs.append(list(map(crc32, spaced[n:], runs[-1])))
    return len(words), np.fromiter(chain.from_iterable(runs), np.int64, sum(map(len, runs))) % BUCKETS


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(feature_buckets(text.as_py())[1], minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": held, "n": counts[held]})

    counted = texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, each count raised by one."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ])


def gumbel_score(doc_id: object, seed: int) -> int:
    """Thousandths of a Gumbel-distributed number that the id decides."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def _score(gains: np.ndarray, seed: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
                n_words, buckets = feature_buckets(text.as_py())
                weight = int(gains[buckets].sum()) // max(len(buckets), 1)
                rows.append((n_words, len(buckets), weight, weight + gumbel_score(doc_id, seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.record_batch([batch["id"], *map(pa.array, columns)], ["id", "n_words", "n_features", "weight", "score"])

    return run


def _regular_sample(distance: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every row at a multiple of ``distance``, counted from another start in each task."""
        seen = TaskContext.get().partitionId() * 0x9E3779B1 % distance
        for batch in batches:
            yield batch.take(pa.array(range(-seen % distance, len(batch), distance), pa.int64()))
            seen += len(batch)

    return run


def _find_segment(splitters: list[tuple]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch["below"].to_pylist(), batch["tie"].to_pylist())
            yield batch.append_column("segment", pa.array([bisect_right(splitters, key) for key in keys], pa.int32()))

    return run


def rank_highest(rows: DataFrame, score_col: str, tie_col: str, most: int) -> DataFrame:
    """Add ``rank``: 1, 2, 3 ... for the ``most`` highest scores, ties to the smaller ``tie_col``; null for others.

    ``rows`` must read the same on every pass, as a stored table does. Both
    columns are whole numbers; a null in ``tie_col`` comes first.
    """
    spark = rows.sparkSession
    n = rows.count()
    segments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // ROWS_PER_SEGMENT)
    keyed = rows.withColumns({"below": -F.col(score_col), "tie": F.coalesce(F.col(tie_col), F.lit(-(2**63)))})
    distance = max(1, n // (segments * SAMPLES_PER_SEGMENT))
    runs = keyed.select("below", "tie").sortWithinPartitions("below", "tie")
    sample = sorted(map(tuple, runs.mapInArrow(_regular_sample(distance), "below long, tie long").collect()))
    splitters = sample[SAMPLES_PER_SEGMENT::SAMPLES_PER_SEGMENT]

    columns = ", ".join(f"`{name}` {kind}" for name, kind in keyed.dtypes)
    dealt = keyed.mapInArrow(_find_segment(splitters), f"{columns}, segment int")
    sizes = {r.segment: r["count"] for r in dealt.groupBy("segment").count().collect()}
    before = [0, *accumulate(sizes.get(i, 0) for i in range(len(splitters)))]
    # Segments past the last drawn row stay where they are.
    reached = sum(b < most for b in before)
    starts = spark.createDataFrame(list(enumerate(before))[:reached], "segment int, before long")
    order = Window.partitionBy("segment").orderBy("below", "tie")
    ranked = dealt.where(F.col("segment") < reached).join(F.broadcast(starts), "segment").withColumn(
        "rank", F.col("before") + F.row_number().over(order)
    )
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    others = dealt.where(F.col("segment") >= reached).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*rows.columns, "rank").unionByName(others.select(*rows.columns, "rank"))


def draw_towards(
    docs: DataFrame, target: DataFrame, *, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
    seed: int = SEED, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Score all ``docs`` by their likeness to the texts of ``target`` and draw ``percent`` of them.

    Returns ``id_col``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which is null for documents that are not drawn. Those under
    ``least_words`` never are, and ``percent`` counts the others. Ids are whole
    numbers; rows that share one, or have none, get the same random number. A
    null text has no words. Both tables need ``text_col``; other columns are
    ignored, and either table may be empty.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    stored = job_folder(spark, "scored")
    docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        _score(gains, seed), "id long, n_words long, n_features long, weight long, score long"
    ).write.parquet(stored)
    scored = spark.read.parquet(stored)
    able = scored.where(F.col("n_words") >= least_words)
    ranked = rank_highest(able, "score", "id", percent * able.count() // 100)
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short).withColumnRenamed("id", id_col)


def resampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts and its place among the drawn quarter."""
    documents, benchmark = (warehouse.table(spark, folder, name) for name in ("documents", "benchmark"))
    return draw_towards(documents, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
