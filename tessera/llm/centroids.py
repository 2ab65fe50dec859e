"""K-means on whole numbers, with distances looked up in dictionaries of subvectors.

Vectors are stored in batches. Within a batch, neighbouring dimensions form
blocks, and each block keeps its distinct subvectors once plus a code for every
vector. Nothing is rounded, so distances are exact. A round works out the
distance of each distinct subvector to each centroid once, and a vector's
distance is the sum of those that its codes name.

A block grows by its neighbour as long as few subvectors differ. Between the
rounds only sums travel: one for each task, centroid and dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_folder
from tessera.sources import warehouse

SCALE = 64
DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
# Sums of squares of smaller components fit in 64 bits.
LARGEST = 2.0**20
# Two blocks are joined if their dictionary has at most one entry for so many vectors.
VECTORS_PER_ENTRY = 4


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, and each key's number among them."""
    _, first, codes = np.unique(keys, return_index=True, return_inverse=True)
    return first, codes


def subvector_blocks(matrix: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split the columns into blocks, each with its distinct subvectors and a code for every row."""
    blocks = []
    for column in matrix.T:
        first, codes = _distinct(column)
        blocks.append((column[first, None], codes))
    grown = True
    while grown:
        grown, joined = False, []
        while blocks:
            block = blocks.pop(0)
            if blocks:
                (left, a), (right, b) = block, blocks[0]
                first, codes = _distinct(a * len(right) + b)
                if len(first) * VECTORS_PER_ENTRY <= len(matrix):
                    block, grown = (np.hstack([left[a[first]], right[b[first]]]), codes), True
                    blocks.pop(0)
            joined.append(block)
        blocks = joined
    return blocks


def _store(dimensions: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            matrix = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            blocks = subvector_blocks(matrix)
            offsets = pa.array([0, len(batch)], pa.int32())
            yield pa.record_batch({
                "ids": pa.ListArray.from_arrays(offsets, batch["id"]),
                "shapes": pa.array([[n for entries, _ in blocks for n in entries.shape]], pa.list_(pa.int32())),
                "entries": pa.array([b"".join(entries.astype("<i8").tobytes() for entries, _ in blocks)], pa.binary()),
                "codes": pa.array([b"".join(codes.astype("<u4").tobytes() for _, codes in blocks)], pa.binary()),
            })

    return run


def _blocks_of(batch: dict) -> list[tuple[np.ndarray, np.ndarray]]:
    entries = np.frombuffer(batch["entries"], "<i8")
    codes = np.frombuffer(batch["codes"], "<u4").reshape(-1, len(batch["ids"]))
    blocks, at = [], 0
    for (n, width), own in zip(np.reshape(batch["shapes"], (-1, 2)).tolist(), codes):
        blocks.append((entries[at : at + n * width].reshape(n, width), own))
        at += n * width
    return blocks


def nearest(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties: the first) and the squared distance to it."""
    total, at = 0, 0
    for entries, codes in blocks:
        part = centroids[:, at : at + entries.shape[1]]
        total = total + ((entries[:, None] - part) ** 2).sum(2)[codes]
        at += entries.shape[1]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def _sums(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The size of each cluster, and the sum of its vectors in each dimension."""
        k = len(centroids)
        size, sums = np.zeros(k, np.int64), np.zeros(centroids.shape, np.int64)
        for stored in (row for batch in batches for row in batch.to_pylist()):
            blocks = _blocks_of(stored)
            cluster, _ = nearest(blocks, centroids)
            size += np.bincount(cluster, minlength=k)
            at = 0
            for entries, codes in blocks:
                n, width = entries.shape
                held = np.bincount(cluster * n + codes, minlength=k * n).reshape(k, n)
                sums[:, at : at + width] += held @ entries
                at += width
        cluster, dimension = np.indices(sums.shape)
        yield pa.record_batch({
            "cluster": cluster.ravel(), "dimension": dimension.ravel(),
            "size": np.repeat(size, sums.shape[1]), "total": sums.ravel(),
        })

    return run


def _assignments(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, stored in enumerate(batch.to_pylist()):
                cluster, distance = nearest(_blocks_of(stored), centroids)
                yield pa.record_batch({
                    "id": batch["ids"][i].values, "cluster": pa.array(cluster, pa.int32()), "distance": distance,
                })

    return run


def cluster_vectors(
    vectors: DataFrame, *, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
    seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """Assign every vector to one of ``clusters`` centroids, fitted in ``rounds`` rounds.

    Components become ``floor(64 * x)``. The first centroids are the vectors
    whose ids hash lowest with ``seed``; a round moves each to the floored mean
    of its vectors, and one without vectors stays.

    Returns the vectors (``id_col``, ``cluster``, ``distance`` squared) and the
    centroids. Vectors of another length, with a null or non-finite component
    or one beyond 2**20, take no part. Repeated rows count each; with fewer
    vectors than ``clusters`` each is a centroid, and an empty table has none.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")

    def unfit(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST)

    scaled = vectors.where((F.size(vector) == dimensions) & ~F.exists(vector, unfit)).select(
        F.col(id_col).alias("id"), F.transform(vector, lambda x: F.floor(SCALE * x)).alias("vector")
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = [r.vector for r in scaled.orderBy(order, "id", "vector").select("vector").limit(clusters).collect()]

    kind = dict(scaled.dtypes)["id"]
    stored = job_folder(spark, "subvectors")
    schema = f"ids array<{kind}>, shapes array<int>, entries binary, codes binary"
    scaled.mapInArrow(_store(dimensions), schema).write.parquet(stored)
    batches = spark.read.schema(schema).parquet(stored)
    for _ in range(rounds if centroids else 0):
        found = batches.mapInArrow(_sums(np.array(centroids)), "cluster long, dimension long, size long, total long")
        for r in found.groupBy("cluster", "dimension").agg(F.sum("size").alias("size"), F.sum("total").alias("total")).collect():
            if r.size:
                centroids[r.cluster][r.dimension] = r.total // r.size
    assigned = batches.mapInArrow(
        _assignments(np.array(centroids).reshape(-1, dimensions)), f"id {kind}, cluster int, distance long"
    )
    return assigned.withColumnRenamed("id", id_col), centroids


def centroid_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and distance, with the inertia and the digest of its centroid."""
    assigned, centroids = cluster_vectors(warehouse.table(spark, folder, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each centroid.
    known = spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(sums, "cluster")
    known = known.crossJoin(F.broadcast(sums.agg(F.sum("cluster_inertia").alias("inertia"))))
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
