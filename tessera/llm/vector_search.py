"""Exact top-k search by inner product, pruned with segment means and deviations.

Cut two vectors into segments of equal length L. In each segment their inner
product is L times (the product of the means + the covariance), and the
covariance is at most the product of the deviations. The sum over segments is
an upper bound of the score (with the norms, a lower bound of the distance).
Few long segments give a cheap, loose bound and many short ones a tight one, so
candidates are dropped coarse to fine and only survivors are scored in full.

Vectors are stored in blocks once. Queries and candidates are dealt into a grid
of cells of bounded size; each cell returns its k best for each query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import job_folder
from tessera.sources import warehouse

BLOCK = 2048
CANDIDATES_PER_CELL = 8192
QUERIES_PER_CELL = 4096
SEGMENTS = (1, 4, 16)
SCALE = 256
BLOCK_SCHEMA = "rows binary, ids binary, matrix binary, asks binary"


def _blocks(dims: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Number the rows and lay their scaled vectors end to end, zeros after the shorter ones."""
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                some = batch.iloc[at : at + BLOCK]
                matrix = np.zeros((len(some), dims))
                for i, v in enumerate(some["vector"]):
                    matrix[i, : len(v)] = v
                ids = some["id"].to_numpy(np.int64)
                yield pd.DataFrame({
                    "rows": [np.arange(row, row + len(some)).tobytes()], "ids": [ids.tobytes()],
                    "matrix": [np.floor(SCALE * matrix).tobytes()],
                    "asks": [some["asks"].to_numpy(bool).tobytes()],
                })
                row += len(some)

    return run


def _asking(dims: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The same blocks with only the rows that are queries."""
        for blocks in batches:
            asks = np.frombuffer(b"".join(blocks["asks"]), bool)
            if asks.any():
                rows, ids, matrix = (x[asks] for x in _unpack(blocks, dims))
                for at in range(0, len(rows), BLOCK):
                    some = slice(at, at + BLOCK)
                    yield pd.DataFrame({
                        "rows": [rows[some].tobytes()], "ids": [ids[some].tobytes()],
                        "matrix": [matrix[some].tobytes()], "asks": [b""],
                    })

    return run


def _unpack(blocks: pd.DataFrame, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not len(blocks):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, dims))
    rows = [np.frombuffer(x, np.int64) for x in blocks["rows"]]
    ids = [np.frombuffer(x, np.int64) for x in blocks["ids"]]
    matrix = [np.frombuffer(x).reshape(-1, dims) for x in blocks["matrix"]]
    return np.concatenate(rows), np.concatenate(ids), np.concatenate(matrix)


def segment_statistics(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that a product of two rows bounds the score."""
    length = -(-matrix.shape[1] // segments)
    padded = np.zeros((len(matrix), segments * length))
    padded[:, : matrix.shape[1]] = matrix
    parts = padded.reshape(len(matrix), segments, length)
    return np.hstack([parts.mean(2), parts.std(2)]) * math.sqrt(length)


def best_of(query: np.ndarray, bounds: list[np.ndarray], matrix: np.ndarray, levels: list[np.ndarray],
            ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best candidates of one query: indexes and scores, ties to the smaller id."""
    alive = np.flatnonzero(allowed)
    bound = levels[0][alive] @ bounds[0]
    least = -np.inf
    if len(alive) > 4 * k:
        # Scores of the most promising candidates set the bar for the others.
        first = alive[np.argpartition(-bound, 4 * k)[: 4 * k]]
        least = np.sort(matrix[first] @ query)[-k]
    for level, own in enumerate(bounds):
        if level:
            bound = levels[level][alive] @ own
        # Scores are whole numbers; half a unit covers the rounding of the bounds.
        alive = alive[bound > least - 0.5 - 1e-9 * abs(least)]
    score = matrix[alive] @ query
    order = np.lexsort((ids[alive], -score))[:k]
    return alive[order], score[order]


def _search(dims: int, k: int) -> Callable:
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        q_rows, q_ids, q_matrix = _unpack(queries, dims)
        rows, ids, matrix = _unpack(candidates, dims)
        levels = [segment_statistics(matrix, s) for s in SEGMENTS]
        bounds = [segment_statistics(q_matrix, s) for s in SEGMENTS]
        out = []
        for i in range(len(q_rows)):
            at, score = best_of(q_matrix[i], [b[i] for b in bounds], matrix, levels, ids, rows != q_rows[i], k)
            out.append(pd.DataFrame({
                "query_row": q_rows[i], "query_id": q_ids[i], "vec_id": ids[at], "score": score.astype(np.int64),
            }))
        return pd.concat(out) if out else pd.DataFrame(columns=["query_row", "query_id", "vec_id", "score"])

    return run


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, *, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For every row where ``is_query`` holds, the k other rows with the highest inner product.

    Components are scaled to ``floor(256 * x)`` and scores are exact whole
    numbers (up to 2**53). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id. Rows with a null id, a null vector or
    a null or non-finite component take no part. Repeated rows are candidates
    of each other. A shorter vector counts as if zeros followed.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.where(F.col(id_col).isNotNull() & vector.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    dims, n, asking = sound.agg(F.max(F.size("vector")), F.count("*"), F.count_if("asks")).first()
    dims = max(dims or 1, 1)
    stored = job_folder(spark, "vector_blocks")
    sound.mapInPandas(_blocks(dims), BLOCK_SCHEMA).write.parquet(stored)
    blocks = spark.read.parquet(stored)
    columns = max(1, math.ceil(n / CANDIDATES_PER_CELL))
    lines = max(1, math.ceil(asking / QUERIES_PER_CELL))
    line, column = F.pmod(F.xxhash64("rows"), F.lit(lines)), F.pmod(F.xxhash64("rows"), F.lit(columns))
    every = lambda count: F.explode(F.expr(f"sequence(0L, {count - 1}L)"))
    queries = blocks.mapInPandas(_asking(dims), BLOCK_SCHEMA)
    asked = queries.select("*", line.alias("line"), every(columns).alias("column"))
    held = blocks.select("*", column.alias("column"), every(lines).alias("line"))
    found = asked.groupBy("line", "column").cogroup(held.groupBy("line", "column")).applyInPandas(
        _search(dims, k), "query_row long, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = warehouse.table(spark, folder, "embeddings")
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)
