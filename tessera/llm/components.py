"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import job_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has two long columns, ``a`` and ``b``. Returns ``node`` and
    ``label`` for each node that has an edge to another. Edges are turned into
    stars step by step: every node passes the smallest neighbour it knows to its
    larger ones, then to its smaller ones. Each step is stored in the cluster's
    shared folder, so the plan stays short and a lost executor costs one step.
    """
    spark = edges.sparkSession
    folder = job_folder(spark, "components")

    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "of")

    def stored(pairs: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{name}"
        pairs.where("a <> b").distinct().write.parquet(path)
        kept = spark.read.parquet(path)
        state = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        return kept, tuple(state)

    larger_first = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, state = stored(larger_first, "0")
    step = 0
    while True:
        step += 1
        both = current.union(current.select("b", "a"))
        large = both.join(least(both), F.col("a") == F.col("of")).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")
        ).distinct()
        small = large.join(least(large), F.col("a") == F.col("of"))
        joined = small.select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("x"))
        current, now = stored(joined.select(F.col("x.a").alias("a"), F.col("x.least").alias("b")), str(step))
        if now == state:
            break
        state = now
    roots = current.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("label"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("label")).union(roots)
