"""Upsert increments into a stored table by key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_up_to
from tessera.session import job_folder
from tessera.sinks.tables import cluster_for_partitions, partition_columns
from tessera.tables.maintenance import latest_per_key
from tessera.tables.versions import current_version, replace_partitions

# A larger increment meets the table in a shuffle join.
BROADCAST_KEYS = 1_000_000


def merge_latest(spark: SparkSession, table: str, increment: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert ``increment`` into the versioned ``table`` by ``key``, keeping the greatest ``version``.

    A new key is inserted; an existing one is replaced only by a greater
    version, so merging the same increment twice changes nothing. Only the
    partitions that lose a row or gain one are rewritten, and all of them change
    in one step: a merge that stops halfway leaves the table as it was.

    The increment's keys go to the table, which is read for them but not
    shuffled, so a merge costs about as much as its increment.
    """
    current = spark.table(table)
    parts = partition_columns(spark, current_version(spark, table))
    incoming = latest_per_key(increment.select(*current.columns), key, version)
    named, is_small = broadcast_up_to(increment.select(key), BROADCAST_KEYS)
    held = current.join(named, key, "left_semi").select(
        key, F.col(version).alias("__held"), F.struct(*parts).alias("__from")
    )
    stored = job_folder(spark, "merge")
    # Rows that are new or newer, with the partition that loses the old row.
    incoming.join(held, key, "left").where(F.col("__held").isNull() | (F.col(version) > F.col("__held"))).drop(
        "__held"
    ).write.parquet(stored)
    winners = spark.read.parquet(stored)
    moves = winners.select(F.explode(F.array(F.struct(*parts), F.col("__from"))).alias("part")).where("part is not null")
    # A calendar's worth of partition values at most.
    touched = {tuple(r.part) for r in moves.distinct().collect()}
    if touched:
        same = [reduce(lambda a, b: a & b, [F.col(p) == v for p, v in zip(parts, values)]) for values in touched]
        won = F.broadcast(winners.select(key)) if is_small else winners.select(key)
        staying = current.where(reduce(lambda a, b: a | b, same)).join(won, key, "left_anti")
        rows = staying.unionByName(winners.drop("__from"))
        replace_partitions(spark, table, cluster_for_partitions(rows, parts), touched)
    return spark.table(table)
