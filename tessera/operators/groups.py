"""Groups of ids that any chain of links ties together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import job_folder


def linked_groups(links: DataFrame, one: str, other: str) -> DataFrame:
    """The group of every linked id, as ``member`` and ``group``, the smallest id of the group.

    Links have no direction. Those with a NULL end are left out; repeated links
    and links of an id to itself change nothing, but such an id is a member.

    Every link is kept as a pointer from the greater id to the smaller. A round
    first moves each pointer on to where its target points, then gives all
    targets of an id the smallest one, until every pointer leads to the smallest
    id of its group. The number of rounds grows with the logarithm of the longest
    chain. Each is written to the shared folder, so none depends on a long
    lineage, and no group is ever gathered in one task.
    """
    spark = links.sparkSession
    folder = job_folder(spark, "linked_groups")
    written = 0

    def stored(rows: DataFrame) -> DataFrame:
        nonlocal written
        written += 1
        rows.distinct().write.parquet(f"{folder}/{written}")
        return spark.read.parquet(f"{folder}/{written}")

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    ends = links.where(F.col(one).isNotNull() & F.col(other).isNotNull())
    pointers = stored(ends.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")))
    alone = pointers.where(F.col("high") == F.col("low")).select("high")
    pointers = pointers.where(F.col("high") != F.col("low"))
    before, now = None, state(pointers)
    while now != before:
        targets = pointers.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("least"))
        moved = pointers.join(targets, F.col("low") == F.col("at"), "left").select(
            "high", F.coalesce("least", "low").alias("low")
        )
        targets = moved.groupBy("high").agg(F.min("low").alias("least"))
        pointers = stored(
            moved.join(targets, "high").where(F.col("low") != F.col("least"))
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(targets.withColumnRenamed("least", "low"))
        )
        before, now = now, state(pointers)
    heads = pointers.select("low").union(alone.join(pointers, "high", "left_anti")).distinct()
    return pointers.select(F.col("high").alias("member"), F.col("low").alias("group")).union(
        heads.select("low", "low")
    )
