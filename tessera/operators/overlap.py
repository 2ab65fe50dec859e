"""How many members every two groups share, counted from distinct sets of groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import job_folder


def shared_members(rows: DataFrame, group: str, member: str) -> DataFrame:
    """Members that two groups have in common, for every pair that shares any.

    Returns ``a`` (the smaller group), ``b``, ``members_a``, ``members_b`` and
    ``shared``. Rows where either column is NULL are left out, and repeated rows
    change nothing.

    Members that belong to the same groups are counted together first, so pairs
    are made once for each distinct set of groups and not for each member. A
    member of all groups adds one such set.
    """
    spark = rows.sparkSession
    stored = job_folder(spark, "group_sets")
    known = rows.where(F.col(group).isNotNull() & F.col(member).isNotNull())
    sets = known.groupBy(member).agg(F.sort_array(F.collect_set(group)).alias("groups"))
    sets.groupBy("groups").agg(F.count("*").alias("members")).write.parquet(stored)
    sets = spark.read.parquet(stored)

    sizes = sets.select(F.explode("groups").alias("g"), "members").groupBy("g").agg(F.sum("members").alias("size"))
    firsts = sets.select(F.posexplode("groups").alias("place", "a"), "groups", "members")
    pairs = firsts.select("a", F.explode(F.expr("slice(groups, place + 2, size(groups))")).alias("b"), "members")
    shared = pairs.groupBy("a", "b").agg(F.sum("members").alias("shared"))
    return (
        shared.join(sizes.select(F.col("g").alias("a"), F.col("size").alias("members_a")), "a")
        .join(sizes.select(F.col("g").alias("b"), F.col("size").alias("members_b")), "b")
        .select("a", "b", "members_a", "members_b", "shared")
    )
