"""Members that resemble a given group, told by the traits they share with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import job_folder

# How many ordinary members each trait starts with, so that a rare one proves little.
ORDINARY_MEMBERS = 10


def resemblance(traits: DataFrame, group: DataFrame, member: str, trait: str) -> DataFrame:
    """Score every member outside ``group`` by how much its traits are those of the group.

    Returns ``member``, ``score`` and ``traits``, how many it has. A trait that is
    twice as frequent as usual in the group, for its number of holders, adds
    ln 2; one half as frequent takes as much away. Rows of ``traits`` with a
    NULL in either column are left out, repeated rows change nothing, and those
    of ``group`` that have no traits are ignored. Without any of the group among
    the holders all scores are 0.
    """
    spark = traits.sparkSession
    stored = job_folder(spark, "traits")
    seeds = group.select(F.col(member)).distinct().withColumn("__in", F.lit(True))
    (
        traits.where(F.col(member).isNotNull() & F.col(trait).isNotNull()).select(member, trait).distinct()
        .join(seeds, member, "left").withColumn("__in", F.coalesce("__in", F.lit(False))).write.parquet(stored)
    )
    held = spark.read.parquet(stored)
    usual = held.select(member, "__in").distinct().agg(F.avg(F.col("__in").cast("int"))).first()[0] or 0.0
    part = (F.count_if("__in") + ORDINARY_MEMBERS * usual) / (F.count("*") + ORDINARY_MEMBERS)
    weights = held.groupBy(trait).agg((F.log(part / usual) if usual else F.lit(0.0)).alias("__weight"))
    # Rounded, because the order in which a sum is taken changes its last digits.
    return held.where(~F.col("__in")).join(weights, trait).groupBy(member).agg(
        F.round(F.sum("__weight"), 9).alias("score"), F.count("*").alias("traits")
    )
