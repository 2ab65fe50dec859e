"""Visitors reached over any range of days, from small stored summaries.

Distinct visitors of several days can't be added up, because one visitor may
come on each of them. A sketch of a day's visitors can be merged with those of
other days, so the log is read once and never again for a longer range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import job_database
from tessera.sinks.tables import create_table, overwrite_dynamic_partitions
from tessera.sources import warehouse

# Sketches of up to 2**14 registers are off by 0.8 % on average; small ones are exact.
SKETCH_SIZE = 14
RANGES = (1, 7, 30)


def add_days(impressions: DataFrame, table: str) -> None:
    """Summarise the days of ``impressions`` in ``table``, one row for each ad plan and day.

    The table is made if absent. Days that the rows bring are replaced and all
    others stay, so a new day costs one pass over that day. Repeated rows change
    nothing.
    """
    summaries = impressions.groupBy("ad_plan_id", "dt").agg(
        F.hll_sketch_agg(F.nullif("user_id", F.lit("")), SKETCH_SIZE).alias("visitors"),
        F.count_distinct("imp_id").alias("imps"),
    ).select("ad_plan_id", "visitors", "imps", "dt")
    create_table(impressions.sparkSession, table, summaries.schema, partition_by=["dt"])
    overwrite_dynamic_partitions(summaries, table)


def reach_between(summaries: DataFrame, day_from: str, day_to: str) -> DataFrame:
    """Each ad plan's estimated visitors and exact impressions from ``day_from`` to ``day_to``."""
    days = summaries.where(F.col("dt").between(day_from, day_to))
    reach = F.hll_sketch_estimate(F.hll_union_agg("visitors"))
    return days.groupBy("ad_plan_id").agg(reach.alias("reach"), F.sum("imps").alias("imps"))


def rolling_plan_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Each ad plan's visitors in the 1, 7 and 30 days up to each of its days, and its impressions in 30."""
    table = f"{job_database(spark, 'rolling_plan_reach')}.plan_days"
    add_days(warehouse.impressions(spark, folder), table)
    day = F.unix_date(F.to_date("dt"))

    def last(days: int) -> Window:
        return Window.partitionBy("ad_plan_id").orderBy(day).rangeBetween(1 - days, 0)

    def reach(days: int) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("visitors").over(last(days))).alias(f"reach_{days}d")

    return spark.table(table).select(
        "ad_plan_id", "dt", *map(reach, RANGES), F.sum("imps").over(last(30)).alias("imps_30d")
    )
