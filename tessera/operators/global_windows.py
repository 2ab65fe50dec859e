"""Whole-table windows without a single-partition step.

``rank() OVER (ORDER BY v)`` or ``row_number() OVER (PARTITION BY 1)`` make
Spark move every row into one task. The operators here give the same answers
with work spread over the cluster:

* ``ordered_totals`` collapses the rows to one row per distinct value, cuts
  the value range into buckets at boundaries fixed once as literals, computes
  each bucket's totals, turns them into offsets over the (few) buckets, and
  finishes inside each bucket. Ties share a value, so they never straddle a
  bucket, and a value held by a third of all rows is one row after the
  collapse.
* ``grouped_running_total`` does the same for positions and running totals
  inside groups, any of which may be too large for one task.
* ``global_row_number`` numbers rows 1..n in scan order: per-partition counts
  become offsets, and each row adds its position within its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import job_folder

DEFAULT_BUCKETS = 64


def _bucket_of(value: Column, bounds: list) -> Column:
    """Index of the value range holding ``value``: the number of bounds below it."""
    if not bounds:
        return F.lit(0)
    terms = [(value > F.lit(b)).cast("int") for b in bounds]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def ordered_totals(
    df: DataFrame,
    value: str,
    weight: str,
    *,
    descending: bool = True,
    buckets: int = DEFAULT_BUCKETS,
    rank_col: str = "global_rank",
    dense_rank_col: str | None = None,
    running_col: str = "running_total",
) -> DataFrame:
    """Add whole-table rank and running total over ``value`` to every row.

    ``rank_col`` is 1 + the number of rows strictly before the row's value in
    the order; ``dense_rank_col`` (optional) is 1 + the number of distinct
    values before it; ``running_col`` is the sum of ``weight`` over all rows
    whose value comes before or equals the row's. ``value`` must be numeric and not NULL.

    Rows and distinct values are read several times, so both are stored once.
    Spark then knows how large the values are and broadcasts few of them, which
    spares a value that many rows share a task of its own.
    """
    spark, folder = df.sparkSession, job_folder(df.sparkSession, "ordered_totals")
    df.write.parquet(f"{folder}/rows")
    df = spark.read.parquet(f"{folder}/rows")
    df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"), F.sum(weight).alias("__s")).write.parquet(f"{folder}/values")
    distinct = spark.read.parquet(f"{folder}/values")
    probs = [i / buckets for i in range(1, buckets)]
    # Boundaries are computed once and written into the plan as literals, so a
    # recomputed task assigns every value to the same bucket.
    bounds = sorted(set(distinct.approxQuantile(value, probs, 0.001)))
    bucketed = distinct.withColumn("__b", _bucket_of(F.col(value), bounds))
    if descending:
        bucketed = bucketed.withColumn("__b", F.lit(len(bounds)) - F.col("__b"))

    per_bucket = bucketed.groupBy("__b").agg(
        F.sum("__n").alias("__bn"), F.sum("__s").alias("__bs"), F.count(F.lit(1)).alias("__bd")
    )
    # At most ``buckets`` rows: ordering them in one task is cheap.
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "__b",
        F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__on"),
        F.coalesce(F.sum("__bs").over(before), F.lit(0)).alias("__os"),
        F.coalesce(F.sum("__bd").over(before), F.lit(0)).alias("__od"),
    )
    order = F.col(value).desc() if descending else F.col(value).asc()
    inside = Window.partitionBy("__b").orderBy(order)
    ranked = bucketed.join(F.broadcast(offsets), "__b").select(
        value,
        (F.lit(1) + F.col("__on")
         + F.coalesce(F.sum("__n").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         ).cast("int").alias(rank_col),
        (F.col("__os") + F.sum("__s").over(inside.rowsBetween(Window.unboundedPreceding, 0))).alias(running_col),
        (F.col("__od") + F.row_number().over(inside)).cast("int").alias("__dense"),
    )
    out = df.join(ranked, value, "inner")
    if dense_rank_col:
        out = out.withColumnRenamed("__dense", dense_rank_col)
    else:
        out = out.drop("__dense")
    return out


def grouped_running_total(
    df: DataFrame, group: str, order: Sequence[Column], value: Column, total_col: str
) -> DataFrame:
    """Add the running total of ``value`` over each group's rows in ``order``.

    A total of ``lit(1)`` is the row's position. Rows are dealt to ranges of
    (group, order), so a group that holds most rows spreads over many tasks;
    each range then adds what the group's earlier ranges sum to. Rows with
    equal order keys are numbered in any order. A NULL group is a group, and
    NULL values count as nothing.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(F.col(group), *order).select(
        "*", F.coalesce(value, F.lit(0)).alias("__v"), F.spark_partition_id().alias("__range")
    )
    # Stored once: a range must hold the same rows for its total and for its positions.
    folder = job_folder(spark, "ranges")
    ranged.write.parquet(folder)
    rows = spark.read.schema(ranged.schema).parquet(folder)
    # One row per range and group: at most as many as there are ranges and groups.
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(group, "__range").agg(F.sum("__v").alias("__s")).select(
        F.col(group).alias("__g"), F.col("__range").alias("__r"),
        F.coalesce(F.sum("__s").over(earlier), F.lit(0)).alias("__before"),
    )
    inside = Window.partitionBy(group, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(offsets, F.col(group).eqNullSafe(F.col("__g")) & (F.col("__range") == F.col("__r"))).select(
        *df.columns, (F.col("__before") + F.sum("__v").over(inside)).alias(total_col)
    )


def global_row_number(df: DataFrame, rn_col: str = "rn") -> DataFrame:
    """Number all rows 1..n in no stated order, without moving them.

    The counting pass and the numbering pass must see the same partitions:
    true for a file scan or a repartition to a fixed number of partitions. An
    input whose partitions come from an adaptive shuffle (which may be
    coalesced differently per query) should be written or checkpointed first.
    """
    tagged = df.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__mid", F.monotonically_increasing_id()
    )
    counts = df.select(F.spark_partition_id().alias("__pid")).groupBy("__pid").agg(
        F.count(F.lit(1)).alias("__cnt")
    )
    # One row per input partition; the running offset is taken over those few rows.
    offsets = counts.select(
        "__pid",
        F.coalesce(
            F.sum("__cnt").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    position = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "__pid")
        .withColumn(rn_col, F.col("__off") + position + F.lit(1))
        .drop("__pid", "__mid", "__off")
    )
