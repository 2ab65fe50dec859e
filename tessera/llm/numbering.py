"""Gapless numbers within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 200_000


def number_within(rows: DataFrame, key: str, spread: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... for the rows of each ``key``, in no stated order.

    The rows of a key are dealt into ranges by a hash of the columns
    ``spread``, numbered within each range and moved up by the sizes of the
    ranges before it. ``rows`` must read the same on every pass, as a stored
    table does. Rows that agree in all of ``spread`` share a range. A null key
    is a group of its own.
    """
    session = rows.sparkSession.conf
    ranges = max(int(session.get("spark.sql.shuffle.partitions")), rows.count() // ROWS_PER_RANGE)
    key_of, range_of = "__key", "__range"
    dealt = rows.withColumns({
        # A text for the key lets null keys meet in the join.
        key_of: F.coalesce(F.col(key).cast("string"), F.lit("")),
        range_of: F.pmod(F.xxhash64(*spread), F.lit(ranges)),
    })
    sizes = dealt.groupBy(key_of, range_of).agg(F.count("*").alias("__size"))
    before = Window.partitionBy(key_of).orderBy(range_of).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key_of, range_of, F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy(key_of, range_of).orderBy(*spread)
    number: Column = F.col("__before") + F.row_number().over(inside) - 1
    return (
        dealt.join(offsets, [key_of, range_of]).withColumn(name, number.cast("long"))
        .drop(key_of, range_of, "__before")
    )
