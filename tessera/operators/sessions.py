"""Visits: events of one key with no long pause between them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, keys: Sequence[str], at: str, pause: int, totals: Mapping[str, Column]) -> DataFrame:
    """One row for each session: ``keys``, ``started``, ``ended`` and the sum of each of ``totals``.

    A session ends where its key does nothing for more than ``pause`` seconds.
    Events without a time are left out; NULL keys form sessions like any other.

    Events in one slot of ``pause`` seconds always share a session. So they are
    summed up by slot first, partially before the shuffle, and only slots are put
    in order: 48 a day at most for a pause of half an hour, however busy a key is.
    """
    slots = events.where(F.col(at).isNotNull()).groupBy(*keys, F.floor(F.col(at) / pause).alias("__slot")).agg(
        F.min(at).alias("__first"), F.max(at).alias("__last"), *[F.sum(c).alias(name) for name, c in totals.items()]
    )
    in_order = Window.partitionBy(*keys).orderBy("__slot")
    opens = F.coalesce(F.col("__first") - F.lag("__last").over(in_order) > pause, F.lit(True))
    told = slots.withColumn("__opens", opens.cast("int")).withColumn("__session", F.sum("__opens").over(in_order))
    return told.groupBy(*keys, "__session").agg(
        F.min("__first").alias("started"), F.max("__last").alias("ended"), *[F.sum(name).alias(name) for name in totals]
    ).drop("__session")
