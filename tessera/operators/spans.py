"""The busiest span of time of each key, wherever it starts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 6 * 3600


def busiest_span(events: DataFrame, keys: Sequence[str], time: str, span: int) -> DataFrame:
    """The greatest number of events, as ``peak``, that any ``span`` seconds of each key hold.

    Times are whole seconds, and two events share a span when they are less
    than ``span`` apart. Every row is an event, repeated ones too. Rows without a
    time are left out; a NULL key is a key.

    Events are first counted by second. Time is then cut into slots, and the end
    of a slot is handed on to the next, so a busy key is spread over as many
    tasks as it has slots, each with no more rows than the slot has seconds.
    """
    slot = max(span, SLOT_SECONDS)
    seconds = events.where(F.col(time).isNotNull()).groupBy(*keys, F.col(time).cast("long").alias("__at")).agg(
        F.count("*").alias("__events")
    )
    reached = F.sequence(F.floor(F.col("__at") / slot), F.floor((F.col("__at") + (span - 1)) / slot))
    span_before = Window.partitionBy(*keys, "__slot").orderBy("__at").rangeBetween(1 - span, 0)
    return (
        seconds.withColumn("__slot", F.explode(reached))
        .withColumn("__held", F.sum("__events").over(span_before))
        .groupBy(*keys).agg(F.max("__held").alias("peak"))
    )
