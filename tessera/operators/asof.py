"""As-of join: give each event the latest earlier state of the same key.

Time is cut into slots. Within a slot, states and events are put in order and
the last state is carried forward. What a slot starts with comes from a summary
of one row for each key and slot. So a busy key is spread over as many tasks as
it has slots, and no state is copied to more than one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 6 * 3600


def asof_join(
    events: DataFrame, states: DataFrame, *, event_key: str, event_time: str, state_key: str, state_time: str,
    within: int, tie: str, carry: str, slot: int = SLOT_SECONDS,
) -> DataFrame:
    """Add ``carry`` of the last state at most ``within`` seconds before each event.

    Times are whole seconds. A state at the very second of the event counts, and
    so does one exactly ``within`` before it. Of states at the same second the
    one with the greatest ``tie`` is taken. Every event comes back once; its
    ``carry`` is NULL when no state qualifies, as for events without a key or a
    time. Repeated states change nothing. ``slot`` changes the speed only.
    """
    key, at, number, last = "__key", "__at", "__slot", "__last"
    usable = F.col(event_key).isNotNull() & F.col(event_time).isNotNull()
    state = F.struct(F.col(state_time).cast("long").alias("at"), F.col(tie).alias("tie"), F.col(carry).alias("carry"))

    def slotted(rows: DataFrame, key_col: str, time_col: str, *columns: Column) -> DataFrame:
        return rows.where(F.col(key_col).isNotNull() & F.col(time_col).isNotNull()).select(
            F.col(key_col).alias(key), F.col(time_col).cast("long").alias(at),
            F.floor(F.col(time_col) / slot).alias(number), *columns,
        )

    row = F.struct(*[F.col(f"`{c}`") for c in events.columns])
    known = slotted(states, state_key, state_time, state.alias(last))
    asked = slotted(events, event_key, event_time, row.alias("__event"))

    # The last state of all earlier slots, for every slot that holds an event.
    slots = known.groupBy(key, number).agg(F.max(last).alias(last)).unionByName(
        asked.select(key, number).distinct(), allowMissingColumns=True
    )
    earlier = Window.partitionBy(key).orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    starts = slots.withColumn(last, F.max(last).over(earlier)).where(F.col(last).isNotNull()).distinct().withColumn(
        at, F.col(number) * slot
    )
    # At the same second, states stand before events.
    so_far = Window.partitionBy(key, number).orderBy(at, F.col("__event").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    found = (
        known.unionByName(starts).unionByName(asked, allowMissingColumns=True)
        .withColumn(last, F.max(last).over(so_far)).where(F.col("__event").isNotNull())
        .select("__event.*", F.when(F.col(at) - F.col(f"{last}.at") <= within, F.col(f"{last}.carry")).alias(carry))
    )
    # Events without a key would all meet in one task, so they stay out of the windows.
    return found.unionByName(events.where(~usable), allowMissingColumns=True)
