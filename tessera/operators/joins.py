"""Joins: a size check for broadcasts and the identity backfill.

A broadcast ships one side to every task, so it is only used behind a proven
bound on that side's row count. Everything else is left to Spark: with
adaptive execution on, a shuffle join whose side turns out small at run time
becomes a broadcast join, and a skewed key's partitions are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_up_to(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """``df``, marked for a broadcast if it has no more than ``max_rows`` rows, and whether it is."""
    is_small = has_at_most(df, max_rows)
    return (F.broadcast(df) if is_small else df), is_small


ANONYMOUS_PINS = ("", "nobody")


def identity_backfill(
    facts: DataFrame,
    mapping: DataFrame,
    *,
    pin_col: str = "user_pin",
    visitor_col: str = "user_id",
    map_visitor: str = "uuid",
    map_pin: str = "pin",
    sentinels: Sequence[str] = ANONYMOUS_PINS,
    out_col: str = "resolved_pin",
    source_col: str | None = None,
) -> DataFrame:
    """Give anonymous fact rows the accounts a visitor maps to; keep known ones.

    A row whose ``pin_col`` is one of ``sentinels`` yields one row per mapping
    row with the same visitor, taking that mapping row's account as it is
    (NULL and '' included); with no match the row is dropped. A row with any
    other non-NULL account passes through once. NULL accounts pass neither
    test and are dropped.

    Only anonymous rows go through the join; known ones are added after it, so
    they are neither shuffled nor sorted by visitor.
    """
    anonymous = F.col(pin_col).isin(list(sentinels))
    accounts = mapping.select(F.col(map_visitor).alias("__visitor"), F.col(map_pin).alias("__account"))
    filled = (
        facts.where(anonymous).join(accounts, F.col(visitor_col) == F.col("__visitor"))
        .withColumn(out_col, F.col("__account")).drop("__visitor", "__account")
    )
    known = facts.where(~anonymous).withColumn(out_col, F.col(pin_col))
    if source_col is not None:
        filled, known = filled.withColumn(source_col, F.lit("map")), known.withColumn(source_col, F.lit("log"))
    return known.unionByName(filled)
