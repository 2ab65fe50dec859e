"""Row filters, column selection and physical layout operators.

These are the pieces with a catch: literal keyword matching, column
exclusion by name, a guarded partition-range scan and a distribute-and-sort
layout that reports where each row landed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_keyword(col: Column | str, keywords: Sequence[str]) -> Column:
    """True when the text contains one of ``keywords`` as a literal substring.

    Matching is exact on code points (case, full-width forms and spaces
    matter), so a '|' or '(' in a keyword is just a character. NULL text gives
    NULL, which a filter drops; an empty keyword list matches nothing.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not keywords:
        return F.lit(False)
    out = c.contains(keywords[0])
    for kw in keywords[1:]:
        out = out | c.contains(kw)
    return out


def keyword_regex(keywords: Sequence[str]) -> str:
    """An ``RLIKE`` pattern matching any of ``keywords`` literally (Hive's idiom)."""
    return "|".join(re.escape(k) for k in keywords)


def matched_keywords(col: Column | str, keywords: Sequence[str]) -> Column:
    """The array of ``keywords`` that the text contains, in list order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.array(*[F.lit(k) for k in keywords]), lambda k: c.contains(k))


def select_except(df: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """All columns whose whole name is not one of ``excluded`` (case-insensitive).

    Uses Spark's regex column selection with a negative lookahead anchored at
    the end of the name, so 'dtx' survives the exclusion of 'dt' whatever the
    order of the names.
    """
    alternatives = "|".join(r"\Q" + name + r"\E" for name in excluded)
    pattern = f"(?i)(?!(?:{alternatives})$).+" if excluded else ".+"
    return df.select(df.colRegex(f"`{pattern}`"))


class UnboundedScanError(ValueError):
    """A partitioned table was read with no partition bound in strict mode."""


def partition_range(
    df: DataFrame, key: str, lo: str | None, hi: str | None, *, strict: bool = True
) -> DataFrame:
    """Rows whose partition ``key`` lies in ``[lo, hi]`` (text order).

    A filter on the bare partition column is pruned at planning time, so only
    the files of the requested partitions are listed and read. In strict mode
    a scan with neither bound is refused, as Hive's strict mode does.
    """
    if lo is None and hi is None:
        if strict:
            raise UnboundedScanError(f"strict mode: a scan needs a bound on partition column {key!r}")
        return df
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(key) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(key) <= F.lit(hi))
    return df.where(cond)


def distribute_sort(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *,
    partitions: int | None = None, part_col: str | None = None, pos_col: str | None = None,
) -> DataFrame:
    """``DISTRIBUTE BY keys SORT BY order``: co-locate equal keys, sort each partition.

    One hash exchange and a local sort; there is no global order. Equal keys
    are adjacent only when they lead ``order``. Optionally reports each row's
    partition index and 1-based position within it.
    """
    moved = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    out = moved.sortWithinPartitions(*order)
    if part_col or pos_col:
        pid = F.spark_partition_id()
        out = out.withColumn("__pid", pid).withColumn("__mid", F.monotonically_increasing_id())
        if part_col:
            out = out.withColumn(part_col, F.col("__pid"))
        if pos_col:
            start = F.shiftleft(F.col("__pid").cast("long"), 33)
            out = out.withColumn(pos_col, F.col("__mid") - start + F.lit(1))
        out = out.drop("__pid", "__mid")
    return out
