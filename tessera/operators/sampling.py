"""Sampling: Hive's ``TABLESAMPLE(p PERCENT)`` and banded ``rand()`` draws.

Random samples depend on the input layout: the same seed picks other rows
when the partitioning changes. Keyed mode instead derives each row's draw
from a hash of the seed and a key column, so it is the same on any layout
and in any engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_draw(key: Column | str, seed: int) -> Column:
    """A draw in [0, 1) from the first eight hex digits of ``md5('seed:key')``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def table_sample(df: DataFrame, percent: float, seed: int | None = None, key: str | None = None) -> DataFrame:
    """Keep each row independently with probability ``percent / 100``.

    ``0.01`` percent is a fraction of 0.0001. Sampling happens row by row after
    the scan, so prune partitions first: it saves no I/O by itself.
    """
    fraction = percent / 100.0
    if key is not None:
        return df.where(keyed_draw(key, seed or 0) < F.lit(fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def random_band(
    df: DataFrame, lo: float, hi: float, seed: int | None = None, *, draw_col: str = "rd",
    key: str | None = None,
) -> DataFrame:
    """Draw once per row into ``draw_col`` and keep rows with ``lo <= draw <= hi``.

    The draw is projected into a column before the filter: ``rand().between``
    would evaluate ``rand`` twice. Disjoint bands over the same seed and
    layout give disjoint samples.
    """
    draw = keyed_draw(key, seed or 0) if key is not None else F.rand(seed)
    drawn = df.withColumn(draw_col, draw)
    return drawn.where((F.col(draw_col) >= F.lit(lo)) & (F.col(draw_col) <= F.lit(hi)))
