"""Full snapshots as intervals: from when to when each row was there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_runs(rows: DataFrame, snapshot: str) -> DataFrame:
    """One row for each unbroken run of snapshots that hold the same row.

    All columns but ``snapshot`` make the row, and NULL equals NULL. Adds
    ``first`` and ``last``, the ends of the run, and ``is_current``, true when
    the run reaches the newest snapshot. A snapshot without the row ends its run.

    Within a run, the number of the snapshot and the number of the row among its
    like grow together, so their difference names the run.
    """
    columns = [c for c in rows.columns if c != snapshot]
    # One entry for each snapshot.
    names = sorted(r[0] for r in rows.select(snapshot).distinct().collect())
    number = F.array_position(F.array(*map(F.lit, names)), F.col(snapshot)) if names else F.lit(0)
    like = Window.partitionBy(*columns).orderBy(snapshot)
    runs = rows.distinct().withColumn("__run", number - F.row_number().over(like))
    return (
        runs.groupBy(*columns, "__run").agg(F.min(snapshot).alias("first"), F.max(snapshot).alias("last"))
        .drop("__run").withColumn("is_current", F.col("last") == F.lit(names[-1] if names else None))
    )
