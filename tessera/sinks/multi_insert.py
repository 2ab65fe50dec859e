"""Hive's multi-insert: one pass over a source feeding several tables or partitions.

``FROM src INSERT OVERWRITE TABLE a PARTITION (k='x') SELECT ... WHERE p1
INSERT ... WHERE p2`` reads the source once. Spark plans one scan per insert,
so the source is read once here into a staging folder, partitioned by route,
with each row copied to every route whose predicate it meets; each insert then
reads only its own route's files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_folder
from tessera.sinks.tables import insert_overwrite, overwrite_dynamic_partitions, overwrite_static_partition


@dataclass
class Route:
    """Rows meeting ``predicate`` go to ``table``: its ``columns``, into partition ``spec``.

    With an empty ``spec`` on a partitioned table the trailing columns route
    each row (dynamic); on an unpartitioned table the table is replaced.
    """

    predicate: Column
    table: str
    columns: Sequence[str]
    spec: dict[str, str] = field(default_factory=dict)
    dynamic: bool = False


def multi_insert(spark: SparkSession, source: DataFrame, routes: Sequence[Route]) -> None:
    """Run every route's insert from a single read of ``source``."""
    needed = sorted({c for r in routes for c in r.columns})
    matched = F.array(*[F.when(r.predicate, F.lit(i)) for i, r in enumerate(routes)])
    tagged = source.select(*needed, F.explode(F.filter(matched, lambda x: x.isNotNull())).alias("__route"))
    stage = job_folder(spark, "multi_insert")
    tagged.write.partitionBy("__route").parquet(stage)
    staged = spark.read.schema(tagged.schema).parquet(stage)
    for i, route in enumerate(routes):
        rows = staged.where(F.col("__route") == i).select(*route.columns)
        if route.spec:
            overwrite_static_partition(rows, route.table, route.spec)
        elif route.dynamic:
            overwrite_dynamic_partitions(rows, route.table)
        else:
            insert_overwrite(rows, route.table)
