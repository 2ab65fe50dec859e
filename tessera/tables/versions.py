"""Partitioned tables whose partitions are replaced all together or not at all.

Spark replaces partitions one after another, so a job that stops in between
leaves old ones beside new ones. Here a table is a view over its current
version, a catalog table whose partitions lie in folders of several versions.
New partitions are written to a folder of their own and listed, together with
those that stay, in a new version. Then one change of the view makes all of them
visible. Readers see the old table or the new one.

The files of replaced partitions stay for readers that are still at work, until
the storage's own clean-up takes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.session import job_folder, unique_suffix
from tessera.sinks.tables import create_table, partition_columns, partition_spec, quote
from tessera.tables.maintenance import partition_folders, table_format


def create_versioned_table(
    spark: SparkSession, name: str, schema: StructType, partition_by: Sequence[str], fmt: str = "parquet"
) -> None:
    """Create an empty table for ``replace_partitions``; its partition columns come last."""
    first = f"{name}__v{unique_suffix()}"
    create_table(spark, first, schema, fmt=fmt, partition_by=partition_by, location=job_folder(spark, "version"))
    spark.sql(f"CREATE VIEW {quote(name)} AS SELECT * FROM {quote(first)}")


def current_version(spark: SparkSession, name: str) -> str:
    """The catalog table that the view ``name`` shows."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect():
        if row.col_name == "View Text":
            return ".".join(re.findall(r"`([^`]+)`", row.data_type))
    raise ValueError(f"{name} is not a versioned table")


def replace_partitions(
    spark: SparkSession, name: str, rows: DataFrame, replaced: Iterable[tuple[str, ...]] = (), keep_emptied: bool = False
) -> None:
    """Replace the partitions that ``rows`` bring and those in ``replaced``, in one step.

    A partition in ``replaced`` without new rows goes, or stays as an empty one
    with ``keep_emptied``. A table without partition columns is replaced as a
    whole. ``rows`` may read the table itself. If anything fails, the table stays
    as it was.
    """
    old = current_version(spark, name)
    parts, fmt, schema = partition_columns(spark, old), table_format(spark, old), spark.table(old).schema
    written = job_folder(spark, "version")
    rows.select(*schema.names).write.format(fmt).option("compression", "zstd").partitionBy(*parts).save(written)
    added = partition_folders(spark.read.format(fmt).schema(schema).load(written), parts)
    gone = set(replaced) | set(added)
    kept = {values: folder for values, folder in partition_folders(spark.table(old), parts).items() if values not in gone}

    new = f"{name}__v{unique_suffix()}"
    create_table(spark, new, schema, fmt=fmt, partition_by=parts, location=written)
    listed = " ".join(
        [f"PARTITION ({partition_spec(dict(zip(parts, values)))}) LOCATION '{folder}'" for values, folder in (kept | added).items()]
        + [f"PARTITION ({partition_spec(dict(zip(parts, values)))})" for values in gone - set(added) if keep_emptied]
    )
    if parts and listed:
        spark.sql(f"ALTER TABLE {quote(new)} ADD IF NOT EXISTS {listed}")
    spark.sql(f"ALTER VIEW {quote(name)} AS SELECT * FROM {quote(new)}")
    # Versions have locations of their own, so dropping one deletes no files.
    spark.sql(f"DROP TABLE IF EXISTS {quote(old)}")
