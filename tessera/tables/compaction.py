"""Merge the small files of a partitioned table without changing a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import job_folder
from tessera.sinks.tables import partition_columns, partition_spec, quote
from tessera.tables.maintenance import partition_folders, table_format

TARGET_BYTES = 128 << 20


def files_of(spark: SparkSession, table: str) -> DataFrame:
    """The data files of a partitioned table: partition values, ``path``, ``size`` and ``rows``.

    No column of the table is read.
    """
    parts = partition_columns(spark, table)
    where = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")]
    return spark.table(table).select(*parts, *where).groupBy(*parts, "path", "size").agg(F.count("*").alias("rows"))


def compact_partitions(spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES) -> list[dict[str, str]]:
    """Rewrite partitions whose files fit into fewer ones of about ``target_bytes``.

    The files of a partition are filled up in order of size, and all that fill
    one target become one file. The new files are written beside the table.
    Then each partition is pointed at its new folder by one catalog change, so a
    job that stops at any time leaves every partition complete, old or new. The
    old files stay for readers that are still at work, until the storage's own
    clean-up takes them. Partitions that can't get fewer files are not touched.

    Returns the partitions that were rewritten.
    """
    parts = partition_columns(spark, table)
    filled = Window.partitionBy(*parts).orderBy("size", "path").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parts)
    start = F.coalesce(F.sum("size").over(filled), F.lit(0))
    plan = files_of(spark, table).withColumn("target", F.floor(start / target_bytes))
    plan = plan.withColumns({"files": F.count("*").over(whole), "targets": F.size(F.collect_set("target").over(whole))})
    listing, written = job_folder(spark, "compaction_plan"), job_folder(spark, "compacted")
    plan.where(F.col("targets") < F.col("files")).select("path", "target").write.parquet(listing)
    plan = spark.read.parquet(listing)

    columns = spark.table(table).columns
    rows = spark.table(table).select(*columns, F.col("_metadata.file_path").alias("path")).join(plan, "path")
    fmt = table_format(spark, table)
    # One task for each new file. Rows of the same target share a task, so no file is split.
    rows.repartition(*parts, "target").select(*columns).write.format(fmt).partitionBy(*parts).save(written)
    moved = partition_folders(spark.read.format(fmt).schema(spark.table(table).schema).load(written), parts)
    for values, folder in moved.items():
        spec = partition_spec(dict(zip(parts, values)))
        spark.sql(f"ALTER TABLE {quote(table)} PARTITION ({spec}) SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return [dict(zip(parts, values)) for values in moved]
