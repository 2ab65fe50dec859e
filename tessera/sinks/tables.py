"""Catalog tables: create, append, overwrite (whole, static or dynamic partitions).

Tables are Spark data source tables (``USING parquet`` / ``USING orc``), which
need no Hive support. Inserts bind columns by position, as Hive's do, after a
cast to the target's types; partition columns come last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import dynamic_partition_overwrite, settings


def quote(name: str) -> str:
    """Quote a possibly qualified table name: ``db.t`` -> ```db`.`t```."""
    return ".".join(f"`{part}`" for part in name.split("."))


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_spec(values: dict[str, str]) -> str:
    """``k = 'v'`` for each partition column, as ``PARTITION (...)`` takes them."""
    return ", ".join(f"`{k}` = {literal(v)}" for k, v in values.items())


def column_ddl(schema: StructType) -> str:
    """Column list for DDL, keeping column comments."""
    parts = []
    for field in schema.fields:
        part = f"`{field.name}` {field.dataType.simpleString()}"
        comment = field.metadata.get("comment")
        if comment:
            part += f" COMMENT {literal(comment)}"
        parts.append(part)
    return ", ".join(parts)


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    *,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    location: str | None = None,
    options: dict[str, str] | None = None,
    comment: str | None = None,
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with types, comments and partition columns.

    Partition columns must be the last fields of ``schema``. With a
    ``location`` the table is external: dropping it leaves the files.
    """
    ddl = f"CREATE TABLE IF NOT EXISTS {quote(name)} ({column_ddl(schema)}) USING {fmt}"
    if options:
        ddl += " OPTIONS (" + ", ".join(f"{literal(k)} {literal(v)}" for k, v in options.items()) + ")"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if location:
        ddl += f" LOCATION {literal(location)}"
    if comment:
        ddl += f" COMMENT {literal(comment)}"
    spark.sql(ddl)


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """Bind ``df``'s columns by position to ``target`` and cast to its types.

    Casts are the lenient ``try_cast``: a value the target type cannot hold
    becomes NULL instead of failing the load.
    """
    if len(df.columns) != len(target.fields):
        raise ValueError(
            f"insert has {len(df.columns)} columns, the table has {len(target.fields)}"
        )
    cols: list[Column] = []
    for source, field in zip(df.columns, target.fields):
        src = F.col(f"`{source}`")
        if df.schema[source].dataType == field.dataType:
            cols.append(src.alias(field.name))
        else:
            cols.append(src.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def insert_append(df: DataFrame, table: str) -> None:
    """``INSERT INTO TABLE t SELECT ...``: append by position with casts."""
    spark = df.sparkSession
    conform(df, spark.table(table).schema).write.insertInto(table, overwrite=False)


def insert_overwrite(df: DataFrame, table: str) -> None:
    """``INSERT OVERWRITE TABLE t``: replace every row (every partition)."""
    spark = df.sparkSession
    target = spark.table(table).schema
    with _static_overwrite(spark):
        conform(df, target).write.insertInto(table, overwrite=True)


def overwrite_dynamic_partitions(df: DataFrame, table: str) -> None:
    """``INSERT OVERWRITE ... PARTITION (k)``: the trailing columns route each row.

    Only partitions that receive rows are replaced; all others stay.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    rows = cluster_for_partitions(conform(df, target), partition_columns(spark, table))
    with dynamic_partition_overwrite(spark):
        rows.write.insertInto(table, overwrite=True)


def overwrite_static_partition(df: DataFrame, table: str, spec: dict[str, str]) -> None:
    """``INSERT OVERWRITE ... PARTITION (k='v')``: replace one named partition.

    ``df`` holds the data columns only. Empty input empties the partition.
    """
    spark = df.sparkSession
    view = f"__static_insert_{abs(hash((table, tuple(spec.items()))))}"
    df.createOrReplaceTempView(view)
    part = partition_spec(spec)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    try:
        with _static_overwrite(spark):
            spark.sql(f"INSERT OVERWRITE TABLE {quote(table)} PARTITION ({part}) SELECT {cols} FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def create_table_as(df: DataFrame, name: str, fmt: str = "parquet") -> bool:
    """``CREATE TABLE IF NOT EXISTS t AS SELECT``; an existing table is left as it is.

    Returns True when the table was created by this call.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        return False
    df.write.format(fmt).mode("ignore").saveAsTable(name)
    return True


def create_table_like(spark: SparkSession, name: str, source: str) -> None:
    """``CREATE TABLE a LIKE b``: same columns, comments and partitioning, no rows.

    Fails when ``name`` exists, rather than altering it.
    """
    spark.sql(f"CREATE TABLE {quote(name)} LIKE {quote(source)}")


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The partition columns of a catalog table, in order."""
    listed = [r.col_name for r in spark.sql(f"DESCRIBE TABLE {quote(table)}").collect()]
    # They follow the heading of a section of their own.
    return listed[listed.index("# col_name") + 1 :] if "# Partition Information" in listed else []


def store_bucketed(df: DataFrame, table: str, keys: Sequence[str], buckets: int, fmt: str = "parquet") -> None:
    """Save ``df`` as a table whose rows lie in ``buckets`` by a hash of ``keys``, sorted by them.

    Tables with the same number of buckets on the same keys are joined or
    grouped by them without a shuffle. Rows are brought together first, so that
    a bucket is one file.
    """
    writer = df.repartition(buckets, *keys).write.format(fmt).bucketBy(buckets, *keys).sortBy(*keys)
    writer.saveAsTable(table)


def cluster_for_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring each output partition's rows together before a partitioned write.

    Without this every task writes a file into every partition it holds rows
    of (tasks x partitions small files). The rebalance hint shuffles by the
    partition columns and lets adaptive execution split a hot partition over
    several tasks and merge small ones, so file counts follow data volume.
    """
    return df.hint("rebalance", *keys) if keys else df


def _static_overwrite(spark: SparkSession):
    """Force static overwrite mode (the whole table or the named partition)."""
    return settings(spark, {"spark.sql.sources.partitionOverwriteMode": "static"})
