"""Table maintenance: column changes, partition drops and rewrites.

Changes that Spark cannot make in place (renaming or retyping a column of a
file table, deleting rows) are staged: the new contents
are written to a fresh table first and only then swapped in by renaming, so
a failure while writing leaves the old table as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, ShortType, StructField, StructType

from tessera.session import unique_suffix
from tessera.sinks.tables import column_ddl, literal, partition_columns, partition_spec, quote
from tessera.sources.delimited import is_integer_text


class CastFailuresError(ValueError):
    """Values would be lost by a column change and the caller did not accept it."""


def _split(name: str) -> tuple[str | None, str]:
    if "." in name:
        db, table = name.split(".", 1)
        return db, table
    return None, name


def _sibling(name: str, tag: str) -> str:
    db, table = _split(name)
    new = f"{table}__{tag}_{unique_suffix()}"
    return f"{db}.{new}" if db else new


def swap_in(spark: SparkSession, table: str, staged: str) -> None:
    """Replace ``table`` by the fully written ``staged`` table, keeping the name.

    Both are renamed within their database; if the second rename fails, the
    old table gets its name back.
    """
    old = _sibling(table, "old")
    spark.sql(f"ALTER TABLE {quote(table)} RENAME TO {quote(old)}")
    try:
        spark.sql(f"ALTER TABLE {quote(staged)} RENAME TO {quote(table)}")
    except Exception:
        spark.sql(f"ALTER TABLE {quote(old)} RENAME TO {quote(table)}")
        raise
    relocate_partitions(spark, table)
    # Dropping deletes the folders its partitions name, which until now are the new table's.
    relocate_partitions(spark, old)
    spark.sql(f"DROP TABLE IF EXISTS {quote(old)}")


def relocate_partitions(spark: SparkSession, table: str) -> None:
    """Point every partition of a renamed managed table at its folder's new place.

    Renaming moves the table's folder, but the catalog keeps the partitions'
    old locations; without this the renamed table reads no rows.
    """
    if not partition_columns(spark, table):
        return
    base = table_location(spark, table).rstrip("/")
    for row in spark.sql(f"SHOW PARTITIONS {quote(table)}").collect():
        spec = partition_spec(partition_values(row.partition))
        spark.sql(f"ALTER TABLE {quote(table)} PARTITION ({spec}) SET LOCATION '{base}/{row.partition}'")


def partition_values(path: str) -> dict[str, str]:
    """The values that ``k=v`` folder names in ``path`` stand for."""
    return {unquote(k): unquote(v) for k, v in (part.split("=", 1) for part in path.split("/") if "=" in part)}


def partition_folders(rows: DataFrame, parts: Sequence[str]) -> dict[tuple[str, ...], str]:
    """Where the files of each partition of a file table lie (a listing, not a scan)."""
    folders = {unquote(path.rsplit("/", 1)[0]) for path in rows.inputFiles()}
    # A folder lies below others, which can have such names too; the last ones count.
    return {tuple(partition_values("/".join(f.split("/")[-len(parts):]))[p] for p in parts): f for f in folders}


def rewrite_table(spark: SparkSession, table: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rewrite ``table`` with ``build(current rows)``, staged and swapped in.

    Reading a table while overwriting it is refused by Spark (and, with
    dynamic partition overwrite, silently keeps partitions whose rows all
    go), so the new rows are written to a staging table first. Format and
    partitioning are kept.
    """
    current = spark.table(table)
    fmt = table_format(spark, table)
    parts = partition_columns(spark, table)
    staged = _sibling(table, "stage")
    new_rows = build(current)
    writer = new_rows.write.format(fmt)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.saveAsTable(staged)
    swap_in(spark, table, staged)
    return spark.table(table)


def table_format(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").collect()
    for r in rows:
        if r.col_name == "Provider":
            return r.data_type
    return "parquet"


def table_location(spark: SparkSession, table: str) -> str | None:
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").collect():
        if r.col_name == "Location":
            return r.data_type
    return None


def lenient_cast(col: Column, dtype: DataType) -> Column:
    """The value as ``dtype``, NULL when it cannot hold it; integers need plain digits."""
    if isinstance(dtype, (ShortType, IntegerType, LongType)):
        text = col.cast("string")
        return F.when(is_integer_text(text), text.try_cast(dtype))
    return col.try_cast(dtype)


def change_column(
    spark: SparkSession,
    table: str,
    old: str,
    new: str,
    dtype: DataType,
    *,
    comment: str | None = None,
    first: bool = False,
    after: str | None = None,
    proceed: bool = False,
) -> int:
    """``ALTER TABLE ... CHANGE COLUMN old new type [COMMENT] [FIRST|AFTER c]``.

    Renames, retypes, comments or moves one column by a staged rewrite. Without
    a new comment the old one stays.
    Returns the number of non-NULL values the new type cannot hold; when
    there are any and ``proceed`` is false, raises and leaves the table alone.
    """
    current = spark.table(table)
    converted = lenient_cast(F.col(old), dtype)
    failed = current.where(F.col(old).isNotNull() & converted.isNull()).count()
    if failed and not proceed:
        raise CastFailuresError(f"{failed} values of {old} cannot be held by {dtype.simpleString()}")
    names = [c for c in current.columns if c != old]
    if first:
        order = [new] + names
    elif after is not None:
        i = names.index(after) + 1
        order = names[:i] + [new] + names[i:]
    else:
        pos = current.columns.index(old)
        order = names[:pos] + [new] + names[pos:]
    parts = set(partition_columns(spark, table))
    order = [c for c in order if c not in parts] + [c for c in order if c in parts]

    def build(rows: DataFrame) -> DataFrame:
        cols = [converted.alias(new) if c == new else F.col(c) for c in order]
        return rows.select(*cols)

    if comment is None:
        comment = current.schema[old].metadata.get("comment")
    rewrite_table(spark, table, build)
    if comment is not None:
        spark.sql(f"ALTER TABLE {quote(table)} ALTER COLUMN `{new}` COMMENT {literal(comment)}")
    return failed


def add_columns(spark: SparkSession, table: str, fields: Sequence[StructField]) -> None:
    """``ALTER TABLE ... ADD COLUMNS``: new trailing data columns; files are untouched."""
    spark.sql(f"ALTER TABLE {quote(table)} ADD COLUMNS ({column_ddl(StructType(list(fields)))})")


def drop_partition(spark: SparkSession, table: str, spec: dict[str, str]) -> None:
    """``ALTER TABLE ... DROP IF EXISTS PARTITION``: no error when it is absent."""
    spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION ({partition_spec(spec)})")


def drop_table(spark: SparkSession, name: str) -> bool:
    """``DROP TABLE IF EXISTS``; returns whether it existed. External files stay."""
    existed = spark.catalog.tableExists(name)
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    return existed


def delete_by_rewrite(spark: SparkSession, table: str, keep: Column) -> DataFrame:
    """Delete rows by rewriting the table with those where ``keep`` is true.

    Rows where ``keep`` is NULL go too, as in ``INSERT OVERWRITE ... WHERE``.
    """
    return rewrite_table(spark, table, lambda rows: rows.where(keep))


def latest_per_key(rows: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (partial aggregation)."""
    others = [c for c in rows.columns if c != key]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("__row"))
    return latest.select(*[F.col(key) if c == key else F.col(f"__row.{c}").alias(c) for c in rows.columns])
