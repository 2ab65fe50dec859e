"""Hive-style delimited text: lines split on a separator into typed columns.

This is not CSV. There is no quoting; a field equal to the null marker
(``\\N``) is NULL while an empty field stays ''; missing trailing fields are
NULL and extra fields are ignored. A number field must be an optional minus
and digits that fit the column's type, else it is NULL; a timestamp field
must follow ``yyyy-MM-dd HH:mm:ss`` exactly. Parsing is built from ``split``,
``get``, a regex guard and ``try_cast``, all inside Spark's generated code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tessera.functions.time import parse_wallclock
from tessera.session import job_folder

NULL_MARKER = "\\N"
BYTE_ORDER_MARK = "\ufeff"
INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_INTEGER_TEXT = r"\A-?[0-9]+\z"


def is_integer_text(value: Column) -> Column:
    """An optional minus sign and digits, nothing else (no spaces, no '+')."""
    return value.rlike(_INTEGER_TEXT)


def typed_field(raw: Column, dtype: DataType, null_marker: str = NULL_MARKER) -> Column:
    """One delimited field as ``dtype``; NULL for the marker or text the type cannot hold."""
    value = F.when(raw != F.lit(null_marker), raw)
    if isinstance(dtype, StringType):
        return value
    if isinstance(dtype, INTEGRAL):
        return F.when(is_integer_text(value), value.try_cast(dtype))
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return parse_wallclock(value).cast(dtype)
    return value.try_cast(dtype)


def split_fields(line: Column, sep: str = "\t") -> Column:
    """The line's fields; adjacent separators give '' fields, none are dropped."""
    return F.split(line, re.escape(sep), -1)


def parse_lines(
    lines: DataFrame, schema: StructType, *, sep: str = "\t", null_marker: str = NULL_MARKER,
    line_col: str = "line", keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed rows from text lines: field i of each line fills column i of ``schema``."""
    fields = split_fields(F.col(line_col), sep)
    cols = [
        typed_field(F.get(fields, i), field.dataType, null_marker).alias(field.name)
        for i, field in enumerate(schema.fields)
    ]
    return lines.select(*keep, *cols)


def read_lines(spark: SparkSession, path: str, *, recursive: bool = True, line_sep: str = "\n") -> DataFrame:
    """Every line of the text files under ``path``: (file_path, line), byte for byte.

    Lines end at ``line_sep`` only (one or two bytes), so a trailing '\\r' stays
    part of its line. A final separator ends the last line rather than starting
    an empty one, and an empty file has no lines. Several tasks read a large
    file, each a range of it.

    Spark's text reader drops a leading byte-order mark, which belongs to the
    first line here. Files whose lines come out shorter than the file have one,
    which a first pass finds, and get it back. Without such files nothing else
    happens. A file that holds a mark alone has no lines.
    """
    reader = spark.read.option("lineSep", line_sep).option("recursiveFileLookup", str(recursive).lower())
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    read = F.sum(F.octet_length("line") + len(line_sep.encode()))
    found = lines.groupBy("file_path").agg((read < F.max("size")).alias("marked")).where("marked")
    stored = job_folder(spark, "marked_files")
    found.write.parquet(stored)
    marked = spark.read.schema("file_path string, marked boolean").parquet(stored)
    if marked.isEmpty():
        return lines.select("file_path", "line")

    told = lines.join(marked, "file_path", "left").withColumn("opening", F.col("marked").isNotNull() & (F.col("start") == 0))
    # Only the first part of each marked file is put in order.
    openings = told.where("opening").withColumn("n", F.row_number().over(Window.partitionBy("file_path").orderBy("place")))
    mended = F.when(F.col("n") == 1, F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
    return told.where("not opening").select("file_path", "line").unionByName(
        openings.select("file_path", mended.alias("line"))
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, *, sep: str = "\t",
    null_marker: str = NULL_MARKER, recursive: bool = True,
) -> DataFrame:
    """``ROW FORMAT DELIMITED`` read: typed rows from the text files under ``path``."""
    return parse_lines(read_lines(spark, path, recursive=recursive), schema, sep=sep, null_marker=null_marker)
