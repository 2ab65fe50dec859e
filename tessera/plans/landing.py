"""Landing-zone jobs: load delimited files into tables and quarantine bad lines.

Files land as tab-delimited text in three kinds of folders: account lists
(one account per line), impression samples (nine fields) and click files
(eleven fields, one folder per day). Loads append to their target tables and
leave the files in place; the click folder is also exposed in place as an
external table. Line validation sends good lines on as typed rows and the
rest, with a reason, to a quarantine table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tessera.functions.time import parse_wallclock
from tessera.session import job_database
from tessera.sinks.tables import create_table, insert_append, literal, overwrite_dynamic_partitions, quote
from tessera.sources import warehouse
from tessera.sources.delimited import BYTE_ORDER_MARK, NULL_MARKER, is_integer_text, parse_lines, read_lines, split_fields


def _field(name: str, dtype, comment: str | None = None) -> StructField:
    return StructField(name, dtype, True, {"comment": comment} if comment else {})


ACCOUNT_LIST_SCHEMA = StructType([_field("user_log_acct", StringType(), "account name")])

IMPRESSION_SAMPLE_SCHEMA = StructType([
    _field("pt", StringType()),
    _field("pos_id", IntegerType()),
    _field("ad_plan_id", LongType()),
    _field("advertise_pin", StringType()),
    _field("advertiser_id", LongType()),
    _field("advertiser_type", IntegerType()),
    _field("user_pin", StringType()),
    _field("user_ip", StringType()),
    _field("impress_time", TimestampNTZType()),
])

CLICK_FILE_SCHEMA = StructType([
    _field("campaignid", LongType()),
    _field("user_id", StringType()),
    _field("device_id", StringType()),
    _field("click_id", StringType()),
    _field("click_time", LongType()),
    _field("mobile_type", IntegerType()),
    _field("media_name", StringType()),
    _field("trade_type", StringType()),
    _field("ad_date", StringType()),
    _field("pin", StringType()),
    _field("update_time", StringType()),
])


def load_data(spark: SparkSession, path: str, table: str, schema: StructType, *, sep: str = "\t") -> DataFrame:
    """``LOAD DATA INPATH path INTO TABLE table`` for delimited text.

    Creates the table if it is absent, appends the typed lines (blank lines
    and repeats included) and leaves the source files where they are. Returns
    the table.
    """
    create_table(spark, table, schema)
    insert_append(parse_lines(read_lines(spark, path), schema, sep=sep), table)
    return spark.table(table)


def load_account_list(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Load one-column account list files; '\\N' is NULL and '' stays ''."""
    if table is None:
        table = f"{job_database(spark, 'account_list')}.account_list"
    return load_data(spark, path, table, ACCOUNT_LIST_SCHEMA)


def load_impression_sample(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Load nine-field impression sample files into a typed table."""
    if table is None:
        table = f"{job_database(spark, 'impression_sample')}.impression_sample"
    return load_data(spark, path, table, IMPRESSION_SAMPLE_SCHEMA)


def external_delimited_table(
    spark: SparkSession, name: str, location: str, schema: StructType, *, sep: str = "\t"
) -> DataFrame:
    """``CREATE EXTERNAL TABLE ... LOCATION``: typed rows over files in place.

    The files are registered as an external table of text lines, so several
    tasks read a large file, and a persistent view types them. Carriage returns
    stay, and so do byte-order marks: the view gives them back to the first
    lines of files that have one, as ``read_lines`` does.
    Dropping either leaves the files. New files appear on the next query
    because the reader refreshes the listing first.
    """
    raw = f"{name}_lines"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(raw)} (line STRING) USING text "
        f"OPTIONS ('recursiveFileLookup' 'true', 'lineSep' '\\n') LOCATION {literal(location)}"
    )
    cols = ", ".join(
        _typed_sql(f"get(fields, {i})", f.dataType) + f" AS `{f.name}`"
        for i, f in enumerate(schema.fields)
    )
    fields = f"split(line, {literal(re.escape(sep))}, -1) AS fields"
    spark.sql(
        f"""CREATE OR REPLACE VIEW {quote(name)} AS
        WITH lines AS (
          SELECT line, _metadata.file_path AS file, _metadata.file_block_start = 0 AS opening,
                 _metadata.file_size AS size, monotonically_increasing_id() AS place
          FROM {quote(raw)}
        ), marked AS (
          -- The text reader drops a leading mark, so these files' lines are shorter than the file.
          SELECT file FROM lines GROUP BY file HAVING sum(octet_length(line) + 1) < max(size)
        ), openings AS (
          SELECT line, row_number() OVER (PARTITION BY file ORDER BY place) AS n
          FROM lines LEFT SEMI JOIN marked USING (file) WHERE opening
        ), whole AS (
          SELECT line FROM lines LEFT ANTI JOIN marked ON lines.file = marked.file AND lines.opening
          UNION ALL
          SELECT if(n = 1, concat('{BYTE_ORDER_MARK}', line), line) FROM openings
        )
        SELECT {cols} FROM (SELECT {fields} FROM whole)"""
    )
    return read_external(spark, name)


def _typed_sql(raw: str, dtype) -> str:
    value = f"CASE WHEN {raw} != '{NULL_MARKER.replace(chr(92), chr(92) * 2)}' THEN {raw} END"
    if isinstance(dtype, StringType):
        return value
    if isinstance(dtype, (IntegerType, LongType)):
        return f"CASE WHEN {value} RLIKE r'\\A-?[0-9]+\\z' THEN try_cast({value} AS {dtype.simpleString()}) END"
    return f"try_cast({value} AS {dtype.simpleString()})"


def read_external(spark: SparkSession, name: str) -> DataFrame:
    """Query an external delimited table, listing its folder afresh."""
    spark.catalog.refreshTable(f"{name}_lines")
    return spark.table(name)


def external_click_table(spark: SparkSession, location: str, name: str | None = None) -> DataFrame:
    """The landed click files as typed eleven-column rows, in place."""
    if name is None:
        name = f"{job_database(spark, 'click_files')}.clicks_external"
    return external_delimited_table(spark, name, location, CLICK_FILE_SCHEMA)


# Validation rules per landed file kind: folder prefix, field count,
# zero-based positions of integer fields and of time fields.
LINE_KINDS = {
    "impression_sample": ("/landing/impression_sample/", 9, (1, 2, 4, 5), (8,)),
    "click": ("/landing/click_withpin/", 11, (0, 4, 5), (10,)),
}


def _valid_time(value: Column) -> Column:
    return parse_wallclock(value).isNotNull()


def _blank_or_null(value: Column) -> Column:
    return (value == F.lit(NULL_MARKER)) | (value == F.lit(""))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Give each landed line its kind and status (first failing check wins).

    ``blank`` for an empty line, ``field_count`` for the wrong number of tab
    fields, ``bad_number`` for an integer field that is not '\\N', '' or an
    optional minus and digits within bigint range, ``bad_time`` for a time
    field that is not '\\N', '' or a real 'yyyy-MM-dd HH:mm:ss', else ``ok``.
    One trailing carriage return is dropped first.
    """
    kind = F.lit(None).cast("string")
    for name, (prefix, _, _, _) in LINE_KINDS.items():
        kind = F.when(F.col("file_path").startswith(prefix), F.lit(name)).otherwise(kind)
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    typed = lines.select("file_path", "line_no", "line", kind.alias("kind"), text.alias("text")).where(
        F.col("kind").isNotNull()
    )
    fields = split_fields(F.col("text"))
    status = F.lit("ok")
    for name, (_, count, ints, times) in reversed(list(LINE_KINDS.items())):
        of_kind = F.col("kind") == name
        bad_number = F.lit(False)
        for i in ints:
            v = F.get(fields, i)
            ok = _blank_or_null(v) | (is_integer_text(v) & v.try_cast("bigint").isNotNull())
            bad_number = bad_number | ~ok
        bad_time = F.lit(False)
        for i in times:
            v = F.get(fields, i)
            bad_time = bad_time | ~(_blank_or_null(v) | _valid_time(v))
        kind_status = (
            F.when(F.col("text") == "", "blank")
            .when(F.size(fields) != count, "field_count")
            .when(bad_number, "bad_number")
            .when(bad_time, "bad_time")
            .otherwise("ok")
        )
        status = F.when(of_kind, kind_status).otherwise(status)
    return typed.withColumn("status", status)


def quarantine_landed_lines(lines: DataFrame, database: str | None = None) -> DataFrame:
    """Validate landed lines, load the good ones and quarantine the rest.

    The checked lines are written once, partitioned by kind and status; the
    typed tables and the quarantine table then read only their partitions.
    Returns (file_path, line_no, kind, status) for every input line.
    """
    spark = lines.sparkSession
    if database is None:
        database = job_database(spark, "landed_lines")
    checked = f"{database}.checked_lines"
    classified = classify_lines(lines).select("file_path", "line_no", "line", "text", "kind", "status")
    create_table(spark, checked, classified.schema, partition_by=["kind", "status"])
    overwrite_dynamic_partitions(classified, checked)
    stored = spark.table(checked)
    targets = {"impression_sample": IMPRESSION_SAMPLE_SCHEMA, "click": CLICK_FILE_SCHEMA}
    for kind, schema in targets.items():
        table = f"{database}.{kind}_rows"
        create_table(spark, table, schema)
        good = stored.where((F.col("kind") == kind) & (F.col("status") == "ok"))
        insert_append(parse_lines(good, schema, line_col="text"), table)
    quarantine = f"{database}.quarantine"
    bad = stored.where(F.col("status") != "ok").select("file_path", "line_no", "line", "kind", "status")
    create_table(spark, quarantine, bad.schema)
    insert_append(bad, quarantine)
    return stored.select("file_path", "line_no", "kind", "status")


def delimited_text_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the landed impression-sample and click lines of the warehouse."""
    return quarantine_landed_lines(warehouse.landed_text(spark, folder))


def _duck_int_ok(v: str) -> str:
    return (
        f"({v} IN ('\\N', '') OR (regexp_full_match({v}, '-?[0-9]+') AND try_cast({v} AS BIGINT) IS NOT NULL))"
    )


def _duck_time_ok(v: str) -> str:
    return (
        f"({v} IN ('\\N', '') OR (regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
        f" AND try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NOT NULL))"
    )


def _duck_status(kind: str) -> str:
    _, count, ints, times = LINE_KINDS[kind]
    ints_ok = " AND ".join(_duck_int_ok(f"fs[{i + 1}]") for i in ints)
    times_ok = " AND ".join(_duck_time_ok(f"fs[{i + 1}]") for i in times)
    return (
        f"CASE WHEN text = '' THEN 'blank' WHEN len(fs) != {count} THEN 'field_count' "
        f"WHEN NOT ({ints_ok}) THEN 'bad_number' WHEN NOT ({times_ok}) THEN 'bad_time' ELSE 'ok' END"
    )


DELIMITED_TEXT_QUARANTINE_SQL = f"""
WITH t AS (
  SELECT file_path, line_no,
         CASE WHEN starts_with(file_path, '/landing/impression_sample/') THEN 'impression_sample'
              WHEN starts_with(file_path, '/landing/click_withpin/') THEN 'click' END AS kind,
         regexp_replace(line, '\\r$', '') AS text
  FROM landed_text
), f AS (SELECT *, string_split(text, chr(9)) AS fs FROM t WHERE kind IS NOT NULL)
SELECT file_path, line_no, kind,
       CASE WHEN kind = 'click' THEN {_duck_status('click')} ELSE {_duck_status('impression_sample')} END AS status
FROM f
"""
