"""Erasing accounts from every stored table that names them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import ANONYMOUS_PINS, broadcast_up_to
from tessera.session import job_database, job_folder
from tessera.sinks.tables import cluster_for_partitions, partition_columns
from tessera.sources import warehouse
from tessera.tables import versions

LISTS = "/landing/account_list/"

# A longer list meets the tables in shuffle joins; one of this length takes about 200 MB of an executor.
BROADCAST_ACCOUNTS = 2_000_000

# Each table that names accounts, the column that does, and the columns that part the table.
NAMING_TABLES = {
    "ad_impressions": ("user_pin", ("dt",)),
    "ad_click_log": ("pin", ("dt",)),
    "search_log": ("user_pin", ("dt",)),
    "sku_orders": ("user_log_acct", ("sale_ord_dt",)),
    "pin_tags": ("user_log_acct", ()),
    "uuid_pin_map": ("pin", ("dt",)),
}


def plain_account(name: Column) -> Column:
    """The form in which all spellings of an account agree: no outer spaces, lower case."""
    return F.lower(F.trim(name))


def listed_accounts(lines: DataFrame) -> DataFrame:
    """The accounts on landed account lists in their plain form, one row each, as ``account``.

    An account is the first field of a line, without the marks that a file may
    begin or its lines may end with. A line of ``\\N`` names none.
    """
    field = F.regexp_replace(F.regexp_replace(F.substring_index("line", "\t", 1), "^\ufeff", ""), "\r$", "")
    named = lines.where(F.col("file_path").startswith(LISTS)).select(field.alias("field")).where(F.col("field") != "\\N")
    return named.select(plain_account(F.col("field")).alias("account")).distinct().where(~F.col("account").isin(*ANONYMOUS_PINS))


def erase_accounts(spark: SparkSession, table: str, account: str, listed: DataFrame) -> None:
    """Delete the rows of a versioned table whose ``account`` is ``listed``, in any spelling.

    Only partitions that hold such rows are rewritten, and all are replaced in
    one step: a failure leaves the table as it was. Emptied partitions stay.
    Rows without an account stay, and a second run finds nothing to do.
    With a list of up to ``BROADCAST_ACCOUNTS`` no row is shuffled: each file
    lies in one partition, and so does what is left of it.
    """
    rows = spark.table(table)
    parts = partition_columns(spark, versions.current_version(spark, table))
    is_listed = plain_account(F.col(f"`{account}`")) == F.col("__listed")
    names, is_short = broadcast_up_to(listed.select(F.col("account").alias("__listed")), BROADCAST_ACCOUNTS)
    # One row for each partition, as in the catalog's own listing.
    touched = [tuple(r) for r in rows.join(names, is_listed, "left_semi").groupBy(*parts).agg(F.count("*")).collect()]
    touched = [values[:-1] for values in touched if values[-1]]
    if not touched:
        return
    for place, part in enumerate(parts):
        rows = rows.where(F.col(part).isin(sorted({values[place] for values in touched})))
    rest = rows.join(names, is_listed, "left_anti")
    rest = rest if is_short else cluster_for_partitions(rest, parts)
    versions.replace_partitions(spark, table, rest, touched, keep_emptied=True)


def account_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Delete all rows of the accounts on the landed lists, as an erasure request demands, and report them by table.

    ``erased`` is counted before the deletion and ``rows_after`` in the table
    read back, so the three counts check each other.
    """
    stored = job_folder(spark, "listed_accounts")
    listed_accounts(warehouse.landed_text(spark, folder)).write.parquet(stored)
    listed = spark.read.parquet(stored)
    names, _ = broadcast_up_to(listed, BROADCAST_ACCOUNTS)
    database = job_database(spark, "account_erasure")
    report = []
    for name, (account, parts) in NAMING_TABLES.items():
        table, rows = f"{database}.{name}", warehouse.table(spark, folder, name)
        rows = rows.select(*[c for c in rows.columns if c not in parts], *parts)
        versions.create_versioned_table(spark, table, rows.schema, parts)
        versions.replace_partitions(spark, table, cluster_for_partitions(rows, parts))
        is_listed = plain_account(F.col(account)) == F.col("account")
        before, erased = spark.table(table).count(), spark.table(table).join(names, is_listed, "left_semi").count()
        erase_accounts(spark, table, account, listed)
        report.append((name, before, erased, spark.table(table).count()))
    return spark.createDataFrame(report, "table_name string, rows_before long, erased long, rows_after long")


ACCOUNT_ERASURE_SQL = r"""
WITH fields AS (
  SELECT regexp_replace(regexp_replace(split_part(line, chr(9), 1), '^' || chr(65279), ''), '\r$', '') AS field
  FROM landed_text WHERE starts_with(file_path, '/landing/account_list/')
), listed AS (
  SELECT DISTINCT lower(trim(field, ' ')) AS account FROM fields
  WHERE field != '\N' AND lower(trim(field, ' ')) NOT IN ('', 'nobody')
), named AS (
""" + "  UNION ALL\n".join(
    f"  SELECT '{name}' AS table_name, {account} AS account FROM {name}\n" for name, (account, _) in NAMING_TABLES.items()
) + """)
SELECT table_name, count(*) AS rows_before, count(l.account) AS erased, count(*) - count(l.account) AS rows_after
FROM named n LEFT JOIN listed l ON lower(trim(n.account, ' ')) = l.account GROUP BY table_name
"""
