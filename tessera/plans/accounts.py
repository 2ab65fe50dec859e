"""Account jobs: tag sets, long-to-wide tags, tag flags and mapping hygiene.

Tags are long format (one row per account, tag and update). Every job here is
one grouped aggregate per account, computed partially before the shuffle;
the per-account state is bounded by the number of distinct tag names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import warehouse

# The profile flags and the tag name each is filled from.
FLAG_TAGS = ("female", "home_living", "mother_baby", "brand_affinity")


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.pin_tags(spark, folder).where(F.col("user_log_acct").isNotNull())


def collect_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's distinct tag names, exact spelling, sorted by code point."""
    return _accounts(spark, folder).groupBy("user_log_acct").agg(
        F.array_sort(F.collect_set("tag_name")).alias("tags")
    )


COLLECT_DISTINCT_VALUES_SQL = """
SELECT user_log_acct, coalesce(list_sort(list_distinct(list(tag_name))), []) AS tags
FROM pin_tags WHERE user_log_acct IS NOT NULL GROUP BY user_log_acct
"""


def long_to_wide_tags(spark: SparkSession, folder: str, width: int = 2) -> DataFrame:
    """The first ``width`` sorted distinct tag names as positional columns.

    Positional, not a pivot on tag names: position i holds the i-th name.
    """
    tags = collect_distinct_values(spark, folder)
    return tags.select("user_log_acct", *[F.get("tags", i).alias(f"tag_{i}") for i in range(width)])


LONG_TO_WIDE_TAGS_SQL = f"""
SELECT user_log_acct, tags[1] AS tag_0, tags[2] AS tag_1 FROM ({COLLECT_DISTINCT_VALUES_SQL})
"""


def account_tag_flags(spark: SparkSession, folder: str, tags=FLAG_TAGS) -> DataFrame:
    """One row per account: each flag from the latest row of its exact tag name.

    Ties on update time take the greatest value, NULL losing. One pass of
    conditional ``max_by`` aggregates, instead of a pivot plus a window.
    """
    flags = []
    for tag in tags:
        key = F.when(
            F.col("tag_name") == tag,
            F.struct(F.col("update_time"), F.col("tag_value").isNotNull(), F.col("tag_value")),
        )
        flags.append(F.max_by(F.col("tag_value"), key).cast("smallint").alias(tag))
    return _accounts(spark, folder).groupBy("user_log_acct").agg(*flags)


def _flag_sql(tag: str) -> str:
    return (
        f"(SELECT t.tag_value FROM pin_tags t WHERE t.user_log_acct = a.user_log_acct AND t.tag_name = '{tag}' "
        f"ORDER BY t.update_time DESC, t.tag_value DESC NULLS LAST LIMIT 1) AS {tag}"
    )


ACCOUNT_TAG_FLAGS_SQL = f"""
SELECT a.user_log_acct, {", ".join(_flag_sql(t) for t in FLAG_TAGS)}
FROM (SELECT DISTINCT user_log_acct FROM pin_tags WHERE user_log_acct IS NOT NULL) a
"""


def nonempty_account_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping rows whose account has at least one character (spaces count)."""
    return warehouse.id_map(spark, folder).where(F.length("pin") > 0)


NONEMPTY_ACCOUNT_FILTER_SQL = "SELECT uuid, pin, dt FROM uuid_pin_map WHERE length(pin) > 0"


def account_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts of the impression log that miss an order account only by case or surrounding spaces.

    Each side is reduced to its distinct spellings with their rows before the
    two meet on the plain form.
    """

    def spellings(rows: DataFrame, account: str, name: str, count: str) -> DataFrame:
        counted = rows.groupBy(F.col(account).alias(name)).agg(F.count("*").alias(count))
        plain = F.lower(F.trim(name))
        return counted.where((F.col(name) != "nobody") & (plain != "")).withColumn("plain", plain)

    logged = spellings(warehouse.impressions(spark, folder), "user_pin", "log_pin", "log_rows")
    ordering = spellings(warehouse.sku_orders(spark, folder), "user_log_acct", "order_pin", "order_rows")
    return logged.join(ordering, "plain").where(F.col("log_pin") != F.col("order_pin")).select(
        "log_pin", "order_pin", "log_rows", "order_rows"
    )


ACCOUNT_SPELLING_VARIANTS_SQL = """
WITH logged AS (
  SELECT user_pin AS log_pin, count(*) AS log_rows FROM ad_impressions
  WHERE user_pin != 'nobody' AND trim(user_pin, ' ') != '' GROUP BY user_pin
), ordering AS (
  SELECT user_log_acct AS order_pin, count(*) AS order_rows FROM sku_orders
  WHERE user_log_acct != 'nobody' AND trim(user_log_acct, ' ') != '' GROUP BY user_log_acct
)
SELECT log_pin, order_pin, log_rows, order_rows
FROM logged JOIN ordering ON lower(trim(log_pin, ' ')) = lower(trim(order_pin, ' ')) AND log_pin != order_pin
"""
