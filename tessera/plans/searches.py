"""Search keyword jobs: literal keyword matching, per-day hits, demand by term, word lookup, top-k."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.udfs import register_text_function
from tessera.operators.joins import ANONYMOUS_PINS
from tessera.operators.relational import any_keyword, matched_keywords
from tessera.sources import warehouse

# Product keywords searched for by default: face cream, bluetooth earphones, a brand, cat food.
DEFAULT_KEYWORDS = ("保湿面霜", "蓝牙耳机", "Lumora", "猫粮")


def keyword_search_filter(spark: SparkSession, folder: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Searches whose text contains any keyword, matched literally and exactly."""
    return warehouse.searches(spark, folder).where(any_keyword("key_word", list(keywords))).select(
        "search_id", "user_pin", "key_word", "dt"
    )


def _contains_any_sql(keywords) -> str:
    return " OR ".join(f"contains(key_word, '{k}')" for k in keywords)


KEYWORD_SEARCH_FILTER_SQL = f"""
SELECT search_id, user_pin, key_word, dt FROM search_log WHERE {_contains_any_sql(DEFAULT_KEYWORDS)}
"""


def keyword_hits_by_day(spark: SparkSession, folder: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Searches and distinct searching accounts per (day, keyword).

    Each search is expanded into the keywords it contains (an array filter on
    the row, not a join), then counted with partial aggregation.
    """
    hits = warehouse.searches(spark, folder).select(
        "dt", "user_pin", F.explode(matched_keywords("key_word", list(keywords))).alias("keyword")
    )
    return hits.groupBy("dt", "keyword").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct(F.when(F.length("user_pin") > 0, F.col("user_pin"))).alias("accounts"),
    )


KEYWORD_HITS_BY_DAY_SQL = f"""
SELECT s.dt, k.keyword, count(*) AS searches,
       count(DISTINCT CASE WHEN length(s.user_pin) > 0 THEN s.user_pin END) AS accounts
FROM search_log s JOIN (VALUES {", ".join(f"('{k}')" for k in DEFAULT_KEYWORDS)}) k(keyword)
  ON contains(s.key_word, k.keyword)
GROUP BY s.dt, k.keyword
"""


def array_index_lookup(spark: SparkSession, folder: str, index: int = 1) -> DataFrame:
    """Word ``index`` (zero-based) of each keyword split at single spaces; NULL past the end."""
    words = F.split(F.col("key_word"), " ", -1)
    return warehouse.searches(spark, folder).select("search_id", F.get(words, index).alias("word"))


ARRAY_INDEX_LOOKUP_SQL = """
SELECT search_id, string_split(key_word, ' ')[2] AS word FROM search_log
"""


def ordered_top_k(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most recent searches with their position in a total order.

    Spark keeps the best ``k`` rows per task and merges them, so only ``k``
    rows per task move; the position is numbered over those ``k`` rows.
    """
    order = [F.col("search_time").desc(), F.col("search_id").desc()]
    top = warehouse.searches(spark, folder).select("search_id", "search_time", "key_word").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("pos"), "search_id", "search_time", "key_word"
    )


ORDERED_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY search_time DESC, search_id DESC) AS INTEGER) AS pos,
       search_id, search_time, key_word
FROM search_log ORDER BY search_time DESC, search_id DESC LIMIT 100
"""


def search_term(key_word: str) -> str:
    """A keyword without differences of case, character width and spacing."""
    return re.sub(r"[\t-\r ]+", " ", unicodedata.normalize("NFKC", key_word).casefold()).strip(" ")


def search_term_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Searches, accounts and spellings of each term that people search for.

    Spark has no function for Unicode compatibility forms, so the session gets
    one by the name of ``search_term``. It sees each spelling once for each
    account, not once for each search.
    """
    register_text_function(spark, "search_term", search_term)
    searches = warehouse.searches(spark, folder).where(F.col("key_word").isNotNull())
    account = F.when(~F.col("user_pin").isin(*ANONYMOUS_PINS), F.col("user_pin")).alias("account")
    counted = searches.groupBy("key_word", account).agg(F.count("*").alias("n"))
    said = counted.selectExpr("search_term(key_word) AS term", "key_word", "account", "n").where("term != ''")
    accounts = said.groupBy("term").agg(F.count_distinct("account").alias("accounts"))
    # The greatest count comes first, and of equal ones the smallest text.
    spelled = said.groupBy("term", "key_word").agg(F.sum("n").alias("n")).groupBy("term").agg(
        F.sum("n").alias("searches"), F.count("*").alias("spellings"),
        F.min(F.struct(-F.col("n"), "key_word"))["key_word"].alias("top_spelling"),
    )
    return spelled.join(accounts, "term").select("term", "searches", "accounts", "spellings", "top_spelling")
