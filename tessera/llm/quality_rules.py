"""Quality rules for documents and for the hosts they come from, as plain DataFrame expressions.

Each document is judged by its words: too few, or too many of them in passages
that repeat within the text. Failures are then counted by host. A host with few
documents says little, so its failure rate is drawn towards the typical one: a
beta prior, fitted to all hosts' rates by their mean and variance, is updated
with the host's own counts. Hosts whose expected failure rate passes a limit
are rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.expressions import once
from tessera.session import job_folder
from tessera.sources import warehouse

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
# A host goes if more than this share of its documents is expected to fail.
MAX_HOST_FAILURE = 0.5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"


def repeated_window_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more in the text."""

    def repeated_places(placed: Column) -> Column:
        # In order of their keys, equal windows are neighbours.
        same = lambda x, other: F.coalesce(F.get(placed, other)["key"] == x["key"], F.lit(False))
        repeats = F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.array_sort(F.transform(repeats, lambda x: x["at"]))

    def covered_words(at: Column) -> Column:
        # Each window adds its words up to where the next one begins.
        steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def of_windows(keys: Column) -> Column:
        placed = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(
            once(once(placed, repeated_places), covered_words)
        )

    def of_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - width)
        keys = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))
        return F.when(F.size(hashes) < width, 0).otherwise(once(keys, of_windows))

    return once(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def text_measures(text: Column) -> dict[str, Column]:
    """Counts over the whole text; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = once(words, lambda w: F.struct(F.size(w).alias("words"), repeated_window_words(w).alias("repeated")))
    return {
        "word_counts": counted,
        "word_chars": F.char_length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def judge_documents(
    docs: DataFrame, carry: list[str], *, text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """Judge every document by its own text and by its host.

    Returns ``row`` (a struct of the columns in ``carry``), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` and ``kept``. Measures are taken once and stored in the
    cluster's shared folder. Rows without a host form one host. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    stored = job_folder(spark, "judged")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    measured = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(host_col).alias("host"),
        *[c.alias(name) for name, c in text_measures(F.col(text_col)).items()],
    )
    measured.select(
        "row", "host", F.col("word_counts.words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        "n_dup_lines", F.col("word_counts.repeated").cast("long").alias("n_repeat_words"),
    ).withColumn("base_failed", failed).write.parquet(stored)
    judged = spark.read.parquet(stored)

    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failures"))
    rate = F.col("failures") / F.col("n")
    mean, variance, typical = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg("n")).first()
    mean = mean or 0.0
    # Hosts that don't differ pull each other as strongly as a typical host's own documents do.
    strength = max(mean * (1 - mean) / variance - 1, 1.0) if variance else float(typical or 1)
    expected = (F.col("failures") + mean * strength) / (F.col("n") + strength)
    listed = job_folder(spark, "rejected_hosts")
    hosts.where(expected > MAX_HOST_FAILURE).select(F.col("host").alias("bad_host"), F.lit(True).alias("bad")).write.parquet(listed)
    # Spark knows the size of the stored list: a small one is broadcast, so that texts don't move.
    rejected = spark.read.parquet(listed)
    return judged.join(rejected, F.col("host").eqNullSafe(F.col("bad_host")), "left").select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("bad").isNull()).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass the rules, with their columns as they were."""
    return judge_documents(docs, docs.columns, **options).where("kept").select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge_documents(warehouse.table(spark, folder, "documents"), ["doc_id"])
    return judged.select("row.doc_id", *judged.columns[1:])
