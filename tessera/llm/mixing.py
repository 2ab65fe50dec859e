"""Weigh documents so that the corpus matches target shares of soft domains.

A document belongs to every domain to some degree. A naive Bayes classifier,
fitted to a table of labelled documents, ranks the domains for each document and
says by how much the first one leads. The labelled documents with the same first
domain and a similar lead tell how often such a document belongs to each domain:
these are its posteriors. Then every document gets a nonnegative rate (how often
it should appear) such that the expected tokens of each domain, summed over all
documents, come close to their targets: a least squares problem solved by
projected gradient steps. A step needs one sum per domain, and all of it runs as
plain DataFrame expressions.
"""

from __future__ import annotations

import json
import logging
import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.expressions import once
from tessera.session import job_folder
from tessera.sources import warehouse

LABELLED_ROWS = 20_000
# Chi-square that a word's spread over the domains must exceed to count as evidence.
LEAST_SURPRISE = 25.0
# So many documents at the usual shares are added to those that hold a word, so that a rare one tells little.
USUAL_DOCUMENTS = 3
WORD_SLOTS = 1 << 12
# Leads are told apart by whole units of log-likelihood up to this one.
LEADS = 10
# Steps end once no total moves by more than this share; so many are enough for any three domains.
SETTLED = 1e-4
MOST_STEPS = 200

DOMAINS = ("good", "poor", "toxic")
MARKS = "#*$%&|<>!.,;:?()\""
SHAPE_WORDS = 3

log = logging.getLogger(__name__)


def domain_of_labels(quality: Column, toxic: Column) -> Column:
    """Toxic documents are one domain whatever their quality; null where no label tells."""
    return F.when(toxic == 1, "toxic").when(quality == 1, "good").when(quality == 0, "poor")


def text_words(text: Column) -> Column:
    """Lower-case words without marks, then ``SHAPE_WORDS`` more that tell the shape of the text.

    These stand for its share of marks, its share of capital letters, and how
    many of its words differ, at its length.
    """
    text = F.coalesce(text, F.lit(""))

    def level(part: Column, whole: Column, levels: int, top: int) -> Column:
        share = part / F.greatest(whole, F.lit(1))
        return F.least(F.floor(share * levels), F.lit(top)).cast("string")

    def words(plain: Column) -> Column:
        length = F.char_length(plain)
        marks = level(F.char_length(text) - length, F.char_length(text), 20, 10)
        capitals = level(length - F.char_length(F.regexp_replace(plain, r"\p{Lu}+", "")), length, 10, 5)

        def with_shape(said: Column) -> Column:
            variety = level(F.size(F.array_distinct(said)), F.size(said), 5, 5)
            doublings = F.least(F.floor(F.log2(F.size(said) + 1)), F.lit(9)).cast("string")
            return F.concat(said, F.array(
                F.concat(F.lit("#marks"), marks), F.concat(F.lit("#capitals"), capitals),
                F.concat(F.lit("#variety"), variety, F.lit("of"), doublings),
            ))

        return once(F.array_remove(F.split(F.lower(plain), " "), ""), with_shape)

    return once(F.translate(text, "\n\t\r" + MARKS, "   "), words)


class DomainModel(NamedTuple):
    """What the labelled documents say.

    Logs of each domain's prior and, by domain, of how much likelier than usual
    a word is; then the posteriors of each domain in the lead and each lead.
    """

    priors: list[float]
    words: dict[str, list[float]]
    posteriors: list[list[float]]


def _literal(value: object, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def _total(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def standing(spark: SparkSession, words: Column, priors: list[float], evidence: dict[str, list[float]]) -> Column:
    """Which domain leads for a text with these words and by how much, as one number below ``3 * LEADS``.

    A known word counts once. Known words lie in slots by their hash, and those
    that share a slot are told apart by name.
    """
    hashes = spark.sql(
        "select word, pmod(xxhash64(word), :slots) as slot from (select explode(from_json(:words, 'array<string>')) as word)",
        args={"words": json.dumps(list(evidence)), "slots": WORD_SLOTS},
    ).collect()
    table: list[list[dict]] = [[] for _ in range(WORD_SLOTS)]
    for r in hashes:
        table[r.slot].append({"w": r.word, "e": [round(x, 4) for x in evidence[r.word]]})
    slots = _literal(table, "array<array<struct<w: string, e: array<double>>>>")
    known = F.array_distinct(F.filter(words, lambda w: w.isin(list(evidence)) if evidence else F.lit(False)))
    in_slot = lambda w: F.get(slots, F.pmod(F.xxhash64(w), F.lit(WORD_SLOTS)).cast("int"))
    told = F.transform(known, lambda w: F.filter(in_slot(w), lambda x: x["w"] == w)[0]["e"])
    scores = F.aggregate(told, _literal(priors, "array<double>"), lambda total, e: F.zip_with(total, e, lambda a, b: a + b))

    def place(scores: Column) -> Column:
        ordered = F.sort_array(scores, False)
        lead = F.least(F.floor(ordered[0] - ordered[1]), F.lit(LEADS - 1))
        return ((F.array_position(scores, ordered[0]) - 1) * LEADS + lead).cast("int")

    return once(scores, place)


def fit_domains(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, most_labels: int) -> DomainModel:
    """Fit the classifier on the words that tell anything, and see how often it is right."""
    spark = docs.sparkSession
    domain = domain_of_labels(F.col("quality"), F.col("toxic"))
    chosen = (
        labels.select(F.col("doc_id").alias("__id"), domain.alias("__domain")).where("__domain is not null and __id is not null")
        .dropDuplicates(["__id"]).orderBy(F.xxhash64("__id"), "__id").limit(most_labels)
    )
    # The limit bounds the broadcast, and what is stored.
    stored = job_folder(spark, "labelled")
    taught = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).join(F.broadcast(chosen), "__id")
    taught.select("__domain", text_words(F.col("__text")).alias("words")).write.parquet(stored)
    taught = spark.read.parquet(stored)

    held = [F.count_if(F.col("__domain") == d).alias(d) for d in DOMAINS]
    sizes = list(taught.agg(*held).first())
    shares = [(n + 1) / (sum(sizes) + len(DOMAINS)) for n in sizes]
    surprise = _total([F.pow(F.col(d) - F.col("df") * s, 2) / (F.col("df") * s) for d, s in zip(DOMAINS, shares)])
    told = (
        taught.select("__domain", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(*held)
        .withColumn("df", _total([F.col(d) for d in DOMAINS])).where(surprise > LEAST_SURPRISE).collect()
    )
    evidence = {
        r["word"]: [math.log((r[d] / s + USUAL_DOCUMENTS) / (r["df"] + USUAL_DOCUMENTS)) for d, s in zip(DOMAINS, shares)]
        for r in told
    }
    priors = [math.log(s) for s in shares]
    # Where few labelled documents stand, the leading domain is believed.
    counts = [[USUAL_DOCUMENTS * float(d == first) for d in range(len(DOMAINS))] for first in range(len(DOMAINS)) for _ in range(LEADS)]
    place = standing(spark, F.col("words"), priors, evidence)
    for r in taught.groupBy(place.alias("place"), "__domain").count().collect():
        counts[r.place][DOMAINS.index(r["__domain"])] += r["count"]
    return DomainModel(priors, evidence, [[n / sum(row) for n in row] for row in counts])


def fit_rates(weighed: DataFrame, targets: dict[str, float]) -> tuple[Column, dict[str, tuple[float, float]]]:
    """The rate of each row of ``weighed`` (``tokens`` and a posterior per domain), as an expression.

    Rates start at 1. Each step moves them against the gradient of the squared
    distance between domain totals and targets, scaled by the domain's size.
    Then it lifts those below their least value: 0, or, for documents that are
    most likely of the first domain, the wanted share of that domain up to 1, so
    that good ones aren't given up for the last tokens of an unwanted domain.

    Also returns the expected and the wanted tokens of each domain. A target
    that the least values keep out of reach is logged as a warning.
    """
    spark = weighed.sparkSession
    # Equal posteriors have equal rates, so their tokens can be added up first.
    stored = job_folder(spark, "posteriors")
    weighed.groupBy(*DOMAINS).agg(F.sum("tokens").alias("tokens")).write.parquet(stored)
    groups = spark.read.parquet(stored)
    likely_good = F.col(DOMAINS[0]) == F.greatest(*map(F.col, DOMAINS))
    least = F.when(likely_good, min(1.0, targets[DOMAINS[0]])).otherwise(0.0)
    steps: list[list[float]] = []

    def rates() -> Column:
        """The rate after all steps, and the point that the next step starts from."""
        def step(at: Column, s: Column) -> Column:
            push = _total([F.col(d) * s[i] for i, d in enumerate(DOMAINS)])
            onward = lambda rate: F.array(rate, rate + s[len(DOMAINS)] * (rate - at[0]))
            return once(F.greatest(least, at[1] - push), onward)

        return F.aggregate(_literal(steps, "array<array<double>>"), F.array(F.lit(1.0), F.lit(1.0)), step)

    def totals(rate: Column) -> list[float]:
        return [x or 0.0 for x in groups.agg(*[F.sum(F.col("tokens") * F.col(d) * rate) for d in DOMAINS]).first()]

    found = totals(F.lit(1.0))
    sizes, wanted = [max(x, 1.0) for x in found], [targets[d] * found[0] for d in DOMAINS]
    for n in range(MOST_STEPS):
        # Each step goes on some way in the direction of the one before (Nesterov's method).
        steps.append([(t - w) / s for t, w, s in zip(found, wanted, sizes)] + [n / (n + 3)])
        before, found = found, totals(rates()[1])
        if max(abs(a - b) / s for a, b, s in zip(before, found, sizes)) < SETTLED:
            break
    else:
        log.warning("the rates still moved after %d steps", MOST_STEPS)
    found = totals(rates()[0])
    for d, t, w in zip(DOMAINS, found, wanted):
        if abs(t - w) > 0.01 * sizes[0]:
            log.warning("%s: %.0f tokens are expected where %.0f are wanted", d, t, w)
    return rates()[0], {d: (t, w) for d, t, w in zip(DOMAINS, found, wanted)}


def weigh_documents(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float], carry: list[str], *,
    id_col: str = "doc_id", text_col: str = "text", most_labels: int = LABELLED_ROWS,
) -> DataFrame:
    """Give every document its domain posteriors and its rate.

    ``targets`` says how many tokens of each of ``DOMAINS`` are wanted for each
    token of the first one that the corpus holds. ``labels`` holds ``doc_id``,
    ``quality`` and ``toxic``; the classifier is fitted to ``most_labels`` of
    them at most, chosen by a hash. Without usable labels every document counts
    as good.

    Returns ``row`` (a struct of the columns in ``carry``), ``tokens`` (words),
    a column for each domain and ``rate``. A null text is empty, has no tokens
    and still gets a rate. Repeated rows count each.
    """
    spark = docs.sparkSession
    model = fit_domains(docs, labels, id_col, text_col, most_labels)
    stored = job_folder(spark, "weighed")

    def judged(words: Column) -> Column:
        return F.struct(
            (F.size(words) - SHAPE_WORDS).cast("long").alias("tokens"),
            standing(spark, words, model.priors, model.words).alias("place"),
        )

    docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
        once(text_words(F.col(text_col)), judged).alias("judged"),
    ).select("row", "judged.tokens", "judged.place").write.parquet(stored)
    posteriors = F.get(_literal(model.posteriors, "array<array<double>>"), F.col("place"))
    weighed = spark.read.parquet(stored).select("row", "tokens", *[posteriors[i].alias(d) for i, d in enumerate(DOMAINS)])
    rate, _ = fit_rates(weighed, targets)
    return weighed.withColumn("rate", rate)


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float], **options) -> DataFrame:
    """The corpus at its new weights, columns unchanged.

    A document appears as often as its rate says on average: at a rate of 2.3,
    three documents of ten appear three times and the others twice. A hash of
    the row tells which.
    """
    weighed = weigh_documents(docs, labels, targets, docs.columns, **options)
    chance = F.pmod(F.xxhash64("row", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    times = F.array_repeat("row", F.floor(F.col("rate") + chance).cast("int"))
    return weighed.select(F.explode(times).alias("row")).select("row.*")


# All good text, one token of poor text for every twenty good ones, and no toxic text.
CLEAN_CORPUS = {"good": 1.0, "poor": 0.05, "toxic": 0.0}


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's domain posteriors and rate."""
    docs, labels = (warehouse.table(spark, folder, name) for name in ("documents", "labels"))
    weighed = weigh_documents(docs, labels, CLEAN_CORPUS, ["doc_id"])
    return weighed.select("row.doc_id", *weighed.columns[1:])
