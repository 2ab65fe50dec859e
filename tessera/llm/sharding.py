"""Deal documents into shards of near equal size, keeping equal texts together.

Longest processing time first: the largest group goes to the least loaded
shard, found through a heap. The heap sees a bounded number of units, whatever
the size of the corpus: groups that hold a notable share of all bytes are units
of their own (there can't be many), and the others are bundled by a hash of
their text. Bundles run from large to tiny, so the last ones even out the rest.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.numbering import number_within
from tessera.session import job_folder
from tessera.sources import warehouse

SHARDS = 24
UNITS_PER_SHARD = 200
# Bytes that a stored document takes besides its text.
ROW_BYTES = 8


def longest_first(units: list[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """Give each (unit, size), largest first, to the shard with the least so far."""
    loads = [(0, s) for s in range(shards)]
    out = []
    for unit, size in sorted(units, key=lambda u: (-u[1], u[0])):
        load, shard = heapq.heappop(loads)
        out.append((unit, shard))
        heapq.heappush(loads, (load + size, shard))
    return out


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Assign every row a ``shard`` and a ``slot`` in it, with shard sizes near equal.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text and ``ROW_BYTES``),
    ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard). Rows
    with equal texts share a shard; a null text counts as empty. One group of
    equal texts is never split, so a group above a shard's fair share leaves
    the others smaller.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    stored = job_folder(spark, "shard_sizes")
    docs.select(
        F.col(id_col), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("group"),
    ).write.parquet(stored)
    sized = spark.read.parquet(stored)
    total = sized.agg(F.sum("size")).first()[0] or 0
    units = shards * UNITS_PER_SHARD
    # Fewer than ``units`` groups can hold more than 1 / units of all bytes.
    large = (
        sized.groupBy("group").agg(F.sum("size").alias("bytes"))
        .where(F.col("bytes") > total / units).select("group", F.lit(True).alias("large"))
    )
    share = F.pmod(F.xxhash64("group"), F.lit(1 << 40)) / (1 << 40)
    bundle = F.floor(F.sqrt(share) * units).cast("string")
    dealt = sized.join(F.broadcast(large), "group", "left").withColumn(
        "unit", F.when(F.col("large"), F.col("group")).otherwise(bundle)
    )
    sizes = [(r.unit, r.bytes) for r in dealt.groupBy("unit").agg(F.sum("size").alias("bytes")).collect()]
    plan = spark.createDataFrame(longest_first(sizes, shards), "unit string, shard int")
    placed = dealt.join(F.broadcast(plan), "unit").select(id_col, "size", "text_crc32", "shard")
    return number_within(placed, "shard", [id_col, "text_crc32", "size"], "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot under the law of near equal bytes."""
    docs = shard_documents(warehouse.table(spark, folder, "documents"))
    return docs.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
