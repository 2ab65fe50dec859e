"""Incremental impression ingest with Structured Streaming.

New impression files are picked up as they land, re-delivered impressions are
dropped, and the rest is added to a Parquet folder partitioned by load day and
batch. Re-delivered copies are identical, so they share their load day: a batch
is compared with what the sink holds of the batch's own days, however old those
are. No state of past ids is kept and no row is too late. The checkpoint records
which files were read. A batch that is run again after a failure replaces its
own partitions, so nothing is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from tessera.sinks.tables import cluster_for_partitions

BATCH = "ingest_batch"


def impression_files(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """The Parquet impression files landing in ``folder`` as a stream of rows."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def add_batch(rows: DataFrame, batch: int, sink: str) -> None:
    """Write the impressions of one batch that the sink doesn't hold from other batches."""
    spark = rows.sparkSession
    arrived = rows.dropDuplicates(["imp_id"])
    days = [r.dt for r in rows.select("dt").distinct().collect()]
    own_days = F.coalesce(F.col("dt").isin([d for d in days if d is not None]), F.lit(None in days))
    held = _sink(spark, sink, rows.schema).where(own_days & (F.col(BATCH) != batch)).select(F.col("imp_id").alias("held"))
    fresh = arrived.join(held, F.col("imp_id").eqNullSafe(F.col("held")), "left_anti")
    (
        cluster_for_partitions(fresh.withColumn(BATCH, F.lit(batch)), ["dt"]).write.partitionBy("dt", BATCH)
        .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(sink)
    )


def start_ingest(
    stream: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Add the stream to ``sink`` batch by batch, checkpointed at ``checkpoint``."""
    # An empty write makes the folder, so that the first batch can read it.
    empty = stream.sparkSession.createDataFrame([], stream.schema)
    empty.write.mode("append").partitionBy("dt").parquet(sink)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda rows, batch: add_batch(rows, batch, sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _sink(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields]).add(BATCH, LongType())).parquet(sink)


def read_ingested(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The sink's rows; ``dt`` stays text because the schema says so."""
    return _sink(spark, sink, schema).select(*schema.names)


def ingest_impressions(
    spark: SparkSession, source: str, sink: str, checkpoint: str, *, pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every impression file now in ``source`` and return the sink's rows."""
    stream = impression_files(spark, source, pattern, files_per_batch)
    query = start_ingest(stream, sink, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_ingested(spark, sink, stream.schema)
