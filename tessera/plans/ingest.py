"""The impression log ingested as a stream into a day-partitioned folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import job_folder
from tessera.streaming.ingest import ingest_impressions


def incremental_impression_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the impression log into a dt-partitioned sink, dropping re-deliveries."""
    base = job_folder(spark, "impression_ingest")
    return ingest_impressions(
        # The star lets the table be one file or a folder of part files.
        spark, f"{folder.rstrip('/')}/ad_impressions.parquet*", f"{base}/impressions", f"{base}/checkpoint"
    )


INCREMENTAL_IMPRESSION_INGEST_SQL = "SELECT DISTINCT * FROM ad_impressions"
