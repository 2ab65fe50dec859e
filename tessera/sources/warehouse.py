"""The warehouse tables as DataFrames.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``. Reading
goes through ``spark.read.parquet`` so that filters and column selections of
the jobs reach the scan (``PushedFilters``, ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The ten tables of the ad-serving warehouse.
AD_TABLES = (
    "ad_impressions",
    "uuid_pin_map",
    "ad_click_log",
    "sku_catalog",
    "sku_orders",
    "search_log",
    "cookie_daily_pv",
    "pin_tags",
    "landed_text",
    "campaign_routes",
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one warehouse table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def impressions(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "ad_impressions")


def id_map(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "uuid_pin_map")


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "ad_click_log")


def sku_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "sku_catalog")


def sku_orders(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "sku_orders")


def searches(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "search_log")


def cookie_pv(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "cookie_daily_pv")


def pin_tags(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "pin_tags")


def landed_text(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "landed_text")


def campaign_routes(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "campaign_routes")
