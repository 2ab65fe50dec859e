"""Session helpers: the shared working folder, unique names and scoped settings.

Jobs that write tables or files put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by every executor, survives the
loss of any of them, and is the only place this library writes by itself.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared folder (``spark.checkpoint.dir``), without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    return root.rstrip("/")


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tessera/{job}-{unique_suffix()}"


def job_database(spark: SparkSession, job: str) -> str:
    """Create a fresh database whose managed tables live under the shared root.

    Each run gets its own database, so managed tables of different runs never
    collide and the returned lazy DataFrames keep their files.
    """
    name = f"{job}_{unique_suffix()}"
    location = job_folder(spark, job) + "/db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


@contextlib.contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Set SQL settings around an eager action, then restore the old values.

    A returned lazy DataFrame must not rely on such a setting, because it is
    gone once the block ends.
    """
    saved = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in saved.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def dynamic_partition_overwrite(spark: SparkSession):
    """Replace only the partitions present in the written rows.

    ``insertInto`` ignores the per-write option, so the session setting is
    switched around the write.
    """
    return settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"})
