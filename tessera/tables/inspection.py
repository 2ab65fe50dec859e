"""Catalog and storage inspection as DataFrames.

Hive's ``SHOW TABLES``, ``SHOW PARTITIONS``, ``DESC FORMATTED`` and
``dfs -ls`` / ``dfs -du`` print text for a person. Here each becomes a
query whose result can be joined, filtered and stored: row counts per table
or partition, a column profile, a file listing and per-partition usage.
File listings never read file contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from tessera.sinks.tables import partition_columns, partition_spec, quote


def table_census(spark: SparkSession, database: str, pattern: str = "*") -> DataFrame:
    """Row counts of every table in ``database`` whose name matches ``pattern``.

    The pattern is Hive's: '*' is any run of characters, '|' separates
    alternatives, case is ignored. Temporary views are not listed. All counts
    run as one job (a union of per-table counts, answered from file footers
    where the format allows).
    """
    names = [
        r.tableName
        for r in spark.sql(f"SHOW TABLES IN `{database}` LIKE '{pattern}'").collect()
        if not r.isTemporary
    ]
    if not names:
        schema = "table_name string, rows bigint"
        return spark.createDataFrame([], schema)
    counts = [
        spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n.lower()).alias("table_name"), "rows"
        )
        for n in sorted(names)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def partition_census(spark: SparkSession, table: str, spec: dict[str, str]) -> DataFrame:
    """Partitions of ``table`` matching a partial ``spec``, with their row counts.

    A partition without rows counts 0. The spec filters bare partition columns,
    so only matching partitions' files are read; values keep their text form.
    """
    keys = partition_columns(spark, table)
    unknown = set(spec) - set(keys)
    if unknown:
        raise ValueError(f"not partition columns of {table}: {sorted(unknown)}")
    rows = spark.table(table)
    for k, v in spec.items():
        rows = rows.where(F.col(k) == F.lit(v))
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    chosen = f" PARTITION ({partition_spec(spec)})" if spec else ""
    listed = spark.sql(f"SHOW PARTITIONS {quote(table)}{chosen}")
    kinds = dict(rows.dtypes)
    folder = lambda i: F.element_at(F.split(F.element_at(F.split("partition", "/"), i + 1), "=", 2), 2)
    # Folder names write signs as %XX but leave a plus sign alone.
    named = [F.url_decode(F.replace(folder(i), F.lit("+"), F.lit("%2B"))).cast(kinds[k]).alias(k) for i, k in enumerate(keys)]
    return listed.select(*named).join(counted, keys, "left").fillna(0, ["rows"])


def table_profile(spark: SparkSession, table: str) -> DataFrame:
    """One row per column: type, position, partition flag, NULL and '' counts, comment.

    All counts come from a single aggregate pass over the table; the column
    metadata (a few rows from the catalog) is joined on afterwards.
    """
    columns = spark.catalog.listColumns(table)
    data = spark.table(table)
    string_cols = {f.name for f in data.schema.fields if isinstance(f.dataType, StringType)}
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(f"`{c.name}`").isNull()).alias(f"n{len(aggs)}"))
    for c in columns:
        if c.name in string_cols:
            aggs.append(F.count_if(F.col(f"`{c.name}`") == "").alias(f"n{len(aggs)}"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f"n{len(aggs)}"))
    k = len(columns)
    counted = data.agg(*aggs)
    pairs = ", ".join(f"{i + 1}, n{i}, n{i + k}" for i in range(k))
    long = counted.selectExpr(f"stack({k}, {pairs}) AS (position, nulls, empties)")
    meta_schema = StructType([
        StructField("col_name", StringType()),
        StructField("data_type", StringType()),
        StructField("position", IntegerType()),
        StructField("is_partition", BooleanType()),
        StructField("comment", StringType()),
    ])
    meta = spark.createDataFrame(
        [(c.name, c.dataType.lower(), i + 1, bool(c.isPartition), c.description or None)
         for i, c in enumerate(columns)],
        meta_schema,
    )
    return meta.join(F.broadcast(long), "position").select(
        "col_name", "data_type", F.col("position").cast("int"), "is_partition",
        F.col("nulls").cast("bigint"), F.col("empties").cast("bigint"), "comment",
    )


def file_inventory(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Data files under ``path``: full path, size in bytes and modification time.

    The recursive listing uses the binary-file source without selecting
    ``content``, so files are listed (in parallel for large trees) but never
    read. Hidden files ('.' or '_' prefixes: checksums, commit markers) are
    not data files. Without ``recursive`` only the folder's own files are
    listed, from one directory listing.
    """
    if recursive:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return listed.select(
            "path", F.col("length").alias("bytes"), F.col("modificationTime").alias("modified")
        )
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = [
        (st.getPath().toString(), st.getLen(), st.getModificationTime())
        for st in fs.listStatus(hpath)
        if st.isFile() and not st.getPath().getName().startswith((".", "_"))
    ]
    flat = spark.createDataFrame(rows, "path string, bytes bigint, millis bigint")
    return flat.select("path", "bytes", F.timestamp_millis("millis").alias("modified"))


def storage_usage(spark: SparkSession, table: str) -> DataFrame:
    """Files, bytes and rows per partition of a stored partitioned table.

    Row-level file metadata (``_metadata``) ties each row to its file; rows are
    counted per file first, so the second step sees one row per file.
    """
    keys = partition_columns(spark, table)
    per_file = spark.table(table).select(
        *keys, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    ).groupBy(*keys, "file", "size").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"), F.sum("rows").alias("rows")
    )


def files_under(spark: SparkSession, path: str) -> int:
    """Number of data files under ``path`` (0 when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return 0
    it = fs.listFiles(hpath, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith((".", "_")):
            n += 1
    return n
