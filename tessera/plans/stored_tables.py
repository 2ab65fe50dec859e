"""Jobs on stored tables: DDL, partitioned loads, overwrites, maintenance, inspection.

Each job stores what it works on in a database of its own under the shared
root (see ``tessera.session``), does its writes eagerly and returns the
result read back from storage, so the answer reflects what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tessera.functions.time import epoch_to_day, epoch_to_wallclock
from tessera.operators.relational import distribute_sort, partition_range
from tessera.operators.sampling import table_sample
from tessera.plans.campaigns import IMPRESSION_FREQUENCY_SQL, impression_frequency
from tessera.plans.click_log import CLICK_COLUMNS
from tessera.session import job_database, job_folder
from tessera.sinks.export import delimited_line, export_delimited
from tessera.sinks.tables import (
    cluster_for_partitions,
    create_table,
    create_table_as,
    create_table_like,
    insert_append,
    insert_overwrite,
    overwrite_dynamic_partitions,
    quote,
)
from tessera.sources import warehouse
from tessera.sources.delimited import read_lines
from tessera.tables import compaction, inspection, maintenance, versions
from tessera.tables.merge import merge_latest


def store(df: DataFrame, table: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> DataFrame:
    """Save ``df`` as a managed table (partition columns moved last) and return it."""
    cols = [c for c in df.columns if c not in partition_by] + list(partition_by)
    writer = cluster_for_partitions(df.select(*cols), partition_by).write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


# --- columnar click table -------------------------------------------------

CLICK_TABLE_COMMENTS = {
    "ad_plan_id": "ad plan id",
    "advertise_pin": "advertiser account",
    "advertiser_id": "advertiser id",
    "advertiser_type": "advertiser type",
    "ad_spread_type": "1 in-site, 2 off-site",
    "k": "third-party campaign id",
    "p": "third-party placement id",
    "click_time": "click time, epoch seconds",
    "device_type": "device type",
    "device_id": "device id",
    "click_id": "unique click id",
}
COLUMNAR_CLICK_COLUMNS = (
    "ad_plan_id", "advertise_pin", "advertiser_id", "advertiser_type", "ad_spread_type", "merchant_id",
    "k", "p", "click_time", "device_type", "device_id", "click_id", "dt",
)


def columnar_click_table(
    spark: SparkSession, folder: str, table: str, location: str, codec: str = "zstd"
) -> DataFrame:
    """Store the click log as an external ORC table partitioned by day, with comments.

    One folder per day under ``location``; dropping the table leaves them.
    Day values stay 'yyyy-MM-dd' text because the table declares them so.
    """
    clicks = warehouse.clicks(spark, folder).select(*COLUMNAR_CLICK_COLUMNS)
    fields = [
        StructField(f.name, f.dataType, True, {"comment": CLICK_TABLE_COMMENTS[f.name]} if f.name in CLICK_TABLE_COMMENTS else {})
        for f in clicks.schema.fields
    ]
    create_table(
        spark, table, StructType(fields), fmt="orc", partition_by=["dt"], location=location,
        options={"compression": codec},
    )
    overwrite_dynamic_partitions(clicks, table)
    return spark.table(table)


def click_log_columnar_table(spark: SparkSession, folder: str) -> DataFrame:
    """The click log stored as an external compressed columnar table, read back."""
    db = job_database(spark, "click_log_columnar_table")
    return columnar_click_table(spark, folder, f"{db}.clicks_orc", job_folder(spark, "clicks_orc"))


def clone_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """An empty table with the columnar click table's columns, comments and partitioning."""
    db = job_database(spark, "clone_table_schema")
    source = f"{db}.clicks_orc"
    columnar_click_table(spark, folder, source, job_folder(spark, "clicks_orc"))
    create_table_like(spark, f"{db}.clicks_orc_clone", source)
    return spark.table(f"{db}.clicks_orc_clone")


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every data file under the columnar click table's folder, at any depth."""
    db = job_database(spark, "file_inventory")
    location = job_folder(spark, "clicks_orc")
    columnar_click_table(spark, folder, f"{db}.clicks_orc", location)
    return inspection.file_inventory(spark, location, recursive=True)


def storage_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and rows per day partition of the columnar click table."""
    db = job_database(spark, "storage_usage")
    table = f"{db}.clicks_orc"
    columnar_click_table(spark, folder, table, job_folder(spark, "clicks_orc"))
    return inspection.storage_usage(spark, table)


def drop_table_if_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Drop a managed, an external and a missing table; report what existed and what files stay."""
    db = job_database(spark, "drop_table_if_exists")
    managed = f"{db}.clicks_managed"
    external = f"{db}.clicks_orc"
    missing = f"{db}.no_such_table"
    store(warehouse.clicks(spark, folder), managed)
    columnar_click_table(spark, folder, external, job_folder(spark, "clicks_orc"))
    rows = []
    for name in (managed, external, missing):
        location = maintenance.table_location(spark, name) if spark.catalog.tableExists(name) else None
        existed = maintenance.drop_table(spark, name)
        left = inspection.files_under(spark, location) if location else 0
        rows.append((name.split(".", 1)[1], existed, left))
    return spark.createDataFrame(rows, "table_name string, existed boolean, files_left bigint")


# --- impression tables -----------------------------------------------------

def _impressions_by_day(spark: SparkSession, folder: str, job: str) -> str:
    table = f"{job_database(spark, job)}.impressions"
    store(warehouse.impressions(spark, folder), table, partition_by=("dt",))
    return table


def partition_range_scan(
    spark: SparkSession, folder: str, day_from: str | None = "2021-10-01", day_to: str | None = "2021-10-07",
    strict: bool = True,
) -> DataFrame:
    """Rows of an inclusive range of day partitions; unbounded scans refused in strict mode."""
    table = _impressions_by_day(spark, folder, "partition_range_scan")
    return partition_range(spark.table(table), "dt", day_from, day_to, strict=strict)


def drop_day_partition(spark: SparkSession, folder: str, day: str = "2021-10-01") -> DataFrame:
    """Drop one day partition (twice: the second finds nothing) and count the rest."""
    table = _impressions_by_day(spark, folder, "drop_day_partition")
    maintenance.drop_partition(spark, table, {"dt": day})
    maintenance.drop_partition(spark, table, {"dt": day})
    return spark.table(table).groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the impression table stored partitioned by day."""
    table = _impressions_by_day(spark, folder, "table_profile")
    return inspection.table_profile(spark, table)


def partition_census(
    spark: SparkSession, folder: str, spec: dict[str, str] | None = None
) -> DataFrame:
    """Partitions of the (dt, hour, pt) impression table matching a partial spec, with counts."""
    spec = spec or {"hour": "00", "pt": "rtb"}
    table = f"{job_database(spark, 'partition_census')}.impressions"
    store(warehouse.impressions(spark, folder), table, partition_by=("dt", "hour", "pt"))
    return inspection.partition_census(spark, table, spec)


IMPRESSION_COLUMNS = (
    "imp_id", "pos_id", "ad_plan_id", "advertise_pin", "advertiser_id", "advertiser_type", "business_type",
    "dmp_id", "user_pin", "user_id", "user_ip", "device_id", "device_type", "mobile_type", "is_bill",
    "impress_time", "dt", "hour", "pt",
)


def load_impressions_partitioned(
    spark: SparkSession, folder: str, table: str, day_from: str, day_to: str
) -> DataFrame:
    """Load the log's rows of ``[day_from, day_to]`` into a (dt, hour, pt) table.

    Dynamic overwrite replaces exactly the partitions the rows bring; other
    days stay, and loading the same days again gives the same table.
    """
    rows = warehouse.impressions(spark, folder).where(F.col("dt").between(day_from, day_to))
    rows = rows.select(*IMPRESSION_COLUMNS)
    create_table(spark, table, rows.schema, partition_by=["dt", "hour", "pt"])
    overwrite_dynamic_partitions(rows, table)
    return spark.table(table)


def impression_partitioned_load(
    spark: SparkSession, folder: str, day_from: str = "2021-11-01", day_to: str = "2021-11-30"
) -> DataFrame:
    """Load a range of days into the (dt, hour, pt) impression table and read it back."""
    table = f"{job_database(spark, 'impression_partitioned_load')}.impressions"
    return load_impressions_partitioned(spark, folder, table, day_from, day_to)


def compact_day_partitions(
    spark: SparkSession, folder: str, target_bytes: int = compaction.TARGET_BYTES
) -> DataFrame:
    """Load the impression log hour by hour, then merge the small files that this leaves in each day."""
    table = f"{job_database(spark, 'compact_day_partitions')}.impressions"
    log = warehouse.impressions(spark, folder).select(*[c for c in IMPRESSION_COLUMNS if c != "dt"], "dt")
    create_table(spark, table, log.schema, partition_by=["dt"])
    for hour in sorted(r.hour for r in log.select("hour").distinct().collect()):
        insert_append(log.where(F.col("hour") == hour).repartition("dt"), table)
    before = job_folder(spark, "files_before")
    compaction.files_of(spark, table).write.parquet(before)
    compaction.compact_partitions(spark, table, target_bytes)
    after = compaction.files_of(spark, table).groupBy("dt").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files_after")
    )
    counts = spark.read.parquet(before).groupBy("dt").agg(F.count("*").alias("files_before"))
    # Days are read as text, as the table declares them.
    counts = counts.withColumn("dt", F.col("dt").cast("string"))
    return counts.join(after, "dt").select("dt", "rows", "files_before", "files_after")


def change_column_retype(spark: SparkSession, folder: str) -> DataFrame:
    """Rename and retype ``is_bill`` to ``is_billed int`` in place, counting lost values."""
    table = f"{job_database(spark, 'change_column_retype')}.impressions"
    store(warehouse.impressions(spark, folder), table)
    failed = maintenance.change_column(spark, table, "is_bill", "is_billed", IntegerType(), proceed=True)
    return spark.table(table).select("imp_id", "is_billed", F.lit(failed).cast("bigint").alias("failed_casts"))


def move_comment_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Move and comment two columns of the stored click table; describe all columns after it.

    ``filled`` counts a column's values that are not NULL, so it shows that
    every value stayed under its own name.
    """
    table = f"{job_database(spark, 'move_comment_columns')}.clicks"
    store(warehouse.clicks(spark, folder).select(*CLICK_COLUMNS), table, partition_by=("dt",))
    maintenance.change_column(spark, table, "click_time", "click_time", LongType(), comment="点击时间", first=True)
    maintenance.change_column(
        spark, table, "device_type", "device_type", StringType(), comment="设备类型", after="click_id"
    )
    changed = spark.table(table)
    filled = changed.agg(*[F.count(c).alias(c) for c in changed.columns]).first()
    rows = [
        (f.name, i + 1, f.dataType.simpleString(), f.metadata.get("comment"), filled[f.name])
        for i, f in enumerate(changed.schema.fields)
    ]
    return spark.createDataFrame(rows, "col_name string, position int, data_type string, comment string, filled bigint")


# --- account profile ---------------------------------------------------------

PROFILE_FLAGS = ("female", "home_living", "mother_baby", "brand_affinity")


def add_profile_flag_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Append four smallint flags to the account profile table; old rows read NULL."""
    table = f"{job_database(spark, 'add_profile_flag_columns')}.account_profile"
    accounts = warehouse.pin_tags(spark, folder).where(F.col("user_log_acct").isNotNull())
    store(accounts.select("user_log_acct").distinct(), table)
    maintenance.add_columns(spark, table, [StructField(n, ShortType()) for n in PROFILE_FLAGS])
    return spark.table(table)


# --- click tables ------------------------------------------------------------

def clustered_device_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a click table with the log distributed by (pin, device_type), sorted per file."""
    table = f"{job_database(spark, 'clustered_device_overwrite')}.clicks"
    clicks = warehouse.clicks(spark, folder).select(*CLICK_COLUMNS)
    store(clicks, table)
    laid_out = distribute_sort(
        clicks, ["pin", "device_type"], [F.col("device_type").asc(), F.col("update_time").desc()]
    )
    insert_overwrite(laid_out, table)
    return spark.table(table)


# Hive's from-first form: the CTE names the source, FROM leads the insert.
CTE_INSERT_STATEMENT = """
WITH q1 AS (SELECT * FROM {source} WHERE trade_type = :trade)
FROM q1
INSERT OVERWRITE TABLE {target} SELECT *
"""


def cte_insert_cloned(spark: SparkSession, folder: str, trade_type: str = "cpc") -> DataFrame:
    """Clone the click table's schema and overwrite the clone through a CTE."""
    db = job_database(spark, "cte_insert_cloned")
    source, target = f"{db}.clicks", f"{db}.clicks_{trade_type}"
    store(warehouse.clicks(spark, folder).select(*CLICK_COLUMNS), source)
    create_table_like(spark, target, source)
    spark.sql(CTE_INSERT_STATEMENT.format(source=quote(source), target=quote(target)), args={"trade": trade_type})
    return spark.table(target)


def click_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each load day of clicks, in day order, into a table keyed by click id.

    The table is partitioned by the load day of each click's current
    version, so a day's merge rewrites only the days holding clicks it
    supersedes plus its own day, not the whole table. The log is laid out by
    day first, so that each merge reads its own day only.
    """
    table = f"{job_database(spark, 'click_upsert_merge')}.clicks"
    clicks = warehouse.clicks(spark, folder).select(*CLICK_COLUMNS)
    versions.create_versioned_table(spark, table, clicks.schema, ["dt"])
    by_day = job_folder(spark, "clicks_by_day")
    cluster_for_partitions(clicks, ["dt"]).write.partitionBy("dt").parquet(by_day)
    increments = spark.read.schema(clicks.schema).parquet(by_day)
    days = [r.dt for r in increments.select("dt").distinct().orderBy("dt").collect()]
    for day in days:
        merge_latest(spark, table, increments.where(F.col("dt") == day), "click_id", "update_time")
    return spark.table(table)


# --- catalog items and searches ----------------------------------------------

CTE_CREATE_STATEMENT = """
CREATE TABLE {target} USING parquet AS
WITH q1 AS (SELECT item_sku_id, item_third_cate_name, brand_name FROM {catalog} WHERE item_third_cate_cd = :cd)
SELECT * FROM q1
"""


def cte_create_table(spark: SparkSession, folder: str, category: str = "9701") -> DataFrame:
    """``CREATE TABLE ... AS WITH ...``: the items of one category as a new table."""
    target = f"{job_database(spark, 'cte_create_table')}.category_items"
    spark.sql(
        CTE_CREATE_STATEMENT.format(target=quote(target), catalog="{catalog}"),
        args={"cd": category},
        catalog=warehouse.sku_catalog(spark, folder),
    )
    return spark.table(target)


CTE_VIEW_DDL = """
CREATE VIEW {view} AS
WITH q1 AS (SELECT * FROM {source} WHERE dt = '{day}')
SELECT * FROM q1
"""


def cte_view(spark: SparkSession, folder: str, day: str = "2021-11-11") -> DataFrame:
    """A persistent view over one day of the stored search table, queried."""
    db = job_database(spark, "cte_view")
    source, view = f"{db}.search_log", f"{db}.searches_of_day"
    store(warehouse.searches(spark, folder), source)
    spark.sql(CTE_VIEW_DDL.format(view=quote(view), source=quote(source), day=day.replace("'", "''")))
    return spark.table(view)


def export_comma_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Export the item catalog as comma-delimited files into a replaced folder; read the lines."""
    target = job_folder(spark, "export_comma_directory")
    export_delimited(warehouse.sku_catalog(spark, folder), target, sep=",")
    return read_lines(spark, target).select("line")


# --- campaign tables ---------------------------------------------------------

def delete_empty_pins_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Store the campaign frequency table, then delete rows without an account by rewriting it."""
    table = f"{job_database(spark, 'delete_empty_pins_rewrite')}.campaign_frequency"
    store(impression_frequency(spark, folder), table)
    return maintenance.delete_by_rewrite(spark, table, F.col("user_pin") != "")


def campaign_audience_extract(
    spark: SparkSession, folder: str, advertiser: int = 3101313,
    plans: tuple[int, ...] = (510000298130, 510001137106),
    packages: tuple[int, ...] = (435691, 438423, 441699, 445727),
    day_from: str = "2021-10-01", day_to: str = "2021-12-31", table: str | None = None,
) -> DataFrame:
    """``CREATE TABLE IF NOT EXISTS ... AS SELECT``: one advertiser's audience impressions.

    If ``table`` exists, it is returned as it is.
    """
    if table is None:
        table = f"{job_database(spark, 'campaign_audience_extract')}.audience_impressions"
    rows = warehouse.impressions(spark, folder).where(
        (F.col("advertiser_id") == advertiser)
        & F.col("ad_plan_id").isin(list(plans))
        & F.col("dmp_id").isin(list(packages))
        & (F.col("dt") >= day_from) & (F.col("dt") <= day_to)
    ).select(
        "user_pin", "user_id", "device_id", "device_type",
        epoch_to_wallclock("impress_time").cast("string").alias("imp_ymdhms"),
    )
    create_table_as(rows, table)
    return spark.table(table)


SAMPLE_TABLE_SCHEMA = StructType([
    StructField("pos_id", IntegerType()),
    StructField("ad_plan_id", LongType()),
    StructField("advertise_pin", StringType()),
    StructField("advertiser_id", LongType()),
    StructField("advertiser_type", IntegerType()),
    StructField("user_pin", StringType()),
    StructField("user_ip", StringType()),
    StructField("impress_time", TimestampNTZType()),
    StructField("mobile_type", IntegerType()),
    StructField("device_id", StringType()),
    StructField("device_type", IntegerType()),
])


def sample_rtb_impressions(
    spark: SparkSession, folder: str, day: str = "2021-10-18", percent: float = 0.01, seed: int | None = None
) -> DataFrame:
    """Append a ``percent`` sample of one day's rtb impressions to the device sample table."""
    table = f"{job_database(spark, 'sample_rtb_impressions')}.impression_sample_rtb"
    create_table(spark, table, SAMPLE_TABLE_SCHEMA)
    eligible = warehouse.impressions(spark, folder).where(
        (F.col("business_type") == 64) & (F.col("dt") == day) & (F.col("pt") == "rtb")
    )
    sample = table_sample(eligible, percent, seed).select(
        "pos_id", "ad_plan_id", "advertise_pin", "advertiser_id", "advertiser_type", "user_pin", "user_ip",
        epoch_to_wallclock("impress_time"), "mobile_type", "device_id", "device_type",
    )
    insert_append(sample, table)
    return spark.table(table)


def impression_order_daily_partitions(
    spark: SparkSession, folder: str, day_from: str = "2021-11-01", day_to: str = "2021-11-30",
    window_days: int = 7, table: str | None = None,
) -> DataFrame:
    """Rebuild day partitions pairing accounts' impressions with orders in the next week.

    Days of ``table`` that get no new rows stay as they are.

    The band condition (order day within a week of the impression day) is
    turned into equality: each distinct impression is expanded to its
    ``window_days + 1`` candidate days and joined on (account, day), so a hot
    account's pairs spread over days instead of meeting in one join key.
    """
    imps = warehouse.impressions(spark, folder).where(
        F.col("dt").between(day_from, day_to)
        & F.col("user_pin").isNotNull() & ~F.col("user_pin").isin("", "nobody")
    ).select("user_pin", "impress_time", epoch_to_day("impress_time").alias("impress_dt")).distinct()
    candidates = imps.withColumn(
        "sale_ord_dt",
        F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(window_days)),
            lambda k: F.date_add(F.to_date("impress_dt"), k).cast("string"),
        )),
    )
    orders = warehouse.sku_orders(spark, folder).select("user_log_acct", "sale_ord_dt", "item_sku_id").distinct()
    pairs = candidates.join(
        orders,
        (candidates["user_pin"] == orders["user_log_acct"]) & (candidates["sale_ord_dt"] == orders["sale_ord_dt"]),
    ).select(
        "user_pin", "impress_time", "impress_dt", "user_log_acct", orders["sale_ord_dt"], "item_sku_id",
        F.col("impress_dt").alias("dt"),
    )
    if table is None:
        table = f"{job_database(spark, 'impression_order_daily_partitions')}.impression_orders"
    create_table(spark, table, pairs.schema, partition_by=["dt"])
    overwrite_dynamic_partitions(pairs, table)
    return spark.table(table)


# --- catalog census and storage formats --------------------------------------

def register_warehouse(spark: SparkSession, folder: str, database: str) -> None:
    """Register the ad warehouse's ten tables in ``database`` over their files, in place."""
    for name in warehouse.AD_TABLES:
        path = f"{folder.rstrip('/')}/{name}.parquet"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(database + '.' + name)} USING parquet LOCATION '{path}'")


def table_census(spark: SparkSession, folder: str, pattern: str = "ad_*") -> DataFrame:
    """Row counts of the warehouse tables whose names match ``pattern``."""
    db = job_database(spark, "table_census")
    register_warehouse(spark, folder, db)
    return inspection.table_census(spark, db, pattern)


def storage_format_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of the impression and click logs as tab-delimited text and as zstd ORC.

    Output: one row per (table, format) with files, bytes and the size as a
    fraction of the text size.
    """
    rows = []
    for name, df in (("ad_impressions", warehouse.impressions(spark, folder)),
                     ("ad_click_log", warehouse.clicks(spark, folder))):
        text_dir = job_folder(spark, f"{name}_text")
        orc_dir = job_folder(spark, f"{name}_orc")
        df.select(delimited_line(df, "\t").alias("value")).write.mode("overwrite").text(text_dir)
        df.write.mode("overwrite").option("compression", "zstd").orc(orc_dir)
        for fmt, path in (("text", text_dir), ("orc_zstd", orc_dir)):
            listed = inspection.file_inventory(spark, path).agg(
                F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")
            )
            rows.append(listed.select(F.lit(name).alias("table_name"), F.lit(fmt).alias("format"), "files", "bytes"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    text_bytes = F.max(F.when(F.col("format") == "text", F.col("bytes"))).over(Window.partitionBy("table_name"))
    return out.withColumn("fraction_of_text", F.col("bytes") / text_bytes)


# --- DuckDB SQL stating each job's expected final state ------------------------

_IMPRESSION_COLS_SQL = ", ".join(IMPRESSION_COLUMNS)
_IMPRESSION_COLS_DT_LAST = ", ".join([c for c in IMPRESSION_COLUMNS if c not in ("dt", "hour", "pt")] + ["pt", "hour", "dt"])
_CLICK_COLS_SQL = ", ".join(CLICK_COLUMNS)

CLICK_LOG_COLUMNAR_TABLE_SQL = f"SELECT {', '.join(COLUMNAR_CLICK_COLUMNS)} FROM ad_click_log"

CLONE_TABLE_SCHEMA_SQL = f"SELECT {', '.join(COLUMNAR_CLICK_COLUMNS)} FROM ad_click_log WHERE false"

PARTITION_RANGE_SCAN_SQL = f"""
SELECT {_IMPRESSION_COLS_DT_LAST} FROM ad_impressions WHERE dt BETWEEN '2021-10-01' AND '2021-10-07'
"""

DROP_DAY_PARTITION_SQL = """
SELECT dt, count(*) AS rows FROM ad_impressions WHERE dt != '2021-10-01' GROUP BY dt
"""

PARTITION_CENSUS_SQL = """
SELECT dt, hour, pt, count(*) AS rows FROM ad_impressions WHERE hour = '00' AND pt = 'rtb' GROUP BY dt, hour, pt
"""

IMPRESSION_PARTITIONED_LOAD_SQL = f"""
SELECT {_IMPRESSION_COLS_SQL} FROM ad_impressions WHERE dt BETWEEN '2021-11-01' AND '2021-11-30'
"""

CHANGE_COLUMN_RETYPE_SQL = """
WITH c AS (
  SELECT imp_id, is_bill,
         CASE WHEN regexp_full_match(is_bill, '-?[0-9]+') THEN try_cast(is_bill AS INTEGER) END AS is_billed
  FROM ad_impressions
)
SELECT imp_id, is_billed,
       (SELECT count(*) FROM c WHERE is_bill IS NOT NULL AND is_billed IS NULL) AS failed_casts
FROM c
"""

ADD_PROFILE_FLAG_COLUMNS_SQL = """
SELECT DISTINCT user_log_acct, NULL::SMALLINT AS female, NULL::SMALLINT AS home_living,
       NULL::SMALLINT AS mother_baby, NULL::SMALLINT AS brand_affinity
FROM pin_tags WHERE user_log_acct IS NOT NULL
"""

CLUSTERED_DEVICE_OVERWRITE_SQL = f"SELECT {_CLICK_COLS_SQL} FROM ad_click_log"

CTE_INSERT_CLONED_SQL = f"SELECT {_CLICK_COLS_SQL} FROM ad_click_log WHERE trade_type = 'cpc'"

CLICK_UPSERT_MERGE_SQL = f"""
SELECT {_CLICK_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY update_time DESC) AS rn FROM ad_click_log
) WHERE rn = 1
"""

CTE_CREATE_TABLE_SQL = """
SELECT item_sku_id, item_third_cate_name, brand_name FROM sku_catalog WHERE item_third_cate_cd = '9701'
"""

CTE_VIEW_SQL = "SELECT * FROM search_log WHERE dt = '2021-11-11'"

EXPORT_COMMA_DIRECTORY_SQL = """
SELECT concat_ws(',', coalesce(item_sku_id, '\\N'), coalesce(item_third_cate_cd, '\\N'),
                 coalesce(item_third_cate_name, '\\N'), coalesce(brand_name, '\\N'),
                 coalesce(sku_name, '\\N'), coalesce(shelf_dt, '\\N')) AS line
FROM sku_catalog
"""

CAMPAIGN_AUDIENCE_EXTRACT_SQL = """
SELECT user_pin, user_id, device_id, device_type,
       strftime(to_timestamp(impress_time) AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d %H:%M:%S') AS imp_ymdhms
FROM ad_impressions
WHERE advertiser_id = 3101313 AND ad_plan_id IN (510000298130, 510001137106)
  AND dmp_id IN (435691, 438423, 441699, 445727) AND dt BETWEEN '2021-10-01' AND '2021-12-31'
"""

IMPRESSION_ORDER_DAILY_PARTITIONS_SQL = """
WITH i AS (
  SELECT DISTINCT user_pin, impress_time,
         CAST(CAST(to_timestamp(impress_time) AT TIME ZONE 'Asia/Shanghai' AS DATE) AS VARCHAR) AS impress_dt
  FROM ad_impressions
  WHERE dt BETWEEN '2021-11-01' AND '2021-11-30' AND user_pin IS NOT NULL AND user_pin NOT IN ('', 'nobody')
)
SELECT DISTINCT i.user_pin, i.impress_time, i.impress_dt, o.user_log_acct, o.sale_ord_dt, o.item_sku_id,
       i.impress_dt AS dt
FROM i JOIN sku_orders o
  ON o.user_log_acct = i.user_pin
 AND o.sale_ord_dt >= i.impress_dt
 AND o.sale_ord_dt <= CAST(CAST(i.impress_dt AS DATE) + INTERVAL 7 DAY AS DATE)::VARCHAR
"""

TABLE_CENSUS_SQL = """
SELECT 'ad_click_log' AS table_name, count(*) AS rows FROM ad_click_log
UNION ALL SELECT 'ad_impressions', count(*) FROM ad_impressions
"""


def _profile_sql() -> str:
    types = {
        "imp_id": "string", "pos_id": "int", "ad_plan_id": "bigint", "advertise_pin": "string",
        "advertiser_id": "bigint", "advertiser_type": "int", "business_type": "int", "dmp_id": "bigint",
        "user_pin": "string", "user_id": "string", "user_ip": "string", "device_id": "string",
        "device_type": "int", "mobile_type": "int", "is_bill": "string", "impress_time": "bigint",
        "pt": "string", "hour": "string", "dt": "string",
    }
    parts = []
    for i, (name, dtype) in enumerate(types.items()):
        empties = f"count(*) FILTER (WHERE {name} = '')" if dtype == "string" else "NULL::BIGINT"
        parts.append(
            f"SELECT '{name}' AS col_name, '{dtype}' AS data_type, {i + 1} AS position, "
            f"{'true' if name == 'dt' else 'false'} AS is_partition, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
            f"{empties} AS empties, NULL::VARCHAR AS comment FROM ad_impressions"
        )
    return "\nUNION ALL ".join(parts)


TABLE_PROFILE_SQL = _profile_sql()

DELETE_EMPTY_PINS_REWRITE_SQL = f"""
SELECT * FROM ({IMPRESSION_FREQUENCY_SQL}) WHERE user_pin != ''
"""
