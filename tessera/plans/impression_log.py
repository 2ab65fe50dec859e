"""Analytics over the raw impression log.

Multi-level reports (rollup, grouping sets, cube) run as one ``Expand`` plus
staged distinct aggregation: visitor ids are de-duplicated per level map-side
before the shuffle, so a hot platform or billing flag never lands whole in
one task. Per-day checks, reach and time conversions are single-pass scans
with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import DEFAULT_PATTERN, LOCAL_ZONE, epoch_to_day
from tessera.functions.time import epoch_to_text as _epoch_text
from tessera.operators.global_windows import global_row_number as _number_rows
from tessera.operators.relational import select_except
from tessera.operators.sampling import random_band
from tessera.session import job_database, job_folder
from tessera.sinks.tables import create_table, overwrite_dynamic_partitions
from tessera.sources import warehouse


def _visitor_levels() -> list:
    """Distinct visitors ('' is a value, NULL is not) and the level's grouping id."""
    return [F.count_distinct("user_id").alias("visitors"), F.grouping_id().alias("gid")]


def dimension_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors by (pt, is_bill), by pt and overall, labelled by level."""
    imps = warehouse.impressions(spark, folder)
    return imps.rollup("pt", "is_bill").agg(*_visitor_levels())


def dimension_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors for the sets (pt), (is_bill) and (pt, is_bill) only."""
    imps = warehouse.impressions(spark, folder)
    sets = [[F.col("pt")], [F.col("is_bill")], [F.col("pt"), F.col("is_bill")]]
    return imps.groupingSets(sets, "pt", "is_bill").agg(*_visitor_levels())


def dimension_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors for every subset of (pt, is_bill), ordered by level.

    The result has a handful of rows, so the final total order is cheap.
    """
    imps = warehouse.impressions(spark, folder)
    return imps.cube("pt", "is_bill").agg(*_visitor_levels()).orderBy("gid")


DIMENSION_ROLLUP_SQL = """
SELECT pt, is_bill, count(DISTINCT user_id) AS visitors, CAST(grouping(pt, is_bill) AS BIGINT) AS gid
FROM ad_impressions GROUP BY ROLLUP (pt, is_bill)
"""

DIMENSION_GROUPING_SETS_SQL = """
SELECT pt, is_bill, count(DISTINCT user_id) AS visitors, CAST(grouping(pt, is_bill) AS BIGINT) AS gid
FROM ad_impressions GROUP BY GROUPING SETS ((pt), (is_bill), (pt, is_bill))
"""

DIMENSION_CUBE_SQL = """
SELECT pt, is_bill, count(DISTINCT user_id) AS visitors, CAST(grouping(pt, is_bill) AS BIGINT) AS gid
FROM ad_impressions GROUP BY CUBE (pt, is_bill) ORDER BY gid
"""


def plan_daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct impressions and visitors ('' counted, NULL not) per plan and day."""
    return warehouse.impressions(spark, folder).groupBy("ad_plan_id", "dt").agg(
        F.count_distinct("imp_id").alias("imps"), F.count_distinct("user_id").alias("visitors")
    )


PLAN_DAILY_REACH_SQL = """
SELECT ad_plan_id, dt, count(DISTINCT imp_id) AS imps, count(DISTINCT user_id) AS visitors
FROM ad_impressions GROUP BY ad_plan_id, dt
"""

# Relative standard deviation of the sketch; 5% error is five of these.
REACH_RSD = 0.01


def campaign_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-empty visitors per plan over all days, plus exact rows.

    HyperLogLog++ sketches merge map-side, so each task ships one small sketch
    per plan: the cost is independent of how many rows a hot plan has, and
    repeats or row order cannot change a sketch.
    """
    imps = warehouse.impressions(spark, folder)
    visitor = F.when(F.col("user_id") != "", F.col("user_id"))
    return imps.groupBy("ad_plan_id").agg(
        F.approx_count_distinct(visitor, REACH_RSD).alias("reach_est"),
        F.count(F.lit(1)).alias("imps"),
    )


def distinct_impression_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct row of the log once (NULL equals NULL), dropping re-deliveries."""
    return warehouse.impressions(spark, folder).distinct()


DISTINCT_IMPRESSION_ROWS_SQL = "SELECT DISTINCT * FROM ad_impressions"


def epoch_to_text(
    spark: SparkSession, folder: str, zone: str = LOCAL_ZONE, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Impression epochs as wall-clock text in ``zone``, whatever the session zone."""
    return warehouse.impressions(spark, folder).select(
        "imp_id", "impress_time", _epoch_text("impress_time", zone, pattern).alias("imp_text")
    )


EPOCH_TO_TEXT_SQL = """
SELECT imp_id, impress_time,
       strftime(to_timestamp(impress_time) AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d %H:%M:%S') AS imp_text
FROM ad_impressions
"""


def random_band_sample(
    spark: SparkSession, folder: str, seed: int = 123, lo: float = 0.1, hi: float = 0.2
) -> DataFrame:
    """Impressions whose one random draw lies in ``[lo, hi]``."""
    imps = warehouse.impressions(spark, folder).select("imp_id", "dt")
    return random_band(imps, lo, hi, seed)


def global_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Every impression row numbered 1..n, no order stated, without a single-task window."""
    return _number_rows(warehouse.impressions(spark, folder).select("imp_id", "dt"), "rn")


def select_columns_except(spark: SparkSession, folder: str, excluded: tuple[str, ...] = ("dt", "hour")) -> DataFrame:
    """All impression columns except the excluded names, in table order."""
    return select_except(warehouse.impressions(spark, folder), excluded)


SELECT_COLUMNS_EXCEPT_SQL = "SELECT * EXCLUDE (dt, hour) FROM ad_impressions"

# A chain of named results, each defined before the ones that read it.
CTE_UNION_SQL = """
WITH day_rows AS (SELECT imp_id, pt, dt FROM {imps} WHERE dt = :day),
     q1 AS (SELECT * FROM day_rows WHERE pt = 'rtb'),
     q2 AS (SELECT * FROM day_rows WHERE pt = 'site')
SELECT * FROM q1 UNION ALL SELECT * FROM q2
"""

DEFAULT_DAY = "2021-11-11"


def cte_union_filters(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Two named subsets of one day's impressions, returned together with repeats."""
    return spark.sql(CTE_UNION_SQL, args={"day": day}, imps=warehouse.impressions(spark, folder))


CTE_UNION_FILTERS_SQL = f"""
SELECT imp_id, pt, dt FROM ad_impressions WHERE dt = '{DEFAULT_DAY}' AND pt = 'rtb'
UNION ALL
SELECT imp_id, pt, dt FROM ad_impressions WHERE dt = '{DEFAULT_DAY}' AND pt = 'site'
"""

DAY_OFFSET_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION day_offset(d STRING, n INT) RETURNS STRING
RETURN CASE WHEN d RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'
            THEN CAST(date_add(CAST(try_to_timestamp(d, 'yyyy-MM-dd') AS DATE), n) AS STRING) END
"""


def register_day_offset(spark: SparkSession) -> None:
    """Register ``day_offset(d, n)`` for this session: the day ``n`` days after ``d``.

    A SQL function body stays inside Spark's generated code; NULL for a NULL
    argument or text that is not a real 'yyyy-MM-dd' day.
    """
    spark.sql(DAY_OFFSET_FUNCTION)


def session_day_offset_function(spark: SparkSession, folder: str) -> DataFrame:
    """The load days with the day before and the day a week later, via ``day_offset``."""
    register_day_offset(spark)
    days = warehouse.impressions(spark, folder).select("dt").distinct()
    return spark.sql(
        "SELECT dt, day_offset(dt, -1) AS prev_dt, day_offset(dt, 7) AS next_week_dt FROM {days}",
        days=days,
    )


SESSION_DAY_OFFSET_FUNCTION_SQL = """
SELECT dt, CAST(CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) - 1 AS VARCHAR) AS prev_dt,
       CAST(CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) + 7 AS VARCHAR) AS next_week_dt
FROM (SELECT DISTINCT dt FROM ad_impressions)
"""


def impression_log_validation(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Per load day: rows, distinct impressions, repeats, late and early rows, gaps.

    Repeated copies (every copy after the first of an impression) and late
    rows are also written, with their reason, to a quarantine table.

    The log is read twice: once in the few columns that the checks need, to
    store one line for each impression, and once whole, to fetch the bad rows.
    """
    imps = warehouse.impressions(spark, folder)
    if quarantine is None:
        quarantine = f"{job_database(spark, 'impression_log_validation')}.impression_quarantine"
    seen = store_impression_checks(imps)
    write_impression_quarantine(imps, seen, quarantine)
    return seen.groupBy("dt").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_imps"),
        (F.sum("copies") - F.count("*")).alias("repeated"),
        *[F.sum(check).alias(check) for check in ("late", "early", "anonymous", "no_device")],
    )


def store_impression_checks(imps: DataFrame) -> DataFrame:
    """Each day's impressions with their copies and how many of these fail each check, stored.

    Impressions with several copies lie in a partition of their own
    (``is_repeated``), so that readers of them know how few they are.
    """
    event_day = epoch_to_day("impress_time")
    checks = {
        "late": event_day < F.col("dt"),
        "early": event_day > F.col("dt"),
        "anonymous": F.col("user_pin").isNull() | F.col("user_pin").isin("", "nobody"),
        "no_device": F.col("device_id").isNull() | (F.col("device_id") == ""),
    }
    seen = imps.groupBy("dt", "imp_id").agg(
        F.count("*").alias("copies"), *[F.count_if(failed).alias(name) for name, failed in checks.items()]
    ).withColumn("is_repeated", F.col("copies") > 1)
    stored = job_folder(imps.sparkSession, "impression_checks")
    seen.write.partitionBy("is_repeated").parquet(stored)
    return imps.sparkSession.read.schema(seen.schema).parquet(stored)


def write_impression_quarantine(imps: DataFrame, seen: DataFrame, table: str) -> None:
    """Write repeated copies and late rows, with a reason, partitioned by load day.

    ``seen`` is what ``store_impression_checks`` returned. A row that is late
    and a repeated copy stands there once for each reason.
    """
    spark, data_cols = imps.sparkSession, [c for c in imps.columns if c != "dt"]
    repeated = seen.where("is_repeated").select("dt", "imp_id", F.col("copies").alias("__copies"))
    is_late = epoch_to_day("impress_time") < F.col("dt")
    stored = job_folder(spark, "bad_impressions")
    imps.join(repeated, ["dt", "imp_id"], "left").withColumn("__late", is_late).where(
        F.col("__late") | F.col("__copies").isNotNull()
    ).write.parquet(stored)
    bad = spark.read.parquet(stored)
    # Copies of an impression are identical rows: keep one and repeat it.
    extra = (
        bad.where("__copies is not null").dropDuplicates(["dt", "imp_id"])
        .withColumn("__n", F.explode(F.sequence(F.lit(2), F.col("__copies"))))
        .select(*data_cols, F.lit("repeated").alias("reason"), "dt")
    )
    rows = extra.unionByName(bad.where("__late").select(*data_cols, F.lit("late").alias("reason"), "dt"))
    create_table(spark, table, rows.schema, partition_by=["dt"])
    overwrite_dynamic_partitions(rows, table)


IMPRESSION_LOG_VALIDATION_SQL = """
SELECT dt, count(*) AS rows, count(DISTINCT imp_id) AS distinct_imps,
       count(*) - count(DISTINCT imp_id) AS repeated,
       CAST(sum(CASE WHEN CAST(CAST(to_timestamp(impress_time) AT TIME ZONE 'Asia/Shanghai' AS DATE) AS VARCHAR) < dt THEN 1 ELSE 0 END) AS BIGINT) AS late,
       CAST(sum(CASE WHEN CAST(CAST(to_timestamp(impress_time) AT TIME ZONE 'Asia/Shanghai' AS DATE) AS VARCHAR) > dt THEN 1 ELSE 0 END) AS BIGINT) AS early,
       CAST(sum(CASE WHEN user_pin IS NULL OR user_pin IN ('', 'nobody') THEN 1 ELSE 0 END) AS BIGINT) AS anonymous,
       CAST(sum(CASE WHEN device_id IS NULL OR device_id = '' THEN 1 ELSE 0 END) AS BIGINT) AS no_device
FROM ad_impressions GROUP BY dt
"""


def late_impression_restatement(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Restate impressions by the day they happened, overwriting only those days.

    The log is de-duplicated and rewritten partitioned by event day with a
    dynamic overwrite, so event days without rows keep their partitions. The
    report is then read from the rewritten table, which cuts the lineage.
    """
    imps = warehouse.impressions(spark, folder)
    restated = imps.distinct().withColumn("event_dt", epoch_to_day("impress_time"))
    if table is None:
        table = f"{job_database(spark, 'late_impression_restatement')}.impressions_by_event_day"
    create_table(spark, table, restated.schema, partition_by=["event_dt"])
    overwrite_dynamic_partitions(restated, table)
    stored = spark.table(table)
    return stored.groupBy("event_dt").agg(
        # The table holds each impression once.
        F.count("imp_id").alias("imps"),
        F.count(F.when(F.col("dt") > F.col("event_dt"), F.col("imp_id"))).alias("late_imps"),
    )


LATE_IMPRESSION_RESTATEMENT_SQL = """
WITH e AS (
  SELECT DISTINCT imp_id, dt,
         CAST(CAST(to_timestamp(impress_time) AT TIME ZONE 'Asia/Shanghai' AS DATE) AS VARCHAR) AS event_dt
  FROM ad_impressions
)
SELECT event_dt, count(DISTINCT imp_id) AS imps,
       count(DISTINCT CASE WHEN dt > event_dt THEN imp_id END) AS late_imps
FROM e GROUP BY event_dt
"""
