"""Item sales rankings and shares, within third-level categories and overall.

Item sales are the sum of ``sale_qtty`` over every order line of an item
(all statuses and repeated lines, returns negative), 0 for an item without
lines; lines of items missing from the catalog are ignored. Order lines are
summed per item before they meet the catalog, so the join carries one row
per item whatever the order volume.

Ranks that ties share (rank, dense rank, the tied running total) are computed
over distinct (category, sales) values and joined back; positions that break
ties by item are counted in ranges of a category, so a large one spreads over
many tasks. Shares
use per-category totals from a grouped aggregate joined back, which avoids
holding a category in one task. Whole-catalog rank, running total and share
never use a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.global_windows import grouped_running_total, ordered_totals
from tessera.sources import warehouse


def item_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalog item: category code and name, item, sales."""
    per_item = (
        warehouse.sku_orders(spark, folder)
        .groupBy("item_sku_id")
        .agg(F.sum("sale_qtty").alias("sales"))
    )
    catalog = warehouse.sku_catalog(spark, folder).select(
        "item_third_cate_cd", "item_third_cate_name", "item_sku_id"
    )
    return catalog.join(per_item, "item_sku_id", "left").select(
        "item_third_cate_cd", "item_third_cate_name", "item_sku_id",
        F.coalesce(F.col("sales"), F.lit(0)).cast("bigint").alias("sales"),
    )


def _by_sales() -> Window:
    return Window.partitionBy("item_third_cate_cd").orderBy(F.col("sales").desc())


def _sales_then_item() -> list[Column]:
    return [F.col("sales").desc(), F.col("item_sku_id").asc()]


def category_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Position 1, 2, 3, ... of each item in its category by sales, ties by item id."""
    numbered = grouped_running_total(
        item_sales(spark, folder), "item_third_cate_cd", _sales_then_item(), F.lit(1), "rn"
    )
    return numbered.withColumn("rn", F.col("rn").cast("int"))


def top_skus_per_category(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` best-selling items of each category.

    Spark keeps only ``k`` rows of a category per task before it gathers them,
    so a large category needs no other way.
    """
    order = Window.partitionBy("item_third_cate_cd").orderBy(*_sales_then_item())
    return item_sales(spark, folder).withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= k)


def _category_value_ranks(items: DataFrame) -> DataFrame:
    """Rank, dense rank and tied running total per distinct (category, sales) value.

    Ties share all three, so they are computed over one row per distinct
    sales value of a category and joined back to the items. A category full
    of items with few distinct sales values stays a small window.
    """
    values = items.groupBy("item_third_cate_cd", "sales").agg(F.count(F.lit(1)).alias("__n"))
    order = _by_sales()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return values.select(
        "item_third_cate_cd", "sales",
        (F.lit(1) + F.coalesce(F.sum("__n").over(before), F.lit(0))).cast("int").alias("rnk"),
        F.row_number().over(order).alias("drnk"),
        F.sum(F.col("sales") * F.col("__n")).over(upto).alias("running_sales"),
    )


def _with_value_ranks(spark: SparkSession, folder: str, column: str) -> DataFrame:
    items = item_sales(spark, folder)
    ranks = _category_value_ranks(items).select("item_third_cate_cd", "sales", column)
    return items.join(ranks, ["item_third_cate_cd", "sales"]).select(
        "item_third_cate_cd", "item_sku_id", "sales", column
    )


def category_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank by sales in the category; ties share a rank and leave a gap (1, 2, 2, 4)."""
    return _with_value_ranks(spark, folder, "rnk")


def category_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank by sales in the category; ties share a rank with no gap (1, 2, 2, 3)."""
    return _with_value_ranks(spark, folder, "drnk")


def category_running_sum_range(spark: SparkSession, folder: str) -> DataFrame:
    """Running sales by descending sales, one value for tied items (a RANGE frame)."""
    return _with_value_ranks(spark, folder, "running_sales")


def category_running_sum_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row-by-row running sales (ROWS frame, ties ordered by item id)."""
    items = item_sales(spark, folder).select("item_third_cate_cd", "item_sku_id", "sales")
    return grouped_running_total(items, "item_third_cate_cd", _sales_then_item(), F.col("sales"), "running_sales")


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's category total and share of it (NULL when the total is 0)."""
    items = item_sales(spark, folder)
    totals = items.groupBy("item_third_cate_cd").agg(F.sum("sales").alias("cate_sales"))
    return items.join(totals, "item_third_cate_cd").select(
        "item_third_cate_cd", "item_sku_id", "sales", "cate_sales",
        F.try_divide(F.col("sales").cast("double"), F.nullif(F.col("cate_sales"), F.lit(0))).alias("share"),
    )


def global_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank and running total of all items by descending sales, ties sharing both."""
    items = item_sales(spark, folder).select("item_sku_id", "sales")
    out = ordered_totals(items, "sales", "sales", rank_col="global_rank", running_col="running_total")
    return out.select("item_sku_id", "sales", "global_rank", F.col("running_total").cast("bigint"))


def grand_total_share(spark: SparkSession, folder: str) -> DataFrame:
    """The whole-catalog total on every item row and the item's share of it.

    The total is a scalar subquery: Spark computes it once and inlines it, so
    no row moves to a single task and no join is needed.
    """
    items = item_sales(spark, folder).select("item_sku_id", "sales")
    total = items.select(F.sum("sales")).scalar()
    return items.select(
        "item_sku_id", "sales", total.cast("bigint").alias("total_sales"),
    ).withColumn(
        "share", F.try_divide(F.col("sales").cast("double"), F.nullif(F.col("total_sales"), F.lit(0)))
    )


_ITEM_SALES_SQL = """
  SELECT c.item_third_cate_cd, c.item_third_cate_name, c.item_sku_id,
         CAST(coalesce(o.sales, 0) AS BIGINT) AS sales
  FROM sku_catalog c
  LEFT JOIN (SELECT item_sku_id, sum(sale_qtty) AS sales FROM sku_orders GROUP BY item_sku_id) o
    ON o.item_sku_id = c.item_sku_id
"""

CATEGORY_ROW_NUMBER_SQL = f"""
WITH s AS ({_ITEM_SALES_SQL})
SELECT item_third_cate_cd, item_third_cate_name, item_sku_id, sales,
       CAST(row_number() OVER (PARTITION BY item_third_cate_cd ORDER BY sales DESC, item_sku_id) AS INTEGER) AS rn
FROM s
"""

TOP_SKUS_PER_CATEGORY_SQL = f"""
SELECT * FROM ({CATEGORY_ROW_NUMBER_SQL}) WHERE rn <= 3
"""

CATEGORY_RANK_SQL = f"""
WITH s AS ({_ITEM_SALES_SQL})
SELECT a.item_third_cate_cd, a.item_sku_id, a.sales,
       CAST(1 + (SELECT count(*) FROM s b WHERE b.item_third_cate_cd = a.item_third_cate_cd AND b.sales > a.sales) AS INTEGER) AS rnk
FROM s a
"""

CATEGORY_DENSE_RANK_SQL = f"""
WITH s AS ({_ITEM_SALES_SQL})
SELECT a.item_third_cate_cd, a.item_sku_id, a.sales,
       CAST(1 + (SELECT count(DISTINCT b.sales) FROM s b WHERE b.item_third_cate_cd = a.item_third_cate_cd AND b.sales > a.sales) AS INTEGER) AS drnk
FROM s a
"""

CATEGORY_RUNNING_SUM_RANGE_SQL = f"""
WITH s AS ({_ITEM_SALES_SQL})
SELECT a.item_third_cate_cd, a.item_sku_id, a.sales,
       CAST((SELECT sum(b.sales) FROM s b WHERE b.item_third_cate_cd = a.item_third_cate_cd AND b.sales >= a.sales) AS BIGINT) AS running_sales
FROM s a
"""

CATEGORY_RUNNING_SUM_ROWS_SQL = f"""
WITH s AS ({_ITEM_SALES_SQL})
SELECT item_third_cate_cd, item_sku_id, sales,
       CAST(sum(sales) OVER (PARTITION BY item_third_cate_cd ORDER BY sales DESC, item_sku_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_sales
FROM s
"""

CATEGORY_SHARE_SQL = f"""
WITH s AS ({_ITEM_SALES_SQL}),
t AS (SELECT item_third_cate_cd, sum(sales) AS cate_sales FROM s GROUP BY item_third_cate_cd)
SELECT s.item_third_cate_cd, s.item_sku_id, s.sales, CAST(t.cate_sales AS BIGINT) AS cate_sales,
       CASE WHEN t.cate_sales = 0 THEN NULL ELSE s.sales::DOUBLE / t.cate_sales END AS share
FROM s JOIN t USING (item_third_cate_cd)
"""

GLOBAL_SALES_RANK_SQL = f"""
WITH s AS ({_ITEM_SALES_SQL})
SELECT item_sku_id, sales,
       CAST(rank() OVER (ORDER BY sales DESC) AS INTEGER) AS global_rank,
       CAST(sum(sales) OVER (ORDER BY sales DESC) AS BIGINT) AS running_total
FROM s
"""

GRAND_TOTAL_SHARE_SQL = f"""
WITH s AS ({_ITEM_SALES_SQL})
SELECT item_sku_id, sales, CAST((SELECT sum(sales) FROM s) AS BIGINT) AS total_sales,
       CASE WHEN (SELECT sum(sales) FROM s) = 0 THEN NULL
            ELSE sales::DOUBLE / (SELECT sum(sales) FROM s) END AS share
FROM s
"""
