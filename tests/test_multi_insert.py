from pyspark.sql import functions as F

from tessera.session import job_database
from tessera.sinks.multi_insert import Route, multi_insert
from tessera.sinks.tables import create_table


def test_one_source_feeds_two_partitions_and_a_table(spark, odd):
    imps = spark.read.parquet(f"{odd}/ad_impressions.parquet")
    db = job_database(spark, "multi_insert_test")
    cols = ["imp_id", "user_pin", "dt"]
    create_table(spark, f"{db}.by_platform", imps.select(*cols, F.lit("").alias("platform")).schema,
                 partition_by=["platform"])
    create_table(spark, f"{db}.billed", imps.select(*cols).schema)
    routes = [
        Route(F.col("pt") == "rtb", f"{db}.by_platform", cols, {"platform": "rtb"}),
        Route(F.col("pt") == "site", f"{db}.by_platform", cols, {"platform": "site"}),
        Route(F.col("is_bill") == "1", f"{db}.billed", cols),
    ]
    multi_insert(spark, imps, routes)
    out = spark.table(f"{db}.by_platform")
    assert out.where("platform = 'rtb'").count() == imps.where("pt = 'rtb'").count()
    assert out.where("platform = 'site'").count() == imps.where("pt = 'site'").count()
    assert spark.table(f"{db}.billed").count() == imps.where("is_bill = '1'").count()
