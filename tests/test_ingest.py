from pyspark.sql import functions as F

from tessera.plans.ingest import INCREMENTAL_IMPRESSION_INGEST_SQL, incremental_impression_ingest
from tessera.session import job_folder
from tessera.streaming.ingest import add_batch, ingest_impressions, read_ingested
from tests.oracle import assert_same_rows


def test_ingest_matches_distinct_rows(spark, odd, duck_odd):
    assert_same_rows(incremental_impression_ingest(spark, odd), duck_odd, INCREMENTAL_IMPRESSION_INGEST_SQL)


def test_ingest_resumes_without_writing_twice(spark, odd):
    imps = spark.read.parquet(f"{odd}/ad_impressions.parquet")
    base = job_folder(spark, "ingest_test")
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    early = imps.where(F.col("dt") < "2021-11-01")
    early.write.parquet(f"{landing}/batch1")
    first = ingest_impressions(spark, landing + "/*", sink, ckpt)
    assert first.count() == early.select("imp_id").distinct().count()
    # A later delivery repeats every early impression and brings the rest.
    imps.write.parquet(f"{landing}/batch2")
    again = ingest_impressions(spark, landing + "/*", sink, ckpt)
    assert again.count() == imps.select("imp_id").distinct().count()
    assert again.groupBy("imp_id").count().where("count > 1").count() == 0
    rerun = ingest_impressions(spark, landing + "/*", sink, ckpt)
    assert rerun.count() == again.count()


def test_ingest_keeps_new_impressions_of_earlier_days(spark, odd):
    imps = spark.read.parquet(f"{odd}/ad_impressions.parquet")
    base = job_folder(spark, "ingest_order_test")
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    imps.where(F.col("dt") >= "2021-11-01").write.parquet(f"{landing}/batch1")
    ingest_impressions(spark, landing + "/*", sink, ckpt)
    imps.where(F.col("dt") < "2021-11-01").write.parquet(f"{landing}/batch2")
    got = ingest_impressions(spark, landing + "/*", sink, ckpt)
    assert got.count() == imps.select("imp_id").distinct().count()


def test_a_replayed_batch_replaces_its_own_rows(spark, odd):
    imps = spark.read.parquet(f"{odd}/ad_impressions.parquet")
    sink = job_folder(spark, "ingest_replay_test")
    imps.limit(0).write.partitionBy("dt").parquet(sink)
    for _ in range(2):
        add_batch(imps, 0, sink)
    assert read_ingested(spark, sink, imps.schema).count() == imps.select("imp_id").distinct().count()
