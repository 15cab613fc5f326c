"""Loads over the smallest landed tables: integrity, idempotent reruns and batch/one-shot agreement."""

import os
import re

from pyspark.sql import functions as F

from logbarn import session
from logbarn.operators import views
from logbarn.plans.decoded import decode_bucket
from logbarn.plans import ingest, loads
from logbarn.plans.model import Feeds, load_model
from logbarn.plans.warehouse import VERSION_SCHEMA, Warehouse
from logbarn.sources.landed import LandedBucket


def _folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_load_integrity_and_rerun(spark, data_dir):
    folder = _folder(data_dir)
    bucket, feeds = LandedBucket.read(spark, folder), Feeds.read(spark, folder)
    root = session.new_work_dir(spark, "test-warehouse")
    wh = Warehouse(spark, root)
    # A run that stops after its facts but before its manifest leaves nothing visible.
    first = ingest.new_objects(bucket, wh, until="2024-03-16 00:00:00")
    ingest.load_batch(spark, bucket, wh, first, feeds, publish=False)
    assert wh.requests().count() == 0
    ingest.ingest_available(spark, bucket, root, feeds)
    again = ingest.ingest_available(spark, bucket, root, feeds)
    assert again.count() == 0
    checks = loads.integrity(wh).first()
    assert checks.fact_rows == checks.manifest_entries
    assert (checks.duplicate_values, checks.duplicate_ids, checks.orphan_keys) == (0, 0, 0)
    manifest = wh.manifest()
    assert manifest.count() == bucket.objects_listed().count()
    assert manifest.groupBy("source_file").count().where("count > 1").count() == 0
    # The warehouse holds exactly the accepted entries of a one-shot decode.
    model = load_model(spark, folder)
    stored = wh.resolved_requests().select("source_file", "entry_index", "url_path", "client_ip")
    direct = model.requests.select("source_file", "entry_index", "url_path", "client_ip")
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0


def test_same_batch_committed_twice(spark, data_dir):
    decoded = decode_bucket(LandedBucket.read(spark, _folder(data_dir)))
    wh = Warehouse(spark, session.new_work_dir(spark, "test-warehouse"))
    wh.commit_batch(1, decoded)
    names = ["client_ips", "paths", "referers", "user_agents"]
    before = [wh.requests().count(), *[sorted(wh.dimension(n).collect()) for n in names]]
    wh.commit_batch(1, decoded)
    assert [wh.requests().count(), *[sorted(wh.dimension(n).collect()) for n in names]] == before
    assert before[0] > 0 and all(before[1:])
    unknown = wh.requests().join(wh.autonomous_systems(), "asn", "left_anti")
    assert unknown.count() == 0
    recent = views.recent_requests(views.request_details(wh.resolved_requests(), wh.autonomous_systems()), "2024-03-31 00:00:00")
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*date#\d+ >= ", plan)
    # a rewrite that is not published, or a version whose write did not finish, changes nothing for readers
    few = decoded.restrict(decoded.listed.limit(3))
    staged = wh.stage_batch(1, few)
    wh.spark.createDataFrame([], VERSION_SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{wh.root}/versions/version=99")
    assert wh.requests().count() == before[0] and wh.manifest().count() == decoded.status.count()
    wh.publish_batch(staged)
    assert wh.manifest().count() == 3 and wh.committed_ids() == [1]
    assert wh.requests().count() == few.entries.count() < before[0]


def test_reports_from_warehouse_match_model(spark, data_dir):
    folder = _folder(data_dir)
    summary = loads.weekly_summary(spark, folder)
    top = summary.where(F.col("report") == "top_articles").orderBy("rank").select("label", "count").collect()
    from logbarn.plans import jobs

    direct = [tuple(r) for r in jobs.top_articles(spark, folder).collect()]
    assert [tuple(r) for r in top] == direct
    ranks = summary.groupBy("report").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r.m == r.n for r in ranks)
