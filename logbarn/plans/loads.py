"""Jobs that load a folder of landed tables into a fresh warehouse.

Each job takes ``(spark, folder)`` like those in ``logbarn.plans.jobs`` and
writes its warehouse below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a new subfolder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbarn import session
from logbarn.operators import star, views
from logbarn.plans import ingest, maintenance, recovery, summary
from logbarn.plans.decoded import decode_bucket
from logbarn.plans.jobs import REPORT_AS_OF, SITE_DOMAIN
from logbarn.plans.model import Feeds
from logbarn.plans.update import run_update
from logbarn.plans.warehouse import Warehouse
from logbarn.sources.landed import LandedBucket

MANIFEST_OUT = ["source_file", "status", "entries", "first_bad_index"]


def _setup(spark: SparkSession, folder: str):
    session.configure(spark)
    return LandedBucket.read(spark, folder), Feeds.read(spark, folder)


def load_folder(spark: SparkSession, folder: str) -> Warehouse:
    """Load every object of the landed bucket in ``folder`` into a new warehouse, then name networks."""
    bucket, feeds = _setup(spark, folder)
    root = session.new_work_dir(spark, "warehouse")
    ingest.ingest_available(spark, bucket, root, feeds)
    return Warehouse(spark, root)


def ingest_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of loading the whole bucket: one row per object."""
    return load_folder(spark, folder).manifest().select(*MANIFEST_OUT)


def commit_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest rows of committing all listed objects as batch 1."""
    bucket, _ = _setup(spark, folder)
    wh = Warehouse(spark, session.new_work_dir(spark, "warehouse"))
    return wh.commit_batch(1, decode_bucket(bucket))


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The stored facts of all listed objects, with their dimension ids resolved to text."""
    bucket, _ = _setup(spark, folder)
    wh = Warehouse(spark, session.new_work_dir(spark, "warehouse"))
    wh.commit_batch(1, decode_bucket(bucket))
    return wh.resolved_requests().drop("date")


def enrich_asns(spark: SparkSession, folder: str) -> DataFrame:
    """The network table that one naming round over the latest feeds stores after a load."""
    return load_folder(spark, folder).autonomous_systems()


def ingest_incremental_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of daily loads by arrival date, with each object's arrival date."""
    bucket, feeds = _setup(spark, folder)
    root = session.new_work_dir(spark, "warehouse")
    manifest = ingest.ingest_by_arrival(spark, bucket, root, feeds)
    arrival = bucket.objects_listed().select("source_file", F.to_date("updated_at").alias("batch_date"))
    return manifest.join(arrival, "source_file").select(
        "source_file", "batch_date", "status", "entries", "first_bad_index"
    )


def compact_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bucket day by day, merge the small fact files, and describe those left for each date."""
    bucket, feeds = _setup(spark, folder)
    root = session.new_work_dir(spark, "warehouse")
    ingest.ingest_by_arrival(spark, bucket, root, feeds)
    wh = Warehouse(spark, root)
    maintenance.compact(wh)
    return maintenance.facts_by_date(wh)


def collapse_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bucket without the facts of objects delivered again; each object with its original."""
    bucket, feeds = _setup(spark, folder)
    return recovery.load_deliveries_once(spark, bucket, session.new_work_dir(spark, "warehouse"), feeds)


def salvage_rejected_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bucket, then the valid entries of the objects rejected by that load; these entries."""
    wh = load_folder(spark, folder)
    return recovery.salvage_rejected(spark, LandedBucket.read(spark, folder), wh.root).withColumnRenamed(
        "entry_index", "salvage_index"
    )


#: The client erased by ``erase_client``.
ERASED_CLIENT = "198.51.100.23"


def erase_client(spark: SparkSession, folder: str, address: str = ERASED_CLIENT) -> DataFrame:
    """Load the bucket and erase one client; rows removed and left for each table."""
    return maintenance.erase_client(load_folder(spark, folder), address)


#: The Mondays of the scheduled updates.
UPDATES = [dt.datetime(2024, 3, 4) + dt.timedelta(weeks=week) for week in range(5)]


def scheduled_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly summary of each Monday, made by runs that continue one warehouse."""
    bucket, feeds = _setup(spark, folder)
    root = session.new_work_dir(spark, "warehouse")
    runs = [
        run_update(spark, bucket, feeds, root, SITE_DOMAIN, as_of).withColumn("as_of", F.to_timestamp(F.lit(str(as_of))))
        for as_of in UPDATES
    ]
    every = runs[0]
    for run in runs[1:]:
        every = every.unionByName(run)
    return every.select("as_of", *runs[0].drop("as_of").columns)


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Objects of one whole-bucket load by outcome."""
    return ingest.ingest_summary(load_folder(spark, folder).manifest())


def retire_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per object, whether it would be deleted after the load (cleanup off: all kept)."""
    return ingest.retire_sources(load_folder(spark, folder).manifest(), cleanup=False)


def quarantine(bucket: LandedBucket, status: DataFrame) -> DataFrame:
    """Raw lines of rejected objects with their first bad index.

    Readable objects give their physical lines as stored; unreadable ones one
    row with null ``line_no`` and ``line``.
    """
    rejected = status.where(~F.col("accepted")).select("source_file", "first_bad_index", "error")
    lines = bucket.text_lines().dropDuplicates(["source_file", "line_no"])
    joined = lines.join(rejected, "source_file")
    return joined.select(
        "source_file", "line_no", "line", F.when(F.col("line_no").isNotNull(), F.col("first_bad_index")).alias(
            "first_bad_index")
    )


def quarantine_rejected_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of every rejected object, written as the quarantine table."""
    bucket, _ = _setup(spark, folder)
    d = decode_bucket(bucket)
    out = session.new_work_dir(spark, "quarantine")
    quarantine(bucket, d.status).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def rejection_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival date: objects, rejected objects, accepted entries and invalid values."""
    bucket, _ = _setup(spark, folder)
    d = decode_bucket(bucket)
    invalid = (
        d.records.where(~F.col("valid")).select("source_file")
        .unionByName(d.framed.where(F.col("error").isNotNull() & F.col("entry_index").isNotNull()).select("source_file"))
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("invalid_values"))
    )
    per_object = (
        d.listed.join(d.status, "source_file")
        .join(invalid, "source_file", "left")
        .select(
            F.to_date("updated_at").alias("arrival_date"),
            F.col("accepted"),
            F.col("entries"),
            F.coalesce(F.col("invalid_values"), F.lit(0)).alias("invalid_values"),
        )
    )
    return per_object.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.sum("entries").cast("bigint").alias("entries"),
        F.sum("invalid_values").cast("bigint").alias("invalid_values"),
    )


def integrity(wh: Warehouse) -> DataFrame:
    """One row of load checks: facts vs manifest, duplicate values and ids, orphan keys."""
    facts = wh.requests()
    metrics = [
        facts.select(F.lit("fact_rows").alias("m"), F.lit(1).alias("v")),
        wh.manifest().where(F.col("status").isin("ok", "salvaged")).select(F.lit("manifest_entries").alias("m"), F.col("entries").alias("v")),
    ]
    for name, (fact_col, value_col) in star.DIMENSIONS.items():
        dim = wh.dimension(name)
        dup_values = dim.groupBy(value_col).count().where(F.col("count") > 1)
        dup_ids = dim.groupBy("id").count().where(F.col("count") > 1)
        orphans = facts.select(F.col(fact_col).alias("id")).join(dim.select("id"), "id", "left_anti")
        metrics += [
            dup_values.select(F.lit("duplicate_values").alias("m"), F.lit(1).alias("v")),
            dup_ids.select(F.lit("duplicate_ids").alias("m"), F.lit(1).alias("v")),
            orphans.select(F.lit("orphan_keys").alias("m"), F.lit(1).alias("v")),
        ]
    asn_orphans = facts.select("asn").join(wh.autonomous_systems().select("asn"), "asn", "left_anti")
    metrics.append(asn_orphans.select(F.lit("orphan_keys").alias("m"), F.lit(1).alias("v")))
    stacked = metrics[0]
    for m in metrics[1:]:
        stacked = stacked.unionByName(m)
    names = ["fact_rows", "manifest_entries", "duplicate_values", "duplicate_ids", "orphan_keys"]
    return stacked.agg(
        *[F.coalesce(F.sum(F.when(F.col("m") == n, F.col("v"))), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def warehouse_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Integrity checks of a fresh whole-bucket load."""
    return integrity(load_folder(spark, folder))


def weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bucket, name networks, and save the nine weekly reports together."""
    wh = load_folder(spark, folder)
    return summary_of(spark, wh)


def summary_of(spark: SparkSession, wh: Warehouse, as_of=REPORT_AS_OF, own_domain: str = SITE_DOMAIN) -> DataFrame:
    """The weekly summary of a warehouse, saved below the shared folder."""
    reqs = views.request_details(wh.resolved_requests(), wh.autonomous_systems())
    r = views.recent_requests(views.exclude_spam(views.exclude_probes(reqs)), as_of)
    return summary.write_summary(spark, r, session.new_work_dir(spark, "summary"), own_domain)


def nightly_update(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled run: load new objects, name networks, then the weekly summary."""
    return weekly_summary(spark, folder)


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bucket and expose its tables and views for ad-hoc SQL; returns view ``r``."""
    return summary.register_views(spark, load_folder(spark, folder), REPORT_AS_OF)
