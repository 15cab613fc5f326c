"""Loading a bucket into the warehouse, incrementally and idempotently.

Each run lists the bucket, skips every object the manifest already names
(accepted or rejected), decodes the rest in one batch and commits it.  A run
that stops before its commit leaves nothing visible, and the next run reuses
its batch number.  After the load, network
names are refreshed once from the landed feeds.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbarn import session
from logbarn.operators import enrich
from logbarn.plans.decoded import DecodedBucket, decode_by_arrival, decode_bucket, materialize
from logbarn.plans.model import Feeds
from logbarn.plans.warehouse import Warehouse
from logbarn.sources.files import FolderBucket
from logbarn.sources.landed import LandedBucket

log = logging.getLogger(__name__)


def new_objects(bucket: LandedBucket | FolderBucket, warehouse: Warehouse, until=None) -> DataFrame:
    """Listed objects (``source_file, updated_at``) not yet in the manifest.

    With ``until``, only objects that arrived strictly before it.
    """
    listed = bucket.objects_listed()
    if until is not None:
        listed = listed.where(F.col("updated_at") < F.lit(until).cast("timestamp"))
    done = warehouse.manifest().select("source_file")
    return listed.join(done, "source_file", "left_anti")


def ingest_folder(spark: SparkSession, path: str, root: str, feeds: Feeds | None = None) -> DataFrame:
    """Load the objects of a bucket folder that the manifest does not name; return this run's manifest rows.

    Files loaded or rejected before are not opened again.  An unreadable file
    is rejected with its reason and the rest is loaded.
    """
    session.configure(spark)
    return ingest_available(spark, FolderBucket.read(spark, path), root, feeds)


def current_asns(warehouse: Warehouse, feeds: Feeds | None) -> DataFrame | None:
    """The latest network table, or the prior snapshot before the first load."""
    if warehouse.has_asns():
        return warehouse.autonomous_systems()
    return None if feeds is None else feeds.asn_snapshot


def load_batch(
    spark: SparkSession,
    bucket: LandedBucket | FolderBucket,
    warehouse: Warehouse,
    objects: DataFrame,
    feeds: Feeds | None = None,
    publish: bool = True,
    decoded: DecodedBucket | None = None,
):
    """Decode ``objects`` and write them as the next batch.

    Returns ``(batch_id, manifest_rows)``.  With ``publish=False`` the batch
    is staged (dimensions, networks and facts written) but not committed.
    ``decoded`` may hold an earlier decode covering these objects.
    """
    batch_id = warehouse.next_batch_id()
    if decoded is None:
        decoded = decode_bucket(bucket.restrict(objects))
    else:
        decoded = decoded.restrict(objects)
    staged = warehouse.stage_batch(batch_id, decoded, current_asns(warehouse, feeds))
    return batch_id, warehouse.publish_batch(staged) if publish else staged.manifest


def enrich_warehouse(warehouse: Warehouse, feeds: Feeds) -> DataFrame | None:
    """Name pending networks from the feeds and write a new network table version.

    A failure is logged and leaves the previous version in place.
    """
    try:
        asns = warehouse.autonomous_systems()
        named = enrich.enrich_asns(asns, feeds.registry_responses, feeds.droplist_records)
        enrich.log_droplist_attribution(feeds.droplist_records)
        return warehouse.write_asns(named)
    except Exception:
        log.exception("network enrichment failed; reports use the previous names")
        return None


def ingest_available(
    spark: SparkSession,
    bucket: LandedBucket | FolderBucket,
    root: str,
    feeds: Feeds | None = None,
    until=None,
    enrich_after: bool = True,
) -> DataFrame:
    """Load every object not yet in the manifest; return this run's manifest rows."""
    session.configure(spark)
    warehouse = Warehouse(spark, root)
    todo = new_objects(bucket, warehouse, until)
    if todo.limit(1).count() == 0:
        log.info("nothing new to load")
        return spark.createDataFrame([], "batch_id bigint, source_file string, status string, entries bigint, "
                                     "first_bad_index bigint, error string")
    _, rows = load_batch(spark, bucket, warehouse, todo, feeds)
    if enrich_after and feeds is not None:
        enrich_warehouse(warehouse, feeds)
    return rows


def ingest_by_arrival(spark: SparkSession, bucket: LandedBucket, root: str, feeds: Feeds | None = None) -> DataFrame:
    """One run per UTC arrival date, in date order; returns the final manifest.

    Run ``d`` loads the objects that arrived before the end of date ``d`` and
    are not yet in the manifest, so late and redelivered objects load with
    their arrival date.  The number of runs is the number of arrival dates.
    As a backfill, all pending objects are decoded once up front, and each run
    reads the decoded records of its own date.
    """
    session.configure(spark)
    warehouse = Warehouse(spark, root)
    pending = materialize(new_objects(bucket, warehouse))
    # Decode every pending object once; each daily run commits its share.
    arrived_on = decode_by_arrival(bucket.restrict(pending))
    dates = [r["d"] for r in pending.select(F.to_date("updated_at").alias("d")).distinct().orderBy("d").collect()]
    for d in dates:
        end = F.date_add(F.lit(d), 1)
        todo = materialize(new_objects(bucket, warehouse).where(F.col("updated_at") < end.cast("timestamp")))
        if not todo.isEmpty():
            load_batch(spark, bucket, warehouse, todo, feeds, decoded=arrived_on(d))
    if feeds is not None:
        enrich_warehouse(warehouse, feeds)
    return warehouse.manifest()


def ingest_summary(manifest: DataFrame) -> DataFrame:
    """``total, ok, errors``: objects of a load by outcome."""
    return manifest.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "error").alias("errors"),
    )


def retire_sources(manifest: DataFrame, cleanup: bool = False) -> DataFrame:
    """``source_file, action``: 'delete' for loaded objects when ``cleanup``, else 'keep'.

    Rejected objects are always kept.  The plan is returned for the bucket's
    own lifecycle tooling to carry out; this library never removes source
    objects itself, and the manifest prevents a reload either way.
    """
    delete = F.lit(cleanup) & (F.col("status") == "ok")
    return manifest.select("source_file", F.when(delete, "delete").otherwise("keep").alias("action"))
