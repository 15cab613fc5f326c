"""The scheduled run: load what is new, name networks, save the weekly summary.

As a command, over one lasting warehouse::

    spark-submit logbarn/plans/update.py BUCKET WAREHOUSE --feeds FOLDER --site DOMAIN [--as-of "2024-04-01 00:00:00"]

``BUCKET`` is a folder of gzip log objects.  ``FOLDER`` holds the network
feeds as Parquet (``asn_snapshot``, ``registry_responses``, ``droplist_records``).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbarn import session
from logbarn.operators import views
from logbarn.plans import ingest, summary
from logbarn.plans.model import Feeds
from logbarn.plans.warehouse import Warehouse
from logbarn.sources.files import FolderBucket
from logbarn.sources.landed import LandedBucket


def run_update(
    spark: SparkSession, bucket: LandedBucket | FolderBucket, feeds: Feeds, root: str, site: str, as_of: dt.datetime
) -> DataFrame:
    """Continue the warehouse at ``root`` with new objects, and return the summary of the week before ``as_of``.

    Feeds and, where the bucket knows arrival times, objects count only up to
    ``as_of``.  Rejected objects and a failed naming round are logged and don't
    stop the run.  The summary is saved below ``root/summaries``, apart for each run.
    """
    session.configure(spark)
    by_then = F.col("fetched_at") <= views.as_of_literal(str(as_of))
    seen = Feeds(feeds.asn_snapshot, feeds.registry_responses.where(by_then), feeds.droplist_records.where(by_then))
    until = str(as_of + dt.timedelta(microseconds=1)) if isinstance(bucket, LandedBucket) else None
    ingest.ingest_available(spark, bucket, root, seen, until=until, enrich_after=False)
    warehouse = Warehouse(spark, root)
    ingest.enrich_warehouse(warehouse, seen)
    reqs = views.request_details(warehouse.resolved_requests(), warehouse.autonomous_systems())
    recent = views.recent_requests(views.exclude_spam(views.exclude_probes(reqs)), str(as_of))
    return summary.write_summary(spark, recent, f"{warehouse.root}/summaries/as_of={as_of:%Y%m%dT%H%M%S}", site)


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logbarn.plans.update", description=__doc__.split("\n")[0])
    parser.add_argument("bucket")
    parser.add_argument("warehouse")
    parser.add_argument("--feeds", required=True)
    parser.add_argument("--site", required=True, help="the site's own domain, left out of the referers")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="end of the week reported, in UTC; now by default")
    given = parser.parse_args(arguments)
    spark = session.configure(SparkSession.builder.appName("logbarn update").getOrCreate())
    as_of = given.as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    bucket = FolderBucket.read(spark, given.bucket)
    run_update(spark, bucket, Feeds.read(spark, given.feeds), given.warehouse, given.site, as_of).orderBy("report", "rank").show(200, False)


if __name__ == "__main__":
    main()
