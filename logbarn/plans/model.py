"""The in-memory request model of one bucket: decoded, gated, named and viewed.

Reports over a bucket that has not been loaded into a warehouse build their
views from here; ``logbarn.plans.warehouse`` builds the same views from
stored tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from logbarn.operators import enrich, star, views
from logbarn.plans.decoded import DecodedBucket, decode_bucket
from logbarn.sources.landed import LandedBucket


@dataclass
class Feeds:
    """Landed network-name feeds and the prior network table."""

    asn_snapshot: DataFrame
    registry_responses: DataFrame
    droplist_records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(
            asn_snapshot=spark.read.parquet(f"{folder}/asn_snapshot.parquet"),
            registry_responses=spark.read.parquet(f"{folder}/registry_responses.parquet"),
            droplist_records=spark.read.parquet(f"{folder}/droplist_records.parquet"),
        )


@dataclass
class RequestModel:
    """Decoded bucket plus the named network table and the request views."""

    decoded: DecodedBucket
    feeds: Feeds
    _asns: DataFrame | None = field(default=None, repr=False)

    @property
    def entries(self) -> DataFrame:
        return self.decoded.entries

    @property
    def requests(self) -> DataFrame:
        """Fact rows with resolved text values."""
        return star.resolved_requests(self.entries)

    @property
    def seeded_asns(self) -> DataFrame:
        return star.seed_asns(self.feeds.asn_snapshot, self.entries)

    @property
    def asns(self) -> DataFrame:
        """The network table after one naming round."""
        if self._asns is None:
            self._asns = enrich.enrich_asns(
                self.seeded_asns, self.feeds.registry_responses, self.feeds.droplist_records
            )
        return self._asns

    def request_details(self) -> DataFrame:
        return views.request_details(self.requests, self.asns)

    def alltime(self) -> DataFrame:
        return views.exclude_spam(views.exclude_probes(self.request_details()))

    def recent(self, as_of=None, days: int = 7) -> DataFrame:
        return views.recent_requests(self.alltime(), as_of, days)

    def recent_articles(self, as_of=None) -> DataFrame:
        return views.recent_articles(self.recent(as_of))


def load_model(spark: SparkSession, folder: str) -> RequestModel:
    """The request model of the landed bucket and feeds in ``folder``."""
    return RequestModel(decode_bucket(LandedBucket.read(spark, folder)), Feeds.read(spark, folder))
