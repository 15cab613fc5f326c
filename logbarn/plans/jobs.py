"""Jobs over a folder of landed tables: each takes ``(spark, folder)``.

``folder`` holds the bucket tables (``object_listing``, ``log_lines``,
``log_objects``) and the network feeds (``asn_snapshot``,
``registry_responses``, ``droplist_records``) as Parquet.  Report jobs use
``REPORT_AS_OF`` and ``SITE_DOMAIN`` unless told otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbarn import session
from logbarn.operators import approx, decode, enrich, framing, reports, sessions, star, traffic, views
from logbarn.plans.decoded import decode_bucket
from logbarn.plans.model import Feeds, load_model
from logbarn.sources.landed import LandedBucket

#: End of the reporting period the weekly reports are computed for.
REPORT_AS_OF = "2024-04-01 00:00:00"
#: The site's own domain, excluded from the referer reports.
SITE_DOMAIN = "blog.example.org"
#: Objects that arrived before this time form the first of two load batches.
SECOND_BATCH_FROM = "2024-03-16 00:00:00"


def _bucket(spark: SparkSession, folder: str) -> LandedBucket:
    session.configure(spark)
    return LandedBucket.read(spark, folder)


# -- decoding -----------------------------------------------------------------

def repair_trailing_commas(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed log line with its trailing comma repaired."""
    return framing.repair_trailing_commas(_bucket(spark, folder).lines.select("source_file", "line_no", "line"))


def scan_json_stream(spark: SparkSession, folder: str) -> DataFrame:
    """JSON values of every listed object, with unreadable and unframable objects reported."""
    return framing.scan_json_stream(_bucket(spark, folder).text_lines())


def _framed(spark: SparkSession, folder: str) -> DataFrame:
    return framing.frame_json_values(_bucket(spark, folder).text_lines())


def parse_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every framed JSON value decoded into a typed entry or marked invalid."""
    return decode.parse_log_records(_framed(spark, folder))


def normalize_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Counter fields of every JSON object value as unsigned integers."""
    return decode.normalize_counters(_framed(spark, folder))


def normalize_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag fields of every JSON object value as booleans."""
    return decode.normalize_flags(_framed(spark, folder))


def normalize_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Elapsed time of every JSON object value in seconds."""
    return decode.normalize_durations(_framed(spark, folder))


def normalize_start_times(spark: SparkSession, folder: str) -> DataFrame:
    """Start time of every JSON object value as whole UTC seconds."""
    return decode.normalize_start_times(_framed(spark, folder))


def normalize_client_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Client address of every JSON object value, canonical and split by family."""
    return decode.normalize_client_ips(_framed(spark, folder))


def gate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed object: accepted, entries and first bad index."""
    d = decode_bucket(_bucket(spark, folder))
    return d.status.select("source_file", "accepted", "entries", "first_bad_index")


# -- star schema --------------------------------------------------------------

def _two_batches(spark: SparkSession, folder: str):
    bucket = _bucket(spark, folder)
    listed = bucket.objects_listed()
    early = listed.where(F.col("updated_at") < F.to_timestamp(F.lit(SECOND_BATCH_FROM)))
    late = listed.join(early.select("source_file"), "source_file", "left_anti")
    return decode_bucket(bucket.restrict(early)).entries, decode_bucket(bucket.restrict(late)).entries


def _upsert_twice(spark, folder, fn) -> DataFrame:
    first, second = _two_batches(spark, folder)
    return fn(fn(None, first), second)


def upsert_client_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Address dimension after loading the bucket in two batches."""
    return _upsert_twice(spark, folder, star.upsert_client_ips).select("client_ip", "id", "ipv4", "ipv6")


def upsert_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Path dimension after loading the bucket in two batches."""
    return _upsert_twice(spark, folder, star.upsert_paths).select("path", "id")


def upsert_referers(spark: SparkSession, folder: str) -> DataFrame:
    """Referer dimension after loading the bucket in two batches."""
    return _upsert_twice(spark, folder, star.upsert_referers).select("referer", "id")


def upsert_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Agent dimension after loading the bucket in two batches."""
    return _upsert_twice(spark, folder, star.upsert_user_agents).select("user_agent", "id")


def seed_asns(spark: SparkSession, folder: str) -> DataFrame:
    """The prior network table plus unseen networks of accepted entries."""
    return load_model(spark, folder).seeded_asns


# -- networks -------------------------------------------------------------------

def pending_asns(spark: SparkSession, folder: str) -> DataFrame:
    """Networks still without a name."""
    return enrich.pending_asns(load_model(spark, folder).seeded_asns)


def registry_names(spark: SparkSession, folder: str) -> DataFrame:
    """Name of each pending network from its latest registry response."""
    m = load_model(spark, folder)
    return enrich.registry_names(enrich.pending_asns(m.seeded_asns), m.feeds.registry_responses)


def apply_registry_names(spark: SparkSession, folder: str) -> DataFrame:
    """The network table with registry names applied."""
    m = load_model(spark, folder)
    asns = m.seeded_asns
    return enrich.apply_registry_names(asns, enrich.registry_names(enrich.pending_asns(asns), m.feeds.registry_responses))


def droplist_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Network names of the latest droplist snapshot."""
    session.configure(spark)
    records = Feeds.read(spark, folder).droplist_records
    enrich.log_droplist_attribution(records)
    return enrich.droplist_entries(records)


def apply_droplist(spark: SparkSession, folder: str) -> DataFrame:
    """The network table after registry names and the droplist fallback."""
    m = load_model(spark, folder)
    asns = m.seeded_asns
    names = enrich.registry_names(enrich.pending_asns(asns), m.feeds.registry_responses)
    unresolved = names.where(F.col("name").isNull()).select("asn")
    return enrich.apply_droplist(
        enrich.apply_registry_names(asns, names), unresolved, enrich.droplist_entries(m.feeds.droplist_records)
    )


def enrich_asns_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """The network table after replaying every weekly lookup round."""
    m = load_model(spark, folder)
    return enrich.enrich_asns_rounds(m.seeded_asns, m.feeds.registry_responses, m.feeds.droplist_records)


# -- views ----------------------------------------------------------------------

def request_details(spark: SparkSession, folder: str) -> DataFrame:
    """The base request view."""
    return load_model(spark, folder).request_details()


def exclude_probes(spark: SparkSession, folder: str) -> DataFrame:
    """The request view without the site's own probes."""
    return views.exclude_probes(load_model(spark, folder).request_details())


def exclude_spam(spark: SparkSession, folder: str) -> DataFrame:
    """The probe-free view without not-found responses and spam agents."""
    return load_model(spark, folder).alltime()


def recent_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned requests of the week before the report time."""
    return load_model(spark, folder).recent(REPORT_AS_OF)


def recent_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Article requests of the week before the report time."""
    return load_model(spark, folder).recent_articles(REPORT_AS_OF)


# -- weekly reports -------------------------------------------------------------

def non_404_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.non_404_traffic(load_model(spark, folder).recent(REPORT_AS_OF))


def article_views(spark: SparkSession, folder: str) -> DataFrame:
    return reports.article_views(load_model(spark, folder).recent(REPORT_AS_OF))


def top_articles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_articles(load_model(spark, folder).recent_articles(REPORT_AS_OF))


def top_articles_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_articles_by_date(load_model(spark, folder).recent_articles(REPORT_AS_OF))


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_pages(load_model(spark, folder).recent(REPORT_AS_OF))


def top_referers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_referers(load_model(spark, folder).recent(REPORT_AS_OF), SITE_DOMAIN)


def top_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_user_agents(load_model(spark, folder).recent(REPORT_AS_OF))


def top_errors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_errors(load_model(spark, folder).recent(REPORT_AS_OF))


def top_scanning_asns(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_scanning_asns(load_model(spark, folder).recent(REPORT_AS_OF))


# -- traffic breakdowns -----------------------------------------------------------

def daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.daily_traffic(load_model(spark, folder).request_details())


def cache_state_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.cache_state_by_date(load_model(spark, folder).request_details())


def status_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.status_by_date(load_model(spark, folder).request_details())


def protocol_share_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.protocol_share_by_date(load_model(spark, folder).request_details())


def requests_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.requests_by_country(load_model(spark, folder).requests)


def hourly_requests(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.hourly_requests(load_model(spark, folder).requests)


def top_asns_by_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.top_asns_by_traffic(load_model(spark, folder).recent(REPORT_AS_OF))


def top_scanning_clients(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.top_scanning_clients(load_model(spark, folder).request_details())


def top_referer_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.top_referer_hosts(load_model(spark, folder).recent(REPORT_AS_OF), SITE_DOMAIN)


def bytes_by_path(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.bytes_by_path(load_model(spark, folder).recent(REPORT_AS_OF))


def arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return traffic.arrival_lag(m.requests, m.decoded.listed)


def droplisted_traffic(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return traffic.droplisted_traffic(m.recent(REPORT_AS_OF), m.asns)


def unresolved_asn_traffic(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return traffic.unresolved_asn_traffic(m.requests, m.asns)


#: First and last midnight of the rolling top-articles backfill.
ROLLING_FIRST = "2024-03-08"
ROLLING_LAST = "2024-04-01"


def top_articles_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Top articles as printed at each midnight, seeing only objects arrived by then."""
    m = load_model(spark, folder)
    arrivals = m.decoded.listed.select("source_file", "updated_at")
    reqs = views.request_details(m.requests.join(arrivals, "source_file"), m.asns, keep=["updated_at"])
    alltime = views.exclude_spam(views.exclude_probes(reqs))
    return traffic.top_articles_rolling(
        alltime, dt.date.fromisoformat(ROLLING_FIRST), dt.date.fromisoformat(ROLLING_LAST)
    )


def article_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Views and readers of each article over all time, without crawlers and scanners."""
    return traffic.article_readers(load_model(spark, folder).request_details())


def client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.client_sessions(load_model(spark, folder).alltime())


def approx_daily_clients(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_clients(load_model(spark, folder).request_details())


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_duration_quantiles(load_model(spark, folder).request_details())


def approx_top_paths(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_paths(load_model(spark, folder).request_details())


def approx_distinct_paths_per_asn(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_paths_per_asn(load_model(spark, folder).request_details())
