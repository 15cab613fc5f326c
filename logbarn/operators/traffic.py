"""Traffic breakdowns beyond the weekly reports.

All are grouped aggregations that Spark runs as partial (map-side) plus final
aggregation, so a hot key such as a scanning client costs one partial row per
task rather than one row per request.  Exact distinct counts are rewritten
by Spark into a deduplicating aggregation on (group, value) first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbarn.functions.text import ascii_lower, label, like_ci
from logbarn.operators import views
from logbarn.operators.reports import is_scan, outside_referers
from logbarn.operators.views import is_article

#: Seconds after which an entry counts as arriving late.
LATE_AFTER_SECONDS = 86400


def daily_traffic(reqs: DataFrame) -> DataFrame:
    """Per date: rows, bytes, distinct clients, not-found and server errors."""
    return reqs.groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.countDistinct("client_ip").alias("clients"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.count_if((F.col("status") >= 500) & (F.col("status") <= 599)).alias("server_errors"),
    )


def cache_state_by_date(reqs: DataFrame) -> DataFrame:
    """Per (date, cache state): rows and bytes."""
    return reqs.groupBy("date", "cache_state").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").cast("bigint").alias("bytes")
    )


def status_by_date(reqs: DataFrame) -> DataFrame:
    """Per (date, status): rows."""
    return reqs.groupBy("date", "status").agg(F.count(F.lit(1)).alias("requests"))


def protocol_share_by_date(reqs: DataFrame) -> DataFrame:
    """Per date: rows, HTTP/2 rows and rows flagged IPv6 by the log."""
    return reqs.groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("http2")).alias("http2"),
        F.count_if(F.col("ipv6")).alias("ipv6"),
    )


def requests_by_country(requests: DataFrame) -> DataFrame:
    """Per country code (exact text, null a group of its own): fact rows and summed request counts."""
    return requests.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("requests").cast("bigint").alias("requests")
    )


def hourly_requests(requests: DataFrame) -> DataFrame:
    """Per UTC hour of request time: rows, bytes and distinct clients."""
    return requests.groupBy(F.date_trunc("hour", "request_start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("response_bytes").cast("bigint").alias("bytes"),
        F.countDistinct("client_ip").alias("clients"),
    )


def top_asns_by_traffic(r: DataFrame, n: int = 20) -> DataFrame:
    """The networks with the most rows, with names and bytes."""
    per = r.groupBy("client_asn").agg(
        F.count(F.lit(1)).alias("count"), F.sum("size").cast("bigint").alias("bytes"), F.max("asn_name").alias("asn_name")
    )
    return per.orderBy(F.desc("count"), F.asc_nulls_last("client_asn")).limit(n).select(
        "client_asn", "asn_name", "count", "bytes"
    )


def top_scanning_clients(reqs: DataFrame, n: int = 20) -> DataFrame:
    """Client addresses sending the most PHP or WordPress probes, any response.

    ``client_asn`` is the network of the address's latest probe (ties: the
    smaller network number).
    """
    scans = reqs.where(is_scan(F.col("url_path")))
    per = scans.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.max_by("client_asn", F.struct(F.col("time"), -F.col("client_asn"))).alias("client_asn"),
    )
    return per.orderBy(F.desc("count"), F.asc_nulls_last("client_ip")).limit(n).select(
        "client_ip", "client_asn", "count", "not_found"
    )


def referer_host(referer) -> "F.Column":
    """Host of a referer URL: after the first '://' up to '/', '?', '#' or the end, ASCII lower-cased."""
    host = F.regexp_extract(referer, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.when(F.instr(referer, "://") > 0, ascii_lower(host))


def top_referer_hosts(r: DataFrame, own_domain: str, n: int = 20) -> DataFrame:
    """The outside sites sending the most visitors, by referer host."""
    hosts = outside_referers(r, own_domain).select(referer_host(F.col("referer")).alias("host"))
    hosts = hosts.where(F.col("host").isNotNull() & (F.col("host") != ""))
    per = hosts.groupBy("host").agg(F.count(F.lit(1)).alias("count"))
    return per.orderBy(F.desc("count"), F.asc("host")).limit(n)


def bytes_by_path(r: DataFrame, n: int = 20) -> DataFrame:
    """The paths that served the most bytes, with their row counts."""
    per = r.groupBy("url_path").agg(F.sum("size").cast("bigint").alias("bytes"), F.count(F.lit(1)).alias("requests"))
    return per.orderBy(F.desc("bytes"), F.asc_nulls_last("url_path")).limit(n)


def arrival_lag(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Per request date: entries, entries over a day late, and the largest lag in seconds."""
    arrivals = listing.select("source_file", "updated_at")
    joined = requests.select("source_file", "request_start_time").join(arrivals, "source_file")
    lag_us = F.unix_micros("updated_at") - F.unix_micros("request_start_time")
    return joined.groupBy(F.to_date("request_start_time").alias("date")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(lag_us > F.lit(LATE_AFTER_SECONDS * 1_000_000)).alias("late"),
        F.max(F.unix_seconds("updated_at") - F.unix_seconds("request_start_time")).alias("max_lag"),
    )


def droplisted_traffic(r: DataFrame, asns: DataFrame) -> DataFrame:
    """Per droplisted network with rows: its name, rows and distinct clients."""
    marked = asns.where(F.col("droplist") == "spamhaus").select(F.col("asn").alias("client_asn"))
    hits = r.join(marked, "client_asn", "left_semi")
    per = hits.groupBy("client_asn").agg(
        F.max("asn_name").alias("asn_name"),
        F.count(F.lit(1)).alias("count"),
        F.countDistinct("client_ip").alias("clients"),
    )
    return per.orderBy(F.desc("count"), F.asc("client_asn"))


def unresolved_asn_traffic(requests: DataFrame, asns: DataFrame) -> DataFrame:
    """Networks still without a name, with all-time rows and first and last request time."""
    unnamed = asns.where(F.col("name").isNull()).select("asn")
    return (
        requests.join(unnamed, "asn", "left_semi")
        .groupBy("asn")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.min("request_start_time").alias("first_seen"),
            F.max("request_start_time").alias("last_seen"),
        )
    )


def top_articles_rolling(alltime: DataFrame, first: dt.date, last: dt.date, n: int = 20, days: int = 7) -> DataFrame:
    """The top-articles report as of each midnight from ``first`` to ``last``.

    ``alltime`` is the cleaned view with each row's object arrival time in
    ``updated_at``.  A row counts for the report at midnight ``m`` when its
    object had arrived by ``m`` and its time is later than ``m`` minus
    ``days``.  Each row is expanded only to the (at most ``days`` + 1)
    midnights it counts for, so no join with the calendar is needed; then one
    aggregation and a per-date window limit give every report at once.
    """
    arts = alltime.where(is_article(F.col("url_path"))).select("url_path", "time", "updated_at")
    arrived_day = F.to_date("updated_at")
    from_day = F.when(F.col("updated_at") == F.to_timestamp(arrived_day), arrived_day).otherwise(
        F.date_add(arrived_day, 1)
    )
    until_day = F.to_date(F.col("time") + F.make_interval(days=F.lit(days)) - F.expr("INTERVAL 1 MICROSECOND"))
    lo = F.greatest(from_day, F.lit(first))
    hi = F.least(until_day, F.lit(last))
    expanded = arts.where(lo <= hi).select(
        "url_path", F.explode(F.sequence(lo, hi)).alias("as_of_date")
    )
    counted = expanded.groupBy("as_of_date", "url_path").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("as_of_date").orderBy(F.desc("count"), F.asc_nulls_last("url_path"))
    ranked = counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        F.to_timestamp(F.col("as_of_date")).alias("as_of"),
        F.col("rank").cast("int").alias("rank"),
        label("url_path").alias("top_articles"),
        "count",
    )


#: Paths that only automated visitors ask for, ignoring ASCII case.
AUTOMATED_PATHS = ("/robots.txt", "%.php", "/wp-%")


def article_readers(reqs: DataFrame) -> DataFrame:
    """``url_path, views, readers, returning_readers`` of each article over the request view ``reqs``.

    A visitor is a client address with an agent.  One that ever asked for a
    path of ``AUTOMATED_PATHS`` is left out everywhere.  Requests are counted
    by visitor, article and date first, so that a busy visitor's rows never
    have to meet in one task.  Returning readers read an article on several dates.
    """
    visitor = ["client_ip", "user_agent"]
    reqs = views.exclude_probes(reqs)
    asked = F.lit(False)
    for pattern in AUTOMATED_PATHS:
        asked = asked | like_ci("url_path", pattern)
    automated = reqs.where(asked).select(*visitor).distinct()
    read = views.recent_articles(views.exclude_spam(reqs)).groupBy("url_path", *visitor, "date").agg(F.count("*").alias("n"))
    readers = read.join(automated, visitor, "left_anti").groupBy("url_path", *visitor).agg(
        F.sum("n").alias("n"), F.count("*").alias("dates")
    )
    return readers.groupBy("url_path").agg(
        F.sum("n").alias("views"), F.count("*").alias("readers"), F.count_if(F.col("dates") > 1).alias("returning_readers")
    )
