"""The request views every report reads.

``request_details`` joins facts to network names; ``exclude_probes`` drops the
site's own uptime probe and link checker; ``exclude_spam`` drops not-found
responses and a known spam agent; ``recent_requests`` keeps the week before
``as_of``; ``recent_articles`` keeps article pages.  All pattern matches
ignore ASCII case only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbarn.functions.text import like_ci

#: Agents of the site's own probes, matched anywhere in the agent.
PROBE_AGENTS = ("blackbox", "lychee")
#: A spam agent prefix, in its own spelling.
SPAM_AGENT_PREFIX = "Mozlila"
#: Article paths: '%/writing/%/', or '%/reading/%' but not '%.xml'.
ARTICLE_PATTERNS = ("%/writing/%/", "%/reading/%")
FEED_SUFFIX = "%.xml"

#: Columns of the request view.
VIEW_COLUMNS = [
    "status", "client_ip", "ipv6", "http2", "client_asn", "asn_name", "cache_state", "size", "time",
    "duration", "url_path", "referer", "user_agent", "date",
]


def request_details(requests: DataFrame, asns: DataFrame, keep=()) -> DataFrame:
    """One row per fact with its network name: the base view of all reports.

    ``requests`` has resolved text values (see ``resolved_requests``);
    ``asns`` is the network table.  The network table is small (one row per
    network) and adaptive execution broadcasts it when its measured size is
    under the broadcast threshold, keeping the fact side unshuffled.
    Columns named in ``keep`` are carried through after the view's own.
    """
    names = asns.select(F.col("asn").alias("_asn"), F.col("name").alias("asn_name"))
    joined = requests.join(names, requests["asn"] == names["_asn"], "left")
    date = F.col("date") if "date" in requests.columns else F.to_date("request_start_time")
    return joined.select(
        F.col("response_status").alias("status"),
        "client_ip",
        "ipv6",
        "http2",
        F.col("asn").alias("client_asn"),
        "asn_name",
        "cache_state",
        F.col("response_bytes").alias("size"),
        F.col("request_start_time").alias("time"),
        F.col("response_duration").alias("duration"),
        "url_path",
        "referer",
        "user_agent",
        date.alias("date"),
        *keep,
    )


def not_probe(agent: Column) -> Column:
    cond = F.lit(True)
    for name in PROBE_AGENTS:
        cond = cond & ~like_ci(agent, f"%{name}%")
    return cond


def exclude_probes(reqs: DataFrame) -> DataFrame:
    """Rows whose agent contains neither probe name (a null agent is dropped)."""
    return reqs.where(not_probe(F.col("user_agent")))


def exclude_spam(reqs: DataFrame) -> DataFrame:
    """Rows that are not 404 and whose agent does not start with the spam prefix."""
    return reqs.where((F.col("status") != 404) & ~like_ci("user_agent", f"{SPAM_AGENT_PREFIX}%"))


def as_of_literal(as_of) -> Column:
    """``as_of`` as a timestamp literal; ``None`` means the current time, fixed once."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if isinstance(as_of, dt.datetime) and as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(as_of).cast("timestamp")


def recent_requests(alltime: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Rows strictly later than ``as_of`` minus ``days`` days (no upper bound).

    The matching bound on ``date`` lets a date-partitioned fact table skip
    older partitions.
    """
    cutoff = as_of_literal(as_of) - F.make_interval(days=F.lit(days))
    return alltime.where((F.col("time") > cutoff) & (F.col("date") >= F.to_date(cutoff)))


def is_article(path: Column, feeds: bool = False) -> Column:
    """Article paths; with ``feeds`` the '.xml' exclusion is not applied."""
    writing = like_ci(path, ARTICLE_PATTERNS[0])
    reading = like_ci(path, ARTICLE_PATTERNS[1])
    if feeds:
        return writing | reading
    return writing | (reading & ~like_ci(path, FEED_SUFFIX))


def recent_articles(r: DataFrame) -> DataFrame:
    """Rows of article pages under writing or reading (feeds excluded)."""
    return r.where(is_article(F.col("url_path")))
