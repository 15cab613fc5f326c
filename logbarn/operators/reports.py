"""The nine weekly reports over the request views.

Top-k reports group on the full value, count rows, order by count descending
with ties broken by the full key ascending (nulls last), keep ``n`` groups and
label each by its first 69 characters.  Spark plans each as a partial
aggregation followed by ``TakeOrderedAndProject``; the per-date report uses a
window limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbarn.functions.text import contains_ci, label, like_ci
from logbarn.operators.views import is_article

#: Paths that vulnerability scanners probe.
PHP_PATTERN = "%.php"
WORDPRESS_PATTERN = "/wp-%"
#: Error report ignores these prefixes and suffixes.
ERROR_IGNORED = ("/wp%", "%.php")


def _top(df: DataFrame, keys: list[str], n: int, order_first: list = None) -> DataFrame:
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    order = [F.desc("count")] + (order_first or []) + [F.asc_nulls_last(k) for k in keys]
    return counted.orderBy(*order).limit(n)


def non_404_traffic(r: DataFrame) -> DataFrame:
    """Number of rows of the week's cleaned requests."""
    return r.agg(F.count(F.lit(1)).alias("non_404_traffic"))


def article_views(r: DataFrame) -> DataFrame:
    """Number of article views, feeds included."""
    return r.agg(F.count(F.when(is_article(F.col("url_path"), feeds=True), 1)).alias("article_views"))


def top_articles(articles: DataFrame, n: int = 20) -> DataFrame:
    """``top_articles, count``: the most viewed article paths."""
    return _top(articles, ["url_path"], n).select(label("url_path").alias("top_articles"), "count")


def top_articles_by_date(articles: DataFrame, n: int = 3) -> DataFrame:
    """``top_articles, count, date``: the ``n`` most viewed articles of each date."""
    counted = articles.groupBy("date", "url_path").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("date").orderBy(F.desc("count"), F.asc_nulls_last("url_path"))
    ranked = counted.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return ranked.orderBy(F.desc("date"), F.desc("count"), F.asc_nulls_last("url_path")).select(
        label("url_path").alias("top_articles"), "count", "date"
    )


def top_pages(r: DataFrame, n: int = 20) -> DataFrame:
    """``top_page, count``: the most requested paths ending in '/'."""
    pages = r.where(F.col("url_path").endswith("/"))
    return _top(pages, ["url_path"], n).select(label("url_path").alias("top_page"), "count")


def outside_referers(r: DataFrame, own_domain: str) -> DataFrame:
    """Rows with a non-empty referer that does not mention ``own_domain``."""
    ref = F.col("referer")
    return r.where(ref.isNotNull() & (ref != "") & ~contains_ci(ref, own_domain))


def top_referers(r: DataFrame, own_domain: str, n: int = 20) -> DataFrame:
    """``top_referer, count``: the commonest outside referers."""
    return _top(outside_referers(r, own_domain), ["referer"], n).select(
        label("referer").alias("top_referer"), "count"
    )


def top_user_agents(r: DataFrame, n: int = 20) -> DataFrame:
    """``top_agents, count``: the commonest user agents, the empty agent included."""
    return _top(r, ["user_agent"], n).select(label("user_agent").alias("top_agents"), "count")


def is_scan(path) -> "F.Column":
    """Paths of PHP or WordPress probes."""
    return like_ci(path, PHP_PATTERN) | like_ci(path, WORDPRESS_PATTERN)


def top_errors(r: DataFrame, n: int = 20) -> DataFrame:
    """``status, top_errors, count``: the commonest (status, path) errors, scans ignored."""
    path = F.col("url_path")
    errors = r.where((F.col("status") >= 400) & ~like_ci(path, ERROR_IGNORED[0]) & ~like_ci(path, ERROR_IGNORED[1]))
    return _top(errors, ["status", "url_path"], n).select("status", label("url_path").alias("top_errors"), "count")


def top_scanning_asns(r: DataFrame, n: int = 20) -> DataFrame:
    """``client_asn, asn_name, count``: networks sending the most PHP or WordPress probes."""
    scans = r.where(is_scan(F.col("url_path")))
    counted = scans.groupBy("client_asn").agg(
        F.count(F.lit(1)).alias("count"), F.max("asn_name").alias("asn_name")
    )
    return counted.orderBy(F.desc("count"), F.asc_nulls_last("client_asn")).limit(n).select(
        "client_asn", "asn_name", "count"
    )
