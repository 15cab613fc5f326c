"""The weekly summary: nine reports over one set of views, saved together.

``as_of`` is fixed once for all nine reports.  Each report is saved as its
own Parquet output, and the returned summary stacks them into one table with
the report name and each row's 1-based rank in that report's order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbarn.operators import reports, views

#: Report names in the order the summary prints them.
REPORT_NAMES = [
    "non_404_traffic", "article_views", "top_articles", "top_articles_by_date", "top_pages",
    "top_referers", "top_user_agents", "top_errors", "top_scanning_asns",
]

SUMMARY_COLUMNS = "report string, rank int, label string, count bigint, status bigint, client_asn bigint, " \
                  "asn_name string, date date"


def weekly_reports(r: DataFrame, own_domain: str) -> dict[str, DataFrame]:
    """The nine reports over the week's cleaned requests ``r``."""
    articles = views.recent_articles(r)
    return {
        "non_404_traffic": reports.non_404_traffic(r),
        "article_views": reports.article_views(r),
        "top_articles": reports.top_articles(articles),
        "top_articles_by_date": reports.top_articles_by_date(articles),
        "top_pages": reports.top_pages(r),
        "top_referers": reports.top_referers(r, own_domain),
        "top_user_agents": reports.top_user_agents(r),
        "top_errors": reports.top_errors(r),
        "top_scanning_asns": reports.top_scanning_asns(r),
    }


def _ranked(df: DataFrame, name: str, order: list, **cols) -> DataFrame:
    """A report's rows in the summary schema, ranked in the report's order.

    Reports hold at most a few dozen rows here, so the unpartitioned window
    that numbers them runs on a handful of rows.
    """
    base = {"label": None, "count": None, "status": None, "client_asn": None, "asn_name": None, "date": None}
    base.update(cols)
    types = dict(c.split(" ") for c in SUMMARY_COLUMNS.split(", "))
    out = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return out.select(
        F.lit(name).alias("report"),
        F.col("rank").cast("int").alias("rank"),
        *[(F.col(v) if isinstance(v, str) else F.lit(v)).cast(types[k]).alias(k) for k, v in base.items()],
    )


def summary_rows(reps: dict[str, DataFrame]) -> DataFrame:
    """Stack the nine reports into one table (see ``SUMMARY_COLUMNS``)."""
    parts = [
        _ranked(reps["non_404_traffic"], "non_404_traffic", [F.lit(1)], count="non_404_traffic"),
        _ranked(reps["article_views"], "article_views", [F.lit(1)], count="article_views"),
        _ranked(reps["top_articles"], "top_articles", [F.desc("count"), F.asc_nulls_last("top_articles")],
                label="top_articles", count="count"),
        _ranked(reps["top_articles_by_date"], "top_articles_by_date",
                [F.desc("date"), F.desc("count"), F.asc_nulls_last("top_articles")],
                label="top_articles", count="count", date="date"),
        _ranked(reps["top_pages"], "top_pages", [F.desc("count"), F.asc_nulls_last("top_page")],
                label="top_page", count="count"),
        _ranked(reps["top_referers"], "top_referers", [F.desc("count"), F.asc_nulls_last("top_referer")],
                label="top_referer", count="count"),
        _ranked(reps["top_user_agents"], "top_user_agents", [F.desc("count"), F.asc_nulls_last("top_agents")],
                label="top_agents", count="count"),
        _ranked(reps["top_errors"], "top_errors",
                [F.desc("count"), F.asc_nulls_last("status"), F.asc_nulls_last("top_errors")],
                label="top_errors", count="count", status="status"),
        _ranked(reps["top_scanning_asns"], "top_scanning_asns", [F.desc("count"), F.asc_nulls_last("client_asn")],
                count="count", client_asn="client_asn", asn_name="asn_name"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_summary(
    spark: SparkSession, r: DataFrame, out: str, own_domain: str, fmt: str = "parquet"
) -> DataFrame:
    """Save each of the nine reports under ``out/<report>`` and return the stacked summary.

    ``r`` (the week's cleaned requests) is persisted once so the nine reports
    share one scan of the facts.
    """
    r = r.persist()
    try:
        reps = weekly_reports(r, own_domain)
        for name in REPORT_NAMES:
            reps[name].write.mode("overwrite").format(fmt).save(f"{out}/{name}")
        saved = {name: spark.read.format(fmt).load(f"{out}/{name}") for name in REPORT_NAMES}
        summary = summary_rows(saved)
        summary.write.mode("overwrite").format(fmt).save(f"{out}/summary")
        return spark.read.format(fmt).load(f"{out}/summary")
    finally:
        r.unpersist()


def register_views(spark: SparkSession, warehouse, as_of=None, days: int = 7) -> DataFrame:
    """Expose the warehouse tables and the five request views as temporary views.

    Tables: ``client_ips``, ``paths``, ``referers``, ``user_agents``,
    ``autonomous_systems``, ``requests``, ``ingest_manifest``.  Views:
    ``reqs``, ``alltime_allreq``, ``alltime``, ``r`` (the week before
    ``as_of``) and ``recent_articles``.  Returns the ``r`` view.
    """
    for name in ("client_ips", "paths", "referers", "user_agents"):
        warehouse.dimension(name).createOrReplaceTempView(name)
    asns = warehouse.autonomous_systems()
    asns.createOrReplaceTempView("autonomous_systems")
    warehouse.requests().createOrReplaceTempView("requests")
    warehouse.manifest().createOrReplaceTempView("ingest_manifest")
    reqs = views.request_details(warehouse.resolved_requests(), asns)
    reqs.createOrReplaceTempView("reqs")
    allreq = views.exclude_probes(reqs)
    allreq.createOrReplaceTempView("alltime_allreq")
    alltime = views.exclude_spam(allreq)
    alltime.createOrReplaceTempView("alltime")
    r = views.recent_requests(alltime, as_of, days)
    r.createOrReplaceTempView("r")
    views.recent_articles(r).createOrReplaceTempView("recent_articles")
    return spark.table("r")
