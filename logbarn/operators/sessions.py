"""Visits: a client's requests split wherever it is silent for over 30 minutes.

A plain window over each client's requests would put all rows of one client
in one task, and a single scanning client can send a large share of all
traffic.  Sessions are therefore built in two levels:

1. Rows are bucketed by client and fixed time slice (15 minutes); inside a
   bucket a window finds local sessions.  A bucket holds at most one client's
   rows for one slice.
2. Local sessions (few per bucket) are ordered per client and stitched: a
   local session continues the previous one when the gap is at most the
   timeout.  A client has at most a bounded number of local sessions per
   slice, so this window stays small.

Distinct pages are then counted per final session from the deduplicated
(local session, path) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Silence, in seconds, that ends a visit (a gap of exactly this stays inside).
SESSION_GAP_SECONDS = 1800
#: Width of the time slices used to spread one client's rows over tasks.
SLICE_SECONDS = 900


def client_sessions(rows: DataFrame, gap: int = SESSION_GAP_SECONDS, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``client_ip, session_start, session_end, requests, pages`` per visit."""
    base = rows.where(F.col("client_ip").isNotNull() & F.col("time").isNotNull()).select(
        "client_ip", "time", "url_path", (F.unix_seconds("time") / slice_seconds).cast("bigint").alias("slice")
    )
    in_slice = Window.partitionBy("client_ip", "slice").orderBy("time")
    prev = F.lag("time").over(in_slice)
    starts = base.withColumn(
        "_new", F.when(prev.isNull() | ((F.unix_micros("time") - F.unix_micros(prev)) > gap * 1_000_000), 1).otherwise(0)
    )
    local = starts.withColumn("local", F.sum("_new").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))

    parts = local.groupBy("client_ip", "slice", "local").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("requests")
    )
    per_client = Window.partitionBy("client_ip").orderBy("first", "slice", "local")
    prev_last = F.lag("last").over(per_client)
    stitched = parts.withColumn(
        "_begins",
        prev_last.isNull() | ((F.unix_micros("first") - F.unix_micros(prev_last)) > gap * 1_000_000),
    ).withColumn(
        "session_start",
        F.max(F.when(F.col("_begins"), F.col("first"))).over(per_client.rowsBetween(Window.unboundedPreceding, 0)),
    )
    sessions = stitched.groupBy("client_ip", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("requests").cast("bigint").alias("requests")
    )
    pages = (
        local.select("client_ip", "slice", "local", "url_path")
        .distinct()
        .join(stitched.select("client_ip", "slice", "local", "session_start"), ["client_ip", "slice", "local"])
        .groupBy("client_ip", "session_start")
        .agg(F.countDistinct("url_path").alias("pages"))
    )
    return sessions.join(pages, ["client_ip", "session_start"], "left").select(
        "client_ip", "session_start", "session_end", "requests", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages")
    )
