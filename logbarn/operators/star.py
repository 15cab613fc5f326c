"""Star-schema rows: dictionary dimensions, the network table and facts.

Dimension ids are ``xxhash64`` of the value, so a value gets the same id in
every batch and on every executor without a global sequence, and the fact
table can be built in the same pass as the dimensions with no lookup join.
Upserts add only values not already present (``left_anti``), so ids already
given never change.  ``check_unique_ids`` guards against the rare hash
collision: a load must fail rather than give one id two values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Dimension name -> (entry column, stored value column).
DIMENSIONS = {
    "client_ips": ("client_ip", "client_ip"),
    "paths": ("url_path", "path"),
    "referers": ("referer", "referer"),
    "user_agents": ("user_agent", "user_agent"),
}


def value_id(value: Column) -> Column:
    """Id of a dimension value: a 64-bit hash of its exact text."""
    return F.xxhash64(value)


def fact_id(source_file: Column, entry_index: Column) -> Column:
    """Id of a fact row: a 64-bit hash of its lineage pair."""
    return F.xxhash64(source_file, entry_index)


def _new_values(existing: DataFrame | None, entries: DataFrame, entry_col: str, value_col: str) -> DataFrame:
    values = entries.select(F.col(entry_col).alias(value_col)).where(F.col(value_col).isNotNull()).distinct()
    if existing is not None:
        values = values.join(existing.select(value_col), value_col, "left_anti")
    return values.withColumn("id", value_id(F.col(value_col)))


def upsert_dimension(existing: DataFrame | None, entries: DataFrame, entry_col: str, value_col: str) -> DataFrame:
    """``existing`` plus one ``(value_col, id)`` row per unseen value of ``entry_col``."""
    new = _new_values(existing, entries, entry_col, value_col)
    if existing is None:
        return new.select(value_col, "id")
    return existing.select(value_col, "id").unionByName(new.select(value_col, "id"))


def upsert_client_ips(existing: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Address dimension ``client_ip, id, ipv4, ipv6``: unseen canonical addresses added."""
    base = None if existing is None else existing.select("client_ip", "id")
    dim = upsert_dimension(base, entries, "client_ip", "client_ip")
    v6 = F.instr(F.col("client_ip"), ":") > 0
    return dim.select(
        "client_ip",
        "id",
        F.when(~v6, F.col("client_ip")).alias("ipv4"),
        F.when(v6, F.col("client_ip")).alias("ipv6"),
    )


def upsert_paths(existing: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Path dimension ``path, id``: unseen URL paths (exact text) added."""
    return upsert_dimension(existing, entries, "url_path", "path")


def upsert_referers(existing: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Referer dimension ``referer, id``: unseen referers added, the empty string included."""
    return upsert_dimension(existing, entries, "referer", "referer")


def upsert_user_agents(existing: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Agent dimension ``user_agent, id``: unseen user agents added, the empty string included."""
    return upsert_dimension(existing, entries, "user_agent", "user_agent")


def new_dimension_rows(existing: DataFrame | None, entries: DataFrame, name: str) -> DataFrame:
    """Only the rows a batch adds to dimension ``name`` (see ``DIMENSIONS``)."""
    entry_col, value_col = DIMENSIONS[name]
    new = _new_values(existing, entries, entry_col, value_col)
    if name == "client_ips":
        v6 = F.instr(F.col("client_ip"), ":") > 0
        return new.select(
            "client_ip", "id", F.when(~v6, F.col("client_ip")).alias("ipv4"), F.when(v6, F.col("client_ip")).alias("ipv6")
        )
    return new.select(value_col, "id")


def check_unique_ids(dim: DataFrame, value_col: str) -> DataFrame:
    """Ids held by more than one value (empty for a sound dimension)."""
    return dim.groupBy("id").agg(F.countDistinct(value_col).alias("values")).where(F.col("values") > 1)


def seed_asns(existing: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Network table ``asn, name, droplist``: unseen networks added with no name.

    Known rows keep their name (an empty-string name included) and droplist.
    A network listed twice in ``existing`` keeps one row.
    """
    seen = entries.select("asn").where(F.col("asn").isNotNull()).distinct()
    if existing is None:
        return seen.select("asn", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("droplist"))
    known = existing.groupBy("asn").agg(F.max("name").alias("name"), F.max("droplist").alias("droplist"))
    new = seen.join(known.select("asn"), "asn", "left_anti")
    return known.unionByName(
        new.select("asn", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("droplist"))
    )


#: Stored fact columns, in order.
FACT_COLUMNS = [
    "id", "source_file", "entry_index", "client_ip", "asn", "country_code", "requests", "ipv6", "http2",
    "cache_state", "response_status", "response_bytes", "response_duration", "request_start_time",
    "url_path", "referer", "user_agent", "date",
]


def build_requests(entries: DataFrame) -> DataFrame:
    """Stored fact rows: one per accepted entry, text values replaced by dimension ids.

    Identical entries stay separate rows; ``(source_file, entry_index)`` is the
    natural key and ``id`` its hash.  ``date`` (UTC date of the request) is the
    partition column.
    """
    return entries.select(
        fact_id(F.col("source_file"), F.col("entry_index")).alias("id"),
        "source_file",
        "entry_index",
        value_id(F.col("client_ip")).alias("client_ip"),
        "asn",
        "country_code",
        "requests",
        "ipv6",
        "http2",
        "cache_state",
        "response_status",
        "response_bytes",
        "response_duration",
        "request_start_time",
        value_id(F.col("url_path")).alias("url_path"),
        value_id(F.col("referer")).alias("referer"),
        value_id(F.col("user_agent")).alias("user_agent"),
        F.to_date("request_start_time").alias("date"),
    )


#: Fact columns with dimension values resolved to text.
RESOLVED_COLUMNS = [
    "source_file", "entry_index", "client_ip", "asn", "country_code", "requests", "ipv6", "http2",
    "cache_state", "response_status", "response_bytes", "response_duration", "request_start_time",
    "url_path", "referer", "user_agent",
]


def resolved_requests(entries: DataFrame) -> DataFrame:
    """Fact rows with their text values, straight from accepted entries."""
    return entries.select(*RESOLVED_COLUMNS)


def resolve_requests(
    requests: DataFrame, client_ips: DataFrame, paths: DataFrame, referers: DataFrame, user_agents: DataFrame
) -> DataFrame:
    """Stored facts joined back to their four dimensions (ids to text).

    The partition column ``date`` is carried along, so that a later filter on it skips folders.
    """
    out = requests
    for dim, fact_col, value_col in (
        (client_ips, "client_ip", "client_ip"),
        (paths, "url_path", "path"),
        (referers, "referer", "referer"),
        (user_agents, "user_agent", "user_agent"),
    ):
        d = dim.select(F.col("id").alias(f"_{fact_col}_id"), F.col(value_col).alias(f"_{fact_col}_text"))
        out = out.join(d, out[fact_col] == d[f"_{fact_col}_id"], "left").drop(fact_col, f"_{fact_col}_id")
        out = out.withColumnRenamed(f"_{fact_col}_text", fact_col)
    return out.select(*RESOLVED_COLUMNS, "date")
