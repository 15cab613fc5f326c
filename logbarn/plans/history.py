"""Import the history kept in a relational database, exported as tables, into the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbarn.operators import star
from logbarn.plans.decoded import DecodedBucket, materialize
from logbarn.plans.warehouse import Warehouse

#: What the manifest and the facts name as the source of imported rows.
OLD_DATABASE = "old database"


@dataclass(frozen=True)
class OldTables:
    """The database's tables; ``requests`` names rows of the first four by their integer ``id``.

    ``client_ips`` has the columns id, ipv4 and ipv6, one of them null; the
    next three have id and the value; ``autonomous_systems`` has asn, name and
    droplist.  In ``requests``, flags are 0 or 1, and response_status,
    response_duration (seconds) and request_start_time (UTC) are text.
    """

    client_ips: DataFrame
    paths: DataFrame
    referers: DataFrame
    user_agents: DataFrame
    requests: DataFrame
    autonomous_systems: DataFrame


def start_time(text: Column) -> Column:
    """The UTC time of '2024-03-05 14:15:00', or of a text with a T or an offset."""
    return F.when(text.rlike(r"(Z|[+-]\d\d:\d\d)$"), text).otherwise(F.concat(text, F.lit("Z"))).cast("timestamp")


def old_entries(old: OldTables, source: str = OLD_DATABASE) -> DataFrame:
    """The old requests with their text values, typed like decoded entries; ``entry_index`` is the old id.

    Nulls stay null.  A status, duration or time that can't be converted stops the import.
    """
    rows = old.requests
    addresses = old.client_ips.select("id", F.coalesce("ipv4", "ipv6").alias("client_ip"))
    for dim, key, value in (
        (addresses, "client_ip", "client_ip"), (old.paths, "url_path", "path"),
        (old.referers, "referer", "referer"), (old.user_agents, "user_agent", "user_agent"),
    ):
        named = dim.select(F.col("id").alias("_id"), F.col(value).alias("_value"))
        rows = rows.join(named, rows[key] == named["_id"], "left").drop(key, "_id").withColumnRenamed("_value", key)
    typed = {
        "source_file": F.lit(source),
        "entry_index": F.col("id").cast("bigint"),
        **{name: F.col(name).cast("bigint") for name in ("asn", "requests", "response_status", "response_bytes")},
        **{name: F.col(name) != 0 for name in ("ipv6", "http2")},
        "response_duration": F.col("response_duration").cast("double"),
        "request_start_time": start_time(F.col("request_start_time")),
    }
    return rows.withColumns(typed).select(*star.RESOLVED_COLUMNS)


def import_old_tables(warehouse: Warehouse, old: OldTables, source: str = OLD_DATABASE) -> int:
    """Load the old requests as one batch and return their number; 0 if the manifest names ``source`` already.

    Dimension values get the ids that all other loads give them.  Network names
    and droplist marks are kept; where the warehouse has its own, these stay.
    """
    if not warehouse.manifest().where(F.col("source_file") == source).isEmpty():
        return 0
    entries = materialize(old_entries(old, source))
    count = entries.count()
    if warehouse.has_asns():
        ours = warehouse.autonomous_systems()
        theirs = old.autonomous_systems.select("asn", F.col("name").alias("_name"), F.col("droplist").alias("_droplist"))
        both = ours.join(theirs, "asn", "full")
        warehouse.write_asns(both.select(
            "asn", F.coalesce("name", "_name").alias("name"), F.coalesce("droplist", "_droplist").alias("droplist")
        ))
    status = warehouse.spark.createDataFrame(
        [(source, True, count, None, None)],
        "source_file string, accepted boolean, entries bigint, first_bad_index bigint, error string",
    )
    decoded = DecodedBucket(status.select("source_file"), entries.limit(0), entries, status, entries)
    warehouse.commit_batch(warehouse.next_batch_id(), decoded, old.autonomous_systems)
    return count
