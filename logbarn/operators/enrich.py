"""Name client networks from landed registry responses and droplist snapshots.

Networks with a null name are pending.  Each pending network takes the name
found in its latest registry response; networks still unresolved fall back
to the latest droplist snapshot, which also marks them as droplisted.  A name
once set is never replaced, and an empty-string name counts as a name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

#: Mark given to networks named from the droplist.
DROPLIST_MARK = "spamhaus"
#: Largest network number (32-bit unsigned).
MAX_ASN = 4294967295


def pending_asns(asns: DataFrame) -> DataFrame:
    """Networks that still need a lookup: ``asn`` where ``name`` is null."""
    return asns.where(F.col("name").isNull()).select("asn").distinct()


def response_names(responses: DataFrame) -> DataFrame:
    """The name each registry response yields: ``asn, fetched_at, name`` (null if none).

    A response yields a name when its status is 2xx and its body is a JSON
    object holding ``meta`` and ``data``, a list of objects whose values are
    all strings.  The name is the value of the first map, in list order, that
    has the network number in decimal as a key.
    """
    body = F.try_parse_json(F.col("body"))
    r = responses.select("asn", "fetched_at", "http_status", body.alias("v"))
    data = F.try_variant_get(F.col("v"), "$.data", "array<variant>")
    r = r.withColumn("_maps", F.transform(data, lambda e: F.try_variant_get(e, "$", "map<string,variant>")))
    maps = F.col("_maps")
    well_formed = (
        (F.col("http_status") >= 200)
        & (F.col("http_status") <= 299)
        & F.schema_of_variant(F.col("v")).startswith("OBJECT")
        & F.try_variant_get(F.col("v"), "$.meta", "variant").isNotNull()
        & maps.isNotNull()
        & F.forall(
            maps,
            lambda m: m.isNotNull() & F.forall(F.map_values(m), lambda x: F.schema_of_variant(x) == "STRING"),
        )
    )
    key = F.col("asn").cast("string")
    found = F.filter(
        F.transform(maps, lambda m: F.try_variant_get(F.try_element_at(m, key), "$", "string")), lambda x: x.isNotNull()
    )
    return r.select("asn", "fetched_at", F.when(well_formed, F.try_element_at(found, F.lit(1))).alias("name"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """Each network's responses with the greatest ``fetched_at``."""
    latest = responses.groupBy("asn").agg(F.max("fetched_at").alias("fetched_at"))
    return responses.join(latest, ["asn", "fetched_at"], "left_semi")


def registry_names(pending: DataFrame, responses: DataFrame) -> DataFrame:
    """``asn, name`` per pending network from its latest responses (smallest if they differ)."""
    names = response_names(latest_responses(responses)).groupBy("asn").agg(F.min("name").alias("found"))
    return pending.select("asn").join(names, "asn", "left").select("asn", F.col("found").alias("name"))


def apply_registry_names(asns: DataFrame, names: DataFrame) -> DataFrame:
    """Set the names found on networks without one; droplist marks stay as they are."""
    found = names.where(F.col("name").isNotNull()).select("asn", F.col("name").alias("_found"))
    return asns.join(found, "asn", "left").select(
        "asn", F.coalesce(F.col("name"), F.col("_found")).alias("name"), "droplist"
    )


def _record_kinds(records: DataFrame) -> DataFrame:
    v = F.try_parse_json(F.col("json"))
    r = records.select("fetched_at", "entry_index", "json", v.alias("v"))
    is_obj = F.coalesce(F.schema_of_variant(F.col("v")).startswith("OBJECT"), F.lit(False))
    asn_v = F.try_variant_get(F.col("v"), "$.asn", "variant")
    name_v = F.try_variant_get(F.col("v"), "$.asname", "variant")
    copyright_v = F.try_variant_get(F.col("v"), "$.copyright", "variant")
    asn = F.when(F.schema_of_variant(asn_v) == "BIGINT", F.try_variant_get(asn_v, "$", "bigint"))
    entry = is_obj & (asn >= 0) & (asn <= F.lit(MAX_ASN)) & (F.schema_of_variant(name_v) == "STRING")
    meta = is_obj & (F.schema_of_variant(copyright_v) == "STRING")
    return r.select(
        "fetched_at",
        "entry_index",
        F.when(entry, asn).alias("asn"),
        F.when(entry, F.try_variant_get(name_v, "$", "string")).alias("asname"),
        F.when(~F.coalesce(entry, F.lit(False)) & F.coalesce(meta, F.lit(False)),
               F.try_variant_get(copyright_v, "$", "string")).alias("copyright"),
        (~F.coalesce(entry, F.lit(False)) & ~F.coalesce(meta, F.lit(False))).alias("bad"),
    )


def snapshot_quality(records: DataFrame) -> DataFrame:
    """Per snapshot: ``fetched_at, bad_records, copyright`` (a failed snapshot has bad records)."""
    return (
        _record_kinds(records)
        .groupBy("fetched_at")
        .agg(F.sum(F.col("bad").cast("int")).alias("bad_records"), F.max("copyright").alias("copyright"))
    )


def droplist_entries_by_snapshot(records: DataFrame) -> DataFrame:
    """``fetched_at, asn, asname`` of every snapshot that decodes; last entry per network wins."""
    kinds = _record_kinds(records.dropDuplicates(["fetched_at", "entry_index"]))
    ok = kinds.groupBy("fetched_at").agg(F.max(F.col("bad").cast("int")).alias("_bad")).where(F.col("_bad") == 0)
    entries = kinds.where(F.col("asn").isNotNull()).join(ok.select("fetched_at"), "fetched_at", "left_semi")
    return entries.groupBy("fetched_at", "asn").agg(F.max_by("asname", "entry_index").alias("asname"))


def latest_snapshot(records: DataFrame) -> DataFrame:
    """The records of the latest snapshot."""
    last = records.agg(F.max("fetched_at").alias("fetched_at"))
    return records.join(last, "fetched_at", "left_semi")


def droplist_entries(records: DataFrame, fetched_at=None) -> DataFrame:
    """``asn, asname`` of one snapshot (default the latest); none if a record is malformed."""
    snap = latest_snapshot(records) if fetched_at is None else records.where(F.col("fetched_at") == F.lit(fetched_at))
    return droplist_entries_by_snapshot(snap).select("asn", "asname")


def log_droplist_attribution(records: DataFrame) -> None:
    """Log the latest snapshot's copyright notice, or that it failed to decode."""
    row = snapshot_quality(latest_snapshot(records)).first()
    if row is None:
        log.warning("droplist: no snapshot available")
    elif row["bad_records"]:
        log.warning("droplist snapshot %s failed to decode (%d bad records)", row["fetched_at"], row["bad_records"])
    else:
        # a warning, because the notice has to be shown and lower levels are hidden by default
        log.warning("Using droplist data: %s", row["copyright"])


def apply_droplist(asns: DataFrame, unresolved: DataFrame, entries: DataFrame) -> DataFrame:
    """Name unresolved networks from droplist entries and mark them droplisted."""
    hits = entries.join(unresolved.select("asn"), "asn", "left_semi").select("asn", F.col("asname").alias("_dl"))
    return asns.join(hits, "asn", "left").select(
        "asn",
        F.when(F.col("_dl").isNotNull(), F.col("_dl")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("_dl").isNotNull(), F.lit(DROPLIST_MARK)).otherwise(F.col("droplist")).alias("droplist"),
    )


def enrich_asns(asns: DataFrame, responses: DataFrame, droplist_records: DataFrame) -> DataFrame:
    """One naming round: registry names, then the latest droplist for the rest."""
    pending = pending_asns(asns)
    names = registry_names(pending, responses)
    named = apply_registry_names(asns, names)
    unresolved = names.where(F.col("name").isNull()).select("asn")
    return apply_droplist(named, unresolved, droplist_entries(droplist_records))


def enrich_asns_rounds(asns: DataFrame, responses: DataFrame, droplist_records: DataFrame) -> DataFrame:
    """Replay naming over every lookup round (UTC date) in time order.

    In each round a pending network takes its name from that round's latest
    registry responses, else from that round's droplist snapshot if it
    decodes.  Because a named network never changes and a round only looks
    at each network's own rows, a network is named in the first round that
    offers it a name, preferring the registry; this is computed for all
    rounds at once with one aggregation instead of a loop.  ``round_named``
    is the date of that round, null for networks named at the start or never.
    """
    by_day = responses.withColumn("round", F.to_date("fetched_at"))
    last_in_round = by_day.groupBy("asn", "round").agg(F.max("fetched_at").alias("fetched_at"))
    reg = (
        response_names(by_day.join(last_in_round, ["asn", "round", "fetched_at"], "left_semi"))
        .withColumn("round", F.to_date("fetched_at"))
        .groupBy("asn", "round")
        .agg(F.min("name").alias("name"))
        .where(F.col("name").isNotNull())
        .select("asn", "round", "name", F.lit(0).alias("pref"), F.lit(None).cast("string").alias("mark"))
    )
    snaps = droplist_records.withColumn("round", F.to_date("fetched_at"))
    last_snap = snaps.groupBy("round").agg(F.max("fetched_at").alias("fetched_at"))
    drop = (
        droplist_entries_by_snapshot(snaps.join(last_snap, ["round", "fetched_at"], "left_semi").drop("round"))
        .select("asn", F.to_date("fetched_at").alias("round"), F.col("asname").alias("name"),
                F.lit(1).alias("pref"), F.lit(DROPLIST_MARK).alias("mark"))
    )
    pending = pending_asns(asns)
    offers = reg.unionByName(drop).join(pending, "asn", "left_semi")
    first = offers.groupBy("asn").agg(
        F.min_by(F.struct("round", "name", "mark"), F.struct("round", "pref")).alias("o")
    )
    return asns.join(first, "asn", "left").select(
        "asn",
        F.coalesce(F.col("name"), F.col("o.name")).alias("name"),
        F.when(F.col("name").isNull() & F.col("o").isNotNull(), F.col("o.mark")).otherwise(F.col("droplist")).alias(
            "droplist"
        ),
        F.when(F.col("name").isNull(), F.col("o.round")).alias("round_named"),
    )
