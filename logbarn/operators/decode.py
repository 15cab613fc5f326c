"""Decode framed JSON values into typed log entries.

A valid entry is a JSON object without repeated keys that holds the fourteen
log fields with the right JSON types (``countryCode`` may be absent or
null).  Unknown keys are ignored and key names are case-sensitive.  Entries
in the layout that the log format writes are read by a regular expression, all
others from their parsed variant.  The column functions in
``logbarn.functions`` normalise the fields; an invalid entry keeps only its
lineage and an error naming the bad fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbarn.functions.addresses import with_canonical_ip
from logbarn.functions.metrics import observed
from logbarn.functions.numbers import (
    MAX_ASN, MAX_COUNTER, flag, microseconds_to_seconds, unsigned, whole_number, within, zero_or_one,
)
from logbarn.functions.times import with_start_time, with_time
from logbarn.functions.usual import LAYOUT, is_usual, unquoted, usual_fields
from logbarn.functions.values import JSON_NULL, JSON_STRING, as_boolean, as_integer, as_string, field, json_type

#: Decoded entry columns, in order, after the lineage columns.
ENTRY_COLUMNS = [
    "client_ip", "asn", "country_code", "requests", "ipv6", "http2", "url_path", "referer",
    "user_agent", "cache_state", "response_status", "response_bytes", "response_duration",
    "request_start_time",
]

#: The fourteen log keys.
LOG_KEYS = [
    "clientIP", "ispID", "countryCode", "requests", "isIPv6", "isH2", "urlPath", "httpReferer",
    "httpUA", "cacheState", "respStatus", "respTotalBytes", "timeElapsed", "reqStartTime",
]

#: Counter keys, their decoded column and largest accepted value.
COUNTER_KEYS = {
    "ispID": ("asn", MAX_ASN),
    "requests": ("requests", None),
    "respStatus": ("response_status", None),
    "respTotalBytes": ("response_bytes", None),
    "timeElapsed": ("time_elapsed_us", None),
}
#: Flag keys and their decoded column.
FLAG_KEYS = {"isIPv6": "ipv6", "isH2": "http2"}
#: Keys that must hold a JSON string, and their decoded column.
STRING_KEYS = {"urlPath": "url_path", "httpReferer": "referer", "httpUA": "user_agent", "cacheState": "cache_state"}


def _k(key: str) -> str:
    return f"_f_{key}"


def is_object(v: Column) -> Column:
    """True for a JSON object variant."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def with_fields(values: DataFrame, keys=LOG_KEYS, keep_unframed: bool = False) -> DataFrame:
    """Framed rows with ``json`` plus the parsed ``v`` and one variant column per key."""
    rows = values if keep_unframed else values.where(F.col("json").isNotNull())
    rows = rows.withColumn("v", F.try_parse_json("json"))
    if "error" in rows.columns:
        rows = rows.withColumnRenamed("error", "_frame_error")
    else:
        rows = rows.withColumn("_frame_error", F.lit(None).cast("string"))
    return rows.select("*", *[field(F.col("v"), key).alias(_k(key)) for key in keys])


def object_values(values: DataFrame, keys=LOG_KEYS) -> DataFrame:
    """Framed rows holding a JSON object, with parsed fields (see ``with_fields``).

    An object with a repeated key has no parsed form as a whole; only the
    fields that it holds once are read, and the repeated ones are null.
    """
    rows = with_fields(values, keys).where(F.ltrim("json").startswith("{"))
    apart = F.from_json("json", ", ".join(f"`{key}` variant" for key in keys))
    names = F.json_object_keys("json")
    once = {
        _k(key): F.when(F.col("v").isNotNull(), F.col(_k(key))).when(
            F.size(names) - F.size(F.array_remove(names, key)) == 1, apart[key]
        )
        for key in keys
    }
    return rows.withColumns(once)


def _counter(key: str) -> Column:
    col, maximum = COUNTER_KEYS[key]
    return unsigned(F.col(_k(key)), maximum) if maximum else unsigned(F.col(_k(key)))


def normalize_counters(values: DataFrame) -> DataFrame:
    """Per JSON object value: ``asn, requests, response_status, response_bytes, time_elapsed_us``."""
    objs = object_values(values, list(COUNTER_KEYS))
    return objs.select(
        "source_file", "entry_index", *[_counter(k).alias(c) for k, (c, _) in COUNTER_KEYS.items()]
    )


def normalize_flags(values: DataFrame) -> DataFrame:
    """Per JSON object value: ``ipv6`` from isIPv6 and ``http2`` from isH2."""
    objs = object_values(values, list(FLAG_KEYS))
    return objs.select("source_file", "entry_index", *[flag(F.col(_k(k))).alias(c) for k, c in FLAG_KEYS.items()])


def normalize_durations(values: DataFrame) -> DataFrame:
    """Per JSON object value: ``response_duration`` in seconds from microseconds."""
    objs = object_values(values, ["timeElapsed"])
    return objs.select(
        "source_file", "entry_index", microseconds_to_seconds(_counter("timeElapsed")).alias("response_duration")
    )


def normalize_start_times(values: DataFrame) -> DataFrame:
    """Per JSON object value: ``request_start_time`` as whole UTC seconds."""
    objs = object_values(values, ["reqStartTime"])
    objs = with_start_time(objs, _k("reqStartTime"), "request_start_time")
    return observed(objs.select("source_file", "entry_index", "request_start_time"), "start_times")


def normalize_client_ips(values: DataFrame) -> DataFrame:
    """Per JSON object value: canonical ``client_ip`` and its ``ipv4`` or ``ipv6_address`` copy."""
    objs = object_values(values, ["clientIP"]).withColumn("_ip_text", as_string(F.col(_k("clientIP"))))
    objs = with_canonical_ip(objs, "_ip_text", "client_ip")
    family_v6 = F.instr(F.col("client_ip"), ":") > 0
    out = objs.select(
        "source_file",
        "entry_index",
        "client_ip",
        F.when(~family_v6, F.col("client_ip")).alias("ipv4"),
        F.when(family_v6, F.col("client_ip")).alias("ipv6_address"),
    )
    return observed(out, "client_ips")


def _read(usual: DataFrame) -> DataFrame:
    """The fields of entries in the usual layout, as ``_parsed`` gives them."""
    rows = usual.select("source_file", "entry_index", usual_fields(F.col("json")).alias("_fields"))
    rows = rows.select("source_file", "entry_index", *[F.col("_fields")[i].alias(_k(key)) for i, key in enumerate(LAYOUT)])
    rows = with_canonical_ip(rows, _k("clientIP"), "client_ip")
    time = F.col(_k("reqStartTime"))
    rows = with_time(rows, unquoted(time), F.when(~time.startswith('"'), time.cast("bigint")), "request_start_time")
    return rows.select(
        "source_file",
        "entry_index",
        F.lit(True).alias("framed"),
        F.lit(None).cast("string").alias("_frame_error"),
        F.lit(True).alias("_parsed"),
        F.lit(True).alias("_object"),
        "client_ip",
        "request_start_time",
        *[within(F.col(_k(k)).cast("bigint"), maximum or MAX_COUNTER).alias(c) for k, (c, maximum) in COUNTER_KEYS.items()],
        *[F.col(_k(k)).isin("1", "true").alias(c) for k, c in FLAG_KEYS.items()],
        *[F.col(_k(k)).alias(c) for k, c in STRING_KEYS.items()],
        unquoted(F.col(_k("countryCode"))).alias("country_code"),
        F.lit(True).alias("_country_ok"),
    )


def _parsed(values: DataFrame, keep_unframed: bool) -> DataFrame:
    """The fields of any framed values, null where they are missing or have a wrong type."""
    rows = with_fields(values, keep_unframed=keep_unframed).withColumn("_ip_text", as_string(F.col(_k("clientIP"))))
    rows = with_canonical_ip(rows, "_ip_text", "client_ip")
    rows = with_start_time(rows, _k("reqStartTime"), "request_start_time")
    # Type, plain value and number of a field are columns of their own: each is read several times.
    numbers = [*COUNTER_KEYS, *FLAG_KEYS]
    rows = rows.withColumns({f"_t_{k}": json_type(F.col(_k(k))) for k in [*numbers, *STRING_KEYS, "countryCode"]})
    rows = rows.withColumns({f"_s_{k}": as_string(F.col(_k(k)), F.col(f"_t_{k}")) for k in numbers})
    rows = rows.withColumns(
        {f"_n_{k}": whole_number(F.col(f"_s_{k}"), as_integer(F.col(_k(k)), F.col(f"_t_{k}"))) for k in numbers}
    )
    country, country_type = F.col(_k("countryCode")), F.col("_t_countryCode")
    return rows.select(
        "source_file",
        "entry_index",
        F.col("json").isNotNull().alias("framed"),
        "_frame_error",
        F.col("v").isNotNull().alias("_parsed"),
        is_object(F.col("v")).alias("_object"),
        "client_ip",
        "request_start_time",
        *[within(F.col(f"_n_{k}"), maximum or MAX_COUNTER).alias(c) for k, (c, maximum) in COUNTER_KEYS.items()],
        *[F.coalesce(as_boolean(F.col(_k(k)), F.col(f"_t_{k}")), zero_or_one(within(F.col(f"_n_{k}")))).alias(c)
          for k, c in FLAG_KEYS.items()],
        *[as_string(F.col(_k(k)), F.col(f"_t_{k}")).alias(c) for k, c in STRING_KEYS.items()],
        F.when(country_type == JSON_STRING, F.try_variant_get(country, "$", "string")).alias("country_code"),
        (country_type.isNull() | country_type.isin(JSON_NULL, JSON_STRING)).alias("_country_ok"),
    )


def parse_log_records(values: DataFrame, keep_unframed: bool = False) -> DataFrame:
    """Decode every framed JSON value into a typed entry or an invalid row.

    Input: framed values (``source_file, entry_index, json``).  Output: one row per value with ``valid``, the
    fourteen decoded columns (null when invalid) and ``error``.  Rows without
    ``json`` (unframable positions, unreadable objects) are skipped, or with
    ``keep_unframed`` kept as invalid rows with the framer's error; a
    ``framed`` column then tells the two kinds apart.  A boolean column ``usual``
    spares finding out again which entries are in the usual layout.
    """
    usual = F.col("usual") if "usual" in values.columns else is_usual(F.col("json"))
    parsed = _parsed(values.where(~F.coalesce(usual, F.lit(False))), keep_unframed)
    rows = _read(values.where(usual)).unionByName(parsed)
    required = {
        "clientIP": "client_ip",
        **{k: c for k, (c, _) in COUNTER_KEYS.items()},
        **FLAG_KEYS,
        **STRING_KEYS,
        "reqStartTime": "request_start_time",
    }
    bad_fields = F.concat_ws(
        ", ",
        *[F.when(F.col(c).isNull(), F.lit(k)) for k, c in required.items()],
        F.when(~F.col("_country_ok"), F.lit("countryCode")),
    )
    error = (
        F.when(~F.col("framed"), F.coalesce(F.col("_frame_error"), F.lit("unframable text")))
        .when(~F.col("_parsed"), F.lit("not valid JSON, or an object with a repeated key"))
        .when(~F.col("_object"), F.lit("not a JSON object"))
        .when(bad_fields != "", F.concat(F.lit("missing or invalid: "), bad_fields))
    )
    rows = rows.withColumn("error", error).withColumn("valid", F.col("error").isNull())
    keep = F.col("valid")
    out = [
        F.when(keep, microseconds_to_seconds(F.col("time_elapsed_us"))).alias(c)
        if c == "response_duration"
        else F.when(keep, F.col(c)).alias(c)
        for c in ENTRY_COLUMNS
    ]
    extra = ["framed"] if keep_unframed else []
    decoded = rows.select("source_file", "entry_index", "valid", *out, "error", *extra)
    return observed(decoded, "log_records", F.sum(F.col("valid").cast("int")).alias("valid"))
