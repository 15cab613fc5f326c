"""Request start times: epoch seconds, RFC 2822 or RFC 3339, to UTC seconds.

Every form is recognised with an anchored regular expression whose groups are
captured in one pass, its fields are assembled with ``try_make_timestamp`` and
the zone offset is applied in epoch seconds, so any malformed or out-of-range
value becomes null instead of raising under ANSI mode.  The fraction of a
second is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbarn.functions.values import as_integer, as_string

#: Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC; times
#: outside (such as epoch milliseconds sent by mistake) are rejected.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799

#: RFC 2822 date-time: optional weekday, day, month name, year of two or more
#: digits, hour and minute with optional seconds, then a zone.  Names ignore
#: case; white space between fields may vary, as the RFC's obsolete syntax
#: allows.
RFC2822 = (
    r"(?i)\A\s*(?:(mon|tue|wed|thu|fri|sat|sun)\s*,\s*)?"
    r"([0-9]{1,2})\s+(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\s+([0-9]{2,})\s+"
    r"([0-9]{2})\s*:\s*([0-9]{2})(?:\s*:\s*([0-9]{2}))?\s+"
    r"([+-][0-9]{4}|ut|gmt|est|edt|cst|cdt|mst|mdt|pst|pdt|[a-ik-z])\s*\z"
)

#: RFC 3339 date-time: 'T' or 't', optional fraction, and 'Z', 'z' or a
#: numeric offset, which is required.
RFC3339 = (
    r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})[Tt]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?"
    r"([Zz]|[+-][0-9]{2}:[0-9]{2})\z"
)

#: A signed decimal integer string, read as epoch seconds.
EPOCH_TEXT = r"\A[+-]?[0-9]+\z"

#: RFC 2822 zone names with their fixed offsets in hours (RFC 2822 section
#: 4.3).  Single military letters count as +0000, as that section advises.
ZONE_HOURS = {
    "ut": 0, "gmt": 0,
    "est": -5, "edt": -4,
    "cst": -6, "cdt": -5,
    "mst": -7, "mdt": -6,
    "pst": -8, "pdt": -7,
}

#: Weekday names in the order of Spark's ``dayofweek`` (1 = Sunday).
WEEKDAYS = "sunmontuewedthufrisat"
#: Month names in calendar order.
MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"

_SEP = "\u0001"


def _groups(text: Column, pattern: str, n: int) -> Column:
    """All ``n`` groups of an anchored pattern as an array, in one regex pass; null if no match."""
    template = _SEP.join(f"${i}" for i in range(1, n + 1))
    return F.when(text.rlike(pattern), F.split(F.regexp_replace(text, pattern, template), _SEP, -1))


def _epoch_of(y, mo, d, h, mi, s) -> Column:
    valid = (h <= 23) & (mi <= 59) & (s <= 59)
    ts = F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC"))
    return F.when(valid, F.unix_seconds(ts))


def _rfc2822_epoch(g: Column) -> Column:
    def part(i):
        return F.try_element_at(g, F.lit(i))

    weekday, day, month, year_text = part(1), part(2), F.lower(part(3)), part(4)
    hour, minute, second_text, zone = part(5), part(6), part(7), F.lower(part(8))
    year = year_text.try_cast("int")
    year = (
        F.when(F.length(year_text) == 2, F.when(year < 50, year + 2000).otherwise(year + 1900))
        .when(F.length(year_text) == 3, year + 1900)
        .otherwise(year)
    )
    month_no = ((F.instr(F.lit(MONTHS), month) + 2) / 3).cast("int")
    second = F.when(second_text == "", F.lit(0)).otherwise(second_text.cast("int"))
    numeric = zone.rlike(r"\A[+-][0-9]{4}\z")
    off_h = F.substring(zone, 2, 2).cast("int")
    off_m = F.substring(zone, 4, 2).cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    named = F.when(F.length(zone) == 1, F.lit(0))
    for name, hours in ZONE_HOURS.items():
        named = named.when(zone == name, F.lit(hours * 3600))
    offset = F.when(numeric, F.when((off_h <= 23) & (off_m <= 59), sign * (off_h * 3600 + off_m * 60))).otherwise(
        named
    )
    local = _epoch_of(year, month_no, day.cast("int"), hour.cast("int"), minute.cast("int"), second)
    weekday_no = ((F.instr(F.lit(WEEKDAYS), F.lower(weekday)) + 2) / 3).cast("int")
    weekday_ok = (weekday == "") | (F.dayofweek(F.to_date(F.timestamp_seconds(local))) == weekday_no)
    return F.when(weekday_ok, local - offset)


def _rfc3339_epoch(g: Column) -> Column:
    zone = F.upper(F.try_element_at(g, F.lit(7)))
    off_h = F.substring(zone, 2, 2).cast("int")
    off_m = F.substring(zone, 5, 2).cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(zone == "Z", F.lit(0)).when((off_h <= 23) & (off_m <= 59), sign * (off_h * 3600 + off_m * 60))
    local = _epoch_of(*(F.try_element_at(g, F.lit(i)).cast("int") for i in range(1, 7)))
    return local - offset


def with_start_time(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: the ``reqStartTime`` variant column ``src`` as a UTC timestamp, or null.

    A JSON integer is epoch seconds.  A string is tried as RFC 2822, then RFC
    3339, then as a decimal integer of epoch seconds.
    """
    return with_time(df, as_string(F.col(src)), as_integer(F.col(src)), out)


def with_time(df: DataFrame, text: Column, integer: Column, out: str) -> DataFrame:
    """Add ``out``: the start time given as a string or as an integer (the other is null), or null."""
    df = df.withColumn("_st_text", text).withColumn("_st_int", integer)
    text = F.col("_st_text")
    df = df.withColumn("_st_2822", _groups(text, RFC2822, 8)).withColumn("_st_3339", _groups(text, RFC3339, 7))
    epoch_text = F.when(text.rlike(EPOCH_TEXT), text.try_cast("bigint"))
    df = df.withColumn(
        "_st_epoch",
        F.coalesce(
            F.col("_st_int"),
            F.when(F.col("_st_2822").isNotNull(), _rfc2822_epoch(F.col("_st_2822"))),
            F.when(F.col("_st_3339").isNotNull(), _rfc3339_epoch(F.col("_st_3339"))),
            epoch_text,
        ),
    )
    epoch = F.col("_st_epoch")
    in_range = (epoch >= F.lit(MIN_EPOCH)) & (epoch <= F.lit(MAX_EPOCH))
    df = df.withColumn(out, F.when(in_range, F.timestamp_seconds(epoch)))
    return df.drop("_st_text", "_st_int", "_st_2822", "_st_3339", "_st_epoch")
