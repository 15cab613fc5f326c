"""Counters and flags that arrive as JSON numbers, digit strings or booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logbarn.functions.values import (
    UNSIGNED_TEXT,
    as_boolean,
    as_integer,
    as_string,
)

#: Largest network number (32-bit unsigned).
MAX_ASN = 4294967295
#: Largest value of any other counter (signed 64-bit).
MAX_COUNTER = 9223372036854775807


def whole_number(text: Column, integer: Column) -> Column:
    """``integer``, or else the value of an unsigned digit string."""
    return F.coalesce(integer, F.when(text.rlike(UNSIGNED_TEXT), text.try_cast("bigint")))


def within(value: Column, maximum: int = MAX_COUNTER) -> Column:
    """``value`` if it is not negative and not above ``maximum``; else null."""
    return F.when((value >= 0) & (value <= F.lit(maximum)), value)


def unsigned(sub: Column, maximum: int = MAX_COUNTER) -> Column:
    """An unsigned integer from a JSON integer or an unsigned digit string.

    Accepts ``12``, ``"12"``, ``"+12"`` and ``"012"``; gives null for negative
    numbers, fractions, exponents, booleans, padded or empty strings, JSON
    null, an absent key and values above ``maximum``.
    """
    return within(whole_number(as_string(sub), as_integer(sub)), maximum)


def zero_or_one(number: Column) -> Column:
    """False for 0, true for 1, null for any other number."""
    return F.when(number == 0, F.lit(False)).when(number == 1, F.lit(True))


def flag(sub: Column) -> Column:
    """A boolean from JSON true/false, the integers 0/1, or such a digit string."""
    return F.coalesce(as_boolean(sub), zero_or_one(unsigned(sub)))


def microseconds_to_seconds(us: Column) -> Column:
    """Seconds, as a double, from a microsecond counter."""
    return us / F.lit(1_000_000.0)
