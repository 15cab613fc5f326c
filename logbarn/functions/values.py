"""Typed access to JSON values held as Spark variants.

Log entries are parsed once into a ``VARIANT``; every field is then read with
``try_variant_get`` and its JSON type checked with ``schema_of_variant``, so a
number sent where a string is expected (or the reverse) is detected instead of
being silently converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``schema_of_variant`` names for the JSON types the decoder distinguishes.
JSON_INTEGER = "BIGINT"
JSON_STRING = "STRING"
JSON_BOOLEAN = "BOOLEAN"
JSON_NULL = "VOID"

#: An unsigned decimal integer written as a string: optional '+', ASCII digits.
UNSIGNED_TEXT = r"\A\+?[0-9]+\z"


def field(v: Column, key: str) -> Column:
    """The value under ``key`` of a JSON object variant; SQL null when absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def json_type(sub: Column) -> Column:
    """JSON type name of a variant value; SQL null for an absent value."""
    return F.schema_of_variant(sub)


def as_string(sub: Column, kind: Column | None = None) -> Column:
    """The text of a JSON string value; null for any other type.

    ``kind`` may hold the value's ``json_type`` if it is known, here and below.
    """
    return F.when(_kind(sub, kind) == JSON_STRING, F.try_variant_get(sub, "$", "string"))


def as_integer(sub: Column, kind: Column | None = None) -> Column:
    """The value of a JSON integer within the signed 64-bit range; else null."""
    return F.when(_kind(sub, kind) == JSON_INTEGER, F.try_variant_get(sub, "$", "bigint"))


def as_boolean(sub: Column, kind: Column | None = None) -> Column:
    """The value of JSON true or false; null for any other type."""
    return F.when(_kind(sub, kind) == JSON_BOOLEAN, F.try_variant_get(sub, "$", "boolean"))


def _kind(sub: Column, kind: Column | None) -> Column:
    return json_type(sub) if kind is None else kind
