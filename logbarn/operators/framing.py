"""Frame each object's text into consecutive JSON values.

The text of an object is a stream of JSON values separated by optional white
space, normally one per line.  Before framing, a trailing comma before a
line's final closing brace is removed (the log format leaves one).

Framing runs in two tiers:

* On the JVM, every line is checked to hold exactly one JSON object.  One in
  the usual layout of log entries is known by its pattern; any other line is
  parsed as ``[line,0]``; a single complete value gives a two-element array
  ending in 0, while trailing text either breaks the parse or changes the
  array (a line containing ``,0]`` itself is sent to the second tier).  Objects
  whose non-blank lines all pass are framed without leaving the JVM: entry
  ``i`` is the ``i``-th non-blank line.
* From an object's first irregular line on (values spread over lines, two
  values on a line, invalid text) the rest of the object is framed exactly
  in Python with ``json.JSONDecoder``.  The
  first position that does not start a valid JSON value yields one error row,
  and nothing after it is framed.

An object is the unit of ordering: its lines are clustered on ``source_file``
and sorted by ``line_no`` in one shuffle, which also drops repeated copies of
a line.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbarn.functions.usual import is_usual

#: A comma, white space, '}', white space, end of line: the tail the log
#: format leaves on an object's last field, replaced by a single '}'.
TRAILING_COMMA = r"(?U),\s*\}\s*\z"
#: JSON white space, trimmed from both ends of a line to get its value text.
JSON_WHITESPACE = " \t\r\n"
#: Lines containing this pattern could fool the one-value check.
_SENTINEL_LIKE = r",[ \t\r\n]*-?0[ \t\r\n]*\]"

#: Framed values: one row per value; ``entry_index`` null for unreadable objects.
FRAMED_SCHEMA = "source_file string, entry_index bigint, json string, error string"


def repair_trailing_comma(line: Column) -> Column:
    """Remove a comma left before the line's final closing brace."""
    return F.regexp_replace(line, TRAILING_COMMA, "}")


def repair_trailing_commas(lines: DataFrame, col: str = "line") -> DataFrame:
    """Apply ``repair_trailing_comma`` to one text column of a DataFrame."""
    return lines.withColumn(col, repair_trailing_comma(F.col(col)))


def is_single_object(text: Column) -> Column:
    """Whether a trimmed line is one complete JSON object, found by parsing it."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    ok = (
        text.startswith("{")
        & text.endswith("}")
        & ~text.rlike(_SENTINEL_LIKE)
        & (F.try_variant_get(wrapped, "$[1]", "bigint") == 0)
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.coalesce(ok, F.lit(False))


_WS = re.compile(r"[ \t\r\n]*")
_VALUE_END = frozenset(' \t\r\n"[]{},:')


def _reject_constant(name: str):
    raise ValueError(f"{name} is not valid JSON")


def value_end(decoder: json.JSONDecoder, text: str, pos: int) -> int:
    """Where the JSON value that starts at ``pos`` ends; ``ValueError`` if none does.

    A bare number or literal must be followed by white space, a bracket, a
    quote, a comma, a colon or the end.
    """
    try:
        _, end = decoder.raw_decode(text, pos)
    except (ValueError, RecursionError) as exc:
        raise ValueError(f"invalid JSON at character {pos}: {getattr(exc, 'msg', str(exc))}") from None
    if text[end - 1] not in '}]"' and end < len(text) and text[end] not in _VALUE_END:
        raise ValueError(f"trailing characters at character {end}")
    return end


def frame_text(text: str, go_on: bool = False) -> list[tuple[int, str | None, str | None]]:
    """Frame a text into ``(entry_index, json, error)`` triples.

    Values may be separated by white space or by nothing.  At the first invalid
    position one error triple is returned and framing stops.  With ``go_on`` it
    starts again at the next line, and an error triple holds the text left out.
    """
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    out: list[tuple[int, str | None, str | None]] = []
    pos = _WS.match(text).end()
    while pos < len(text):
        try:
            end = value_end(decoder, text, pos)
            out.append((len(out), text[pos:end], None))
        except ValueError as exc:
            line_end = text.find("\n", pos) if go_on else -1
            end = line_end if line_end >= 0 else len(text)
            out.append((len(out), text[pos:end] if go_on else None, str(exc)))
        pos = _WS.match(text, end).end()
    return out


def _frame_objects(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("line_no")
    name = pdf["source_file"].iloc[0]
    base = int(pdf["base"].dropna().iloc[0]) if pdf["base"].notna().any() else 0
    rows = frame_text("\n".join(pdf["text"].tolist()))
    return pd.DataFrame(
        {
            "source_file": [name] * len(rows),
            "entry_index": pd.array([base + r[0] for r in rows], dtype="Int64"),
            "json": [r[1] for r in rows],
            "error": [r[2] for r in rows],
        }
    )


def numbered_lines(text_lines: DataFrame) -> DataFrame:
    """The lines of readable objects, each checked once and numbered within its object.

    Output: ``source_file, line_no, repaired, entry_index, usual, apart, first``.
    ``usual`` marks an entry in the usual layout, ``apart`` the lines from an
    object's first irregular one (``first``) on; before it, ``entry_index``
    numbers the values.
    """
    by_line = Window.partitionBy("source_file").orderBy("line_no")
    whole = Window.partitionBy("source_file")
    text = _value_text()
    # Lines are checked before they are shuffled, so that both tiers share one shuffle.
    lines = (
        text_lines.where(F.col("error").isNull())
        .select("source_file", "line_no", repair_trailing_comma(F.coalesce("line", F.lit(""))).alias("repaired"))
        .withColumn("usual", is_usual(text))
        .withColumns({"blank": text == "", "simple": F.col("usual") | is_single_object(text)})
        .repartition("source_file")
        .withColumn("_prev", F.lag("line_no").over(by_line))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("line_no")))
    )
    irregular = ~F.col("blank") & ~F.col("simple")
    lines = lines.withColumn(
        "entry_index", (F.sum(F.when(~F.col("blank"), 1).otherwise(0)).over(by_line) - 1).cast("bigint")
    ).withColumn("first_irregular", F.min(F.when(irregular, F.col("line_no"))).over(whole))
    apart = F.coalesce(F.col("line_no") >= F.col("first_irregular"), F.lit(False))
    lines = lines.select(
        "source_file", "line_no", "repaired", "entry_index", "usual", "blank", apart.alias("apart"),
        F.coalesce(F.col("line_no") == F.col("first_irregular"), F.lit(False)).alias("first"),
    )
    # a blank line among those framed in Python may lie inside a value
    return lines.where(F.col("apart") | ~F.col("blank")).drop("blank")


def _value_text() -> Column:
    return F.btrim(F.col("repaired"), F.lit(JSON_WHITESPACE))


def frame_marked_values(text_lines: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows) -> DataFrame:
    """``frame_json_values`` with a further column ``usual``, true for entries in the usual layout.

    ``keep`` may store the checked lines and the values framed in Python under
    the given name: both are read more than once.
    """
    lines = keep(numbered_lines(text_lines), "lines")
    unreadable = text_lines.where(F.col("error").isNotNull()).select(
        "source_file",
        F.lit(None).cast("bigint").alias("entry_index"),
        F.lit(None).cast("string").alias("json"),
        "error",
    )
    simple = lines.where(~F.col("apart")).select(
        "source_file",
        "entry_index",
        _value_text().alias("json"),
        F.lit(None).cast("string").alias("error"),
        "usual",
    )
    # From its first irregular line on, an object is framed in Python; every
    # earlier line held one complete value, so framing can start there with
    # the values counted so far.
    spread = (
        lines.where("apart")
        .select("source_file", "line_no", F.col("repaired").alias("text"), F.when(F.col("first"), F.col("entry_index")).alias("base"))
        .groupBy("source_file")
        .applyInPandas(_frame_objects, FRAMED_SCHEMA)
    )
    rest = spread.unionByName(unreadable).withColumn("usual", F.coalesce(is_usual(F.col("json")), F.lit(False)))
    return simple.unionByName(keep(rest, "framed"))


def frame_json_values(text_lines: DataFrame) -> DataFrame:
    """Frame objects' text lines into JSON values.

    Input: ``source_file, line_no, line, error`` (see ``gunzip_objects``).
    Output: ``source_file, entry_index, json, error``: one row per JSON value
    with its exact text; one error row at the first unframable position of an
    object; one row with null ``entry_index`` per unreadable object.
    """
    return frame_marked_values(text_lines).drop("usual")


def scan_json_stream(text_lines: DataFrame) -> DataFrame:
    """``source_file, entry_index, json, error`` for every object (see ``frame_json_values``)."""
    return frame_json_values(text_lines)
