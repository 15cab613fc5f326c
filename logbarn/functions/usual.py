"""Log entries in the layout that the log format itself writes, read with one regular expression.

Such an entry is a single JSON object with the log keys in their order, no
others, and plain values: texts without escapes, short whole numbers.  Its
fields need no JSON parser.  Every other text, valid or not, has to be parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEXT = r'[^"\\\x00-\x1f]*+'
_WHOLE = r"0|[1-9][0-9]{0,17}"
#: Patterns of the values; the groups of one that match are put together.
TEXT = rf'"({_TEXT})"'
COUNTER = rf'(?:"(\+?[0-9]{{1,18}})"|({_WHOLE}))'
FLAG = r'(?:"([01])"|([01]|true|false))'
TEXT_OR_NULL = rf'("{_TEXT}"|null)'
TEXT_OR_WHOLE = rf'("{_TEXT}"|{_WHOLE})'

#: The log keys in the order written, with their values; only ``countryCode`` may be absent.
LAYOUT = {
    "clientIP": TEXT, "ispID": COUNTER, "countryCode": TEXT_OR_NULL, "requests": COUNTER, "isIPv6": FLAG, "isH2": FLAG,
    "urlPath": TEXT, "httpReferer": TEXT, "httpUA": TEXT, "cacheState": TEXT, "respStatus": COUNTER,
    "respTotalBytes": COUNTER, "timeElapsed": COUNTER, "reqStartTime": TEXT_OR_WHOLE,
}
_SEP = "\u0001"  # no JSON text holds it unescaped


def _pattern_and_groups() -> tuple[str, str]:
    members, groups, n = [], [], 0
    for key, value in LAYOUT.items():
        end = " *" if key == "reqStartTime" else " *, *"
        member = f'"{key}" *: *{value}{end}'
        members.append(f"(?:{member})?" if key == "countryCode" else member)
        count = value.replace("(?:", "").count("(")
        groups.append("".join(f"${n + i}" for i in range(1, count + 1)))
        n += count
    return rf"\A\{{ *{''.join(members)}\}}\z", _SEP.join(groups)


USUAL_ENTRY, _GROUPS = _pattern_and_groups()


def is_usual(text: Column) -> Column:
    """Whether ``text`` is one entry in the usual layout, and so one complete JSON object."""
    return text.rlike(USUAL_ENTRY)


def usual_fields(text: Column) -> Column:
    """The fields of a usual entry as an array in the order of ``LAYOUT``.

    Values are texts without quotes; those that may be of two types (country and
    start time) keep them.  An absent country is empty.
    """
    return F.split(F.regexp_replace(text, USUAL_ENTRY, _GROUPS), _SEP, -1)


def unquoted(value: Column) -> Column:
    """The text of a value that still has its quotes; null for any other value."""
    return F.when(value.startswith('"'), F.btrim(value, F.lit('"')))
