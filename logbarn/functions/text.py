"""Text matching that ignores the case of ASCII letters only.

Report filters compare paths and agents the way the original SQL reports did:
``LIKE`` folds A-Z to a-z and leaves every other character as it is.  Spark's
``ilike`` and ``lower`` also fold non-ASCII letters, so the helpers here fold
with ``translate`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

#: Report labels show this many leading characters of a path, referer or agent.
LABEL_CHARS = 69


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Fold A-Z to a-z, leaving all other characters unchanged."""
    return F.translate(_col(c), UPPER, LOWER)


def _fold_pattern(pattern: str) -> str:
    return pattern.translate(str.maketrans(UPPER, LOWER))


def like_ci(c, pattern: str) -> Column:
    """SQL ``LIKE`` that ignores ASCII case; null input gives null."""
    return ascii_lower(c).like(_fold_pattern(pattern))


def contains_ci(c, needle: str) -> Column:
    """Substring test that ignores ASCII case."""
    return F.instr(ascii_lower(c), _fold_pattern(needle)) > 0


def label(c, chars: int = LABEL_CHARS) -> Column:
    """The first ``chars`` characters (code points) of a text value."""
    return F.substring(_col(c), 1, chars)
