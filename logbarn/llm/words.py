"""Words of many texts at once, found in their bytes with numpy."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Code points taken at once from a list of texts.
PIECE = 1 << 22


def pieces(keys: list, texts: list[str | None], inside: re.Pattern, size: int = PIECE) -> Iterator[tuple[list, list[str]]]:
    """The keys and texts in lists of about ``size`` code points; a longer text is cut where ``inside`` does not match."""
    names, parts, total = [], [], 0
    for name, text in zip(keys, texts):
        text, start = text or "", 0
        while start < len(text):
            end = min(start + size, len(text))
            run = inside.match(text, end) if end < len(text) else None
            end = run.end() if run else end
            names.append(name)
            parts.append(text[start:end])
            total, start = total + end - start, end
            if total >= size:
                yield names, parts
                names, parts, total = [], [], 0
    if parts:
        yield names, parts


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes belong to a-z or U+00C0 to U+00FF; the latter are byte C3 and one more."""
    accented = data == 0xC3
    letters = (data >= ord("a")) & (data <= ord("z")) | accented
    letters[1:] |= accented[:-1]
    return letters


def all_letters(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes belong to a-z or to any code point beyond ASCII."""
    return (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)


def runs(texts: list[str], letters: Callable[[np.ndarray], np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """All maximal runs of ``letters``, with A-Z as small letters, and the number of each one's text."""
    raw = [text.encode("utf-8", "surrogatepass").lower() for text in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    inside = letters(data)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    borders = np.cumsum([len(text) + 1 for text in raw])
    return found, np.searchsorted(borders, starts, "right")
