"""Main text of web pages by a linear-chain conditional random field.

A page is cut into its leaf blocks of text.  The field labels the sequence of
blocks as article or not from their ancestors' tags and class words and from
their text; Viterbi decoding picks the best labelling of the whole page.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .layouts import labelled_layouts
from .tables import read_table

TOKENS = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|svg|title|select|textarea|button)\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<![^>]*>|<\?[^>]*>", re.S | re.I)
ATTRIBUTES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img kbd label mark q s samp small span strong sub sup time tt u var wbr input".split())
VOID = frozenset("br hr img input meta link wbr area base col embed source track param".split())
#: Elements that a new block of the same kind closes.
CLOSED_BY_ITSELF = frozenset("p li dt dd tr td th option".split())

Block = tuple[str, frozenset[str]]


def blocks_of(page: str | None) -> list[Block]:
    """Text and features of each leaf block, in page order; white space is one space, references are decoded."""
    found: list[Block] = []
    path: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = in_link = at = 0
    page = page or ""

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, _features(text, path, linked)))
        parts.clear()
        linked = 0

    for token in TOKENS.finditer(page):
        parts.append(page[at : token.start()])
        linked += in_link * (token.start() - at)
        at = token.end()
        name = (token[3] or "").lower()
        if name in INLINE:
            in_link = int(not token[2]) if name == "a" else in_link
            if name == "br":
                parts.append(" ")
        elif name:
            end_block()
            if token[2]:
                depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == name), None)
                if depth is not None:
                    del path[depth:]
            else:
                if name in CLOSED_BY_ITSELF and path and path[-1][0] == name:
                    path.pop()
                if name not in VOID:
                    words = re.findall(r"[a-z]+", " ".join("".join(m) for m in ATTRIBUTES.findall(token[4] or "")).lower())
                    path.append((name, tuple(words)))
    parts.append(page[at:])
    end_block()
    return found


def _features(text: str, path: list[tuple[str, tuple[str, ...]]], linked: int) -> frozenset[str]:
    size = min(int(math.log2(len(text))), 8)
    found = {"any", f"size {size}", f"links {min(4 * linked // len(text), 3)}", f"stop {text[-1] in '.!?'}", f"in {path[-1][0] if path else 'none'}"}
    for name, words in path:
        found.add(f"under {name}")
        found.update(f"class {w}" for w in words)
    return frozenset(found)


class Field:
    """Weights of a linear-chain field with two labels: 0 other, 1 article."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.moves = np.zeros((2, 2))

    def scores(self, blocks: list[Block]) -> np.ndarray:
        return np.array([sum(self.weights.get(f, 0.0) for f in features) for _, features in blocks])

    def train(self, pages: list[tuple[list[Block], list[int]]], steps: int = 60, rate: float = 0.3, decay: float = 1e-3) -> "Field":
        """Gradient ascent on the log-likelihood; marginals come from the forward-backward recursions."""
        pages = [p for p in pages if p[0]]
        for _ in range(steps):
            for blocks, labels in pages:
                scores, n = self.scores(blocks), len(blocks)
                emit = np.stack((np.zeros(n), scores), axis=1)
                ahead, back = np.zeros((n, 2)), np.zeros((n, 2))
                ahead[0] = emit[0]
                for i in range(1, n):
                    ahead[i] = emit[i] + np.logaddexp(*(ahead[i - 1][:, None] + self.moves))
                for i in range(n - 2, -1, -1):
                    back[i] = np.logaddexp(*(self.moves + emit[i + 1] + back[i + 1]).T)
                whole = np.logaddexp(*ahead[-1])
                chance = np.exp(ahead[:, 1] + back[:, 1] - whole)
                for i in range(1, n):
                    pair = np.exp(ahead[i - 1][:, None] + self.moves + emit[i] + back[i] - whole)
                    self.moves -= rate / n * pair
                    self.moves[labels[i - 1], labels[i]] += rate / n
                for (_, features), label, p in zip(blocks, labels, chance):
                    for f in features:
                        old = self.weights.get(f, 0.0)
                        self.weights[f] = old + rate / n * (label - p) - decay * rate * old
        return self

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page (Viterbi)."""
        (a, b), (c, d) = self.moves.tolist()
        zero, one, came = 0.0, 0.0, []
        for i, score in enumerate(self.scores(blocks).tolist()):
            if i:
                from_zero, from_one = zero + a < one + c, zero + b < one + d
                zero, one = max(zero + a, one + c), max(zero + b, one + d)
                came.append((from_zero, from_one))
            one += score
        labels = [int(one > zero)] if blocks else []
        for pair in reversed(came):
            labels.append(int(pair[labels[-1]]))
        return labels[::-1]


def trained_field() -> Field:
    """The field learned from the labelled layouts."""
    pages = []
    for page in labelled_layouts():
        blocks = blocks_of(page)
        labels = [int(text.startswith("+")) for text, _ in blocks]
        pages.append(([(text[1:], features) for text, features in blocks], labels))
    return Field().train(pages)


def main_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """``pages`` with ``text``, the article's blocks joined by line ends, instead of html.

    Null, empty and text-free pages have an empty text; broken markup is read
    as far as it goes; nothing in an article is dropped or cut.
    """
    field = field or trained_field()
    names = [c for c in pages.columns if c not in ("html", "text")]

    def extract(page: str | None) -> str:
        blocks = blocks_of(page)
        return "\n".join(text for (text, _), label in zip(blocks, field.decode(blocks)) if label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract(x.as_py()) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), texts], [*names, "text"])

    return pages.select(*names, "html").mapInArrow(run, pages.select(*names).schema.add("text", "string"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages`` and its length in code points."""
    texts = main_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
