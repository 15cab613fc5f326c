"""Toxicity scores from a small convolutional text classifier.

A text is a sequence of words.  A word's embedding is the sum of one found by
its hash and one found by the hash of its first letters, which also covers
forms never seen before.  Filters over one to three neighbouring words are pooled by their
maximum over the whole text, whatever its length.  The network learns from all
labelled rows: tasks train copies of it on their own rows, and the copies are
averaged.  The score at which a text counts as toxic is then set for each
language on labelled rows kept out of training.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import kept, possible_members, read_table
from .words import all_letters, pieces, runs

#: Labelled rows, and code points of their texts, that a task learns from at a time.
PART = 8192
PART_CHARS = 1 << 25
#: Hashes of words and of their starts are taken modulo this, which bounds the network whatever the vocabulary.
SLOTS = 1 << 17
#: Words and starts of words known to the network: those in at least so many labelled texts.
MIN_TEXTS = 4
#: Letters of a word that have an embedding of their own.
START = 5
DIMENSIONS = 8
FILTERS = 6
WIDTHS = (1, 2, 3)
#: Times that the first part is gone over, so that later copies start alike, and then all parts.
EPOCHS = 8
ROUNDS = 2
#: Texts of one step, and the words from which on it takes fewer texts.
BATCH = 32
BATCH_WORDS = 1 << 19
RATE = 0.05
#: One in so many labelled rows sets the cutoffs instead.
KEPT_OUT = 4
#: Cutoffs are multiples of one in so many.
STEPS = 10_000
#: A cutoff must be right about this share of the texts above it.
PRECISION = 0.9
#: A language with fewer toxic rows among those takes the cutoff of all languages.
MIN_TOXIC = 10

INSIDE = re.compile(r"[a-zA-Z\x80-\U0010ffff]+")


def hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes (word, start) of the distinct words of the texts, then for each word of the texts its number and its text's."""
    found, places = runs(texts, all_letters)
    coded = found.dictionary_encode()
    words = coded.dictionary.cast(pa.binary()).to_pylist()
    starts = pc.utf8_slice_codeunits(coded.dictionary, 0, START).cast(pa.binary()).to_pylist()
    both = map(zlib.crc32, words), (zlib.crc32(start, 1) for start in starts)
    return np.stack([np.fromiter(h, np.uint32, len(words)) % SLOTS for h in both], axis=1), coded.indices.to_numpy(), places


def laid_out(words: np.ndarray, places: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers from 1 with gaps of 0 around each text, so that no filter spans two texts, and where each text starts."""
    gap = max(WIDTHS) - 1
    sizes = np.bincount(places, minlength=count) + gap
    starts = np.concatenate(([0], np.cumsum(sizes)))
    row = np.zeros(starts[-1] + gap, np.int64)
    row[np.arange(len(words)) + gap * (places + 1)] = words + 1
    return row, starts[:-1]


@dataclass
class Network:
    """``known`` are sorted word hashes; row 0 of ``table`` stands for all others."""

    known: np.ndarray
    table: np.ndarray
    filters: dict[int, np.ndarray]  # width -> (width, dimensions, filters)
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        found = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[found] == hashes, found + 1, 0)

    def pooled(self, texts: list[str]) -> np.ndarray:
        """The highest value of each filter in each text."""
        hashes, words, places = hashed(texts)
        row, starts = laid_out(words, places, len(texts))
        vectors = np.concatenate((np.zeros((1, DIMENSIONS)), self.table[self.numbers(hashes)].sum(axis=1)))
        ends = len(row) - max(WIDTHS) + 1
        parts = []
        for width, weights in self.filters.items():
            products = [vectors @ w for w in weights]
            values = products[0][row[:ends]]
            for i in range(1, width):
                values = values + products[i][row[i : i + ends]]
            parts.append(np.maximum.reduceat(values, starts))
        return np.concatenate(parts, axis=1)

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.maximum(pooled + self.bias, 0) @ self.weights + self.offset)))


def arrays(values: np.ndarray, words: int) -> dict[str | int, np.ndarray]:
    """The numbers of a network that knows so many words, as views of the one array ``values``; filters go by their width."""
    total = FILTERS * len(WIDTHS)
    shapes = {width: (width, DIMENSIONS, FILTERS) for width in WIDTHS} | {"bias": (total,), "weights": (total,), "offset": (1,)}
    ends = np.cumsum([math.prod(shape) for shape in shapes.values()])
    shapes["table"] = (words + 1, DIMENSIONS)
    return {name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), np.split(values, ends))}


def network(known: np.ndarray, values: np.ndarray) -> Network:
    named = arrays(values, len(known))
    return Network(known, named["table"], {width: named[width] for width in WIDTHS}, named["bias"], named["weights"], named["offset"])


def untrained(known: np.ndarray, seed: int = 1) -> np.ndarray:
    """The numbers that a network starts from."""
    rng = np.random.default_rng(seed)
    total = FILTERS * len(WIDTHS)
    filters = [rng.normal(0, 0.3, width * DIMENSIONS * FILTERS) for width in WIDTHS]
    weights = np.abs(rng.normal(0, 0.3, total)) * np.resize([1, 1, -1], total)
    table = rng.normal(0, 0.1, len(known) * DIMENSIONS)
    return np.concatenate([*filters, np.zeros(total), weights, np.zeros(1 + DIMENSIONS), table])


def learn(net: Network, speed: dict[str | int, np.ndarray], texts: list[str], labels: np.ndarray, weight: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
    """Fit ``net`` in place by AdaGrad, whose sums of squares are in ``speed``; ``weight`` is each text's."""
    hashes, words, places = hashed([*texts, "a"])  # one word at least
    rows_of = np.concatenate((np.zeros((1, 2), np.int64), net.numbers(hashes)))  # word number -> its two rows of the table
    sizes = np.bincount(places)
    by_text = np.split(words, np.cumsum(sizes)[:-1])
    table, filters = net.table, net.filters
    fitted = {"bias": net.bias, "weights": net.weights, "offset": net.offset, **filters}
    gap = max(WIDTHS) - 1
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        step = np.arange(len(texts)) // BATCH + np.cumsum(sizes[order]) // BATCH_WORDS
        for batch in np.split(order, np.flatnonzero(np.diff(step)) + 1):
            chosen = [by_text[i] for i in batch]
            row, starts = laid_out(np.concatenate(chosen), np.repeat(np.arange(len(batch)), list(map(len, chosen))), len(batch))
            rows = rows_of[row]
            vectors = table[rows].sum(axis=1)
            best, values = {}, []
            for width, w in filters.items():
                at = sum(vectors[i : len(row) - gap + i] @ w[i] for i in range(width))
                spans = zip(starts.tolist(), [*starts[1:].tolist(), len(at)])
                best[width] = np.stack([a + at[a:b].argmax(axis=0) for a, b in spans])
                values.append(np.take_along_axis(at, best[width], axis=0))
            pooled = np.concatenate(values, axis=1)
            wrong = (net.scores(pooled) - labels[batch]) * weight[batch] / len(batch)
            back = wrong[:, None] * net.weights * (pooled + net.bias > 0)
            moves = {"bias": back.sum(axis=0), "offset": wrong.sum(keepdims=True), "weights": np.maximum(pooled + net.bias, 0).T @ wrong}
            met, pulls = [], []
            for number, (width, w) in enumerate(filters.items()):
                part = back[:, number * FILTERS : (number + 1) * FILTERS]
                moves[width] = np.stack([np.einsum("bk,bkd->dk", part, vectors[best[width] + i]) for i in range(width)])
                for i in range(width):
                    met.append(rows[best[width] + i].ravel())
                    pulls.append((part[:, :, None] * w[i].T).reshape(-1, DIMENSIONS))
            for name, value in fitted.items():
                speed[name] += moves[name] ** 2
                value -= RATE * moves[name] / np.sqrt(speed[name])
            met = np.concatenate(met)
            by_row = np.argsort(met, kind="stable")
            first = np.flatnonzero(np.diff(met[by_row], prepend=-1))
            found = met[by_row[first]]
            pull = np.add.reduceat(np.concatenate(pulls)[by_row // 2], first)  # each pull goes to two rows
            pull[found == 0] = 0
            speed["table"][found] += pull**2
            table[found] -= RATE * pull / np.sqrt(speed["table"][found])


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Texts and labels of a task's rows, at most ``PART`` rows and about ``PART_CHARS`` code points at a time."""
    texts, toxic, size = [], [], 0
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            texts.append(text.as_py() or "")
            toxic.append(label)
            size += len(texts[-1])
            if len(texts) == PART or size >= PART_CHARS:
                yield texts, np.array(toxic, float)
                texts, toxic, size = [], [], 0
    if texts:
        yield texts, np.array(toxic, float)


def known_words(rows: DataFrame) -> np.ndarray:
    """Sorted hashes of the words and starts of words in at least ``MIN_TEXTS`` texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for texts, _ in parts(batches):
            hashes, words, places = hashed(texts)
            for kind in hashes.T.astype(np.int64):
                counts += np.bincount(np.unique(places * SLOTS + kind[words]) % SLOTS, minlength=SLOTS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["slot", "n"])

    counts = rows.select("text", "toxic").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= MIN_TEXTS).select("slot").toArrow()["slot"].to_numpy().astype(np.uint32)
    return np.unique(np.append(found, np.uint32(0)))  # one at least


def go_over(rows: DataFrame, known: np.ndarray, values: np.ndarray, speed: np.ndarray, weights: list[float], epochs: int) -> None:
    """Let each task train a copy of the network on its ``rows``, and move ``values`` and ``speed`` by the average.

    A number is averaged over the copies that changed it, so a word that only one task has met counts in full.
    """
    start = rows.sparkSession.sparkContext.broadcast((known, values, speed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before, paces = start.value
        after, pace = before.copy(), paces.copy()
        net, rng = network(known, after), np.random.default_rng(1)
        for texts, toxic in parts(batches):
            learn(net, arrays(pace, len(known)), texts, toxic, np.where(toxic == 1, weights[1], weights[0]), epochs, rng)
        at = np.flatnonzero(after != before)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(after[at] - before[at]), pa.array(pace[at])], ["at", "move", "pace"])

    moves = rows.select("text", "toxic").mapInArrow(run, "at long, move double, pace double")
    # as floats, in which the order of adding up leaves no trace
    found = moves.groupBy("at").agg(F.avg("move").cast("float").alias("move"), F.avg("pace").cast("float").alias("pace")).toArrow()
    at = found["at"].to_numpy()
    values[at] += found["move"].to_numpy()
    speed[at] = found["pace"].to_numpy()


def train(rows: DataFrame) -> Network:
    """A network fitted to all ``rows`` (part, text, toxic); both classes weigh the same."""
    counts = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    weights = [0.5 * sum(counts.values()) / max(counts.get(label, 0), 1) for label in (0, 1)]
    known = known_words(rows)
    values = untrained(known)
    speed = np.full_like(values, 1e-6)
    go_over(rows.where("part = 0"), known, values, speed, weights, EPOCHS)
    if not rows.where("part > 0").isEmpty():
        for _ in range(ROUNDS):
            go_over(rows, known, values, speed, weights, 1)
    return network(known, values)


def cutoff(steps: pd.DataFrame) -> float:
    """The lowest score from which on ``PRECISION`` of the rows are toxic; 1 if there is none.

    ``steps`` has the number of rows ``n``, and of ``toxic`` ones, for each ``step`` of the score.
    """
    above = steps.groupby("step")[["n", "toxic"]].sum().sort_index(ascending=False).cumsum()
    good = above.index[above["toxic"] >= PRECISION * above["n"]]
    return float(good.min()) / STEPS if len(good) else 1.0


@dataclass
class Classifier:
    """A network and the score from which on a text counts as toxic, by language; None holds for all others."""

    network: Network
    cutoffs: dict[str | None, float]


def labelled(docs: DataFrame, labels: DataFrame, part_rows: int) -> DataFrame:
    """``doc_id, lang, text, toxic`` of all labelled rows, ``kept_out``, and the ``part`` they are dealt to; equal rows count once."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").distinct()
    count = max(round(labels.count() / part_rows), 1)
    texts = possible_members(docs.select("doc_id", "lang", "text"), F.col("doc_id"), labels.select("doc_id"), "_maybe").where("_maybe").drop("_maybe")
    dealt = F.xxhash64("doc_id")
    rows = texts.join(labels, "doc_id").select(
        "*", (F.pmod(dealt, F.lit(KEPT_OUT)) == 0).alias("kept_out"), F.pmod(F.shiftright(dealt, 8), F.lit(count)).alias("part")
    )
    return kept(rows.repartition(count, "part").distinct().sortWithinPartitions("part", "doc_id", "toxic", "text"))


def fit(docs: DataFrame, labels: DataFrame, part_rows: int = PART) -> Classifier:
    """Learn from all rows of ``docs`` (doc_id, text, lang) that ``labels`` (doc_id, toxic) has, ``part_rows`` or so in each task."""
    rows = labelled(docs, labels, part_rows)
    net = train(rows.where("not kept_out"))
    rest = rows.where("kept_out").select("lang", "text", F.col("toxic").alias("label"))
    step = F.floor(F.col("score") * STEPS).alias("step")
    steps = scored(rest, Classifier(net, {None: 1.0})).groupBy("lang", step).agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).toPandas()
    cutoffs = {None: cutoff(steps)}
    for lang, here in steps.groupby("lang"):
        if here["toxic"].sum() >= MIN_TOXIC:
            cutoffs[lang] = cutoff(here)
    return Classifier(net, cutoffs)


def scored(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic``, whether it reaches the cutoff of its language, instead of the text.

    Null, empty and wordless texts get the score of a text of unknown words.
    Texts of any length are read in full.
    """
    names = [c for c in docs.columns if c not in ("text", "score", "toxic")]
    net, cutoffs = model.network, model.cutoffs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            highest = np.repeat(net.pooled([""]), len(batch), axis=0)
            for rows, texts in pieces(list(range(len(batch))), batch.column("text").to_pylist(), INSIDE):
                np.maximum.at(highest, rows, net.pooled(texts))
            scores = net.scores(highest)
            bars = np.array([cutoffs.get(lang, cutoffs[None]) for lang in batch.column("lang").to_pylist()], float)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array(scores, pa.float64()), pa.array(scores >= bars)], [*names, "score", "toxic"]
            )

    return docs.select(*names, "text").mapInArrow(run, docs.select(*names).schema.add("score", "double").add("toxic", "boolean"))


#: Rows whose checksum of doc_id leaves this rest are held out; nothing is learned from them.
FOLDS = 3
HELD_OUT = 1


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels`` outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(fold != HELD_OUT)
    model = fit(docs, labels)
    rows = scored(docs, model)
    return rows.select(
        "doc_id", (fold == HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic"
    )
