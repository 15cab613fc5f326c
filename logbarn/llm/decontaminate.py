"""Benchmark decontamination by templates.

Numbers, names and units are replaced by typed placeholders, so a question is
also found when its values have been changed.  Windows of template words are
hash-joined, and the values in the placeholders must correspond.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from .tables import kept, read_table, with_row_key, without_rows

WINDOW = 5
COVERAGE = 0.8
#: Words known to a task at once; the memory is emptied when it is full.
KNOWN_WORDS = 400_000
#: Bits of the filter that spares most windows of documents the join; its size does not depend on the benchmark.
FILTER_BITS = 24
FILTER_ROWS = 1 << 16

UNITS = (
    "mm cm m km in ft yd mi g kg mg t lb oz ml cl l gal s sec min h hr ms hz khz mhz ghz b kb mb gb tb w kw mw v a j kj cal kcal pa bar "
    "meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles gram grams kilogram "
    "kilograms ton tons pound pounds ounce ounces liter liters litre litres gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years dollar dollars euro euros cent cents percent degree degrees"
).split()

NUMBER, NAME, UNIT, ENDS, PLAIN = 1, 2, 4, 8, 16
_NUMBER = regex.compile(r"[$€£]?[+-]?\d[\d.,:/]*(?:\p{L}{0,3}|%|°)")
_NAME = regex.compile(r"\p{Lu}[\p{L}'’-]*\p{Ll}[\p{L}'’-]*")
_EDGES = regex.compile(r"^[^\p{L}\p{N}$€£+-]+|[^\p{L}\p{N}%°]+$")
_MULTIPLIER = 0x9E3779B97F4A7C15


class _Words(dict):
    """Number of each distinct word met; ``hashes`` and ``kinds`` describe them by number."""

    def __init__(self) -> None:
        super().__init__()
        self.hashes, self.kinds = np.zeros(1024, np.uint64), np.zeros(1024, np.uint8)

    def __missing__(self, word: str) -> int:
        n = len(self)
        if n == len(self.hashes):
            self.hashes, self.kinds = np.resize(self.hashes, 2 * n), np.resize(self.kinds, 2 * n)
        core = _EDGES.sub("", word)
        kind = ENDS if word[-1] in ".!?:;\"”»" else 0
        if _NUMBER.fullmatch(core):
            kind |= NUMBER
        elif core.lower() in UNITS:
            kind |= UNIT
        elif _NAME.fullmatch(core):
            kind |= NAME
        self.hashes[n], self.kinds[n] = xxhash.xxh64_intdigest(core.lower().encode("utf-8", "surrogatepass")), kind
        self[word] = n
        return n


def template_windows(text: str | None, known: _Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of a whole text's template, and for each of its words the value's hash (0 for plain words).

    A capitalised word counts as a name unless it starts a sentence; a unit
    counts as one after a number.  A text of fewer than ``WINDOW`` words has none.
    """
    words = (text or "").split()
    n = len(words) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    if len(known) > KNOWN_WORDS:
        known.clear()
    ids = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    hashes, kinds = known.hashes[ids], known.kinds[ids]
    before = np.concatenate((np.array([ENDS], np.uint8), kinds[:-1]))
    number = (kinds & NUMBER) > 0
    slot = np.where(number, NUMBER, np.where((kinds & UNIT > 0) & (before & NUMBER > 0), UNIT, np.where((kinds & NAME > 0) & (before & ENDS == 0), NAME, 0)))
    template = np.where(slot > 0, slot.astype(np.uint64), hashes)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(_MULTIPLIER) + template[i : i + n]
    plain = np.convolve(slot == 0, np.ones(WINDOW, np.int64), "valid")
    windows[plain < 2] = 0  # placeholders alone say nothing
    return windows ^ (windows >> np.uint64(31)), np.where(slot > 0, hashes, 0).astype(np.uint64)


def window_rows(docs: DataFrame, wanted: bytes | None = None) -> DataFrame:
    """The columns of ``docs`` but for text, with ``at``, ``window`` and ``slots`` for each window.

    With ``wanted``, a bit map over the top bits of window hashes, only the
    windows whose bit is set are returned.
    """
    names = [c for c in docs.columns if c != "text"]
    sent = docs.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        bits = np.frombuffer(sent.value, np.uint8) if sent else None
        for batch in batches:
            rows, at, found, slots = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                windows, values = template_windows(text.as_py(), known)
                use = windows != 0
                if bits is not None:
                    top = (windows >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                    use &= (bits[top >> 3] >> (top & 7).astype(np.uint8) & 1).astype(bool)
                places = np.flatnonzero(use)
                if len(places):
                    rows.append(np.full(len(places), row))
                    at.append(places)
                    found.append(windows[places])
                    slots.append(values[places[:, None] + np.arange(WINDOW)])
            if not rows:
                continue
            rows, at, found, slots = map(np.concatenate, (rows, at, found, slots))
            for i in range(0, len(rows), FILTER_ROWS):
                part = slice(i, i + FILTER_ROWS)
                lists = pa.ListArray.from_arrays(
                    np.arange(0, len(rows[part]) * WINDOW + 1, WINDOW, dtype=np.int32), pa.array(slots[part].reshape(-1).view(np.int64))
                )
                columns = [batch.column(c).take(pa.array(rows[part])) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(at[part]), pa.array(found[part].view(np.int64)), lists], [*names, "at", "window", "slots"])

    return docs.mapInArrow(run, docs.drop("text").schema.add("at", "long").add("window", "long").add("slots", ArrayType(LongType())))


def window_filter(windows: DataFrame) -> bytes:
    """Bit map of the top ``FILTER_BITS`` bits of all window hashes, joined from one map of equal size for each task."""
    size = (1 << FILTER_BITS) // 8

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            bits[(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["bits"])

    joined = np.zeros(size, np.uint8)
    for row in windows.select("window").coalesce(16).mapInArrow(run, "bits binary").toLocalIterator():
        joined |= np.frombuffer(row.bits, np.uint8)
    return joined.tobytes()


def agreeing(windows):
    """Places of the windows in which each item value has the new value that it has most often (its own, if as often)."""
    if windows is None:
        return None
    votes = Counter((p.x, p.y) for w in windows for p in w.pairs)
    new = dict(sorted(votes, key=lambda p: (votes[p], p[0] == p[1], p)))
    return [w.at for w in windows if all(new[p.x] == p.y for p in w.pairs)]


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row for each pair of a document and a benchmark item found in it.

    ``docs`` has text and any identifying columns, which are returned with
    item_id and ``coverage``, the share of the item's windows that the document
    holds.  In a run (document and item in step) each item value has one new
    value, which others may share; windows with another value do not count.  Null and empty texts and items
    shorter than one window match nothing; items with equal text are all named.
    """
    names = [c for c in docs.columns if c != "text"]
    items = kept(window_rows(benchmark.select(F.xxhash64("text").alias("item"), "text").distinct()))
    sizes = items.groupBy("item").agg(F.countDistinct("at").alias("n_windows"))
    items = items.select("item", "window", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    found = kept(window_rows(docs, window_filter(items)))
    met = found.join(items, "window")
    pairs = F.filter(F.arrays_zip(F.col("item_slots").alias("x"), F.col("slots").alias("y")), lambda p: p["x"] != 0)
    runs = met.groupBy(*names, "item", (F.col("at") - F.col("item_at")).alias("step")).agg(
        F.collect_set(F.struct(F.col("item_at").alias("at"), pairs.alias("pairs"))).alias("windows")
    )
    runs = runs.withColumn("pairs", F.array_distinct(F.flatten("windows.pairs")))
    mixed = F.expr("size(array_distinct(pairs.x)) < size(pairs)")
    ats = F.coalesce(F.udf(agreeing, "array<long>")(F.when(mixed, F.col("windows"))), F.col("windows.at"))
    held = runs.select(*names, "item", ats.alias("ats")).groupBy(*names, "item").agg(F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("n"))
    hits = held.join(sizes, "item").where(F.col("n") >= coverage * F.col("n_windows"))
    ids = benchmark.select("item_id", F.xxhash64("text").alias("item")).distinct()
    return hits.join(ids, "item").select(*names, "item_id", (F.col("n") / F.col("n_windows")).alias("coverage"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that hold no benchmark item."""
    keyed = with_row_key(docs)
    hits = contaminated(keyed.select("_key", "_copy", "text"), benchmark, coverage)
    return without_rows(keyed, kept(hits.select("_key", "_copy").distinct()))


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id and item_id for every item of ``benchmark`` found in ``documents``, and how much of it."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return contaminated(docs.select("doc_id", "text"), items)
