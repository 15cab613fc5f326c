"""Spelling variants: frequent words one edit apart, each tied to its far more frequent form.

Two words that differ in one code point share a bigram that the edit left
alone.  Of each word's rarest bigrams two disjoint ones are chosen as pivots;
an edit breaks one of them at most.  The pivots are looked up among the rarest
bigrams of other words, and what is found is verified.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import kept, read_table
from .words import latin_letters, pieces, runs

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: One run in so many, chosen by a hash of document and run, loses a code point.
SLIP_EVERY = 199
MIN_LETTERS = 6
MIN_COUNT = 5
#: A word's form must occur so many times as often as the word.
FORM_TIMES = 5
#: Distinct words that a task holds before it hands them on.
HELD_WORDS = 1 << 19
#: Bigrams an edit can break, and one more: so many of a word's rarest are looked at.
RAREST = 3


def without(word: str, place: int) -> str:
    return word[:place] + word[place + 1 :]


def counted(ids: list, texts: list[str]) -> pa.Table:
    """``word`` and ``n``: the runs of some texts, slips made, short results left out.

    The checksum that decides on a slip covers ``<doc_id>:<run>``.  Checksums
    are linear, so that of a document is moved on once for each length of run
    and then combined with that of the run.
    """
    found, docs = runs(texts, latin_letters)
    coded = found.dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy()
    sums = np.fromiter(map(zlib.crc32, words.cast(pa.binary()).to_pylist()), np.uint32, len(words))
    lengths, kind = np.unique(pc.binary_length(words).to_numpy(), return_inverse=True)
    kinds = kind[codes]
    moved = np.zeros((len(texts), len(lengths)), np.uint32)
    moved[docs, kinds] = 1
    starts = [zlib.crc32(f"{'' if name is None else name}:".encode()) for name in ids]
    zeros = [bytes(int(length)) for length in lengths]
    skipped = list(map(zlib.crc32, zeros))
    for doc, k in np.argwhere(moved).tolist():
        moved[doc, k] = zlib.crc32(zeros[k], starts[doc]) ^ skipped[k]
    checks = moved[docs, kinds] ^ sums[codes]
    slips = checks % SLIP_EVERY == 0
    counts = pa.array(np.bincount(codes[~slips], minlength=len(words)))
    whole = pa.table({"word": words, "n": counts}).filter(pc.greater(counts, 0))
    slipped = zip(words.take(pa.array(codes[slips])).to_pylist(), checks[slips].tolist())
    changed = pa.array([without(word, check % len(word)) for word, check in slipped], pa.string())
    rows = pa.concat_tables([whole, pa.table({"word": changed, "n": pa.array(np.ones(len(changed), np.int64))})])
    return rows.filter(pc.greater_equal(pc.utf8_length(rows["word"]), MIN_LETTERS))


def frequent_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for all words of ``docs`` (doc_id, text) that are long and frequent enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for ids, texts in pieces(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), RUN):
                held.append(counted(ids, texts))
                if sum(map(len, held)) > 2 * HELD_WORDS:
                    held = [summed(held)]
                    if len(held[0]) > HELD_WORDS:
                        yield from held.pop().to_batches()
        if held:
            yield from summed(held).to_batches()

    def summed(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

    parts = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def rare_grams(word: str, rarity: dict[str, int]) -> tuple[int, list[int], tuple[int, int]]:
    """Rank of the last of a word's ``RAREST`` bigrams, the places of all up to that rank, and the two pivots.

    ``rarity`` ranks bigrams from the rarest on.  The pivots are the disjoint
    pair with the smallest sum of ranks, found in one pass that keeps the best
    bigram ending before the current one.
    """
    ranks = [rarity[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[RAREST - 1]
    places = [i for i, rank in enumerate(ranks) if rank <= last]
    best, pivots, first, behind = None, (0, 0), None, 0
    for place in places:
        while places[behind] < place - 1:
            if first is None or ranks[places[behind]] < ranks[first]:
                first = places[behind]
            behind += 1
        if first is not None and (best is None or ranks[first] + ranks[place] < best):
            best, pivots = ranks[first] + ranks[place], (first, place)
    return last, places, pivots


def letters(word: str) -> int:
    """64 bits, one for each code point that occurs an odd number of times; one edit changes two of them at most."""
    bits = 0
    for c in word:
        bits ^= 1 << (ord(c) & 63)
    return bits - (1 << 64) if bits >> 63 else bits


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near), in both directions, that differ by one inserted, deleted or replaced code point.

    ``words`` holds distinct words of three bigrams or more.  The edit lies on
    one side of a pivot that both words hold, so they agree on its place from
    the other end and on all text up to there: this text is the key of the
    index, together with the length that limits the place on the edit's side.
    """
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, 2))).alias("gram"))
    # bounded by the alphabet: at most 90 * 90 bigrams
    counts = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    rarity = {row["gram"]: rank for rank, row in enumerate(counts)}
    names = {"word": pa.string(), "size": pa.int32(), "last": pa.int32(), "letters": pa.int64(), "pivot": pa.bool_(), "side": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch.column("word").to_pylist():
                last, found, pivots = rare_grams(word, rarity)
                same = word, len(word), last, letters(word)
                for i in found:
                    rows.append((*same, i in pivots, "<" + word[: i + 2]))
                    rows.append((*same, i in pivots, ">" + word[i:]))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, names.values())], list(names))

    index = kept(words.select("word").mapInArrow(run, "word string, size int, last int, letters long, pivot boolean, side string"))
    pivots = index.where("pivot").drop("pivot")
    others = index.select(
        "side", F.explode(F.array(*[F.col("size") + i for i in (-1, 0, 1)])).alias("size"),
        F.col("last").alias("near_last"), F.col("letters").alias("near_letters"), F.col("word").alias("near"),
    )
    found = pivots.join(others, ["side", "size"]).where(
        "last <= near_last and bit_count(letters ^ near_letters) <= 2 and word <> near and levenshtein(word, near, 1) = 1"
    )
    pairs = found.select("word", "near").unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near")))
    return pairs.distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for the pairs (word, form); counts rise along a chain, so it ends."""
    reached = kept(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not reached.where("moved").isEmpty():
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = reached.join(onward, "root", "left")
        reached = kept(step.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
    return reached.select("word", "root")


def variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for all frequent words of ``docs`` (doc_id, text).

    A word's form is its most frequent near word (ties: the first in code-point
    order) if that occurs ``FORM_TIMES`` times as often; ``root`` follows forms
    to the last.  Null and empty texts hold no words, a null doc_id counts as
    an empty one, repeated rows count each time, and other columns don't matter.
    Without frequent words the result is empty.
    """
    words = kept(frequent_words(docs))
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    has_form = F.col("form_n") >= FORM_TIMES * F.col("n")
    found = kept(found.select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("form_n")).alias("form_n"),
    ))
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the frequent words of all ``documents``."""
    return variants(read_table(spark, folder, "documents"))
