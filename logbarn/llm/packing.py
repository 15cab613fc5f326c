"""Packing of tokenised documents into full windows with a controlled mixture of sources.

Each source is a queue of documents.  Deficit round-robin gives every queue
its share of each window's tokens; what a queue could not use, because the
next slice is longer, it keeps for later windows.  A slice is served in the
first round in which its queue's total quota covers it, so the rounds of all
slices follow from running totals and need no loop over windows.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from .tables import kept, read_table, running_total, with_row_key, written

WINDOW = 4096
#: Documents are served in slices of at most this many tokens.
SLICE = 256
END_ID = 2
#: Words whose ids a Python worker remembers; the memory is emptied when it is full.
KNOWN_WORDS = 400_000

#: Ends each piece of a word where many are encoded together; words that hold it are encoded alone.
_STOP = "\x01"
#: Anything but printed characters of the Latin blocks, and one whose small letter has two characters.
_UNUSUAL = "[^!-~\u00a1-\u024f]|\u0130"
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level vocabularies write a byte as itself if it is printed, and else as the next character from 256 on.
_BYTE_OF = {256 + i: b for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


def strings(column: pa.Array) -> list[str]:
    """The values as Python strings, several times faster than by ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


class _Encoder(dict):
    """Token ids by word, as little-endian integers of the type ``type``.

    The tokenizer never joins text across white space, so each distinct word is
    encoded once.  The new words of many texts are encoded together if the
    tokenizer is byte-level, lower-cases, splits by a pattern and marks the
    ends of pieces in its vocabulary; all others go through it one by one.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        settings = json.loads(self.tokenizer.to_str())
        kinds = [x["type"] for x in (settings["normalizer"] or {}).get("normalizers", [])]
        steps = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        simple = kinds == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in steps] == ["Split", "ByteLevel"] and not steps[1]["use_regex"]
        added = [x["content"] for x in settings["added_tokens"]]
        self.whole = "|".join([_UNUSUAL, *map(re.escape, added)])
        self.together = None
        if simple and settings["model"].get("end_of_word_suffix"):
            self.pieces = regex.compile(steps[0]["pattern"]["Regex"]).findall
            self._read_vocabulary(settings["model"], set(added))

    def _read_vocabulary(self, model: dict, added: set[str]) -> None:
        import tiktoken

        ranks, suffix = {}, model["end_of_word_suffix"]
        for token, number in model["vocab"].items():
            if token not in added:
                body = token.removesuffix(suffix).translate(_BYTE_OF).encode("latin-1")
                ranks[body + _STOP.encode() * token.endswith(suffix)] = number
        # ids follow the order of merges, so they serve as ranks
        self.together = tiktoken.Encoding("words", pat_str=f"[^{_STOP}]+{_STOP}", mergeable_ranks=ranks, special_tokens={})
        self.between = ranks[f" {_STOP}".encode()]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``."""
        column = pa.array(words, pa.string())
        alone = pc.match_substring_regex(column, self.whole) if self.together else pa.array([True] * len(words), pa.bool_())
        for word in strings(column.filter(alone)):
            self[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.type).tobytes()
        column = column.filter(pc.invert(alone))
        if len(column):
            # a word of letters alone is one piece
            marked = [w + _STOP if w.isalpha() else "".join([p + _STOP for p in self.pieces(w)]) for w in strings(pc.utf8_lower(column))]
            ids = self.together.encode_to_numpy(f" {_STOP}".join(marked))
            size, ends = self.type.itemsize, np.flatnonzero(ids == self.between)
            starts = (np.concatenate(([0], ends + 1)) * size).tolist()
            ends = (np.concatenate((ends, [len(ids)])) * size).tolist()
            coded = ids.astype(self.type).tobytes()
            self.update((word, coded[start:end]) for word, start, end in zip(strings(column), starts, ends, strict=True))

    def ids(self, texts: pa.Array) -> list[bytes]:
        """For each text all of its ids and an end mark; a null text has only the end mark."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = split.flatten().dictionary_encode()
        words = strings(coded.dictionary)
        self.learn([word for word in words if word not in self])
        found = pa.array(map(self.__getitem__, words), pa.large_binary()).take(coded.indices)
        end = END_ID.to_bytes(self.type.itemsize, "little")
        if not len(found):
            return [end] * len(texts)
        _, offsets, data = found.buffers()
        counts = pc.list_value_length(split).to_numpy()
        bounds = np.frombuffer(offsets, np.int64)[np.concatenate(([0], np.cumsum(counts)))].tolist()
        return [data[start:stop].to_pybytes() + end for start, stop in zip(bounds, bounds[1:])]


@cache
def encoder(path: str) -> _Encoder:
    """One encoder for each Python worker."""
    return _Encoder(path)


def with_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``coded`` (all ids, in the encoder's integer type) and ``n_tokens`` (the end mark included) instead of text."""
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                rows = batch.slice(i, 1000)
                coded = known.ids(rows.column("text"))
                counts = pa.array([len(x) // known.type.itemsize for x in coded], pa.int64())
                yield pa.RecordBatch.from_arrays([*map(rows.column, names), pa.array(coded, pa.binary()), counts], [*names, "coded", "n_tokens"])

    return docs.mapInArrow(run, docs.drop("text").schema.add("coded", "binary").add("n_tokens", "long"))


def layout(counts: DataFrame, weights: DataFrame | None = None, window: int = WINDOW, slice_tokens: int = SLICE) -> DataFrame:
    """Where each part of each document goes: _key, _copy, start, length, sequence_id, offset.

    ``counts`` has _key, _copy, source and n_tokens; ``weights`` (source,
    weight) sets the wanted token proportions.  Without weights, or for a source not
    among them, a source weighs as much as it has tokens, so that all queues
    end together.  When a queue ends early the others fill the windows.
    """
    own = counts.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    if weights is None:
        own = own.withColumn("weight", F.col("tokens").cast("double"))
    else:
        given = weights.where("weight > 0").groupBy(F.col("source").alias("_s")).agg(F.max("weight").cast("double").alias("_w"))
        own = own.join(given, own["source"].eqNullSafe(given["_s"]), "left").withColumn("weight", F.coalesce("_w", F.col("tokens").cast("double")))
    own = kept(own.select(F.col("source").alias("_source"), "weight"))
    total = own.agg(F.sum("weight")).first()[0] or 1.0
    queued = running_total(counts, ["source"], ["_key", "_copy"], "n_tokens", "before")
    queued = queued.join(own, queued["source"].eqNullSafe(own["_source"]))
    slices = queued.withColumn("start", F.explode(F.expr(f"sequence(0L, n_tokens - 1, {slice_tokens}L)")))
    end = F.col("before") + F.least(F.col("start") + slice_tokens, F.col("n_tokens"))
    served = slices.withColumn("round", F.ceil(end * F.lit(total) / (F.col("weight") * window)))
    servings = served.groupBy("round", "source", "before", "_key", "_copy", "n_tokens").agg(F.min("start").alias("start"), F.max("start").alias("last"))
    length = F.least(F.col("last") + slice_tokens, F.col("n_tokens")) - F.col("start")
    servings = kept(servings.select("round", "source", "before", "_key", "_copy", "start", length.alias("length")))
    placed = running_total(servings, [], ["round", "source", "before"], "length", "at")
    cut = placed.withColumn("sequence_id", F.explode(F.expr(f"sequence(at div {window}, (at + length - 1) div {window})")))
    first = F.greatest(F.col("at"), F.col("sequence_id") * window)
    after = F.least(F.col("at") + F.col("length"), (F.col("sequence_id") + 1) * window)
    return cut.select(
        "_key", "_copy", (F.col("start") + first - F.col("at")).alias("start"), (after - first).alias("length"), "sequence_id", (first % window).alias("offset")
    )


def pack(docs: DataFrame, tokenizer: str, weights: DataFrame | None = None, window: int = WINDOW) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text, source, ...) into sequences of ``window`` tokens.

    Returns one row for each piece: doc_id, start (the document's tokens before
    it), length, doc_tokens, sequence_id, offset (its place in the sequence)
    and ids (little-endian 32-bit).  Every token is in exactly one piece, and
    all sequences but the last are full.  ``tokenizer`` is the path of a
    tokenizer file that every executor can read.  Null and empty texts consist of their end
    mark; documents without a source form a queue of their own; repeated rows
    are packed as often as they occur; an empty table gives no rows.
    """
    coded = written(with_ids(with_row_key(docs.select("doc_id", "text", "source")), tokenizer), "ids")
    counts = kept(coded.select("_key", "_copy", "source", "n_tokens"))
    pieces = layout(counts, weights, window).groupBy(F.col("_key").alias("_k"), F.col("_copy").alias("_c")).agg(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces")
    )
    joined = coded.join(pieces, (coded["_key"] == pieces["_k"]) & (coded["_copy"] == pieces["_c"])).select("doc_id", "coded", "n_tokens", "pieces")
    numbers = ["start", "length", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = encoder(tokenizer).type
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows = batch.slice(i, 256)
                lists = rows.column("pieces")
                flat, of = lists.flatten(), pc.list_parent_indices(lists)
                start, length, sequence, offset = (flat.field(k) for k in range(4))
                ids = [np.frombuffer(x.as_py(), kind).astype("<u4").tobytes() for x in rows.column("coded")]
                places = zip(of.to_pylist(), start.to_pylist(), length.to_pylist())
                parts = pa.array([ids[row][4 * at : 4 * (at + n)] for row, at, n in places], pa.binary())
                arrays = [rows.column("doc_id").take(of), start, length, rows.column("n_tokens").take(of), sequence, offset, parts]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *numbers, "ids"])

    schema = StructType([docs.schema["doc_id"], *[StructField(n, LongType()) for n in numbers], StructField("ids", BinaryType())])
    return joined.mapInArrow(run, schema)


def default_tokenizer() -> str:
    """The word-piece file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of all ``documents`` in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = pack(read_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
