"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

Two fingerprints within ``radius`` bits always share a bucket: each of the
``2 ** (radius + 1) - 1`` bit masks drops the bits whose code is orthogonal to
it, and for any ``radius`` bits there is a mask that drops them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import kept, read_table, with_row_key, without_rows

#: Points of one bucket that a task holds at once; a larger bucket is split by finer masks.
BUCKET_POINTS = 1 << 17
#: Points compared with each other directly; 1024 points are all there can be once ten bits are free.
DIRECT_POINTS = 1 << 10
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of a whole text; 0 for a text without words.

    A-Z become lower case, words are split at ASCII white space, and shingles
    of ``shingle_words`` words (the whole text if it has fewer) count as often
    as they occur.  A bit is set if more than half of the shingle hashes set it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], seed) for i, j in spans), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for i in range(0, last, BLOCK):
        part = hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with the signed 64-bit fingerprint ``fp`` of each row instead of its text."""
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle_words) for x in batch.column("text")]
            signed = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(signed)], [*names, "fp"])

    return docs.mapInArrow(run, docs.drop("text").schema.add("fp", "long"))


@lru_cache(maxsize=4096)
def finer_masks(mask: int, radius: int) -> tuple[int, ...]:
    """Masks that keep all bits of ``mask`` and about half of the others.

    Any two values that agree on ``mask`` and differ in at most ``radius``
    bits agree on one of them.  The first level starts from mask 0.
    """
    free = [i for i in range(64) if not mask >> i & 1]
    codes = (1 << (radius + 1)) - 1
    found = []
    for v in range(1, codes + 1):
        kept_bits = sum(1 << bit for k, bit in enumerate(free) if (((k % codes) + 1) & v).bit_count() & 1)
        found.append(mask | kept_bits)
    return tuple(dict.fromkeys(found))


def link_points(points: np.ndarray, mask: int, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect exactly the sorted distinct ``points`` (equal on ``mask``) within reach of each other.

    Links go from the members of a connected set to its first point: there are
    fewer links than points for each set, never all pairs.
    """
    if len(points) < 2:
        return []
    if (np.bitwise_count(points[1:] ^ points[:-1]) <= radius).all():
        return [(points[1:], np.repeat(points[:1], len(points) - 1))]
    if len(points) == 2:
        return []
    if len(points) > DIRECT_POINTS:
        if mask in finer_masks(mask, radius):  # too few bits are free to split the points any further
            return dense_links(points, radius)
        links = []
        for finer in finer_masks(mask, radius):
            for run in equal_runs(points, finer):
                links += link_points(run, finer, radius)
        return links
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= radius
    links, unseen = [], np.ones(len(points), bool)
    for i in range(len(points)):
        if not unseen[i]:
            continue
        unseen[i] = False
        edge, group = np.array([i]), []
        while len(edge):
            edge = np.flatnonzero(near[edge].any(axis=0) & unseen)
            unseen[edge] = False
            group.append(edge)
        members = np.concatenate(group)
        if len(members):
            links.append((points[members], np.repeat(points[i : i + 1], len(members))))
    return links


def dense_links(points: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The links of ``link_points``, from comparing all points in blocks of at most ``DIRECT_POINTS`` ** 2 pairs."""
    links, unseen = [], points
    rows = max(DIRECT_POINTS**2 // len(points), 1)
    while len(unseen):
        first, unseen = unseen[:1], unseen[1:]
        edge, group = [first], []
        while edge:
            part = edge.pop()
            near = (np.bitwise_count(part[:, None] ^ unseen[None, :]) <= radius).any(axis=0)
            found, unseen = unseen[near], unseen[~near]
            group.append(found)
            edge += [found[i : i + rows] for i in range(0, len(found), rows)]
        members = np.concatenate(group)
        if len(members):
            links.append((members, np.repeat(first, len(members))))
    return links


def equal_runs(points: np.ndarray, mask: int) -> Iterator[np.ndarray]:
    """The points grouped by their masked bits; groups of one are left out."""
    keys = points & np.uint64(mask)
    order = np.lexsort((points, keys))
    points, keys = points[order], keys[order]
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(points)]))
    for k in np.flatnonzero(ends - starts > 1):
        yield points[starts[k] : ends[k]]


def _bucket_links(radius: int, limit: int):
    """Task over rows (mask, key, fp) sorted by all three: links, and rows of buckets above ``limit`` under finer masks."""

    def batch(masks, a, b) -> pa.RecordBatch:
        arrays = [pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (masks, a, b)]
        return pa.RecordBatch.from_arrays(arrays, ["mask", "a", "b"])

    def passed_on(points: np.ndarray, mask: int) -> Iterator[pa.RecordBatch]:
        for finer in finer_masks(mask, radius):
            yield batch(np.full(len(points), finer, np.uint64), points, points)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, split = np.zeros((3, 0), np.uint64), None
        for rows in _and_end(batches):
            if rows is not None:
                columns = [rows.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in range(3)]
                held = np.concatenate((held, np.stack(columns)), axis=1)
            if not held.shape[1]:
                continue
            changes = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0)) + 1
            starts, ends = np.concatenate(([0], changes)), np.concatenate((changes, held.shape[1:]))
            whole = len(starts) if rows is None else len(starts) - 1
            found = []
            for k in np.flatnonzero((ends[:whole] - starts[:whole] > 1) | (np.arange(whole) == 0)):
                mask, key, points = int(held[0, starts[k]]), int(held[1, starts[k]]), held[2, starts[k] : ends[k]]
                if split == (mask, key):
                    yield from passed_on(points, mask)
                else:
                    found += link_points(points, mask, radius)
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield batch(np.zeros(len(a), np.uint64), a, b)
            if rows is None:
                return
            held = held[:, starts[whole] :]
            last = int(held[0, 0]), int(held[1, 0])
            if held.shape[1] > limit or split == last:
                split = last
                yield from passed_on(held[2], last[0])
                held = held[:, :0]

    return run


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_links(points: DataFrame, radius: int, limit: int = BUCKET_POINTS) -> DataFrame:
    """Links (a, b) that connect the distinct values ``fp`` of ``points`` within ``radius`` bits of each other."""
    masks = F.array(*[F.lit(_signed(m)) for m in finer_masks(0, radius)])
    rows = points.select("fp").distinct().select("fp", F.explode(masks).alias("mask"))
    links = None
    while True:
        keyed = rows.select("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp")
        sorted_rows = keyed.repartition("mask", "key").sortWithinPartitions("mask", "key", "fp")
        found = kept(sorted_rows.mapInArrow(_bucket_links(radius, limit), "mask long, a long, b long"))
        new = found.where("mask = 0").select("a", "b")
        links = new if links is None else links.unionByName(new)
        rows = found.where("mask <> 0").select(F.col("a").alias("fp"), "mask")
        if rows.isEmpty():
            return links


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _named_groups(prints: DataFrame, radius: int) -> DataFrame:
    """``prints`` (doc_id, fp, ...) with ``component_id``, the smallest doc_id reachable."""
    groups = connected_components(near_links(prints, radius))
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    member = first.join(groups, first["fp"] == groups["node"], "left").select(
        F.col("fp").alias("_fp"), "least", F.coalesce("component", "fp").alias("_component")
    )
    member = kept(member)
    names = member.groupBy("_component").agg(F.min("least").alias("component_id"))
    return prints.join(member.join(names, "_component").drop("least"), F.col("fp") == F.col("_fp")).drop("_fp")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row for each row of ``docs`` (doc_id, text, ...): doc_id,
    fingerprint (16 hex digits) and component_id, the smallest doc_id
    reachable.  Null and empty texts have fingerprint zero and are linked like
    any other; rows with a null doc_id take part but never name a component
    (its id is null if no member has one).  An empty table gives no rows.
    """
    named = _named_groups(kept(with_fingerprints(docs.select("doc_id", "text"), shingle_words)), radius)
    return named.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with only the smallest doc_id of each near-duplicate group.

    Exactly one row of each group stays, also where rows or ids repeat; a null
    doc_id stays only if the whole group has none.
    """
    keyed = with_row_key(docs)
    prints = kept(with_fingerprints(keyed.select("doc_id", "_key", "_copy", "text"), shingle_words))
    named = kept(_named_groups(prints, radius))
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_key", "_copy")
    first = named.groupBy("_component").agg(F.min(place).alias("first"))
    dropped = named.join(first, "_component").where((F.col("first._key") != F.col("_key")) | (F.col("first._copy") != F.col("_copy")))
    return without_rows(keyed, dropped.select("_key", "_copy"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: four-word shingles, up to four differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
