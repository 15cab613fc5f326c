"""Loads that put right what a bucket delivered badly: repeated objects and rejected ones."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbarn import session
from logbarn.operators.salvage import frame_around_errors, salvage_entries
from logbarn.plans.decoded import DecodedBucket, decode_bucket, materialize
from logbarn.plans.ingest import current_asns, new_objects
from logbarn.plans.model import Feeds
from logbarn.plans.warehouse import Warehouse
from logbarn.sources.landed import LandedBucket


def _lines(bucket: LandedBucket) -> DataFrame:
    """``source_file, line_no, line``: each line of the bucket's readable objects once."""
    lines = bucket.text_lines().where("error is null")
    return lines.groupBy("source_file", "line_no").agg(F.coalesce(F.min("line"), F.lit("")).alias("line"))


def text_prints(lines: DataFrame) -> DataFrame:
    """``source_file, text_print``: equal for objects with the same lines in the same order.

    Every line is hashed with its number, so the hashes can be summed in any
    order, and a long object is added up in parts.
    """
    one = F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)"))
    other = F.bit_xor(F.xxhash64("line", "line_no"))
    return lines.groupBy("source_file").agg(F.concat_ws(":", F.count("*"), one, other).alias("text_print"))


def _differing(repeats: DataFrame, bucket: LandedBucket) -> DataFrame:
    """``source_file`` of the ``repeats`` whose text is not exactly that of their ``original``."""
    pairs = repeats.select("source_file", "original")
    names = materialize(pairs.select("source_file").union(pairs.select("original")).distinct())
    texts = bucket.restrict(names)
    # the newline at a text's end, which its lines don't show, is compared as one more line
    ends = names.join(texts.unfinished().withColumn("line", F.lit("open")), "source_file", "left")
    ends = ends.select("source_file", F.lit(-1).cast("bigint").alias("line_no"), F.coalesce("line", F.lit("closed")).alias("line"))
    lines = materialize(_lines(texts).unionByName(ends))
    sizes = lines.groupBy("source_file").agg(F.count("*").alias("n"))
    mine = lines.join(pairs, "source_file")
    theirs = lines.withColumnRenamed("source_file", "original")
    alike = mine.join(theirs, ["original", "line_no", "line"]).groupBy("source_file").agg(F.count("*").alias("alike"))
    counted = (
        pairs.join(alike, "source_file", "left")
        .join(sizes, "source_file")
        .join(sizes.select(F.col("source_file").alias("original"), F.col("n").alias("m")), "original")
    )
    same = counted.where((F.col("alike") == F.col("n")) & (F.col("n") == F.col("m")))
    return pairs.join(same, "source_file", "left_anti").select("source_file")


def find_originals(objects: DataFrame, bucket: LandedBucket) -> DataFrame:
    """Add ``original``: the first object with exactly the same text, which may be the object itself.

    ``objects`` has ``source_file, updated_at, text_print, loaded``.  Objects
    loaded earlier come first, then those that arrived first, then by name; one
    without an arrival time comes last.  Objects that share a print are compared
    line by line with the first of them; those that differ are compared among
    themselves again, until none is left.  An object whose original has left
    the bucket can't be compared, so it counts as a new one.
    """
    left, settled = objects, None
    while True:
        rank = F.struct(~F.col("loaded"), F.col("updated_at").isNull(), "updated_at", "source_file")
        firsts = left.groupBy("text_print").agg(F.min(rank)["source_file"].alias("original"))
        paired = materialize(left.join(firsts, "text_print"))
        other = materialize(_differing(paired.where("source_file != original"), bucket))
        done = paired.join(other, "source_file", "left_anti")
        settled = done if settled is None else settled.unionByName(done)
        if other.isEmpty():
            return settled
        left = paired.join(other, "source_file", "left_semi").drop("original")


def load_deliveries_once(spark: SparkSession, bucket: LandedBucket, root: str, feeds: Feeds | None = None) -> DataFrame:
    """Load the new objects of a bucket, without the facts of those delivered before under another name.

    Repeated objects get a manifest row with the status 'repeated', so they are
    not read again.  The warehouse keeps a print of every object loaded this
    way, and later loads compare theirs with it.  Returns all these objects:
    ``source_file, original, entries`` and ``counted``, the facts that stay.
    """
    session.configure(spark)
    warehouse = Warehouse(spark, root)
    todo = materialize(new_objects(bucket, warehouse))
    if todo.isEmpty():
        return _deliveries(warehouse)
    new = bucket.restrict(todo)
    decoded = decode_bucket(new)
    accepted = decoded.status.where("accepted and entries > 0").select("source_file", "entries")
    known = warehouse.table("deliveries").where("source_file = original")
    objects = (
        accepted.join(todo.select("source_file", "updated_at"), "source_file").join(text_prints(_lines(new)), "source_file")
        .withColumn("loaded", F.lit(False))
        .unionByName(known.select("source_file", "entries", "updated_at", "text_print", F.lit(True).alias("loaded")))
    )
    found = materialize(find_originals(objects, bucket).where("not loaded"))
    repeated = found.where("source_file != original").select("source_file", F.lit("repeated").alias("outcome"))
    once = replace(
        decoded,
        status=decoded.status.join(repeated, "source_file", "left"),
        entries=decoded.entries.join(repeated, "source_file", "left_anti"),
    )
    staged = warehouse.stage_batch(warehouse.next_batch_id(), once, current_asns(warehouse, feeds))
    counted = F.when(F.col("source_file") == F.col("original"), F.col("entries")).otherwise(0).cast("bigint")
    rows = found.select("source_file", "original", "updated_at", "text_print", "entries", counted.alias("counted"))
    warehouse.publish_batch(staged, warehouse.add_folders("deliveries", rows, staged.batch_id))
    return _deliveries(warehouse)


def _deliveries(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("deliveries").select("source_file", "original", "entries", "counted")


def salvage_rejected(spark: SparkSession, bucket: LandedBucket, root: str) -> DataFrame:
    """Load the valid entries of the rejected objects that can be read; return all facts salvaged so far.

    The text left out goes to the table ``discarded`` with its reason, and the
    manifest calls the objects 'salvaged', so another run adds nothing.
    """
    session.configure(spark)
    warehouse = Warehouse(spark, root)
    rejected = materialize(warehouse.manifest().where("status = 'error'"))
    framed = materialize(frame_around_errors(bucket.restrict(rejected).text_lines()))
    if not framed.isEmpty():
        entries, discarded = salvage_entries(framed)
        entries = materialize(entries)
        found = entries.groupBy("source_file").agg(F.count("*").alias("found"))
        status = (
            rejected.join(framed.select("source_file").distinct(), "source_file").join(found, "source_file", "left")
            .select("source_file", F.lit(True).alias("accepted"), F.coalesce("found", F.lit(0)).cast("bigint").alias("entries"),
                    "first_bad_index", "error", F.lit("salvaged").alias("outcome"))
        )
        decoded = DecodedBucket(status.select("source_file"), framed, entries, status, entries)
        staged = warehouse.stage_batch(warehouse.next_batch_id(), decoded)
        warehouse.publish_batch(staged, warehouse.add_folders("discarded", discarded, staged.batch_id))
    salvaged = warehouse.manifest().where("status = 'salvaged'").select("source_file")
    return warehouse.resolved_requests().join(salvaged, "source_file", "left_semi").drop("date")
