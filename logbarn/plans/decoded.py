"""One decoding pass over a bucket, shared by loads and reports.

Framing and record decoding are the expensive steps of every job; they run
once into a single outcomes table (one row per value or framing error), which
is read several times (per-object status, accepted entries, the
network seed).  They are therefore stored once as Parquet in the cluster's
shared checkpoint folder, which also cuts the lineage so a lost executor only
recomputes its own partitions of the later steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbarn import session
from logbarn.operators.decode import parse_log_records
from logbarn.operators.framing import frame_marked_values
from logbarn.operators.gate import accepted_entries, file_status
from logbarn.sources.landed import LandedBucket


@dataclass
class DecodedBucket:
    """Frames, records, per-object status and accepted entries of a bucket."""

    listed: DataFrame
    framed: DataFrame  # the framer's error rows: unframable positions and unreadable objects
    records: DataFrame
    status: DataFrame
    entries: DataFrame

    def restrict(self, names: DataFrame) -> "DecodedBucket":
        """The decoded results of only the objects named in ``names.source_file``.

        Decoding an object does not depend on the other objects, so a decode of
        many objects can be committed in several batches.
        """
        keep = names.select("source_file").distinct()

        def only(df: DataFrame) -> DataFrame:
            return df.join(keep, "source_file", "left_semi")

        return DecodedBucket(only(self.listed), only(self.framed), only(self.records), only(self.status),
                             only(self.entries))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    session.shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: The JVM only interprets longer methods, and decoding generates some unless Spark keeps to this limit.
COMPILED_BYTES = "8000"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared folder: readers take only the columns they use."""
    spark, limit = df.sparkSession, "spark.sql.codegen.hugeMethodLimit"
    path, before = session.new_work_dir(spark, name), spark.conf.get(limit)
    spark.conf.set(limit, COMPILED_BYTES)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(limit, before)
    return spark.read.schema(df.schema).parquet(path)


def _gated(listed: DataFrame, outcomes: DataFrame, status: DataFrame | None = None) -> DecodedBucket:
    records = outcomes.where(F.col("framed")).drop("framed")
    framed = outcomes.where(~F.col("framed")).select("source_file", "entry_index", "error")
    status = file_status(listed, framed, records) if status is None else status
    return DecodedBucket(listed, framed, records, status, accepted_entries(records, status))


def _outcomes(bucket: LandedBucket, keep: bool = True) -> DataFrame:
    text = bucket.text_lines()
    return parse_log_records(frame_marked_values(text, stored) if keep else frame_marked_values(text), keep_unframed=True)


def decode_bucket(bucket: LandedBucket, keep: bool = True) -> DecodedBucket:
    """Frame, parse and gate every listed object of ``bucket``.

    With ``keep`` (the default) the checked lines and decoded records are
    materialised once; otherwise every consumer recomputes them.
    """
    outcomes = _outcomes(bucket, keep)
    return _gated(bucket.objects_listed(), stored(outcomes, "decoded") if keep else outcomes)


#: Files that the decoded records of one arrival date are spread over.
FILES_PER_DATE = 8


def decode_by_arrival(bucket: LandedBucket) -> Callable[[dt.date], DecodedBucket]:
    """Decode every listed object of ``bucket`` once; return a function giving the objects of one UTC arrival date.

    The records are stored in a folder for each date, so that taking the dates
    one by one reads each record's folder for its own date only.
    """
    listed = materialize(bucket.objects_listed().withColumn("arrived", F.to_date("updated_at")))
    outcomes = _outcomes(bucket).join(listed.select("source_file", "arrived"), "source_file")
    spark = listed.sparkSession
    path = session.new_work_dir(spark, "decoded")
    spread = F.pmod(F.xxhash64("source_file"), F.lit(FILES_PER_DATE))
    outcomes.repartition("arrived", spread).write.partitionBy("arrived").parquet(path)
    records = spark.read.schema(outcomes.schema).parquet(path)
    status = materialize(_gated(listed, records.drop("arrived")).status.join(listed.select("source_file", "arrived"), "source_file"))

    def arrived_on(date: dt.date) -> DecodedBucket:
        listed_then, records_then, status_then = (df.where(F.col("arrived") == F.lit(date)).drop("arrived") for df in (listed, records, status))
        return _gated(listed_then, records_then, status_then)

    return arrived_on
