"""A log bucket landed as tables.

``listing``  one row per object: ``object_name, generation, updated_at, content_type``.
``lines``    gunzipped text of objects, one row per physical line:
             ``source_file, line_no, line``.
``objects``  raw bytes of objects that need byte-level handling:
             ``object_name, content``.

The listing is the bucket: objects not listed are ignored, and a listed object
found in neither table is an empty object.  Repeated copies of a row (same
object and line number, or same object name) are read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbarn.sources.objects import gunzip_objects, unfinished_objects


@dataclass(frozen=True)
class LandedBucket:
    """The three landed tables of one bucket."""

    listing: DataFrame
    lines: DataFrame
    objects: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "LandedBucket":
        """Read ``object_listing``, ``log_lines`` and ``log_objects`` Parquet tables."""
        return cls(
            listing=spark.read.parquet(f"{folder}/object_listing.parquet"),
            lines=spark.read.parquet(f"{folder}/log_lines.parquet"),
            objects=spark.read.parquet(f"{folder}/log_objects.parquet"),
        )

    def objects_listed(self) -> DataFrame:
        """One row per listed object: ``source_file, updated_at, generation``.

        A name listed twice keeps its first arrival.
        """
        return self.listing.groupBy(F.col("object_name").alias("source_file")).agg(
            F.min("updated_at").alias("updated_at"), F.min("generation").alias("generation")
        )

    def restrict(self, names: DataFrame) -> "LandedBucket":
        """The same bucket limited to the objects named in ``names.source_file``."""
        keep = names.select(F.col("source_file").alias("object_name")).distinct()
        return LandedBucket(
            listing=self.listing.join(keep, "object_name", "left_semi"),
            lines=self.lines,
            objects=self.objects,
        )

    def text_lines(self) -> DataFrame:
        """Physical lines of every listed object, plus unreadable-object rows.

        Returns ``source_file, line_no, line, error`` (see ``gunzip_objects``).
        Copies of a line may still be present; the framer drops them.
        """
        listed = self.listing.select(F.col("object_name").alias("source_file")).distinct()
        text = self.lines.select("source_file", "line_no", "line").join(listed, "source_file", "left_semi")
        return text.withColumn("error", F.lit(None).cast("string")).unionByName(gunzip_objects(self.raw_objects()))

    def raw_objects(self) -> DataFrame:
        """``source_file, content`` of the listed objects that are landed as bytes."""
        listed = self.listing.select(F.col("object_name").alias("source_file")).distinct()
        raw = self.objects.select(F.col("object_name").alias("source_file"), "content")
        return raw.join(listed, "source_file", "left_semi").dropDuplicates(["source_file"])

    def unfinished(self) -> DataFrame:
        """``source_file`` of the listed objects whose last line has no newline."""
        return unfinished_objects(self.raw_objects())
