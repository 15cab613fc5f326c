"""Log objects stored as files in one flat bucket folder (local, HDFS, gs://...)."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbarn.sources.objects import gunzip_objects

log = logging.getLogger(__name__)

#: Unreadable objects named in the log of one scan.
LOGGED_ERRORS = 100
#: Reader options: raw local file access, so that names containing ':' (as in
#: timestamped object names) are readable without a checksum side file.
#: Other file systems ignore them.
RAW_LOCAL = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _reader(spark: SparkSession):
    return spark.read.format("binaryFile").option("recursiveFileLookup", "false").options(**RAW_LOCAL)


def object_names(spark: SparkSession, path: str) -> dict[str, str]:
    """Names of all files directly in ``path``, empty ones included, with their percent-encoded form; no file is opened."""
    found = [name.rsplit("/", 1)[-1] for name in _reader(spark).load(path).inputFiles()]
    return {unquote(name): name for name in sorted(found)}


def read_objects(spark: SparkSession, path: str, encoded_names: list[str] | None = None) -> DataFrame:
    """Files directly in ``path`` (no recursion) as ``(source_file, content)``.

    Every file is read whatever its suffix, or only those named (see
    ``object_names``): Spark applies that filter to its file listing, so no
    other file is opened.  ``source_file`` is the object's name within the folder.
    """
    files = _reader(spark).load(path)
    if encoded_names is not None:
        files = files.where(F.col("_metadata.file_name").isin(encoded_names))
    return files.select(F.substring_index("path", "/", -1).alias("source_file"), "content")


@dataclass(frozen=True)
class FolderBucket:
    """Objects of a bucket folder (see ``object_names``), to be loaded like a landed bucket."""

    spark: SparkSession
    path: str
    names: dict[str, str]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "FolderBucket":
        return cls(spark, path, object_names(spark, path))

    def objects_listed(self) -> DataFrame:
        """One row per object: ``source_file``."""
        return self.spark.createDataFrame([(name,) for name in self.names], "source_file string")

    def restrict(self, objects: DataFrame) -> "FolderBucket":
        """Only the objects named in ``objects.source_file``.

        Their names come to the driver, which lists the folder for Spark anyway.
        """
        wanted = {row[0] for row in objects.select("source_file").distinct().collect()}
        return FolderBucket(self.spark, self.path, {name: self.names[name] for name in self.names if name in wanted})

    def text_lines(self) -> DataFrame:
        """Lines of every object, plus unreadable-object rows (see ``gunzip_objects``)."""
        return gunzip_objects(read_objects(self.spark, self.path, list(self.names.values())))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Gunzipped lines of every object in the folder, with unreadable ones reported.

    Returns ``source_file, line_no, line, error`` as ``gunzip_objects`` does.
    """
    return gunzip_objects(read_objects(spark, path))


def scan_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines ``(source_file, line_no, line)`` of every readable object.

    Objects that are not gzip, truncated or not UTF-8 have no lines; each is
    logged as a warning, up to ``LOGGED_ERRORS`` of them, with their number.
    """
    bad = unreadable_files(spark, path)
    count = bad.count()
    if count:
        log.warning("%d objects of %s cannot be read", count, path)
        for row in bad.limit(LOGGED_ERRORS).collect():
            log.warning("%s: %s", row["source_file"], row["error"])
    return read_log_files(spark, path).where(F.col("error").isNull()).drop("error")


def unreadable_files(spark: SparkSession, path: str) -> DataFrame:
    """``(source_file, error)`` for each object of the folder that cannot be read."""
    return read_log_files(spark, path).where(F.col("error").isNotNull()).select("source_file", "error")
