"""Incremental aggregates kept as tables, one partition per micro-batch.

Each micro-batch writes its partial sums to ``<root>/epoch=N`` with overwrite,
so a batch replayed after a failure replaces its own output and totals stay
exact.  Exact distinct counts keep the set of (group, value) pairs seen so
far; a batch adds only pairs not present in earlier epochs and counts them.
All state lives in the shared folder, so it survives executor loss and
query restarts, and totals are a grouped sum over the partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored rows, none if nothing is stored yet; any other failure to read them is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


class PartialSums:
    """Per-epoch partial sums of numeric measures by key."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], measures: list[str], schema: str):
        self.spark, self.path, self.keys, self.measures = spark, path.rstrip("/"), keys, measures
        self.schema = schema + ", epoch bigint"

    def add(self, epoch: int, partial: DataFrame) -> None:
        partial.select(*self.keys, *self.measures).write.mode("overwrite").parquet(f"{self.path}/epoch={epoch}")

    def totals(self) -> DataFrame:
        rows = _read(self.spark, self.path, self.schema)
        return rows.groupBy(*self.keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in self.measures])


class SeenPairs:
    """The distinct (key..., value) pairs seen so far, one partition per epoch."""

    def __init__(self, spark: SparkSession, path: str, cols: list[str], schema: str):
        self.spark, self.path, self.cols = spark, path.rstrip("/"), cols
        self.schema = schema + ", epoch bigint"

    def add(self, epoch: int, pairs: DataFrame) -> DataFrame:
        """Record the batch's pairs; return those not seen in earlier epochs."""
        seen = _read(self.spark, self.path, self.schema)
        earlier = seen.where(F.col("epoch") < epoch).select(*self.cols)
        new = pairs.select(*self.cols).distinct().join(earlier, self.cols, "left_anti")
        target = f"{self.path}/epoch={epoch}"
        new.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)
