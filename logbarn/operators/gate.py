"""Accept an object only if it is readable, fully framed and every entry is valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Per-object outcome of decoding.
STATUS_COLUMNS = ["source_file", "accepted", "entries", "first_bad_index", "error"]


def file_status(listed: DataFrame, framed: DataFrame, records: DataFrame) -> DataFrame:
    """One row per listed object: ``source_file, accepted, entries, first_bad_index, error``.

    ``listed`` has one row per object (``source_file``), ``framed`` is the
    output of ``frame_json_values`` and ``records`` that of
    ``parse_log_records``.  An object with no values is accepted with zero
    entries.  ``first_bad_index`` is the smallest index of an invalid or
    unframable value (null when accepted or unreadable); ``error`` describes
    the first problem.
    """
    problems = framed.where(F.col("error").isNotNull()).select(
        "source_file",
        "entry_index",
        F.lit(0).alias("ok"),
        F.col("entry_index").isNull().alias("unreadable"),
        "error",
    )
    outcomes = records.select(
        "source_file",
        "entry_index",
        F.col("valid").cast("int").alias("ok"),
        F.lit(False).alias("unreadable"),
        "error",
    )
    per_object = (
        outcomes.unionByName(problems)
        .groupBy("source_file")
        .agg(
            F.sum("ok").alias("valid_entries"),
            F.max("unreadable").alias("unreadable"),
            F.min(F.when(F.col("ok") == 0, F.col("entry_index"))).alias("first_bad_index"),
            F.min_by(
                "error", F.when(F.col("ok") == 0, F.coalesce(F.col("entry_index"), F.lit(-1)))
            ).alias("error"),
        )
    )
    joined = listed.select("source_file").join(per_object, "source_file", "left")
    unreadable = F.coalesce(F.col("unreadable"), F.lit(False))
    accepted = ~unreadable & F.col("first_bad_index").isNull()
    return joined.select(
        "source_file",
        accepted.alias("accepted"),
        F.when(accepted, F.coalesce(F.col("valid_entries"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
            "entries"
        ),
        F.when(~unreadable, F.col("first_bad_index")).alias("first_bad_index"),
        F.when(~accepted, F.col("error")).alias("error"),
    )


def accepted_entries(records: DataFrame, status: DataFrame) -> DataFrame:
    """Valid entries of accepted objects, with their lineage columns."""
    ok = status.where(F.col("accepted")).select("source_file")
    return records.where(F.col("valid")).join(ok, "source_file", "left_semi").drop("valid", "error")


def gate_files(listed: DataFrame, framed: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted entries, per-object status)`` for one set of objects."""
    status = file_status(listed, framed, records)
    return accepted_entries(records, status), status
