"""Read the valid entries of objects that were rejected for others.

The text of an object is framed like any other, but an error does not end it:
reading goes on at the next line.  What is left out is returned with the reason.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbarn.operators.decode import parse_log_records
from logbarn.operators.framing import frame_text, repair_trailing_comma


def _frame_around_errors(pdf: pd.DataFrame) -> pd.DataFrame:
    lines = pdf.drop_duplicates("line_no").sort_values("line_no")["line"]
    rows = pd.DataFrame(frame_text("\n".join(lines), go_on=True), columns=["entry_index", "text", "error"])
    return rows.assign(source_file=pdf["source_file"].iloc[0])


def frame_around_errors(text_lines: DataFrame) -> DataFrame:
    """``source_file, entry_index, text, error``: the JSON values and the discarded pieces of each readable object.

    ``error`` is null for a value.  An object without any text gives no rows.
    """
    lines = text_lines.where("error is null").select(
        "source_file", "line_no", repair_trailing_comma(F.coalesce("line", F.lit(""))).alias("line")
    )
    return lines.groupBy("source_file").applyInPandas(
        _frame_around_errors, "source_file string, entry_index bigint, text string, error string"
    )


def salvage_entries(framed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(entries, discarded)`` of objects framed by ``frame_around_errors``.

    ``entries`` are decoded like those of accepted objects; ``entry_index``
    numbers an object's salvaged entries from 0.  ``discarded`` has all other
    text with its error, and numbers values and discarded pieces together.
    """
    values = framed.where("error is null").select("source_file", "entry_index", F.col("text").alias("json"))
    records = parse_log_records(values)
    in_text = Window.partitionBy("source_file").orderBy("entry_index")
    entries = records.where("valid").drop("valid", "error").withColumn(
        "entry_index", (F.row_number().over(in_text) - 1).cast("bigint")
    )
    invalid = records.where("not valid").select("source_file", "entry_index", "error")
    discarded = framed.where("error is not null").unionByName(
        framed.drop("error").join(invalid, ["source_file", "entry_index"])
    )
    return entries, discarded.select("source_file", "entry_index", "text", "error")
