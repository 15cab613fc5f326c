"""Row-count metrics on decoder outputs.

``DataFrame.observe`` records how many rows an operator produced while the
query runs.  Catalyst does not push later filters below an observation, so it
also keeps long decoding expressions from being copied into every predicate
that reads their result.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ids = itertools.count()


def observed(df: DataFrame, name: str, *extra) -> DataFrame:
    """``df`` with its row count (and ``extra`` aggregate columns) observed as ``name``."""
    return df.observe(f"{name}_{next(_ids)}", F.count(F.lit(1)).alias("rows"), *extra)
