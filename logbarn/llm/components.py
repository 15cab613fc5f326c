"""Distributed union-find: connected components of a graph of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import kept


def _star(pairs: DataFrame) -> DataFrame:
    """Each ``a`` with its ``b``s, and the smallest value ``low`` among them and ``a`` itself.

    The minimum is aggregated before the shuffle and joined back, so the
    neighbours of one node never have to meet in one task.
    """
    low = pairs.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
    return pairs.join(low, pairs["a"] == low["hub"]).select("a", "b", F.least("a", "least").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for all ends of ``links`` (a, b).

    Alternates large-star and small-star steps: every node is linked to the
    least node it knows until nothing changes, which takes a number of rounds
    logarithmic in the size of a component.  ``links`` may repeat, may name a
    pair in either direction, and may be empty; rows with a null are left out.
    """
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    pairs = kept(links.where("a is not null and b is not null and a <> b").select(*ordered).distinct())
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        star = _star(large)
        small = star.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(star.select("a", F.col("low").alias("b")))
        pairs = kept(small.where("a <> b").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    ends = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return ends.unionByName(roots)

