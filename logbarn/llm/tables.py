"""Reading input tables, keeping intermediate ones, and running totals over large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbarn.session import configure, new_work_dir, shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, on any file system that Spark reads."""
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's checkpoint folder, without its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


#: Bytes of a row group of a written table; tasks can't share one, so they should be small against a task's input.
ROW_GROUP = 1 << 24


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as compressed Parquet in the shared folder: for wide rows such as texts."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Words of 64 bits in the filter of ``possible_members``: its broadcast table never has more rows.
FILTER_WORDS = 1 << 17


def possible_members(df: DataFrame, value: Column, members: DataFrame, into: str) -> DataFrame:
    """Add boolean ``into``: false only where the 64-bit hash ``value`` is not in the one column of ``members``.

    Spares most rows the shuffle of a join with ``members``.  The bits of all
    members are gathered in a table of fixed size, which is broadcast; the more
    members, the more other rows pass, and the join that follows drops them.
    """
    hashed = F.xxhash64(members[members.columns[0]])
    bits = members.select(F.pmod(hashed, F.lit(FILTER_WORDS)).alias("_slot"), F.expr("1L").alias("_one"), hashed.alias("_h"))
    bits = bits.groupBy("_slot").agg(F.bit_or(F.expr("shiftleft(_one, cast(shiftrightunsigned(_h, 40) % 64 as int))")).alias("_bits"))
    rows = df.withColumn("_v", F.xxhash64(value))
    joined = rows.join(F.broadcast(bits), F.pmod(rows["_v"], F.lit(FILTER_WORDS)) == bits["_slot"], "left")
    found = F.expr("coalesce(shiftright(_bits, cast(shiftrightunsigned(_v, 40) % 64 as int)) & 1L = 1L, false)")
    return joined.select(*[rows[c] for c in df.columns], found.alias(into))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_key`` and ``_copy``, which together name one row, also in a later reading of the table.

    ``_key`` is a hash of doc_id and text.  Rows that share one (repeated rows,
    as a rule) are numbered by ``_copy``; only they are sorted for that.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    repeated = kept(keyed.groupBy("_key").count().where("count > 1").select("_key"))
    if repeated.isEmpty():
        return keyed.withColumn("_copy", F.lit(0))
    marked = possible_members(keyed, F.col("_key"), repeated, "_again")
    number = F.row_number().over(Window.partitionBy("_key").orderBy("doc_id", "text")) - 1
    once = marked.where("not _again").withColumn("_copy", F.lit(0))
    return once.unionByName(marked.where("_again").withColumn("_copy", number)).drop("_again")


def without_rows(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """``keyed`` (see ``with_row_key``) without the rows whose _key and _copy are in ``dropped``, and without these columns."""
    marked = possible_members(keyed, F.col("_key"), dropped.select("_key"), "_maybe")
    left = marked.where("_maybe").join(dropped, ["_key", "_copy"], "left_anti")
    columns = [c for c in keyed.columns if c not in ("_key", "_copy")]
    return marked.where("not _maybe").select(*columns).unionByName(left.select(*columns))


def same(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    """Join condition: equal in every named column, with null equal to null."""
    condition = F.lit(True)
    for name in names:
        condition = condition & left[name].eqNullSafe(right[name])
    return condition


def running_total(df: DataFrame, groups: Sequence[str], order: Sequence[str], size: str | None, into: str) -> DataFrame:
    """Add ``into``: the sum of ``size`` (or the number of rows) before each row of its group.

    Rows are dealt out by ranges of (groups, order), so a group of any size
    spans many tasks; only one subtotal per range and group is added up
    centrally.  Rows equal in ``order`` may come in either order.
    """
    amount = F.lit(1).cast("long") if size is None else F.col(size)
    ranged = kept(df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy("_range", *groups).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_range", *groups, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_range", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = ranged.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    names = ["_range", *groups]
    return rows.join(totals, same(rows, totals, names)).select(
        *[rows[c] for c in df.columns], (F.col("_before") + F.col("_inside")).cast("long").alias(into)
    )
