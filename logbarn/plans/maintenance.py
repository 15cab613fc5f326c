"""Upkeep of a warehouse: merging small fact files and erasing a client.

Both write new folders and switch to them with one new version, so readers see
the old state or the new one.  Folders replaced are deleted if this process
wrote them; others are reported in the log for the storage's own clean-up.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbarn.functions.addresses import with_canonical_ip
from logbarn.operators import star
from logbarn.plans.decoded import materialize
from logbarn.plans.warehouse import Folder, Warehouse

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000


class CompactionMismatch(RuntimeError):
    """The merged files don't hold the same facts as the ones they would replace."""


def _fingerprint(facts: DataFrame) -> list:
    """Rows and a sum of row hashes for each date: equal for equal facts in any order."""
    columns = [c for c in facts.columns if c != "attempt"]
    total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return sorted(facts.groupBy("date").agg(F.count("*").alias("n"), total.alias("hashes")).collect())


def _with_place(facts: DataFrame, files: DataFrame) -> DataFrame:
    """``facts`` with ``_file``, the number of the merged file of its date that each row goes to."""
    placed = facts.select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))
    place = F.col("before") + F.col("row")
    return placed.join(files.select("path", "before"), "path").withColumn("_file", F.floor(place / ROWS_PER_FILE)).drop("path", "row", "before")


def fact_files(warehouse: Warehouse, folders: list[Folder]) -> DataFrame:
    """``date, path, n, before``: each fact file with its rows, and the rows of its date in earlier files."""
    facts = warehouse.read_folders("requests", folders)
    files = facts.select("date", F.col("_metadata.file_path").alias("path")).groupBy("date", "path").agg(F.count("*").alias("n"))
    # one row for each file, so the window is short
    return files.selectExpr("*", "sum(n) over (partition by date order by path) - n as before")


def compact(warehouse: Warehouse) -> int:
    """Give each date as few fact files as ``ROWS_PER_FILE`` allows; return the number of dates rewritten.

    Dates that have no file too many are left as they are.  A row's place in
    its date follows from its file and its number there, so rows are dealt out
    to the new files in one shuffle without being sorted.
    """
    folders = warehouse.folders("requests")
    if not folders:
        return 0
    dates = fact_files(warehouse, folders).groupBy("date").agg(F.count("*").alias("files"), F.sum("n").alias("n"))
    todo = {str(r["date"]) for r in dates.where(F.col("files") > F.ceil(F.col("n") / ROWS_PER_FILE)).select("date").collect()}
    old = [f for f in folders if f.path.rsplit("date=", 1)[1] in todo]
    if not old:
        return 0
    facts = warehouse.read_folders("requests", old)
    dealt = _with_place(facts, fact_files(warehouse, old)).repartition("date", "_file").drop("_file", "attempt")
    new = warehouse.add_folders("requests", dealt.sortWithinPartitions("date"), maxRecordsPerFile=ROWS_PER_FILE)
    if _fingerprint(facts) != _fingerprint(warehouse.read_folders("requests", new)):
        raise CompactionMismatch("merged facts differ; the old files stay in use")
    warehouse.switch(new, old)
    _report_left(warehouse.remove_unused(old))
    return len(todo)


def _report_left(folders: list[Folder]) -> None:
    for folder in folders:
        log.warning("no longer in use, to be deleted by the storage's clean-up: %s", folder.path)


def facts_by_date(warehouse: Warehouse) -> DataFrame:
    """``date, files, requests, bytes`` of the stored facts."""
    facts = warehouse.table("requests").select("date", "response_bytes", F.col("_metadata.file_path").alias("path"))
    per_file = facts.groupBy("date", "path").agg(F.count("*").alias("n"), F.sum("response_bytes").alias("b"))
    return per_file.groupBy("date").agg(
        F.count("*").alias("files"), F.sum("n").alias("requests"), F.sum("b").cast("bigint").alias("bytes")
    )


def _holding(warehouse: Warehouse, table: str, condition: Column) -> list[Folder]:
    """The folders of ``table`` with a row that meets ``condition``."""
    folders = warehouse.folders(table)
    if not folders:
        return []
    parent = F.substring_index(F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", ""), f"/{table}/", -1)
    found = {r[0] for r in warehouse.table(table).where(condition).select(parent).distinct().collect()}
    return [f for f in folders if f.path.split("/", 1)[1] in found]


def erase_client(warehouse: Warehouse, address: str, now: dt.datetime | None = None) -> DataFrame:
    """Remove a client's facts, its address and the texts that only its requests used.

    ``address`` may have any valid spelling.  Only folders that hold such rows
    are rewritten.  The address's id is noted with the time, so that later
    loads, redelivered objects included, don't bring back requests made before;
    the manifest keeps its objects.  Returns ``table_name, removed, remaining``.
    An address that never occurs removes nothing.
    """
    spark = warehouse.spark
    asked = with_canonical_ip(spark.createDataFrame([(address,)], "given string"), "given", "client_ip")
    client = asked.select(star.value_id(F.col("client_ip")).alias("id"), "client_ip").first()
    if client["client_ip"] is None:
        raise ValueError("not a valid client address")
    names = ["requests", *star.DIMENSIONS]
    before = {name: warehouse.table(name).count() for name in names}
    facts = warehouse.requests()
    is_client = F.col("client_ip") == client["id"]
    added, replaced = [], _holding(warehouse, "requests", is_client)
    for batch_id in {f.batch_id for f in replaced}:
        rows = warehouse.read_folders("requests", [f for f in replaced if f.batch_id == batch_id])
        added += warehouse.add_folders("requests", rows.where(~is_client).drop("attempt"), batch_id)
    for name, (fact_col, _) in star.DIMENSIONS.items():
        used = facts.where(is_client).select(F.col(fact_col).alias("id")).distinct()
        others = facts.where(~is_client).select(F.col(fact_col).alias("id"))
        only = materialize(used.join(others, "id", "left_anti"))
        if not only.isEmpty():
            added += warehouse.add_folders(name, warehouse.dimension(name).join(only, "id", "left_anti"))
            replaced += warehouse.folders(name)
    time = now or dt.datetime.now(dt.timezone.utc)
    noted = spark.createDataFrame([(client["id"], time)], "client_ip bigint, erased_at timestamp")
    warehouse.switch(added + warehouse.add_folders("erasures", noted), replaced)
    _report_left(warehouse.remove_unused(replaced))
    after = {name: warehouse.table(name).count() for name in names}
    return spark.createDataFrame(
        [(name, before[name] - after[name], after[name]) for name in names], "table_name string, removed bigint, remaining bigint"
    )
