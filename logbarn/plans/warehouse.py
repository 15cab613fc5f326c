"""The Parquet warehouse: star schema, ingest manifest and versioned reads.

Layout below the warehouse root::

    client_ips/attempt=A/   paths/attempt=A/   referers/attempt=A/   user_agents/attempt=A/
    requests/attempt=A/date=D/   autonomous_systems/attempt=A/   manifest/attempt=A/
    erasures/attempt=A/   deliveries/attempt=A/   discarded/attempt=A/   versions/version=N/

Every write goes to a new folder.  A version lists the folders that make up
the warehouse, and readers resolve the latest version whose write finished.
So a batch with its dimension rows, facts, networks and manifest becomes
visible at once, and a rewrite that stops halfway leaves the old facts in
place.  One writer at a time is assumed.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbarn.operators import star
from logbarn.plans.decoded import DecodedBucket

log = logging.getLogger(__name__)

FACT_SCHEMA = (
    "id bigint, source_file string, entry_index bigint, client_ip bigint, asn bigint, country_code string, "
    "requests bigint, ipv6 boolean, http2 boolean, cache_state string, response_status bigint, response_bytes bigint, "
    "response_duration double, request_start_time timestamp, url_path bigint, referer bigint, user_agent bigint, "
    "batch_id bigint"
)
SCHEMAS = {
    "client_ips": "client_ip string, id bigint, ipv4 string, ipv6 string",
    "paths": "path string, id bigint",
    "referers": "referer string, id bigint",
    "user_agents": "user_agent string, id bigint",
    "autonomous_systems": "asn bigint, name string, droplist string",
    "manifest": "batch_id bigint, source_file string, status string, entries bigint, first_bad_index bigint, error string",
    "requests": f"{FACT_SCHEMA}, attempt string, date date",
    "erasures": "client_ip bigint, erased_at timestamp",
    "deliveries": "source_file string, original string, updated_at timestamp, text_print string, entries bigint, counted bigint",
    "discarded": "source_file string, entry_index bigint, text string, error string",
}
VERSION_SCHEMA = "table_name string, batch_id bigint, folder string"

#: Folders written by this process, the only ones it may remove again.
_written_here: set[str] = set()


class IdCollision(RuntimeError):
    """Two different dimension values hashed to the same id."""


@dataclass(frozen=True)
class Folder:
    """A folder of one table, relative to the root; ``batch_id`` is null if it holds several batches."""

    table: str
    batch_id: int | None
    path: str


@dataclass(frozen=True)
class StagedBatch:
    """A batch that is written but not yet visible."""

    batch_id: int
    folders: list[Folder]
    manifest: DataFrame


class Warehouse:
    """Reader and writer of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: tuple[int, list[Folder]] = (0, [])

    # -- versions ------------------------------------------------------------

    def _found(self, pattern: str) -> list[str]:
        """Paths below the root that match, relative to it."""
        wanted = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        files = wanted.getFileSystem(self.spark._jsc.hadoopConfiguration())
        depth = pattern.count("/") + 1
        return ["/".join(f.getPath().toString().split("/")[-depth:]) for f in files.globStatus(wanted) or []]

    def _version_numbers(self, mark: str = "") -> list[int]:
        return sorted(int(path.split("/")[1].split("=")[1]) for path in self._found(f"versions/version=*{mark}"))

    def folders(self, table: str | None = None) -> list[Folder]:
        """The folders of the latest finished version, of one table or of all."""
        latest = max(self._version_numbers("/_SUCCESS"), default=0)
        if latest and latest != self._known[0]:
            rows = self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.root}/versions/version={latest}").collect()
            self._known = latest, [Folder(*row) for row in rows]
        current = self._known[1] if latest else []
        return [f for f in current if table in (None, f.table)]

    def switch(self, added: list[Folder], replaced: list[Folder] = ()) -> None:
        """Make a new version with the folders in ``added`` in place of those in ``replaced``."""
        left = [f for f in self.folders() if f not in set(replaced)] + added
        rows = [(f.table, f.batch_id, f.path) for f in left]
        number = max(self._version_numbers(), default=0) + 1
        version = self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1)
        version.write.parquet(f"{self.root}/versions/version={number}")

    def add_folders(self, table: str, rows: DataFrame, batch_id: int | None = None, **options) -> list[Folder]:
        """Write ``rows`` to a new folder of ``table``; facts get one folder for each date.

        Nothing becomes visible before ``switch``.  ``options`` go to the writer.
        """
        attempt = f"{table}/attempt={uuid.uuid4().hex}"
        writer = rows.write.options(**options)
        if table == "requests":
            writer = writer.partitionBy("date")
        writer.parquet(f"{self.root}/{attempt}")
        found = self._found(f"{attempt}/date=*") if table == "requests" else [attempt]
        _written_here.update(f"{self.root}/{path}" for path in found)
        return [Folder(table, batch_id, path) for path in found]

    def _add_together(self, writes: list[tuple[str, DataFrame, int | None]]) -> list[list[Folder]]:
        """``add_folders`` for each of ``writes`` at the same time: small batches leave most cores idle otherwise."""
        with ThreadPoolExecutor(len(writes)) as pool:
            started = [pool.submit(inheritable_thread_target(self.spark)(self.add_folders), *write) for write in writes]
            return [write.result() for write in started]

    def remove_unused(self, replaced: list[Folder]) -> list[Folder]:
        """Delete replaced folders that this process wrote itself; return the others, which it must leave alone."""
        current, left = set(self.folders()), []
        for folder in replaced:
            path = f"{self.root}/{folder.path}"
            if folder in current or path not in _written_here:
                left.append(folder)
                continue
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            _written_here.discard(path)
        return left

    # -- reading -------------------------------------------------------------

    def read_folders(self, table: str, folders: list[Folder]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SCHEMAS[table])
        reader = self.spark.read.schema(SCHEMAS[table])
        if table == "requests":
            reader = reader.option("basePath", f"{self.root}/{table}")
        return reader.parquet(*[f"{self.root}/{f.path}" for f in folders])

    def table(self, name: str) -> DataFrame:
        """A table as the latest version has it."""
        return self.read_folders(name, self.folders(name))

    def manifest(self) -> DataFrame:
        """One row for each object that was loaded or rejected.

        ``status`` is 'ok' or 'error', 'repeated' for an object delivered before
        under another name, and 'salvaged' for a rejected one whose valid
        entries were loaded later, in place of its first row.
        """
        rows = self.table("manifest")
        if not self.folders("discarded"):  # nothing was salvaged, so no object has two rows
            return rows
        latest = F.max_by(F.struct(*rows.columns), "batch_id").alias("latest")
        return rows.groupBy("source_file").agg(latest).select("latest.*")

    def committed_ids(self) -> list[int]:
        """Committed batch numbers."""
        return sorted({f.batch_id for f in self.folders("manifest")})

    def next_batch_id(self) -> int:
        return max(self.committed_ids(), default=0) + 1

    def dimension(self, name: str) -> DataFrame:
        return self.table(name)

    def requests(self) -> DataFrame:
        """Stored fact rows, with ``batch_id`` and ``date``."""
        return self.table("requests").drop("attempt")

    def resolved_requests(self) -> DataFrame:
        """Facts with their text values."""
        return star.resolve_requests(
            self.requests(),
            self.dimension("client_ips"),
            self.dimension("paths"),
            self.dimension("referers"),
            self.dimension("user_agents"),
        )

    def has_asns(self) -> bool:
        return bool(self.folders("autonomous_systems"))

    def autonomous_systems(self) -> DataFrame:
        """The latest network table."""
        return self.table("autonomous_systems")

    # -- writing -------------------------------------------------------------

    def write_asns(self, asns: DataFrame) -> DataFrame:
        """Make ``asns`` the network table; return it as stored."""
        old = self.folders("autonomous_systems")
        new = self.add_folders("autonomous_systems", asns.select("asn", "name", "droplist"))
        self.switch(new, old)
        return self.autonomous_systems()

    def not_erased(self, entries: DataFrame) -> DataFrame:
        """``entries`` without those that a client sent before asking for erasure."""
        if not self.folders("erasures"):
            return entries
        erased = self.table("erasures").groupBy(F.col("client_ip").alias("_erased")).agg(F.max("erased_at").alias("_at"))
        gone = (star.value_id(F.col("client_ip")) == F.col("_erased")) & (F.col("request_start_time") <= F.col("_at"))
        return entries.join(erased, gone, "left_anti")

    def stage_batch(self, batch_id: int, decoded: DecodedBucket, asns: DataFrame | None = None) -> StagedBatch:
        """Write a batch's new dimension rows, facts, networks and manifest rows, for ``publish_batch`` to show.

        ``asns`` is the network table to start from if the warehouse has none.
        An ``outcome`` in ``decoded.status`` that is not null is the object's status in the manifest.
        Raises ``IdCollision`` if a new value's id already names another value,
        and ``ValueError`` for a batch whose facts were merged with others.
        """
        if batch_id in self.committed_ids() and any(f.batch_id is None for f in self.folders("requests")):
            raise ValueError(f"the facts of batch {batch_id} may be merged with others; load its objects as a new batch")
        entries = self.not_erased(decoded.entries)
        facts = star.build_requests(entries).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        networks = star.seed_asns(self.autonomous_systems() if self.has_asns() else asns, entries)
        dimensions = {name: self.dimension(name) for name in star.DIMENSIONS}
        written = self._add_together([
            *[(name, star.new_dimension_rows(existing, entries, name), batch_id) for name, existing in dimensions.items()],
            ("requests", facts.sortWithinPartitions("date"), batch_id),
            ("autonomous_systems", networks, None),
        ])
        clashes = []
        for (name, existing), new in zip(dimensions.items(), written):
            value_col = star.DIMENSIONS[name][1]
            added = self.read_folders(name, new).select("id", F.col(value_col).alias("value"))
            known = existing.select("id", F.col(value_col).alias("value")).join(added.select("id"), "id", "left_semi")
            clashes.append(added.unionByName(known).select(F.lit(name).alias("dim"), "id", "value"))
        every = clashes[0]
        for other in clashes[1:]:
            every = every.unionByName(other)
        # an id that names two values stops the batch before anything is visible
        if not every.groupBy("dim", "id").agg(F.countDistinct("value").alias("n")).where("n > 1").isEmpty():
            raise IdCollision("a dimension id would name two values")
        outcome = F.when(F.col("accepted"), "ok").otherwise("error")
        if "outcome" in decoded.status.columns:
            outcome = F.coalesce("outcome", outcome)
        rows = decoded.status.select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            "source_file",
            outcome.alias("status"),
            "entries",
            "first_bad_index",
            "error",
        )
        listed = self.add_folders("manifest", rows, batch_id)
        folders = [folder for new in written for folder in new]
        return StagedBatch(batch_id, folders + listed, self.read_folders("manifest", listed))

    def publish_batch(self, staged: StagedBatch, others: list[Folder] = ()) -> DataFrame:
        """Make a staged batch visible, in place of an earlier one of the same number; return its manifest rows.

        ``others`` are further new folders that become visible with it.
        """
        old = [f for f in self.folders() if f.table in ("requests", "manifest") and f.batch_id == staged.batch_id]
        self.switch([*staged.folders, *others], old + self.folders("autonomous_systems"))
        return staged.manifest

    def commit_batch(self, batch_id: int, decoded: DecodedBucket, asns: DataFrame | None = None) -> DataFrame:
        """Stage and publish one batch; returns its manifest rows."""
        return self.publish_batch(self.stage_batch(batch_id, decoded, asns))
