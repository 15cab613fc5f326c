"""Secret scans with a ledger of contents already scanned.

Every version of every file is addressed by the hash of its content.  Only
contents that the ledger has not seen under a rule's present version are
scanned, once each, and findings are joined back to all paths that hold them.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, written

LEDGER = "blob string, rule string, version int, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose leftmost matches count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)


def spans(text: str, rule: Rule) -> Column:
    """Start and end (exclusive) in code points of a rule's matches.

    The parts between matches and the matches themselves make up the text, so
    their lengths add up to the places.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part"),
    )
    none = F.array().cast("array<struct<start:int,end:int,part:int>>")

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.coalesce(match["size"], F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), match["part"].alias("part"))
        return F.struct(end.alias("at"), F.concat(state["all"], F.array(span)).alias("all"))

    every = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("all")), add, lambda state: state["all"])
    long = F.filter(every, lambda s: s["part"] >= rule.least)
    short = F.transform(long, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return F.when(F.col(text).rlike(rule.pattern), short).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for ``versions`` (blob, text): one for each unseen pair of a blob and a rule's version."""
    blobs = versions.dropDuplicates(["blob"])
    if ledger is not None:
        seen = ledger.groupBy(F.col("blob").alias("_blob")).agg(F.collect_set(F.concat_ws(":", "rule", "version")).alias("seen"))
        blobs = blobs.join(seen, blobs["blob"] == seen["_blob"], "left")
    else:
        blobs = blobs.withColumn("seen", F.lit(None).cast("array<string>"))
    pairs = []
    for rule in rules:
        new = ~F.coalesce(F.array_contains("seen", f"{rule.kind}:{rule.version}"), F.lit(False))
        row = F.struct(F.lit(rule.kind).alias("rule"), F.lit(rule.version).alias("version"), spans("text", rule).alias("spans"))
        pairs.append(F.when(new, row))
    return blobs.select("blob", F.explode(F.array_compact(F.array(*pairs))).alias("r")).select("blob", "r.*")


def findings(paths: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``paths`` (blob, ...) with ``found``: kind, start and end of all secrets by present rules, in order of place."""
    current = ledger.join(F.broadcast(ledger.sparkSession.createDataFrame([(r.kind, r.version, i) for i, r in enumerate(rules)], "rule string, version int, rank int")), ["rule", "version"])
    each = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("rank").alias("rank"), s["end"].alias("end"), F.col("rule").alias("kind")))
    found = current.where("size(spans) > 0").groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list(each))).alias("found"))
    return paths.join(found, "blob", "left")


def address(text: str) -> Column:
    """The content address of a text; a null text has that of an empty one."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def number_of(kind: str) -> Column:
    """How many findings are of this kind."""
    return F.coalesce(F.size(F.filter("found", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")


def listed(kinds: list[str]) -> Column:
    """``kind:start:end`` of the findings of these kinds, joined by commas."""
    chosen = F.filter(F.coalesce("found", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")), lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``: how many of each kind, where, and a checksum of the places."""
    docs = read_table(spark, folder, "documents").select("doc_id", address("text").alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    ledger = written(scan_unseen(docs.select("blob", "text")), "ledger")
    found = findings(docs.select("doc_id", "blob"), ledger)
    kinds = [r.kind for r in RULES]
    counts = [number_of(kind).alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(kinds), 256).alias("base_sha256"), listed(kinds).alias("spans"))
