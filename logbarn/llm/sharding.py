"""Balanced sharding that keeps linked documents together.

Label propagation: in each round documents move towards the shard where most
of those they are linked with are, as far as that shard has room.  Then whole
groups leave overfull shards, and a last step makes the row counts exactly even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import kept, read_table, running_total

SHARDS = 40
ROUNDS = 4
#: A shard may exceed its share by this much between rounds.
SLACK = 0.05
#: Groups of at least one in so many parts of a shard are placed one by one; their number depends on the shards only.
PARTS = 64


def propagate(rows: DataFrame, links: list[str], shards: int, rounds: int = ROUNDS) -> DataFrame:
    """``rows`` with ``shard``, after moves towards linked rows under capacity quotas.

    Rows are linked if they share a value (not null) in one of the columns
    ``links``.  Votes are counted by value and shard, so linked rows are never
    paired or gathered.  Of the rows that want to enter a shard, as many move as
    it has room for, chosen by a hash that changes from round to round.
    """
    total = max(rows.count(), 1)
    room_for = (1 + SLACK) * total / shards
    # linked rows start together; the few groups larger than a shard (fewer than there are shards) start as whole blocks
    first = F.coalesce(*links, F.col("_key"))
    large = rows.groupBy(first.alias("_group")).count().where(F.col("count") > total / shards)
    large = large.select("_group", F.ceil(F.col("count") * shards / total).alias("_blocks"))
    blocks = F.pmod(F.xxhash64("_key", "_copy"), F.coalesce("_blocks", F.lit(1)))
    start = F.pmod(F.pmod(F.xxhash64(first), F.lit(shards)) + blocks, F.lit(shards)).cast("int")
    state = kept(rows.join(F.broadcast(large), first == F.col("_group"), "left").withColumn("shard", start).drop("_group", "_blocks"))
    for turn in range(rounds):
        wanted = state.withColumn("_votes", F.lit(1).cast("long")).withColumn("_to", F.col("shard"))
        for link in links:
            votes = state.where(F.col(link).isNotNull()).groupBy(link, "shard").count()
            best = votes.groupBy(F.col(link).alias("_value")).agg(F.max(F.struct("count", "shard")).alias("_best"))
            best = best.where("_best.count > 1")
            wanted = wanted.join(best, wanted[link] == best["_value"], "left")
            better = F.coalesce(F.col("_best.count") > F.col("_votes"), F.lit(False))
            wanted = wanted.withColumn("_to", F.when(better, F.col("_best.shard")).otherwise(F.col("_to")))
            wanted = wanted.withColumn("_votes", F.when(better, F.col("_best.count")).otherwise(F.col("_votes"))).drop("_value", "_best")
        wanted = kept(wanted)
        sizes = dict(wanted.groupBy("shard").count().collect())
        asked = dict(wanted.where("_to <> shard").groupBy("_to").count().collect())
        if not asked:
            break
        share = [min(1.0, max(0.0, room_for - sizes.get(s, 0)) / asked[s]) if s in asked else 0.0 for s in range(shards)]
        chance = F.pmod(F.xxhash64("_key", "_copy", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        moves = chance < F.element_at(F.array(*map(F.lit, share)), F.col("_to") + 1)
        state = wanted.withColumn("shard", F.when(moves, F.col("_to")).otherwise(F.col("shard"))).drop("_to", "_votes")
    return state


def relieved(rows: DataFrame, link: str, shards: int) -> DataFrame:
    """``rows`` after whole groups have left overfull shards for shards with room.

    A group is all rows of a shard with the same value of ``link``.  Large
    groups are placed first, by size: each stays if its shard has room for it,
    or else goes to the fullest shard that has.  Of the small groups as many
    leave a shard as it has too much, for the others in proportion to their room.
    """
    groups = kept(rows.groupBy(F.col(link).alias("_value"), F.col("shard").alias("_from")).agg(F.count("*").alias("_n")))
    sizes = dict(groups.groupBy("_from").agg(F.sum("_n")).collect())
    goal = sum(sizes.values()) // shards
    room, small, placed = [goal] * shards, [sizes.get(s, 0) for s in range(shards)], []
    large = groups.where((F.col("_n") > 1) & (F.col("_n") * PARTS >= goal)).orderBy(F.desc("_n"), "_value", "_from").collect()
    for value, start, n in large:
        fitting = [s for s in range(shards) if room[s] >= n]
        to = start if room[start] >= n else min(fitting, key=room.__getitem__) if fitting else max(range(shards), key=room.__getitem__)
        room[to] -= n
        small[start] -= n
        placed.append((value, start, to))
    excess = [n - max(r, 0) for n, r in zip(small, room)]
    leaving = [max(e, 0) / n if n else 0.0 for e, n in zip(excess, small)]
    free = sum(max(-e, 0) for e in excess) or 1
    bounds = [sum(max(-e, 0) for e in excess[: s + 1]) / free for s in range(shards - 1)]

    def chance(salt: int) -> Column:
        return F.pmod(F.xxhash64(link, F.lit(salt)), F.lit(1 << 20)) / (1 << 20)

    target = F.size(F.filter(F.array(F.lit(2.0), *map(F.lit, bounds)), lambda b: b <= chance(1)))
    moved = F.when(chance(0) < F.element_at(F.array(*map(F.lit, leaving)), F.col("shard") + 1), target).otherwise(F.col("shard"))
    kind = groups.schema["_value"].dataType.simpleString()
    places = rows.sparkSession.createDataFrame(placed, f"_value {kind}, _from int, _to int")
    joined = rows.join(F.broadcast(places), rows[link].eqNullSafe(places["_value"]) & (rows["shard"] == places["_from"]), "left")
    return kept(joined.withColumn("shard", F.coalesce("_to", moved).cast("int")).select(*rows.columns))


def evened(rows: DataFrame, link: str, shards: int) -> DataFrame:
    """``rows`` with final ``shard`` and ``slot``: counts differ by one at most, slots run from 0 without gaps.

    What a shard has too much leaves it, rows with the fewest links first, and
    fills the others in order, so that large groups are cut as rarely as possible.
    """
    total = rows.count()
    goal = [total // shards + (s < total % shards) for s in range(shards)]
    sizes = rows.groupBy(link).agg(F.count("*").alias("_links")).withColumnRenamed(link, "_value")
    sized = rows.join(sizes, rows[link].eqNullSafe(sizes["_value"])).withColumn("_order", -F.col("_links")).drop("_value", "_links")
    ranked = kept(running_total(sized, ["shard"], ["_order", link, "_key", "_copy"], None, "slot"))
    goals = F.element_at(F.array(*[F.lit(g).cast("long") for g in goal]), F.col("shard") + 1)
    stay = ranked.where(F.col("slot") < goals)
    have = dict(stay.groupBy("shard").count().collect())
    spare = running_total(ranked.where(F.col("slot") >= goals).drop("slot"), [], ["_order", link, "_key", "_copy"], None, "_at")
    ranges, at = [], 0
    for s in range(shards):
        free = goal[s] - have.get(s, 0)
        ranges.append((s, at, at + free, have.get(s, 0)))
        at += free
    gaps = rows.sparkSession.createDataFrame([r for r in ranges if r[1] < r[2]], "_shard int, _from long, _until long, _first long")
    placed = spare.join(F.broadcast(gaps), (F.col("_at") >= F.col("_from")) & (F.col("_at") < F.col("_until")))
    placed = placed.withColumn("shard", F.col("_shard")).withColumn("slot", F.col("_first") + F.col("_at") - F.col("_from"))
    return stay.unionByName(placed.select(*stay.columns)).drop("_order")


def shard_rows(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to a shard, equal texts together where they fit.

    Returns doc_id, size (UTF-8 bytes and 16 more), text_crc32, shard and slot.
    A null text counts as empty; repeated rows each have a slot; a group larger
    than a shard is spread over several; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same_text")
    )
    rows = kept(rows.withColumn("_key", F.xxhash64("doc_id", "same_text")).withColumn("_copy", F.monotonically_increasing_id()))
    together = relieved(propagate(rows, ["same_text"], shards), "same_text", shards)
    return evened(together, "same_text", shards).select("doc_id", "size", "text_crc32", "shard", "slot")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in 40 shards whose row counts are at most one apart."""
    placed = shard_rows(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
