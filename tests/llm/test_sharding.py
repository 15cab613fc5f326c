import zlib
from collections import Counter, defaultdict

from logbarn.llm import sharding


def test_even_shards_with_few_cut_groups(spark, docs):
    rows = [(i, "hot text" if i < 700 else f"copy {i // 4}" if i < 1500 else f"single é {i}") for i in range(2003)]
    rows += [(None, None), (None, ""), (5, "hot text"), (5, "hot text")]
    got = sharding.shard_rows(docs(rows), 10).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    text = dict(rows[:2003])
    for r in got:
        if r.doc_id is not None:
            raw = text[r.doc_id].encode()
            assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        else:
            assert (r.size, r.text_crc32) == (16, 0)
    where = defaultdict(set)
    for r in got:
        where[r.text_crc32].add(r.shard)
    spread = Counter(len(s) for s in where.values())
    assert len(where[zlib.crc32(b"hot text")]) <= 6
    assert sum(n for k, n in spread.items() if k > 1) <= 12


def test_groups_that_fit_stay_whole(spark, docs):
    rows = [(i, "hot text" if i < 1000 else f"group {(i - 1000) // 90}" if i < 2350 else f"single {i}") for i in range(3000)]
    text = dict(rows)
    where = defaultdict(set)
    for r in sharding.shard_rows(docs(rows), 10).collect():
        where[text[r.doc_id]].add(r.shard)
    assert [t for t, found in where.items() if len(found) > 1] == ["hot text"]


def test_links_gather_rows_and_empty_table(spark, docs):
    rows = spark.createDataFrame([(i, 0, i // 20, i % 7) for i in range(400)], "_key long, _copy long, a long, b long")
    placed = sharding.propagate(rows, ["a", "b"], 4).collect()
    together = sum(max(Counter(r.shard for r in placed if r.a == a).values()) for a in range(20))
    assert together >= 300
    assert sharding.shard_rows(docs([]), 4).count() == 0
    assert sorted(r.slot for r in sharding.shard_rows(docs([(1, "a"), (2, "b")]), 4).collect()) == [0, 0]
