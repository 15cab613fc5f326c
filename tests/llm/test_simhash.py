import random

import numpy as np
import xxhash

from logbarn.llm import simhash
from logbarn.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(ids_and_prints):
    label = {i: i for i, _ in enumerate(ids_and_prints)}
    changed = True
    while changed:
        changed = False
        for i, (_, a) in enumerate(ids_and_prints):
            for j, (_, b) in enumerate(ids_and_prints):
                if (a ^ b).bit_count() <= 4 and label[i] < label[j]:
                    label[j] = label[i]
                    changed = True
    least = {}
    for k, (doc, _) in enumerate(ids_and_prints):
        least[label[k]] = min(doc, least.get(label[k], doc))
    return {doc: least[label[k]] for k, (doc, _) in enumerate(ids_and_prints)}


def test_matches_brute_force(spark, docs):
    rng = random.Random(5)
    words = ["w%d" % i for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "two words", "É é É é x", "x" * 50000]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([3, 30, 400]))]
        texts.append(" ".join(base))
        for _ in range(3):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("  ".join(copy).upper())
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    want = groups_by_brute_force([(i, plain_fingerprint(t)) for i, t in rows])
    got = simhash.near_duplicates(docs(rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == {i: plain_fingerprint(t) for i, t in rows}
    assert len(set(want.values())) < len(rows)


def test_empty_table_and_odd_ids(spark, docs):
    assert simhash.near_duplicates(docs([])).count() == 0
    got = simhash.near_duplicates(docs([(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, "z")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 7), (7, 7), (7, 7)]


def test_every_pair_within_the_radius_shares_a_bucket():
    rng = random.Random(1)
    for mask in (0, simhash.finer_masks(0, 4)[3]):
        free = [i for i in range(64) if not mask >> i & 1]
        for _ in range(2000):
            difference = sum(1 << i for i in rng.sample(free, 4))
            assert any(not difference & m for m in simhash.finer_masks(mask, 4))


def test_large_buckets_are_split_by_finer_masks(spark):
    rng = np.random.default_rng(3)
    near = {0}
    for _ in range(600):
        start = list(near)[rng.integers(len(near))]
        near.add(int(start) ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))))
    far = {(1 << 63) | ((1 << 40) - 1) << 10 ^ (1 << int(i)) for i in range(8)}
    points = sorted(near | far)
    df = spark.createDataFrame([(simhash._signed(p),) for p in points], "fp long")
    label = {}
    for limit in (100, 1 << 17):
        found = connected_components(simhash.near_links(df, 4, limit)).collect()
        label[limit] = {r.node: r.component for r in found}
    assert label[100] == label[1 << 17]
    want = groups_by_brute_force([(simhash._signed(p), p) for p in points])
    assert {k: want[k] for k in label[100]} == label[100]


def test_a_dense_bucket_is_linked_exactly():
    rng = np.random.default_rng(8)
    free = [0, 3, 9, 14, 20, 21, 33, 40, 41, 50, 58, 60, 61, 62, 63]
    # two sets of 1,000 values that differ from each other in the last five bits, and no value of one is near the other
    low = [sum(1 << free[k] for k in range(10) if v >> k & 1) for v in rng.permutation(1024)[:1000]]
    points = np.array(sorted(low + [v | sum(1 << b for b in free[10:]) for v in low]), np.uint64)
    mask = (1 << 64) - 1 - sum(1 << b for b in free)
    links = simhash.link_points(points, mask, 4)
    first = {int(a): int(b) for part in links for a, b in zip(*part)}
    assert len(first) == 1998 and len(set(first.values())) == 2
    assert all(first[int(p)] >> 63 == int(p) >> 63 for p in points if int(p) in first)


def test_components_of_a_path_a_star_and_a_ring(spark):
    path = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    ring = [(2000 + i, 2000 + (i + 1) % 50) for i in range(50)]
    links = spark.createDataFrame(path + star + ring + [(None, 4), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert set(got.values()) == {0, 1000, 2000}
    assert len(got) == 201 + 300 + 50


def test_one_document_of_each_group_stays(spark, docs):
    rows = [(5, "a b c d e f"), (3, "A b c d e f"), (3, "A b c d e f"), (None, "a b c d e f"), (9, None), (8, ""), (1, "quite another text here"), (None, "z")]
    table = docs(rows).selectExpr("*", "1 as fp", "2 as component_id")
    got = simhash.one_of_each_group(table)
    assert got.columns == table.columns
    assert sorted((r.doc_id or 0) for r in got.collect()) == [0, 1, 3, 8]
