import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from logbarn.llm import packing


def check_whole(rows, texts, window):
    """Every token of every document in one piece, and sequences without a gap."""
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == set(texts)
    for doc, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        assert b"".join(p.ids for p in pieces) == np.array(ids, "<u4").tobytes()
        assert [p.start for p in pieces] == [0, *np.cumsum([p.length for p in pieces])[:-1]]
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for sequence, pieces in by_sequence.items():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == window or sequence == len(by_sequence) - 1


def test_round_trip_and_mixture(spark, docs):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choice(["alpha", "Beta,", "ÉTÉ", "42", "x y", "don't", "漢字", "éa"]) for _ in range(rng.choice([5, 80, 900]))) for i in range(400)}
    texts |= {400: None, 401: "", 402: " \n", 403: "<|endoftext|>x \x1c y\x85z", 404: "w " * 9000}
    table = docs([(i, t, "en", "big" if i % 10 else "small") for i, t in texts.items()])
    weights = spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, weight double")
    rows = packing.pack(table, packing.default_tokenizer(), weights, 512).collect()
    check_whole(rows, texts, 512)
    tokens = Counter()
    small_total = sum(r.length for r in rows if r.doc_id % 10 == 0)
    both = small_total // 256  # windows until the small queue is empty
    for r in rows:
        if r.sequence_id < both - 1:
            tokens[r.sequence_id, bool(r.doc_id % 10)] += r.length
    for sequence in range(both - 1):
        assert abs(tokens[sequence, True] - 256) <= 256
    assert abs(sum(n for (_, big), n in tokens.items() if big) / sum(tokens.values()) - 0.5) < 0.05


def test_repeated_rows_and_empty_table(spark, docs):
    rows = packing.pack(docs([(1, "a b"), (1, "a b"), (None, "c")]), packing.default_tokenizer()).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 2), (1, 3), (1, 3)]
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3
    assert packing.pack(docs([]), packing.default_tokenizer()).count() == 0
