import random
from collections import Counter

import pytest

from logbarn.llm import quality


def brute_repeats(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    many = {w for w, n in Counter(windows).items() if n > 1}
    return len({i + k for i, w in enumerate(windows) if w in many for k in range(8)})


def test_measures_match_brute_force():
    rng = random.Random(4)
    for _ in range(60):
        text = "".join(rng.choice(["a ", "b ", "É# ", "x y ", "\n", "line of text\n", "$%\t"]) for _ in range(rng.randint(0, 80)))
        got = dict(zip(quality.MEASURES, quality.measures(text)))
        words = text.encode().split()
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert got["n_words"] == len(words)
        assert got["word_chars"] == sum(len(w.decode()) for w in words)
        assert got["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert got["n_dup_lines"] == len(lines) - len(set(lines))
        assert got["n_repeat_words"] == brute_repeats(words)
    assert quality.measures(None) == quality.measures("") == (0,) * len(quality.MEASURES)


def test_upper_bound_is_exact():
    assert quality.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100), abs=1e-9)
    assert quality.upper_bound(3, 50, 0.05) == pytest.approx(0.14784, abs=1e-4)
    assert quality.upper_bound(0, 0, 0.05) == quality.upper_bound(5, 5, 0.05) == 1.0


def test_certified_rules_limit_false_rejection(spark, docs):
    rng = random.Random(8)
    words = ["w%d" % i for i in range(5000)]
    rows, labels = [], []
    for i in range(6000):
        bad = i % 3 == 0
        picked = [rng.choice(words) + ("!!" if bad else "") for _ in range(25)]
        rows.append((i, " ".join(picked), "en" if i % 2 else None, "s"))
        if i < 5000:
            labels.append((i, 0 if bad else 1))
    rows += [(9001, None), (9002, ""), (9003, "one two"), (9004, "same " * 40), (9005, " ".join(words[:30]), "xx", "s")]
    truth = spark.createDataFrame([*labels, (None, 1), (7, None), (3, 0), (3, 0)], "doc_id long, quality int")
    table = docs(rows).selectExpr("*", "'q' as stratum", "1 as kept")
    got = {r.doc_id: r for r in quality.judge_quality(table, truth).collect()}
    held = range(5000, 6000)
    assert sum(got[i].kept for i in held if i % 3) >= 0.95 * sum(1 for i in held if i % 3)
    assert sum(got[i].kept for i in held if i % 3 == 0) < 10
    assert [got[i].kept for i in (9001, 9002, 9003, 9004, 9005)] == [False] * 4 + [True]
    kept = quality.good_documents(table, truth)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_too_few_labels_prove_nothing(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    text = " ".join("WORD%d!!" % i for i in range(30))
    assert all(r.kept for r in quality.judge_quality(docs([(1, text), (2, text)]), labels).collect())
    assert quality.judge_quality(docs([]), labels.limit(0)).count() == 0
