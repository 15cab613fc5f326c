import random
import re
import zlib
from collections import Counter

from logbarn.llm import spelling


def near(one, other):
    """One inserted, deleted or replaced code point, by trying all of them."""
    if len(one) > len(other):
        one, other = other, one
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    return any(other[:i] + other[i + 1 :] == one for i in range(len(other))) and len(other) == len(one) + 1


def expected(table):
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter()
    for doc_id, text in table:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(small)
            check = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if check % 199 else run[: check % len(run)] + run[check % len(run) + 1 :]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    others = {w: [x for x in counts if near(w, x)] for w in counts}
    forms = {}
    for word, n in counts.items():
        if others[word]:
            best = min(others[word], key=lambda w: (-counts[w], w))
            if counts[best] >= 5 * n:
                forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {w: (forms.get(w), root(w), n, len(others[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_equals_brute_force(spark, docs, monkeypatch):
    rng = random.Random(7)
    stems = ["".join(rng.choice("abcdeéÿ") for _ in range(rng.randint(6, 9))) for _ in range(40)]
    pool = []
    for stem in stems:
        pool += [stem] * 150
        for _ in range(6):
            i, c = rng.randrange(len(stem)), rng.choice("abcdeé")
            one = rng.choice([stem[:i] + stem[i + 1 :], stem[:i] + c + stem[i:], stem[:i] + c + stem[i + 1 :]])
            pool += [one] * rng.choice([4, 6, 25]) + [one + c] * 5
    pool += ["aaaaaa"] * 90 + ["aaaaaaa"] * 15 + ["ababab"] * 5 + ["É×ABCDE"] * 7 + ["x" * 5000] * 6
    rng.shuffle(pool)
    table = [(i, rng.choice([" ", "-", "\n", "漢1"]).join(pool[i * 50 : i * 50 + 50])) for i in range(len(pool) // 50 + 1)]
    table += [(9001, None), (9002, ""), (9003, "12 !?")]
    want = expected(table)
    monkeypatch.setattr("logbarn.llm.words.PIECE", 1000)
    rows = spelling.variants(docs(table).selectExpr("*", "1 as word", "2 as n")).collect()
    assert {r.word: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)
    assert sum(r.form is not None for r in rows) > 20 and any(r.root != r.form for r in rows if r.form)


def test_without_frequent_words(spark, docs):
    assert spelling.variants(docs([])).count() == 0
    assert spelling.variants(docs([(1, "only once seen")])).count() == 0
