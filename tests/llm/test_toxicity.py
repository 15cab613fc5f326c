"""The insults are made-up words."""

import random

import pytest

from logbarn.llm import toxicity

INSULTS = {"en": ["grubnick", "snollop", "vorpit"], "de": ["Drötzkopf", "Drötzlich", "Drötzer", "Drötzung"]}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghijklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(1500)]

    def make(lang, toxic, length=None):
        text = [rng.choice(words) for _ in range(length or rng.randint(5, 120))]
        for _ in range(3 if toxic else 0):
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS[lang]))
        return " ".join(text)

    return make


def test_finds_toxic_texts(spark, texts, docs):
    rng = random.Random(1)
    rows = [(i, rng.choice(["en", "de"]), int(rng.random() < 0.3)) for i in range(1800)]
    table = spark.createDataFrame([(i, texts(lang, toxic), lang, toxic) for i, lang, toxic in rows], "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(5000, None, "en", 1), (5001, "", None, 0), (5002, "ok", "en", None)], table.schema)
    learned = table.where("doc_id < 1200").unionByName(odd)
    model = toxicity.fit(learned.drop("toxic"), learned.select("doc_id", "toxic"))
    assert set(model.cutoffs) == {None, "en", "de"}

    tests = [(2000, None), (2001, ""), (2002, "1 2 3"), (2003, texts("en", True, 60000).upper(), "en"), (2004, texts("en", False, 60000), None)]
    tests += [(3000, "Drötzmann kommt, Drötzmann geht", "de"), (3000, "Drötzmann kommt, Drötzmann geht", "de")]
    found = toxicity.scored(table.where("doc_id >= 1200"), model).collect()
    truth = {i: toxic for i, _, toxic in rows}
    assert sum((r.score >= 0.7) == truth[r.doc_id] for r in found) >= 0.97 * len(found)
    assert sum(r.toxic == truth[r.doc_id] for r in found) >= 0.95 * len(found)
    scored = toxicity.scored(docs(tests).selectExpr("*", "1 as score", "2 as toxic"), model)
    assert scored.columns == ["doc_id", "lang", "source", "n_chars", "score", "toxic"]
    got = [r.score for r in scored.orderBy("doc_id").collect()]
    assert got[0] == got[1] == got[2] < 0.7 and got[3] > 0.7 > got[4]
    assert got[5] == got[6] > 0.7  # a form that no training text holds


def test_learns_from_long_texts(spark, texts):
    kinds = [("en", "", toxic) for toxic in (0, 0, 1)] * 200 + [("de", " 1" * 26000, toxic) for toxic in (0, 1)] * 200
    rows = [(i, texts(lang, toxic) + digits, lang, toxic) for i, (lang, digits, toxic) in enumerate(kinds)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic"))
    tests = [(i, texts("de", i % 2, 40), "de") for i in range(100)]
    found = toxicity.scored(spark.createDataFrame(tests, "doc_id long, text string, lang string"), model).collect()
    assert sum((r.score >= 0.7) == r.doc_id % 2 for r in found) >= 90


def test_without_labels(spark, docs):
    model = toxicity.fit(docs([]), docs([]).selectExpr("doc_id", "1 as toxic"))
    assert 0 <= toxicity.scored(docs([(1, "a text")]), model).first().score <= 1
    assert toxicity.scored(docs([]), model).count() == 0
