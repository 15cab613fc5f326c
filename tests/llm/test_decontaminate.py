import random

from logbarn.llm import decontaminate


def test_finds_copies_and_changed_values_only(spark, docs):
    # questions and documents made up for this test
    question = "A train leaves the town with Anna at 40 km per hour and 12 children, and Anna counts 12 bags. How many bags are left when Anna gives 5 of them away?"
    changed = question.replace("Anna", "Boris").replace("12", "31").replace("40", "55").replace("5 of", "9 of")
    mixed = question.replace("Anna counts 12", "Carl counts 77").replace("when Anna", "when Dora")
    other = "Water boils at a lower temperature on a high mountain because the air there is thin and light."
    items = spark.createDataFrame([(1, question), (2, other), (3, other), (4, None), (5, "Too short."), (None, "")], "item_id long, text string")
    rng = random.Random(3)
    filler = " ".join(rng.choice("some plain words that say nothing of use to anyone here".split()) for _ in range(300))
    rows = [
        (1, filler + " " + question + " " + filler), (2, changed), (3, mixed), (4, filler), (5, None), (6, ""), (7, other.upper() + filler),
        (8, other), (8, other), (None, other), (9, "Too short."), (10, " ".join(question.split()[:12])), (11, "Anna 5 km Boris 6 km " * 50),
    ]
    got = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs(rows).select("doc_id", "text"), items).collect()}
    assert got == {(1, 1), (2, 1), (7, 2), (7, 3), (8, 2), (8, 3), (None, 2), (None, 3)}
    table = docs(rows).selectExpr("*", "1 as item", "2 as at")
    clean = decontaminate.without_benchmark(table, items)
    assert clean.columns == table.columns
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6, 9, 10, 11]


def test_one_altered_mention_and_values_that_become_equal(spark, docs):
    # question and documents made up for this test
    question = (
        "On the first day of the fair Anna sells 3 red lamps and 5 blue lamps to the people who walk by her stand, and on the second day it rains "
        "so hard that nobody comes at all until late in the evening, when Anna closes the stand and carries home what is left. "
        "How many lamps were sold in all if none of the buyers came back to return one?"
    )
    rows = [(1, question.replace("3 red", "4 red").replace("5 blue", "4 blue")), (2, question.replace("when Anna", "when Dora"))]
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    got = decontaminate.contaminated(docs(rows).select("doc_id", "text"), items).collect()
    found = {r.doc_id: r.coverage for r in got}
    assert found[1] == 1 and 0.8 <= found[2] < 1


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([], "item_id long, text string")
    text = "five plain words are here now"
    assert decontaminate.contaminated(docs([(1, text)]).select("doc_id", "text"), items).count() == 0
    assert decontaminate.without_benchmark(docs([]), items).count() == 0
    assert decontaminate.without_benchmark(docs([(1, text)]), items).count() == 1
