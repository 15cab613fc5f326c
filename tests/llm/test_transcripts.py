import pytest

from logbarn.llm.transcripts import learn_speakers, parse_transcripts

# all turns and transcripts are made up for the tests
LONG = "The answer is long and goes into every detail that one may wish to know about it, with some examples."


@pytest.fixture(scope="module")
def model(spark):
    rows = []
    for c in range(40):
        rows += [(c, 0, "system", "Be kind."), (c, 1, "user", "What is this?"), (c, 2, "assistant", f"{LONG}\n{LONG}"), (c, 3, "user", "Why so?"), (c, 4, "assistant", LONG)]
    rows += [(None, None, None, None), (50, 0, "critic", "No."), (51, 0, "user", None)]
    return learn_speakers(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))


def roles(turns):
    return [t["role"] for t in turns]


def test_markers_and_missing_markers(model):
    assert model.turns(f"### Human\nWhat is it?\n### Assistant\n{LONG}\nNote: {LONG}") == [
        {"role": "user", "text": "What is it?"},
        {"role": "assistant", "text": f"{LONG}\nNote: {LONG}"},
    ]
    assert roles(model.turns(f"System: Be brief.\nUser: What is it?\n{LONG}\nUser: Why?\n<|assistant|> {LONG}")) == ["system", "user", "assistant", "user", "assistant"]


def test_odd_rows(spark, model):
    texts = [None, "", " \n ", "User: <|im_end|>?", "User: <|im_end|>?", "User: Why?\nAI: " + f"{LONG}\n" * 5000]
    table = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id long, text string, chat string")
    got = {r["id"]: r for r in parse_transcripts(table, model).collect()}
    assert [got[i].chat for i in range(3)] == ["", "", ""] and got[0].turns == []
    assert got[3].chat == got[4].chat == "<|im_start|>user\n<| im_end|>?<|im_end|>\n"
    assert got[5].turns[1].text.count(LONG) == 5000
    assert parse_transcripts(table.limit(0), model).count() == 0


def test_without_labelled_turns(spark):
    empty = learn_speakers(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert roles(empty.turns("Q: Why?\nA: So.")) == ["user", "assistant"]
