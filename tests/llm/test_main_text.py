from logbarn.llm import main_text
from logbarn.llm.layouts import labelled_layouts

# pages made up for the tests
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav class=menu><a href=/>Home</a></nav><div class="cookie notice">We use cookies.</div><article><h1>A   title &amp; more</h1>
<p>First <b>bold</b>&nbsp;text<br>goes on.<p>Second 5 &lt; 6.</p></article><section id=comments><div class=comment>I disagree.</div></section>
<form><p>Subscribe now</p></form><footer>&copy; paper</footer></body>"""


def test_article_only(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<script>x"), (1, "u", PAGE), (5, "u", "<article><p>" + "long text " * 30000)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text")
    got = main_text.main_text(table).collect()
    want = "A title & more\nFirst bold text goes on.\nSecond 5 < 6."
    assert [r.text for r in got][:5] == [want, "", "", "", want]
    assert len(got[5].text) == 299999
    assert main_text.main_text(table.limit(0)).count() == 0


def test_held_out_layouts():
    field, right, total = main_text.trained_field(), 0, 0
    for page in labelled_layouts(200, seed=99):
        blocks = main_text.blocks_of(page)
        plain = [(text, features) for text, features in blocks]
        labels = field.decode(plain)
        right += sum(label == text.startswith("+") for label, (text, _) in zip(labels, blocks))
        total += len(blocks)
    assert right / total > 0.97
