import re

from pyspark.sql import functions as F

from logbarn.llm import secrets

# all credentials in this file are made up for the tests
KEY = "AKIA" + "Q7" * 8
TEXTS = [
    None, "", "nothing here", f"é {KEY} and 🙂 password = 'abcdefghijkl1'", "token=password: abcdefghijklmnop", "TOKEN := x; api-key", "a" * 40 + "g" + "0" * 15,
    f"api_key:{'f' * 20}\nApiKey=\"{'z' * 12}\"", "deadbeefdeadbeef" * 3 + KEY.lower() + KEY + KEY, "secret==" + "=" * 12, "x" * 40000 + " passwd : " + "Z" * 500,
]


def brute(text):
    text, found = text or "", []
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found += [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def versions(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "path int, text string").withColumn("blob", secrets.address("text"))


def test_spans_match_brute_force(spark):
    table = versions(spark, TEXTS)
    ledger = secrets.scan_unseen(table.select("blob", F.coalesce("text", F.lit("")).alias("text")))
    found = secrets.findings(table, ledger)
    got = {r.path: r.spans for r in found.select("path", secrets.listed(["assign", "access", "hex"]).alias("spans")).collect()}
    assert got == {i: brute(t) for i, t in enumerate(TEXTS)}
    assert sum(map(bool, got.values())) >= 6


def test_only_unseen_contents_and_rule_versions_are_scanned(spark):
    old, new = versions(spark, ["a", "b", "b", KEY]), versions(spark, ["b", "c", KEY, KEY])
    ledger = secrets.scan_unseen(old)
    assert ledger.count() == 3 * 3
    assert secrets.scan_unseen(old, ledger).count() == 0
    assert {r.blob for r in secrets.scan_unseen(new, ledger).collect()} == {new.where("text = 'c'").first().blob}
    raised = secrets.RULES[:2] + (secrets.Rule("hex", "[0-9a-f]{20,}", 0, 20, 2),)
    again = secrets.scan_unseen(old, ledger, raised).collect()
    assert {(r.rule, r.version) for r in again} == {("hex", 2)} and len(again) == 3
    assert secrets.scan_unseen(old.limit(0)).count() == 0
