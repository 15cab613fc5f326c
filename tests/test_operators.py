"""Operators on small built rows, each compared with a brute-force answer."""

import datetime as dt
import json
import random
from types import SimpleNamespace

from pyspark.sql import functions as F

from logbarn.functions.usual import LAYOUT, is_usual
from logbarn.operators import enrich, reports, sessions, views
from logbarn.operators.decode import normalize_flags, parse_log_records
from logbarn.operators.framing import frame_json_values
from logbarn.operators.gate import file_status
from logbarn.plans.decoded import decode_bucket

VIEW_SCHEMA = ("status bigint, client_ip string, ipv6 boolean, http2 boolean, client_asn bigint, asn_name string, "
               "cache_state string, size bigint, time timestamp, duration double, url_path string, referer string, "
               "user_agent string, date date")


def _view(spark, rows):
    full = []
    for r in rows:
        d = dict(status=200, client_ip="10.0.0.1", ipv6=False, http2=True, client_asn=64512, asn_name="AS-X",
                 cache_state="HIT", size=10, time=dt.datetime(2024, 3, 30, 12), duration=0.001, url_path="/",
                 referer="", user_agent="Mozilla/5.0")
        d.update(r)
        d["date"] = d["time"].date() if d["time"] else None
        full.append(tuple(d[c.split(" ")[0]] for c in VIEW_SCHEMA.split(", ")))
    return spark.createDataFrame(full, VIEW_SCHEMA)


def test_probe_spam_and_week_filters(spark):
    as_of = dt.datetime(2024, 4, 1)
    cutoff = as_of - dt.timedelta(days=7)
    rows = [
        dict(user_agent="BLACKBOX/1"), dict(user_agent="x lychee"), dict(user_agent="mozlila/5"),
        dict(user_agent="x Mozlila"), dict(user_agent=None), dict(status=404), dict(user_agent="ÄBLACKBOX"),
        dict(time=cutoff), dict(time=cutoff + dt.timedelta(seconds=1)), dict(time=as_of + dt.timedelta(days=3)),
    ]
    df = _view(spark, rows)
    kept = views.recent_requests(views.exclude_spam(views.exclude_probes(df)), as_of).collect()
    agents = sorted(r.user_agent for r in kept)
    assert agents == sorted(["x Mozlila", "Mozilla/5.0", "Mozilla/5.0"])


def test_article_rules_and_counts(spark):
    paths = ["/writing/", "/writing/a", "/writing/a/", "/reading/", "/WRITING/x/", "/reading/index.xml"]
    df = _view(spark, [dict(url_path=p) for p in paths])
    arts = sorted(r.url_path for r in views.recent_articles(df).collect())
    assert arts == ["/WRITING/x/", "/reading/", "/writing/a/"]
    assert reports.article_views(df).first()[0] == 4
    assert reports.non_404_traffic(df.where("false")).first()[0] == 0


def test_top_k_labels_ties_and_scans(spark):
    long_a = "/writing/" + "x" * 70 + "a/"
    long_b = "/writing/" + "x" * 70 + "b/"
    rows = [dict(url_path=long_a)] * 3 + [dict(url_path=long_b)] * 3 + [dict(url_path="/writing/z/")] * 3
    rows += [dict(url_path="/wp-login.php", status=403), dict(url_path="/wpad.dat", status=500),
             dict(url_path="/SHELL.PHP", status=200, client_asn=7), dict(url_path="/gone/", status=410)]
    rows += [dict(referer="https://BLOG.Example.ORG/"), dict(referer="https://other.example.net/?from=blog.example.org"),
             dict(referer="https://a.example.net/x")]
    df = _view(spark, rows)
    top = reports.top_articles(views.recent_articles(df), 2).collect()
    assert [r["count"] for r in top] == [3, 3] and top[0].top_articles == top[1].top_articles
    assert len(top[0].top_articles) == 69
    errors = {(r.status, r.top_errors) for r in reports.top_errors(df).collect()}
    assert errors == {(410, "/gone/")}
    scans = {r.client_asn: r["count"] for r in reports.top_scanning_asns(df).collect()}
    assert scans == {64512: 1, 7: 1}
    refs = [r.top_referer for r in reports.top_referers(df, "blog.example.org").collect()]
    assert refs == ["https://a.example.net/x"]


def test_top_articles_by_date_limit(spark):
    rows = []
    for day in (29, 30):
        for i, n in enumerate([5, 4, 3, 2]):
            rows += [dict(url_path=f"/writing/p{i}/", time=dt.datetime(2024, 3, day, 1))] * n
    out = reports.top_articles_by_date(_view(spark, rows)).collect()
    assert [(r.date.day, r["count"]) for r in out] == [(30, 5), (30, 4), (30, 3), (29, 5), (29, 4), (29, 3)]


def test_enrichment_cases(spark):
    asns = spark.createDataFrame(
        [(a, n, None) for a, n in [(64512, None), (64513, None), (64514, None), (64515, None), (64516, None),
                                   (64517, None), (64518, "KNOWN"), (64519, None), (64520, None), (4200000000, None)]],
        "asn bigint, name string, droplist string")
    t = dt.datetime(2024, 3, 3, 2)

    def body(asn, name):
        return '{"data":[{"%d":"%s"}],"meta":{}}' % (asn, name)

    responses = spark.createDataFrame([
        (64512, t, 200, body(64512, "AS-ALPHA")), (64513, t, 200, body(64513, "AS-BETA")),
        (64514, t, 404, None), (64515, t, 200, '{"data":[],"meta":{}}'), (64516, t, 429, None),
        (64517, t, 200, body(64517, "")), (64518, t, 200, body(64518, "OTHER")),
        (64519, t, 200, body(1, "X")), (64520, t, 200, '{"data":[{"64520":"NOMETA"}]}'),
        (64512, t - dt.timedelta(days=7), 200, body(64512, "OLDER")),
    ], "asn bigint, fetched_at timestamp, http_status int, body string")
    # Invented droplist records, with a metadata record as the feed ends with one.
    records = [(t, i, j) for i, j in enumerate([
        '{"asn":64513,"asname":"LISTED"}', '{"asn":64514,"asname":"BAD-NET"}', '{"asn":64515,"asname":"OLD"}',
        '{"asn":64515,"asname":"NEW"}', '{"asn":64517,"asname":"L"}', '{"asn":64518,"asname":"L"}',
        '{"asn":4200000000,"asname":"WIDE","cc":"ZZ"}', '{"copyright":"(c) made up for the test"}'])]
    drop = spark.createDataFrame(records, "fetched_at timestamp, entry_index bigint, json string")
    got = {r.asn: (r.name, r.droplist) for r in enrich.enrich_asns(asns, responses, drop).collect()}
    assert got == {
        64512: ("AS-ALPHA", None), 64513: ("AS-BETA", None), 64514: ("BAD-NET", "spamhaus"),
        64515: ("NEW", "spamhaus"), 64516: (None, None), 64517: ("", None), 64518: ("KNOWN", None),
        64519: (None, None), 64520: (None, None), 4200000000: ("WIDE", "spamhaus"),
    }
    broken = drop.unionByName(spark.createDataFrame([(t, 8, '{"asn":"1","asname":"S"}')], drop.schema))
    got = {r.asn: (r.name, r.droplist) for r in enrich.enrich_asns(asns, responses, broken).collect()}
    assert got[64514] == (None, None) and got[64512] == ("AS-ALPHA", None)


def test_gate_on_built_objects(spark):
    good = '{"clientIP":"10.0.0.1","ispID":1,"requests":1,"isIPv6":0,"isH2":0,"urlPath":"/","httpReferer":"",' \
           '"httpUA":"a","cacheState":"HIT","respStatus":200,"respTotalBytes":1,"timeElapsed":1,"reqStartTime":1}'
    pretty = good.replace(",", ",\n  ")
    objects = {
        "a": [good, "", "   ", good + good, good + ",}"[:0]],
        "b": pretty.split("\n") + [good],
        "c": [good, good.replace('"urlPath":"/"', '"urlPath":5'), good],
        "d": [good, "<html>oops</html>", good],
        "e": [],
    }
    rows = [(name, i, line, None) for name, lines in objects.items() for i, line in enumerate(lines)]
    rows.append(("f", None, None, "truncated gzip stream"))
    text = spark.createDataFrame(rows, "source_file string, line_no bigint, line string, error string")
    listed = spark.createDataFrame([(n,) for n in "abcdef"], "source_file string")
    framed = frame_json_values(text)
    records = parse_log_records(framed)
    status = {r.source_file: (r.accepted, r.entries, r.first_bad_index) for r in
              file_status(listed, framed, records).collect()}
    assert status == {"a": (True, 4, None), "b": (True, 2, None), "c": (False, 0, 1), "d": (False, 0, 1),
                      "e": (True, 0, None), "f": (False, 0, None)}


def test_decoding_reads_each_line_once(spark):
    good = '{"clientIP":"10.0.0.1","ispID":1,"requests":1,"isIPv6":0,"isH2":0,"urlPath":"/","httpReferer":"",' \
           '"httpUA":"a","cacheState":"HIT","respStatus":200,"respTotalBytes":1,"timeElapsed":1,"reqStartTime":1}'
    lines = [("a", 0, good), ("a", 1, good), ("b", 0, good), ("b", 1, good + good), ("b", 2, good)]
    read = spark.sparkContext.accumulator(0)

    def counted(line: str) -> str:
        read.add(1)
        return line

    text = spark.createDataFrame([(*r, None) for r in lines], "source_file string, line_no bigint, line string, error string")
    text = text.withColumn("line", F.udf(counted, "string")("line"))
    listed = spark.createDataFrame([("a",), ("b",)], "source_file string")
    decoded = decode_bucket(SimpleNamespace(text_lines=lambda: text, objects_listed=lambda: listed))
    assert sorted((r.source_file, r.entry_index) for r in decoded.entries.collect()) == [("a", 0), ("a", 1), *[("b", i) for i in range(4)]]
    assert read.value == len(lines)


def _brute_sessions(rows, gap=1800):
    out = []
    by_client = {}
    for ip, t, p in rows:
        by_client.setdefault(ip, []).append((t, p))
    for ip, items in by_client.items():
        items.sort()
        cur = None
        for t, p in items:
            if cur is None or (t - cur["end"]).total_seconds() > gap:
                cur = {"start": t, "end": t, "n": 0, "pages": set()}
                out.append((ip, cur))
            cur["end"] = t
            cur["n"] += 1
            cur["pages"].add(p)
    return sorted((ip, c["start"], c["end"], c["n"], len(c["pages"])) for ip, c in out)


def test_sessions_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for _ in range(600):
        ip = rng.choice(["10.0.0.1", "10.0.0.2", "2001:db8::1"])
        rows.append((ip, base + dt.timedelta(seconds=rng.choice([rng.randrange(20000), rng.randrange(200) * 1800])),
                     rng.choice(["/a", "/b", "/c"])))
    rows.append(("10.0.0.9", base, "/x"))
    rows.append(("10.0.0.9", base + dt.timedelta(seconds=1800), "/x"))
    rows.append(("10.0.0.9", base + dt.timedelta(seconds=3601), "/y"))
    df = spark.createDataFrame(rows, "client_ip string, time timestamp, url_path string")
    got = sorted(tuple(r) for r in sessions.client_sessions(df).collect())
    assert got == _brute_sessions(rows)


def test_repeated_keys_and_null_lines_keep_their_object(spark):
    # made-up lines: a repeated key, an entry over two lines, and a null line after it
    lines = [("a", 0, '{"isH2":1,"isH2":0}'), ("a", 1, '{"isH2":'), ("a", 2, "1}"), ("a", 3, None), ("a", 4, '{"isH2":0}')]
    text = spark.createDataFrame([(*r, None) for r in lines], "source_file string, line_no bigint, line string, error string")
    rows = normalize_flags(frame_json_values(text)).collect()
    assert {r.entry_index: r.http2 for r in rows} == {0: None, 1: True, 2: False}


def test_usual_entries_decode_like_parsed_ones(spark):
    """The same made-up entry with its keys in another order has to be parsed, and must give the same."""
    rng = random.Random(3)
    texts = ["", "/a b/", "é漢\U0001f600", "null", "1", ",", "}", "10.0.0.1", "2001:db8::1", "2001:DB8:0:0::1"]
    numbers = [0, 7, "7", "+7", "007", 4294967296, 10**18 - 1, "9" * 18]
    times = [0, 1710379997, "1710379997", "2024-03-15T09:49:37+05:30", "Fri, 15 Mar 2024 09:49:37 GMT", "soon", ""]
    usual, parsed = [], []
    for i in range(400):
        entry = {k: rng.choice(numbers) if "|(0|" in v else rng.choice(texts) for k, v in LAYOUT.items()}
        entry |= {"isIPv6": rng.choice([0, 1, "0", "1", True, False]), "isH2": rng.choice([0, "1", True]), "reqStartTime": rng.choice(times)}
        entry |= {"clientIP": rng.choice(texts[-3:] + ["x"]), "ispID": rng.choice(numbers[:6])}
        country = rng.choice([None, "", "IN", "absent"])
        entry = {k: country if k == "countryCode" else v for k, v in entry.items() if k != "countryCode" or country != "absent"}
        usual.append(("o", i, json.dumps(entry, ensure_ascii=False, separators=rng.choice([(",", ":"), (", ", ": ")]))))
        parsed.append(("o", i, json.dumps(dict(reversed(entry.items())), ensure_ascii=False)))
    usual, parsed = (spark.createDataFrame(rows, "source_file string, entry_index bigint, json string") for rows in (usual, parsed))
    assert usual.where(is_usual(F.col("json"))).count() == 400 and parsed.where(is_usual(F.col("json"))).isEmpty()
    one, other = (parse_log_records(rows).orderBy("entry_index").collect() for rows in (usual, parsed))
    assert one == other and 20 < sum(r.valid for r in one) < 380
    odd = ['{"clientIP":"a"}', usual.first().json + "1", usual.first().json.replace('"requests"', '"ispID"'), usual.first().json[:-1]]
    assert spark.createDataFrame([(o,) for o in odd], "json string").where(is_usual(F.col("json"))).isEmpty()
