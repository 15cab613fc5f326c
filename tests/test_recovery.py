"""Repeated deliveries, salvaged objects and imported history, on log entries made up for the test."""

import datetime as dt
import gzip
import json

import pytest

from logbarn.operators.framing import frame_text
from logbarn.plans import history, loads, recovery
from logbarn.plans.ingest import ingest_available
from logbarn.plans.model import load_model
from logbarn.plans.warehouse import Warehouse
from logbarn.sources.landed import LandedBucket


def entry(path, ip="192.0.2.1", asn=64500):
    return json.dumps({
        "clientIP": ip, "ispID": asn, "requests": 1, "isIPv6": 0, "isH2": 1, "urlPath": path, "httpReferer": "", "httpUA": "r",
        "cacheState": "HIT", "respStatus": 200, "respTotalBytes": 10, "timeElapsed": 5, "reqStartTime": "2024-03-01T10:00:00Z",
    })


@pytest.fixture
def landed(spark):
    def make(texts, raw=()):
        """A bucket from {name: (arrival day, lines)} and {name: (arrival day, bytes)}."""
        raw = dict(raw)
        listing = [(name, 1, dt.datetime(2024, 3, day) if day else None, None) for name, (day, _) in {**texts, **raw}.items()]
        return LandedBucket(
            spark.createDataFrame(listing, "object_name string, generation long, updated_at timestamp, content_type string"),
            spark.createDataFrame([(n, i, x) for n, (_, lines) in texts.items() for i, x in enumerate(lines)], "source_file string, line_no long, line string"),
            spark.createDataFrame([(n, content) for n, (_, content) in raw.items()], "object_name string, content binary"),
        )

    return make


@pytest.mark.parametrize("clashing", [False, True])
def test_redeliveries_load_once(spark, tmp_path, landed, monkeypatch, clashing):
    if clashing:  # every print equal: only the exact comparison tells the texts apart
        monkeypatch.setattr(recovery, "text_prints", lambda lines: lines.selectExpr("source_file", "'same' as text_print").distinct())
    a, b = entry("/a/"), entry("/b/")
    first = {"late copy": (5, [a, a, b]), "z first": (2, [a, a, b]), "turned": (3, [b, a, a]), "shorter": (1, [a, a]), "no time": (None, [a, a, b]), "bad": (1, ["<html>"])}
    raw = {"zipped": (4, gzip.compress(f"{a}\n{a}\n{b}\n".encode())), "open end": (4, gzip.compress(f"{a}\n{a}\n{b}".encode()))}
    root = str(tmp_path / "warehouse")
    got = {r.source_file: (r.original, r.entries, r.counted) for r in recovery.load_deliveries_once(spark, landed(first, raw), root).collect()}
    same = {name: ("z first", 3, 0) for name in ("late copy", "no time", "zipped")}
    own = {"z first": ("z first", 3, 3), "turned": ("turned", 3, 3), "shorter": ("shorter", 2, 2), "open end": ("open end", 3, 3)}
    assert got == same | own
    wh = Warehouse(spark, root)
    assert wh.requests().count() == 11
    assert {r.source_file for r in wh.manifest().where("status = 'repeated'").collect()} == set(same)
    later = landed(first | {"again": (1, [b, a, a]), "new": (1, [b])}, raw)
    got = {r.source_file: r.original for r in recovery.load_deliveries_once(spark, later, root).collect()}
    assert len(got) == 9 and got["again"] == "turned" and got["new"] == "new"
    assert wh.requests().count() == 12
    assert recovery.load_deliveries_once(spark, later, root).count() == 9 and wh.requests().count() == 12


def test_framing_goes_on_after_errors():
    assert [row[1] for row in frame_text('{"a":1} x {"b":2}\n<p>\n\n{"c":\n3} 4x\n5', go_on=True)] == ['{"a":1}', 'x {"b":2}', "<p>", '{"c":\n3}', "4x", "5"]


def test_salvage_loads_valid_entries_once(spark, tmp_path, landed):
    a, b = entry("/a/"), entry("/b/", asn=64501)
    texts = {"mixed": (1, [a[:-1] + ", }", "<html>", b, b.replace("192.0.2.1", "192.0.2.999"), b + " " + a]), "junk": (1, ["{"]), "good": (1, [a])}
    bucket, root = landed(texts, {"cut": (1, gzip.compress(a.encode())[:30])}), str(tmp_path / "warehouse")
    ingest_available(spark, bucket, root)
    for _ in range(2):
        got = recovery.salvage_rejected(spark, bucket, root).orderBy("entry_index").collect()
        assert [(r.source_file, r.entry_index, r.url_path) for r in got] == [("mixed", i, p) for i, p in enumerate(["/a/", "/b/", "/b/", "/a/"])]
        wh = Warehouse(spark, root)
        assert wh.requests().count() == 5
        assert {(r.source_file, r.status, r.entries) for r in wh.manifest().collect()} == {("mixed", "salvaged", 4), ("junk", "salvaged", 0), ("good", "ok", 1), ("cut", "error", 0)}
        left = {(r.source_file, r.text[:6]) for r in wh.table("discarded").collect()}
        assert left == {("mixed", "<html>"), ("mixed", b[:6]), ("junk", "{")}
        assert wh.table("discarded").where("error is null").isEmpty()
        assert {r.asn for r in wh.autonomous_systems().collect()} == {64500, 64501}
    assert ingest_available(spark, bucket, root).isEmpty()


@pytest.mark.parametrize("loaded_before", [False, True])
def test_import_keeps_history(spark, tmp_path, landed, loaded_before):
    frame = spark.createDataFrame
    requests = [
        (1, 7, 64500, None, 1, 0, 1, "HIT", "200", 10, "0.25", "2024-02-05T14:15:00+00:00", 1, 1, 1),
        (2, 7, 64500, None, 1, 0, 1, "HIT", "200", 10, "0.25", "2024-02-05 14:15:00", 1, 1, 1),
        (3, 8, None, "NZ", None, None, 0, None, None, None, None, None, 2, None, None),
    ]
    old = history.OldTables(
        client_ips=frame([(7, "192.0.2.1", None), (8, None, "2001:db8::1")], "id int, ipv4 string, ipv6 string"),
        paths=frame([(1, "/a/"), (2, " /Old é ")], "id int, path string"),
        referers=frame([(1, "")], "id int, referer string"),
        user_agents=frame([(1, "r")], "id int, user_agent string"),
        requests=frame(requests, "id int, client_ip int, asn int, country_code string, requests int, ipv6 int, http2 int, cache_state string, response_status string, "
                                 "response_bytes int, response_duration string, request_start_time string, url_path int, referer int, user_agent int"),
        autonomous_systems=frame([(64500, "Example Net", "yes"), (64999, "", None)], "asn int, name string, droplist string"),
    )
    root = str(tmp_path / "warehouse")
    wh, bucket = Warehouse(spark, root), landed({"new": (1, [entry("/a/")])})
    if loaded_before:
        ingest_available(spark, bucket, root)
    assert [history.import_old_tables(wh, old) for _ in range(2)] == [3, 0]
    ingest_available(spark, bucket, root)
    got = wh.resolved_requests().where("source_file = 'old database'").orderBy("entry_index").collect()
    when = dt.datetime(2024, 2, 5, 14, 15)
    assert [tuple(r)[2:16] for r in got[:2]] == [("192.0.2.1", 64500, None, 1, False, True, "HIT", 200, 10, 0.25, when, "/a/", "", "r")] * 2
    assert tuple(got[2])[2:16] == ("2001:db8::1", None, "NZ", None, None, False, None, None, None, None, None, " /Old é ", None, None)
    assert wh.requests().count() == 4
    assert [wh.dimension(name).count() for name in ("client_ips", "paths", "referers", "user_agents")] == [2, 2, 1, 1]
    assert {tuple(r) for r in wh.autonomous_systems().collect()} == {(64500, "Example Net", "yes"), (64999, "", None)}


def test_stored_tables_equal_a_direct_decode(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    model = load_model(spark, folder)
    for stored, direct in ((loads.build_requests(spark, folder), model.requests), (loads.enrich_asns(spark, folder), model.asns)):
        assert stored.columns == direct.columns
        assert sorted(map(str, stored.collect())) == sorted(map(str, direct.collect())) != []
