"""Folder loads, merged files and erased clients, on log entries made up for the test."""

import datetime as dt
import gzip
import json
import os
import re

import pytest

from logbarn.operators import traffic
from logbarn.plans import ingest, maintenance
from logbarn.plans.decoded import DecodedBucket
from logbarn.plans.model import Feeds
from logbarn.plans.update import run_update
from logbarn.plans.warehouse import Warehouse
from logbarn.sources.files import FolderBucket
from logbarn.sources.landed import LandedBucket


def entry(ip, path, day, agent="reader/1", status=200):
    return {
        "clientIP": ip, "ispID": 64500, "countryCode": "NZ", "requests": 1, "isIPv6": 0, "isH2": 1, "urlPath": path,
        "httpReferer": "", "httpUA": agent, "cacheState": "HIT", "respStatus": status, "respTotalBytes": 10,
        "timeElapsed": 5, "reqStartTime": f"2024-03-{day:02d}T10:00:00Z",
    }


def put(folder, name, entries):
    (folder / name).write_bytes(gzip.compress("\n".join(json.dumps(e) for e in entries).encode()))


def decoded(spark, name, entries):
    """An accepted object as decoding leaves it, from (client_ip, url_path, day, user_agent) rows."""
    rows = [(name, i, ip, path, dt.datetime(2024, 3, day, 10), agent) for i, (ip, path, day, agent) in enumerate(entries)]
    values = spark.createDataFrame(rows, "source_file string, entry_index long, client_ip string, url_path string, request_start_time timestamp, user_agent string")
    values = values.selectExpr(
        "*", "64500L as asn", "'NZ' as country_code", "1L as requests", "false as ipv6", "true as http2", "'' as referer",
        "'HIT' as cache_state", "200L as response_status", "10L as response_bytes", "0.5D as response_duration",
    )
    status = spark.createDataFrame([(name, True, len(rows), None, None)], "source_file string, accepted boolean, entries long, first_bad_index long, error string")
    return DecodedBucket(status.select("source_file"), None, None, status, values)


@pytest.fixture
def loaded(spark, tmp_path):
    """A warehouse with three batches."""
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    one, two, six = "192.0.2.1", "192.0.2.2", "2001:db8::1"
    wh.commit_batch(1, decoded(spark, "first", [(one, "/a/", 1, "r"), (one, "/a/", 1, "r"), (six, "/own/", 2, "odd/9")]))
    wh.commit_batch(2, decoded(spark, "second", [(two, "/b/", 1, "r"), (six, "/a/", 2, "r")]))
    wh.commit_batch(3, decoded(spark, "third", [(one, "/A/", 2, "r"), (two, "/c/", 3, "r")]))
    return wh


def facts(warehouse):
    return sorted(tuple(r) for r in warehouse.requests().collect())


def test_daily_runs_read_only_their_own_date(spark, tmp_path, monkeypatch):
    good = [entry("192.0.2.1", "/a/", 1), entry("192.0.2.1", "/a/", 1), entry("2001:DB8::1", "/b/", 2)]
    objects = {"one": (1, good), "late": (3, good[:1]), "bad": (3, [good[0], {"clientIP": "none"}])}
    listing = [(name, 1, dt.datetime(2024, 3, day, 12)) for name, (day, _) in objects.items()]
    lines = [(name, i, json.dumps(e)) for name, (_, entries) in objects.items() for i, e in enumerate(entries)]
    bucket = LandedBucket(
        spark.createDataFrame(listing, "object_name string, generation long, updated_at timestamp"),
        spark.createDataFrame(lines, "source_file string, line_no long, line string"),
        spark.createDataFrame([], "object_name string, content binary"),
    )
    plans = []
    load = ingest.load_batch

    def watched(*args, decoded, **options):
        plans.append(decoded.records._jdf.queryExecution().executedPlan().toString())
        return load(*args, decoded=decoded, **options)

    monkeypatch.setattr(ingest, "load_batch", watched)
    root = str(tmp_path / "warehouse")
    rows = ingest.ingest_by_arrival(spark, bucket, root).collect()
    found = {r.source_file: (r.batch_id, r.status, r.entries, r.first_bad_index) for r in rows}
    assert found == {"one": (1, "ok", 3, None), "late": (2, "ok", 1, None), "bad": (2, "error", 0, 1)}
    assert sorted(r.url_path for r in Warehouse(spark, root).resolved_requests().collect()) == ["/a/", "/a/", "/a/", "/b/"]
    assert len(plans) == 2 and all(re.search(r"PartitionFilters: \[[^\]]*arrived#\d+ = ", plan) for plan in plans)


def test_folder_load_opens_new_files_only(spark, tmp_path):
    bucket, root = tmp_path / "bucket", str(tmp_path / "warehouse")
    bucket.mkdir()
    put(bucket, "2024-03-01T00:00:00.log.gz", [entry("192.0.2.1", "/a/", 1)] * 2)
    (bucket / "cut short").write_bytes(gzip.compress(b"{}" * 50)[:20])
    first = ingest.ingest_folder(spark, str(bucket), root).collect()
    assert {(r.source_file, r.status, r.entries) for r in first} == {("2024-03-01T00:00:00.log.gz", "ok", 2), ("cut short", "error", 0)}
    for old in bucket.iterdir():  # if it were opened again, these entries would load
        put(bucket, old.name, [entry("192.0.2.1", "/changed/", 1)])
    (bucket / "empty.log.gz").write_bytes(b"")
    put(bucket, "a+b 100%.json", [entry("2001:DB8:0::1", "/n/", 4)])
    rows = ingest.ingest_folder(spark, str(bucket), root).collect()
    assert {(r.source_file, r.status, r.entries) for r in rows} == {("empty.log.gz", "ok", 0), ("a+b 100%.json", "ok", 1)}
    stored = Warehouse(spark, root).resolved_requests().collect()
    assert sorted((r.client_ip, r.url_path) for r in stored) == [("192.0.2.1", "/a/")] * 2 + [("2001:db8::1", "/n/")]
    assert ingest.ingest_folder(spark, str(bucket), root).count() == 0


def test_compaction_keeps_facts(spark, loaded, monkeypatch):
    wh = loaded
    before, folders = facts(wh), wh.folders("requests")
    assert sum(r.files for r in maintenance.facts_by_date(wh).collect()) >= 6
    assert maintenance.compact(wh) == 2
    assert facts(wh) == before
    assert {r.date.day: (r.files, r.requests, r.bytes) for r in maintenance.facts_by_date(wh).collect()} == {1: (1, 3, 30), 2: (1, 3, 30), 3: (1, 1, 10)}
    gone = [f for f in folders if f not in wh.folders("requests")]
    assert len(gone) == 5 and not any(os.path.exists(f"{wh.root}/{f.path}") for f in gone)
    now = wh.folders()
    assert maintenance.compact(wh) == 0 and wh.folders() == now
    assert {r.source_file for r in wh.manifest().collect()} == {"first", "second", "third"}
    with pytest.raises(ValueError):
        wh.stage_batch(1, decoded(spark, "first", []))
    wh.commit_batch(4, decoded(spark, "more", [("192.0.2.9", "/n/", 1, "r")] * 4))
    monkeypatch.setattr(maintenance, "ROWS_PER_FILE", 3)
    before = facts(wh)
    maintenance.compact(wh)
    assert {r.date.day: r.files for r in maintenance.facts_by_date(wh).collect()} == {1: 3, 2: 1, 3: 1} and facts(wh) == before


def test_compaction_stops_on_a_difference(loaded, monkeypatch):
    wh = loaded
    before, real = facts(wh), wh.add_folders
    monkeypatch.setattr(wh, "add_folders", lambda table, rows, **options: real(table, rows.limit(2), **options))
    with pytest.raises(maintenance.CompactionMismatch):
        maintenance.compact(wh)
    assert facts(wh) == before


def test_erased_client_stays_away(spark, loaded):
    wh = loaded
    others = [f for f in wh.resolved_requests().collect() if f.client_ip != "2001:db8::1"]
    got = {r.table_name: (r.removed, r.remaining) for r in maintenance.erase_client(wh, "2001:0DB8:0:0::0001").collect()}
    assert got == {"requests": (2, 5), "client_ips": (1, 2), "paths": (1, 4), "referers": (0, 1), "user_agents": (1, 1)}
    assert sorted(wh.resolved_requests().collect()) == sorted(others)
    wh.commit_batch(4, decoded(spark, "delivered again", [("2001:db8::1", "/own/", 2, "odd/9"), ("192.0.2.1", "/a/", 5, "r")]))
    assert wh.requests().count() == 6 and wh.dimension("client_ips").where("client_ip like '%:%'").isEmpty()
    again = maintenance.erase_client(wh, "203.0.113.77").collect()
    assert all(r.removed == 0 for r in again)
    with pytest.raises(ValueError):
        maintenance.erase_client(wh, "not an address")


def test_article_readers_leaves_out_automated_visitors(spark):
    def row(ip, path, day, agent="r", status=200):
        return ip, path, dt.date(2024, 3, day), agent, status

    one = "/writing/one/"
    rows = [
        row("a", one, 1), row("a", one, 1), row("a", one, 2), row("b", one, 1), row("b", "/writing/", 1), row("c", one, 1, status=404),
        row("bot", one, 1), row("bot", "/ROBOTS.txt", 9, status=404), row("bot", one, 3, "another agent"), row("d", "/reading/x.xml", 1),
        row("scan", one, 1), row("scan", "/wp-login", 1), row("e", one, 1, "lychee/1"), row("a", "/Reading/two", 1),
    ]
    reqs = spark.createDataFrame(rows, "client_ip string, url_path string, date date, user_agent string, status long")
    got = {r.url_path: (r.views, r.readers, r.returning_readers) for r in traffic.article_readers(reqs).collect()}
    assert got == {one: (5, 3, 1), "/Reading/two": (1, 1, 0)}


def test_updates_continue_one_warehouse(spark, tmp_path):
    bucket, root = tmp_path / "bucket", str(tmp_path / "warehouse")
    bucket.mkdir()
    known = spark.createDataFrame([(64500, "A network", None)], "asn long, name string, droplist string")
    responses = spark.createDataFrame([(64500, dt.datetime(2024, 3, 2), 200, '{"data":[{"64500":"Renamed"}],"meta":{}}')], "asn long, fetched_at timestamp, http_status int, body string")
    feeds = Feeds(known, responses, spark.createDataFrame([], "fetched_at timestamp, entry_index long, json string"))

    def update(day):
        rows = run_update(spark, FolderBucket.read(spark, str(bucket)), feeds, root, "blog.example.org", dt.datetime(2024, 3, day)).collect()
        return {(r.report, r.label or r.asn_name): r["count"] for r in rows if r.report in ("top_pages", "top_scanning_asns")}

    put(bucket, "one", [entry("192.0.2.1", "/a/", 2), entry("192.0.2.1", "/x.php", 3)])
    assert update(4) == {("top_pages", "/a/"): 1, ("top_scanning_asns", "A network"): 1}
    put(bucket, "two", [entry("192.0.2.1", "/a/", 3), entry("192.0.2.1", "/b/", 5)])
    assert update(10) == {("top_pages", "/a/"): 1, ("top_pages", "/b/"): 1, ("top_scanning_asns", "A network"): 1}
    assert len(os.listdir(f"{root}/summaries")) == 2
