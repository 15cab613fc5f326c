"""Column functions checked against Python's own parsers on built rows."""

import datetime as dt
import ipaddress
import random

from pyspark.sql import functions as F

from logbarn.functions.addresses import with_canonical_ip
from logbarn.functions.times import with_start_time
from logbarn.operators import decode
from logbarn.operators.framing import frame_text, repair_trailing_comma


def _rust_style(text):
    """Canonical text the way the log loader prints addresses (IPv4-mapped keep a dotted tail)."""
    if "%" in text or text.strip() != text:
        return None
    try:
        addr = ipaddress.ip_address(text)
    except ValueError:
        return None
    if addr.version == 4:
        return str(addr)
    if addr.ipv4_mapped is not None:
        return "::ffff:" + str(addr.ipv4_mapped)
    words = [int.from_bytes(addr.packed[i:i + 2], "big") for i in range(0, 16, 2)]
    best, start = 0, -1
    i = 0
    while i < 8:
        if words[i] == 0:
            j = i
            while j < 8 and words[j] == 0:
                j += 1
            if j - i > best:
                best, start = j - i, i
            i = j
        else:
            i += 1
    hexes = [format(w, "x") for w in words]
    if best >= 2:
        return ":".join(hexes[:start]) + "::" + ":".join(hexes[start + best:])
    return ":".join(hexes)


def _spellings(rng):
    words = [rng.choice([0, 0, 0, 1, 0xffff, rng.randrange(65536)]) for _ in range(8)]
    full = ":".join(format(w, "04X" if rng.random() < 0.5 else "x") for w in words)
    yield full
    yield str(ipaddress.IPv6Address(bytes(b for w in words for b in w.to_bytes(2, "big"))))
    yield "::ffff:%d.%d.%d.%d" % tuple(rng.randrange(256) for _ in range(4))
    yield "%d.%d.%d.%d" % tuple(rng.randrange(256) for _ in range(4))


def test_canonical_ip_matches_python(spark):
    rng = random.Random(7)
    values = [v for _ in range(200) for v in _spellings(rng)]
    # Hand-picked odd spellings, including invalid ones.
    values += ["2001:DB8:0:0:1:0:0:1", "::ffff:102:304", "1:0:2:3:4:5:6:7", "01.2.3.4", "256.1.1.1",
               "1::2::3", "fe80::1%eth0", "::", "::1", "1::", ":1:2", "1:::2", "abcde::1", "", " 1.2.3.4",
               "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:8:9", "0:0:1:0:0:0:1:0", "[::1]"]
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = {r.a: r.c for r in with_canonical_ip(df, "a", "c").collect()}
    for v in values:
        assert got[v] == _rust_style(v), v


def _time_rows(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, j string").withColumn("v", F.try_parse_json("j"))
    out = with_start_time(df, "v", "t").orderBy("i").collect()
    return [r.t for r in out]


def test_start_times(spark):
    t = dt.datetime(2024, 1, 29, 10, 0, 0)
    ok = ['1706522400', '"1706522400"', '"Mon, 29 Jan 2024 12:00:00 +0200"', '"29 Jan 2024 10:00:00 GMT"',
          '"2024-01-29T10:00:00.250Z"', '"2024-01-29t10:00:00z"', '"2024-01-29T11:30:00+01:30"',
          '"Mon, 29 Jan 24 10:00 UT"']
    assert _time_rows(spark, ok) == [t] * len(ok)
    assert _time_rows(spark, ['"01 Jul 2024 10:00:00 EST"', '"2024"', '-5']) == [
        dt.datetime(2024, 7, 1, 15, 0), dt.datetime(1970, 1, 1, 0, 33, 44), dt.datetime(1969, 12, 31, 23, 59, 55)]
    bad = ['"2024-01-29T10:00:00"', '"2024-01-29"', '1706522400.5', '"Tue, 29 Jan 2024 10:00:00 GMT"',
           '1706522400000', '"2024-01-29T10:00:60Z"', 'null', 'true', '"29 Jan 2024 10:00:00"', '"32 Jan 2024 10:00:00 GMT"',
           '"1 Jan 99999999999 00:00:00 GMT"']
    assert _time_rows(spark, bad) == [None] * len(bad)


def _framed(spark, jsons):
    return spark.createDataFrame([("f", i, j) for i, j in enumerate(jsons)], "source_file string, entry_index bigint, json string")


def test_counters_and_flags(spark):
    values = ['12', '"12"', '"+12"', '"012"', '-1', '"-0"', '" 12"', '""', '1.0', 'true', 'null', '4294967295',
              '4294967296', '1e2', '"99999999999999999999"']
    jsons = ['{"ispID": %s, "isH2": %s}' % (v, v) for v in values] + ['{}']
    out = decode.normalize_counters(_framed(spark, jsons)).orderBy("entry_index").collect()
    assert [r.asn for r in out] == [12, 12, 12, 12, None, None, None, None, None, None, None, 4294967295,
                                    None, None, None, None]
    flags = ['0', '"0"', 'false', '1', '"1"', '"01"', 'true', '2', '"true"', '""', 'null', '" 1"']
    jsons = ['{"isIPv6": %s}' % v for v in flags]
    got = [r.ipv6 for r in decode.normalize_flags(_framed(spark, jsons)).orderBy("entry_index").collect()]
    assert got == [False, False, False, True, True, True, True, None, None, None, None, None]


def test_durations(spark):
    jsons = ['{"timeElapsed": "1500"}', '{"timeElapsed": 0}', '{"timeElapsed": "1.5"}', '{"timeElapsed": -1}']
    got = [r.response_duration for r in decode.normalize_durations(_framed(spark, jsons)).orderBy("entry_index").collect()]
    assert got == [0.0015, 0.0, None, None]


GOOD = ('{"clientIP":"2001:DB8:0:0:0:0:0:1","ispID":"64512","countryCode":"DE","requests":"1","isIPv6":"1",'
        '"isH2":true,"urlPath":"/writing/post-1/","httpReferer":"","httpUA":"Mozilla/5.0","cacheState":"HIT",'
        '"respStatus":"200","respTotalBytes":5120,"timeElapsed":"1500","reqStartTime":"Mon, 29 Jan 2024 12:00:00 +0200"}')


def test_parse_log_records(spark):
    jsons = [GOOD,
             GOOD.replace('"countryCode":"DE",', ''),
             GOOD.replace('"urlPath":"/writing/post-1/"', '"urlPath":5'),
             GOOD.replace('"httpUA":"Mozilla/5.0",', ''),
             GOOD.replace('"ispID":"64512"', '"ispID":"64512","ispID":"1"'),
             GOOD.replace('}', ',"extra":[1,2]}'),
             '[1, 2]']
    rows = decode.parse_log_records(_framed(spark, jsons)).orderBy("entry_index").collect()
    assert [r.valid for r in rows] == [True, True, False, False, False, True, False]
    first = rows[0]
    assert first.client_ip == "2001:db8::1" and first.asn == 64512 and first.response_duration == 0.0015
    assert first.request_start_time == dt.datetime(2024, 1, 29, 10, 0) and first.http2 is True
    assert rows[1].country_code is None
    assert all(r.error for r in rows if not r.valid)
    assert rows[2].client_ip is None


def test_repeated_key_leaves_other_fields(spark):
    jsons = ['{"ispID":1,"ispID":2,"requests":"3","respStatus":-1,"other":{"requests":4}}', '{"requests":5,"timeElapsed":6,"isH2":1,"isH2":1}']
    out = decode.normalize_counters(_framed(spark, jsons)).orderBy("entry_index").collect()
    assert [tuple(r)[2:] for r in out] == [(None, 3, None, None, None), (None, 5, None, None, 6)]
    assert not any(r.valid for r in decode.parse_log_records(_framed(spark, jsons)).collect())


def test_trailing_comma_repair(spark):
    lines = ['  {"urlPath": "/notes/", "requests": 3, }', '{"a":"x,}","b":1}', '{"a":{"b":1,}}', '{"a":1 , } \r',
             '{"a":1},', '{"a":1}']
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, l string")
    got = [r.r for r in df.select("i", repair_trailing_comma(F.col("l")).alias("r")).orderBy("i").collect()]
    assert got == ['  {"urlPath": "/notes/", "requests": 3}', '{"a":"x,}","b":1}', '{"a":{"b":1,}}', '{"a":1 }',
                   '{"a":1},', '{"a":1}']


def test_frame_text():
    assert frame_text('{"a":1}{"b":2}\n\n  {"c":\n 3}\n') == [(0, '{"a":1}', None), (1, '{"b":2}', None),
                                                           (2, '{"c":\n 3}', None)]
    out = frame_text('{"a":1}\n{\'a\':1}\n{"b":2}')
    assert out[0] == (0, '{"a":1}', None) and out[1][0] == 1 and out[1][1] is None and len(out) == 2
    assert frame_text('1 2') == [(0, '1', None), (1, '2', None)]
    assert frame_text('truefalse')[0][2] is not None
    assert frame_text('NaN')[0][2] is not None
    assert frame_text('') == []
