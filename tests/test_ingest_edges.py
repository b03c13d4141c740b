"""Parsing, prefixes, blocklist zones, CSV quoting and agent groups on inputs built here."""

import datetime as dt
import os
import random
import tempfile

import pytest

from crawlwatch.operators import blocklists as B
from crawlwatch.operators import groups as GR
from crawlwatch.operators import owners as O
from crawlwatch.operators import quality as Q
from crawlwatch.rules import Rules
from crawlwatch.sources import logs as L
from crawlwatch.sources import lookups as LK

GOOD = '10.0.0.1 - - [01/Mar/2025:10:11:12 +0530] "GET /a HTTP/1.1" 200 123 "-" "Mozilla/5.0"'


def lines_df(spark, values, name="web-access-20250301.log"):
    return spark.createDataFrame(
        [(name, i + 1, v) for i, v in enumerate(values)], "file_name string, line_no bigint, value string"
    )


def test_parse_fields_and_reasons(spark):
    long_request = "GET /" + "x" * 100_000 + " HTTP/1.1"
    values = [
        GOOD,
        GOOD + " \t\r",
        '2001:db8::7 a b [28/Feb/2025:23:59:59 -0800] "GET /q?\\"x\\" HTTP/1.1" 404 - "" ""',
        f'10.0.0.2 - - [01/Mar/2025:00:00:00 +0000] "{long_request}" 200 5 "-" "-"',
        '10.0.0.3 - - [30/Feb/2025:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "a"',
        '10.0.0.3 - - [01/Mar/2025:24:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "a"',
        '10.0.0.3 - - [01/Mar/2025:23:59:60 +0000] "GET / HTTP/1.1" 200 1 "-" "a"',
        '10.0.0.4 - - [01/MAR/2025:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "a"',
        '10.0.0.5 - - [01/Mar/2025:10:00:00 +0000] "GET / HTTP/1.1" 200 1',
        "",
        "\\x16\\x03\\x01 garbage",
        '10.0.0.6  - - [01/Mar/2025:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "a"',
    ]
    df = lines_df(spark, values)
    parsed = {r.line_no: r for r in L.parse_access_log(df).collect()}
    rejected = {r.line_no: r.reason for r in L.rejected_lines(df).collect()}
    assert sorted(parsed) == [1, 2, 3, 4]
    assert rejected == {5: "time", 6: "time", 7: "time", 8: "format", 9: "format", 10: "format", 11: "format", 12: "format"}
    a = parsed[1]
    assert (a.ip, a.ts, a.utc_offset, a.request, a.status, a.bytes) == (
        "10.0.0.1", dt.datetime(2025, 3, 1, 10, 11, 12), "+0530", "GET /a HTTP/1.1", 200, 123
    )
    b = parsed[3]
    assert b.request == 'GET /q?\\"x\\" HTTP/1.1' and b.bytes is None and b.agent == "" and b.referer == ""
    assert len(parsed[4].request) == len(long_request)
    assert parsed[2].agent == "Mozilla/5.0"


def test_only_log_files_count(spark):
    df = lines_df(spark, [GOOD], name="web-access-20250301.log.1").unionByName(
        lines_df(spark, [GOOD], name="notes.txt")
    )
    assert L.parse_access_log(df).count() == 0 and L.rejected_lines(df).count() == 0


def test_file_line_numbers_survive_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="crawlwatch-logs-")
    rnd = random.Random(5)
    expected = []
    for f in range(3):
        name = f"web{f}-access.log"
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            for i in range(3000):
                v = GOOD if rnd.random() < 0.9 else "garbage ü"
                out.write(v + ("\r\n" if i % 7 == 0 else "\n"))
                expected.append((name, i + 1, v))
    with open(os.path.join(folder, "skip.log.1"), "w") as out:
        out.write(GOOD + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = L.read_logs(spark, folder)
        # More cores, as when executors join, cut the files in other places.
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "64")
        got = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_longest_prefix_wins(spark):
    prefixes = spark.createDataFrame(
        [
            ("10.0.0.0/8", 1, "WIDE", "US"),
            ("10.1.0.0/16", 2, "MID", "de"),
            ("10.1.2.77/24", 3, "NARROW", "FR"),
            ("10.1.2.0/24", 4, "OTHER", "FR"),
            (" 10.9.0.0/16 ", 5, "PADDED", "NL"),
            ("10.300.0.0/16", 6, "BAD", "XX"),
            ("10.1.2.0/33", 7, "BAD", "XX"),
            ("2001:db8::/32", 8, "SIX", "XX"),
            ("", 9, "EMPTY", "XX"),
        ],
        "cidr string, asn bigint, as_name string, cc string",
    )
    reqs = spark.createDataFrame(
        [("10.1.2.3",), ("10.1.9.9",), ("10.2.0.1",), ("10.9.1.1",), ("11.0.0.1",), ("2001:db8::1",), ("10.1.2.3",)],
        "ip string",
    )
    got = {r.ip: (r.cidr, r.prefix_len, r.asn) for r in O.resolve_owners(reqs, prefixes).collect()}
    assert got == {
        "10.1.2.3": ("10.1.2.77/24", 24, 3),
        "10.1.9.9": ("10.1.0.0/16", 16, 2),
        "10.2.0.1": ("10.0.0.0/8", 8, 1),
        "10.9.1.1": ("10.9.0.0/16", 16, 5),
    }
    status = {r.cidr: r.status for r in Q.prefix_validation(prefixes).collect()}
    assert status["10.1.2.77/24"] == "host_bits" and status["10.1.2.0/24"] == "valid"
    assert status["10.300.0.0/16"] == "invalid" and status["10.1.2.0/33"] == "invalid"
    assert status["2001:db8::/32"] == "ipv6" and status[""] == "invalid"
    assert status[" 10.9.0.0/16 "] == "valid"


def test_zone_spellings_and_query_names(spark):
    listings = spark.createDataFrame(
        [(" ZEN.dnsbl.example.", "10.0.0.1"), ("zen.dnsbl.example", "10.0.0.1"), ("other.example", "10.0.0.2")],
        "zone string, ip string",
    )
    rules = Rules(dnsbl_zones=("zen.dnsbl.example",))
    assert [tuple(r) for r in B.listed_pairs(listings, rules).collect()] == [("zen.dnsbl.example", "10.0.0.1")]
    reqs = spark.createDataFrame([("10.2.3.4",), ("10.2.3",), ("2001:db8::1",), ("10.256.0.1",)], "ip string")
    names = [r.query_name for r in B.dnsbl_query_names(reqs, rules).collect()]
    assert names == ["4.3.2.10.zen.dnsbl.example"]


def test_report_quoting(spark):
    df = spark.createDataFrame(
        [("a,b", 1, 'say "hi"'), ("", None, "x y"), (" pad", 2, "line\nbreak")],
        "s string, n bigint, t string",
    )
    comma = sorted(r.line for r in LK.delimited_lines(df, ",").collect())
    assert comma == sorted(['"a,b",1,"say ""hi"""', '"",,x y', ' pad,2,"line\nbreak"'])
    space = sorted(r.line for r in LK.delimited_lines(df, " ", quote_all=True).collect())
    assert space == sorted(['"a,b" "1" "say ""hi"""', '""  "x y"', '" pad" "2" "line\nbreak"'])


def test_owner_csv_round_trip_keeps_blanks_and_nulls(spark):
    owners = spark.createDataFrame(
        [("10.0.0.1", 1, "Google Fans, Ltd", "us"), ("10.0.0.2", None, None, None), ("10.0.0.3", 3, " padded ", "DE"),
         ("10.0.0.4", 4, "", "FR"), ("10.0.0.5", 5, 'quote "q"', "NL")],
        "ip string, asn bigint, as_name string, cc string",
    )
    out = os.path.join(tempfile.mkdtemp(prefix="crawlwatch-csv-"), "owners")
    LK.write_lookup(owners, out)
    back = LK.read_lookup(spark, out, "owners")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, owners.collect()), key=repr)


def test_agent_groups_match_union_find(spark):
    rnd = random.Random(11)
    pairs = [(f"10.0.{rnd.randint(0, 5)}.{rnd.randint(0, 9)}", rnd.choice(["a", "b", "c", "d", "-", "", None, "e", "f"]))
             for _ in range(120)]
    cands = spark.createDataFrame(pairs, "ip string, agent string")
    got = {r.ip: (r.group_ip, r.group_size) for r in GR.shared_agent_ip_groups(cands).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_agent = {}
    for ip, agent in pairs:
        if agent not in (None, "", "-"):
            find(ip)
            by_agent.setdefault(agent, []).append(ip)
    for ips in by_agent.values():
        for other in ips[1:]:
            a, b = find(ips[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for ip in parent:
        comps.setdefault(find(ip), set()).add(ip)
    want = {ip: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for ip in c}
    assert got == want


def test_long_agent_chain_settles_in_few_rounds(spark, monkeypatch):
    # Address i shares agent i with address i - 1 and agent i + 1 with address i + 1: one long chain.
    from crawlwatch.operators import components

    n, rounds = 1000, []
    real = components._signature
    monkeypatch.setattr(components, "_signature", lambda e: rounds.append(1) or real(e))
    edges = spark.createDataFrame([(f"10.0.{i:04d}", f"a{j}") for i in range(n) for j in (i, i + 1)], "ip string, agent string")
    got = {r.ip: r.group_ip for r in GR.connected_ips(edges).collect()}
    assert got == {f"10.0.{i:04d}": "10.0.0000" for i in range(n)}
    assert len(rounds) <= 24


def test_unicode_line_ends_are_ordinary_characters(spark):
    escaped = '10.0.0.1 - - [01/Mar/2025:10:11:12 +0530] "GET /\\\u2028 HTTP/1.1" 200 1 "-" "a"'
    df = lines_df(spark, [GOOD + "\u2028", escaped])
    assert [r.line_no for r in L.parse_access_log(df).collect()] == [2]
    assert [(r.line_no, r.reason) for r in L.rejected_lines(df).collect()] == [(1, "format")]


def _folder_of(lines, name="web-access.log"):
    folder = tempfile.mkdtemp(prefix="crawlwatch-logs-")
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.writelines(line + "\n" for line in lines)
    return folder


@pytest.mark.parametrize("lines, good, bad", [([GOOD] * 3, 3, 0), (["garbage"] * 2, 0, 2), ([], 0, 0)])
def test_ingest_of_only_good_or_only_bad_lines(spark, lines, good, bad):
    from crawlwatch.plans import ingest

    out = os.path.join(tempfile.mkdtemp(prefix="crawlwatch-out-"), "run")
    requests = ingest.ingest_logs(spark, _folder_of(lines), out)
    assert requests.columns == L.REQUEST_COLUMNS and requests.count() == good
    assert ingest.ingested_rejects(spark, out).count() == bad


def test_ingest_writes_lines_as_they_come(spark, tmp_path):
    from crawlwatch.plans import ingest

    out = str(tmp_path)

    def source(_):
        import pathlib

        import pandas as pd

        # Made up: a bad line, 80 MB of good ones, then one that says whether many were written before all were read.
        yield pd.DataFrame({"file_name": ["a.log"], "line_no": [0], "value": ["garbage"]})
        for _ in range(40):
            values = [GOOD.replace("/a", "/" + os.urandom(5000).hex()) for _ in range(200)]
            yield pd.DataFrame({"file_name": "a.log", "line_no": range(200), "value": values})
        written = sum(p.stat().st_size for p in pathlib.Path(out).rglob("*.parquet")) > 1_000_000
        yield pd.DataFrame({"file_name": ["a.log"], "line_no": [200], "value": [f"written: {written}"]})

    lines = spark.range(1, numPartitions=1).mapInPandas(source, "file_name string, line_no long, value string")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("parquet.block.size", "1000000")  # so that files grow while they are written
    try:
        ingest.write_ingest(lines, out)
    finally:
        conf.unset("parquet.block.size")
    assert sorted(r.value for r in ingest.ingested_rejects(spark, out).collect()) == ["garbage", "written: True"]
    assert ingest.ingested_requests(spark, out).count() == 8000


def test_log_files_that_readers_pass_over_raise(spark):
    with pytest.raises(ValueError, match="begin with"):
        L.read_logs(spark, _folder_of([GOOD], "_web-access.log"))


def test_attempt_without_marker_is_not_read(spark):
    """A batch stopped between moving its files and its marker is written again; its lines count once."""
    import shutil

    from crawlwatch.streaming import files as SF

    inbox, out = _folder_of([GOOD] * 5 + ["garbage"]), os.path.join(tempfile.mkdtemp(prefix="crawlwatch-out-"), "t")
    SF.ingest_new_files(spark, inbox, out)
    batch = os.path.join(out, "lines", "batch=0")
    (attempt,) = os.listdir(batch)
    shutil.copytree(os.path.join(batch, attempt), os.path.join(batch, "attempt=stopped"), ignore=shutil.ignore_patterns("_SUCCESS", "._SUCCESS.crc"))
    assert SF.ingested_requests(spark, out).count() == 5
    assert SF.ingested_rejects(spark, out).count() == 1


def test_report_lines_keep_line_feeds_inside_quotes(spark):
    rows = spark.createDataFrame([("a", 'x\ny "z"'), ("b", None), ("c", "")], "k string, v string")
    out = os.path.join(tempfile.mkdtemp(prefix="crawlwatch-csv-"), "report")
    LK.write_report(rows, out)
    lines = LK.read_report_lines(spark, out).select(LK.first_field("line", ",").alias("k"), "line")
    assert sorted(map(tuple, lines.collect())) == [("a", 'a,"x\ny ""z"""'), ("b", "b,"), ("c", 'c,""')]
