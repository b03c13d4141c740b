"""Written outputs and graph groups checked against plain-Python versions."""

import os

import pytest
from pyspark.sql import functions as F

from crawlwatch.plans import queries as Q
from tests.conftest import data_root


def python_line(values, sep, quote_all):
    out = []
    for v in values:
        if v is None:
            out.append("")
            continue
        text = str(v)
        if quote_all or sep in text or '"' in text or "\r" in text or "\n" in text or text == "":
            text = '"' + text.replace('"', '""') + '"'
        out.append(text)
    return sep.join(out)


def test_report_round_trip_lines(spark):
    d = os.path.join(data_root(), "odd")
    rows = Q.possible_crawler_ips(spark, d).collect()
    want = sorted((r.ip, s, q, python_line(list(r), s, q)) for r in rows for s in (",", " ") for q in (False, True))
    got = sorted(map(tuple, Q.write_report_roundtrip(spark, d).collect()))
    assert got == want


def test_agent_groups_on_candidates_match_union_find(spark):
    d = os.path.join(data_root(), "sf0.01")
    pairs = {
        (r.ip, r.agent)
        for r in Q.candidate_sessions(spark, d).collect()
        if r.agent not in (None, "", "-")
    }
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_agent = {}
    for ip, agent in pairs:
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
    got = {r.ip: (r.group_ip, r.group_size) for r in Q.shared_agent_ip_groups(spark, d).collect()}
    assert got == want


def test_report_line_counts_match_their_tables(spark):
    d = os.path.join(data_root(), "sf0.01")
    counts = {r.report: r.lines for r in Q.crawler_reports(spark, d).collect()}
    assert len(counts) == 11
    assert counts["PossibleCrawlers"] == Q.candidate_sessions(spark, d).count()
    assert counts["PossibleCrawlers2"] == Q.possible_crawler_ips(spark, d).count()
    assert counts["Known Crawlers"] == Q.known_crawlers(spark, d).count()
    assert counts["Suspicious Crawlers"] == Q.suspicious_crawlers(spark, d).count()
    assert counts["Other Crawlers"] == Q.other_crawlers(spark, d).count()
    assert counts["blacklistIps"] == Q.dnsbl_hits(spark, d).count()
    assert counts["robots.txt Accessed"] == Q.robots_sessions(spark, d).count()
    assert counts["hiddenlinks Accessed"] == Q.trap_sessions(spark, d).count()
    assert counts["Not Known Crawlers"] == Q.not_known_crawlers(spark, d).select("ip").distinct().count()
    assert counts["honeypot"] == Q.threat_listed(spark, d).count()
    assert counts["whois"] == Q.with_owner(spark, d).filter(F.col("resolved")).select("ip").distinct().count()
