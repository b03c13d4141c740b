"""Scores of referring pages against a plain version that passes scores on until they stand still."""

import os
import re

import numpy as np
import pytest

from crawlwatch.operators import signals, sql
from crawlwatch.operators.referer_spam import referer_spam
from crawlwatch.operators.sessions import session_table
from crawlwatch.plans import queries as Q
from tests.compare import duck
from tests.conftest import data_root


def plain_scores(rows, crawlers):
    """``{page: (host, ips, score, host_score)}`` for rows of (ip, agent, referer)."""
    kept = {(ip, re.split("[?#]", ref)[0]) for ip, agent, ref in rows if ref is not None and not re.search("pingdom|panopta|nagios", agent or "")}
    links = sorted((ip, page) for ip, page in kept if page not in ("", "-"))
    ips, pages = (sorted({link[i] for link in links}) for i in (0, 1))
    a, b = (np.array([names.index(link[i]) for link in links]) for i, names in ((0, ips), (1, pages)))
    start, score = np.array([ip in crawlers for ip in ips]) * 1.0, np.zeros(len(ips))
    for _ in range(200):
        page_score = np.bincount(b, score[a]) / np.bincount(b)
        score = 0.15 * start + 0.85 * np.bincount(a, page_score[b]) / np.bincount(a)
    page_score = np.bincount(b, score[a]) / np.bincount(b)
    hosts = [re.search("://([^/?#:]*)", p)[1].lower() if "://" in p else None for p in pages]
    linked = {h: [page_score[j] for j in b if hosts[j] == h] for h in set(hosts)}
    return {p: (hosts[j], int((b == j).sum()), page_score[j], np.mean(linked[hosts[j]])) for j, p in enumerate(pages)}


def check(got, want):
    found = {r.page: r for r in got}
    assert len(found) == len(got) and found.keys() == want.keys() and want
    for page, (host, ips, score, host_score) in want.items():
        row = found[page]
        assert (row.host, row.ips) == (host, ips)
        assert abs(row.score - score) < 1e-6 and abs(row.host_score - host_score) < 1e-6
        assert 0 <= row.score <= 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_scores_equal_the_plain_version(spark, scale):
    d = os.path.join(data_root(), scale)
    con = duck(d)
    rows = con.execute("SELECT DISTINCT ip, agent, referer FROM requests").fetchall()
    crawlers = {r[0] for r in con.execute(f"SELECT ip FROM ({sql.CANDIDATE_SESSIONS_SQL})").fetchall()}
    check(Q.referer_spam(spark, d).collect(), plain_scores(rows, crawlers))


def test_chains_of_pages_and_odd_referers(spark):
    # Made up: a long chain, along which a single crawler's score has to travel.
    rows = [(f"10.0.0.{i}", "a", f"http://H{i // 20}.example/{j}?q") for i in range(60) for j in (i, i + 1)]
    rows += [("10.0.0.0", None, "-"), ("10.0.0.0", None, None), ("10.0.0.0", "a", "?x"), ("10.0.0.1", "a", "-#x"), ("10.0.1.1", "nagios", "http://x/"), ("10.0.1.2", "b", "plain")]
    requests = spark.createDataFrame(rows, "ip string, agent string, referer string").selectExpr(
        "*", "TIMESTAMP_NTZ'2025-03-01 00:00:00' AS ts", "if(ip = '10.0.0.0', 'GET /robots.txt HTTP/1.1', 'GET / HTTP/1.1') AS request"
    )
    candidates = signals.candidate_table(session_table(requests))
    check(referer_spam(requests, candidates).collect(), plain_scores(rows, {"10.0.0.0"}))
    assert referer_spam(requests.limit(0), candidates).count() == 0
