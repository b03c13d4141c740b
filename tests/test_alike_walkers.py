"""Groups of addresses with nearly the same pages against a version that compares all pairs."""

import os
import random
import re

import pytest

from crawlwatch.operators import alike_walkers as operator
from crawlwatch.operators.alike_walkers import alike_walkers
from crawlwatch.plans import queries as Q
from crawlwatch.sources import sql as source_sql
from tests.compare import duck
from tests.conftest import data_root


def plain_groups(rows):
    """``{(ip, group_ip, group_size, paths)}`` for rows of (ip, agent, request)."""
    walks = {}
    for ip, agent, request in rows:
        found = re.match("[^ ]* ([^ ?]+)", request or "")
        if found and not re.search("pingdom|panopta|nagios", agent or ""):
            walks.setdefault(ip, set()).add(found[1])
    walks = {ip: paths for ip, paths in sorted(walks.items()) if len(paths) >= 5}
    group = {ip: ip for ip in walks}
    for a in walks:
        for b in walks:
            if a < b and group[a] != group[b] and 2 * len(walks[a] & walks[b]) >= len(walks[a] | walks[b]):
                low, high = sorted((group[a], group[b]))
                group = {ip: low if g == high else g for ip, g in group.items()}
    sizes = [*group.values()]
    return {(ip, g, sizes.count(g), len(walks[ip])) for ip, g in group.items() if sizes.count(g) > 1}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_groups_equal_the_plain_version(spark, scale):
    d = os.path.join(data_root(), scale)
    rows = duck(d).execute(f"SELECT DISTINCT ip, agent, request FROM ({source_sql.PARSE_ACCESS_LOG_SQL})").fetchall()
    got = [tuple(r) for r in Q.alike_walkers(spark, d).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_groups(rows)


@pytest.mark.parametrize("compared", [1, 4])
def test_split_keys_lose_no_link(spark, compared, monkeypatch):
    if compared == 1:  # without a first guess, the keys have to find every link
        monkeypatch.setattr(operator, "_likely_links", lambda paths: paths.selectExpr("id AS a", "id AS b").limit(0))
    # Made up: short and long walks over few pages, so that every page is common and keys are split again and again.
    rng = random.Random(compared)
    rows = []
    for i in range(90):
        pages = rng.sample(range(14 if i < 60 else 40), rng.choice((4, 5, 6, 7, 9) if i < 60 else (5, 12, 20)))
        rows += [(f"10.0.{i % 7}.{i}", None, f"GET /{p}?{i} HTTP/1.1") for p in pages]
    rows += [("10.9.0.1", "a", r) for r in (None, "", "GET", "GET  HTTP/1.1", "GET ?x", "\\x16\\x03")]
    requests = spark.createDataFrame(rows + rows[:20], "ip string, agent string, request string")
    want = plain_groups(rows)
    assert {tuple(r) for r in alike_walkers(requests, compared=compared).collect()} == want and len({g for _, g, _, _ in want}) > 1
    assert alike_walkers(requests.limit(0)).count() == 0


def test_unlike_walks_are_not_compared_path_by_path(spark, monkeypatch):
    counted, exact = [], operator._truly_alike
    monkeypatch.setattr(operator, "_truly_alike", lambda pairs, paths: counted.append(pairs.distinct().count()) or exact(pairs, paths))
    # Made up: walks over the same few pages, of which hardly two are alike, and two that are.
    rng = random.Random(3)
    walks = [rng.sample(range(90), 20) for _ in range(45)]
    walks.append(walks[0][:14])
    rows = [(f"10.0.0.{i}", None, f"GET /{p} HTTP/1.1") for i, walk in enumerate(walks) for p in walk]
    got = {tuple(r) for r in alike_walkers(spark.createDataFrame(rows, "ip string, agent string, request string")).collect()}
    assert got == plain_groups(rows) and ("10.0.0.45", "10.0.0.0", 2, 14) in got
    assert len(counted) == 2 and counted[1] < 45  # the first count is of likely pairs, at most eight a walk
