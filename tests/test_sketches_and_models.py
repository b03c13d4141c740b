"""Queries without reference SQL: sketches against exact counts, models on held-out sessions."""

import os

import pytest
from pyspark.sql import functions as F

from crawlwatch.plans import queries as Q
from crawlwatch.plans.tables import table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request):
    return os.path.join(data_root(), request.param)


def test_distinct_ips_per_agent_within_5_percent(spark, d):
    req = table(spark, d, "requests")
    exact = {r.agent: r.n for r in req.filter("agent IS NOT NULL").groupBy("agent").agg(F.count_distinct("ip").alias("n")).collect()}
    est = {r.agent: r.ips_estimate for r in Q.approx_distinct_ips_per_agent(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_daily_visitors_within_5_percent(spark, d):
    req = table(spark, d, "requests")
    exact = {r.day: r.n for r in req.groupBy(F.to_date("ts").alias("day")).agg(F.count_distinct("ip").alias("n")).collect()}
    est = {r.day: r.ips_estimate for r in Q.approx_daily_visitors(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_hit_quantiles_rank_bounds(spark, d):
    hits = sorted(r.hits for r in Q.session_hits(spark, d).collect())
    n = len(hits)
    for r in Q.approx_session_hit_quantiles(spark, d).collect():
        ranks = [i + 1 for i, h in enumerate(hits) if h == r.hits_at_q]
        assert ranks and any((r.q - 0.01) * n <= k <= (r.q + 0.01) * n for k in ranks)


def test_heavy_hitters_bounds(spark, d):
    req = table(spark, d, "requests")
    n = req.count()
    exact = {r.ip: r.c for r in req.groupBy("ip").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.ip: r.hits_estimate for r in Q.heavy_hitter_ips(spark, d).collect()}
    assert {ip for ip, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[ip] >= 0.005 * n and abs(got[ip] - exact[ip]) <= 0.001 * n for ip in got)


def test_scale_settings_grow_with_input():
    from crawlwatch.spark import scale_settings

    small = scale_settings(10 * 1024**3, 64)
    large = scale_settings(100 * 1024**4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
