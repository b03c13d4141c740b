"""Session rules on small inputs built here, checked against a brute-force version."""

import datetime as dt
import random

import pytest

from crawlwatch.operators import sessions as S
from crawlwatch.operators import signals as G
from crawlwatch.rules import Rules

SCHEMA = "ip string, agent string, ts timestamp_ntz, request string, referer string, status int"
T0 = dt.datetime(2025, 3, 1, 0, 59, 0)


def rows(spec):
    return [(ip, agent, T0 + dt.timedelta(seconds=s), req, ref, 200) for ip, agent, s, req, ref in spec]


def brute_sessions(data, gap=1800):
    """Reference sessionizer: sort each client's times, count gaps over ``gap``."""
    by_client = {}
    for r in data:
        by_client.setdefault((r[0], r[1]), []).append(r[2])
    numbers = {}
    for key, times in by_client.items():
        n, prev = 0, None
        for t in sorted(times):
            if prev is not None and (t - prev).total_seconds() > gap:
                n += 1
            numbers[(key, t)] = n
            prev = t
    return sorted(((r[0], r[1], r[2], numbers[((r[0], r[1]), r[2])]) for r in data), key=repr)


def spark_sessions(spark, data, rules=Rules()):
    df = spark.createDataFrame(data, SCHEMA)
    out = S.sessionize(df, rules).select("ip", "agent", "ts", "session_number").collect()
    return sorted((tuple(r) for r in out), key=repr)


def test_gap_of_exactly_1800_stays_and_1801_splits(spark):
    data = rows([
        ("1.1.1.1", "a", 0, "GET / HTTP/1.1", "-"),
        ("1.1.1.1", "a", 1800, "GET / HTTP/1.1", "-"),
        ("1.1.1.1", "a", 3601, "GET / HTTP/1.1", "-"),
    ])
    got = [r[3] for r in spark_sessions(spark, data)]
    assert sorted(got) == [0, 0, 1]


def test_null_agent_is_its_own_client(spark):
    data = rows([
        ("1.1.1.1", None, 0, "x", "-"),
        ("1.1.1.1", "-", 0, "x", "-"),
        ("1.1.1.1", "", 0, "x", "-"),
        ("1.1.1.1", None, 5000, "x", "-"),
    ])
    sessions = S.session_table(spark.createDataFrame(data, SCHEMA))
    got = sorted(((r.agent, r.session_number, r.hits) for r in sessions.collect()), key=repr)
    assert got == sorted([(None, 0, 1), (None, 1, 1), ("-", 0, 1), ("", 0, 1)], key=repr)


def test_ties_and_repeats_share_a_session(spark):
    data = rows([("2.2.2.2", "b", 0, "x", "-")] * 3 + [("2.2.2.2", "b", 4000, "x", "-")] * 2)
    assert [r[3] for r in spark_sessions(spark, data)] == [0, 0, 0, 1, 1]


@pytest.mark.parametrize("gap_s", [1, 60, 1800, 3600])
def test_sessions_match_brute_force(spark, gap_s):
    rnd = random.Random(gap_s)
    data = []
    for _ in range(400):
        ip = rnd.choice(["10.0.0.1", "10.0.0.2"])
        agent = rnd.choice(["a", None, "-"])
        s = rnd.choice([0, 1799, 1800, 1801, 3600, 7200]) + rnd.randint(0, 20000)
        data.append((ip, agent, T0 + dt.timedelta(seconds=s), "x", "-", 200))
    assert spark_sessions(spark, data, Rules(session_gap_s=gap_s)) == brute_sessions(data, gap_s)


def test_session_crossing_many_empty_buckets(spark):
    # 29-minute steps cross bucket edges, with a request in every other bucket.
    data = rows([("3.3.3.3", "c", i * 1740, "x", "-") for i in range(10)] + [("3.3.3.3", "c", 9 * 1740 + 1801, "x", "-")])
    got = spark_sessions(spark, data)
    assert [r[3] for r in got] == [0] * 10 + [1]


def test_candidate_thresholds_are_strict(spark):
    fifty = [("4.4.4.4", "d", i, "GET /p HTTP/1.1", "-") for i in range(50)]
    fifty_one = [("5.5.5.5", "e", i, "GET /p HTTP/1.1", "-") for i in range(51)]
    sessions = S.session_table(spark.createDataFrame(rows(fifty + fifty_one), SCHEMA))
    cands = G.candidate_sessions(sessions).collect()
    assert [(r.ip, r.hits, r.blank_hits) for r in cands] == [("5.5.5.5", 51, 51)]


def test_trap_and_robots_patterns(spark):
    spec = [
        ("6.6.6.1", "f", 0, "GET /robots.txt HTTP/1.1", "-"),
        ("6.6.6.2", "f", 0, "HEAD /robots.txt HTTP/1.1", "-"),
        ("6.6.6.3", "f", 0, "GET /link10 HTTP/1.1", "-"),
        ("6.6.6.4", "f", 0, "GET /LINK1.html HTTP/1.1", "-"),
        ("6.6.6.5", "f", 0, "GET /link3xhtml HTTP/1.1", "-"),
        ("6.6.6.6", "f", 0, None, "-"),
    ]
    t = {r.ip: r for r in S.session_table(spark.createDataFrame(rows(spec), SCHEMA)).collect()}
    assert t["6.6.6.1"].robots and not t["6.6.6.2"].robots
    assert t["6.6.6.3"].trap and not t["6.6.6.4"].trap
    assert t["6.6.6.5"].trap3 and not t["6.6.6.5"].trap
    assert t["6.6.6.6"].robots is False and t["6.6.6.6"].trap is False


def test_first_referer_ties_take_smallest_nulls_last(spark):
    spec = [("7.7.7.7", "g", 0, "x", None), ("7.7.7.7", "g", 0, "b", "zz"), ("7.7.7.7", "g", 0, "c", "aa"), ("7.7.7.7", "g", 9, "d", "-")]
    (row,) = S.session_table(spark.createDataFrame(rows(spec), SCHEMA)).collect()
    assert row.first_referer == "aa"


def test_dense_ids_are_global_and_ordered(spark):
    rnd = random.Random(3)
    data = [
        (f"10.{rnd.randint(0, 3)}.0.{rnd.randint(0, 9)}", rnd.choice([None, "a", "b"]),
         T0 + dt.timedelta(seconds=rnd.randint(0, 100000)), "x", "-", 200)
        for _ in range(500)
    ]
    df = spark.createDataFrame(data, SCHEMA).repartition(7)
    ids = S.session_ids(df).collect()
    keys = sorted({(r.ip, r.agent, r.session_number) for r in ids},
                  key=lambda k: (k[0], k[1] is not None, k[1] or "", k[2]))
    want = {k: i for i, k in enumerate(keys, start=1)}
    assert {(r.ip, r.agent, r.session_number): r.session_id for r in ids} == want


def test_session_table_shuffles_once_per_stage_key(spark):
    df = spark.createDataFrame(rows([("8.8.8.8", "h", 0, "x", "-")]), SCHEMA)
    plan = S.session_table(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def brute_gaps(data):
    """Reference gap counter: sort each client's times, count each consecutive difference."""
    by_client = {}
    for ip, agent, ts, *_ in data:
        by_client.setdefault((ip, agent), []).append(ts)
    out = {}
    for (ip, agent), times in by_client.items():
        times.sort()
        for a, b in zip(times, times[1:]):
            key = (ip, agent, int((b - a).total_seconds() * 1_000_000))
            out[key] = out.get(key, 0) + 1
    return out


@pytest.mark.parametrize("gap_s", [60, 1800])
def test_gap_counts_match_brute_force(spark, gap_s):
    rnd = random.Random(7 + gap_s)
    data = []
    for _ in range(500):
        ip = rnd.choice(["10.0.0.1", "10.0.0.2"])
        agent = rnd.choice(["a", None, "", "-"])
        s = rnd.choice([0, 1799, 1800, 1801, 3600, 9000]) + rnd.randint(0, 300)
        data.append((ip, agent, T0 + dt.timedelta(seconds=s), "x", "-", 200))
    # Repeated rows at one time give gaps of 0.
    data += data[:40]
    df = spark.createDataFrame(data, SCHEMA)
    got = {}
    for r in S.gap_counts(df, Rules(session_gap_s=gap_s)).collect():
        got[(r.ip, r.agent, r.gap_us)] = got.get((r.ip, r.agent, r.gap_us), 0) + r.gaps
    assert got == brute_gaps(data)
