"""Daily label upsert on rows built here: replaying days equals labelling all days at once."""

import datetime as dt
import tempfile

import pytest

from crawlwatch.operators import classify as C
from crawlwatch.operators import sessions as S
from crawlwatch.operators import signals as G
from crawlwatch.plans.upsert import changes, daily_buckets, latest_labels, run_daily_upsert
from crawlwatch.rules import DEFAULT_RULES as R
from crawlwatch.rules import Rules

SCHEMA = "ip string, agent string, ts timestamp_ntz, request string, referer string, status int"
DAY1 = dt.datetime(2025, 3, 1)
ROBOTS = "GET /robots.txt HTTP/1.1"


def at(day, hh, mm, ss=0):
    return DAY1 + dt.timedelta(days=day, hours=hh, minutes=mm, seconds=ss)


def built_requests():
    rows = []
    # A session that crosses midnight: robots at 23:50, more hits after 00:00.
    rows.append(("10.0.0.1", "crawler/1.0", at(0, 23, 50), ROBOTS, "-", 200))
    rows += [("10.0.0.1", "crawler/1.0", at(1, 0, 5, s), "GET /a HTTP/1.1", "-", 200) for s in range(3)]
    # One address, one agent on day 1; a second agent appears on day 3 (multi-agent from then on).
    rows.append(("10.0.0.2", "alpha", at(0, 9, 0), ROBOTS, "-", 200))
    rows.append(("10.0.0.2", "beta", at(2, 9, 0), ROBOTS, "-", 200))
    # A heavy session with repeated rows in one second, a blank agent and a null agent.
    rows += [("10.0.0.3", "-", at(1, 12, 0, s // 2), "GET /p HTTP/1.1", "-", 200) for s in range(60)]
    rows += [("10.0.0.4", None, at(2, 1, 0), ROBOTS, None, 200)]
    # Monitors are never candidates.
    rows += [("10.0.0.5", "Pingdom.com_bot nagios", at(d, 3, 0), ROBOTS, "-", 200) for d in range(3)]
    # Not a candidate.
    rows.append(("10.0.0.6", "browser", at(1, 8, 0), "GET / HTTP/1.1", "https://example.com/", 200))
    return rows


def test_replayed_days_equal_one_labelling(spark):
    req = spark.createDataFrame(built_requests(), SCHEMA)
    owners = spark.createDataFrame(
        [("10.0.0.1", 1, "GOOGLE", "US"), ("10.0.0.2", 2, "ORBITAL HOSTING", "NL"), ("10.0.0.3", 3, None, "DE")],
        "ip string, asn bigint, as_name string, cc string",
    )
    listings = spark.createDataFrame([("zen.spamhaus.org", "10.0.0.3")], "zone string, ip string")
    days = [dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)]
    out = tempfile.mkdtemp(prefix="crawlwatch-upsert-")
    got = run_daily_upsert(spark, req, owners, listings, days, out, R).select(*C.CLASSIFY_COLUMNS)
    want = C.classify(G.candidate_table(S.session_table(req, R), R), owners, listings, R)

    def norm(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert norm(got) == norm(want)
    labels = {r.ip: (r.label, tuple(r.reasons)) for r in got.collect()}
    assert labels["10.0.0.2"] == ("suspicious", ("multi_agent",))
    assert got.filter("ip = '10.0.0.1'").count() == 1
    # Each day wrote what it changed: 10.0.0.1 and the first session of 10.0.0.2, then the rest of the night
    # session and 10.0.0.3, then 10.0.0.4 and both sessions of 10.0.0.2, whose label now differs.
    by_day = [sorted(r.ip[-1] for r in spark.read.parquet(f"{out}/labels/{day}").collect()) for day in days]
    assert by_day == [["1", "2"], ["1", "3"], ["2", "2", "4"]]


def test_only_differences_are_written(spark):
    day = dt.date(2025, 3, 2)
    label = lambda ip, agent, label, as_of=dt.date(2025, 3, 1): (ip, agent, 0, 60, 60, None, label, [], DAY1, DAY1, as_of)
    schema = "ip string, agent string, session_number bigint, hits bigint, blank_hits bigint, as_name string, label string, reasons array<string>, start_ts timestamp_ntz, end_ts timestamp_ntz, as_of date"
    old = spark.createDataFrame([label("a", None, "other"), label("b", "x", "other"), label("c", "x", "other")], schema)
    new = spark.createDataFrame([label("a", None, "other", day), label("b", "x", "suspicious", day), label("d", "x", "other", day)], schema)
    changed = changes(old, new, day)
    assert sorted((r.ip, r.label, r.removed) for r in changed.collect()) == [("b", "suspicious", False), ("c", "other", True), ("d", "other", False)]
    table = latest_labels(old.selectExpr("*", "false AS removed").union(changed))
    assert sorted((r.ip, r.label) for r in table.collect()) == [("a", "other"), ("b", "suspicious"), ("d", "other")]


def test_gap_that_does_not_divide_a_day_is_refused(spark):
    req = spark.createDataFrame(built_requests(), SCHEMA)
    # 7 hours: buckets would straddle midnight, so daily rollups could not be unioned.
    with pytest.raises(ValueError):
        daily_buckets(req, [dt.date(2025, 3, 1)], Rules(session_gap_s=7 * 3600))
