"""Streaming jobs on small request files; the expected values are counted in plain Python."""

import datetime as dt
import itertools
import os
import tempfile

import pytest

from crawlwatch.rules import Rules
from crawlwatch.streaming import live
from crawlwatch.streaming.sessions import joined_sessions

T0 = dt.datetime(2025, 3, 1, 10)


def request(hours, ip="10.0.0.1", clock_error=0):
    """A made-up robots.txt request received ``hours`` after T0, dated ``clock_error`` hours wrong."""
    ts = T0 + dt.timedelta(hours=hours)
    received = (ts + dt.timedelta(seconds=1)).replace(tzinfo=dt.timezone.utc)
    return (ip, "-", "-", ts + dt.timedelta(hours=clock_error), "+0000", "GET /robots.txt HTTP/1.1", 200, 1, "-", "bot", received)


ROWS = [request(0), request(1), request(2, clock_error=720), request(3), request(40), request(41), request(90, "10.0.0.2")]


def deliver(spark, inbox, rows, first):
    """One file for each row, so that the watermark moves between them."""
    for i, row in enumerate(rows, first):
        staged = os.path.join(tempfile.mkdtemp(prefix="crawlwatch-rows-"), "f")
        spark.createDataFrame([row], live.REQUEST_SCHEMA).coalesce(1).write.parquet(staged)
        (name,) = [n for n in os.listdir(staged) if n.endswith(".parquet")]
        target = os.path.join(inbox, f"{i:03d}.parquet")
        os.rename(os.path.join(staged, name), target)
        os.utime(target, (1_000_000_000 + i, 1_000_000_000 + i))


@pytest.fixture
def one_file_a_batch(monkeypatch):
    real = live.read_request_stream
    monkeypatch.setattr(live, "read_request_stream", lambda spark, path: real(spark, path, 1))


def test_one_wrong_clock_loses_no_other_row_and_restarts_write_once(spark, one_file_a_batch):
    inbox, out = (tempfile.mkdtemp(prefix="crawlwatch-stream-") for _ in range(2))
    listings = spark.createDataFrame([("zen.example", "10.0.0.1")], "zone string, ip string")
    rules = Rules(dnsbl_zones=("zen.example",))
    for until in (4, 7, 7):
        if until == 4 or not os.path.exists(os.path.join(inbox, "006.parquet")):
            first = len(os.listdir(inbox))
            deliver(spark, inbox, ROWS[first:until], first)
        alerts = live.streaming_candidate_alerts(spark, inbox, f"{out}/alerts", rules)
        hourly = live.streaming_hourly_hits(spark, inbox, f"{out}/hourly")
        listed = live.streaming_blocklisted_hits(spark, inbox, listings, f"{out}/listed", rules)
        sessions = live.streaming_sessions(spark, inbox, f"{out}/sessions", rules)
        rows = ROWS[:until]
        starts = sorted((r[0], r[3]) for r in rows)  # all requests are further apart than a session's gap
        assert sorted((r.ip, r.start_ts) for r in alerts.collect()) == starts
        assert sorted((r.ip, r.start_ts) for r in sessions.collect()) == starts
        assert sorted((r.window_start, r.hits) for r in hourly.collect()) == sorted((r[3], 1) for r in rows)
        assert sorted(r.window_start for r in listed.collect()) == sorted(r[3] for r in rows if r[0] == "10.0.0.1")
    # What was written before the end stays as it is; the end adds the rest, once.
    written = spark.read.parquet(f"{out}/alerts/sink")
    assert 0 < written.count() == written.distinct().count() < len(ROWS)
    for _ in range(2):
        alerts = live.streaming_candidate_alerts(spark, inbox, f"{out}/alerts", rules, ended=True)
        assert sorted((r.ip, r.start_ts) for r in alerts.collect()) == sorted((r[0], r[3]) for r in ROWS)
    assert spark.read.parquet(f"{out}/alerts/sink", f"{out}/alerts/last/*").count() == len(ROWS)


def test_sessions_join_in_any_order():
    """Made-up sessions of one client: three meet only through a fourth."""
    parts = [(0, 10, 2, 0, False, False), (25, 30, 1, 1, True, False), (100, 100, 1, 0, False, True), (18, 18, 1, 1, False, False)]
    for order in itertools.permutations(parts):
        have = []
        for s in order:
            have = joined_sessions([*have, s], 8)
        assert have == [(0, 30, 4, 2, True, False), parts[2]]
