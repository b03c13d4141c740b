"""Owners as of a session's start, on invented addresses and dates."""

import datetime as dt

from crawlwatch.operators.owner_history import owners_at_start


def test_record_in_force_decides(spark):
    day = lambda n, s=0: dt.datetime(2025, 3, n) + dt.timedelta(seconds=s)
    history = spark.createDataFrame(
        [("a", "GOOGLE", day(1)), ("a", None, day(5)), ("a", "ORBITAL", day(9)), ("b", "GOOGLE", day(3))], "ip string, as_name string, valid_from timestamp_ntz"
    )
    starts = [("a", day(1)), ("a", day(5, -1)), ("a", day(5)), ("a", day(20)), ("b", day(2)), ("c", day(2))]
    sessions = spark.createDataFrame([(ip, None, i, at) for i, (ip, at) in enumerate(starts)], "ip string, agent string, session_number bigint, start_ts timestamp_ntz")
    got = {r.session_number: (r.name_then, r.name_now, r.known_then, r.known_now) for r in owners_at_start(sessions, history).collect()}
    assert got == {
        0: ("GOOGLE", "ORBITAL", True, False), 1: ("GOOGLE", "ORBITAL", True, False), 2: (None, "ORBITAL", False, False),
        3: ("ORBITAL", "ORBITAL", False, False), 4: (None, "GOOGLE", False, True), 5: (None, None, False, False),
    }
