"""Live sessions of the request stream, kept open in Spark's own state.

Each client, ``(ip, agent)``, has its open sessions as state.  New requests
extend, join or add sessions, whatever order their times have.  A session
closes when no request that could still reach it can arrive: the clock for
this is the arrival time, so a server with a wrong clock neither closes the
sessions of others nor loses its own requests.  Closed sessions are appended to
a table, each once, also across restarts.  When the stream has ended, what is
still open goes there too, read from the state and not from the requests.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from crawlwatch.functions import contains_any, matches_any, ntz_micros
from crawlwatch.operators.profiles import with_utc_time
from crawlwatch.operators.signals import is_candidate
from crawlwatch.rules import DEFAULT_RULES, Rules

#: Requests that took longer than this to arrive are left out.
LATENESS_S = 7200
#: Files may come this much out of the order of their arrival times.
DISORDER_S = 86400
#: Server times are at most this far behind UTC.
OFFSET_S = 12 * 3600

SESSION_COLUMNS = ["ip", "agent", "start_ts", "end_ts", "hits"]
ALERT_COLUMNS = ["ip", "agent", "start_ts", "hits", "blank_hits", "robots", "trap"]
_MEASURES = "start_us long, end_us long, hits long, blank_hits long, robots boolean, trap boolean"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

Session = tuple[int, int, int, int, bool, bool]


def joined_sessions(sessions: list[Session], gap_us: int) -> list[Session]:
    """``sessions`` (start, end, hits, blank hits, robots, trap) with those at most ``gap_us`` apart made one."""
    out: list[Session] = []
    for s in sorted(sessions):
        if out and s[0] - out[-1][1] <= gap_us:
            last = out.pop()
            s = (last[0], max(last[1], s[1]), last[2] + s[2], last[3] + s[3], last[4] or s[4], last[5] or s[5])
        out.append(s)
    return out


class OpenSessions(StatefulProcessor):
    """The open sessions of one client."""

    def __init__(self, gap_us: int, hold_us: int):
        self.gap_us, self.hold_us = gap_us, hold_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getListState("open", _MEASURES)

    def close(self) -> None:
        pass

    def _keep(self, sessions: list[Session]) -> None:
        """Store ``sessions`` and wake up when the first of them can close."""
        for timer in self.handle.listTimers():
            self.handle.deleteTimer(timer)
        if sessions:
            self.open.put(sessions)
            self.handle.registerTimer((min(s[1] for s in sessions) + self.hold_us) // 1000 + 1)
        else:
            self.open.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        sessions = [tuple(s) for s in self.open.get()]
        for part in rows:
            part = part.sort_values("us")
            us = part["us"].to_numpy()
            starts = np.flatnonzero(np.diff(us, prepend=us[0] - self.gap_us - 1) > self.gap_us)
            ends = np.append(starts[1:], len(us))
            sums = [np.add.reduceat(part[c].to_numpy().astype(np.int64), starts).tolist() for c in ("blank", "robots", "trap")]
            found = zip(us[starts].tolist(), us[ends - 1].tolist(), (ends - starts).tolist(), *sums)
            sessions = joined_sessions(sessions + [(*s[:4], s[4] > 0, s[5] > 0) for s in found], self.gap_us)
        self._keep(sessions)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        until = expiredTimerInfo.getExpiryTimeInMs() * 1000 - self.hold_us
        sessions = [tuple(s) for s in self.open.get()]
        closed = [s for s in sessions if s[1] <= until]
        self._keep([s for s in sessions if s[1] > until])
        yield pd.DataFrame([(*key, *s) for s in closed], columns=["ip", "agent", *(m.split()[0] for m in _MEASURES.split(", "))])


def kept_requests(requests: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """Requests with a well-formed offset that arrived at most ``lateness_s`` after they were made."""
    delay_us = F.unix_micros("received_at") - ntz_micros("utc_ts")
    return with_utc_time(requests).filter(delay_us <= F.lit(lateness_s * 1_000_000)).drop("utc_ts")


def live_sessions(requests: DataFrame, rules: Rules = DEFAULT_RULES, lateness_s: int = LATENESS_S) -> DataFrame:
    """Closed non-monitor sessions of a request stream: client, times in microseconds, counts and flags."""
    rows = kept_requests(requests, lateness_s).filter(~contains_any("agent", rules.monitor_agents))
    rows = rows.withWatermark("received_at", f"{DISORDER_S} seconds").select(
        "ip",
        "agent",
        "received_at",
        ntz_micros("ts").alias("us"),
        F.coalesce(F.col("referer") == F.lit(rules.blank), F.lit(False)).alias("blank"),
        F.coalesce(F.col("request") == F.lit(rules.robots_request), F.lit(False)).alias("robots"),
        matches_any("request", [rules.candidate_trap]).alias("trap"),
    )
    hold_s = rules.session_gap_s + lateness_s + OFFSET_S
    processor = OpenSessions(int(rules.session_gap_s) * 1_000_000, int(hold_s) * 1_000_000)
    return rows.groupBy("ip", "agent").transformWithStateInPandas(processor, f"ip string, agent string, {_MEASURES}", "Append", "EventTime")


def _with_times(sessions: DataFrame) -> DataFrame:
    """Sessions with ``start_ts`` and ``end_ts`` for their microseconds."""
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    times = [F.expr(f"timestampadd(MICROSECOND, {c}_us, {epoch})").alias(f"{c}_ts") for c in ("start", "end")]
    return sessions.select("ip", "agent", *times, "hits", "blank_hits", "robots", "trap")


def open_sessions(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The sessions that the state of a stopped stream holds."""
    state = spark.read.format("statestore").option("stateVarName", "open").load(checkpoint_dir)
    return _with_times(state.select("key.*", "list_element.*"))


def _exists(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def run_session_stream(
    spark: SparkSession, requests: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES, alerts: bool = False, ended: bool = False
) -> DataFrame:
    """Process all requests that are there, and return the session table under ``out_dir``.

    ``requests`` is a stream; a later call goes on where this one stopped.
    With ``alerts`` the table holds candidate crawler sessions only.  Sessions
    that are still open are returned but not written, until the call that
    says that the stream has ``ended`` writes them too.  After that the table
    is final, and further calls only return it.
    """
    sink, checkpoint, rest = (f"{out_dir}/{name}" for name in ("sink", "_checkpoint", "last"))

    def chosen(sessions: DataFrame) -> DataFrame:
        return sessions.filter(is_candidate(rules)).select(*ALERT_COLUMNS) if alerts else sessions.select(*SESSION_COLUMNS)

    final = _exists(spark, f"{rest}/*/_SUCCESS")
    closed = chosen(_with_times(live_sessions(requests, rules)))
    if not final:
        before = spark.conf.get(_STATE_STORE)
        spark.conf.set(_STATE_STORE, _ROCKS_DB)
        try:
            writer = closed.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            writer.outputMode("append").trigger(availableNow=True).start().awaitTermination()
        finally:
            spark.conf.set(_STATE_STORE, before)
    none = spark.createDataFrame([], closed.schema)
    written = spark.read.schema(closed.schema).parquet(sink) if _exists(spark, sink) else none
    if not final:
        still_open = chosen(open_sessions(spark, checkpoint)) if _exists(spark, f"{checkpoint}/state") else none
        if not ended:
            return written.unionByName(still_open)
        # A folder of its own for each attempt: one that was cut off has no mark of success.
        still_open.write.parquet(f"{rest}/{uuid.uuid4().hex}")
        final = _exists(spark, f"{rest}/*/_SUCCESS")
    return written.unionByName(spark.read.schema(closed.schema).parquet(final[0].removesuffix("/_SUCCESS")))
