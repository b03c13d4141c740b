"""Sessions: split each (ip, agent) request stream at long gaps.

A request opens a new session when it comes more than ``Rules.session_gap_s``
seconds after the previous request of the same (ip, agent); equal times share a
session.  A null agent is its own client, distinct from '-'.

Time is cut into buckets exactly one gap wide.  Two requests in the same
bucket are less than a gap apart, so a session can only start at the first
request of a bucket: when it comes more than a gap after the last request of
the client's previous non-empty bucket.  Sessions are therefore numbered on a
table with one row per (client, bucket), built by a partial aggregation, and
no task ever sorts the requests of a client.  A client carrying a large share
of all traffic adds one row per bucket to that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlwatch.functions import contains_any, ntz_micros, matches_any
from crawlwatch.rules import DEFAULT_RULES, Rules
from crawlwatch.spark import cut_lineage, store

KEY = ["ip", "agent", "session_number"]
# Null-free stand-ins for the agent, so that plain equality joins and hash
# partitioning keep null agents apart from empty ones.
_AK, _AN = "_agent_key", "_agent_null"
CLIENT = ["ip", "agent"]


def _gap_us(rules: Rules) -> int:
    return int(rules.session_gap_s) * 1_000_000


def bucketed(requests: DataFrame, rules: Rules = DEFAULT_RULES, time_col: str = "ts") -> DataFrame:
    """Requests with ``_us`` (microseconds of ``time_col``) and ``_bucket`` (one gap wide)."""
    return requests.withColumn("_us", ntz_micros(time_col)).withColumn(
        "_bucket", F.floor(F.col("_us") / F.lit(_gap_us(rules))).cast("bigint")
    )


def number_buckets(buckets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``session_number`` to a table with one row per (ip, agent, _bucket).

    ``buckets`` needs ``_first_us`` and ``_last_us``, the bucket's earliest and
    latest request.  A bucket opens a session when its first request is more
    than a gap after the previous bucket's last one.
    """
    w = Window.partitionBy(*CLIENT).orderBy("_bucket")
    opened = buckets.withColumn(
        "_opens",
        F.when(F.col("_first_us") - F.lag("_last_us").over(w) > F.lit(_gap_us(rules)), 1).otherwise(0),
    )
    return opened.withColumn(
        "session_number",
        F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint"),
    ).drop("_opens")


def bucket_sessions(requests: DataFrame, rules: Rules = DEFAULT_RULES, time_col: str = "ts") -> DataFrame:
    """(ip, agent, _bucket, _first_us, _last_us, session_number) for every non-empty bucket."""
    b = bucketed(requests, rules, time_col).groupBy(*CLIENT, "_bucket").agg(
        F.min("_us").alias("_first_us"), F.max("_us").alias("_last_us")
    )
    return number_buckets(b, rules)


def _with_client_keys(df: DataFrame) -> DataFrame:
    return df.withColumn(_AK, F.coalesce(F.col("agent"), F.lit(""))).withColumn(_AN, F.col("agent").isNull())


def sessionize(requests: DataFrame, rules: Rules = DEFAULT_RULES, time_col: str = "ts") -> DataFrame:
    """Every request, monitors included, with its ``session_number`` (from 0 per client).

    Each request joins the number of its (client, bucket); extra columns of
    ``requests`` are kept.
    """
    return join_buckets(requests, bucket_sessions(requests, rules, time_col).drop("_first_us", "_last_us"), rules, time_col)


def join_buckets(requests: DataFrame, buckets: DataFrame, rules: Rules = DEFAULT_RULES, time_col: str = "ts") -> DataFrame:
    """Requests with the further columns of their (ip, agent, _bucket) row in ``buckets``; others are dropped."""
    return _join_buckets(_with_client_keys(bucketed(requests, rules, time_col)), buckets).drop("_us", "_bucket", _AK, _AN)


def _join_buckets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    keys = ["ip", _AK, _AN, "_bucket"]
    return rows.join(_with_client_keys(buckets).drop("agent"), keys).select(*rows.columns, *[c for c in buckets.columns if c not in [*CLIENT, "_bucket"]])


def gap_counts(requests: DataFrame, rules: Rules = DEFAULT_RULES, time_col: str = "ts") -> DataFrame:
    """(ip, agent, gap_us, gaps): how many consecutive request pairs of a client lie ``gap_us`` apart.

    Requests are first counted per (client, bucket, time) in a partial
    aggregation: k requests at one time give k - 1 gaps of 0.  Distinct times
    are then ordered by a window over one (client, bucket) only, which holds
    at most one row per distinct time in a gap-wide bucket (1,800 for
    whole-second logs) however busy the client is.  A bucket's first time
    takes its gap from the last time of the client's previous non-empty
    bucket.  A client's first request has no gap.
    """
    times = _with_client_keys(
        bucketed(requests, rules, time_col)
        .groupBy(*CLIENT, "_bucket", "_us")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    times = store(times, "request-times")  # read twice below
    local = Window.partitionBy("ip", _AK, _AN, "_bucket").orderBy("_us")
    times = times.withColumn("_local_gap", F.col("_us") - F.lag("_us").over(local))
    last = times.groupBy("ip", _AK, _AN, "_bucket").agg(F.max("_us").alias("_last_us"))
    prev = last.withColumn(
        "_prev_last_us", F.lag("_last_us").over(Window.partitionBy("ip", _AK, _AN).orderBy("_bucket"))
    ).drop("_last_us")
    gap = F.coalesce(F.col("_local_gap"), F.col("_us") - F.col("_prev_last_us"))
    pairs = times.join(prev, ["ip", _AK, _AN, "_bucket"], "inner").select(
        "ip",
        "agent",
        F.inline(
            F.array(
                F.struct(gap.alias("gap_us"), F.lit(1).cast("bigint").alias("gaps")),
                F.struct(F.lit(0).cast("bigint").alias("gap_us"), (F.col("_k") - 1).alias("gaps")),
            )
        ),
    )
    return pairs.filter(F.col("gap_us").isNotNull() & (F.col("gaps") > 0))


def is_monitor(rules: Rules = DEFAULT_RULES):
    """Uptime-monitor agents; a null agent is not a monitor."""
    return contains_any("agent", rules.monitor_agents)


def drop_monitors(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Remove uptime-monitor requests, keeping requests with a null agent."""
    return requests.filter(~is_monitor(rules))


def sessionized_requests(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Non-monitor requests with their session numbers.

    Monitors are whole clients, so dropping them before numbering gives the
    same numbers as numbering all requests and dropping them after.
    """
    return sessionize(drop_monitors(requests, rules), rules)


def _referer_key():
    # Orders a request for "first referer": earliest time, then smallest referer, nulls last.
    return F.struct(
        F.col("ts").alias("t"),
        F.col("referer").isNull().alias("n"),
        F.col("referer").alias("r"),
    )


def _any(cond):
    return F.max(F.coalesce(cond, F.lit(False)))


def bucket_rollup(requests: DataFrame, rules: Rules = DEFAULT_RULES, monitors: bool = False) -> DataFrame:
    """Requests, without monitors unless asked for, rolled up per (ip, agent, bucket) with every session rule as a column.

    All columns merge across buckets (min, max, sum, any), so rollups of
    disjoint sets of buckets, such as one per day, can be stored and unioned.
    Buckets are aligned to the epoch and a day is a whole number of them
    whenever the gap divides a day (as 30 minutes does).
    """
    rows = bucketed(requests if monitors else drop_monitors(requests, rules), rules)
    req = F.col("request")
    return rows.groupBy(*CLIENT, "_bucket").agg(
        F.min("_us").alias("_first_us"),
        F.max("_us").alias("_last_us"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("referer") == F.lit(rules.blank)).alias("blank_hits"),
        F.min(_referer_key()).alias("_first"),
        _any(req == F.lit(rules.robots_request)).alias("robots"),
        _any(matches_any(req, [rules.candidate_trap])).alias("trap"),
        *[_any(matches_any(req, [pat])).alias(f"trap{n}") for n, pat in rules.trap_types],
        F.count_if(req == F.lit(rules.robots_request)).alias("robots_hits"),
        _any(matches_any(req, [rules.probe_request])).alias("probe"),
    )


def sessions_from_buckets(buckets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The session table of a bucket rollup: buckets numbered into sessions, then merged per session.

    ``buckets`` must hold every bucket of each client it holds at all.
    """
    flags = ["robots", "trap", *[f"trap{n}" for n, _ in rules.trap_types], "probe"]
    return number_buckets(buckets, rules).groupBy(*KEY).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.sum("blank_hits").cast("bigint").alias("blank_hits"),
        F.min("_first")["r"].alias("first_referer"),
        *[F.max(c).alias(c) for c in flags],
        F.sum("robots_hits").cast("bigint").alias("robots_hits"),
    )


def session_table(requests: DataFrame, rules: Rules = DEFAULT_RULES, monitors: bool = False) -> DataFrame:
    """One row per session with its times, counts, first referer and rule flags; no monitors unless asked for.

    Requests are first rolled up per (client, bucket) with every rule as a
    column; buckets are numbered into sessions and rolled up again per
    session.  Both steps aggregate partially before their shuffle, and the
    second reuses the first's partitioning by client.  Monitors are whole
    clients, so removing them first leaves every other session unchanged.
    """
    return sessions_from_buckets(bucket_rollup(requests, rules, monitors), rules)


def session_buckets(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(ip, agent, _bucket, session_number) of every non-monitor bucket, with its session's counts and flags.

    Joined back to the requests by :func:`join_buckets`, it selects the
    requests of some sessions.  It is stored, so that the requests are rolled
    up once however often it is used.
    """
    session = Window.partitionBy(*KEY)
    totals = [F.sum(c).over(session).cast("bigint").alias(c) for c in ("hits", "blank_hits")]
    flags = [F.max(c).over(session).alias(c) for c in ("robots", "trap", "probe")]
    numbered = number_buckets(bucket_rollup(requests, rules), rules)
    return store(numbered.select(*CLIENT, "_bucket", "session_number", *totals, *flags), "session-buckets")


SESSION_TABLE_COLUMNS = [
    "ip", "agent", "session_number", "start_ts", "end_ts", "hits", "blank_hits",
    "first_referer", "robots", "trap", "trap1", "trap2", "trap3",
]


def session_ids(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Dense global ``session_id`` from 1 for every session, monitors included.

    Sessions are ordered by ip, then agent (null first), then session_number.
    They are range-partitioned on that order and checkpointed, so that each
    partition holds a contiguous run of the order; a per-partition row number
    plus the count of all earlier partitions gives the global position.  The
    table of partition counts has one row per partition, so its size is
    bounded by the partition count.
    """
    sessions = bucket_sessions(requests, rules).select(*KEY).distinct()
    order = [F.col("ip").asc(), F.col("agent").asc_nulls_first(), F.col("session_number").asc()]
    parts = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = cut_lineage(
        sessions.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id())
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single ordered window over it is small.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    local = Window.partitionBy("_part").orderBy(*order)
    return (
        ranged.withColumn("_rn", F.row_number().over(local))
        .join(F.broadcast(offsets), "_part")
        .select(*KEY, (F.col("_offset") + F.col("_rn")).cast("bigint").alias("session_id"))
    )


def join_sessions(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the session key, a null agent matching a null agent.

    The right side's key columns are renamed first, so both sides may come
    from the same requests without ambiguous columns; the result keeps the
    left key columns (for semi and anti joins, only the left columns).
    """
    r = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in KEY], *[c for c in right.columns if c not in KEY]
    )
    cond = (
        (F.col("ip") == F.col("_r_ip"))
        & F.col("agent").eqNullSafe(F.col("_r_agent"))
        & (F.col("session_number") == F.col("_r_session_number"))
    )
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*[f"_r_{k}" for k in KEY])


def session_rollup(requests: DataFrame, by: list[str], aggs: list, merges: list, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate requests per (session, *by) through a per-(client, bucket, *by) rollup.

    ``aggs`` aggregate requests within a bucket; ``merges`` combine the bucket
    results of one session.  The rollup also keeps each bucket's first and last
    time and is stored, so that sessions are numbered from it: requests are
    read once and never shuffled one by one.  ``requests`` must hold every request of each
    client it holds at all (filter whole clients only, such as monitors),
    because sessions are numbered over exactly these rows.
    """
    times = [F.min("_us").alias("_first_us"), F.max("_us").alias("_last_us")]
    b = store(_with_client_keys(bucketed(requests, rules).groupBy(*CLIENT, "_bucket", *by).agg(*times, *aggs)), "session-rollup")
    buckets = b.groupBy(*CLIENT, "_bucket").agg(F.min("_first_us").alias("_first_us"), F.max("_last_us").alias("_last_us"))
    nums = number_buckets(buckets, rules).drop("_first_us", "_last_us")
    return _join_buckets(b, nums).groupBy(*KEY, *by).agg(*merges)
