"""Candidate rules: which sessions behave like crawlers.

All rules are columns of the session table, so each function here is a
filter or projection of one aggregation, or a semi join back to requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlwatch.operators.sessions import (
    KEY,
    drop_monitors,
    join_buckets,
    session_buckets,
    session_rollup,
)
from crawlwatch.rules import DEFAULT_RULES, Rules


def request_counts(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hits per non-monitor session and exact request line."""
    return session_rollup(
        drop_monitors(requests, rules), ["request"],
        [F.count(F.lit(1)).alias("_hits")], [F.sum("_hits").cast("bigint").alias("hits")], rules,
    )


def referer_counts(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hits per non-monitor session and referer value ('-' and null apart)."""
    return session_rollup(
        drop_monitors(requests, rules), ["referer"],
        [F.count(F.lit(1)).alias("_hits")], [F.sum("_hits").cast("bigint").alias("hits")], rules,
    )


def session_hits(sessions: DataFrame) -> DataFrame:
    """Hits per session, from the session table."""
    return sessions.select(*KEY, "hits")


def heavy_sessions(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessions with more than ``max_hits`` hits."""
    return sessions.filter(F.col("hits") > rules.max_hits).select(*KEY, "hits")


def blank_referer_sessions(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessions with more than ``max_blank_hits`` blank-referer hits and their first referer."""
    return sessions.filter(F.col("blank_hits") > rules.max_blank_hits).select(
        *KEY, "blank_hits", "first_referer"
    )


def robots_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions that fetched robots.txt with the exact request line, with the number of such hits."""
    return sessions.filter("robots").select(*KEY, "robots_hits")


def trap_sessions_by_type(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per session and hidden-link trap type it fetched."""
    types = [n for n, _ in rules.trap_types]
    stacked = sessions.select(
        *KEY,
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("trap_type"), F.col(f"trap{n}").alias("hit")) for n in types]
            )
        ).alias("_t"),
    )
    return stacked.filter(F.col("_t.hit")).select(*KEY, F.col("_t.trap_type").cast("int").alias("trap_type"))


def trap_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with a request matching the candidate trap."""
    return sessions.filter("trap").select(*KEY)


def trap_ip_requests(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every non-monitor request, in any session, from an address that had a trap session."""
    buckets = session_buckets(requests, rules)
    trapped = buckets.join(buckets.filter("trap").select("ip").distinct(), "ip", "left_semi")
    return _requests_of(requests, trapped, rules)


def probe_session_requests(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every request of each non-monitor session that touched the probe path."""
    return _requests_of(requests, session_buckets(requests, rules).filter("probe"), rules)


def _requests_of(requests: DataFrame, buckets: DataFrame, rules: Rules) -> DataFrame:
    buckets = buckets.select("ip", "agent", "_bucket", "session_number")
    return join_buckets(requests.select("ip", "agent", "ts", "request"), buckets, rules).select(*KEY, "ts", "request")


def is_candidate(rules: Rules = DEFAULT_RULES) -> Column:
    return (
        F.col("robots")
        | F.col("trap")
        | (F.col("hits") > rules.max_hits)
        | (F.col("blank_hits") > rules.max_blank_hits)
    )


def candidate_table(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Candidate sessions with every session-table column (one row per session)."""
    return sessions.filter(is_candidate(rules))


CANDIDATE_COLUMNS = [*KEY, "hits", "blank_hits", "first_referer", "robots", "trap"]


def candidate_sessions(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per candidate crawler session with its evidence."""
    return candidate_table(sessions, rules).select(*CANDIDATE_COLUMNS)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (ascending, nulls first).

    Written as a min over a struct, so it aggregates partially before the
    shuffle and a key with very many rows does not need a sort in one task.
    """
    fields = []
    for i, o in enumerate(order):
        fields.append(o.isNotNull().alias(f"_n{i}"))
        fields.append(o.alias(f"_o{i}"))
    fields += [F.col(c).alias(c) for c in columns]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in columns])


def possible_crawlers(candidates: DataFrame) -> DataFrame:
    """Per-session possible-crawler list: hit count and first referer."""
    return candidates.select(*KEY, "hits", "first_referer")


def possible_crawler_ips(candidates: DataFrame) -> DataFrame:
    """Per-address list: the candidate session first by agent (null first), then session number."""
    return first_per_key(
        candidates,
        ["ip"],
        [F.col("agent"), F.col("session_number")],
        ["agent", "session_number", "hits", "first_referer"],
    ).select("ip", "agent", "session_number", "hits", "first_referer")


def multi_agent_ips(candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Addresses whose candidate sessions carry at least ``min_agents`` distinct non-null agents."""
    return (
        candidates.groupBy("ip")
        .agg(F.count_distinct("agent").alias("agent_count"))
        .filter(F.col("agent_count") >= rules.min_agents)
    )


def multi_agent_sessions(candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Candidate sessions from multi-agent addresses, with the agent count."""
    return candidates.join(multi_agent_ips(candidates, rules), "ip", "inner").select(*KEY, "agent_count")


def blank_agent_sessions(candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Candidate sessions whose agent is exactly the blank marker '-'."""
    return candidates.filter(F.col("agent") == F.lit(rules.blank)).select(*KEY)


def preview(df: DataFrame, order: Sequence[Column | str], limit: int = 25, offset: int = 0) -> DataFrame:
    """A positional slice of a sorted result: rows offset+1 .. offset+limit.

    Spark plans ``orderBy`` plus ``limit`` as a distributed top-k, so only
    ``offset + limit`` rows per task reach the final merge.
    """
    return df.orderBy(*order).offset(offset).limit(limit)


def candidate_ip_slice(candidates: DataFrame, offset: int = 50, limit: int = 30) -> DataFrame:
    """Positional preview: distinct candidate ips in sorted order, positions offset+1..offset+limit.

    The slice is the feature here (a preview of a sorted list), so the limit
    stays.  The agent count is computed per ip before the sort.
    """
    per_ip = candidates.groupBy("ip").agg(F.count_distinct("agent").alias("agent_count"))
    page = preview(per_ip, ["ip"], limit=limit, offset=offset)
    from pyspark.sql import Window

    return page.withColumn(
        "position", (F.row_number().over(Window.orderBy("ip")) + F.lit(offset)).cast("bigint")
    ).select("ip", "position", "agent_count")
