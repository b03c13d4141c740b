"""Traffic profiles for analysts: per-session behaviour, gaps, referers, robots variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlwatch.functions import matches_any, status_class
from crawlwatch.functions.text import ntz_micros
from crawlwatch.operators.sessions import (
    KEY,
    bucketed,
    drop_monitors,
    join_sessions,
    number_buckets,
    session_rollup,
    session_table,
    gap_counts,
)
from crawlwatch.operators.signals import candidate_table
from crawlwatch.rules import DEFAULT_RULES, Rules


def session_profiles(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Duration, hits, distinct requests, error hits and bytes of each non-monitor session."""
    p = session_measures(requests, rules)
    return p.select(
        *KEY, "duration_s", "hits", "distinct_requests", "error_hits", "total_bytes"
    )


def session_measures(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per non-monitor session: duration, hits, blank-referer hits, error hits, bytes, distinct requests, robots and trap.

    One rollup per (client, bucket, request) feeds every measure, so requests
    are read once.  Null request lines count as hits but not as requests.
    """
    per_request = session_rollup(
        drop_monitors(requests, rules),
        ["request"],
        [
            F.min("ts").alias("_start"),
            F.max("ts").alias("_end"),
            F.count(F.lit(1)).alias("_hits"),
            F.count_if(F.col("referer") == F.lit(rules.blank)).alias("_blank"),
            F.count_if(F.col("status") >= 400).alias("_errors"),
            F.sum("bytes").alias("_bytes"),
        ],
        [F.min("_start").alias("_start"), F.max("_end").alias("_end"), *(F.sum(c).alias(c) for c in ("_hits", "_blank", "_errors", "_bytes"))],
        rules,
    )
    return per_request.groupBy(*KEY).agg(
        F.timestamp_diff("SECOND", F.min("_start"), F.max("_end")).alias("duration_s"),
        F.sum("_hits").cast("bigint").alias("hits"),
        F.sum("_blank").cast("bigint").alias("blank_hits"),
        F.sum("_errors").cast("bigint").alias("error_hits"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count("request").alias("distinct_requests"),
        F.max(F.coalesce(F.col("request") == F.lit(rules.robots_request), F.lit(False))).alias("robots"),
        F.max(matches_any("request", [rules.candidate_trap])).alias("trap"),
    )


# Gap buckets in seconds: (label, low, high) with inclusive bounds, high None for open.
GAP_BUCKETS = (
    ("0", 0, 0),
    ("1-9", 1, 9),
    ("10-59", 10, 59),
    ("60-299", 60, 299),
    ("300-1799", 300, 1799),
    ("1800", 1800, 1800),
    ("1801-3599", 1801, 3599),
    ("3600+", 3600, None),
)


def session_gap_histogram(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count of gaps between consecutive non-monitor requests of a client, per bucket.

    Gaps are whole seconds (floor of the microsecond difference).  Every
    bucket is reported, empty ones with 0.
    """
    g = gap_counts(drop_monitors(requests, rules), rules)
    secs = F.floor(F.col("gap_us") / 1_000_000)
    label = None
    for name, lo, hi in GAP_BUCKETS:
        cond = (secs >= lo) & (secs <= hi) if hi is not None else (secs >= lo)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    counts = g.groupBy(label.alias("bucket")).agg(F.sum("gaps").alias("_n"))
    names = requests.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(name) for name, _, _ in GAP_BUCKETS])).alias("bucket")
    )
    return names.join(counts, "bucket", "left").select(
        "bucket", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("gaps")
    )


def with_utc_time(requests: DataFrame) -> DataFrame:
    """Requests with ``utc_ts`` (ts minus its '+hhmm' offset); malformed offsets dropped."""
    off = F.col("utc_offset")
    ok = F.coalesce(off.rlike(r"^[+-][0-9]{4}\z"), F.lit(False))
    minutes = F.substring(off, 2, 2).try_cast("int") * 60 + F.substring(off, 4, 2).try_cast("int")
    signed = F.when(F.substring(off, 1, 1) == "-", -minutes).otherwise(minutes)
    return requests.filter(ok).withColumn(
        "utc_ts", F.col("ts") - F.make_dt_interval(mins=signed)
    )


def utc_sessions(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessions ordered and split on UTC-normalised times, monitors removed.

    Rolled up per (client, bucket of UTC time), numbered, then per session.
    """
    r = drop_monitors(with_utc_time(requests), rules)
    b = bucketed(r, rules, "utc_ts").groupBy("ip", "agent", "_bucket").agg(
        F.min("_us").alias("_first_us"),
        F.max("_us").alias("_last_us"),
        F.min("utc_ts").alias("start_utc"),
        F.max("utc_ts").alias("end_utc"),
        F.count(F.lit(1)).alias("hits"),
    )
    return number_buckets(b, rules).groupBy(*KEY).agg(
        F.min("start_utc").alias("start_utc"),
        F.max("end_utc").alias("end_utc"),
        F.sum("hits").cast("bigint").alias("hits"),
    )


def referer_hosts(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hits and distinct addresses per referring host; blank and missing referers apart."""
    ref = F.col("referer")
    kind = (
        F.when(ref.isNull(), F.lit("missing"))
        .when(ref == F.lit(rules.blank), F.lit("blank"))
        .otherwise(F.lit("url"))
    )
    host = F.when(
        (kind == "url") & ref.contains("://"),
        F.lower(F.regexp_extract(ref, r"://([^/?#:]*)", 1)),
    )
    pre = requests.select(kind.alias("kind"), host.alias("host"), "ip")
    return pre.groupBy("kind", "host").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("ips")
    )


def robots_fetch_variants(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every distinct request line that fetches /robots.txt, with hits, addresses and exactness."""
    path = F.substring_index(F.get(F.split(F.col("request"), " "), 1), "?", 1)
    return (
        requests.filter(F.coalesce(path == F.lit("/robots.txt"), F.lit(False)))
        .groupBy("request")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("ips"))
        .withColumn("exact", F.col("request") == F.lit(rules.robots_request))
    )


def agent_rotation_all_traffic(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Addresses with several distinct agents over all non-monitor traffic."""
    return (
        drop_monitors(requests, rules)
        .groupBy("ip")
        .agg(F.count_distinct("agent").alias("agents"), F.count(F.lit(1)).alias("hits"))
        .filter(F.col("agents") >= rules.min_agents)
    )


def crawler_revisits(candidates: DataFrame) -> DataFrame:
    """Per candidate (ip, agent): sessions, first and last start, mean gap between starts."""
    g = candidates.groupBy("ip", "agent").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"),
    )
    span_s = (ntz_micros("last_start") - ntz_micros("first_start")) / F.lit(1_000_000.0)
    return g.withColumn(
        "mean_gap_s",
        F.when(F.col("sessions") > 1, span_s / (F.col("sessions") - 1)).cast("double"),
    )


def new_candidate_ips_daily(candidates: DataFrame) -> DataFrame:
    """Per day, addresses whose first candidate session starts that day, and the running total."""
    first = candidates.groupBy("ip").agg(F.to_date(F.min("start_ts")).alias("day"))
    daily = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_ips"))
    # One row per calendar day, so an ordered window over it stays small.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("total_ips", F.sum("new_ips").over(running).cast("bigint"))


def top_candidate_agents(candidates: DataFrame, k: int = 20) -> DataFrame:
    """The k agents with the most candidate sessions (ties by agent text), ranked from 1.

    ``orderBy(...).limit(k)`` plans as a distributed top-k; only k rows are
    ranked at the end.
    """
    per_agent = (
        candidates.filter(F.col("agent").isNotNull())
        .groupBy("agent")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("ip").alias("ips"))
    )
    order = [F.col("sessions").desc(), F.col("agent").asc()]
    top = per_agent.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def status_mix_by_label(requests: DataFrame, labelled: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hits per crawler label and response status class.

    Requests are counted per (client, bucket, status class), then per
    (session, status class), so the join to the labelled sessions carries a
    few rows per session, not every request.
    """
    per_session = session_rollup(
        drop_monitors(requests, rules).withColumn("status_class", status_class("status")),
        ["status_class"],
        [F.count(F.lit(1)).alias("_hits")],
        [F.sum("_hits").cast("bigint").alias("hits")],
        rules,
    )
    joined = join_sessions(per_session, labelled.select(*KEY, "label"), "inner")
    return joined.groupBy("label", "status_class").agg(F.sum("hits").cast("bigint").alias("hits"))


def daily_label_traffic(labelled: DataFrame) -> DataFrame:
    """Sessions and hits per label and calendar day of the session start."""
    return labelled.groupBy(F.to_date("start_ts").alias("day"), "label").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("hits").cast("bigint").alias("hits")
    )


def as_traffic(requests: DataFrame, owners_by_ip: DataFrame) -> DataFrame:
    """Daily hits and distinct addresses per owning network.

    Requests are counted per (day, ip) before the owner join, so the join sees
    one row per address and day.
    """
    per_ip = requests.groupBy(F.to_date("ts").alias("day"), "ip").agg(F.count(F.lit(1)).alias("hits"))
    owned = per_ip.join(owners_by_ip.select("ip", "asn", "as_name"), "ip", "left")
    return owned.groupBy("day", "asn", "as_name").agg(
        F.sum("hits").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("ips")
    )


def country_candidates(candidates: DataFrame, owners_by_ip: DataFrame) -> DataFrame:
    """Candidate sessions and addresses per country of the owning network."""
    cc = owners_by_ip.select("ip", F.upper(F.trim("cc")).alias("cc"))
    return (
        candidates.select("ip")
        .join(cc, "ip", "left")
        .groupBy("cc")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("ip").alias("ips"))
    )


def threshold_curve(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What every threshold on hits and on blank-referer hits would flag.

    One row per ``measure`` and ``threshold``, for each value that a session
    has and for the limit in force.  ``flagged`` sessions lie above it;
    ``confirmed`` ones also fetched robots.txt or a trap.
    ``confirmed_share`` and ``recall`` are null where nothing is there to
    share out.  Sessions are first counted per value: the different values of
    a measure add up to no more than all hits, so few rows are put in order.
    """
    confirmed = F.col("robots") | F.col("trap")
    measures = {"hits": rules.max_hits, "blank_hits": rules.max_blank_hits}
    values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("threshold")) for m in measures))
    in_force = F.array(*(F.struct(F.lit(m).alias("measure"), F.lit(v).cast("bigint").alias("threshold")) for m, v in measures.items()))
    rows = sessions.select(confirmed.alias("sure"), F.inline(values)).unionByName(
        sessions.sparkSession.range(1).select(F.lit(None).cast("boolean").alias("sure"), F.inline(in_force))
    )
    counts = rows.groupBy("measure", "threshold").agg(F.count("sure").alias("n"), F.count_if("sure").alias("sure"))
    measure = Window.partitionBy("measure")
    above = measure.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, -1)
    curve = counts.select(
        "measure",
        "threshold",
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("flagged"),
        F.coalesce(F.sum("sure").over(above), F.lit(0)).alias("confirmed"),
        F.sum("sure").over(measure).alias("_all"),
    )
    share = F.try_divide(F.col("confirmed").cast("double"), F.col("flagged"))
    recall = F.try_divide(F.col("confirmed").cast("double"), F.col("_all"))
    return curve.select("measure", "threshold", "flagged", "confirmed", share.alias("confirmed_share"), recall.alias("recall"))


def cross_site_crawlers(log_requests: DataFrame, requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Addresses with candidate sessions at two sites, and how long the first could have warned the second.

    Sessions are formed on UTC time for each site alone; an address may use
    other agents at the other site.  ``lead_s`` is negative when the second
    site (``requests``) saw the crawler first.
    """

    def seen(site: DataFrame, name: str) -> DataFrame:
        sessions = session_table(with_utc_time(site).withColumn("ts", F.col("utc_ts")), rules)
        return candidate_table(sessions, rules).groupBy("ip").agg(
            F.count(F.lit(1)).alias(f"{name}_sessions"), F.min("start_ts").alias(f"{name}_first")
        )

    lead = (ntz_micros("request_first") - ntz_micros("log_first")) / 1_000_000
    return seen(log_requests, "log").join(seen(requests, "request"), "ip").select(
        "ip", "log_sessions", "request_sessions", "log_first", "request_first", lead.alias("lead_s")
    )
