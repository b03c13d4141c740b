"""The eleven headerless report files of a detection run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlwatch.operators import blocklists as B
from crawlwatch.operators import signals as G
from crawlwatch.operators.sessions import KEY, join_sessions
from crawlwatch.rules import DEFAULT_RULES, Rules
from crawlwatch.sources.lookups import read_report_lines, write_report

# Names under which the reports are written, in the order they are written.
REPORTS = (
    "robots.txt Accessed",
    "hiddenlinks Accessed",
    "PossibleCrawlers",
    "PossibleCrawlers2",
    "whois",
    "Known Crawlers",
    "Not Known Crawlers",
    "blacklistIps",
    "honeypot",
    "Suspicious Crawlers",
    "Other Crawlers",
)


def _with_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    if "session_id" in df.columns:
        return df
    return join_sessions(df, ids.select(*KEY, "session_id"), "left")


def write_crawler_reports(
    sessions: DataFrame,
    labelled: DataFrame,
    ids: DataFrame,
    listings: DataFrame,
    threats: DataFrame,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, str]:
    """Write every report under ``out_dir``; returns report name to folder.

    ``sessions`` is the session table, ``labelled`` the labelled candidates and
    ``ids`` the global session ids.  Sessions are reported by session_id.
    """
    paths = {name: f"{out_dir}/{name}" for name in REPORTS}
    robots = _with_ids(sessions.filter("robots").select(*KEY), ids)
    write_report(robots.select("ip", "agent", "session_id"), paths["robots.txt Accessed"])
    traps = _with_ids(G.trap_sessions(sessions), ids)
    write_report(traps.select("ip", "agent", "session_id"), paths["hiddenlinks Accessed"])
    cands = _with_ids(labelled, ids)
    write_report(
        cands.select("ip", "agent", "session_id", "hits", "first_referer"), paths["PossibleCrawlers"]
    )
    per_ip = G.first_per_key(
        cands, ["ip"], [F.col("agent"), F.col("session_number")],
        ["agent", "session_id", "hits", "first_referer"],
    )
    write_report(per_ip.select("ip", "agent", "session_id", "hits", "first_referer"), paths["PossibleCrawlers2"])
    write_report(
        cands.filter("resolved").select("ip", "as_name").distinct(), paths["whois"]
    )
    known = cands.filter(F.col("label") == "known")
    write_report(
        known.select("ip", "as_name", "agent", "session_id", "hits", "first_referer"), paths["Known Crawlers"]
    )
    nk = cands.filter(F.col("label").isin("suspicious", "other"))
    nk_ip = G.first_per_key(
        nk, ["ip"], [F.col("agent"), F.col("session_number")],
        ["as_name", "agent", "session_id", "hits", "first_referer"],
    )
    write_report(
        nk_ip.select("ip", "as_name", "agent", "session_id", "hits", "first_referer"),
        paths["Not Known Crawlers"],
        sep=" ",
    )
    hits = B.dnsbl_hits(nk, listings, rules)
    write_report(hits.select("zone", "ip"), paths["blacklistIps"])
    # Always written, also when no address scores over the threshold.
    write_report(B.threat_listed(nk, threats, rules).select("ip"), paths["honeypot"], quote_all=True)
    sus = cands.filter(F.col("label") == "suspicious")
    write_report(
        sus.select("ip", "agent", "as_name", "session_id"),
        paths["Suspicious Crawlers"],
    )
    other = cands.filter(F.col("label") == "other")
    write_report(other.select("ip", "agent", "session_id"), paths["Other Crawlers"])
    return paths


def report_lines(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``report, line`` for every line of the written reports."""
    parts = [read_report_lines(spark, path).select(F.lit(name).alias("report"), "line") for name, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def report_line_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``report, lines``: how many lines each written report has, 0 included."""
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, paths))).alias("report"))
    return names.join(report_lines(spark, paths), "report", "left").groupBy("report").agg(F.count("line").alias("lines"))
