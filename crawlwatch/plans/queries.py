"""Queries over a folder of Parquet tables (requests, owners, listings, threats,
prefixes, log_lines), one function per result, each taking (spark, tables_dir).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlwatch.operators import alike_walkers as AW
from crawlwatch.operators import approx as A
from crawlwatch.operators.address_blocks import heavy_address_blocks as address_blocks
from crawlwatch.operators import blocklists as B
from crawlwatch.operators import bursts as BU
from crawlwatch.operators import classify as C
from crawlwatch.operators import deny_list as D
from crawlwatch.operators import groups as GR
from crawlwatch.operators import owners as O
from crawlwatch.operators import polling as PO
from crawlwatch.operators import prefix_table as PT
from crawlwatch.operators import profiles as P
from crawlwatch.operators import quality as Q
from crawlwatch.operators import referer_spam as RS
from crawlwatch.operators import sessions as S
from crawlwatch.operators import signals as G
from crawlwatch.operators import walks as W
from crawlwatch.plans.tables import SHOP_RULES, requests_table, table
from crawlwatch.plans.reports import report_line_counts, report_lines, write_crawler_reports
from crawlwatch.sources import logs as L
from crawlwatch.sources import lookups as LK
from crawlwatch.spark import cut_lineage, scratch_path

R = SHOP_RULES


def _sessions(spark, d):
    return S.session_table(requests_table(spark, d), R)


def _candidates(spark, d):
    return G.candidate_table(_sessions(spark, d), R)


def _labelled(spark, d, sessions=None):
    # Labels read the candidates in several branches (owners, multi-agent
    # addresses, representatives); a checkpoint of this small table keeps the
    # requests from being scanned and rolled up once per branch.  A caller
    # that has already stored the session table passes it instead.
    if sessions is None:
        cands = cut_lineage(_candidates(spark, d))
    else:
        cands = G.candidate_table(sessions, R)
    return C.label_sessions(cands, table(spark, d, "owners"), table(spark, d, "listings"), R)


def _not_known(spark, d):
    return O.not_known(O.with_owner(_candidates(spark, d), table(spark, d, "owners")), R)


# Log lines ------------------------------------------------------------------

def _log_lines(spark, d):
    return table(spark, d, "log_lines")


def parse_access_log(spark: SparkSession, d: str) -> DataFrame:
    return L.parse_access_log(_log_lines(spark, d))


def rejected_lines(spark: SparkSession, d: str) -> DataFrame:
    return L.rejected_lines(_log_lines(spark, d))


def log_time(spark: SparkSession, d: str) -> DataFrame:
    return L.log_time(_log_lines(spark, d))


def late_log_lines(spark: SparkSession, d: str) -> DataFrame:
    return Q.late_log_lines(L.parse_access_log(_log_lines(spark, d)))


# Sessions ---------------------------------------------------------------------

def sessionize(spark: SparkSession, d: str) -> DataFrame:
    return S.sessionize(requests_table(spark, d), R).select(
        "ip", "agent", "ts", "request", "referer", "status", "session_number"
    )


def drop_monitors(spark: SparkSession, d: str) -> DataFrame:
    return S.sessionized_requests(requests_table(spark, d), R).select(
        "ip", "agent", "ts", "request", "referer", "status", "session_number"
    )


def number_sessions(spark: SparkSession, d: str) -> DataFrame:
    return S.session_ids(requests_table(spark, d), R)


def session_table(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Write the session table (under ``out_dir``, else a fresh folder in the
    checkpoint root) and return it as stored."""
    out = out_dir or scratch_path(spark, "session-table")
    _sessions(spark, d).select(*S.SESSION_TABLE_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


def session_hits(spark: SparkSession, d: str) -> DataFrame:
    return G.session_hits(_sessions(spark, d))


def request_counts(spark: SparkSession, d: str) -> DataFrame:
    return G.request_counts(requests_table(spark, d), R)


def referer_counts(spark: SparkSession, d: str) -> DataFrame:
    return G.referer_counts(requests_table(spark, d), R)


def heavy_sessions(spark: SparkSession, d: str) -> DataFrame:
    return G.heavy_sessions(_sessions(spark, d), R)


def blank_referer_sessions(spark: SparkSession, d: str) -> DataFrame:
    return G.blank_referer_sessions(_sessions(spark, d), R)


def robots_sessions(spark: SparkSession, d: str) -> DataFrame:
    return G.robots_sessions(_sessions(spark, d))


def trap_sessions_by_type(spark: SparkSession, d: str) -> DataFrame:
    return G.trap_sessions_by_type(_sessions(spark, d), R)


def trap_sessions(spark: SparkSession, d: str) -> DataFrame:
    return G.trap_sessions(_sessions(spark, d))


def trap_ip_requests(spark: SparkSession, d: str) -> DataFrame:
    return G.trap_ip_requests(requests_table(spark, d), R)


def probe_session_requests(spark: SparkSession, d: str) -> DataFrame:
    return G.probe_session_requests(requests_table(spark, d), R)


def utc_sessions(spark: SparkSession, d: str) -> DataFrame:
    return P.utc_sessions(requests_table(spark, d), R)


def session_profiles(spark: SparkSession, d: str) -> DataFrame:
    return P.session_profiles(requests_table(spark, d), R)


def unlikely_walks(spark: SparkSession, d: str) -> DataFrame:
    return W.unlikely_walks(requests_table(spark, d), R)


def session_gap_histogram(spark: SparkSession, d: str) -> DataFrame:
    return P.session_gap_histogram(requests_table(spark, d), R)


# Candidates ---------------------------------------------------------------------

def candidate_sessions(spark: SparkSession, d: str) -> DataFrame:
    return G.candidate_sessions(_sessions(spark, d), R)


def possible_crawlers(spark: SparkSession, d: str) -> DataFrame:
    return G.possible_crawlers(_candidates(spark, d))


def possible_crawler_ips(spark: SparkSession, d: str) -> DataFrame:
    return G.possible_crawler_ips(_candidates(spark, d))


def multi_agent_ips(spark: SparkSession, d: str) -> DataFrame:
    return G.multi_agent_ips(_candidates(spark, d), R)


def multi_agent_sessions(spark: SparkSession, d: str) -> DataFrame:
    return G.multi_agent_sessions(_candidates(spark, d), R)


def blank_agent_sessions(spark: SparkSession, d: str) -> DataFrame:
    return G.blank_agent_sessions(_candidates(spark, d), R)


def candidate_ip_slice(spark: SparkSession, d: str) -> DataFrame:
    return G.candidate_ip_slice(_candidates(spark, d))


def top_candidate_agents(spark: SparkSession, d: str) -> DataFrame:
    return P.top_candidate_agents(_candidates(spark, d))


def crawler_revisits(spark: SparkSession, d: str) -> DataFrame:
    return P.crawler_revisits(_candidates(spark, d))


def new_candidate_ips_daily(spark: SparkSession, d: str) -> DataFrame:
    return P.new_candidate_ips_daily(_candidates(spark, d))


def shared_agent_ip_groups(spark: SparkSession, d: str) -> DataFrame:
    return GR.shared_agent_ip_groups(_candidates(spark, d), R)


def threshold_curve(spark: SparkSession, d: str) -> DataFrame:
    return P.threshold_curve(_sessions(spark, d), R)


def unlisted_monitors(spark: SparkSession, d: str) -> DataFrame:
    return PO.unlisted_monitors(requests_table(spark, d), _candidates(spark, d), R)


def alike_walkers(spark: SparkSession, d: str) -> DataFrame:
    return AW.alike_walkers(L.parse_access_log(_log_lines(spark, d)), R)


def cross_site_crawlers(spark: SparkSession, d: str) -> DataFrame:
    return P.cross_site_crawlers(L.parse_access_log(_log_lines(spark, d)), requests_table(spark, d), R)


# Owners and labels -----------------------------------------------------------------

def with_owner(spark: SparkSession, d: str) -> DataFrame:
    return O.with_owner(_candidates(spark, d), table(spark, d, "owners")).select(
        *S.KEY, "as_name", "resolved"
    )


def known_crawlers(spark: SparkSession, d: str) -> DataFrame:
    return O.known_crawlers(O.with_owner(_candidates(spark, d), table(spark, d, "owners")), R)


def not_known_crawlers(spark: SparkSession, d: str) -> DataFrame:
    return O.not_known_crawlers(O.with_owner(_candidates(spark, d), table(spark, d, "owners")), R)


def unresolved_ips(spark: SparkSession, d: str) -> DataFrame:
    return O.unresolved_ips(O.with_owner(_candidates(spark, d), table(spark, d, "owners")))


def fake_agent_sessions(spark: SparkSession, d: str) -> DataFrame:
    return C.fake_agent_sessions(_not_known(spark, d), R)


def printed_impostors(spark: SparkSession, d: str) -> DataFrame:
    return C.printed_impostors(_not_known(spark, d), R)


def dnsbl_hits(spark: SparkSession, d: str) -> DataFrame:
    return B.dnsbl_hits(_not_known(spark, d), table(spark, d, "listings"), R)


def zones_per_ip(spark: SparkSession, d: str) -> DataFrame:
    return B.zones_per_ip(dnsbl_hits(spark, d))


def blocklisted_crawlers(spark: SparkSession, d: str) -> DataFrame:
    nk = _not_known(spark, d)
    return B.blocklisted_crawlers(nk, B.dnsbl_hits(nk, table(spark, d, "listings"), R))


def blocklisted_sessions(spark: SparkSession, d: str) -> DataFrame:
    nk = _not_known(spark, d)
    return B.blocklisted_sessions(nk, B.dnsbl_hits(nk, table(spark, d, "listings"), R))


def threat_listed(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """The threat report, written as headerless CSV even when empty, and returned."""
    out = out_dir or scratch_path(spark, "threat-report")
    listed = B.threat_listed(_not_known(spark, d), table(spark, d, "threats"), R)
    listed.write.parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    LK.write_report(stored, f"{out}/report")
    return stored


def suspicious_crawlers(spark: SparkSession, d: str) -> DataFrame:
    return C.suspicious_crawlers(_labelled(spark, d))


def other_crawlers(spark: SparkSession, d: str) -> DataFrame:
    return C.other_crawlers(_labelled(spark, d))


def classify_requests(spark: SparkSession, d: str) -> DataFrame:
    return _labelled(spark, d).select(*C.CLASSIFY_COLUMNS)


def session_summary(spark: SparkSession, d: str) -> DataFrame:
    req = requests_table(spark, d)
    all_sessions = cut_lineage(S.session_table(req, R, monitors=True))
    sessions = S.drop_monitors(all_sessions, R)
    return C.session_summary(all_sessions, sessions, _labelled(spark, d, sessions), R)


def daily_label_traffic(spark: SparkSession, d: str) -> DataFrame:
    return P.daily_label_traffic(_labelled(spark, d))


def status_mix_by_label(spark: SparkSession, d: str) -> DataFrame:
    return P.status_mix_by_label(requests_table(spark, d), _labelled(spark, d), R)


def dnsbl_query_names(spark: SparkSession, d: str) -> DataFrame:
    return B.dnsbl_query_names(requests_table(spark, d), R)


# Prefix resolution ----------------------------------------------------------------

def resolve_owners(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Resolve client addresses to owners, write the owner table (ip, asn,
    as_name, cc) as headerless CSV and the full match as Parquet, return the match."""
    out = out_dir or scratch_path(spark, "owners")
    O.resolve_owners(requests_table(spark, d), table(spark, d, "prefixes")).write.parquet(
        f"{out}/resolved"
    )
    resolved = spark.read.parquet(f"{out}/resolved")
    LK.write_lookup(O.owner_table(resolved), f"{out}/owners")
    return resolved


def smallest_prefix_table(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Write the shrunk routing-prefix table and return it as stored."""
    out = out_dir or scratch_path(spark, "prefix-table")
    PT.smallest_prefix_table(table(spark, d, "prefixes")).write.parquet(out)
    return spark.read.parquet(out)


def as_traffic(spark: SparkSession, d: str) -> DataFrame:
    req = requests_table(spark, d)
    return P.as_traffic(req, O.resolve_owners(req, table(spark, d, "prefixes")))


def network_bursts(spark: SparkSession, d: str) -> DataFrame:
    req = requests_table(spark, d)
    return BU.network_bursts(req, O.resolve_owners(req, table(spark, d, "prefixes")))


def country_candidates(spark: SparkSession, d: str) -> DataFrame:
    cand = cut_lineage(_candidates(spark, d))  # read for the addresses and for the sessions
    return P.country_candidates(cand, O.resolve_owners(cand, table(spark, d, "prefixes")))


# Whole-traffic profiles -------------------------------------------------------------

def agent_rotation_all_traffic(spark: SparkSession, d: str) -> DataFrame:
    return P.agent_rotation_all_traffic(requests_table(spark, d), R)


def heavy_address_blocks(spark: SparkSession, d: str) -> DataFrame:
    return address_blocks(requests_table(spark, d))


def robots_fetch_variants(spark: SparkSession, d: str) -> DataFrame:
    return P.robots_fetch_variants(requests_table(spark, d), R)


def referer_hosts(spark: SparkSession, d: str) -> DataFrame:
    return P.referer_hosts(requests_table(spark, d), R)


def referer_spam(spark: SparkSession, d: str) -> DataFrame:
    return RS.referer_spam(requests_table(spark, d), _candidates(spark, d), R)


# Table checks ---------------------------------------------------------------------

def prefix_validation(spark: SparkSession, d: str) -> DataFrame:
    return Q.prefix_validation(table(spark, d, "prefixes"))


def owner_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return Q.owner_conflicts(table(spark, d, "owners"))


def listing_zone_counts(spark: SparkSession, d: str) -> DataFrame:
    return Q.listing_zone_counts(table(spark, d, "listings"))


def duplicate_deliveries(spark: SparkSession, d: str) -> DataFrame:
    return Q.duplicate_deliveries(requests_table(spark, d))


# Sketches -------------------------------------------------------------------------

def approx_distinct_ips_per_agent(spark: SparkSession, d: str) -> DataFrame:
    return A.approx_distinct_ips_per_agent(requests_table(spark, d))


def approx_session_hit_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return A.approx_hit_quantiles(_sessions(spark, d))


def heavy_hitter_ips(spark: SparkSession, d: str) -> DataFrame:
    return A.heavy_hitter_ips(requests_table(spark, d))


def approx_daily_visitors(spark: SparkSession, d: str) -> DataFrame:
    return A.approx_daily_visitors(requests_table(spark, d))


# Models ---------------------------------------------------------------------------


# Written outputs ------------------------------------------------------------------

def _written_reports(spark, d, out_dir):
    out = out_dir or scratch_path(spark, "crawler-reports")
    req = requests_table(spark, d)
    # Eleven reports read these session-grain tables; each is built from the
    # requests once and checkpointed, not once per report.
    sessions = cut_lineage(S.session_table(req, R))
    labelled = cut_lineage(_labelled(spark, d, sessions))
    ids = cut_lineage(S.session_ids(req, R))
    return write_crawler_reports(sessions, labelled, ids, table(spark, d, "listings"), table(spark, d, "threats"), out, R)


def crawler_reports(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Write the eleven reports (under ``out_dir``, else a fresh folder in the
    checkpoint root) and return each report's line count read back."""
    return report_line_counts(spark, _written_reports(spark, d, out_dir))


def crawler_reports_content(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Write the eleven reports like :func:`crawler_reports` and return their lines."""
    return report_lines(spark, _written_reports(spark, d, out_dir))


def deny_list(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Write the deny list as headerless CSV and as a table, and return the table."""
    out = out_dir or scratch_path(spark, "deny-list")
    D.deny_list(requests_table(spark, d), _labelled(spark, d)).write.parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    LK.write_report(stored, f"{out}/list")
    return stored


def write_report_roundtrip(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-address possible-crawler list as delimited text under each
    setting of separator and quoting, and read the lines back with their address."""
    out = out_dir or scratch_path(spark, "report-roundtrip")
    rows = cut_lineage(G.possible_crawler_ips(_candidates(spark, d)))
    parts = []
    for name, sep, quote_all in (("blank", " ", False), ("blank-quoted", " ", True), ("comma", ",", False), ("comma-quoted", ",", True)):
        LK.write_report(rows, f"{out}/{name}", sep=sep, quote_all=quote_all)
        lines = LK.read_report_lines(spark, f"{out}/{name}")
        parts.append(lines.select(LK.first_field("line", sep).alias("ip"), F.lit(sep).alias("separator"), F.lit(quote_all).alias("quote_all"), "line"))
    return reduce(DataFrame.unionByName, parts)


def daily_label_upsert(spark: SparkSession, d: str, table_dir: str | None = None) -> DataFrame:
    """Replay the requests day by day into a standing label table and return it."""
    from crawlwatch.plans.upsert import run_daily_upsert

    out = table_dir or scratch_path(spark, "daily-labels")
    req = requests_table(spark, d)
    # The calendar of the batches: one row per day, so collecting it is small.
    days = [r[0] for r in req.select(F.to_date("ts").alias("day")).distinct().orderBy("day").collect()]
    return run_daily_upsert(spark, req, table(spark, d, "owners"), table(spark, d, "listings"), days, out, R)


def crawler_address_profile(spark: SparkSession, d: str) -> DataFrame:
    """Per candidate address: sessions, hits, agents, labels, network, zones, threat score, span."""
    lab = _labelled(spark, d)
    zones = B.zones_per_ip(B.listed_pairs(table(spark, d, "listings"), R))
    return C.crawler_address_profile(lab, zones, B.threat_scores(table(spark, d, "threats")))
