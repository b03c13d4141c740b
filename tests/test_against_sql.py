"""Each query compared with its reference SQL, at two table scales."""

import os

import pytest

from crawlwatch.operators import sql
from crawlwatch.plans import queries as Q
from crawlwatch.plans import sql as plan_sql
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = {
    "sessionize": sql.SESSIONIZE_SQL,
    "drop_monitors": sql.DROP_MONITORS_SQL,
    "session_table": sql.SESSION_TABLE_SQL,
    "number_sessions": sql.NUMBER_SESSIONS_SQL,
    "session_hits": sql.SESSION_HITS_SQL,
    "request_counts": sql.REQUEST_COUNTS_SQL,
    "referer_counts": sql.REFERER_COUNTS_SQL,
    "heavy_sessions": sql.HEAVY_SESSIONS_SQL,
    "blank_referer_sessions": sql.BLANK_REFERER_SESSIONS_SQL,
    "robots_sessions": sql.ROBOTS_SESSIONS_SQL,
    "trap_sessions_by_type": sql.TRAP_SESSIONS_BY_TYPE_SQL,
    "trap_sessions": sql.TRAP_SESSIONS_SQL,
    "trap_ip_requests": sql.TRAP_IP_REQUESTS_SQL,
    "probe_session_requests": sql.PROBE_SESSION_REQUESTS_SQL,
    "candidate_sessions": sql.CANDIDATE_SESSIONS_SQL,
    "possible_crawlers": sql.POSSIBLE_CRAWLERS_SQL,
    "possible_crawler_ips": sql.POSSIBLE_CRAWLER_IPS_SQL,
    "multi_agent_ips": sql.MULTI_AGENT_IPS_SQL,
    "multi_agent_sessions": sql.MULTI_AGENT_SESSIONS_SQL,
    "blank_agent_sessions": sql.BLANK_AGENT_SESSIONS_SQL,
    "candidate_ip_slice": sql.CANDIDATE_IP_SLICE_SQL,
    "with_owner": sql.WITH_OWNER_SQL,
    "known_crawlers": sql.KNOWN_CRAWLERS_SQL,
    "not_known_crawlers": sql.NOT_KNOWN_CRAWLERS_SQL,
    "unresolved_ips": sql.UNRESOLVED_IPS_SQL,
    "fake_agent_sessions": sql.FAKE_AGENT_SESSIONS_SQL,
    "printed_impostors": sql.PRINTED_IMPOSTORS_SQL,
    "dnsbl_hits": sql.DNSBL_HITS_SQL,
    "zones_per_ip": sql.ZONES_PER_IP_SQL,
    "blocklisted_sessions": sql.BLOCKLISTED_SESSIONS_SQL,
    "blocklisted_crawlers": sql.BLOCKLISTED_CRAWLERS_SQL,
    "threat_listed": sql.THREAT_LISTED_SQL,
    "suspicious_crawlers": sql.SUSPICIOUS_CRAWLERS_SQL,
    "other_crawlers": sql.OTHER_CRAWLERS_SQL,
    "classify_requests": sql.CLASSIFY_REQUESTS_SQL,
    "session_summary": sql.SESSION_SUMMARY_SQL,
    "daily_label_traffic": sql.DAILY_LABEL_TRAFFIC_SQL,
    "status_mix_by_label": sql.STATUS_MIX_BY_LABEL_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    d = os.path.join(data_root(), scale)
    if not os.path.exists(os.path.join(d, "requests.parquet")):
        pytest.skip(f"no tables at {d}")
    df = getattr(Q, name)(spark, d)
    assert_same(df, duck(d), CASES[name])


from crawlwatch.sources import sql as source_sql

MORE = {
    "parse_access_log": source_sql.PARSE_ACCESS_LOG_SQL,
    "rejected_lines": source_sql.REJECTED_LINES_SQL,
    "log_time": source_sql.LOG_TIME_SQL,
    "late_log_lines": source_sql.LATE_LOG_LINES_SQL,
    "resolve_owners": sql.RESOLVE_OWNERS_SQL,
    "as_traffic": sql.AS_TRAFFIC_SQL,
    "country_candidates": sql.COUNTRY_CANDIDATES_SQL,
    "dnsbl_query_names": sql.DNSBL_QUERY_NAMES_SQL,
    "prefix_validation": sql.PREFIX_VALIDATION_SQL,
    "owner_conflicts": sql.OWNER_CONFLICTS_SQL,
    "listing_zone_counts": sql.LISTING_ZONE_COUNTS_SQL,
    "duplicate_deliveries": sql.DUPLICATE_DELIVERIES_SQL,
    "session_profiles": sql.SESSION_PROFILES_SQL,
    "session_gap_histogram": sql.SESSION_GAP_HISTOGRAM_SQL,
    "utc_sessions": sql.UTC_SESSIONS_SQL,
    "referer_hosts": sql.REFERER_HOSTS_SQL,
    "robots_fetch_variants": sql.ROBOTS_FETCH_VARIANTS_SQL,
    "agent_rotation_all_traffic": sql.AGENT_ROTATION_ALL_TRAFFIC_SQL,
    "crawler_revisits": sql.CRAWLER_REVISITS_SQL,
    "new_candidate_ips_daily": sql.NEW_CANDIDATE_IPS_DAILY_SQL,
    "top_candidate_agents": sql.TOP_CANDIDATE_AGENTS_SQL,
    "crawler_address_profile": sql.CRAWLER_ADDRESS_PROFILE_SQL,
    "threshold_curve": sql.THRESHOLD_CURVE_SQL,
    "unlisted_monitors": sql.UNLISTED_MONITORS_SQL,
    "deny_list": sql.DENY_LIST_SQL,
    "network_bursts": sql.NETWORK_BURSTS_SQL,
    "unlikely_walks": sql.UNLIKELY_WALKS_SQL,
    "crawler_reports_content": sql.CRAWLER_REPORTS_CONTENT_SQL,
    "cross_site_crawlers": plan_sql.CROSS_SITE_CRAWLERS_SQL,
}
CASES.update(MORE)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(MORE))
def test_more_queries_match_sql(spark, name, scale):
    d = os.path.join(data_root(), scale)
    df = getattr(Q, name)(spark, d)
    assert_same(df, duck(d), MORE[name])
