"""Reference SQL (DuckDB dialect) stating what the core queries return.

Each constant is a complete query over tables registered under their own
names (requests, owners, listings, threats, prefixes, log_lines).  The tests
compare the Spark operators with them.  Shared pieces are CTE bodies.
"""

# Requests with their session number per (ip, agent): a gap over 1800 s opens a session.
SESSIONIZED_CTE = """
gapped AS (
  SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY ip, agent ORDER BY ts) AS gap_us
  FROM requests
),
sessionized AS (
  SELECT *, CAST(sum(CASE WHEN gap_us > 1800000000 THEN 1 ELSE 0 END) OVER (
      PARTITION BY ip, agent ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS session_number
  FROM gapped
),
nonmonitor AS (
  SELECT * FROM sessionized
  WHERE NOT coalesce(regexp_matches(agent, 'pingdom|panopta|nagios'), false)
)"""

SESSIONS_CTE = SESSIONIZED_CTE + """,
sessions AS (
  SELECT ip, agent, session_number,
    min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hits,
    count(*) FILTER (WHERE referer = '-') AS blank_hits,
    first(referer ORDER BY ts, referer NULLS LAST) AS first_referer,
    bool_or(coalesce(request = 'GET /robots.txt HTTP/1.1', false)) AS robots,
    bool_or(coalesce(contains(request, 'link1'), false)) AS trap,
    bool_or(coalesce(regexp_matches(request, 'link1.html'), false)) AS trap1,
    bool_or(coalesce(regexp_matches(request, 'link2.html'), false)) AS trap2,
    bool_or(coalesce(regexp_matches(request, 'link3.html'), false)) AS trap3,
    count(*) FILTER (WHERE request = 'GET /robots.txt HTTP/1.1') AS robots_hits
  FROM nonmonitor GROUP BY ip, agent, session_number
),
candidates AS (
  SELECT * FROM sessions WHERE robots OR trap OR hits > 50 OR blank_hits > 50
)"""

LABELLED_CTE = SESSIONS_CTE + """,
owner AS (SELECT ip, min(as_name) AS as_name FROM owners GROUP BY ip),
listed AS (
  SELECT DISTINCT ip FROM listings
  WHERE regexp_replace(lower(trim(zone)), '\\.$', '') IN ('cbl.dnsbl.example', 'zen.dnsbl.example')
),
multi AS (
  SELECT ip FROM candidates GROUP BY ip HAVING count(DISTINCT agent) >= 2
),
flagged AS (
  SELECT c.*, o.as_name, o.ip IS NOT NULL AS resolved,
    coalesce(regexp_matches(o.as_name, 'YANDEX|MICROSOFT|GOOGLE|SOFTLAYER|CNNIC-BAIDU|CHINANET-IDC-BJ|CHINA169'), false) AS known,
    list_filter([
      CASE WHEN c.agent = '-' THEN 'blank_agent' END,
      CASE WHEN l.ip IS NOT NULL THEN 'blocklisted' END,
      CASE WHEN coalesce(regexp_matches(c.agent, 'yandex|msn|google|baidu|pingdom|Google|ahrefs'), false) THEN 'fake_agent' END,
      CASE WHEN m.ip IS NOT NULL THEN 'multi_agent' END,
      CASE WHEN c.trap3 THEN 'trap3' END], lambda x: x IS NOT NULL) AS found
  FROM candidates c
  LEFT JOIN owner o ON c.ip = o.ip
  LEFT JOIN listed l ON c.ip = l.ip
  LEFT JOIN multi m ON c.ip = m.ip
),
labelled AS (
  SELECT *,
    CASE WHEN NOT resolved THEN 'unresolved' WHEN known THEN 'known'
         WHEN len(found) > 0 THEN 'suspicious' ELSE 'other' END AS label,
    CASE WHEN resolved AND NOT known THEN found ELSE []::VARCHAR[] END AS reasons
  FROM flagged
)"""

SESSIONIZE_SQL = "WITH " + SESSIONIZED_CTE + """
SELECT ip, agent, ts, request, referer, status, session_number FROM sessionized"""

DROP_MONITORS_SQL = "WITH " + SESSIONIZED_CTE + """
SELECT ip, agent, ts, request, referer, status, session_number FROM nonmonitor"""

SESSION_TABLE_SQL = "WITH " + SESSIONS_CTE + """
SELECT ip, agent, session_number, start_ts, end_ts, hits, blank_hits, first_referer,
  robots, trap, trap1, trap2, trap3 FROM sessions"""

NUMBER_SESSIONS_SQL = "WITH " + SESSIONIZED_CTE + """,
keys AS (SELECT DISTINCT ip, agent, session_number FROM sessionized)
SELECT ip, agent, session_number,
  CAST(row_number() OVER (ORDER BY ip, agent NULLS FIRST, session_number) AS BIGINT) AS session_id
FROM keys"""

SESSION_HITS_SQL = "WITH " + SESSIONS_CTE + " SELECT ip, agent, session_number, hits FROM sessions"

REQUEST_COUNTS_SQL = "WITH " + SESSIONIZED_CTE + """
SELECT ip, agent, session_number, request, count(*) AS hits FROM nonmonitor
GROUP BY ip, agent, session_number, request"""

REFERER_COUNTS_SQL = "WITH " + SESSIONIZED_CTE + """
SELECT ip, agent, session_number, referer, count(*) AS hits FROM nonmonitor
GROUP BY ip, agent, session_number, referer"""

HEAVY_SESSIONS_SQL = "WITH " + SESSIONS_CTE + """
SELECT ip, agent, session_number, hits FROM sessions WHERE hits > 50"""

BLANK_REFERER_SESSIONS_SQL = "WITH " + SESSIONS_CTE + """
SELECT ip, agent, session_number, blank_hits, first_referer FROM sessions WHERE blank_hits > 50"""

ROBOTS_SESSIONS_SQL = "WITH " + SESSIONS_CTE + """
SELECT ip, agent, session_number, robots_hits FROM sessions WHERE robots"""

TRAP_SESSIONS_BY_TYPE_SQL = "WITH " + SESSIONS_CTE + """
SELECT ip, agent, session_number, 1 AS trap_type FROM sessions WHERE trap1
UNION ALL SELECT ip, agent, session_number, 2 FROM sessions WHERE trap2
UNION ALL SELECT ip, agent, session_number, 3 FROM sessions WHERE trap3"""

TRAP_SESSIONS_SQL = "WITH " + SESSIONS_CTE + """
SELECT ip, agent, session_number FROM sessions WHERE trap"""

TRAP_IP_REQUESTS_SQL = "WITH " + SESSIONS_CTE + """
SELECT ip, agent, session_number, ts, request FROM nonmonitor
WHERE ip IN (SELECT ip FROM sessions WHERE trap)"""

PROBE_SESSION_REQUESTS_SQL = "WITH " + SESSIONIZED_CTE + """,
probes AS (
  SELECT DISTINCT ip, agent, session_number FROM nonmonitor WHERE contains(request, 'aboutnic')
)
SELECT n.ip, n.agent, n.session_number, n.ts, n.request FROM nonmonitor n
JOIN probes p ON n.ip = p.ip AND n.agent IS NOT DISTINCT FROM p.agent AND n.session_number = p.session_number"""

CANDIDATE_SESSIONS_SQL = "WITH " + SESSIONS_CTE + """
SELECT ip, agent, session_number, hits, blank_hits, first_referer, robots, trap FROM candidates"""

POSSIBLE_CRAWLERS_SQL = "WITH " + SESSIONS_CTE + """
SELECT ip, agent, session_number, hits, first_referer FROM candidates"""

POSSIBLE_CRAWLER_IPS_SQL = "WITH " + SESSIONS_CTE + """
SELECT ip, agent, session_number, hits, first_referer FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY agent NULLS FIRST, session_number) AS rn
  FROM candidates) WHERE rn = 1"""

MULTI_AGENT_IPS_SQL = "WITH " + SESSIONS_CTE + """
SELECT ip, count(DISTINCT agent) AS agent_count FROM candidates GROUP BY ip
HAVING count(DISTINCT agent) >= 2"""

MULTI_AGENT_SESSIONS_SQL = "WITH " + SESSIONS_CTE + """,
m AS (SELECT ip, count(DISTINCT agent) AS agent_count FROM candidates GROUP BY ip
      HAVING count(DISTINCT agent) >= 2)
SELECT c.ip, c.agent, c.session_number, m.agent_count FROM candidates c JOIN m ON c.ip = m.ip"""

BLANK_AGENT_SESSIONS_SQL = "WITH " + SESSIONS_CTE + """
SELECT ip, agent, session_number FROM candidates WHERE agent = '-'"""

CANDIDATE_IP_SLICE_SQL = "WITH " + SESSIONS_CTE + """,
per_ip AS (SELECT ip, count(DISTINCT agent) AS agent_count FROM candidates GROUP BY ip),
numbered AS (SELECT ip, CAST(row_number() OVER (ORDER BY ip) AS BIGINT) AS position, agent_count FROM per_ip)
SELECT ip, position, agent_count FROM numbered WHERE position BETWEEN 51 AND 80"""

WITH_OWNER_SQL = "WITH " + LABELLED_CTE + """
SELECT ip, agent, session_number, as_name, resolved FROM labelled"""

KNOWN_CRAWLERS_SQL = "WITH " + LABELLED_CTE + """
SELECT ip, agent, session_number, as_name, hits FROM labelled WHERE label = 'known'"""

NOT_KNOWN_CRAWLERS_SQL = "WITH " + LABELLED_CTE + """
SELECT ip, agent, session_number, as_name, hits FROM labelled WHERE label IN ('suspicious', 'other')"""

UNRESOLVED_IPS_SQL = "WITH " + LABELLED_CTE + """
SELECT ip, count(*) AS sessions, CAST(sum(hits) AS BIGINT) AS hits FROM labelled
WHERE label = 'unresolved' GROUP BY ip"""

FAKE_AGENT_SESSIONS_SQL = "WITH " + LABELLED_CTE + """
SELECT ip, agent, session_number, as_name FROM labelled
WHERE label IN ('suspicious', 'other') AND list_contains(reasons, 'fake_agent')"""

PRINTED_IMPOSTORS_SQL = "WITH " + LABELLED_CTE + """
SELECT ip, agent, session_number, as_name, blank_hits, first_referer FROM labelled
WHERE label IN ('suspicious', 'other') AND list_contains(reasons, 'fake_agent') AND blank_hits > 50"""

DNSBL_HITS_SQL = "WITH " + LABELLED_CTE + """
SELECT DISTINCT regexp_replace(lower(trim(zone)), '\\.$', '') AS zone, ip FROM listings
WHERE regexp_replace(lower(trim(zone)), '\\.$', '') IN ('cbl.dnsbl.example', 'zen.dnsbl.example')
  AND ip IN (SELECT ip FROM labelled WHERE label IN ('suspicious', 'other'))"""

ZONES_PER_IP_SQL = "WITH hits AS (" + DNSBL_HITS_SQL + """)
SELECT ip, array_to_string(list_sort(list(DISTINCT zone)), ', ') AS zones FROM hits GROUP BY ip"""

BLOCKLISTED_SESSIONS_SQL = "WITH " + LABELLED_CTE + """
SELECT ip, agent, session_number FROM labelled
WHERE label IN ('suspicious', 'other') AND list_contains(reasons, 'blocklisted')"""

BLOCKLISTED_CRAWLERS_SQL = "WITH " + LABELLED_CTE + """,
rep AS (
  SELECT ip, agent, as_name, row_number() OVER (PARTITION BY ip ORDER BY agent NULLS FIRST, session_number) AS rn
  FROM labelled WHERE label IN ('suspicious', 'other') AND list_contains(reasons, 'blocklisted')
),
z AS (
  SELECT ip, array_to_string(list_sort(list(DISTINCT regexp_replace(lower(trim(zone)), '\\.$', ''))), ', ') AS zones
  FROM listings WHERE regexp_replace(lower(trim(zone)), '\\.$', '') IN ('cbl.dnsbl.example', 'zen.dnsbl.example')
  GROUP BY ip
)
SELECT rep.ip, rep.agent, rep.as_name, z.zones FROM rep JOIN z ON rep.ip = z.ip WHERE rn = 1"""

THREAT_LISTED_SQL = "WITH " + LABELLED_CTE + """,
score AS (SELECT ip, max(threat_score) AS threat_score FROM threats GROUP BY ip),
rep AS (
  SELECT ip, agent, as_name, row_number() OVER (PARTITION BY ip ORDER BY agent NULLS FIRST, session_number) AS rn
  FROM labelled WHERE label IN ('suspicious', 'other')
)
SELECT rep.ip, rep.agent, rep.as_name, CAST(score.threat_score AS INTEGER) AS threat_score
FROM rep JOIN score ON rep.ip = score.ip WHERE rn = 1 AND score.threat_score > 50"""

SUSPICIOUS_CRAWLERS_SQL = "WITH " + LABELLED_CTE + """
SELECT ip, agent, session_number, as_name, reasons FROM labelled WHERE label = 'suspicious'"""

OTHER_CRAWLERS_SQL = "WITH " + LABELLED_CTE + """
SELECT ip, agent, session_number, as_name FROM labelled WHERE label = 'other'"""

CLASSIFY_REQUESTS_SQL = "WITH " + LABELLED_CTE + """
SELECT ip, agent, session_number, hits, blank_hits, as_name, label, reasons FROM labelled"""

SESSION_SUMMARY_SQL = "WITH " + LABELLED_CTE + """,
metrics AS (
  SELECT 'all' AS metric, (SELECT count(*) FROM (SELECT DISTINCT ip, agent, session_number FROM sessionized)) AS sessions
  UNION ALL SELECT 'robots', (SELECT count(*) FROM sessions WHERE robots)
  UNION ALL SELECT 'trap', (SELECT count(*) FROM sessions WHERE trap)
  UNION ALL SELECT 'candidate', (SELECT count(*) FROM candidates)
  UNION ALL SELECT 'known', (SELECT count(*) FROM labelled WHERE label = 'known')
  UNION ALL SELECT 'suspicious', (SELECT count(*) FROM labelled WHERE label = 'suspicious')
  UNION ALL SELECT 'other', (SELECT count(*) FROM labelled WHERE label = 'other')
  UNION ALL SELECT 'unresolved', (SELECT count(*) FROM labelled WHERE label = 'unresolved')
)
SELECT metric, CAST(sessions AS BIGINT) AS sessions FROM metrics"""

DAILY_LABEL_TRAFFIC_SQL = "WITH " + LABELLED_CTE + """
SELECT CAST(start_ts AS DATE) AS day, label, count(*) AS sessions, CAST(sum(hits) AS BIGINT) AS hits
FROM labelled GROUP BY 1, 2"""

STATUS_MIX_BY_LABEL_SQL = "WITH " + LABELLED_CTE + """
SELECT l.label,
  CASE WHEN n.status >= 200 AND n.status < 600 THEN CAST(n.status // 100 AS VARCHAR) || 'xx' ELSE 'other' END AS status_class,
  count(*) AS hits
FROM nonmonitor n JOIN labelled l
  ON n.ip = l.ip AND n.agent IS NOT DISTINCT FROM l.agent AND n.session_number = l.session_number
GROUP BY 1, 2"""

# Prefix resolution -----------------------------------------------------------------

_IPV4 = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"
_CIDR = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})/([0-9]{1,2})$"

RESOLVED_CTE = f"""
addr AS (
  SELECT ip, CAST(split_part(ip, '.', 1) AS BIGINT) AS a, CAST(split_part(ip, '.', 2) AS BIGINT) AS b,
         CAST(split_part(ip, '.', 3) AS BIGINT) AS c, CAST(split_part(ip, '.', 4) AS BIGINT) AS d
  FROM (SELECT DISTINCT ip FROM requests WHERE regexp_matches(ip, '{_IPV4}'))
),
addr_ok AS (
  SELECT ip, a * 16777216 + b * 65536 + c * 256 + d AS n FROM addr
  WHERE a <= 255 AND b <= 255 AND c <= 255 AND d <= 255
),
pfx AS (
  SELECT trim(cidr) AS cidr, asn, as_name, cc,
    regexp_extract(trim(cidr), '{_CIDR}', ['a','b','c','d','len']) AS g
  FROM prefixes WHERE regexp_matches(trim(cidr), '{_CIDR}')
),
pfx_ok AS (
  SELECT cidr, asn, as_name, cc, TRY_CAST(g.len AS INTEGER) AS len,
    (TRY_CAST(g.a AS BIGINT) * 16777216 + TRY_CAST(g.b AS BIGINT) * 65536 + TRY_CAST(g.c AS BIGINT) * 256 + TRY_CAST(g.d AS BIGINT)) AS n
  FROM pfx
  WHERE TRY_CAST(g.a AS INT) <= 255 AND TRY_CAST(g.b AS INT) <= 255 AND TRY_CAST(g.c AS INT) <= 255
    AND TRY_CAST(g.d AS INT) <= 255 AND TRY_CAST(g.len AS INT) <= 32
),
covering AS (
  SELECT a.ip, p.* FROM addr_ok a JOIN pfx_ok p
    ON (a.n // CAST(pow(2, 32 - p.len) AS BIGINT)) = (p.n // CAST(pow(2, 32 - p.len) AS BIGINT))
),
resolved AS (
  SELECT ip, cidr, CAST(len AS INTEGER) AS prefix_len, asn, as_name, cc FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY len DESC, asn NULLS LAST, as_name NULLS LAST,
      cc NULLS LAST, cidr) AS rn FROM covering) WHERE rn = 1
)"""

RESOLVE_OWNERS_SQL = "WITH " + RESOLVED_CTE + " SELECT * FROM resolved"

AS_TRAFFIC_SQL = "WITH " + RESOLVED_CTE + """
SELECT CAST(r.ts AS DATE) AS day, o.asn, o.as_name, count(*) AS hits, count(DISTINCT r.ip) AS ips
FROM requests r LEFT JOIN resolved o ON r.ip = o.ip GROUP BY 1, 2, 3"""

COUNTRY_CANDIDATES_SQL = "WITH " + SESSIONS_CTE + "," + RESOLVED_CTE + """
SELECT upper(trim(o.cc)) AS cc, count(*) AS sessions, count(DISTINCT c.ip) AS ips
FROM candidates c LEFT JOIN resolved o ON c.ip = o.ip GROUP BY 1"""

DNSBL_QUERY_NAMES_SQL = f"""
WITH ips AS (
  SELECT DISTINCT ip FROM requests WHERE regexp_matches(ip, '{_IPV4}')
    AND CAST(split_part(ip, '.', 1) AS INT) <= 255 AND CAST(split_part(ip, '.', 2) AS INT) <= 255
    AND CAST(split_part(ip, '.', 3) AS INT) <= 255 AND CAST(split_part(ip, '.', 4) AS INT) <= 255
), zones AS (SELECT unnest(['cbl.dnsbl.example', 'zen.dnsbl.example']) AS zone)
SELECT ip, zone, split_part(ip, '.', 4) || '.' || split_part(ip, '.', 3) || '.' || split_part(ip, '.', 2)
  || '.' || split_part(ip, '.', 1) || '.' || zone AS query_name
FROM ips, zones"""

# Table checks ----------------------------------------------------------------------

PREFIX_VALIDATION_SQL = f"""
WITH t AS (
  SELECT cidr, count(*) AS rows, count(DISTINCT (asn, as_name, cc)) AS owners FROM prefixes GROUP BY cidr
), p AS (
  SELECT *, regexp_extract(trim(cidr), '{_CIDR}', ['a','b','c','d','len']) AS g,
    regexp_matches(trim(cidr), '{_CIDR}') AS shaped FROM t
), q AS (
  SELECT *, CASE WHEN shaped THEN TRY_CAST(g.a AS BIGINT) * 16777216 + TRY_CAST(g.b AS BIGINT) * 65536
      + TRY_CAST(g.c AS BIGINT) * 256 + TRY_CAST(g.d AS BIGINT) END AS n,
    CASE WHEN shaped THEN TRY_CAST(g.len AS INT) END AS len,
    shaped AND TRY_CAST(g.a AS INT) <= 255 AND TRY_CAST(g.b AS INT) <= 255 AND TRY_CAST(g.c AS INT) <= 255
      AND TRY_CAST(g.d AS INT) <= 255 AND TRY_CAST(g.len AS INT) <= 32 AS ok
  FROM p
)
SELECT cidr,
  CASE WHEN contains(cidr, ':') THEN 'ipv6' WHEN NOT coalesce(ok, false) THEN 'invalid'
       WHEN n % CAST(pow(2, 32 - len) AS BIGINT) = 0 THEN 'valid' ELSE 'host_bits' END AS status,
  rows, owners
FROM q"""

OWNER_CONFLICTS_SQL = """
SELECT ip, count(*) AS records, list_sort(list(DISTINCT as_name) FILTER (WHERE as_name IS NOT NULL)) AS names
FROM owners GROUP BY ip HAVING count(DISTINCT (asn, as_name, cc)) > 1"""

LISTING_ZONE_COUNTS_SQL = """
SELECT regexp_replace(lower(trim(zone)), '\\.$', '') AS zone, count(*) AS rows, count(DISTINCT ip) AS ips,
  count(DISTINCT zone) AS spellings
FROM listings GROUP BY 1"""

DUPLICATE_DELIVERIES_SQL = """
SELECT ip, ident, remote_user, ts, utc_offset, request, status, bytes, referer, agent, received_at,
  count(*) AS copies
FROM requests GROUP BY ALL HAVING count(*) > 1"""

# Profiles --------------------------------------------------------------------------

SESSION_PROFILES_SQL = "WITH " + SESSIONIZED_CTE + """
SELECT ip, agent, session_number, CAST(date_diff('second', min(ts), max(ts)) AS BIGINT) AS duration_s,
  count(*) AS hits, count(DISTINCT request) AS distinct_requests,
  count(*) FILTER (WHERE status >= 400) AS error_hits, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM nonmonitor GROUP BY ip, agent, session_number"""

SESSION_GAP_HISTOGRAM_SQL = """
WITH r AS (
  SELECT * FROM requests WHERE NOT coalesce(regexp_matches(agent, 'pingdom|panopta|nagios'), false)
), g AS (
  SELECT floor((epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY ip, agent ORDER BY ts)) / 1000000) AS s FROM r
), b AS (
  SELECT CASE WHEN s = 0 THEN '0' WHEN s < 10 THEN '1-9' WHEN s < 60 THEN '10-59' WHEN s < 300 THEN '60-299'
    WHEN s < 1800 THEN '300-1799' WHEN s = 1800 THEN '1800' WHEN s < 3600 THEN '1801-3599' ELSE '3600+' END AS bucket
  FROM g WHERE s IS NOT NULL
), names AS (
  SELECT unnest(['0', '1-9', '10-59', '60-299', '300-1799', '1800', '1801-3599', '3600+']) AS bucket
)
SELECT n.bucket, CAST(count(b.bucket) AS BIGINT) AS gaps FROM names n LEFT JOIN b ON n.bucket = b.bucket
GROUP BY n.bucket"""

UTC_SESSIONS_SQL = """
WITH u AS (
  SELECT *, ts - (CASE WHEN substr(utc_offset, 1, 1) = '-' THEN -1 ELSE 1 END)
      * (CAST(substr(utc_offset, 2, 2) AS INT) * 60 + CAST(substr(utc_offset, 4, 2) AS INT)) * INTERVAL 1 MINUTE AS utc_ts
  FROM requests WHERE regexp_matches(utc_offset, '^[+-][0-9]{4}$')
), g AS (
  SELECT *, epoch_us(utc_ts) - lag(epoch_us(utc_ts)) OVER (PARTITION BY ip, agent ORDER BY utc_ts) AS gap_us FROM u
), s AS (
  SELECT *, CAST(sum(CASE WHEN gap_us > 1800000000 THEN 1 ELSE 0 END) OVER (
    PARTITION BY ip, agent ORDER BY utc_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_number
  FROM g
)
SELECT ip, agent, session_number, min(utc_ts) AS start_utc, max(utc_ts) AS end_utc, count(*) AS hits
FROM s WHERE NOT coalesce(regexp_matches(agent, 'pingdom|panopta|nagios'), false)
GROUP BY ip, agent, session_number"""

REFERER_HOSTS_SQL = """
WITH k AS (
  SELECT ip, CASE WHEN referer IS NULL THEN 'missing' WHEN referer = '-' THEN 'blank' ELSE 'url' END AS kind,
    CASE WHEN referer IS NOT NULL AND referer <> '-' AND contains(referer, '://')
      THEN lower(regexp_extract(referer, '://([^/?#:]*)', 1)) END AS host
  FROM requests
)
SELECT kind, host, count(*) AS hits, count(DISTINCT ip) AS ips FROM k GROUP BY kind, host"""

ROBOTS_FETCH_VARIANTS_SQL = """
SELECT request, count(*) AS hits, count(DISTINCT ip) AS ips, request = 'GET /robots.txt HTTP/1.1' AS exact
FROM requests WHERE split_part(string_split(request, ' ')[2], '?', 1) = '/robots.txt'
  AND len(string_split(request, ' ')) >= 2
GROUP BY request"""

AGENT_ROTATION_ALL_TRAFFIC_SQL = """
SELECT ip, count(DISTINCT agent) AS agents, count(*) AS hits FROM requests
WHERE NOT coalesce(regexp_matches(agent, 'pingdom|panopta|nagios'), false)
GROUP BY ip HAVING count(DISTINCT agent) >= 2"""

CRAWLER_REVISITS_SQL = "WITH " + SESSIONS_CTE + """
SELECT ip, agent, count(*) AS sessions, min(start_ts) AS first_start, max(start_ts) AS last_start,
  CASE WHEN count(*) > 1 THEN (epoch_us(max(start_ts)) - epoch_us(min(start_ts))) / 1000000.0 / (count(*) - 1) END AS mean_gap_s
FROM candidates GROUP BY ip, agent"""

NEW_CANDIDATE_IPS_DAILY_SQL = "WITH " + SESSIONS_CTE + """,
f AS (SELECT ip, CAST(min(start_ts) AS DATE) AS day FROM candidates GROUP BY ip),
d AS (SELECT day, count(*) AS new_ips FROM f GROUP BY day)
SELECT day, new_ips, CAST(sum(new_ips) OVER (ORDER BY day) AS BIGINT) AS total_ips FROM d"""

TOP_CANDIDATE_AGENTS_SQL = "WITH " + SESSIONS_CTE + """,
a AS (SELECT agent, count(*) AS sessions, count(DISTINCT ip) AS ips FROM candidates WHERE agent IS NOT NULL GROUP BY agent),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY sessions DESC, agent) AS INTEGER) AS rank FROM a)
SELECT agent, sessions, ips, rank FROM r WHERE rank <= 20"""

CRAWLER_ADDRESS_PROFILE_SQL = "WITH " + LABELLED_CTE + """,
z AS (
  SELECT ip, array_to_string(list_sort(list(DISTINCT regexp_replace(lower(trim(zone)), '\\.$', ''))), ', ') AS zones
  FROM listings WHERE regexp_replace(lower(trim(zone)), '\\.$', '') IN ('cbl.dnsbl.example', 'zen.dnsbl.example')
  GROUP BY ip
),
t AS (SELECT ip, max(threat_score) AS threat_score FROM threats GROUP BY ip),
p AS (
  SELECT ip, count(*) AS sessions, CAST(sum(hits) AS BIGINT) AS hits, count(DISTINCT agent) AS agents,
    list_sort(list(DISTINCT label)) AS labels, min(as_name) AS as_name,
    min(start_ts) AS first_start, max(end_ts) AS last_end
  FROM labelled GROUP BY ip
)
SELECT p.ip, sessions, hits, agents, labels, as_name, z.zones, CAST(t.threat_score AS INTEGER) AS threat_score,
  first_start, last_end
FROM p LEFT JOIN z ON p.ip = z.ip LEFT JOIN t ON p.ip = t.ip"""

THRESHOLD_CURVE_SQL = "WITH " + SESSIONS_CTE + """,
m AS (
  SELECT 'hits' AS measure, hits AS v, robots OR trap AS sure FROM sessions
  UNION ALL SELECT 'blank_hits', blank_hits, robots OR trap FROM sessions
),
t AS (SELECT DISTINCT measure, v AS threshold FROM m UNION SELECT 'hits', 50 UNION SELECT 'blank_hits', 50),
c AS (
  SELECT t.measure, threshold, count(m.v) AS flagged, count(*) FILTER (WHERE m.sure) AS confirmed
  FROM t LEFT JOIN m ON m.measure = t.measure AND m.v > threshold GROUP BY ALL
)
SELECT measure, threshold, flagged, confirmed, confirmed / nullif(flagged, 0),
  confirmed / nullif((SELECT count(*) FROM sessions WHERE robots OR trap), 0)
FROM c"""

# Requests with their UTC time, those without a proper offset left out.
UTC_TIME = """SELECT * REPLACE (ts - CAST(utc_offset[1] || '1' AS INTEGER) *
    to_minutes(60 * CAST(utc_offset[2:3] AS INTEGER) + CAST(utc_offset[4:5] AS INTEGER)) AS ts)
  FROM {} WHERE regexp_full_match(utc_offset, '[+-][0-9]{{4}}')"""

UNLISTED_MONITORS_SQL = "WITH " + SESSIONS_CTE + f""",
utc AS ({UTC_TIME.format("requests")}),
times AS (
  SELECT DISTINCT ip, agent, ts FROM utc WHERE agent IS NOT NULL AND NOT regexp_matches(agent, 'pingdom|panopta|nagios')
),
gaps AS (SELECT ip, agent, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY ip, agent ORDER BY ts) AS gap FROM times),
periods AS (
  SELECT ip, agent, count(*) AS polls, list_sort(list(gap) FILTER (WHERE gap IS NOT NULL)) AS g FROM gaps GROUP BY ip, agent
  HAVING count(*) >= 20
),
steady AS (
  SELECT ip, agent, polls, g[(len(g) + 1) // 2] AS period,
    len(list_filter(g, lambda x: 10 * abs(x - g[(len(g) + 1) // 2]) <= g[(len(g) + 1) // 2])) / len(g) AS regular_share
  FROM periods
)
SELECT ip, agent, polls, period / 1e6, regular_share,
  (SELECT count(*) FROM candidates c WHERE c.ip = s.ip AND c.agent = s.agent)
FROM steady s WHERE regular_share >= 0.8"""

_OCTETS = "regexp_full_match(ip, '[0-9]{1,3}(\\.[0-9]{1,3}){3}') AND list_max(CAST(string_split(ip, '.') AS INTEGER[])) <= 255"

# Tries every length from /24 on for every suspicious address.
DENY_LIST_SQL = "WITH " + LABELLED_CTE + f""",
bad AS (SELECT ip, sum(hits) AS hits FROM labelled WHERE label = 'suspicious' GROUP BY ip),
texts AS (
  SELECT r.ip, CASE WHEN {_OCTETS.replace("ip", "r.ip")} THEN CAST(string_split(r.ip, '.') AS BIGINT[]) END AS o,
    count(*) AS hits, any_value(b.hits) AS bad
  FROM requests r LEFT JOIN bad b ON r.ip = b.ip GROUP BY r.ip
),
addresses AS (
  SELECT o, CASE WHEN o IS NULL THEN ip END AS other, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS n, sum(hits) AS hits, sum(bad) AS bad
  FROM texts GROUP BY ALL
),
lengths AS (
  SELECT a.n, min(len) AS len FROM addresses a, range(24, 33) t(len)
  WHERE a.bad IS NOT NULL AND a.n IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM addresses r WHERE r.bad IS NULL AND r.n >> (32 - len) = a.n >> (32 - len))
  GROUP BY a.n
),
blocks AS (
  SELECT coalesce(other, concat(o[1], '.', o[2], '.', o[3], '.', (o[4] >> (32 - len)) << (32 - len), '/', len)) AS cidr, hits, bad
  FROM addresses LEFT JOIN lengths USING (n) WHERE bad IS NOT NULL
)
SELECT cidr, count(*), CAST(sum(bad) AS BIGINT), CAST(sum(hits - bad) AS BIGINT) FROM blocks GROUP BY cidr"""


def _line(*columns: str, sep: str = ",", quote_all: bool = False) -> str:
    """SQL for one report line."""

    def field(c: str) -> str:
        text = f"CAST({c} AS VARCHAR)"
        special = "true" if quote_all else f"""({text} = '' OR regexp_matches({text}, '[{sep}"\r\n]'))"""
        return f"""CASE WHEN {c} IS NULL THEN '' WHEN {special} THEN '"' || replace({text}, '"', '""') || '"' ELSE {text} END"""

    return f" || '{sep}' || ".join(map(field, columns))


_FIRST_OF_IP = "QUALIFY row_number() OVER (PARTITION BY ip ORDER BY agent NULLS FIRST, session_number) = 1"

CRAWLER_REPORTS_CONTENT_SQL = "WITH " + LABELLED_CTE + f""",
ids AS ({NUMBER_SESSIONS_SQL}),
s AS (
  SELECT s.*, i.session_id FROM sessions s JOIN ids i
  ON s.ip = i.ip AND s.agent IS NOT DISTINCT FROM i.agent AND s.session_number = i.session_number
),
l AS (
  SELECT l.*, i.session_id FROM labelled l JOIN ids i
  ON l.ip = i.ip AND l.agent IS NOT DISTINCT FROM i.agent AND l.session_number = i.session_number
),
nk AS (SELECT * FROM l WHERE label IN ('suspicious', 'other')),
dnsbl AS ({DNSBL_HITS_SQL}),
threat AS ({THREAT_LISTED_SQL})
SELECT 'robots.txt Accessed', {_line("ip", "agent", "session_id")} FROM s WHERE robots
UNION ALL SELECT 'hiddenlinks Accessed', {_line("ip", "agent", "session_id")} FROM s WHERE trap
UNION ALL SELECT 'PossibleCrawlers', {_line("ip", "agent", "session_id", "hits", "first_referer")} FROM l
UNION ALL SELECT 'PossibleCrawlers2', {_line("ip", "agent", "session_id", "hits", "first_referer")} FROM (SELECT * FROM l {_FIRST_OF_IP})
UNION ALL SELECT 'whois', {_line("ip", "as_name")} FROM (SELECT DISTINCT ip, as_name FROM l WHERE resolved)
UNION ALL SELECT 'Known Crawlers', {_line("ip", "as_name", "agent", "session_id", "hits", "first_referer")} FROM l WHERE label = 'known'
UNION ALL SELECT 'Not Known Crawlers', {_line("ip", "as_name", "agent", "session_id", "hits", "first_referer", sep=" ")}
  FROM (SELECT * FROM nk {_FIRST_OF_IP})
UNION ALL SELECT 'blacklistIps', {_line("zone", "ip")} FROM dnsbl
UNION ALL SELECT 'honeypot', {_line("ip", quote_all=True)} FROM threat
UNION ALL SELECT 'Suspicious Crawlers', {_line("ip", "agent", "as_name", "session_id")} FROM l WHERE label = 'suspicious'
UNION ALL SELECT 'Other Crawlers', {_line("ip", "agent", "session_id")} FROM l WHERE label = 'other'"""

# One row for each network and hour, quiet hours included; levels follow one another hour by hour.
NETWORK_BURSTS_SQL = "WITH RECURSIVE " + RESOLVED_CTE + """,
hits AS (
  SELECT o.asn, o.as_name, epoch_us(r.ts) // 3600000000 AS hour, count(*) AS n
  FROM requests r LEFT JOIN resolved o ON r.ip = o.ip GROUP BY ALL
),
grid AS (
  SELECT dense_rank() OVER (ORDER BY asn, as_name) AS id, asn, as_name, hour
  FROM (SELECT DISTINCT asn, as_name FROM hits), (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM hits)
),
hourly AS (
  SELECT id, g.asn, g.as_name, g.hour, coalesce(n, 0) AS n,
    avg(coalesce(n, 0)) OVER (PARTITION BY id) AS m, stddev_pop(coalesce(n, 0)) OVER (PARTITION BY id) AS s
  FROM grid g LEFT JOIN hits h
  ON g.asn IS NOT DISTINCT FROM h.asn AND g.as_name IS NOT DISTINCT FROM h.as_name AND g.hour = h.hour
),
levels AS (
  SELECT id, hour, greatest(0, n - m - s / 2) AS level FROM hourly WHERE hour = (SELECT min(hour) FROM hits)
  UNION ALL
  SELECT h.id, h.hour, greatest(0, l.level + h.n - h.m - h.s / 2) FROM levels l JOIN hourly h ON h.id = l.id AND h.hour = l.hour + 1
),
runs AS (
  SELECT h.*, level, count(*) FILTER (WHERE level = 0) OVER (PARTITION BY h.id ORDER BY h.hour) AS run
  FROM hourly h JOIN levels l ON h.id = l.id AND h.hour = l.hour
),
bursts AS (
  SELECT id, run, min(hour) AS first, min(hour) FILTER (WHERE level > 5 * s) AS alarm, arg_max(hour, (level, -hour)) AS peak
  FROM runs WHERE level > 0 GROUP BY id, run
)
SELECT r.asn, r.as_name, make_timestamp(first * 3600000000), make_timestamp(alarm * 3600000000), make_timestamp(peak * 3600000000),
  CAST(sum(r.n) AS BIGINT), any_value(r.m)
FROM bursts b JOIN runs r ON b.id = r.id AND r.hour BETWEEN first AND peak
WHERE alarm IS NOT NULL GROUP BY r.asn, r.as_name, first, alarm, peak"""

UNLIKELY_WALKS_SQL = "WITH " + SESSIONS_CTE + r""",
placed AS (
  SELECT *, coalesce(regexp_extract(request, '^[^ ]* ([^ ?][^ ?/]*)', 1), '') AS section FROM nonmonitor
),
moves AS (
  SELECT ip, agent, session_number, section AS b,
    lag(section) OVER (PARTITION BY ip, agent, session_number ORDER BY ts, request NULLS FIRST) AS a
  FROM placed
),
judged AS (
  SELECT m.*, s.robots OR s.trap OR s.hits > 50 OR s.blank_hits > 50 AS is_candidate FROM moves m JOIN sessions s
  ON m.ip = s.ip AND m.agent IS NOT DISTINCT FROM s.agent AND m.session_number = s.session_number WHERE a IS NOT NULL
),
ways AS (SELECT a, b, count(*) AS n FROM judged WHERE NOT is_candidate GROUP BY a, b),
lefts AS (SELECT a, sum(n) AS n FROM ways GROUP BY a)
SELECT ip, agent, session_number, count(*),
  avg(-ln((coalesce(w.n, 0) + 1) / (coalesce(l.n, 0) + (SELECT count(DISTINCT section) FROM placed)))), any_value(is_candidate)
FROM judged j LEFT JOIN ways w ON j.a = w.a AND j.b = w.b LEFT JOIN lefts l ON j.a = l.a
GROUP BY ip, agent, session_number"""
