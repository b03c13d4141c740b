"""Reference SQL (DuckDB dialect) for the jobs over the log_lines table.

Requests are the parsed lines, owners the longest-prefix resolution of the
client addresses, and labels, reasons and session ids as for typed requests.
"""

from crawlwatch.operators import sql as S
from crawlwatch.sources import sql as LS

_PARSED_REQUESTS = """
  SELECT g.ip AS ip, ts, g.off AS utc_offset, g.request AS request, TRY_CAST(g.status AS INTEGER) AS status,
    g.referer AS referer, g.agent AS agent
  FROM parsed WHERE layout AND ts IS NOT NULL
"""

CRAWLER_CLASSIFICATION_SQL = (
    "WITH "
    + LS.PARSED_CTE
    + f""",
requests AS ({_PARSED_REQUESTS}),"""
    + S.RESOLVED_CTE
    + """,
owners AS (SELECT ip, asn, as_name, cc FROM resolved),"""
    + S.LABELLED_CTE
    + """,
ids AS (
  SELECT ip, agent, session_number,
    CAST(row_number() OVER (ORDER BY ip, agent NULLS FIRST, session_number) AS BIGINT) AS session_id
  FROM (SELECT DISTINCT ip, agent, session_number FROM sessionized)
)
SELECT l.ip, l.agent, l.session_number, l.hits, l.blank_hits, l.as_name, l.label, l.reasons, i.session_id
FROM labelled l JOIN ids i
  ON l.ip = i.ip AND l.agent IS NOT DISTINCT FROM i.agent AND l.session_number = i.session_number"""
)

VISITOR_TRAFFIC_SQL = "WITH " + LS.PARSED_CTE + f""",
requests AS ({_PARSED_REQUESTS}),""" + S.SESSIONS_CTE + r""",
views AS (
  SELECT CAST(n.ts AS DATE) AS day, string_split(string_split(n.request, ' ')[2], '?')[1] AS path, n.ip, n.agent, n.session_number
  FROM nonmonitor n JOIN sessions s
  ON n.ip = s.ip AND n.agent IS NOT DISTINCT FROM s.agent AND n.session_number = s.session_number
  WHERE NOT (s.robots OR s.trap OR s.hits > 50 OR s.blank_hits > 50)
    AND n.status IN (200, 304) AND regexp_full_match(n.request, 'GET [^ ]+ [^ ]+')
)
SELECT day, path, count(*), count(DISTINCT (ip, coalesce(agent, 'null'), agent IS NULL, session_number)), count(DISTINCT ip)
FROM views GROUP BY day, path"""

# Each site's table of requests takes the place of ``requests`` in a query of its own.
_SITE = "(WITH requests AS (" + S.UTC_TIME + ")," + S.SESSIONS_CTE + """
  SELECT ip, count(*) AS sessions, min(start_ts) AS first FROM candidates GROUP BY ip)"""

CROSS_SITE_CRAWLERS_SQL = "WITH " + LS.PARSED_CTE + f""",
log_requests AS ({_PARSED_REQUESTS}),
shipped AS (SELECT * FROM requests),
l AS {_SITE.format("log_requests")},
r AS {_SITE.format("shipped")}
SELECT ip, l.sessions, r.sessions, l.first, r.first, epoch(r.first) - epoch(l.first) FROM l JOIN r USING (ip)"""
