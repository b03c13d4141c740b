"""Reference SQL for the streaming jobs, over the whole stored requests."""

LIVE_SESSIONS_CTE = """
kept AS (
  SELECT *, epoch_us(ts) AS us FROM requests
  WHERE regexp_full_match(utc_offset, '[+-][0-9]{4}')
    AND epoch_us(received_at) - epoch_us(ts)
      + (CASE WHEN utc_offset[1] = '-' THEN -60000000 ELSE 60000000 END)
      * (60 * CAST(utc_offset[2:3] AS BIGINT) + CAST(utc_offset[4:5] AS BIGINT)) <= 7200000000
    AND NOT coalesce(regexp_matches(agent, 'pingdom|panopta|nagios'), false)
),
opened AS (
  SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY ip, agent ORDER BY us) <= 1800000000 THEN 0 ELSE 1 END AS opens FROM kept
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY ip, agent ORDER BY us) AS number FROM opened
),
live AS (
  SELECT ip, agent, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hits,
    count(*) FILTER (referer = '-') AS blank_hits,
    coalesce(bool_or(request = 'GET /robots.txt HTTP/1.1'), false) AS robots,
    coalesce(bool_or(contains(request, 'link1')), false) AS trap
  FROM numbered GROUP BY ip, agent, number
)"""

STREAMING_SESSIONS_SQL = f"WITH {LIVE_SESSIONS_CTE} SELECT ip, agent, start_ts, end_ts, hits FROM live"

STREAMING_CANDIDATE_ALERTS_SQL = f"""WITH {LIVE_SESSIONS_CTE}
SELECT ip, agent, start_ts, hits, blank_hits, robots, trap FROM live
WHERE robots OR trap OR hits > 50 OR blank_hits > 50"""
