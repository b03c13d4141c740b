"""Reference SQL (DuckDB dialect) for parsing the log_lines table."""

_Q = r'"((?:[^"\\]|\\.)*)"'
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_LAYOUT = (
    r"^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2})/(" + _MONTHS + r")/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\] "
    + _Q + r" ([0-9]{3}) ([0-9]+|-) " + _Q + " " + _Q + "$"
)

PARSED_CTE = f"""
trimmed AS (
  SELECT file_name, line_no, value, regexp_replace(value, '[ \\t\\r]+$', '') AS v
  FROM log_lines WHERE suffix(file_name, '.log')
),
fields AS (
  SELECT *, regexp_matches(v, '{_LAYOUT}') AS layout,
    regexp_extract(v, '{_LAYOUT}',
      ['ip','ident','remote_user','dd','mon','yyyy','hh','mi','ss','off','request','status','bytes','referer','agent']) AS g
  FROM trimmed
),
parsed AS (
  SELECT *, CASE WHEN layout AND TRY_CAST(g.ss AS INTEGER) < 60 THEN
      try_strptime(g.dd || '/' || g.mon || '/' || g.yyyy || ' ' || g.hh || ':' || g.mi || ':' || g.ss, '%d/%b/%Y %H:%M:%S')
    END AS ts
  FROM fields
)"""

PARSE_ACCESS_LOG_SQL = "WITH " + PARSED_CTE + """
SELECT file_name, line_no, g.ip, g.ident, g.remote_user, CAST(ts AS TIMESTAMP) AS ts, g.off AS utc_offset,
  g.request, TRY_CAST(g.status AS INTEGER) AS status,
  CASE WHEN g.bytes = '-' THEN NULL ELSE TRY_CAST(g.bytes AS BIGINT) END AS bytes,
  g.referer, g.agent
FROM parsed WHERE layout AND ts IS NOT NULL"""

REJECTED_LINES_SQL = "WITH " + PARSED_CTE + """
SELECT file_name, line_no, value, CASE WHEN layout THEN 'time' ELSE 'format' END AS reason
FROM parsed WHERE NOT (layout AND ts IS NOT NULL)"""

_FIRST_TIME = r"^[^\[]*\[([0-9]{2})/(" + _MONTHS + r")/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\]"

LOG_TIME_SQL = f"""
WITH t AS (
  SELECT file_name, line_no,
    regexp_extract(value, '{_FIRST_TIME}', ['dd','mon','yyyy','hh','mi','ss','off']) AS g
  FROM log_lines WHERE suffix(file_name, '.log') AND regexp_matches(value, '{_FIRST_TIME}')
)
SELECT file_name, line_no,
  CASE WHEN TRY_CAST(g.ss AS INTEGER) < 60 THEN CAST(try_strptime(g.dd || '/' || g.mon || '/' || g.yyyy || ' ' || g.hh || ':' || g.mi || ':' || g.ss, '%d/%b/%Y %H:%M:%S') AS TIMESTAMP) END AS ts,
  g.off AS utc_offset
FROM t"""

LATE_LOG_LINES_SQL = "WITH p AS (" + PARSE_ACCESS_LOG_SQL + """),
w AS (
  SELECT file_name, line_no, ts,
    max(ts) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM p
)
SELECT file_name, line_no, ts, CAST(floor(epoch(prev_max) - epoch(ts)) AS BIGINT) AS lag_s
FROM w WHERE ts < prev_max"""
