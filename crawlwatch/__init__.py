"""crawlwatch: find and classify automated clients in web-server access logs with Spark.

The library is a set of DataFrame-to-DataFrame functions.  Logs are parsed into
typed requests, requests are grouped into sessions per (ip, agent), sessions are
flagged by behaviour (robots.txt fetches, hidden trap links, request volume), and
the flagged sessions are labelled known, suspicious, other or unresolved by joining
them to network-ownership and blocklist tables.  Every constant lives in
:class:`crawlwatch.rules.Rules`.
"""

from crawlwatch.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
