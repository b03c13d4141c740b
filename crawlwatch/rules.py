"""Detection constants, gathered in one frozen dataclass.

Patterns are Java regular expressions matched anywhere in the value and
case-sensitively; a tuple of patterns means "any of them".
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Rules:
    # A request more than this many seconds after the previous one of the same
    # (ip, agent) opens a new session; exactly this gap stays in the session.
    session_gap_s: int = 1800
    # Uptime monitors, removed after sessionizing.
    monitor_agents: tuple[str, ...] = ("pingdom", "panopta", "nagios")
    # The exact request line that counts as a robots.txt fetch.
    robots_request: str = "GET /robots.txt HTTP/1.1"
    # Hidden trap links by type: 'link', the digit, any one character, 'html'.
    trap_types: tuple[tuple[int, str], ...] = (
        (1, "link1.html"),
        (2, "link2.html"),
        (3, "link3.html"),
    )
    # A request containing this makes a session a candidate.
    candidate_trap: str = "link1"
    # Trap type that makes a not-known session suspicious.
    suspicious_trap_type: int = 3
    # Candidate thresholds, both strict.
    max_hits: int = 50
    max_blank_hits: int = 50
    # The referer or agent value that means "blank".
    blank: str = "-"
    # Distinct candidate agents per address that make it multi-agent (>=).
    min_agents: int = 2
    # Probe path whose sessions are listed in full.
    probe_request: str = "aboutnic"
    # Network names of search engines and large hosts whose clients are known.
    known_owners: tuple[str, ...] = (
        "YANDEX",
        "MICROSOFT",
        "GOOGLE",
        "SOFTLAYER",
        "CNNIC-BAIDU",
        "CHINANET-IDC-BJ",
        "CHINA169",
    )
    # Agent substrings that claim to be a well-known crawler.
    claimed_agents: tuple[str, ...] = (
        "yandex",
        "msn",
        "google",
        "baidu",
        "pingdom",
        "Google",
        "ahrefs",
    )
    # DNS blocklist zones, compared after normalisation (trimmed, lower case,
    # one trailing dot removed).
    dnsbl_zones: tuple[str, ...] = ("cbl.abuseat.org", "zen.spamhaus.org")
    # Reputation score above which an address is reported (strict).
    max_threat_score: int = 50

    def with_zones(self, *zones: str) -> "Rules":
        return replace(self, dnsbl_zones=tuple(zones))


DEFAULT_RULES = Rules()

# Reasons a not-known session is suspicious, in the order they are reported.
REASONS = ("blank_agent", "blocklisted", "fake_agent", "multi_agent", "trap3")

# Labels, in the order they are tested.
LABELS = ("unresolved", "known", "suspicious", "other")
