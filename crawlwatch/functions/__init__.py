"""Column expressions shared by the operators (all built-in Spark functions)."""

from crawlwatch.functions.text import (
    contains_any,
    matches_any,
    normalise_zone,
    status_class,
    ntz_micros,
)
from crawlwatch.functions.ipv4 import ipv4_octets, ipv4_to_long, is_ipv4

__all__ = [
    "contains_any",
    "matches_any",
    "normalise_zone",
    "status_class",
    "ntz_micros",
    "ipv4_octets",
    "ipv4_to_long",
    "is_ipv4",
]
