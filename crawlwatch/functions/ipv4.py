"""Dotted IPv4 text handled with built-in string and integer functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated runs of one to three decimal digits.
IPV4_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_octets(c: Column | str) -> Column:
    """Array of the four octets as integers, or null when the text is not IPv4."""
    s = _col(c)
    parts = F.split(s, r"\.")
    ints = F.transform(parts, lambda p: p.try_cast("int"))
    ok = s.rlike(IPV4_SHAPE) & F.forall(ints, lambda v: F.coalesce(v <= 255, F.lit(False)))
    return F.when(ok, ints)


def is_ipv4(c: Column | str) -> Column:
    return F.coalesce(ipv4_octets(c).isNotNull(), F.lit(False))


def ipv4_to_long(c: Column | str) -> Column:
    """Address as an unsigned 32-bit number in a bigint, null when not IPv4."""
    o = ipv4_octets(c)
    return (
        F.get(o, 0).cast("bigint") * 16777216
        + F.get(o, 1).cast("bigint") * 65536
        + F.get(o, 2).cast("bigint") * 256
        + F.get(o, 3).cast("bigint")
    )
