"""Network owners: who operates each client address.

Owner records come either from a bulk WHOIS export (``owners``: ip, asn,
as_name, cc) or are derived from a routing-prefix table by longest-prefix
match (:func:`resolve_owners`).  No network lookups are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlwatch.functions import ipv4_to_long, matches_any
from crawlwatch.functions.ipv4 import IPV4_SHAPE
from crawlwatch.operators.sessions import KEY
from crawlwatch.rules import DEFAULT_RULES, Rules

# A prefix text: dotted address, '/', length of one or two digits.
_CIDR = r"^([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})/([0-9]{1,2})\z"


def _network(addr: str, length: str) -> Column:
    # The address with the bits beyond the prefix length cleared.
    return F.expr(f"shiftleft(shiftright({addr}, 32 - {length}), 32 - {length})")


def owner_records(owners: DataFrame) -> DataFrame:
    """One row per ip of an owner table: the smallest non-null name, and ``resolved``.

    Repeated and conflicting records collapse to one row, so joins with it
    never repeat a session.
    """
    return owners.groupBy("ip").agg(
        F.min("as_name").alias("as_name"), F.lit(True).alias("resolved")
    )


def is_known(rules: Rules = DEFAULT_RULES) -> Column:
    """Network name on the allow-list of search engines and large hosts."""
    return matches_any("as_name", rules.known_owners)


def with_owner(candidates: DataFrame, owners: DataFrame) -> DataFrame:
    """Candidates with ``as_name`` and ``resolved`` (the address has an owner record)."""
    return candidates.join(owner_records(owners), "ip", "left").withColumn(
        "resolved", F.coalesce(F.col("resolved"), F.lit(False))
    )


def known_crawlers(owned: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Candidate sessions on an allow-listed network, whatever their agent."""
    return owned.filter(F.col("resolved") & is_known(rules)).select(*KEY, "as_name", "hits")


def not_known(owned: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Resolved candidates whose network is not on the allow-list (null names included)."""
    return owned.filter(F.col("resolved") & ~is_known(rules))


def not_known_crawlers(owned: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return not_known(owned, rules).select(*KEY, "as_name", "hits")


def unresolved_ips(owned: DataFrame) -> DataFrame:
    """Candidate addresses with no owner record: their candidate sessions and hits."""
    return (
        owned.filter(~F.col("resolved"))
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("hits").cast("bigint").alias("hits"))
    )


def valid_prefixes(prefixes: DataFrame) -> DataFrame:
    """IPv4 prefix rows with their network number and length; others are dropped.

    The network is the address with the bits beyond the length cleared.
    """
    text = F.trim(F.col("cidr"))
    addr = F.regexp_extract(text, _CIDR, 1)
    length = F.regexp_extract(text, _CIDR, 2).try_cast("int")
    p = prefixes.select(
        text.alias("cidr"),
        ipv4_to_long(F.when(text.rlike(_CIDR), addr)).alias("_addr"),
        F.when(text.rlike(_CIDR), length).alias("prefix_len"),
        "asn",
        "as_name",
        "cc",
    ).filter(F.col("_addr").isNotNull() & F.col("prefix_len").between(0, 32))
    return p.withColumn("network", _network("_addr", "prefix_len")).drop("_addr")


def resolve_owners(addresses: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Longest-prefix match of each distinct IPv4 address against routing prefixes.

    ``addresses`` needs an ``ip`` column.  Each address is masked once per
    prefix length present in the table and equi-joined on (length, network), so the plan is
    a hash join, never a range or nested-loop join; the prefix table is small
    next to the addresses and the planner can broadcast it by its size.  Among
    rows with the same network and length the smallest asn, then as_name, then
    cc wins, nulls last.
    """
    ips = (
        addresses.select("ip")
        .filter(F.col("ip").rlike(IPV4_SHAPE))
        .distinct()
        .withColumn("_addr", ipv4_to_long("ip"))
        .filter(F.col("_addr").isNotNull())
    )
    valid = valid_prefixes(prefixes)
    # The distinct prefix lengths present (at most 33 values), as a scalar
    # subquery: each address is masked only at lengths some prefix has.
    lengths = valid.select(F.array_sort(F.collect_set("prefix_len"))).scalar()
    masked = ips.select("ip", F.explode(lengths).alias("prefix_len"), "_addr").withColumn(
        "network", _network("_addr", "prefix_len")
    )
    matched = masked.join(valid, ["prefix_len", "network"], "inner")
    best = matched.groupBy("ip").agg(
        F.min(
            F.struct(
                (-F.col("prefix_len")).alias("_len"),
                F.col("asn").isNull().alias("_a"),
                F.col("asn").alias("asn"),
                F.col("as_name").isNull().alias("_b"),
                F.col("as_name").alias("as_name"),
                F.col("cc").isNull().alias("_c"),
                F.col("cc").alias("cc"),
                F.col("cidr").alias("cidr"),
                F.col("prefix_len").alias("prefix_len"),
            )
        ).alias("_w")
    )
    return best.select(
        "ip",
        F.col("_w.cidr").alias("cidr"),
        F.col("_w.prefix_len").cast("int").alias("prefix_len"),
        F.col("_w.asn").alias("asn"),
        F.col("_w.as_name").alias("as_name"),
        F.col("_w.cc").alias("cc"),
    )


def owner_table(resolved: DataFrame) -> DataFrame:
    """The owner-table columns (ip, asn, as_name, cc) of a prefix resolution."""
    return resolved.select("ip", "asn", "as_name", "cc")
