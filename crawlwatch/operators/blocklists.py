"""Blocklists and reputation: DNS blocklist listings and threat reports as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlwatch.functions import is_ipv4, normalise_zone
from crawlwatch.operators.sessions import KEY
from crawlwatch.operators.signals import first_per_key
from crawlwatch.rules import DEFAULT_RULES, Rules


def configured_zones(rules: Rules = DEFAULT_RULES) -> list[str]:
    return [z.strip().lower().removesuffix(".") for z in rules.dnsbl_zones]


def listed_pairs(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (zone, ip) listings in a configured zone, zone normalised."""
    return (
        listings.select(normalise_zone("zone").alias("zone"), "ip")
        .filter(F.col("zone").isin(configured_zones(rules)))
        .distinct()
    )


def listed_ips(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct addresses listed in any configured zone."""
    return listed_pairs(listings, rules).select("ip").distinct()


def dnsbl_query_names(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lookup names: each dotted IPv4 client address reversed, then '.', then each zone."""
    ips = requests.select("ip").filter(is_ipv4("ip")).distinct()
    zones = F.array(*[F.lit(z) for z in configured_zones(rules)])
    return ips.select("ip", F.explode(zones).alias("zone")).withColumn(
        "query_name",
        F.concat(F.array_join(F.reverse(F.split("ip", r"\.")), "."), F.lit("."), F.col("zone")),
    )


def dnsbl_hits(not_known: DataFrame, listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(zone, ip) pairs for not-known candidate addresses listed in a configured zone."""
    return listed_pairs(listings, rules).join(not_known.select("ip"), "ip", "left_semi").select(
        "zone", "ip"
    )


def zones_per_ip(hits: DataFrame) -> DataFrame:
    """Each listed address's zones in ascending order joined by ', '."""
    return hits.groupBy("ip").agg(
        F.array_join(F.array_sort(F.collect_set("zone")), ", ").alias("zones")
    )


def _representative(not_known: DataFrame) -> DataFrame:
    # The not-known session of an ip first by agent (null first), then session number.
    return first_per_key(
        not_known, ["ip"], [F.col("agent"), F.col("session_number")], ["agent", "as_name"]
    )


def blocklisted_crawlers(not_known: DataFrame, hits: DataFrame) -> DataFrame:
    """One row per listed not-known address: representative agent, network name, zones."""
    listed = not_known.join(hits.select("ip").distinct(), "ip", "left_semi")
    return _representative(listed).join(zones_per_ip(hits), "ip", "inner").select(
        "ip", "agent", "as_name", "zones"
    )


def blocklisted_sessions(not_known: DataFrame, hits: DataFrame) -> DataFrame:
    """Every not-known candidate session of a listed address."""
    return not_known.join(hits.select("ip").distinct(), "ip", "left_semi").select(*KEY)


def threat_scores(threats: DataFrame) -> DataFrame:
    """Largest non-null reputation score per address."""
    return threats.groupBy("ip").agg(F.max("threat_score").alias("threat_score"))


def threat_listed(not_known: DataFrame, threats: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report of not-known addresses scoring over ``max_threat_score``; never changes a label."""
    bad = threat_scores(threats).filter(F.col("threat_score") > rules.max_threat_score)
    rep = _representative(not_known.join(bad, "ip", "left_semi"))
    return rep.join(bad, "ip", "inner").select(
        "ip", "agent", "as_name", F.col("threat_score").cast("int").alias("threat_score")
    )
