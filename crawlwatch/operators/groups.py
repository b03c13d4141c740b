"""Operator groups: candidate addresses linked by sharing a user agent.

Addresses and agents form a bipartite graph; its connected components are the
groups.  They settle in a logarithmic number of rounds, each checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlwatch.operators.components import connected_components
from crawlwatch.rules import DEFAULT_RULES, Rules
from crawlwatch.spark import cut_lineage


def agent_edges(candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (ip, agent) pairs of candidate sessions, without null, blank or empty agents."""
    return (
        candidates.filter(
            F.col("agent").isNotNull() & (F.col("agent") != F.lit(rules.blank)) & (F.col("agent") != F.lit(""))
        )
        .select("ip", "agent")
        .distinct()
    )


def connected_ips(edges: DataFrame) -> DataFrame:
    """(ip, group_ip) for every ip of ``edges``: group_ip is the smallest ip of its component.

    Each address of an agent is linked to the agent's smallest one, so a
    browser string shared by millions adds one link for each address.
    """
    edges = cut_lineage(edges)
    first = edges.groupBy("agent").agg(F.min("ip").alias("first_ip"))
    found = connected_components(edges.join(first, "agent"), "ip", "first_ip").select(F.col("node").alias("ip"), "component")
    return edges.select("ip").distinct().join(found, "ip", "left").select("ip", F.coalesce("component", "ip").alias("group_ip"))


def shared_agent_ip_groups(candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Candidate addresses in components of at least two, with the smallest ip and the size."""
    comp = connected_ips(agent_edges(candidates, rules))
    sizes = comp.groupBy("group_ip").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        comp.join(sizes, "group_ip")
        .filter(F.col("group_size") >= 2)
        .select("ip", "group_ip", "group_size")
    )
