"""Labels: known, suspicious, other or unresolved, with the reasons.

The label of a candidate session is tested in this order:

* ``unresolved``: its address has no owner record;
* ``known``: its network name is on the allow-list;
* ``suspicious``: at least one reason applies;
* ``other``: none does.

Reasons apply to not-known sessions only: ``blank_agent`` (agent '-'),
``blocklisted`` (address listed in a configured zone), ``fake_agent`` (agent
claims a well-known crawler from a network not on the allow-list),
``multi_agent`` (address has several distinct agents among all candidates) and
``trap3`` (fetched the type-3 hidden link).  Everything is one plan of left
joins on ``ip`` and a projection; no key list is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlwatch.functions import matches_any
from crawlwatch.operators.blocklists import listed_ips
from crawlwatch.operators.owners import is_known, with_owner
from crawlwatch.operators.sessions import KEY
from crawlwatch.operators.signals import multi_agent_ips
from crawlwatch.rules import DEFAULT_RULES, REASONS, Rules


def is_claimed_agent(rules: Rules = DEFAULT_RULES):
    return matches_any("agent", rules.claimed_agents)


def label_sessions(candidates: DataFrame, owners: DataFrame, listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Candidate table (all session columns) plus as_name, resolved, agent_count, reasons, label."""
    owned = with_owner(candidates, owners)
    listed = listed_ips(listings, rules).withColumn("_listed", F.lit(True))
    multi = multi_agent_ips(candidates, rules)
    df = owned.join(listed, "ip", "left").join(multi, "ip", "left")
    flags = {
        "blank_agent": F.coalesce(F.col("agent") == F.lit(rules.blank), F.lit(False)),
        "blocklisted": F.coalesce(F.col("_listed"), F.lit(False)),
        "fake_agent": is_claimed_agent(rules),
        "multi_agent": F.col("agent_count").isNotNull(),
        "trap3": F.coalesce(F.col(f"trap{rules.suspicious_trap_type}"), F.lit(False)),
    }
    found = F.filter(
        F.array(*[F.when(flags[r], F.lit(r)) for r in REASONS]), lambda x: x.isNotNull()
    )
    known = is_known(rules)
    label = (
        F.when(~F.col("resolved"), F.lit("unresolved"))
        .when(known, F.lit("known"))
        .when(F.size(found) > 0, F.lit("suspicious"))
        .otherwise(F.lit("other"))
    )
    empty = F.array().cast("array<string>")
    return (
        df.withColumn("label", label)
        .withColumn(
            "reasons",
            F.when(F.col("label").isin("suspicious", "other"), found).otherwise(empty),
        )
        .drop("_listed")
    )


CLASSIFY_COLUMNS = [*KEY, "hits", "blank_hits", "as_name", "label", "reasons"]


def classify(candidates: DataFrame, owners: DataFrame, listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per candidate session labelled known, suspicious, other or unresolved."""
    return label_sessions(candidates, owners, listings, rules).select(*CLASSIFY_COLUMNS)


def suspicious_crawlers(labelled: DataFrame) -> DataFrame:
    """Not-known sessions with at least one reason, carrying the reasons."""
    return labelled.filter(F.col("label") == "suspicious").select(*KEY, "as_name", "reasons")


def other_crawlers(labelled: DataFrame) -> DataFrame:
    """Not-known sessions with no reason."""
    return labelled.filter(F.col("label") == "other").select(*KEY, "as_name")


def fake_agent_sessions(not_known: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The not-known sessions whose agent claims a well-known crawler."""
    return not_known.filter(is_claimed_agent(rules)).select(*KEY, "as_name")


def printed_impostors(not_known: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fake-agent sessions over the blank-referer threshold, as the printed impostor list."""
    return (
        not_known
        .filter(is_claimed_agent(rules) & (F.col("blank_hits") > rules.max_blank_hits))
        .select(*KEY, "as_name", "blank_hits", "first_referer")
    )


def session_summary(
    all_sessions: DataFrame, sessions: DataFrame, labelled: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Eight session totals as (metric, sessions) rows; zeros on empty input.

    ``all_sessions`` has one row per session of all requests (monitors
    included), ``sessions`` is the non-monitor session table and ``labelled``
    the labelled candidates.
    """
    from crawlwatch.operators.signals import is_candidate

    totals = all_sessions.agg(F.count(F.lit(1)).alias("all"))
    flags = sessions.agg(
        F.count_if(F.col("robots")).alias("robots"),
        F.count_if(F.col("trap")).alias("trap"),
        F.count_if(is_candidate(rules)).alias("candidate"),
    )
    labels = labelled.agg(
        *[F.count_if(F.col("label") == F.lit(x)).alias(x) for x in ("known", "suspicious", "other", "unresolved")]
    )

    def rows(df, names):
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("bigint").alias("sessions")) for n in names])).alias("m")
        ).select("m.metric", "m.sessions")

    return (
        rows(totals, ["all"])
        .unionByName(rows(flags, ["robots", "trap", "candidate"]))
        .unionByName(rows(labels, ["known", "suspicious", "other", "unresolved"]))
    )


def crawler_address_profile(labelled: DataFrame, zones: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per candidate address: what an analyst needs to judge it at a glance.

    ``labelled`` are the labelled candidates, ``zones`` one row per listed
    address with its joined zones, ``scores`` one row per address with its
    largest threat score.  Per address: candidate sessions and their hits,
    distinct non-null agents, the distinct labels (sorted), the network name,
    the first session start and the last session end.
    """
    per_ip = labelled.groupBy("ip").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.count_distinct("agent").alias("agents"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.min("as_name").alias("as_name"),
        F.min("start_ts").alias("first_start"),
        F.max("end_ts").alias("last_end"),
    )
    return (
        per_ip.join(zones.select("ip", "zones"), "ip", "left")
        .join(scores.select("ip", "threat_score"), "ip", "left")
        .select(
            "ip", "sessions", "hits", "agents", "labels", "as_name", "zones",
            F.col("threat_score").cast("int").alias("threat_score"), "first_start", "last_end",
        )
    )
