"""Judging sessions by the network that owned their address at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlwatch.functions import matches_any
from crawlwatch.operators.sessions import KEY
from crawlwatch.rules import DEFAULT_RULES, Rules


def owners_at_start(sessions: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``*session key, start_ts, name_then, name_now, known_then, known_now`` for every row of ``sessions``.

    ``history`` has dated owner records ``ip, as_name, valid_from``; each holds
    from that moment until the next one of its address.  ``name_then`` is that
    of the record in force when the session starts, ``name_now`` that of the
    last one; both are null without such a record.

    Only the times of one address are compared with its records: sessions and
    records are put in one order, and each session takes the last record
    before it.  An address has few of either.
    """
    record = F.struct(F.col("as_name").alias("name"))
    dated = history.select("ip", F.col("valid_from").alias("at"), F.lit(0).alias("kind"), record.alias("record"), F.lit(None).cast("string").alias("agent"), F.lit(None).cast("bigint").alias("session_number"))
    starts = sessions.select("ip", F.col("start_ts").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("struct<name:string>").alias("record"), "agent", "session_number")
    in_order = Window.partitionBy("ip").orderBy("at", "kind")
    whole = Window.partitionBy("ip").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    then, now = F.last("record", ignorenulls=True).over(in_order), F.last("record", ignorenulls=True).over(whole)
    judged = dated.unionByName(starts).select("*", then.alias("then"), now.alias("now")).where("kind = 1")

    def known(name: str) -> Column:
        return matches_any(name, rules.known_owners)

    return judged.select(
        *KEY, F.col("at").alias("start_ts"), F.col("then.name").alias("name_then"), F.col("now.name").alias("name_now"),
        known("then.name").alias("known_then"), known("now.name").alias("known_now"),
    )
