"""Uptime monitors that don't say so in their name: clients that poll at a steady pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlwatch.operators.profiles import with_utc_time
from crawlwatch.operators.sessions import CLIENT, drop_monitors, gap_counts
from crawlwatch.rules import DEFAULT_RULES, Rules


def unlisted_monitors(
    requests: DataFrame, candidates: DataFrame, rules: Rules = DEFAULT_RULES, min_polls: int = 20, min_regular_share: float = 0.8
) -> DataFrame:
    """``ip, agent, polls, period_s, regular_share, false_alarms`` of every steadily polling client.

    ``polls`` counts a client's distinct UTC times, ``period_s`` is the median
    gap between neighbours (the lower of two middle ones), and
    ``regular_share`` the share of gaps within a tenth of it.
    ``false_alarms`` is the number of the client's sessions in ``candidates``.
    Repeated deliveries and the offset in which a server logs change nothing.
    Clients without an agent are left out, as are known monitors.

    Gaps are counted by length first.  A client's different gaps add up to no
    more than the time it was seen, so it has few of them, however busy it is.
    """
    named = drop_monitors(with_utc_time(requests), rules).filter(F.col("agent").isNotNull())
    gaps = gap_counts(named, rules, "utc_ts").filter(F.col("gap_us") > 0).groupBy(*CLIENT, "gap_us").agg(F.sum("gaps").alias("n"))
    client = Window.partitionBy(*CLIENT)
    upto = F.sum("n").over(client.orderBy("gap_us").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = gaps.withColumn("_middle", F.when(2 * upto >= F.sum("n").over(client), F.col("gap_us")))
    period = middle.withColumn("_period", F.min("_middle").over(client))
    regular = F.when(10 * F.abs(F.col("gap_us") - F.col("_period")) <= F.col("_period"), F.col("n")).otherwise(0)
    clients = period.groupBy(*CLIENT).agg(
        (F.sum("n") + 1).cast("bigint").alias("polls"),
        (F.max("_period") / 1_000_000).alias("period_s"),
        (F.sum(regular) / F.sum("n")).alias("regular_share"),
    )
    steady = clients.filter((F.col("polls") >= min_polls) & (F.col("regular_share") >= min_regular_share))
    alarms = candidates.groupBy(*CLIENT).agg(F.count(F.lit(1)).alias("false_alarms"))
    return steady.join(alarms, CLIENT, "left").fillna(0, "false_alarms")
