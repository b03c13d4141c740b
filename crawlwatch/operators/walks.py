"""How unlikely a session's way through the site is, judged by how visitors move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlwatch.operators.sessions import CLIENT, KEY, bucketed, drop_monitors, join_buckets, session_buckets
from crawlwatch.operators.signals import is_candidate
from crawlwatch.rules import DEFAULT_RULES, Rules
from crawlwatch.spark import store


def section(request: Column | str) -> Column:
    """The first part of the requested path: ``/shop`` for ``GET /shop/cart?id=1 HTTP/1.1``; empty if there is none."""
    return F.coalesce(F.regexp_extract(request, r"^[^ ]* ([^ ?][^ ?/]*)", 1), F.lit(""))


def _steps(visits: DataFrame, sessions: DataFrame, rules: Rules) -> DataFrame:
    """``<session>, is_candidate, a, b, n``: how often each session goes from section ``a`` to ``b``.

    Requests are put in order within one (client, bucket) only.  A bucket's
    first request follows the last one of the session's bucket before.
    """
    last = bucketed(visits, rules).groupBy(*CLIENT, "_bucket").agg(
        F.max("ts").alias("ts"), F.max_by("section", F.struct("ts", "request")).alias("last")
    )
    before = F.lag("last").over(Window.partitionBy(*KEY).orderBy("_bucket")).alias("before")
    buckets = bucketed(join_buckets(last.drop("_bucket"), sessions, rules), rules).select(*CLIENT, "_bucket", "session_number", "is_candidate", before)
    rows = bucketed(join_buckets(visits, buckets, rules), rules)
    order = Window.partitionBy(*CLIENT, "_bucket").orderBy("ts", F.col("request").asc_nulls_first())
    came = F.struct(F.coalesce(F.lag("section").over(order), "before").alias("a"), F.col("section").alias("b"), F.lit(1).cast("bigint").alias("n"))
    again = F.struct(F.col("section").alias("a"), F.col("section").alias("b"), (F.col("k") - 1).alias("n"))
    steps = rows.select(*KEY, "is_candidate", F.array(came, again).alias("steps")).select(*KEY, "is_candidate", F.inline("steps"))
    return steps.where("a IS NOT NULL AND n > 0").groupBy(*KEY, "is_candidate", "a", "b").agg(F.sum("n").alias("n"))


def unlikely_walks(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``<session>, steps, surprise, is_candidate`` of every non-monitor session with two requests or more.

    A step leads from one request's section of the site to the next one's.
    Its chance is learned from the sessions that no crawler rule flags, with
    one imagined step to every section that exists.  ``surprise`` is the mean
    of -ln(chance).  Requests at the same time are taken in order of their text.
    """
    visits = drop_monitors(requests, rules).groupBy(*CLIENT, "ts", "request").agg(F.count(F.lit(1)).alias("k"))
    visits = store(visits.withColumn("section", section("request")), "visited-sections")
    sessions = session_buckets(requests, rules).select(*CLIENT, "_bucket", "session_number", is_candidate(rules).alias("is_candidate"))
    # Small as files, the buckets are too many in memory for a copy in every task.
    steps = store(_steps(visits, sessions.hint("shuffle_hash"), rules), "section-steps")
    sections = visits.select(F.count_distinct("section")).first()[0]

    ways = steps.groupBy("a", "b").agg(F.coalesce(F.sum(F.when(~F.col("is_candidate"), F.col("n"))), F.lit(0)).alias("taken"))
    left = ways.groupBy("a").agg(F.sum("taken").alias("all_taken"))
    chance = (F.col("taken") + 1) / (F.col("all_taken") + F.lit(sections))
    surprise = ways.join(left, "a").select("a", "b", (-F.log(chance)).alias("surprise"))
    return steps.join(surprise, ["a", "b"]).groupBy(*KEY).agg(
        F.sum("n").alias("steps"), (F.sum(F.col("n") * F.col("surprise")) / F.sum("n")).alias("surprise"), F.max("is_candidate").alias("is_candidate")
    )
