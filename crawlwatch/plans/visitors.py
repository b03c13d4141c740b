"""Visitor statistics: access-log files in, crawlers and monitors out, page views per day and path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlwatch.operators.sessions import KEY, join_buckets, session_buckets
from crawlwatch.operators.signals import is_candidate
from crawlwatch.plans.ingest import ingest_logs
from crawlwatch.rules import DEFAULT_RULES, Rules

#: A page request: exactly GET, a target and a protocol.
_PAGE_REQUEST = r"^GET ([^ ]+) [^ ]+\z"


def visitor_requests(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Requests with their ``session_number``, without monitors and without every session that a crawler rule flags."""
    kept = session_buckets(requests, rules).filter(~is_candidate(rules)).select("ip", "agent", "_bucket", "session_number")
    # Most buckets are kept.  Their files are small, but in memory they are too many for a copy in every task.
    return join_buckets(requests, kept.hint("shuffle_hash"), rules)


def page_views(visits: DataFrame) -> DataFrame:
    """``day, path, views, visits, addresses`` of successful page requests.

    ``path`` is the target up to its first question mark, byte for byte.  A
    session counts on every day on which it has a view.  Views are summed per
    session, then per address, then per path, so that a front page that a
    third of all requests ask for is shared out over many tasks.
    """
    target = F.regexp_extract("request", _PAGE_REQUEST, 1)
    views = visits.filter(F.col("status").isin(200, 304) & F.col("request").rlike(_PAGE_REQUEST)).select(
        F.to_date("ts").alias("day"), F.substring_index(target, "?", 1).alias("path"), *KEY
    )
    per_session = views.groupBy("day", "path", *KEY).agg(F.count(F.lit(1)).alias("views"))
    per_address = per_session.groupBy("day", "path", "ip").agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("visits"))
    return per_address.groupBy("day", "path").agg(
        F.sum("views").cast("bigint").alias("views"), F.sum("visits").cast("bigint").alias("visits"), F.count(F.lit(1)).alias("addresses")
    )


def visitor_traffic(spark: SparkSession, log_dir: str, out_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Read the ``*.log`` files of ``log_dir``, write requests, rejected lines and visitor requests, return the page views.

    ``out_dir`` gets ``ingest/`` (see :mod:`crawlwatch.plans.ingest`) and ``visitors/``.
    """
    visitor_requests(ingest_logs(spark, log_dir, f"{out_dir}/ingest"), rules).write.parquet(f"{out_dir}/visitors")
    return page_views(spark.read.parquet(f"{out_dir}/visitors"))
