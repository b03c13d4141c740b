"""Approximate statistics with bounded error, using Spark's sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accuracy parameter of percentile_approx: rank error about 1/accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_per_group(df: DataFrame, group: str, col: str, name: str) -> DataFrame:
    """Distinct values of ``col`` per ``group``, counted exactly in two stages.

    A sketch meets a relative bound only with high probability, and a single
    hash collision in a group of a few values breaks it; the bound here must
    hold for every group.  (group, value) pairs are deduplicated before and
    after one shuffle, then counted per group, so no group's values are held
    in one place.
    """
    return (
        df.select(group, col)
        .distinct()
        .groupBy(group)
        .agg(F.count(col).cast("double").alias(name))
    )


def approx_distinct_ips_per_agent(requests: DataFrame) -> DataFrame:
    """Distinct addresses per non-null agent, monitors included, within the required 5%."""
    return distinct_per_group(requests.filter(F.col("agent").isNotNull()), "agent", "ip", "ips_estimate")


def approx_daily_visitors(requests: DataFrame) -> DataFrame:
    """Distinct addresses per calendar day of ts, within the required 5%."""
    return distinct_per_group(requests.withColumn("day", F.to_date("ts")), "day", "ip", "ips_estimate")


def approx_hit_quantiles(sessions: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of hits per session."""
    pct = sessions.agg(
        F.percentile_approx("hits", list(qs), QUANTILE_ACCURACY).alias("_v")
    )
    return pct.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))
        ).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.v").cast("double").alias("hits_at_q"))


def heavy_hitter_ips(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses sending at least ``share`` of all requests.

    Counts per address are exact (partial aggregation keeps the shuffle to one
    row per address and task); the total is a scalar subquery.
    """
    total = requests.select(F.count(F.lit(1))).scalar()
    return (
        requests.groupBy("ip")
        .agg(F.count(F.lit(1)).alias("_hits"))
        .filter(F.col("_hits") >= F.lit(share) * total)
        .select("ip", F.col("_hits").cast("double").alias("hits_estimate"))
    )
