"""Surges in a network's traffic: cumulative sums of what its hours bring above the usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlwatch.functions import ntz_micros

_HOUR_US = 3_600_000_000
_NETWORK = ["asn", "as_name"]


def _as_time(hour):
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(hours=hour.cast("int"))


def network_bursts(requests: DataFrame, owners_by_ip: DataFrame, alarm: float = 5) -> DataFrame:
    """``asn, as_name, first_hour, alarm_hour, peak_hour, hits, usual_hits``: every surge of every network.

    A network's level starts at 0.  Each hour adds its hits less the usual
    ones (the mean m over all hours, quiet ones included) and less half a
    standard deviation s; it never falls below 0.  A burst is a longest run of
    hours above 0 that exceeds ``alarm`` times s, first in ``alarm_hour``.
    ``hits`` are those up to ``peak_hour``, where the level is highest.
    Addresses without an owner count as one network.

    Only hours with hits are stored or put in order.  Between them the level
    falls evenly, so a run can start, raise the alarm and peak in such hours
    alone, and the level is a running sum less the lowest one so far.  A
    network has at most one row for each hour, however busy it is.
    """
    hour = F.floor(ntz_micros("ts") / _HOUR_US).cast("bigint").alias("hour")
    per_ip = requests.where("ts IS NOT NULL").groupBy("ip", hour).agg(F.count(F.lit(1)).alias("n"))
    owned = per_ip.join(owners_by_ip.select("ip", *_NETWORK), "ip", "left")
    hourly = owned.groupBy(*_NETWORK, "hour").agg(F.sum("n").alias("n"))
    span = requests.agg(F.min(hour).alias("from"), F.max(hour).alias("to")).select(F.struct("from", "to")).scalar()

    network = Window.partitionBy(*_NETWORK)
    so_far = network.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = span["to"] - span["from"] + 1
    # Whole numbers up to the root: a network with equal hits in every hour deviates by exactly 0.
    total, squares = F.sum("n").over(network), F.sum(F.col("n").cast("decimal(18,0)") * F.col("n")).over(network)
    spread = hours * squares - total.cast("decimal(18,0)") * total
    rows = hourly.select(
        *_NETWORK, "hour", "n", (total / hours).alias("m"), (F.sqrt(spread.cast("double")) / hours).alias("s"),
        F.sum("n").over(so_far).alias("upto"), (F.col("hour") - span["from"]).alias("before"),
    )
    fall = F.col("m") + F.col("s") / 2
    rows = rows.withColumn("ahead", F.col("upto") - F.col("n") - fall * F.col("before")).withColumn("now", F.col("upto") - fall * (F.col("before") + 1))
    lowest = F.least(F.lit(0.0), F.min(F.least("ahead", "now")).over(so_far))
    lowest_ahead = F.least(F.lit(0.0), F.col("ahead"), F.min(F.least("ahead", "now")).over(so_far.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.withColumn("level", F.col("now") - lowest).withColumn("starts", F.col("ahead") <= lowest_ahead)
    rows = rows.withColumn("run", F.sum(F.col("starts").cast("int")).over(so_far)).where("level > 0")

    raised = F.min(F.when(F.col("level") > alarm * F.col("s"), F.col("hour")))
    peak = F.max(F.struct("level", (-F.col("hour")).alias("back"), "upto"))
    found = rows.groupBy(*_NETWORK, "run").agg(
        F.min(F.struct("hour", (F.col("upto") - F.col("n")).alias("earlier"))).alias("first"), raised.alias("alarm"), peak.alias("peak"), F.max("m").alias("usual_hits")
    )
    return found.where("alarm IS NOT NULL").select(
        *_NETWORK,
        _as_time(F.col("first.hour")).alias("first_hour"),
        _as_time(F.col("alarm")).alias("alarm_hour"),
        _as_time(-F.col("peak.back")).alias("peak_hour"),
        (F.col("peak.upto") - F.col("first.earlier")).alias("hits"),
        "usual_hits",
    )
