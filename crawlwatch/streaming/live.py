"""Live jobs over the request stream: hourly counts here, sessions and alerts from :mod:`sessions`.

Rows whose delay (arrival time minus the UTC event time) exceeds the
lateness bound, or whose offset is malformed, are dropped by a per-row
filter, so the kept set does not depend on batching or restarts.  The
watermark runs on the wall-clock ``ts`` read as UTC and trails by the lateness
bound plus the widest spread of server offsets, so no kept row is ever behind
it.  A row dated well after its arrival, from a server with a wrong clock,
would push the watermark past good rows: the stream leaves such rows out, and
they are counted from the stored requests instead.

Results are appended by one file sink with a checkpoint, each once, also
across restarts.  Groups still open when the input ends (an ``availableNow``
run) are not written: the returned table adds them from the stored requests,
and the run that sees them close writes them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from crawlwatch.functions import status_class
from crawlwatch.functions.text import ntz_micros
from crawlwatch.operators import blocklists as B
from crawlwatch.operators.profiles import with_utc_time
from crawlwatch.rules import DEFAULT_RULES, Rules
from crawlwatch.streaming.sessions import run_session_stream

REQUEST_SCHEMA = StructType(
    [
        StructField("ip", StringType()),
        StructField("ident", StringType()),
        StructField("remote_user", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("utc_offset", StringType()),
        StructField("request", StringType()),
        StructField("status", IntegerType()),
        StructField("bytes", LongType()),
        StructField("referer", StringType()),
        StructField("agent", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

LATENESS_S = 7200
# Server offsets run from -12:00 to +14:00.
OFFSET_SPREAD_S = 26 * 3600
# Rows dated further after their arrival than this come from a wrong clock.
AHEAD_S = 3600


def read_request_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Parquet request files under ``path`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_request_batch(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def kept_requests(requests: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """Rows at most ``lateness_s`` late, with ``event_time`` (the wall clock read as UTC) and ``ahead`` (a wrong clock)."""
    u = with_utc_time(requests)
    delay_us = F.unix_micros("received_at") - ntz_micros("utc_ts")
    return (
        u.filter(delay_us <= F.lit(lateness_s * 1_000_000))
        .withColumn("event_time", F.timestamp_micros(ntz_micros("ts")))
        .withColumn("ahead", delay_us < F.lit(-AHEAD_S * 1_000_000))
        .drop("utc_ts")
    )


def _watermarked(df: DataFrame, lateness_s: int) -> DataFrame:
    return df.filter(~F.col("ahead")).withWatermark("event_time", f"{lateness_s + OFFSET_SPREAD_S + AHEAD_S} seconds")


def _to_ntz(c):
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({c}), TIMESTAMP_NTZ'1970-01-01 00:00:00')")


HOURLY_COLUMNS = ["window_start", "status_class", "hits"]
LISTED_HOURLY_COLUMNS = ["ip", "window_start", "hits"]


def hourly_hits(kept: DataFrame) -> DataFrame:
    """Hits per hour of ts and status class, monitors included."""
    return (
        kept.withColumn("status_class", status_class("status"))
        .groupBy(F.window("event_time", "1 hour"), "status_class")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(_to_ntz("window.start").alias("window_start"), "status_class", "hits")
    )


def listed_hourly_hits(kept: DataFrame, listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hourly hits of addresses listed in a configured zone."""
    return (
        kept.join(B.listed_ips(listings, rules), "ip", "left_semi")
        .groupBy("ip", F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("hits"))
        .select("ip", _to_ntz("window.start").alias("window_start"), "hits")
    )


def run_available(df: DataFrame, sink_dir: str, checkpoint_dir: str) -> dict | None:
    """Process every file available now, appending to ``sink_dir``; returns the last progress."""
    q = (
        df.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q.lastProgress


def final_watermark_us(progress: dict | None) -> int | None:
    """The watermark reported by a stream's last progress, in epoch microseconds."""
    import datetime as dt

    if not progress:
        return None
    wm = (progress.get("eventTime") or {}).get("watermark")
    if not wm:
        return None
    t = dt.datetime.strptime(wm.replace("Z", "+0000"), "%Y-%m-%dT%H:%M:%S.%f%z")
    return int(t.timestamp() * 1_000_000)


def _without(df: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose keys, nulls included, are not in ``other``."""
    return df.join(other, reduce(Column.__and__, (df[k].eqNullSafe(other[k]) for k in keys)), "left_anti")


def run_job(spark: SparkSession, results: DataFrame, out_dir: str) -> tuple[DataFrame, Column]:
    """Run a streaming aggregation to the end of its input.

    Returns all that its sink holds, and the condition for stored rows that
    may belong to a group that is still open.
    """
    sink = f"{out_dir}/sink"
    progress = run_available(results, sink, f"{out_dir}/_checkpoint")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sink)
    written = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    emitted = spark.read.schema(results.schema).parquet(sink) if written else spark.createDataFrame([], results.schema)
    watermark = final_watermark_us(progress) or 0
    # A session can reach one gap, an hourly group one hour behind the watermark.
    return emitted, F.col("event_time") >= F.timestamp_micros(F.lit(watermark - 7200 * 1_000_000))


def _hourly_job(spark: SparkSession, source_dir: str, out_dir: str, count: Callable[[DataFrame], DataFrame], keys: list[str]) -> DataFrame:
    stream = _watermarked(kept_requests(read_request_stream(spark, source_dir)), LATENESS_S)
    emitted, maybe_open = run_job(spark, count(stream), out_dir)
    kept = kept_requests(read_request_batch(spark, source_dir))
    rest = _without(count(kept.filter(~F.col("ahead") & maybe_open)), emitted, keys)
    parts = emitted.unionByName(rest).unionByName(count(kept.filter("ahead")))
    return parts.groupBy(*keys).agg(F.sum("hits").alias("hits"))


def streaming_sessions(spark: SparkSession, source_dir: str, out_dir: str, rules: Rules = DEFAULT_RULES, ended: bool = False) -> DataFrame:
    """Sessions of the request stream, each once: (ip, agent, start_ts, end_ts, hits)."""
    return run_session_stream(spark, read_request_stream(spark, source_dir), out_dir, rules, ended=ended)


def streaming_candidate_alerts(
    spark: SparkSession, source_dir: str, out_dir: str, rules: Rules = DEFAULT_RULES, ended: bool = False
) -> DataFrame:
    """One alert per candidate session of the request stream."""
    return run_session_stream(spark, read_request_stream(spark, source_dir), out_dir, rules, alerts=True, ended=ended)


def streaming_hourly_hits(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Hourly hits by status class of the request stream."""
    return _hourly_job(spark, source_dir, out_dir, hourly_hits, ["window_start", "status_class"]).select(*HOURLY_COLUMNS)


def streaming_blocklisted_hits(
    spark: SparkSession, source_dir: str, listings: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Hourly hits of blocklisted addresses in the request stream."""
    count = lambda kept: listed_hourly_hits(kept, listings, rules)
    return _hourly_job(spark, source_dir, out_dir, count, ["ip", "window_start"]).select(*LISTED_HOURLY_COLUMNS)
