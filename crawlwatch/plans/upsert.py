"""Daily label upsert: keep a standing table of labelled sessions current day by day.

Each day's requests are rolled up once per (client, 30-minute bucket) with
every session rule as a column, and that rollup is stored next to the
earlier days' rollups.  The day's batch then relabels only the addresses
active that day, from their stored buckets up to the end of the day (every
rule that crosses sessions is per address, so other addresses cannot
change).  Raw requests are read once for all days, so labelling a day reads
its own traffic plus at most one bucket row per client and half hour of the
active addresses' history.  Of these labels, a day appends only
those that are new or have changed, marked with the day; a session that lost
its label is appended as removed.  Nothing is rewritten: readers take the
latest version of each session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from crawlwatch.operators import classify as C
from crawlwatch.operators import sessions as S
from crawlwatch.operators import signals as G
from crawlwatch.rules import DEFAULT_RULES, Rules

LABEL_COLUMNS = [*C.CLASSIFY_COLUMNS, "start_ts", "end_ts", "as_of"]


def daily_buckets(requests: DataFrame, days: list[dt.date], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The bucket rollup of the requests whose wall-clock time falls on one of ``days``, with its ``day``."""
    if 86400 % int(rules.session_gap_s) != 0:
        raise ValueError("the daily upsert needs a session gap that divides a day")
    return S.bucket_rollup(requests.filter(F.to_date("ts").isin(days)), rules).withColumn("day", F.to_date("start_ts"))


def label_day(
    buckets: DataFrame, today: DataFrame, owners: DataFrame, listings: DataFrame, day: dt.date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Labels, as of the end of ``day``, of every session of the addresses active that day.

    ``buckets`` is the stored rollup of every day up to and including
    ``day``; ``today`` is that day's own rollup.
    """
    active = today.select("ip").distinct()
    scoped = buckets.join(active, "ip", "left_semi")
    cands = G.candidate_table(S.sessions_from_buckets(scoped, rules), rules)
    return C.label_sessions(cands, owners, listings, rules).select(
        *C.CLASSIFY_COLUMNS, "start_ts", "end_ts", F.lit(day).alias("as_of")
    )


def latest_labels(versions: DataFrame) -> DataFrame:
    """The standing table: the latest version of every session that still has a label."""
    row = F.struct(*LABEL_COLUMNS, "removed")
    newest = versions.groupBy(*S.KEY).agg(F.max_by(row, "as_of").alias("row"))
    return newest.select("row.*").where("NOT removed").drop("removed")


def changes(standing: DataFrame, updates: DataFrame, day: dt.date) -> DataFrame:
    """The versions that make ``standing`` equal to ``updates`` for the addresses of both.

    Equal rows give none.  Grouping takes null agents as equal, unlike a join.
    """
    row = F.struct(*[c for c in LABEL_COLUMNS if c != "as_of"])
    both = standing.select(*S.KEY, row.alias("old"), F.lit(None).cast(row_type(updates)).alias("new")).unionByName(
        updates.select(*S.KEY, F.lit(None).cast(row_type(updates)).alias("old"), row.alias("new"))
    )
    pairs = both.groupBy(*S.KEY).agg(F.max("old").alias("old"), F.max("new").alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
    changed = pairs.select(F.coalesce("new", "old").alias("row"), F.col("new").isNull().alias("removed"))
    return changed.select("row.*", F.lit(day).alias("as_of"), "removed")


def row_type(labels: DataFrame) -> StructType:
    """The type of a label without its day."""
    return StructType([StructField(c, labels.schema[c].dataType) for c in LABEL_COLUMNS if c != "as_of"])


def run_daily_upsert(
    spark: SparkSession,
    requests: DataFrame,
    owners: DataFrame,
    listings: DataFrame,
    days: list[dt.date],
    table_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the batches of ``days`` in order and return the standing table.

    Bucket rollups are kept under ``table_dir/buckets/day=<day>`` and each
    day's changes under ``table_dir/labels/<day>``.
    """
    if not days:
        return spark.createDataFrame([], label_schema(requests, owners, listings, rules))
    rollup = daily_buckets(requests, days, rules)  # one read of the requests serves all days
    rollup.write.partitionBy("day").parquet(f"{table_dir}/buckets")
    buckets = spark.read.schema(rollup.schema).parquet(f"{table_dir}/buckets")
    written: list[str] = []
    for day in days:
        today = buckets.filter(F.col("day") == F.lit(day)).drop("day")
        stored = buckets.filter(F.col("day") <= F.lit(day)).drop("day")
        labels = label_day(stored, today, owners, listings, day, rules)
        versions = spark.read.schema(schema).parquet(*written) if written else labels.limit(0).withColumn("removed", F.lit(False))
        standing = latest_labels(versions.join(today.select("ip").distinct(), "ip", "left_semi"))
        changed = changes(standing, labels, day)
        schema = changed.schema
        written.append(f"{table_dir}/labels/{day}")
        changed.write.parquet(written[-1])
    return latest_labels(spark.read.schema(schema).parquet(*written))


def label_schema(requests: DataFrame, owners: DataFrame, listings: DataFrame, rules: Rules = DEFAULT_RULES):
    """Schema of the standing table."""
    none = daily_buckets(requests.limit(0), [dt.date(1970, 1, 1)], rules).drop("day")
    return label_day(none, none, owners.limit(0), listings.limit(0), dt.date(1970, 1, 1), rules).schema
