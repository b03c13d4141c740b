"""Ingest job: access-log files to a typed requests table and a quarantine table.

Lines are parsed once; both tables come out of one write, partitioned by
``kind`` ('request' or 'rejected'), so the raw logs are not parsed twice.
Bad lines never stop the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlwatch.sources import logs as L

REJECTED_COLUMNS = ["file_name", "line_no", "value", "reason"]
# Declared, so that a folder without a good line, or without a bad one, still has both tables.
INGESTED = (
    "file_name string, line_no bigint, ip string, ident string, remote_user string, ts timestamp_ntz, utc_offset string, "
    "request string, status int, bytes bigint, referer string, agent string, value string, reason string, kind string"
)

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def parse_and_split(lines: DataFrame) -> DataFrame:
    """All ``.log`` lines with ``kind``, the request columns and, for rejected lines, value and reason."""
    p = L._parsed(L.only_log_files(lines))
    good = F.col("_layout") & F.col("ts").isNotNull()
    return p.select(
        *[c for c in L.REQUEST_COLUMNS],
        F.when(~good, F.col("value")).alias("value"),
        F.when(~good, F.when(F.col("_layout"), F.lit("time")).otherwise(F.lit("format"))).alias("reason"),
        F.when(good, F.lit("request")).otherwise(F.lit("rejected")).alias("kind"),
    )


def write_kinds(parsed: DataFrame, path: str) -> None:
    """Write the lines of :func:`parse_and_split` under ``path``, one folder per ``kind``.

    Each task keeps a file open for either kind and writes lines as they come.
    With one open file Spark would first sort, and so hold, all lines of a task;
    it also turns to sorting once as many files are open as it may keep.
    """
    conf = parsed.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, "3")
    try:
        parsed.write.partitionBy("kind").parquet(path)
    finally:
        conf.set(_OPEN_FILES, before)


def write_ingest(lines: DataFrame, out_dir: str) -> None:
    """Parse ``lines`` and write both tables under ``out_dir`` in one pass."""
    write_kinds(parse_and_split(lines), f"{out_dir}/lines")


def read_ingested(spark: SparkSession, base: str, folders: list[str] | None = None) -> DataFrame:
    """The stored lines of ``base``, or only of some ``folders`` in it; none at all give an empty table."""
    if folders == []:
        return spark.createDataFrame([], INGESTED)
    return spark.read.schema(INGESTED).option("basePath", base).parquet(*(folders or [base]))


def requests_of(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("kind") == "request").select(*L.REQUEST_COLUMNS)


def rejects_of(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("kind") == "rejected").select(*REJECTED_COLUMNS)


def ingested_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    return requests_of(read_ingested(spark, f"{out_dir}/lines"))


def ingested_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return rejects_of(read_ingested(spark, f"{out_dir}/lines"))


def ingest_logs(spark: SparkSession, log_dir: str, out_dir: str) -> DataFrame:
    """Read every ``*.log`` file of ``log_dir``, write requests and rejected lines, return requests."""
    write_ingest(L.read_logs(spark, log_dir), out_dir)
    return ingested_requests(spark, out_dir)
