"""Incremental ingest: parse access-log files as they land in a folder.

A file stream lists new ``*.log`` files (paths only) and each micro-batch
parses its files with the batch ingest code.  The stream's checkpoint fixes
which files belong to each batch id.  A batch writes into a new attempt
folder, ``batch=<id>/attempt=<uuid>``; the write becomes visible only when
its job commits (with its ``_SUCCESS`` marker), and a replayed batch whose
id already has a committed attempt writes nothing.  So every line lands
exactly once, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crawlwatch.plans.ingest import parse_and_split, read_ingested, rejects_of, requests_of, write_kinds
from crawlwatch.sources import logs as L


def ingest_new_files(spark: SparkSession, inbox: str, tables_dir: str, files_per_batch: int = 4096) -> None:
    """Process every ``*.log`` file of ``inbox`` not yet ingested, then stop."""
    listing = (
        spark.readStream.format("binaryFile")
        .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
        .option("pathGlobFilter", "*.log")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(inbox)
        .select("path")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        # The paths of one batch: at most files_per_batch names.
        paths = [r.path for r in batch.collect()]
        if not paths:
            return
        batch_dir = f"{tables_dir}/lines/batch={batch_id}"
        if _committed(spark, batch_dir):
            return
        out = f"{batch_dir}/attempt={uuid.uuid4().hex}"
        write_kinds(parse_and_split(L.read_logs(spark, paths)), out)

    q = (
        listing.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{tables_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _committed(spark: SparkSession, batch_dir: str) -> list[str]:
    """The attempts under ``batch_dir`` that finished their write."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{batch_dir}/attempt=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().getParent().toString() for f in found or []]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of committed attempts; one that stopped half-way may have left files behind."""
    return read_ingested(spark, f"{tables_dir}/lines", _committed(spark, f"{tables_dir}/lines/batch=*"))


def ingested_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_of(_lines(spark, tables_dir))


def ingested_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects_of(_lines(spark, tables_dir))
