"""The whole detection job: access-log files in, labelled sessions and reports out.

Stages, each written to ``out_dir`` and read back, so that later stages start
from stored data rather than a long lineage:

1. ingest: typed requests and rejected lines (``ingest/``);
2. owners: longest-prefix match of every client address (``owners/`` as
   Parquet and ``owners_csv/`` as headerless CSV);
3. sessions: the session table (``sessions/``) and global ids;
4. labels: candidates with label and reasons (``classified/``);
5. reports: the eleven report folders, the threat report and session totals.

No network lookups are made: ownership, blocklists and reputation are tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlwatch.operators import classify as C
from crawlwatch.operators import owners as O
from crawlwatch.operators import sessions as S
from crawlwatch.operators import signals as G
from crawlwatch.plans.ingest import ingest_logs
from crawlwatch.plans.reports import write_crawler_reports
from crawlwatch.rules import DEFAULT_RULES, Rules
from crawlwatch.sources.lookups import write_lookup, write_report

OUTPUT_COLUMNS = [*C.CLASSIFY_COLUMNS, "session_id"]


def detect_crawlers(
    spark: SparkSession,
    log_dir: str,
    prefixes: DataFrame,
    listings: DataFrame,
    threats: DataFrame,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run every stage and return the labelled candidate sessions with their session_id."""
    requests = ingest_logs(spark, log_dir, f"{out_dir}/ingest")

    resolved = O.resolve_owners(requests, prefixes)
    resolved.write.parquet(f"{out_dir}/owners")
    resolved = spark.read.parquet(f"{out_dir}/owners")
    write_lookup(O.owner_table(resolved), f"{out_dir}/owners_csv")

    S.session_table(requests, rules).write.parquet(f"{out_dir}/sessions")
    sessions = spark.read.parquet(f"{out_dir}/sessions")
    S.session_ids(requests, rules).write.parquet(f"{out_dir}/session_ids")
    ids = spark.read.parquet(f"{out_dir}/session_ids")

    candidates = G.candidate_table(sessions, rules)
    labelled = C.label_sessions(candidates, O.owner_table(resolved), listings, rules)
    with_ids = S.join_sessions(labelled, ids, "left")
    with_ids.write.parquet(f"{out_dir}/classified")
    classified = spark.read.parquet(f"{out_dir}/classified")

    write_crawler_reports(sessions, classified, ids, listings, threats, f"{out_dir}/reports", rules)
    all_sessions = ids.select(*S.KEY)
    totals = C.session_summary(all_sessions, sessions, classified, rules)
    totals.write.parquet(f"{out_dir}/session_totals")
    write_report(totals, f"{out_dir}/reports/session_totals")
    return classified.select(*OUTPUT_COLUMNS)
