"""Physical plans of the main queries stay JVM-side and distributed."""

import os

import pytest

from crawlwatch.plans import queries as Q
from tests.conftest import data_root

MAIN = [
    "parse_access_log",
    "rejected_lines",
    "session_table",
    "candidate_sessions",
    "classify_requests",
    "suspicious_crawlers",
    "resolve_owners",
    "status_mix_by_label",
    "request_counts",
    "session_profiles",
    "session_gap_histogram",
    "utc_sessions",
    "as_traffic",
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MAIN)
def test_plan_has_no_python_no_cartesian_no_single_partition(spark, name):
    d = os.path.join(data_root(), "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(getattr(Q, name)(spark, d))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"
    # A scalar subquery (the prefix lengths, at most 33 values) may gather its
    # one row in one partition; the main plan may not.
    assert plan.count("Exchange SinglePartition") <= plan.count("Subquery"), name


def test_parse_filters_nothing_below_the_projection(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = plan_of(Q.parse_access_log(spark, d))
    # Only the file-name test reaches the scan; the regexes run once per row.
    assert plan.count("RLIKE") == 1


def test_session_table_never_sorts_requests_of_a_client(spark):
    import re

    d = os.path.join(data_root(), "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(Q._sessions(spark, d))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows, plan
    for line in windows:
        # Every window is over the per-bucket rollup, ordered by bucket.
        order = re.search(r"windowspecdefinition\((.*?), specifiedwindowframe", line).group(1)
        assert "_bucket" in order and "_us" not in order and "ts#" not in order, line


@pytest.mark.parametrize("name", ["request_counts", "referer_counts", "session_profiles", "session_gap_histogram"])
def test_requests_are_rolled_up_once(spark, monkeypatch, name):
    """The one scan of requests is the one that fills the stored rollup."""
    from crawlwatch.operators import sessions as S

    scans, real = [], S.store

    def counted(df, *args):
        scans.append(plan_of(df).count("requests.parquet"))
        return real(df, *args)

    monkeypatch.setattr(S, "store", counted)
    df = getattr(Q, name)(spark, os.path.join(data_root(), "sf0.001"))
    assert scans == [1] and "requests.parquet" not in plan_of(df)
