"""Visitor statistics against SQL, and the quality of clusters and scores on sessions."""

import os

import numpy as np
import pytest

from crawlwatch.plans import queries as Q
from crawlwatch.plans import sql, visitors
from tests.compare import assert_same, duck
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_page_views_match_sql(spark, scale):
    d = os.path.join(data_root(), scale)
    got = visitors.page_views(visitors.visitor_requests(Q.parse_access_log(spark, d)))
    assert_same(got, duck(d), sql.VISITOR_TRAFFIC_SQL)


def test_kept_sessions_are_not_copied_into_every_task(spark, capsys):
    visitors.visitor_requests(Q.parse_access_log(spark, os.path.join(data_root(), "sf0.001"))).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def area_under_curve(score, bot):
    """Share of pairs of a bot and another session in which the bot scores higher; ties count half."""
    ranks = score.rank()
    n = bot.sum()
    return (ranks[bot].sum() - n * (n + 1) / 2) / (n * (~bot).sum())
