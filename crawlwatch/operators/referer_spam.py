"""Referring pages ranked by how closely crawlers stand behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlwatch.operators.sessions import drop_monitors
from crawlwatch.rules import DEFAULT_RULES, Rules
from crawlwatch.spark import cut_lineage, store

#: The share of an address's score that comes from its pages; the rest is its own start.
PASSED_ON = 0.85
#: No score is further than this from the solution.
ERROR = 5e-7


def address_scores(links: DataFrame, crawlers: DataFrame) -> DataFrame:
    """``ip, score`` for every address of ``links`` (distinct ``ip, page``).

    An address's score is 0.15 if it is in ``crawlers``, plus 0.85 times the
    mean score of its pages; a page's score is the mean of its addresses'.

    Plain repetition shrinks the error by 0.85 a round.  Here each step also
    carries on part of the one before (Chebyshev's iteration), which shrinks it
    by 0.44, because all factors of the passing-on lie between 0 and 0.85.
    What a round still leaves open, divided by 0.15, bounds every score's
    error; rounds end once that is below ``ERROR``.

    Addresses that share their start and all their pages share their score, so
    one of them stands for all, with their number as its weight.
    """
    start = F.when(F.col("crawler"), 1 - PASSED_ON).otherwise(0.0)
    pages_of = F.struct(F.count("page"), F.bit_xor(F.xxhash64("page")), F.sum(F.xxhash64(F.lit(1), "page").cast("decimal(38,0)")))
    held = links.groupBy("ip").agg(pages_of.alias("pages"))
    marked = held.join(crawlers.select("ip", F.lit(True).alias("crawler")).distinct(), "ip", "left").select("ip", "pages", start.alias("start"))
    marked = store(marked, "referred-addresses")
    alike = store(marked.groupBy("pages", "start").agg(F.min("ip").alias("ip"), F.count(F.lit(1)).alias("alike")), "alike-addresses")
    links = store(links.join(alike.select("ip", "alike"), "ip"), "alike-links")

    state = alike.select("ip", "start", F.col("start").alias("score"), F.lit(0.0).alias("step"))
    middle, reach = 1 - PASSED_ON / 2, PASSED_ON / 2
    carried, pace, share = 0.0, 1 / middle, reach / middle
    while True:
        page_score = F.sum(F.col("score") * F.col("alike")) / F.sum("alike")
        pages = links.join(state.select("ip", "score"), "ip").groupBy("page").agg(page_score.alias("passed"))
        passed = links.join(pages, "page").groupBy("ip").agg(F.avg("passed").alias("passed"))
        open_ = F.col("start") + PASSED_ON * F.col("passed") - F.col("score")
        step = carried * F.col("step") + pace * open_
        judged = state.join(passed, "ip").select("ip", "start", F.col("score").alias("judged"), (F.col("score") + step).alias("score"), step.alias("step"), F.abs(open_).alias("open"))
        state = store(judged, "address-scores")
        if (state.agg(F.max("open")).first()[0] or 0.0) <= (1 - PASSED_ON) * ERROR:
            break
        following = 1 / (2 * middle / reach - share)
        carried, pace, share = following * share, 2 * following / reach, following
    scores = alike.join(state.select("ip", "judged"), "ip").select("pages", "start", F.col("judged").alias("score"))
    return marked.join(scores, ["pages", "start"]).select("ip", "score")


def referer_spam(requests: DataFrame, candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``page, host, ips, score, host_score`` of every referring page, scores from 0 (visitors) to 1 (crawlers).

    ``page`` is the referer without query and fragment.  Crawlers are the
    addresses with a session in ``candidates``; see :func:`address_scores`.
    ``host_score`` is the mean over all links between an address and a page of
    the host.  Repeated requests change nothing.
    """
    page = F.regexp_extract("referer", r"^[^?#]*", 0)
    links = drop_monitors(requests, rules).select("ip", page.alias("page")).where(~F.col("page").isin("", rules.blank)).distinct()
    links = store(links, "referer-links")
    scores = address_scores(links, candidates)
    host = F.when(F.col("page").contains("://"), F.lower(F.regexp_extract("page", r"://([^/?#:]*)", 1)))
    bounded = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.avg("score")))
    pages = cut_lineage(links.join(scores, "ip").groupBy("page").agg(F.count(F.lit(1)).alias("ips"), bounded.alias("score")).withColumn("host", host))
    hosts = pages.groupBy(F.col("host").alias("_host")).agg((F.sum(F.col("score") * F.col("ips")) / F.sum("ips")).alias("host_score"))
    return pages.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).select("page", "host", "ips", "score", "host_score")
