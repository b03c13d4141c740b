"""Laws: row order and partitioning change nothing; labels partition the candidates."""

import os

from pyspark.sql import functions as F

from crawlwatch.operators import classify as C
from crawlwatch.operators import sessions as S
from crawlwatch.operators import signals as G
from crawlwatch.plans.tables import SHOP_RULES, table
from tests.conftest import data_root


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_and_partitioning_do_not_matter(spark):
    d = os.path.join(data_root(), "odd")
    req = table(spark, d, "requests")
    shuffled = req.repartition(13, F.rand(seed=1)).sortWithinPartitions(F.rand(seed=2))
    same(S.session_table(req, SHOP_RULES), S.session_table(shuffled, SHOP_RULES))
    same(S.session_ids(req, SHOP_RULES), S.session_ids(shuffled, SHOP_RULES))
    owners, listings = table(spark, d, "owners"), table(spark, d, "listings")

    def lab(r):
        return C.classify(G.candidate_table(S.session_table(r, SHOP_RULES), SHOP_RULES), owners, listings, SHOP_RULES)

    same(lab(req), lab(shuffled))


def test_repeated_lookup_rows_change_nothing(spark):
    d = os.path.join(data_root(), "sf0.01")
    req = table(spark, d, "requests")
    owners, listings = table(spark, d, "owners"), table(spark, d, "listings")
    cands = G.candidate_table(S.session_table(req, SHOP_RULES), SHOP_RULES)
    once = C.classify(cands, owners, listings, SHOP_RULES)
    twice = C.classify(cands, owners.unionByName(owners), listings.unionByName(listings), SHOP_RULES)
    same(once, twice)


def test_labels_partition_candidates(spark):
    d = os.path.join(data_root(), "sf0.01")
    req = table(spark, d, "requests")
    cands = G.candidate_table(S.session_table(req, SHOP_RULES), SHOP_RULES)
    lab = C.classify(cands, table(spark, d, "owners"), table(spark, d, "listings"), SHOP_RULES)
    assert lab.count() == cands.count()
    assert lab.select(*S.KEY).distinct().count() == cands.count()
    assert lab.filter(~F.col("label").isin("known", "suspicious", "other", "unresolved")).count() == 0
    assert lab.filter((F.col("label") != "suspicious") & (F.col("label") != "other") & (F.size("reasons") > 0)).count() == 0
