"""Address blocks that send much traffic although no single address in them does."""

from __future__ import annotations

import ipaddress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlwatch.functions import ipv4_to_long
from crawlwatch.spark import store

# Addresses are added up to blocks of this length before any longer or shorter one is looked at.
_MIDDLE = 24


def _heavy(totals: list[tuple[int, int, int, int]], rows: int, share: int) -> list[tuple[str, int, int, int]]:
    """The heavy blocks among ``(length, first address, hits, addresses)``, smaller ones first."""
    out, outer = [], []  # outer: heavy blocks that lie in no other heavy block yet
    for length, first, hits, addresses in sorted(totals, reverse=True):
        inner = [b for b in outer if first <= b[0] < first + (1 << (32 - length))]
        own = hits - sum(b[1] for b in inner)
        if own > 0 and own * share >= rows:
            outer = [b for b in outer if b not in inner] + [(first, hits, addresses)]
            name = f"{ipaddress.IPv4Address(first)}/{length}"
            out.append((name, hits, own, addresses - sum(b[2] for b in inner)))
    return out


def heavy_address_blocks(requests: DataFrame, share: int = 100) -> DataFrame:
    """``cidr, hits, own_hits, own_addresses``: blocks with at least one ``share``-th of all requests of their own.

    A block's own requests lie in no heavy block strictly inside it.  Requests
    without an IPv4 address don't count.

    No block with fewer requests in all can be heavy, and each length has at
    most ``share`` with as many.  So only these few totals, 33 times ``share`` at most, are
    compared one by one.
    """
    hits, addresses = F.sum("hits").alias("hits"), F.sum("addresses").alias("addresses")
    per_address = requests.select(ipv4_to_long("ip").alias("first")).where("first IS NOT NULL").groupBy("first").agg(F.count("*").alias("hits"))
    per_address = store(per_address.select("first", "hits", F.lit(1).cast("long").alias("addresses")), "address-hits")
    start = F.expr("shiftleft(shiftright(first, 32 - length), 32 - length)").alias("first")

    def blocks(held: DataFrame, shortest: int, longest: int) -> DataFrame:
        lengths = F.explode(F.sequence(F.lit(shortest), F.lit(longest))).alias("length")
        return held.select("*", lengths).select("length", start, "hits", "addresses").groupBy("length", "first").agg(hits, addresses)

    middle = store(blocks(per_address, _MIDDLE, _MIDDLE).drop("length"), "block-hits")
    rows = middle.agg(F.sum("hits")).first()[0] or 0
    busy = F.col("hits") * share >= rows
    # Longer blocks are heavy only inside a busy middle one, of which there are few.
    parts = middle.where(busy).select(F.shiftright("first", 32 - _MIDDLE).alias("middle"))
    inside = per_address.withColumn("middle", F.shiftright("first", 32 - _MIDDLE)).join(parts, "middle").drop("middle")
    totals = blocks(middle, 0, _MIDDLE).where(busy).union(blocks(inside, _MIDDLE + 1, 32).where(busy))
    found = _heavy([tuple(r) for r in totals.collect()], rows, share) if rows else []
    return requests.sparkSession.createDataFrame(found, "cidr string, hits bigint, own_hits bigint, own_addresses bigint")
