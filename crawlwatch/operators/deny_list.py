"""A firewall deny list: few address blocks that hold suspicious addresses and no other client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlwatch.functions import ipv4_to_long

#: The largest block is a /24, so every decision is taken among at most 256 addresses.
SHORTEST_PREFIX = 24


def _dotted(address: Column) -> Column:
    return F.concat_ws(".", *(F.shiftright(address, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)))


def deny_list(requests: DataFrame, labelled: DataFrame) -> DataFrame:
    """``cidr, addresses, suspicious_hits, other_hits``: blocks that cover every suspicious address.

    An address is suspicious when one of its sessions in ``labelled`` is; all
    others in ``requests`` stay reachable.  Each suspicious IPv4 address gets
    the largest block, from /24 to /32, without a reachable one.  Spellings of
    one address count as one.  Other addresses are listed one by one, as they
    are written.  ``suspicious_hits`` are the hits of the suspicious sessions
    inside the block and ``other_hits`` all other requests from it.

    Among sorted addresses the neighbours share the longest prefixes, so only
    the next reachable address on either side decides about a block.
    """
    bad = labelled.filter(F.col("label") == "suspicious").groupBy("ip").agg(F.sum("hits").alias("bad_hits"))
    texts = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("hits")).join(bad, "ip", "left")
    number = ipv4_to_long("ip")
    addresses = texts.groupBy(number.alias("address"), F.when(number.isNull(), F.col("ip")).alias("other")).agg(
        F.sum("hits").alias("hits"), F.sum("bad_hits").alias("bad_hits")
    )
    suspicious = F.col("bad_hits").isNotNull()
    near = Window.partitionBy(F.shiftright("address", 32 - SHORTEST_PREFIX), "other").orderBy("address")
    reachable = F.when(~suspicious, F.col("address"))
    below = F.last(reachable, ignorenulls=True).over(near.rowsBetween(Window.unboundedPreceding, -1))
    above = F.first(reachable, ignorenulls=True).over(near.rowsBetween(1, Window.unboundedFollowing))

    def apart(neighbour: Column) -> Column:
        """The shortest prefix of the address that its neighbour doesn't share."""
        return F.coalesce(33 - F.length(F.bin(F.col("address").bitwiseXOR(neighbour))), F.lit(SHORTEST_PREFIX))

    blocks = addresses.withColumn("length", F.greatest(F.lit(SHORTEST_PREFIX), apart(below), apart(above))).filter(suspicious)
    first = F.expr("shiftleft(shiftright(address, 32 - length), 32 - length)")
    cidr = F.coalesce("other", F.concat(_dotted(first), F.lit("/"), F.col("length").cast("string")))
    return blocks.groupBy(cidr.alias("cidr")).agg(
        F.count(F.lit(1)).alias("addresses"),
        F.sum("bad_hits").cast("bigint").alias("suspicious_hits"),
        F.sum(F.col("hits") - F.col("bad_hits")).cast("bigint").alias("other_hits"),
    )
