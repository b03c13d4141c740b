"""Addresses that request nearly the same pages: one crawler behind many addresses.

Two addresses are alike when they share at least half of the paths that either
requested.  No alike pair is missed, yet few pairs are compared:

1. addresses with equal sets of paths are one walk;
2. MinHash finds most alike walks and joins them into first groups;
3. the rest must share one of its rarest paths.  Walks are keyed by each of
   those, and pairs from different groups under one key are compared: first by
   small sketches, which rule out nearly all unlike pairs on the spot, then
   path by path.  A key with too many walks is split by the next path that a
   pair shares, as often as needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from crawlwatch.operators.components import connected_components
from crawlwatch.operators.sessions import drop_monitors
from crawlwatch.rules import DEFAULT_RULES, Rules
from crawlwatch.spark import store

#: MinHash bands, each of two hashes.
BANDS = 8
#: Numbers of 64 bits in the sketch of a walk.
SKETCH = 16
#: Walks under one key whose sketches are compared pair by pair; keys with more are split.
COMPARED = 1000


def walked_paths(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct ``ip, path``: the path of a request line ends at a blank or question mark; lines without one are left out."""
    path = F.regexp_extract("request", r"^[^ ]* ([^ ?]+)", 1)
    return drop_monitors(requests, rules).select("ip", path.alias("path")).where("path <> ''").distinct()


def _digest(*parts: Column | str) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _truly_alike(pairs: DataFrame, paths: DataFrame) -> DataFrame:
    """``a, b`` of those pairs of walks that share enough paths, counted one by one."""
    pairs = store(pairs.distinct(), "walk-pairs")  # its size is known then, and few pairs are sent to the paths
    held = pairs.join(paths.select(F.col("id").alias("a"), "path", F.col("size").alias("size_a")), "a")
    shared = held.join(paths.select(F.col("id").alias("b"), "path", F.col("size").alias("size_b")), ["b", "path"])
    return shared.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("size_a") + F.col("size_b")).alias("sizes")).where("3 * n >= sizes").select("a", "b")


def _sketches(paths: DataFrame) -> DataFrame:
    """``id, held, s0, s1, ...``: how many ``paths`` a walk has, and bits of which each path flips one.

    Two walks differ in at least as many paths as bits.
    """
    bits = paths.select("id", F.xxhash64(F.lit(-1), "path").alias("h")).selectExpr("id", f"pmod(h, {SKETCH}) AS word", "shiftleft(1L, int(shiftrightunsigned(h, 58))) AS bit")
    words = [F.bit_xor(F.when(F.col("word") == i, F.col("bit")).otherwise(F.lit(0).cast("long"))).alias(f"s{i}") for i in range(SKETCH)]
    return bits.groupBy("id").agg(F.count(F.lit(1)).alias("held"), *words)


def _likely_links(paths: DataFrame) -> DataFrame:
    """Links from MinHash: every walk of a bucket to the bucket's first one, if they are alike."""
    least = [F.min(F.xxhash64(F.lit(i), "path")).alias(f"h{i}") for i in range(2 * BANDS)]
    bands = F.array(*(F.struct(F.lit(i).alias("band"), F.col(f"h{2 * i}").alias("h"), F.col(f"h{2 * i + 1}").alias("g")) for i in range(BANDS)))
    buckets = store(paths.groupBy("id").agg(*least).select("id", F.inline(bands)), "walk-buckets")
    first = buckets.groupBy("band", "h", "g").agg(F.min("id").alias("a"))
    return _truly_alike(buckets.join(first, ["band", "h", "g"]).where("a < id").select("a", F.col("id").alias("b")), paths)


def _remaining_links(paths: DataFrame, groups: DataFrame, compared: int) -> DataFrame:
    """Links between alike walks of different ``groups`` (``id, grp``), enough to join whatever is alike.

    ``paths`` has the place ``at`` of each path in its walk, rarest first.  Of
    the paths that an alike pair shares, the k-th has at least as many shared
    ones behind it as are still missing, so it can't stand far back in
    either walk.  A pair meets under the key of its first k shared paths.
    """
    # An alike walk is at most twice as long, so lengths further apart needn't meet.
    band = F.floor(F.log2("size")).cast("int")
    meet = F.explode(F.array(band, band + 1)).alias("band")
    starts = paths.where("at <= size - (size + 1) div 2 + 1").join(groups, "id")
    keyed = starts.select("id", "grp", "size", "at", "path", meet).withColumn("key", _digest("path", F.col("band").cast("string"))).drop("path", "band")
    sketches, drawn = store(_sketches(paths), "walk-sketches"), ["held", *(f"s{i}" for i in range(SKETCH))]
    differing = reduce(Column.__add__, (F.bit_count(F.col(f"s{i}_a").bitwiseXOR(F.col(f"s{i}_b"))) for i in range(SKETCH)))
    can_be_alike = 3 * (F.col("held_a") + F.col("held_b") - differing) >= 2 * (F.col("size_a") + F.col("size_b"))
    links, pairs, k = [], [], 1
    while True:
        keyed = store(keyed, "walk-keys")
        if keyed.isEmpty():
            break
        first = F.min(F.struct("size", "id")).alias("first")
        keys = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), first, F.min("grp").alias("low"), F.max("grp").alias("high"))
        open_ = store(keyed.join(keys.where("low < high").drop("low", "high"), "key"), "open-walk-keys")
        # All under a key share k paths.  Where that is enough for two of them, it is enough for each with the shortest.
        links.append(open_.where((F.col("size") + F.col("first.size") <= 3 * k) & (F.col("id") != F.col("first.id"))).select(F.col("first.id").alias("a"), F.col("id").alias("b")))
        few = open_.where(F.col("n") <= compared).join(sketches, "id")
        a, b = (few.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "grp", "size", "at", *drawn))) for side in "ab")
        most = k + F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
        met = a.join(b, "key").where((F.col("id_a") < F.col("id_b")) & (F.col("grp_a") != F.col("grp_b")) & (3 * most >= F.col("size_a") + F.col("size_b")) & can_be_alike)
        pairs.append(met.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
        k += 1
        many = open_.where(F.col("n") > compared).select("key", "id", "grp", "size", F.col("at").alias("last"))
        following = many.join(paths.select("id", "path", "at"), "id").where(f"at > last AND at <= size - greatest((size + 1) div 2, {k}) + {k}")
        keyed = following.select("id", "grp", "size", "at", _digest("key", "path").alias("key"))
    found = [_truly_alike(reduce(DataFrame.union, pairs), paths)] if pairs else []
    return reduce(DataFrame.union, [*links, *found], groups.select(F.col("id").alias("a"), F.col("grp").alias("b")))


def alike_walkers(requests: DataFrame, rules: Rules = DEFAULT_RULES, min_paths: int = 5, compared: int = COMPARED) -> DataFrame:
    """``ip, group_ip, group_size, paths`` of every address that is alike to another, directly or through others.

    ``group_ip`` is the smallest address of the group and ``paths`` the number
    of distinct paths that the address requested.  Addresses with fewer than
    ``min_paths`` take no part.  Repeated requests change nothing.
    """
    visited = store(walked_paths(requests, rules).select("ip", _digest("path").alias("path")), "walked-paths")
    content = F.struct(F.bit_xor(F.xxhash64("path")), F.sum(F.xxhash64(F.lit(1), "path").cast("decimal(38,0)")))
    walkers = store(visited.groupBy("ip").agg(F.count(F.lit(1)).alias("size"), content.alias("content")).where(F.col("size") >= min_paths), "walkers")
    walks = store(walkers.groupBy("size", "content").agg(F.min("ip").alias("id")), "walks")

    paths = visited.join(walks.select(F.col("id").alias("ip"), "size"), "ip").withColumnRenamed("ip", "id")
    known = paths.groupBy("path").agg(F.count(F.lit(1)).alias("walks"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("walks", "path"))
    paths = store(paths.join(known, "path").withColumn("at", place).where("walks > 1").drop("walks"), "shared-paths")

    def grouped(links: DataFrame) -> DataFrame:
        found = connected_components(links, "a", "b").select(F.col("node").alias("id"), "component")
        return store(walks.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("grp")), "walk-groups")

    groups = grouped(_remaining_links(paths, grouped(_likely_links(paths)), compared))
    members = walkers.join(walks, ["size", "content"]).join(groups, "id").select("ip", F.col("grp").alias("group_ip"), F.col("size").alias("paths"))
    sizes = members.groupBy("group_ip").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return members.join(sizes, "group_ip").select("ip", "group_ip", "group_size", "paths")
