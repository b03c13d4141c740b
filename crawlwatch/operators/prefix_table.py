"""The smallest routing-prefix table that gives every IPv4 address the same owner.

The prefixes form a tree of address halves.  From the bottom up, each node
learns which owners it can be covered with most cheaply: those that suit both
halves or, if there are none, those that suit either.  From the top down, a node
gets a prefix of its own only if the owner it inherits is not among them.
Nodes that hold an address without an owner can't be covered.

The tree is worked through eight levels at a time.  A group is the part of it
below one node, with 256 nodes at its lower end, so none grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlwatch.operators.owners import valid_prefixes
from crawlwatch.spark import store

OWNER = ["asn", "as_name", "cc"]
_WIDTH = 256
_ROOTS = (24, 16, 8, 0)

Owners = frozenset | None  # the cheapest owners of a node; None if it can't be covered


def _levels(rows: pa.Table) -> tuple[list[list[Owners]], set[int]]:
    """The cheapest owners of a group's nodes, from its 256 lowest to its root, and where lower groups begin."""
    lowest: list[Owners] = [None] * _WIDTH
    below = set()
    for r in sorted(rows.to_pylist(), key=lambda r: -r["size"]):  # longer prefixes, and last of all lower groups, win
        owners = None if r["owners"] is None else frozenset(r["owners"])
        lowest[r["place"] : r["place"] + max(1, r["size"])] = [owners] * max(1, r["size"])
        if r["size"] == 0:
            below.add(r["place"])
    levels = [lowest]
    while len(levels[-1]) > 1:
        pairs = zip(levels[-1][::2], levels[-1][1::2])
        levels.append([None if a is None or b is None else a & b or a | b for a, b in pairs])
    return levels, below


def _cheapest(key: tuple, rows: pa.Table) -> pa.Table:
    owners = _levels(rows)[0][-1][0]
    kinds = pa.schema([("root", pa.int64()), ("owners", pa.list_(pa.int64()))])
    return pa.Table.from_pylist([{"root": key[0].as_py(), "owners": None if owners is None else sorted(owners)}], kinds)


def _chosen(key: tuple, rows: pa.Table, inherited: pa.Table) -> pa.Table:
    """The group's prefixes (``length`` below its root), and the owner that each lower group inherits (length -1)."""
    levels, below = _levels(rows)
    above = inherited["owner"][0].as_py() if inherited.num_rows else None

    def walk(depth: int, place: int, owner: int | None) -> Iterator[tuple[int, int, int | None]]:
        own = levels[8 - depth][place]
        if depth == 8 and place in below:
            yield -1, place, owner  # the same node is the root of the lower group, which decides
            return
        if own is not None and owner not in own:
            owner = min(own)
            yield depth, place, owner
        if depth < 8:
            yield from walk(depth + 1, 2 * place, owner)
            yield from walk(depth + 1, 2 * place + 1, owner)

    found = [(key[0].as_py(), *f) for f in walk(0, 0, above)]
    names, kinds = ("root", "length", "place", "owner"), (pa.int64(), pa.int32(), pa.int64(), pa.int64())
    return pa.table({n: pa.array([f[i] for f in found], k) for i, (n, k) in enumerate(zip(names, kinds))})


def smallest_prefix_table(prefixes: DataFrame) -> DataFrame:
    """``cidr, asn, as_name, cc``: as few prefixes as possible with the owners of ``prefixes``.

    Owners are those of longest-prefix matching, null values included, with
    the smallest of conflicting ones.  Addresses without an owner stay
    uncovered.  Invalid rows, IPv6 rows and repeated rows change nothing.
    """
    order = F.struct(*(f(c) for c in OWNER for f in (lambda c: F.col(c).isNull().alias(f"no_{c}"), F.col)))
    own = valid_prefixes(prefixes).groupBy("prefix_len", "network").agg(F.min(order).alias("o")).select("prefix_len", "network", *(f"o.{c}" for c in OWNER))
    own = store(own, "prefix-owners")
    # An owner is named by the first prefix it has.
    owners = store(own.groupBy(*OWNER).agg(F.min(F.col("prefix_len") * 2**32 + F.col("network")).alias("owner")), "owner-names")
    named = reduce(lambda a, b: a & b, (own[c].eqNullSafe(owners[c]) for c in OWNER))
    own = store(own.join(owners, named).select("prefix_len", "network", "owner"), "named-prefixes")

    def inside(length: int) -> DataFrame:
        """The prefixes and inherited owner of every group whose root has ``length``."""
        held = own.where(F.col("prefix_len") > length) if length else own
        root = F.shiftright("network", 32 - length).alias("root")
        place = F.shiftright("network", 24 - length).bitwiseAND(F.lit(_WIDTH - 1)).cast("int")
        rows = held.where(F.col("prefix_len") <= length + 8).select(
            root, place.alias("place"), F.expr(f"cast(shiftleft(1, {length + 8} - prefix_len) as int)").alias("size"), F.array("owner").alias("owners")
        )
        if not length:
            return rows
        # Whoever owns the whole group by the longest prefix above it.
        groups = held.select(root).distinct().select("root", F.explode(F.sequence(F.lit(0), F.lit(length))).alias("prefix_len"))
        start = F.expr(f"shiftleft(shiftright(root, {length} - prefix_len), 32 - prefix_len)").alias("network")
        above = groups.select("root", "prefix_len", start).join(own, ["prefix_len", "network"]).groupBy("root")
        return rows.union(above.agg(F.max_by("owner", "prefix_len").alias("owner")).select("root", F.lit(0), F.lit(_WIDTH), F.array("owner")))

    groups, lower = {}, None
    for length in _ROOTS:
        rows = inside(length)
        if lower is not None:
            place = F.col("root").bitwiseAND(F.lit(_WIDTH - 1)).cast("int")
            rows = rows.union(lower.select(F.shiftright("root", 8), place, F.lit(0), "owners"))
        groups[length] = store(rows, "prefix-groups")
        lower = store(groups[length].groupBy("root").applyInArrow(_cheapest, "root long, owners array<long>"), "cheapest-owners")

    found, inherited = [], own.select(F.lit(0).cast("long").alias("root"), F.lit(None).cast("long").alias("owner")).limit(0)
    for length in reversed(_ROOTS):
        both = groups[length].groupBy("root").cogroup(inherited.groupBy("root"))
        chosen = store(both.applyInArrow(_chosen, "root long, length int, place long, owner long"), "chosen-prefixes")
        inherited = chosen.where("length = -1").select((F.col("root") * _WIDTH + F.col("place")).alias("root"), "owner")
        size = F.lit(length) + F.col("length")
        network = F.expr(f"shiftleft(shiftleft(root, length) + place, 32 - {length} - length)")
        found.append(chosen.where("length >= 0").select(network.alias("network"), size.alias("size"), "owner"))
    octets = (F.shiftright("network", s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0))
    cidr = F.concat(F.concat_ws(".", *octets), F.lit("/"), F.col("size").cast("string"))
    return reduce(DataFrame.union, found).join(owners, "owner").select(cidr.alias("cidr"), *OWNER)
