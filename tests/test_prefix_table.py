"""The smallest prefix table against exhaustive search and against the owners of the table it came from."""

import ipaddress
import os
import random
from functools import lru_cache

import pytest

from crawlwatch.operators.owners import resolve_owners
from crawlwatch.operators.prefix_table import smallest_prefix_table
from tests.conftest import data_root

SCHEMA = "cidr string, asn bigint, as_name string, cc string"


def fewest(leaves):
    """The least number of prefixes for a row of 2**k addresses, by trying every owner at every node."""

    @lru_cache(None)
    def cost(start, size, inherited):
        held = leaves[start : start + size]
        if size == 1:
            return int(held[0] != inherited)
        split = lambda owner: cost(start, size // 2, owner) + cost(start + size // 2, size // 2, owner)
        own = [1 + split(o) for o in set(held)] if None not in held else []
        return min([split(inherited), *own])

    return cost(0, len(leaves), None)


def owner_of(table, address):
    """Longest-prefix match over ``(network, owner)`` pairs, the smallest owner first."""
    held = [(-n.prefixlen, o) for n, o in table if address in n]
    return min(held)[1] if held else None


def test_no_smaller_table_exists(spark):
    """Made-up tables over 64 addresses that reach across two groups of the tree."""
    rnd = random.Random(5)
    base = int(ipaddress.ip_address("10.0.1.224"))
    addresses = [ipaddress.ip_address(base - base % 64 + i) for i in range(64)]
    for _ in range(4):
        rows = []
        for _ in range(rnd.randint(1, 25)):
            length = rnd.randint(26, 32)
            net = ipaddress.ip_network((rnd.choice(addresses), length), strict=False)
            rows.append((str(net), rnd.randint(1, 3), "n", "DE"))
        got = smallest_prefix_table(spark.createDataFrame([*rows, ("10.0.0.0/40", 1, "n", "DE"), ("2001:db8::/32", 1, "n", "DE")], SCHEMA)).collect()
        before = [(ipaddress.ip_network(r[0]), r[1]) for r in rows]
        after = [(ipaddress.ip_network(r.cidr), r.asn) for r in got]
        owners = [owner_of(before, a) for a in addresses]
        assert [owner_of(after, a) for a in addresses] == owners
        assert len(got) == fewest(tuple(owners))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_owners_of_the_given_prefixes_stay(spark, scale):
    prefixes = spark.read.parquet(os.path.join(data_root(), scale, "prefixes.parquet"))
    small = spark.createDataFrame(smallest_prefix_table(prefixes).collect(), SCHEMA)
    rnd = random.Random(1)
    nets = [ipaddress.ip_network(r.cidr) for r in small.collect()]
    ends = [int(n[i]) + d for n in nets for i in (0, -1) for d in (-1, 0, 1)]
    values = {x for x in [*ends, *(rnd.getrandbits(32) for _ in range(2000)), *(0x0A000000 + rnd.getrandbits(24) for _ in range(5000))] if 0 <= x < 2**32}
    ips = spark.createDataFrame([(str(ipaddress.ip_address(x)),) for x in values], "ip string")
    owners = lambda table: {tuple(r) for r in resolve_owners(ips, table).select("ip", "asn", "as_name", "cc").collect()}
    assert owners(small) == owners(prefixes) != set()
    assert smallest_prefix_table(small).count() == small.count() <= prefixes.count()
