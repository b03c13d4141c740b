"""Heavy address blocks against a version that counts every block of every length."""

import ipaddress
import os
from collections import Counter

import pytest

from crawlwatch.operators.address_blocks import heavy_address_blocks
from tests.conftest import data_root


def plain_blocks(texts, share=100):
    valid = [t.split(".") for t in texts if t and t.count(".") == 3 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) < 256 for p in t.split("."))]
    left = Counter(sum(int(p) << s for p, s in zip(parts, (24, 16, 8, 0))) for parts in valid)
    rows, all_hits, out = sum(left.values()), Counter(left), {}
    for length in range(32, -1, -1):
        blocks = {}
        for address, n in left.items():
            blocks.setdefault(address >> (32 - length), []).append((address, n))
        for block, held in blocks.items():
            own = sum(n for _, n in held)
            if 100 * own >= rows * 100 / share:
                total = sum(n for a, n in all_hits.items() if a >> (32 - length) == block)
                out[f"{ipaddress.IPv4Address(block << (32 - length))}/{length}"] = (total, own, len(held))
                for address, _ in held:
                    del left[address]
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_blocks_equal_the_plain_version(spark, scale):
    requests = spark.read.parquet(os.path.join(data_root(), scale, "requests.parquet"))
    got = {r.cidr: (r.hits, r.own_hits, r.own_addresses) for r in heavy_address_blocks(requests).collect()}
    assert got == plain_blocks([r.ip for r in requests.select("ip").collect()]) != {}
    assert heavy_address_blocks(requests.limit(0)).count() == 0
