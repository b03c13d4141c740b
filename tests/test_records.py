"""Quoted records with line feeds, cut into splits at any place."""

import csv
import io
import os
import random
import tempfile

import pytest

from crawlwatch.sources import lookups, records


@pytest.fixture
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for n in names:
        spark.conf.set(n, "2000")
    yield
    for n, v in zip(names, before):
        spark.conf.set(n, v)


def made_up_owners(n):
    """Invented owner rows; names hold commas, quotes, blanks and line ends, some over many lines."""
    rnd = random.Random(n)
    parts = ["Orbital", ",", '"', " ", "\n", "\r\n", "Hosting", "é", "\n\n", ""]
    for i in range(n):
        name = "".join(rnd.choice(parts) for _ in range(rnd.choice([0, 1, 3, 3, 200 if i % 97 == 0 else 4])))
        yield (f"10.0.{i // 256}.{i % 256}", rnd.choice([None, i]), rnd.choice([None, name]), rnd.choice([None, "DE", ""]))


@pytest.mark.parametrize("block_bits", [2, 10])
def test_one_large_file_is_read_by_many_tasks(spark, small_splits, monkeypatch, block_bits):
    monkeypatch.setattr(records, "_BLOCK_BITS", block_bits)
    rows = list(made_up_owners(2500))
    out = tempfile.mkdtemp(prefix="crawlwatch-csv-") + "/owners"
    df = spark.createDataFrame(rows, lookups.LOOKUP_SCHEMAS["owners"])
    lookups.write_lookup(df.coalesce(1), out)
    (name,) = [n for n in os.listdir(out) if n.endswith(".txt")]
    assert spark.read.text(f"{out}/{name}").rdd.getNumPartitions() > 10
    back = lookups.read_lookup(spark, f"{out}/{name}", "owners")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_records_equal_those_of_a_plain_reader(spark, small_splits):
    """Files with carriage returns, blank lines and no line end at their end."""
    folder = tempfile.mkdtemp(prefix="crawlwatch-csv-")
    want = []
    for i in range(3):
        text = io.StringIO()
        writer = csv.writer(text, lineterminator="\r\n" if i else "\n")
        rows = [[str(k), f'line\n"{k}"\n' * (k % 3)] for k in range(400)]
        writer.writerows(rows)
        want += rows
        with open(f"{folder}/{i}.csv", "w", newline="") as f:
            f.write(text.getvalue().rstrip("\r\n") if i == 2 else text.getvalue() + "\n")
    got = [next(csv.reader(io.StringIO(r.record, newline=""))) for r in records.read_records(spark, folder).collect()]
    assert sorted(got) == sorted(want)
