"""Near-duplicate texts by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlwatch.llm.texts import map_slices, utf8
from crawlwatch.operators.components import connected_components
from crawlwatch.spark import cut_lineage, store

UPPER, LOWER = (bytes(range(a, a + 26)) for a in b"Aa")
FOLD = bytes.maketrans(UPPER, LOWER)


def fingerprint(text: bytes, shingle: int) -> int:
    """64 bits, each set where over half of the text's shingle hashes set it.

    Shingles are runs of ``shingle`` words, lower-cased in A-Z, joined by
    spaces; a shorter text is one shingle, and a text without words gives 0.
    """
    words = text.translate(FOLD).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(n)), ">u8", n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, bits``: the fingerprint of every text as a signed 64-bit integer."""
    key = docs.schema[id_column].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = np.array([fingerprint(t, shingle) for t in utf8(batch[text_column])], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([batch[id_column], pa.array(bits)], [id_column, "bits"])

    return map_slices(docs.select(id_column, text_column), text_column, work, f"`{id_column}` {key}, bits long")


#: Fingerprints compared with one another in one task at most.
TILE = 4096
#: Reference fingerprints: any set will do, so long as it is the same everywhere.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 24, np.uint64)


def _shared_bits(distance: int) -> list[int]:
    """Masks so that fingerprints within ``distance`` bits agree under at least one.

    Of ``distance + 2`` blocks of bits, at least two stay untouched.
    """
    edges = np.linspace(0, 64, distance + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` after joining the trees of every ``a`` and ``b``; each points to its root."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def link_groups(groups: np.ndarray, bits: np.ndarray, distance: int) -> np.ndarray:
    """For each row the first row that it is linked to, inside its own group.

    Rows of a group follow one another.  The table of distances to the pivots
    discards a pair when any two entries differ by more than ``distance``; the
    rest are compared bit by bit.
    """
    table = np.bitwise_count(bits[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left, parent, step = np.arange(len(bits)), np.arange(len(bits)), 1
    ends = np.searchsorted(groups, groups, side="right")
    while len(left := left[left + step < ends[left]]):
        near = left
        for pivot in range(0, len(PIVOTS), 8):
            apart = np.abs(table[near, pivot : pivot + 8] - table[near + step, pivot : pivot + 8]).max(1)
            near = near[apart <= distance]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= distance]
        parent = _forest(parent, near, near + step)
        step += 1
    return parent


def _whole_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables of sorted rows that never end inside a group of equal ``column``."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            last = batch[column][-1]
            cut = int(np.searchsorted(batch[column].to_numpy(zero_copy_only=False), last.as_py()))
            if cut or (kept and kept[-1][column][-1] != last):
                yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
                kept = []
            kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """``a, b``: links that connect all ``prints`` (``node, bits``, distinct) within ``distance`` bits.

    Fingerprints meet in buckets of equal bits under a mask.  A bucket of more
    than ``TILE`` is dealt into tiles, and each pair of tiles goes to a task
    of its own.  Of each group only a spanning forest is returned, so a large
    class of near copies doesn't give all its pairs.
    """
    node = prints.schema["node"].dataType.simpleString()
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(_shared_bits(distance))))
    members = prints.select("node", "bits", F.inline(keys))
    sizes = members.groupBy("mask", "shared").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("bits"), tiles).cast("int")
    tiled = members.join(sizes, ["mask", "shared"]).select(
        "node", "bits", "mask", "shared", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other")
    )
    dealt = tiled.select("node", "bits", F.xxhash64("mask", "shared", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, "bucket"):
            parent = link_groups(rows["bucket"].to_numpy(), rows["bits"].to_numpy().view(np.uint64), distance)
            child = np.flatnonzero(parent != np.arange(len(parent)))
            nodes = rows["node"].combine_chunks()
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(child)), nodes.take(pa.array(parent[child]))], ["a", "b"])

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(work, f"a {node}, b {node}")


def near_duplicates(
    docs: DataFrame, shingle: int, distance: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``<id>, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 hex digits.  ``component_id`` is the smallest id
    reachable over fingerprints that differ in at most ``distance`` bits.
    Null, empty and blank texts share fingerprint zero, which links like any
    other.  Rows with equal fingerprints are one node, so a text with millions
    of copies costs no more than one.  A row with a null id gets the component
    of its fingerprint.
    """
    prints = cut_lineage(fingerprints(docs, shingle, id_column, text_column))
    nodes = cut_lineage(prints.groupBy("bits").agg(F.min(id_column).alias("node")))
    found = connected_components(near_links(nodes.where("node IS NOT NULL"), distance), "a", "b")
    classes = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "bits").select(
        id_column, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int, distance: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one row of each class of near-duplicates: the one with the smallest id.

    Null ids come last.  Of rows that repeat both id and text one stays, as of
    any other copies.  Null, empty and blank texts are one class, with all
    texts whose fingerprint is close to zero.
    """
    mark = F.xxhash64(F.coalesce(docs[text_column], F.lit("")))
    keyed = docs.select(F.struct(docs[id_column].alias("id"), mark.alias("mark")).alias("key"), docs[text_column].alias("text"))
    prints = cut_lineage(fingerprints(keyed, shingle, "key", "text"))
    nodes = cut_lineage(prints.select("bits").distinct().select(F.col("bits").alias("node"), "bits"))
    found = connected_components(near_links(nodes, distance), "a", "b").withColumnRenamed("node", "bits")
    rows = prints.groupBy("bits", "key").agg(F.count("*").alias("copies")).join(found, "bits", "left")
    first = F.min(F.struct(F.col("key.id").isNull().alias("last"), "key.id", "key.mark", "copies")).alias("first")
    kept = store(rows.groupBy(F.coalesce("component", "bits")).agg(first).select("first.*"), "kept-documents")

    def chosen(some: DataFrame) -> DataFrame:
        return docs.join(some, docs[id_column].eqNullSafe(some["id"]) & (mark == some["mark"]), "left_semi")

    return chosen(kept.where("copies = 1")).union(chosen(kept.where("copies > 1")).dropDuplicates([id_column]))
