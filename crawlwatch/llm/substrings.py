"""Removing passages that occur earlier in the corpus, by fixed-block anchors.

Every text is cut into blocks of half a window that do not overlap, and these
blocks are indexed.  Wherever a repeated window lies, one whole block of the
earlier text is inside it, so the rolling half-windows of all texts find it.
Only around such hits are whole windows compared, which extends each hit to
the maximal exact repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlwatch.llm.keyed import answer, bucket_of, by_bucket, deal, hashed_words, in_order, send, unpack
from crawlwatch.llm.texts import inside, rolling, utf8


def _windows(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every window that stays within one text."""
    starts = np.flatnonzero(inside(counts, length))
    return starts, rolling(words, length)[starts]


def _twice(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _short(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32 bits of each key, all that is sent of a block."""
    return bucket_of(keys, buckets).astype(np.uint64) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def remove_repeats(
    docs: DataFrame, window: int = 20, with_text: bool = True, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``<id>, n_words, n_removed, kept_sha256[, kept]`` for every row of ``docs``.

    A word is removed when a window of ``window`` words that covers it also
    starts earlier: in a text with a smaller id, or earlier in its own text.
    ``kept`` is what is left, joined by single spaces, and ``kept_sha256`` its
    SHA-256.  Ids are integers; rows with one id follow one another in the
    order of their texts, null ids come last.  Null, empty and blank texts
    have no words.
    """
    block = window // 2
    dealt, buckets = deal(docs, id_column, text_column)

    def blocks(table: pa.Table) -> Iterator[dict]:
        words, counts = hashed_words(utf8(table["text"]))
        starts, keys = _windows(words, counts, block)
        begins = np.repeat(np.cumsum(counts) - counts, counts)[starts]
        anchor = (starts - begins) % block == 0
        index = np.unique(_short(keys[anchor], buckets))
        probes = np.setdiff1d(_short(keys[~anchor], buckets), index, assume_unique=False)
        for kind, sent in enumerate((index, probes)):
            bucket = (sent >> np.uint64(32)).astype(np.int32)
            edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
            for a, b in zip(edges, edges[1:]):
                yield {"bucket": int(bucket[a]), "kind": kind, "keys": sent[a:b].astype("<u4").tobytes()}

    def shared_blocks(table: pa.Table) -> Iterator[dict]:
        keys, sizes = unpack(table["keys"], "<u4")
        anchor = np.repeat(table["kind"].to_numpy() == 0, sizes)
        parts = np.repeat(table["part"].to_numpy(), sizes)
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order].astype(np.int64), prepend=-1))
        hit = (np.diff(np.append(first, len(keys))) > 1) & np.logical_or.reduceat(anchor[order], first)
        found = np.zeros(len(keys), bool)
        found[order] = np.repeat(hit, np.diff(np.append(first, len(keys))))
        keys, parts = keys[found], parts[found]
        edges = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:]):
            yield {"part": int(parts[a]), "keys": keys[a:b].tobytes()}

    def around_hits(table: pa.Table, hits: pa.Table) -> Iterator[dict]:
        words, counts = hashed_words(utf8(table["text"]))
        starts, keys = _windows(words, counts, block)
        short, sizes = unpack(hits["keys"], "<u4")
        known = np.repeat(hits["bucket"].to_numpy().astype(np.uint64), sizes) << np.uint64(32) | short
        near = np.zeros(len(words) + 1, np.int64)
        near[starts[np.isin(_short(keys, buckets), known) | _twice(keys)] + 1] = 1
        near = np.cumsum(near)
        starts, keys = _windows(words, counts, window)
        beside = near[starts + window - block + 1] > near[starts]  # a hit begins inside and ends inside
        keys, first = np.unique(keys[beside], return_index=True)
        ids = np.repeat(_ids(table), counts)[starts[beside][first]]
        for bucket, at in by_bucket(keys, buckets):
            yield {"bucket": bucket, "keys": keys[at].tobytes(), "ids": ids[at].tobytes()}

    def earlier(table: pa.Table) -> Iterator[dict]:
        (keys, sizes), (ids, _) = unpack(table["keys"], "<u8"), unpack(table["ids"], "<i8")
        parts = np.repeat(table["part"].to_numpy(), sizes)
        order = np.lexsort((ids, keys))
        later = np.zeros(len(keys), bool)
        later[order[1:]] = keys[order][1:] == keys[order][:-1]
        keys, parts = keys[later], parts[later]
        edges = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:]):
            yield {"part": int(parts[a]), "keys": keys[a:b].tobytes()}

    names = [id_column, "n_words", "n_removed", "kept_sha256", *(["kept"] if with_text else [])]

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        table = in_order(table)
        texts = utf8(table["text"])
        words, counts = hashed_words(texts)
        starts, keys = _windows(words, counts, window)
        again = np.ones(len(keys), bool)
        again[np.unique(keys, return_index=True)[1]] = False
        again |= np.isin(keys, unpack(repeats["keys"], "<u8")[0])
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, starts[again], 1)
        np.add.at(steps, starts[again] + window, -1)
        gone = np.cumsum(steps[:-1]) > 0
        ends = np.cumsum(counts)
        removed = np.append(0, np.cumsum(gone))[ends] - np.append(0, np.cumsum(gone))[ends - counts]
        kept = [
            b" ".join(np.array(t.split(), object)[~gone[e - n : e]]) if r else b" ".join(t.split())
            for t, e, n, r in zip(texts, ends, counts, removed)
        ]
        columns = [table["id"], pa.array(counts), pa.array(removed), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())]
        return pa.Table.from_arrays(columns + [pa.array(kept, pa.binary()).cast(pa.string())] * with_text, names)

    sent = send(dealt, blocks, "kind int, keys binary")
    hits = answer(sent, shared_blocks, "keys binary")
    candidates = send(dealt, around_hits, "keys binary, ids binary", hits)
    repeats = answer(candidates, earlier, "keys binary")
    key = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {key}, n_words long, n_removed long, kept_sha256 string" + ", kept string" * with_text
    return dealt.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(cut, schema)


def _ids(table: pa.Table) -> np.ndarray:
    """The ids as 64-bit integers, null as the largest."""
    return table["id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
