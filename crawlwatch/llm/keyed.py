"""Looking up the hashed words or n-grams of all texts in all other texts.

Texts are dealt into groups by their id.  Each group sends every distinct key
that it holds once to the bucket the key belongs to, packed into one row for
each bucket; the bucket compares what the groups sent and answers each of
them.  A key that a third of all texts hold so costs its bucket one entry for
each group, and neither a group nor a bucket grows with the corpus: there are
more of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlwatch.llm.texts import numbered_words, utf8

#: Text of one group, and text whose keys meet in one bucket, in bytes.
GROUP_BYTES = 8 << 20
BUCKET_BYTES = 24 << 20


def deal(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, int]:
    """``part, id, text`` with the group of every row, and the number of buckets for its keys.

    Every use of the result shares one shuffle of the texts.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups, buckets = (max(least, -(-size // n)) for n in (GROUP_BYTES, BUCKET_BYTES))
    part = F.pmod(F.xxhash64(F.col(id_column), F.lit(1)), F.lit(groups)).cast("int")
    return docs.select(part.alias("part"), F.col(id_column).alias("id"), F.col(text_column).alias("text")), buckets


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of ``texts``, and the word count of each text."""
    words, counts, distinct = numbered_words(texts)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[words], counts


def in_order(table: pa.Table) -> pa.Table:
    """A group's rows by id, so that its words lie in the order of the corpus."""
    return table.sort_by([("id", "ascending"), ("text", "ascending")])


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that ``keys`` belong to, with the places of its keys, in their order."""
    bucket = bucket_of(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:]):
        yield int(bucket[order[a]]), order[a:b]


def unpack(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers packed into a binary column, behind one another, and how many each row has."""
    blobs = column.to_pylist()
    return np.frombuffer(b"".join(blobs), kind), np.array([len(b) for b in blobs], np.int64) // np.dtype(kind).itemsize


def send(dealt: DataFrame, work: Callable[[pa.Table], Iterator[dict]], columns: str, answers: DataFrame | None = None) -> DataFrame:
    """One row for each group and bucket, from ``work`` over the group's texts and the answers it has got."""
    schema, kinds = _schema(columns), f"part int, bucket int, {columns}"

    def rows(table: pa.Table, *got: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.Table.from_pylist([], schema)
        part = table["part"][0].as_py()
        return pa.Table.from_pylist([{"part": part, **r} for r in work(in_order(table), *got)], schema)

    if answers is None:
        return dealt.groupBy("part").applyInArrow(lambda table: rows(table), kinds)
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(lambda table, got: rows(table, got), kinds)


def answer(sent: DataFrame, work: Callable[[pa.Table], Iterator[dict]], columns: str) -> DataFrame:
    """One row for each group that a bucket answers, from ``work`` over all that the bucket was sent."""
    schema = _schema(columns)

    def rows(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        return pa.Table.from_pylist([{"bucket": bucket, **r} for r in work(table.sort_by("part"))], schema)

    return sent.groupBy("bucket").applyInArrow(rows, f"part int, bucket int, {columns}")


def _schema(columns: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([("part", pa.int32()), ("bucket", pa.int32()), *((n, kinds[k]) for n, k in map(str.split, columns.split(", ")))])
