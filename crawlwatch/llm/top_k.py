"""Exact top-k search by inner product, without random access.

Every dimension of a block of vectors is a list sorted by its values.  The
lists are read from the end that helps a query, all to the same depth.  What
has been read gives each vector a lower and an upper bound of its score: an
unread value lies between the last one read and the end of its list.  Reading
stops for a query once no more than a few vectors can still qualify; only
these get exact scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
#: A query stops reading when at most so many times ``k`` vectors can qualify.
OPEN = 8


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    vectors = column.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width)[None, :] < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def search_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the vectors that can be among its ``k`` best, ties included.

    ``own`` marks, by query and vector, pairs that don't count.
    """
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    lists = np.sort(vectors, axis=0)
    n, found, open_ = len(vectors), [None] * len(queries), np.arange(len(queries))
    for depth in (n // 16, n // 4, n):
        if not depth or not len(open_):
            continue
        high, low = lists[n - depth], lists[depth - 1]
        top, bottom = vectors >= high, vectors <= low
        p, m = plus[open_], minus[open_]
        upper = p @ np.where(top, vectors, high).T + m @ np.where(bottom, vectors, low).T
        lower = p @ np.where(top, vectors, lists[0]).T + m @ np.where(bottom, vectors, lists[-1]).T
        upper[own[open_]] = lower[own[open_]] = -np.inf
        least = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(p), -np.inf)
        possible = (upper >= least[:, None]) & ~own[open_]
        done = (possible.sum(1) <= OPEN * k) | (depth == n)
        for i, row in zip(open_[done], possible[done]):
            found[i] = np.flatnonzero(row)
        open_ = open_[~done]
    return found


def top_k(
    vectors: DataFrame, every: int, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``query_id, rank, <id>, score``: the ``k`` best rows for each row whose id is divisible by ``every``.

    Components count as ``floor(scale * x)``; the score is the inner product,
    ties go to the smaller id, and a query's own id is left out.  Vectors that
    are null or hold a null or non-finite component take no part; missing
    components of shorter vectors count as zero.  Rows that repeat an id are
    candidates of their own but one query.  Scores beyond 64 bits are clipped.
    """
    value = F.col(vector_column)
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), value.cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & value.isNotNull() & ~odd
    )
    queries = rows.where(F.col("id") % every == 0).dropDuplicates(["id"])
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks, groups = max(1, -(-n // BLOCK)), max(1, -(-queries.count() // BLOCK))

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Every row in its own part, once for each part of the other side."""
        part = F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int")
        return df.select("id", "vector", part.alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "id", "score")})
        ids, candidates = left["id"].to_numpy(), right["id"].to_numpy()
        asked, held = (np.floor(scale * _matrix(t["vector"], width)) for t in (left, right))
        found = search_block(asked, held, ids[:, None] == candidates[None, :], k)
        out = []
        for i, near in enumerate(found):
            scores = held[near] @ asked[i]
            best = np.lexsort((candidates[near], -scores))[:k]
            out.append((np.full(len(best), ids[i]), candidates[near][best], np.clip(scores[best], -(2.0**63), 2.0**63 - 1024).astype(np.int64)))
        return pa.table({c: np.concatenate([o[j] for o in out]) for j, c in enumerate(("query_id", "id", "score"))})

    asked = dealt(queries, "query_part", groups, "part", blocks).groupBy("query_part", "part")
    held = dealt(rows, "part", blocks, "query_part", groups).groupBy("query_part", "part")
    best = asked.cogroup(held).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
