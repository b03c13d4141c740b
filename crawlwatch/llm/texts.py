"""Reading text columns inside Arrow tasks: words, word numbers and bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text held at once by one task's numpy arrays, in bytes.
SLICE_BYTES = 2 << 20


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8; a null text is an empty one."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``most`` bytes of text each, never splitting a row."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
    edges = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [len(sizes)]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def map_slices(df: DataFrame, column: str, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """``df`` with ``work`` applied to bounded slices of its rows, in Arrow tasks without a shuffle."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield work(part)
            pa.default_memory_pool().release_unused()  # workers live on, and executors share their memory with them

    return df.mapInArrow(task, schema)


class Numbers(dict):
    """Numbers keys from 0 in the order they are first looked up."""

    def __missing__(self, key):
        self[key] = n = len(self)
        return n


def numbered_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Every word of ``texts`` as a number, the word count of each text, and the distinct words.

    Words are runs of anything but ASCII white space, which is what
    ``bytes.split`` gives.
    """
    numbers = Numbers()
    parts, counts = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = text.split()
        counts[i] = len(words)
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    return (np.concatenate(parts) if parts else np.zeros(0, np.int64)), counts, list(numbers)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that sums and products of them collide only by chance."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of ``length`` consecutive 64-bit values, by doubling."""
    out, have, done = np.zeros(max(0, len(values) - length + 1), np.uint64), values.astype(np.uint64), 0
    size = 1
    while length >> (size.bit_length() - 1):
        if length & size:
            out = out * _power(size) + have[done : done + len(out)]
            done += size
        have = have[: max(0, len(have) - size)] * _power(size) + have[size:]
        size *= 2
    return mix(out)


def _power(size: int) -> np.uint64:
    return np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64))


def inside(counts: np.ndarray, length: int) -> np.ndarray:
    """Marks, in the flat array of all words, the starts of windows that stay within one text."""
    ends = np.repeat(np.cumsum(counts), counts)
    return (np.arange(len(ends)) + length <= ends)[: max(0, len(ends) - length + 1)]


class WordNumbers:
    """Numbers words over many slices of text, so that a task works on each distinct word once.

    What the caller keeps by word number is void whenever ``forgot`` is set.
    """

    def __init__(self, most: int = 200_000):
        self.numbers, self.most, self.forgot = Numbers(), most, False

    def number(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The number of every word, the word count of each text, and the words not seen before."""
        if (forgot := len(self.numbers) > self.most):
            self.numbers = Numbers()
        self.forgot, known = forgot, len(self.numbers)
        words = [np.fromiter(map(self.numbers.__getitem__, t), np.int64, len(t)) for t in texts]
        counts = np.array([len(w) for w in words], np.int64)
        return (np.concatenate(words) if words else np.zeros(0, np.int64)), counts, list(islice(self.numbers, known, None))


def gathered(values: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``values``, which lie in groups of ``sizes`` behind one another, group by group in ``order``."""
    starts, wanted = (np.cumsum(sizes) - sizes)[order], sizes[order]
    ends = np.cumsum(wanted)
    return values[np.repeat(starts - ends + wanted, wanted) + np.arange(ends[-1] if len(ends) else 0)]
