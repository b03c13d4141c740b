"""Finding stretches of a text that repeat the same words over and over.

Inside a run with period q, every stretch of q words or more comes back after
q words and not before.  So for each scale, stretches of about that many words
are hashed, the smallest hashes of all windows are kept, and two neighbouring
equal ones show a run's period.  From there the run is extended both ways.
Periods too short for this are found by comparing the text with itself,
shifted by each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlwatch.llm.texts import inside, map_slices, mix, numbered_words, utf8

#: Periods up to this are found by shifting.
SHORT_PERIODS = 16
BASE = 0x9E3779B97F4A7C15
Run = tuple[int, int, int]  # start, end and period


class _Hashes:
    """Hashes of any stretch of a sequence, by sums of its values times powers of a base."""

    def __init__(self, values: np.ndarray):
        self.powers = np.full(len(values) + 1, BASE, np.uint64)
        self.powers[0] = 1
        self.powers = np.cumprod(self.powers)
        self.sums = np.append(np.uint64(0), np.cumsum(mix(values.astype(np.uint64) + np.uint64(1)) * self.powers[:-1]))

    def windows(self, length: int) -> np.ndarray:
        """One hash for each stretch of ``length``, equal for equal stretches."""
        sums = self.sums[length:] - self.sums[:-length]
        inverse = np.full(len(sums), pow(BASE, -1, 1 << 64), np.uint64)
        inverse[:1] = 1
        return mix(sums * np.cumprod(inverse))

    def equal(self, start: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches at ``start`` and ``shift`` places later are equal."""
        early = self.sums[start + length] - self.sums[start]
        return early * self.powers[shift] == self.sums[start + shift + length] - self.sums[start + shift]


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """Marks the keys that are smallest in some window of ``width`` neighbours."""

    def sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
        have = 1
        while 2 * have <= width:
            values, have = pick(values[:-have], values[have:]), 2 * have
        return pick(values[: len(values) - width + have], values[width - have :]) if width > have else values

    if len(keys) < width:
        return np.zeros(len(keys), bool)
    least = sliding(keys, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return sliding(padded, np.maximum) == keys


def _scales(longest: int) -> Iterator[tuple[int, int, int]]:
    """Periods from ``least`` to ``most``, with the windows of minima that are sure to meet them."""
    most = SHORT_PERIODS
    while 3 * (most + 1) <= longest:
        least, most = most + 1, most + 1 + most // 4
        # A run of three periods has this many stretches besides a whole period.
        yield least, most, 2 * least - most + 1


def _extended(hashes: _Hashes, start: np.ndarray, shift: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far the texts from ``first`` to ``end`` keep period ``shift`` around ``start``, by binary search."""
    low, high = np.zeros(len(start), np.int64), end - start - shift
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.equal(start, shift, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    back, high = np.zeros(len(start), np.int64), start - first
    while (back < high).any():
        middle = (back + high + 1) // 2
        same = hashes.equal(start - middle, shift, middle)
        back, high = np.where(same, middle, back), np.where(same, high, middle - 1)
    return start - back, start + shift + low


def _shorter_period(words: np.ndarray, start: int, end: int, period: int) -> bool:
    """Whether a run that keeps ``period`` three times or more also keeps a part of it."""
    parts, rest, factor = set(), period, 2
    while rest > 1:
        if rest % factor == 0:
            parts.add(period // factor)
            rest //= factor
        else:
            factor = factor + 1 if factor * factor <= rest else rest
    return any((words[start : end - p] == words[start + p : end]).all() for p in parts)


def _shifted_runs(words: np.ndarray, first: int, end: int, period: int, least: int) -> Iterator[Run]:
    """The stretches of ``least`` words or more from ``first`` to ``end`` that keep ``period``."""
    same = np.concatenate([[False], words[first : end - period] == words[first + period : end], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    for a, b in edges[edges[:, 1] - edges[:, 0] + period >= least].tolist():
        yield first + a, first + b + period, period


def _checked(
    words: np.ndarray, found: set[Run], firsts: np.ndarray, ends: np.ndarray, owner: np.ndarray, min_words: int, min_periods: int
) -> set[Run]:
    """``found``, compared word by word.  Where hashes were wrong, the text is compared with itself instead."""
    wrong = {r for r in found if not (words[r[0] : r[1] - r[2]] == words[r[0] + r[2] : r[1]]).all()}
    again = {(int(owner[start]), period) for start, _, period in wrong}
    shifted = (_shifted_runs(words, int(firsts[t]), int(ends[t]), p, max(min_words, min_periods * p)) for t, p in again)
    return (found - wrong).union(*shifted)


def find_runs(words: np.ndarray, counts: np.ndarray, min_words: int, min_periods: int = 3) -> list[list[tuple[int, int, int]]]:
    """For each text the ``start, length, period`` of its runs, by start and period.

    ``words`` are the numbered words of all texts and ``counts`` how many each
    has.  Runs have ``min_words`` words and ``min_periods`` (three or more)
    periods at least.
    """
    runs: list[list[tuple[int, int, int]]] = [[] for _ in counts]
    ends = np.cumsum(counts)
    # A run repeats at least so many neighbouring words; few texts do.
    repeat = max(1, min_words - min_words // min_periods)
    valid = np.flatnonzero(inside(counts, repeat))
    owner = np.repeat(np.arange(len(counts)), counts)
    keys = _Hashes(words).windows(repeat)[valid] ^ mix(owner[valid] + 1) if len(valid) else np.zeros(0, np.uint64)
    order = np.argsort(keys, kind="stable")
    twice = keys[order][1:] == keys[order][:-1]
    kept = np.unique(owner[valid[order[1:][twice]]])
    if not len(kept):
        return runs
    words = np.concatenate([words[ends[t] - counts[t] : ends[t]] for t in kept])
    sizes = counts[kept]
    ends = np.cumsum(sizes)
    firsts, owner, hashes = ends - sizes, np.repeat(np.arange(len(sizes)), sizes), _Hashes(words)
    found: set[Run] = set()
    for first, end in zip(firsts.tolist(), ends.tolist()):
        for period in range(1, min(SHORT_PERIODS, (end - first) // min_periods) + 1):
            found.update(_shifted_runs(words, first, end, period, max(min_words, min_periods * period)))
    for least, most, width in _scales(int(sizes.max())):
        valid = inside(sizes, most)
        keys = hashes.windows(most) if len(words) >= most else np.zeros(0, np.uint64)
        chosen = np.flatnonzero(_window_minima(keys, width) & valid[: len(keys)])
        order = chosen[np.argsort(keys[chosen] ^ mix(owner[chosen] + 1), kind="stable")]
        start, shift = order[:-1], np.diff(order)
        seed = (keys[start] == keys[order[1:]]) & (owner[start] == owner[order[1:]]) & (shift >= least) & (shift <= most)
        start, shift = start[seed], shift[seed]
        if len(start):
            a, b = _extended(hashes, start, shift, firsts[owner[start]], ends[owner[start]])
            long = b - a >= np.maximum(min_words, min_periods * shift)
            found.update(zip(a[long].tolist(), b[long].tolist(), shift[long].tolist()))
    for start, end, period in _checked(words, found, firsts, ends, owner, min_words, min_periods):
        if not _shorter_period(words, start, end, period):
            text = owner[start]
            runs[kept[text]].append((start - int(firsts[text]), end - start, period))
    for each in runs:
        each.sort(key=lambda r: (r[0], r[2]))
    return runs


def collapse_runs(
    docs: DataFrame, min_words: int = 24, min_periods: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``<id>, runs, collapsed`` for every row of ``docs``.

    ``runs`` is an array of ``start, length, period`` in words, by start and
    period.  A run is a stretch of at least ``min_words`` words and
    ``min_periods`` periods that can't be extended; its period is the smallest
    it has.  ``collapsed`` is the text with only the first period of each run,
    its words joined by single spaces.  Null, empty and blank texts have no
    runs and an empty ``collapsed``.  Repeated rows get equal results, and
    other columns are ignored.
    """
    if min_periods < 3:
        raise ValueError("runs need three periods or more")
    key = docs.schema[id_column].dataType.simpleString()
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = utf8(batch[text_column])
        words, counts, _ = numbered_words(texts)
        runs, collapsed = find_runs(words, counts, min_words, min_periods), []
        for text, held in zip(texts, runs):
            split = text.split()
            if held:
                gone = np.zeros(len(split), bool)
                for start, length, period in held:
                    gone[start + period : start + length] = True
                split = [split[i] for i in np.flatnonzero(~gone)]
            collapsed.append(b" ".join(split))
        named = [[dict(zip(("start", "length", "period"), r)) for r in held] for held in runs]
        columns = [batch[id_column], pa.array(named, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, [id_column, "runs", "collapsed"])

    schema = f"`{id_column}` {key}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_slices(docs.select(id_column, text_column), text_column, work, schema)
