"""Runs of repeated words against a version that tries every period at every place."""

import numpy as np
import pytest

from crawlwatch.llm import periodic_runs


def plain_runs(words, min_words=24, min_periods=3):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, min_periods * period) and (start, end) not in found:
                found[start, end] = (start, end - start, period)  # the smallest period comes first
            start = end - period + 1
    return sorted(found.values(), key=lambda r: (r[0], r[2]))


def made_up_sequences(rng):
    """Random words with runs of every period put in, some of them inside one another."""
    for _ in range(250):
        n, kinds = int(rng.integers(0, 700)), int(rng.choice([2, 3, 50]))
        words = rng.integers(0, kinds, n)
        for _ in range(rng.integers(0, 4)):
            if n > 30:
                a, period = int(rng.integers(0, n - 20)), int(rng.integers(1, n // 3))
                end = min(n, a + int(period * rng.uniform(2.5, 6)))
                words[a:end] = np.resize(words[a : a + period], end - a)
        yield words


def test_runs_equal_the_plain_search():
    texts = list(made_up_sequences(np.random.default_rng(4)))
    got = periodic_runs.find_runs(np.concatenate(texts), np.array([len(t) for t in texts]), 24)
    want = [plain_runs(t.tolist()) for t in texts]
    assert got == want
    periods = {r[2] for held in want for r in held}
    assert len(periods) > 60 and max(periods) > 150


def test_sequence_that_defeats_the_hashes():
    """Sums of powers can't tell the two halves of this sequence of two words apart."""
    words = np.array([i.bit_count() % 2 for i in range(1 << 13)])
    assert periodic_runs.find_runs(words, np.array([len(words)]), 24) == [[]]
    words = np.concatenate([words[:4000], [2], np.resize(words[:700], 2500), [3]])
    assert periodic_runs.find_runs(words, np.array([len(words)]), 24) == [plain_runs(words.tolist())]


def test_texts_lose_all_but_the_first_period(docs, nothing):
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == docs.count() and any(r.runs for r in got)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in got:
        words = texts[r.doc_id].encode().split()
        runs = plain_runs(words) if len(words) < 1000 else []
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.collapse_runs(nothing).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(docs, min_periods=2)
