"""Quality rules by repetition: how much of a text lies inside repeated n-grams and lines."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlwatch.llm.texts import inside, map_slices, mix, numbered_words, rolling, utf8

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; a text that breaks any is rejected."""

    min_words: int = 50
    #: Most of the words, in percent, that may lie in a repeated window of ``base_window`` words.
    base_window: int = 3
    max_repeat_words_percent: int = 50
    #: Largest share of the word characters inside n-grams that repeat an earlier one, by n.
    #: A short text that says one sentence twice stays below it.
    max_ngram_share: dict[int, float] = field(default_factory=lambda: {n: 0.2 for n in (5, 6, 7, 8, 9, 10)})
    #: Largest share of the word characters inside lines that repeat an earlier line.
    max_line_share: float = 0.2


COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, repeated_share double"


def _covered(words: np.ndarray, counts: np.ndarray, texts: np.ndarray, length: int, with_first: bool) -> np.ndarray:
    """Marks the words inside windows of ``length`` words found twice or more in their text."""
    valid = np.flatnonzero(inside(counts, length))
    keys = rolling(words, length)[valid] ^ texts[valid]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    if with_first:
        twice[order[:-1][same]] = True
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, valid[twice], 1)
    np.add.at(steps, valid[twice] + length, -1)
    return np.cumsum(steps[:-1]) > 0


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that repeat an earlier line, and the word bytes in them."""
    if b"\n" not in text:
        return 0, 0
    seen, repeated, size = set(), 0, 0
    for line in text.split(b"\n"):
        if words := line.split():
            key = line if len(line) < 64 else hashlib.blake2b(line, digest_size=16).digest()
            if key in seen:
                repeated, size = repeated + 1, size + sum(map(len, words))
            seen.add(key)
    return repeated, size


def measure(texts: list[bytes], rules: QualityRules) -> list[np.ndarray]:
    """The columns named in ``COLUMNS`` for ``texts``."""
    words, counts, distinct = numbered_words(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    salt = mix(owner + 1)
    hashes = mix(np.arange(1, len(distinct) + 1))[words]
    # Continuation bytes of UTF-8 are no characters of their own.
    chars = np.array([len(w) if w.isascii() else len(w.decode("utf-8", "replace")) for w in distinct], np.int64)[words]

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, len(texts)).astype(np.int64)

    word_chars = per_text(chars)
    symbols = np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64)
    repeat_words = per_text(_covered(hashes, counts, salt, rules.base_window, True))
    lines = np.array([_lines(t) for t in texts], np.int64).reshape(-1, 2)
    word_bytes = per_text(np.array([len(w) for w in distinct], np.int64)[words])
    failed = (counts < rules.min_words) | (100 * repeat_words > rules.max_repeat_words_percent * counts)
    kept = ~failed & (lines[:, 1] <= rules.max_line_share * word_bytes)
    share = np.zeros(len(texts))
    for length, most in rules.max_ngram_share.items():
        inside_repeats = per_text(chars * _covered(hashes, counts, salt, length, False)) / np.maximum(word_chars, 1)
        share = np.maximum(share, inside_repeats)
        kept &= inside_repeats <= most
    return [counts, word_chars, symbols, lines[:, 0], repeat_words, failed, kept, share]


def quality(docs: DataFrame, rules: QualityRules = QualityRules(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Repetition measures and the verdict ``kept`` for every row of ``docs``.

    A null or empty text has no words and fails.  ``repeated_share`` is the
    largest share of a text's word characters inside repeated n-grams of any
    length the rules name.  Repeated rows are judged one by one; other columns
    are ignored.
    """
    key = docs.schema[id_column].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = measure(utf8(batch[text_column]), rules)
        return pa.RecordBatch.from_arrays([batch[id_column], *map(pa.array, columns)], [id_column, *(c.split()[0] for c in COLUMNS.split(", "))])

    return map_slices(docs.select(id_column, text_column), text_column, work, f"`{id_column}` {key}, {COLUMNS}")


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    kept = [c.split()[0] for c in COLUMNS.split(", ")].index("kept")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(measure(utf8(batch[text_column]), rules)[kept]))

    return map_slices(docs, text_column, work, docs.schema)
