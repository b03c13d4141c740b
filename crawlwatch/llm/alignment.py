"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text into byte ranges.  Where a token of each ends at the
same byte, a group of tokens ends; tokens of a group that share bytes are
linked.  The shorter list of ends is looked up in the longer one by galloping:
steps that double from the word's start on, then a binary search between the
last two.  Common ends cut the groups, and the difference of the ranks of two
neighbouring ends is the range of tokens that overlap.

No token of either kind reaches over a single space between words, so a task
aligns every distinct word once, and a text is the sequence of its words.  How
many texts link two tokens is counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlwatch.llm.keyed import unpack
from crawlwatch.llm.texts import WordNumbers, gathered, slices
from crawlwatch.spark import store

#: Text whose links are counted together before they leave a task, in bytes.
PART_BYTES = 4 << 20
#: Words that are aligned together: the libraries' results take about a kilobyte a word until then.
ALIGNED_WORDS = 8192
#: Words whose alignment one task keeps for later texts.
KEPT_WORDS = 400_000
#: Texts in which not every single space begins a new word, and the spaces that do.
UNEVEN = re.compile(r"  |\s \s|^ | \Z")
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
SPACE = "▁"


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of ``wanted`` the first place from ``start`` on where ``ends`` is not below it.

    ``ends`` rises and is never below ``wanted`` to its end.
    """
    low, high, step = start.copy(), start.copy(), 1
    under = np.flatnonzero(ends[high] < wanted)
    while len(under):
        low[under] = high[under] + 1
        high[under] = np.minimum(high[under] + step, len(ends) - 1)
        under, step = under[ends[high[under]] < wanted[under]], 2 * step
    while len(apart := np.flatnonzero(low < high)):
        middle = (low[apart] + high[apart]) // 2
        below = ends[middle] < wanted[apart]
        low[apart] = np.where(below, middle + 1, low[apart])
        high[apart] = np.where(below, high[apart], middle)
    return low


def overlaps(
    ends: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which tokens end where one of the others does, and the first and last other that each overlaps.

    Words lie behind one another; ``sizes`` counts the tokens of each word.
    """
    last = gallop(ends, others, np.repeat(np.cumsum(other_sizes) - other_sizes, sizes))
    common = others[last] == ends
    first = np.append(0, (last + common)[:-1])
    return common, first, last


class Aligner:
    """Aligns words and keeps, by word number, their tokens, groups and links."""

    def __init__(self, byte_level: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("the model has pieces that reach over a word's end")
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        table = _byte_characters()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(table[c] for c in token) if all(c in table for c in token) else token.encode()
        self.a_lengths, self.b_lengths = (np.fromiter(map(len, t), np.int64, len(t)) for t in (self.a_bytes, self.b_bytes))
        # Each id as text with what can follow it: "," inside a group, "|" after its A ids, ";" after its B ids.
        self.spelled = [b"%d%s" % (i, end) for t, close in ((self.a_bytes, b"|"), (self.b_bytes, b";")) for end in (b",", close) for i in range(len(t))]
        self.words = WordNumbers(KEPT_WORDS)
        self.forget()

    def forget(self) -> None:
        self.groups: list[bytes] = []
        self.whole = np.zeros(0, bool)
        self.counts = np.zeros((0, 4), np.int64)  # tokens of A and B, groups, links
        self.links = np.zeros(0, np.int64)

    def number(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts by number, and how many each text has; new words are aligned."""
        split = [[] if not t else BETWEEN.split(t) if UNEVEN.search(t) else t.split(" ") for t in texts]
        words, counts, new = self.words.number(split)
        if self.words.forgot:
            self.forget()
        if new:
            aligned = [self._align(new[i : i + ALIGNED_WORDS]) for i in range(0, len(new), ALIGNED_WORDS)]
            self.whole, self.counts, self.links = (np.concatenate([kept, *more]) for kept, *more in zip((self.whole, self.counts, self.links), *aligned))
        return words, counts

    def _align(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keeps the groups of ``words`` and returns which are whole, their counts and their links."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1)
        whole = np.zeros(len(words), bool)
        for i, w in enumerate(words):
            text = b" " + w.encode()
            whole[i] = text == b"".join([self.a_bytes[t] for t in a[i]]) == b"".join([self.b_bytes[t] for t in b[i]])
            if not whole[i]:
                a[i] = b[i] = ()
        a_sizes, b_sizes = (np.fromiter(map(len, t), np.int64, len(t)) for t in (a, b))
        a, b = (np.fromiter((i for ids in t for i in ids), np.int64) for t in (a, b))
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        if len(a) <= len(b):
            common, first, last = overlaps(a_ends, a_sizes, b_ends, b_sizes)
            a_last, b_last = common, np.isin(np.arange(len(b)), last[common])
        else:
            common, first, last = overlaps(b_ends, b_sizes, a_ends, a_sizes)
            a_last, b_last = np.isin(np.arange(len(a)), last[common]), common
        spans = last - first + 1
        own = np.repeat(np.arange(len(spans)), spans)
        other = np.arange(len(own)) - np.repeat(np.cumsum(spans) - spans - first, spans)
        links = a[own] * len(self.b_bytes) + b[other] if len(a) <= len(b) else a[other] * len(self.b_bytes) + b[own]
        word = np.repeat(np.arange(len(words)), a_sizes if len(a) <= len(b) else b_sizes)
        n_links = np.bincount(word, spans, len(words)).astype(np.int64)
        n_groups = np.bincount(word, common, len(words)).astype(np.int64)
        # Group by group, first the A ids, then the B ids.
        group = np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1])
        code = np.concatenate([a + len(self.a_bytes) * a_last, 2 * len(self.a_bytes) + b + len(self.b_bytes) * b_last])
        spelled = list(map(self.spelled.__getitem__, code[np.argsort(group, kind="stable")].tolist()))
        at = np.append(0, np.cumsum(a_sizes + b_sizes)).tolist()
        self.groups += [b"".join(spelled[i:j]) for i, j in zip(at, at[1:])]
        return whole, np.stack([a_sizes, b_sizes, n_groups, n_links], 1), links


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, and the other bytes,
    in their order, for the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def load(byte_level: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_level, piece_model)


def _totals(words: np.ndarray, counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each text the sum of its words' ``values``."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values[words], 0)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def align_tokens(
    docs: DataFrame,
    byte_level: str,
    piece_model: bytes,
    with_groups: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``<id>, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256[, groups]`` for every row of ``docs``.

    A is a byte-level tokenizer (the content of its JSON file), B a
    SentencePiece BPE model; both encode a space and the text.  ``groups`` has
    the ids of each group as ``a,a|b,b``, joined by semicolons.  A linked pair
    of ids counts the rows that hold it: ``count_sum`` adds this up over a
    text's links, and ``n_best`` are the links whose count is the highest of
    their A id.

    Null and empty texts, and texts that a tokenizer doesn't give back byte
    for byte, have no tokens: all counts are 0 and both strings empty.
    Repeated rows count one by one; other columns are ignored.
    """
    key = docs.schema[id_column].dataType.simpleString()
    counted = ["n_a", "n_b", "n_groups", "n_links"]
    strings = ["groups_sha256", *(["groups"] if with_groups else [])]
    packed = ["words", "pairs", "texts", "links", "sizes"]

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part = load(byte_level, piece_model), TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in slices(batch, text_column, PART_BYTES):
                words, counts = aligner.number(rows[text_column].to_pylist())
                whole = (_totals(words, counts, (~aligner.whole).astype(np.int64)) == 0) & (counts > 0)
                words, counts = words[np.repeat(whole, counts)], np.where(whole, counts, 0)
                groups = [b"".join(map(aligner.groups.__getitem__, w.tolist()))[:-1] for w in np.split(words, np.cumsum(counts)[:-1])]
                digests = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
                totals = _totals(words, counts, aligner.counts)
                # The part's own numbers for its words and for the pairs that these link.
                own, place = np.unique(words, return_inverse=True)
                sizes = aligner.counts[own, 3]
                pairs, links = np.unique(gathered(aligner.links, aligner.counts[:, 3], own), return_inverse=True)
                owner = np.repeat(np.arange(len(counts)), counts)
                held = np.unique(owner * max(1, len(own)) + place)
                held_by, held = np.divmod(held, max(1, len(own)))
                linked = np.unique(np.repeat(held_by, sizes[held]) * max(1, len(pairs)) + gathered(links, sizes, held))
                texts = np.bincount(linked % max(1, len(pairs)), minlength=len(pairs))
                place = place[np.lexsort((place, owner))].astype("<u4")  # sorted numbers compress well
                first = [pairs.astype("<i8"), texts.astype("<u4"), links.astype("<u4"), sizes.astype("<u4")]
                none = [None] * (len(counts) - 1)
                columns = [
                    pa.array(np.full(len(counts), part)),
                    rows[id_column],
                    *(pa.array(totals[:, i]) for i in range(4)),
                    pa.array(digests, pa.string()),
                    *([pa.array(groups, pa.binary()).cast(pa.string())] if with_groups else []),
                    pa.array([w.tobytes() for w in np.split(place, np.cumsum(counts)[:-1])], pa.binary()),
                    *(pa.array([v.tobytes(), *none], pa.binary()) for v in first),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "id", *counted, *strings, *packed])
                part += 1
            pa.default_memory_pool().release_unused()

    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, pairs, texts in zip(*(batch[c].to_pylist() for c in ("part", "pairs", "texts"))):
                pairs = np.frombuffer(pairs, "<i8")
                columns = [np.full(len(pairs), part), pairs, np.frombuffer(texts, "<u4").astype(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["part", "pair", "texts"])

    output = [id_column, *counted, "n_best", "count_sum", *strings]

    def summed(table: pa.Table, answers: pa.Table) -> pa.Table:
        head = table.filter(table["pairs"].is_valid())
        pairs, links, sizes = (unpack(head[c], k)[0] for c, k in (("pairs", "<i8"), ("links", "<u4"), ("sizes", "<u4")))
        found = np.zeros((len(pairs), 2), np.int64)
        found[np.searchsorted(pairs, answers["pair"].to_numpy())] = np.stack([answers["best"].to_numpy(), answers["count"].to_numpy()], 1)
        by_word = _totals(links.astype(np.int64), sizes.astype(np.int64), found)
        best, count = _totals(*unpack(table["words"], "<u4"), by_word).T
        columns = [table["id"], *(table[c] for c in counted), pa.array(best), pa.array(count), *(table[c] for c in strings)]
        return pa.Table.from_arrays(columns, output)

    kinds = ", ".join([*(f"{c} long" for c in counted), *(f"{c} string" for c in strings), *(f"{c} binary" for c in packed)])
    texts = store(docs.select(id_column, text_column).mapInArrow(task, f"part long, id {key}, {kinds}"), "aligned-texts")
    pairs = texts.where("pairs IS NOT NULL").select("part", "pairs", "texts").mapInArrow(unpacked, "part long, pair long, texts long")
    corpus = pairs.groupBy("pair").agg(F.sum("texts").alias("count"))
    a_id = F.expr(f"pair div {load(byte_level, piece_model).b.get_piece_size()}")
    highest = F.max("count").over(Window.partitionBy(a_id))
    corpus = corpus.select("pair", "count", (F.col("count") == highest).cast("long").alias("best"))
    answers = pairs.select("part", "pair").join(corpus, "pair")
    schema = ", ".join([f"`{id_column}` {key}", *(f"{c} long" for c in [*counted, "n_best", "count_sum"]), *(f"{c} string" for c in strings)])
    return texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(summed, schema)
