"""Scoring texts with a word model by deleted interpolation.

The probability of a word mixes its maximum-likelihood estimate after the
previous word with a smoothed estimate by frequency alone.  How much each
counts depends on how often the previous word was seen.  The weights are
learned by expectation-maximisation on held-out counts: every training token
is left out of the counts in its turn and then predicted from the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlwatch.llm.keyed import answer, by_bucket, deal, hashed_words, in_order, send, unpack
from crawlwatch.llm.texts import mix, utf8
from crawlwatch.spark import store

END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: Previous words are classed by the power of two of their count.
CLASSES = 40
#: Ratios of the two estimates are binned by 32nds of a power of two to learn the weights.
BINS, BIN_WIDTH, BIN_ZERO = 4096, 1 / 32, 2048


_FOLD = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


@dataclass(frozen=True)
class _Group:
    """A group's texts as one row of hashed words: each text a start, its words and an end."""

    table: pa.Table
    words: np.ndarray
    pairs: np.ndarray  #: of each word with the one before it; meaningless at a start
    sizes: np.ndarray
    held_out: np.ndarray

    @staticmethod
    def of(table: pa.Table, folds: int) -> _Group:
        table = in_order(table)
        words, counts = hashed_words([t.translate(_FOLD) for t in utf8(table["text"])])
        ends = np.cumsum(counts)
        words = np.insert(words, np.stack([ends - counts, ends], 1).ravel(), np.tile([START, END], len(counts)))
        pairs = mix(np.roll(words, 1) * np.uint64(0x9E3779B97F4A7C15) + words)
        held_out = np.array([zlib.crc32(str(i).encode()) % folds == 0 for i in table["id"].to_pylist()], bool)
        return _Group(table, words, pairs, counts + 2, held_out)

    def keys(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For words, then pairs: the distinct keys, their training counts, and the place of every key among them."""
        train = np.repeat(~self.held_out, self.sizes)
        for kind, keys in enumerate((self.words, self.pairs)):
            distinct, place = np.unique(keys, return_inverse=True)
            yield kind, distinct, np.bincount(place, train, len(distinct)).astype(np.int64), place


def _packed(counts: np.ndarray) -> bytes:
    """``counts`` in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _unpacked(column: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """The counts of all rows, behind one another; ``sizes`` says how many each row has."""
    rows = [np.frombuffer(b, f"<u{len(b) // n}").astype(np.int64) for b, n in zip(column.to_pylist(), sizes.tolist()) if n]
    return np.concatenate(rows) if rows else np.zeros(0, np.int64)


def _bin(ratio: np.ndarray) -> np.ndarray:
    """Bin 0 is for a ratio of nothing."""
    with np.errstate(divide="ignore"):
        power = np.log2(ratio)
    return np.where(ratio > 0, np.clip(np.nan_to_num(power, neginf=0) / BIN_WIDTH + BIN_ZERO, 1, BINS - 1), 0).astype(np.int64)


def learn_weights(held_out: np.ndarray, scale: float, rounds: int = 100) -> np.ndarray:
    """The weight of the estimate after the previous word, for each class of that word.

    ``held_out`` counts left-out tokens by class and by bin of the ratio of
    the two estimates, up to the factor ``scale``.
    """
    ratio = np.where(np.arange(BINS) > 0, 2.0 ** ((np.arange(BINS) + 0.5 - BIN_ZERO) * BIN_WIDTH), 0.0) * scale
    weight, total = np.full(CLASSES, 0.5), held_out.sum(1)
    for _ in range(rounds):
        share = weight[:, None] * ratio / (weight[:, None] * ratio + 1 - weight[:, None])
        weight = np.where(total > 0, np.clip((held_out * share).sum(1) / np.maximum(total, 1), 1e-6, 1 - 1e-6), 0.0)
    return weight


def score_texts(
    docs: DataFrame, folds: int = 10, added: float = 0.1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``<id>, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from all texts but one fold in ``folds``, by the CRC-32
    of the id.  Tokens are the words, lower-cased in A-Z, and one end.
    ``base_score`` is the log10 probability of the text by word frequency
    alone, with ``added`` on every count and one place for unknown words;
    ``score`` is that of the whole model.  A null, empty or blank text is its
    end alone.  Rows with one id share its fold.
    """
    dealt, buckets = deal(docs, id_column, text_column)

    def counted(table: pa.Table) -> Iterator[dict]:
        for kind, distinct, counts, _ in _Group.of(table, folds).keys():
            for bucket, at in by_bucket(distinct, buckets):
                low, high = distinct[at].astype("<u4"), (distinct[at] >> np.uint64(32)).astype("<u2")  # 48 bits besides the bucket
                yield {"bucket": bucket, "kind": kind, "low": low.tobytes(), "high": high.tobytes(), "counts": _packed(counts[at])}

    def summed(table: pa.Table) -> Iterator[dict]:
        for kind in (0, 1):
            rows = table.filter(pa.array(table["kind"].to_numpy() == kind))
            (low, sizes), (high, _) = unpack(rows["low"], "<u4"), unpack(rows["high"], "<u2")
            distinct, place = np.unique(high.astype(np.uint64) << np.uint64(32) | low, return_inverse=True)
            totals = np.zeros(len(distinct), np.int64)
            np.add.at(totals, place, _unpacked(rows["counts"], sizes))
            known = int((totals > 0).sum())
            for part, own in zip(rows["part"].to_pylist(), np.split(totals[place], np.cumsum(sizes)[:-1])):
                yield {"part": part, "kind": kind, "counts": _packed(own), "known": known}
                known = 0  # one group is told, so that the sum over all groups is right

    def estimated(table: pa.Table, got: pa.Table) -> pa.Table:
        group = _Group.of(table, folds)
        found = []
        for kind, distinct, _, place in group.keys():
            rows = got.filter(pa.array(got["kind"].to_numpy() == kind)).sort_by("bucket")
            totals = np.zeros(len(distinct))
            asked = [at for _, at in by_bucket(distinct, buckets)]
            totals[np.concatenate(asked)] = _unpacked(rows["counts"], np.array([len(at) for at in asked]))
            found.append(totals[place])
            if kind == 0:
                known = int(rows["known"].to_numpy().sum())
        starts = np.cumsum(group.sizes) - group.sizes
        token = np.ones(len(group.words), bool)
        token[starts] = False
        word, pair, previous = found[0][token], found[1][token], np.roll(found[0], 1)[token]
        sizes = group.sizes - 1
        owner = np.repeat(np.arange(len(sizes)), sizes)
        kinds = np.where(previous > 0, np.log2(np.maximum(previous, 1)), 0).astype(np.uint8)
        ratio = (pair / np.maximum(previous, 1) / (word + added)).astype("<f4").view("<u4")
        order = np.lexsort((ratio, owner))  # the order of a text's tokens no longer matters, and sorted ratios compress well
        ratio = ratio[order]
        halves = (ratio >> np.uint32(16)).astype("<u2"), ratio.astype("<u2")  # apart, the first halves hardly change from one to the next
        left_out = ~group.held_out[owner] & (previous > 1)
        rest = ((pair - 1) / np.maximum(previous - 1, 1) / (word - 1 + added))[left_out]
        cells, weights = np.unique(kinds[left_out].astype(np.int64) * BINS + _bin(rest), return_counts=True)
        first = [None] * (len(sizes) - 1)
        edges = np.cumsum(sizes)[:-1]
        columns = [
            group.table["id"],
            pa.array(group.held_out),
            pa.array(sizes),
            pa.array(np.bincount(owner, word > 0, len(sizes)).astype(np.int64)),
            pa.array(np.bincount(owner, np.log10(word + added), len(sizes))),
            *(pa.array([v.tobytes() for v in np.split(values, edges)], pa.binary()) for values in (kinds[order], *halves)),
            pa.array([known, *first], pa.int64()),
            pa.array([cells.tolist(), *first], pa.list_(pa.int64())),
            pa.array([weights.tolist(), *first], pa.list_(pa.int64())),
        ]
        return pa.Table.from_arrays(columns, names=estimates)

    key = docs.schema[id_column].dataType
    kinds = "held_out boolean, n_tokens long, n_known long, base double, kinds binary, high binary, low binary, known long, cells array<long>, weights array<long>"
    estimates = ["id", *(k.split()[0] for k in kinds.split(", "))]
    sent = send(dealt, counted, "kind int, low binary, high binary, counts binary")
    got = answer(sent, summed, "kind int, counts binary, known long")
    texts = store(
        dealt.groupBy("part").cogroup(got.groupBy("part")).applyInArrow(estimated, f"id {key.simpleString()}, {kinds}"), "word-estimates"
    )

    known, tokens = texts.agg(F.sum("known"), F.sum(F.when(~F.col("held_out"), F.col("n_tokens")))).first()
    tokens = tokens or 0
    scale = tokens + added * (max(0, (known or 0) - 1) + 1)  # the start is no word
    held_out = np.zeros((CLASSES, BINS))
    cells = texts.where("cells IS NOT NULL").select(F.inline(F.arrays_zip("cells", "weights"))).groupBy("cells").sum("weights")
    for cell, weight in cells.collect():  # CLASSES * BINS rows at most
        held_out[divmod(cell, BINS)] = weight
    weights = learn_weights(held_out, scale)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                kinds, sizes = unpack(batch["kinds"], np.uint8)
                high, low = (unpack(batch[c], "<u2")[0].astype("<u4") for c in ("high", "low"))
                weight, ratio = weights[kinds], (high << np.uint32(16) | low).view("<f4").astype(float)
                gain = np.add.reduceat(np.log10(weight * ratio * scale + 1 - weight), np.cumsum(sizes) - sizes)
                base = batch["base"].to_numpy() - batch["n_tokens"].to_numpy() * np.log10(scale)
                columns = [batch[c] for c in ("id", "held_out", "n_tokens", "n_known")]
                columns += [pa.array(np.full(len(base), tokens, np.int64)), pa.array(base), pa.array(base + gain)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_column, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return texts.select("id", "held_out", "n_tokens", "n_known", "base", "kinds", "high", "low").mapInArrow(
        scored,
        f"`{id_column}` {key.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
