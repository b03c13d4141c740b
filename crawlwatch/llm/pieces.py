"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

The distinct words of many texts lie behind one another in flat numpy arrays
of symbols.  Each round finds the best-ranked neighbouring pair of every word,
or part of a long one, and merges it in all at once, from the left; merged
symbols are compacted away and finished words leave the arrays.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from crawlwatch.llm.texts import Numbers, map_slices

SPACE = "▁"
NO_RANK = np.iinfo(np.int64).max
#: Words whose ids one task keeps for later texts.
KEPT_WORDS = 150_000


class PieceEncoder:
    """Encodes texts with a SentencePiece BPE model exactly as its library does."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end, self.unknown = sp.bos_id(), sp.eos_id(), sp.unk_id()
        kinds = range(sp.get_piece_size())
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in kinds if sp.is_byte(i)}
        pieces = {sp.id_to_piece(i): i for i in kinds if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}
        if any(sp.is_unused(i) for i in kinds):
            raise ValueError("models with unused pieces are not supported")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("the model has pieces that reach over a word's end")
        # Symbols: the pieces, then characters that occur only inside longer pieces.
        self.symbols = dict(pieces)
        self.first_odd = self.next = sp.get_piece_size()
        for c in sorted({c for p in pieces for c in p} - pieces.keys()):
            self.symbols[c] = self.next
            self.next += 1
        self.other = self.next  # stands for any character that no piece has
        scores = sorted({sp.get_score(i) for i in pieces.values()}, reverse=True)
        rank = {s: r for r, s in enumerate(scores)}
        ranks = {p: rank[sp.get_score(i)] for p, i in pieces.items()}
        pairs, self.eager = {}, np.zeros(self.other + 1, bool)
        for p, i in pieces.items():
            for cut in range(1, len(p)):
                a, b = p[:cut], p[cut:]
                if a in self.symbols and b in self.symbols:
                    pairs[self.symbols[a] * (self.other + 1) + self.symbols[b]] = (ranks[p], i)
                    for part in (a, b):  # once made, this part would merge on before its twins are made
                        if part in ranks and ranks[p] <= ranks[part]:
                            self.eager[self.symbols[part]] = True
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks, self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64).reshape(-1, 2).T.copy()
        inside = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        self.joined = np.array(sorted(self.symbols[a] * (self.other + 1) + self.symbols[b] for a, b in inside), np.int64)
        self.word = re.compile(self._long_runs(pieces) + f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.forget()

    def _long_runs(self, pieces: dict[str, int]) -> str:
        """A pattern that cuts long runs of spaces, where that leaves the merges as they are.

        Spaces rank alike and merge one by one from the left, so that a run of
        thousands would take as many rounds.
        """
        longest = max((len(p) for p in pieces if not p.strip(SPACE)), default=1)
        merged = [self.merge_words([SPACE * n])[0].tolist() for n in range(1, 3 * longest + 1)]
        if longest > 1 and all(merged[n] == merged[longest - 1] + merged[n - longest] for n in range(longest, 3 * longest)):
            return f"{SPACE}{{{longest}}}(?={SPACE})|"
        return ""

    def forget(self) -> None:
        self.numbers, self.known = Numbers(), 0
        self.starts, self.sizes, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def _pairs(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each symbol with its right neighbour."""
        keys = symbols[:-1] * (self.other + 1) + symbols[1:]
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == keys) & (words[:-1] == words[1:])
        return np.where(found, self.pair_ranks[at], NO_RANK), self.pair_ids[at]

    def _parts(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The number of each character's part of a word.

        No merge ever reaches over two neighbours that stand together in no
        piece.  Words fall apart there, so that a long text without spaces is
        many short parts that merge side by side.
        """
        together = np.isin(symbols[:-1] * (self.other + 1) + symbols[1:], self.joined) & (owner[:-1] == owner[1:])
        return np.append(0, np.cumsum(~together))[: len(symbols)]

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words``, behind one another, and how many each has."""
        chars = "".join(words)
        symbols = np.fromiter((self.symbols.get(c, self.other) for c in chars), np.int64, len(chars))
        places = np.arange(len(chars))  # where a symbol begins, to put finished words back in order
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        part = self._parts(symbols, owner)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            ranks, merged = self._pairs(symbols, part)
            ranks = np.append(ranks, NO_RANK)
            heads = np.flatnonzero(np.diff(part, prepend=-1))
            lengths = np.diff(np.append(heads, len(part)))
            best = np.repeat(np.minimum.reduceat(ranks, heads), lengths)
            active = best < NO_RANK
            done.append((places[~active], symbols[~active]))
            hit = np.flatnonzero(active & (ranks == best))
            # Of pairs that share a symbol, as in "aaa", the left one merges: every second of a run.
            breaks = np.diff(hit, prepend=-2) != 1
            hit = hit[(np.arange(len(hit)) - np.maximum.accumulate(np.where(breaks, np.arange(len(hit)), 0))) % 2 == 0]
            single = self.eager[merged[hit]] & (np.diff(part[hit], prepend=-1) == 0)
            hit = hit[~single]
            symbols[hit] = merged[hit]
            stay = active
            stay[hit + 1] = False
            symbols, places, part = symbols[stay], places[stay], part[stay]
        places, symbols = (np.concatenate([d[i] for d in done]) if done else np.zeros(0, np.int64) for i in range(2))
        order = np.argsort(places)
        return self._spell(symbols[order], places[order], owner[places[order]], chars, len(words))

    def _spell(self, symbols: np.ndarray, places: np.ndarray, owner: np.ndarray, chars: str, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no pieces by the ids of their bytes."""
        odd = np.flatnonzero(symbols >= self.first_odd)
        if len(odd):
            spelled = [[self.bytes[b] for b in chars[places[i]].encode()] if self.bytes else [self.unknown] for i in odd]
            repeat = np.ones(len(symbols), np.int64)
            repeat[odd] = [len(s) for s in spelled]
            starts = np.cumsum(repeat) - repeat
            symbols, owner = np.repeat(symbols, repeat), np.repeat(owner, repeat)
            for i, ids in zip(odd, spelled):
                symbols[starts[i] : starts[i] + len(ids)] = ids
        return symbols, np.bincount(owner, minlength=n)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, behind one another, and where each text ends; begin and end ids included."""
        if len(self.numbers) > KEPT_WORDS:
            self.forget()
        words = [np.fromiter(map(self.numbers.__getitem__, self.word.findall(self.library.normalize(t))), np.int64) for t in texts]
        if len(self.numbers) > self.known:
            ids, sizes = self.merge_words(list(self.numbers)[self.known :])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes, self.ids, self.known = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids]), len(self.numbers)
        flat = np.concatenate(words) if words else np.zeros(0, np.int64)
        sizes = self.sizes[flat]
        total = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[flat] - total + sizes, sizes) + np.arange(total[-1] if len(total) else 0)]
        ends = np.append(0, total)[np.cumsum([len(w) for w in words])] if words else np.zeros(0, np.int64)
        begins = np.append(0, ends)[:-1]
        ids = np.insert(ids, np.stack([begins, ends], 1).ravel(), np.tile([self.begin, self.end], len(texts)))
        return ids.astype("<u4"), ends + 2 * np.arange(1, len(texts) + 1)


@lru_cache(maxsize=2)
def load(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(
    docs: DataFrame, model: bytes, with_ids: bool = True, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``<id>, n_tokens, ids_sha256, decoded_sha256[, ids, decoded]`` for every row of ``docs``.

    ``model`` is the content of a SentencePiece BPE model file.  ``ids`` holds
    the begin id, the pieces and the end id as little-endian 32-bit integers,
    and ``decoded`` the text that they give back.  The digests are SHA-256, in
    lower-case hex, of these two.  A null text counts as empty: begin and end
    id only.  Repeated rows are encoded one by one; other columns are ignored.
    """
    key = docs.schema[id_column].dataType.simpleString()
    names = [id_column, "n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if with_ids else [])]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = load(model)
        ids, ends = encoder.encode([t or "" for t in batch[text_column].to_pylist()])
        each = np.split(ids, ends[:-1]) if len(ends) else []
        texts = [encoder.library.decode(e.tolist()) for e in each]
        columns = [
            batch[id_column],
            pa.array([len(e) for e in each], pa.int64()),
            pa.array([hashlib.sha256(e.tobytes()).hexdigest() for e in each], pa.string()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
        ]
        if with_ids:
            columns += [pa.array([e.tobytes() for e in each], pa.binary()), pa.array(texts, pa.string())]
        return pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{id_column}` {key}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_slices(docs.select(id_column, text_column), text_column, work, schema + ", ids binary, decoded string" * with_ids)
