"""Packing token sequences into as few training sequences of a fixed length as possible.

Pieces of texts are dealt into partitions, and each partition packs its own by
best-fit decreasing.  Dual-feasible functions give a lower bound for the
number of sequences that any packing needs.  Partitions that use more than
their bound exchange the pieces of their unfilled sequences and pack these
again, until all together reach the bound of all pieces or an exchange saves
nothing.
"""

from __future__ import annotations

import json
import math
import os
import re
import string
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlwatch.llm.texts import WordNumbers, gathered, slices, utf8
from crawlwatch.spark import store

#: Words whose ids one task keeps for later texts.
KEPT_WORDS = 1_000_000
#: A split pattern with this alternative makes a mark that follows a letter or digit a word of its own.
PUNCTUATION = r"[^\s\p{L}\p{N}]+"
#: A word that is put between others when many are encoded together.
BETWEEN = "\x01"
#: Words that are encoded together.
TOGETHER = 100
FOLD = bytes.maketrans(*(bytes(range(a, a + 26)) for a in b"Aa"))
#: Pieces that one task packs at about.
PART_PIECES = 1 << 14
#: Exchanges end by themselves; this only guards against many that save one sequence each.
MAX_TURNS = 20
#: Multipliers of the rounding functions that bounds are taken from.
MULTIPLIERS = range(1, 65)
#: Columns that packing adds.
PLACED = ("sequence_id", "offset", "room", "gap")


def _marks(special: str) -> re.Pattern[bytes]:
    """ASCII marks between a Latin letter or digit and a blank, but none that ``special`` tokens hold."""
    one = "[" + re.escape("".join(m for m in string.punctuation if m not in special)) + "]"
    after = rf"(?:(?<=[A-Za-z0-9]{one})|(?<=\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]{one}))"
    return re.compile(f"{one}{after}{one}*+(?=[\\x20\\n])".encode("latin-1"))


class WordEncoder:
    """Ids of texts from a tokenizer that drops white space and so encodes every word on its own."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and the library would start threads for all
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Only the split may see white space, and only to leave it out.
        steps = json.loads(definition)["pre_tokenizer"] or {}
        first = steps.get("pretokenizers", [steps])[0]
        if self._ids(["a \t\n b"]) != [sum(self._ids(["a", "b"]), [])] or not (first.get("behavior") == "Removed" and first.get("invert")):
            raise ValueError("the tokenizer must leave white space out")
        self.lowers = '{"type":"Lowercase"}' in re.sub(r"\s", "", definition)
        self.marks = None
        if PUNCTUATION in first["pattern"].get("Regex", "").split("|"):
            self.marks = _marks("".join(t["content"] for t in json.loads(definition)["added_tokens"]))
        self.between = self._ids([BETWEEN])[0]
        self.words = WordNumbers(KEPT_WORDS)
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, text: bytes) -> bytes:
        """``text`` with fewer different words but the same ids, if the tokenizer allows it."""
        if self.lowers and b"<" not in text:  # special tokens have a case
            text = text.translate(FOLD)
        return self.marks.sub(rb" \g<0>", text) if self.marks else text

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, behind one another, and how many each has.

        Many words in one text take half the time of as many texts.  The word
        between them shows where each ends, unless its id turns up elsewhere.
        """
        groups = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        joined = self._ids([f" {BETWEEN} ".join([*g, ""]) for g in groups])
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for group, found in zip(groups, joined):
            found = np.array(found, np.int32)
            ends = np.flatnonzero(found == self.between[0])
            if len(self.between) == 1 and len(ends) == len(group):
                ids.append(np.delete(found, ends))
                sizes.append(np.diff(ends, prepend=-1) - 1)
            else:
                alone = self._ids(group)
                ids.append(np.fromiter(chain.from_iterable(alone), np.int32))
                sizes.append(np.array([len(a) for a in alone], np.int64))
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, behind one another, and how many each text has."""
        plain = pa.array([self._plain(t) for t in texts], pa.large_binary()).view(pa.large_string())
        split = pc.ascii_split_whitespace(plain)
        distinct = split.flatten().dictionary_encode()
        numbers, _, new = self.words.number([distinct.dictionary.view(pa.large_binary()).to_pylist()])
        words, ends = numbers[distinct.indices.to_numpy()], split.offsets.to_numpy()[1:]
        if self.words.forgot:
            self.ids, self.sizes = self.ids[:0], self.sizes[:0]
        new = [w.decode("utf-8", "replace") for w in new]
        new_ids, new_sizes = self._word_ids(new)
        self.ids, self.sizes = np.append(self.ids, new_ids), np.append(self.sizes, new_sizes)
        sizes = np.append(0, np.cumsum(self.sizes[words]))
        return gathered(self.ids, self.sizes, words), np.diff(sizes[ends], prepend=0)


@lru_cache(maxsize=2)
def load(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def token_pieces(
    docs: DataFrame, definition: str, length: int, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``<id>, piece, start, length, ids``: every text as token ids, cut where it is longer than ``length``.

    ``definition`` is the content of a tokenizer JSON file.  ``end_id`` follows
    the last token of a text.  ``piece`` counts a text's pieces from 0,
    ``start`` the ids before a piece, and ``ids`` are little-endian 32-bit
    integers.  A null, empty or blank text is its end alone.  Repeated rows
    and null ids are cut one by one; other columns are ignored.
    """
    key = docs.schema[id_column].dataType.simpleString()
    names = [id_column, "piece", "start", "length", "ids"]

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(definition)
        for batch in batches:
            for part in slices(batch, text_column):
                ids, sizes = encoder.encode(utf8(part[text_column]))
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4"), sizes + 1
                pieces = -(-sizes // length)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                held = np.minimum(length, sizes[owner] - start)
                at = np.append(0, np.cumsum(held)).tolist()
                raw = ids.tobytes()
                columns = [part[id_column].take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(held)]
                columns.append(pa.array([raw[4 * a : 4 * b] for a, b in zip(at, at[1:])], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)
            pa.default_memory_pool().release_unused()

    return docs.select(id_column, text_column).mapInArrow(
        task, f"`{id_column}` {key}, piece int, start long, length long, ids binary"
    )


def fewest_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> Fraction:
    """No packing of ``counts`` pieces of each of ``lengths`` needs fewer sequences than this.

    A dual-feasible function changes lengths so that pieces that fit together
    still do; the changed total, in capacities, is then a bound.  One family
    counts long pieces as whole sequences and leaves out short ones that fit
    beside them, the other rounds lengths to multiples of a fraction.
    """
    held = np.zeros(capacity + 1, np.int64)
    np.add.at(held, lengths, counts)
    number, total = np.append(0, np.cumsum(held)), np.append(0, np.cumsum(held * np.arange(capacity + 1)))
    short = np.arange(capacity // 2 + 1)
    long = capacity - short + 1
    best = Fraction(int((capacity * (number[-1] - number[long]) + total[long] - total[short]).max()), capacity)
    sizes = np.arange(capacity + 1)
    for k in MULTIPLIERS:
        parts, left = np.divmod((k + 1) * sizes, capacity)
        best = max(best, Fraction(int(np.where(left == 0, k * sizes, capacity * parts) @ held), capacity * k))
    return best


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset for each of ``lengths``, longest first: each goes where it leaves the least room."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms is set if some sequence has room r
    places, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, n in enumerate(lengths):
        if fitting := rooms >> n:
            room = n + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence, used = capacity, used, used + 1
        places[i], offsets[i] = sequence, capacity - room
        by_room[room - n].append(sequence)
        rooms |= 1 << (room - n)
    return places, offsets


def _pack_parts(pieces: DataFrame, parts: int, capacity: int, turn: int) -> DataFrame:
    """Stored ``pieces`` packed part by part, with the ``room`` left in each one's sequence and the ``gap`` of its part."""
    own = [f for f in pieces.schema if f.name not in PLACED]

    def work(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending")])
        lengths = table["length"].to_numpy()
        places, offsets = best_fit(lengths.tolist(), capacity)
        room = capacity - np.bincount(places, lengths).astype(np.int64)
        gap = len(room) - float(fewest_sequences(lengths, np.ones(len(lengths), np.int64), capacity))
        first = (turn << 48) + (key[0].as_py() << 24)  # a part has far fewer than 2 ** 24 pieces
        columns = [*(table[f.name] for f in own), *map(pa.array, (first + places, offsets, room[places], np.full(len(table), gap)))]
        return pa.Table.from_arrays(columns, [*(f.name for f in own), *PLACED])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own)
    # Dealt by place in the stored table: rows that repeat one another spread over all parts.
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(parts))
    rows = pieces.select(*(F.col(f"`{f.name}`") for f in own), part.alias("part"))
    return rows.groupBy("part").applyInArrow(work, f"{schema}, sequence_id long, offset long, room long, gap double")


def pack_sequences(pieces: DataFrame, capacity: int, part_pieces: int = PART_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of at most ``capacity`` tokens.

    The column ``length`` must lie between 1 and ``capacity``.  Every row gets
    a place, repeated rows one each, and a sequence has no gaps between its
    pieces.  Columns named like the added ones, ``room``, ``gap`` or ``part``
    are replaced.  An empty table stays empty.
    """
    packed = store(pieces.drop(*PLACED, "part"), "pieces")
    sizes = packed.groupBy("length").count().collect()  # one row for each length, so ``capacity`` at most
    lengths, counts = (np.array([r[i] for r in sizes], np.int64) for i in (0, 1))
    fewest = math.ceil(fewest_sequences(lengths, counts, capacity))
    exchanged = (F.col("gap") > 0) & (F.col("room") > 0)
    loose, rows, before, done, turn = packed, int(counts.sum()), None, [], 0
    while rows:
        again = store(_pack_parts(loose, -(-rows // part_pieces), capacity, turn), "packed")
        after = again.where("offset = 0").count()
        if before is None:
            used = after
        elif after >= before:  # the exchange saved nothing: what was before it stays
            break
        else:
            used -= before - after
            done.append(packed.where(~exchanged))
        packed, turn = again, turn + 1
        loose = packed.where(exchanged)
        rows, before = loose.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        if used == fewest or turn == MAX_TURNS:
            break
    if not turn:
        return packed.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return reduce(DataFrame.unionByName, done, packed).drop("room", "gap")
