"""Packing against the tokenizer library, exhaustive search and its own bound."""

import math

import numpy as np
import pytest
from tokenizers import Tokenizer

from crawlwatch.llm import packing
from crawlwatch.llm.queries import tokenizer_file


def fewest_by_search(lengths, capacity):
    """The least number of sequences, by trying every place for every piece."""
    lengths, best = sorted(lengths, reverse=True), len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in set(r for r in rooms if r >= lengths[i]):
            rest = list(rooms)
            rest[rest.index(room)] -= lengths[i]
            place(i + 1, rest)
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_best_packing():
    rng = np.random.default_rng(3)
    reached = 0
    for _ in range(150):
        lengths = rng.integers(1, 21, rng.integers(1, 8))
        bound = math.ceil(packing.fewest_sequences(lengths, np.ones(len(lengths), np.int64), 20))
        best = fewest_by_search(lengths.tolist(), 20)
        places, offsets = packing.best_fit(sorted(lengths.tolist(), reverse=True), 20)
        assert bound <= best <= places.max() + 1
        reached += bound == best
    assert reached > 140


def check_places(rows, capacity):
    """Sequences are gapless from 0 and not too long; returns how many there are."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at and length >= 1
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("capacity", [64, 4096])
def test_every_text_is_packed_whole(docs, nothing, capacity):
    definition = tokenizer_file("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(definition)
    pieces = packing.token_pieces(docs, definition, capacity, 1)
    rows = packing.pack_sequences(pieces, capacity, part_pieces=40).collect()
    check_places(rows, capacity)
    texts = {}
    for r in rows:
        texts.setdefault((r.doc_id, r.piece), []).append(r)
    want = {}
    for r in docs.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            want.setdefault((r.doc_id, piece), []).append((start, ids[start : start + capacity].tobytes()))
    assert {k: [(r.start, bytes(r.ids)) for r in v] for k, v in texts.items()} == want
    assert packing.pack_sequences(packing.token_pieces(nothing, definition, capacity, 1), capacity).count() == 0


def test_special_strings_and_odd_spaces_encode_as_in_the_whole_text():
    definition = tokenizer_file("word_bpe_49k.json").decode()
    library, encoder = Tokenizer.from_str(definition), packing.WordEncoder(definition)
    texts = ["It's<|endoftext|>x <|ENDOFTEXT|> a\x1fb\x85c", "Éa  ́b c ΑΣ ΣΑΣ İ", "we'll  'll 12 3,.!? 日本 é🤗", "\x00 ﻿a"]
    ids, sizes = encoder.encode([t.encode() for t in texts])
    whole = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(whole, []) and sizes.tolist() == [len(w) for w in whole]
    with pytest.raises(ValueError):
        packing.WordEncoder(tokenizer_file("byte_bpe_50k.json").decode())


def test_marks_make_no_words_of_their_own():
    definition = tokenizer_file("word_bpe_49k.json").decode()
    library, encoder = Tokenizer.from_str(definition), packing.WordEncoder(definition)
    # Made up: one word before many marks, and the character that parts words encoded together.
    texts = [" ".join(f"{w}{m}" for m in ("", ".", ",$$$", "###", "%%%", "'", "…,", "|>", "×.")) + " end" for w in ("stone", "Stone", "café", "a×")]
    texts += ["x \x01 y\x01. z", "", " \x0b\x1c "]
    ids, sizes = encoder.encode([t.encode() for t in texts])
    whole = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(whole, []) and sizes.tolist() == [len(w) for w in whole]
    assert not {b"stone.", b"stone,$$$", b"stone###", "café%%%".encode(), b"stone'"} & set(encoder.words.numbers)


def test_exchange_comes_close_to_the_bound(spark):
    rng = np.random.default_rng(8)
    sizes = np.minimum(4096, rng.lognormal(6, 1, 4000).astype(int) + 1)
    pieces = spark.createDataFrame([(int(n),) for n in sizes], "length long")
    rows = packing.pack_sequences(pieces, 4096, part_pieces=300).collect()
    bound = math.ceil(packing.fewest_sequences(sizes, np.ones(len(sizes), np.int64), 4096))
    assert len(rows) == 4000 and check_places(rows, 4096) <= 1.005 * bound
