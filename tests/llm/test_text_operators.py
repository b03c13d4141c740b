"""Encoding, token counts, quality and language model against plain versions of the same."""

import collections
import hashlib
import math
import os
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from crawlwatch.llm import language_model, pieces, quality, token_counts
from crawlwatch.llm.queries import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df, key="doc_id"):
    out = {}
    for r in df.collect():
        assert out.setdefault(r[key], r) == r  # repeated rows get equal results
    return out


def test_long_texts_without_spaces_encode_like_the_library():
    # Made up: a million letters and digits, and characters that few pieces or none hold.
    rng = random.Random(7)
    texts = ["".join(rng.choices(string.ascii_letters + string.digits, k=1_000_000)), "".join(chr(rng.randrange(0x4E00, 0x5200)) for _ in range(50_000))]
    texts += ["".join(rng.choices("aeinst", k=n)) for n in (0, 1, 2, 3, 300)]
    encoder = pieces.PieceEncoder(tokenizer_file("piece_bpe_32k.model"))
    ids, ends = encoder.encode(texts)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [[encoder.begin, *encoder.library.encode(t), encoder.end] for t in texts]


def test_pieces_equal_the_library_and_decode_back(docs, nothing):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = by_id(pieces.encode_pieces(docs, model))
    for r in docs.collect():
        ids = [library.bos_id(), *library.encode(r.text or ""), library.eos_id()]
        mine = got[r.doc_id]
        assert np.frombuffer(mine.ids, "<u4").tolist() == ids and mine.n_tokens == len(ids)
        assert mine.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert mine.decoded == library.decode(ids) == (r.text or "")
    assert pieces.encode_pieces(nothing, model).count() == 0


def test_token_counts_equal_the_library(docs, nothing):
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(definition)
    got = by_id(token_counts.count_tokens(docs, definition, 100))
    for r in docs.collect():
        n = len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert (got[r.doc_id].n_bytes, got[r.doc_id].n_tokens, got[r.doc_id].over_limit) == (len((r.text or "").encode()), n, n > 100)
    assert token_counts.count_tokens(nothing, definition, 100).count() == 0


@pytest.mark.parametrize("chunk, overlap", [(7, 1), (100, 10), (1000, 30)])
def test_spliced_chunks_count_as_whole(chunk, overlap):
    library = token_counts.load(tokenizer_file("byte_bpe_50k.json").decode())
    for text in ("don't  we're\n\n<|endoftext|> x" * 90, " " * 2000 + "a" * 2000, "'re'll  x" * 300, "日本 é🤗 " * 200):
        whole = len(library.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_spliced(library, text, chunk, overlap) == whole


def test_quality_measures(docs, nothing):
    rules = quality.QualityRules()
    got = by_id(quality.quality(docs, rules))
    for r in docs.collect():
        text, words = r.text or "", WORD.findall(r.text or "")
        windows = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        q = got[r.doc_id]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside), failed)
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == want
        assert not (failed and q.kept)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, q in got.items() if q.kept} != set()
    assert quality.quality(nothing).count() == quality.keep_good(nothing).count() == 0


def test_language_model_base_and_held_out_gain(spark, docs, nothing):
    got = by_id(language_model.score_texts(docs))
    rows = docs.collect()
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    tokens = {i: [*WORD.findall(lower(r.text)), None] for i, r in enumerate(rows)}
    out = {i: zlib.crc32(str(r.doc_id).encode()) % 10 == 0 for i, r in enumerate(rows)}
    counts = collections.Counter(w for i, ws in tokens.items() if not out[i] for w in ws)
    total = sum(counts.values())
    for i, r in enumerate(rows):
        s = got[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[i])
        assert (s.held_out, s.n_tokens, s.n_known, s.train_tokens) == (out[i], len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert s.base_score == pytest.approx(base, rel=1e-9) and s.score <= 0
    assert language_model.score_texts(nothing).count() == 0
    # On texts it has not seen, the whole model predicts better than word frequency alone.
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    held_out = language_model.score_texts(spark.read.parquet(path)).where("held_out").selectExpr("sum(score) AS s", "sum(base_score) AS b").first()
    assert held_out.s > 0.9 * held_out.b


def test_counts_beyond_32_bits_stay_exact():
    parts = [np.array([1, 2**40 + 1, 0]), np.array([255]), np.array([], np.int64)]
    column = pa.chunked_array([[language_model._packed(p) for p in parts]])
    assert language_model._unpacked(column, np.array([3, 1, 0])).tolist() == [1, 2**40 + 1, 0, 255]
