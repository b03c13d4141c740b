"""Token alignment against a plain version that works text by text with the libraries."""

import collections
import hashlib

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from crawlwatch.llm import alignment
from crawlwatch.llm.queries import tokenizer_file


def plain_alignment(texts):
    """Tokens, groups and links of each text; None where a tokenizer changes it."""
    a = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    byte = alignment._byte_characters()
    out = []
    for text in texts:
        a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        a_bytes = [bytes(byte[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            out.append(None)
            continue
        ends = [np.cumsum([len(x) for x in t]).tolist() for t in (a_bytes, b_bytes)]
        groups = []
        for end in sorted(set(ends[0]) & set(ends[1])):
            begin = groups[-1][0] if groups else 0
            groups.append((end, *([i for i, e in zip(ids, es) if begin < e <= end] for ids, es in zip((a_ids, b_ids), ends))))
        spans = [list(zip([0, *es], es, ids)) for es, ids in zip(ends, (a_ids, b_ids))]
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        text_ = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for _, x, y in groups)
        out.append((len(a_ids), len(b_ids), len(groups), links, text_))
    return out


ODD = ["a ", " a", "  a  b", "a\n \nb", "a \nb\n c", "▁x", "x\xa0 \xa0y", "x   y", "<|endoftext|> <s> <0x41>", "日本 語🤗é é", "it's  we'll\t\tgo", " ", "\x00 a\x1f b", "1234 12.5, (a), b."]


def test_alignment_equals_the_plain_version(spark, docs, nothing, monkeypatch):
    monkeypatch.setattr(alignment, "PART_BYTES", 5000)
    rows = [(r.doc_id, (r.text or "")[:4000] if r.text else r.text) for r in docs.collect()] + [(100 + i, t) for i, t in enumerate(ODD)]
    texts = [t for _, t in rows]
    plain = plain_alignment(texts)
    counts = collections.Counter(pair for p in plain if p for pair in set(p[3]))
    best = collections.defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    want = collections.Counter()
    for (i, _), p in zip(rows, plain):
        if p is None:
            want[i, 0, 0, 0, 0, 0, 0, "", ""] += 1
            continue
        n_a, n_b, n_groups, links, groups = p
        n_best, total = sum(counts[k] == best[k[0]] for k in links), sum(counts[k] for k in links)
        want[i, n_a, n_b, n_groups, len(links), n_best, total, hashlib.sha256(groups.encode()).hexdigest(), groups] += 1
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    files = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    got = collections.Counter(map(tuple, alignment.align_tokens(df, *files).collect()))
    assert got == want
    assert sum(p is None for p in plain) >= 4
    assert alignment.align_tokens(nothing, *files).count() == 0
    assert alignment.align_tokens(df.where("text IS NULL"), *files).count() == 2


def test_many_new_words_are_aligned_a_few_at_a_time(monkeypatch):
    files = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    texts = [" ".join(f"word{i * j} {i}-x" for i in range(40)) for j in range(3)] + ODD
    whole = alignment.Aligner(*files)
    words, counts = whole.number(texts)
    monkeypatch.setattr(alignment, "ALIGNED_WORDS", 7)
    parts, sizes = alignment.Aligner(*files), []

    class Watched:
        def encode_batch_fast(self, words, **options):
            sizes.append(len(words))
            return whole.a.encode_batch_fast(words, **options)

    parts.a = Watched()
    got_words, got_counts = parts.number(texts)
    assert max(sizes) == 7 and sum(sizes) == len(whole.groups)
    assert (got_words == words).all() and (got_counts == counts).all() and parts.groups == whole.groups
    assert all((getattr(parts, n) == getattr(whole, n)).all() for n in ("whole", "counts", "links"))


def test_gallop_finds_the_first_place():
    rng = np.random.default_rng(2)
    ends = np.unique(rng.integers(0, 5000, 900))
    wanted = np.sort(rng.integers(0, ends[-1] + 1, 300))
    start = np.maximum(0, np.searchsorted(ends, wanted) - rng.integers(0, 200, 300))
    assert (alignment.gallop(wanted, ends, start) == np.searchsorted(ends, wanted)).all()
