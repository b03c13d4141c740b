"""Token counts of whole texts, huge ones included, exactly as the tokenizer library gives them.

A huge text is encoded in overlapping chunks.  Two neighbouring chunks are
spliced where both begin a new pre-token: the split pattern never looks back,
so from such a place on both give the same tokens.  Places near the end of
the left chunk don't count, because the pattern looks ahead.  When the overlap
holds no common place it is doubled, at the latest up to the last proven one.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from crawlwatch.llm.texts import map_slices

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256


@lru_cache(maxsize=4)
def load(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and the library would start threads for all
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _Chunk:
    """Encoded ``text[start:end]`` with the places where a pre-token begins."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        code = tokenizer.encode(text[start:end], add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in code.word_ids], np.int64)
        self.start, self.end, self.tokens = start, end, len(words)
        self.first = np.flatnonzero(np.diff(words, prepend=-2))  # the first token of each pre-token
        starts = np.array(code.offsets, np.int64).reshape(-1, 2)[:, 0]  # the library builds this list anew at each access
        self.places = starts[self.first] + start

    def before(self, place: int) -> int:
        """Tokens before a pre-token that begins at ``place``."""
        i = np.searchsorted(self.places, place)
        return int(self.first[i]) if i < len(self.first) else self.tokens


def count_spliced(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, never encoding much more than ``chunk`` characters at once.

    Only a single pre-token longer than that is encoded whole.
    """
    added = tokenizer.get_added_tokens_decoder().values()
    margin = 4 + max((len(t.content) for t in added), default=0)
    left, proven, total = _Chunk(tokenizer, text, 0, min(chunk, len(text))), 0, 0
    while left.end < len(text):
        wide = overlap
        while True:
            start = max(proven, left.end - margin - wide)
            right = _Chunk(tokenizer, text, start, min(len(text), left.end + max(chunk, left.end - start)))
            sure = left.places[(left.places >= proven) & (left.places <= left.end - margin)]
            common = np.intersect1d(sure, right.places)
            if start == proven or len(common):
                break
            wide *= 2
        place = int(common[-1]) if len(common) else proven
        total += left.before(place) - left.before(proven)
        left, proven = right, place
    return total + left.tokens - left.before(proven)


def count_tokens(
    docs: DataFrame, definition: str, limit: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``<id>, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``definition`` is the content of a tokenizer JSON file; it travels with
    the tasks, so executors need no copy of the file.  Tokens exclude those a
    template would add.  A null text counts as empty: no bytes, no tokens.
    Repeated rows are counted one by one, and other columns are ignored.
    """
    key = docs.schema[id_column].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = load(definition)
        texts = [t or "" for t in batch[text_column].to_pylist()]
        short = [t for t in texts if len(t) <= CHUNK_CHARS]
        counts = iter([len(e) for e in tokenizer.encode_batch_fast(short, add_special_tokens=False)])
        tokens = np.array([next(counts) if len(t) <= CHUNK_CHARS else count_spliced(tokenizer, t) for t in texts], np.int64)
        n_bytes = pc.fill_null(pc.binary_length(batch[text_column]), 0).cast(pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch[id_column], n_bytes, pa.array(tokens), pa.array(tokens > limit)], [id_column, "n_bytes", "n_tokens", "over_limit"]
        )

    return map_slices(
        docs.select(id_column, text_column), text_column, work, f"`{id_column}` {key}, n_bytes long, n_tokens long, over_limit boolean"
    )
