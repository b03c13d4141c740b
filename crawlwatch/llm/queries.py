"""The corpus jobs over a folder of Parquet tables, with the settings used in production."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlwatch.llm import alignment, language_model, mixing, packing, personal_data, pieces, quality, simhash, substrings, token_counts, top_k

#: Weights of the training mix: the bulk crawl against all curated sources, then languages, then sources alike.
WEIGHTS = {"domain": {"crawl": 0.4, "curated": 0.6}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, "source": {}}
BULK_SOURCE = "src0"
MAX_EPOCHS = 4
MIX_SEED = 20250301
#: Near-duplicates: words in a shingle, and bits in which fingerprints may differ.
SHINGLE_WORDS, MAX_BITS = 3, 3
#: Tokens that fit the model's context.
CONTEXT_TOKENS = 1024
#: Tokens of one packed training sequence, and the id that ends a text in it.
SEQUENCE_TOKENS, SEQUENCE_END = 4096, 1


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def mix_levels() -> dict[str, Column]:
    """The tree that the training mix is shared out over, from the top."""
    domain = F.when(F.col("source") == BULK_SOURCE, "crawl").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's definition; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often training reads each document: ``doc_id, domain, lang, source, epochs``."""
    levels = mix_levels()
    mixed = mixing.mix_sources(documents(spark, tables_dir), levels, WEIGHTS, max_epochs=MAX_EPOCHS, seed=MIX_SEED)
    return mixed.select("doc_id", *(v.alias(n) for n, v in levels.items()), F.col("mix_epochs").alias("epochs"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids and back, as digests."""
    return pieces.encode_pieces(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"), with_ids=False)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash class of every document."""
    return simhash.near_duplicates(documents(spark, tables_dir), SHINGLE_WORDS, MAX_BITS)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k.top_k(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), every=50)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    return substrings.remove_repeats(documents(spark, tables_dir), with_text=False)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return quality.quality(documents(spark, tables_dir))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of them."""
    return language_model.score_texts(documents(spark, tables_dir))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.personal_data(documents(spark, tables_dir))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size in tokens, and whether it exceeds the model's context."""
    return token_counts.count_tokens(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json").decode(), CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of one length, with a checksum of its token ids."""
    definition = tokenizer_file("word_bpe_49k.json").decode()
    pieces = packing.token_pieces(documents(spark, tables_dir), definition, SEQUENCE_TOKENS, SEQUENCE_END)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_sequences(pieces, SEQUENCE_TOKENS)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common each overlap is."""
    byte_level, model = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    return alignment.align_tokens(documents(spark, tables_dir), byte_level, model, with_groups=False)
