"""From raw documents to encoded training texts, in five stages.

Each stage works on what the one before it kept.  Its result is written as
Parquet and read again, so a lost executor or a failed stage repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlwatch.llm import mixing, personal_data, pieces, quality, queries, simhash
from crawlwatch.spark import store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short texts and texts that mostly repeat themselves."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def personal_data_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring the length column up to date."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document once for every epoch that reads it, so that domains, languages and sources meet their weights."""
    mixed = mixing.mix_sources(docs, queries.mix_levels(), queries.WEIGHTS, max_epochs=queries.MAX_EPOCHS, seed=queries.MIX_SEED)
    return mixed.withColumn("mix_epochs", F.explode(F.sequence(F.lit(1), "mix_epochs"))).drop("mix_epochs")


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts for training."""
    return pieces.encode_pieces(docs, queries.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data_masking),
    ("source mixing", source_mixing),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
